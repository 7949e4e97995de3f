"""A BPE vocabulary exposed as two lookup tables: word to token ids, and token id to decoded piece."""

from __future__ import annotations

import json
import os
import re
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from holdfast.errors import SettingsError
from holdfast.llm.frames import MAX_BROADCAST_BYTES
from holdfast.llm.tokenizing import read_tokenizer_json
from holdfast.runtime import create_literal_df

# Unicode whitespace, and the Latin-1 letters, which remain letters under any normalisation.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTER_CHARS = r"a-zA-Z\xc0-\xd6\xd8-\xf6\xf8-\xff"

# A word includes its leading whitespace and ends at the next whitespace or at punctuation following its letters.
# Concatenating the matches reproduces the original text. The pattern behaves the same in Java and Python.
WORD_PATTERN = rf"[{_WHITESPACE_CHARS}]*+(?:[{_LETTER_CHARS}]++(?=[ .,;:!?])|[^{_WHITESPACE_CHARS}]++)|[{_WHITESPACE_CHARS}]++"

_PROBE_TEXT = "It's one of the  1 234 tests, isn't it! \n\n New York.\u00a0 é \u0301 ΟΔΟΣ 中 文 ... ( a ) \t's\nso "

_WORDS_PER_BATCH = 10_000


class Vocabulary:
    """A `tokenizers` definition whose tokens never span `WORD_PATTERN` matches, with a byte-level decoder or none."""

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._tokenizer: Tokenizer | None = None
        self.size = max(self._loaded().get_vocab().values()) + 1
        self.id_type = np.min_scalar_type(self.size)

        decoder = (json.loads(definition)["decoder"] or {}).get("type")
        if decoder not in (None, "ByteLevel"):
            raise SettingsError(
                f"the pieces of a {decoder} decoder cannot be looked up one by one"
            )
        self.is_byte_level = decoder == "ByteLevel"
        if len(definition.encode()) > MAX_BROADCAST_BYTES:
            raise SettingsError("the vocabulary is too large to broadcast")

        special_tokens = (
            token.content
            for token in self._loaded().get_added_tokens_decoder().values()
        )
        probe = " ".join([_PROBE_TEXT, *special_tokens, _PROBE_TEXT])
        word_ids = self.encode(re.findall(WORD_PATTERN, probe))
        expected_ids = self.encode([probe])
        if not np.array_equal(word_ids[word_ids != self.size], expected_ids[:-1]):
            raise SettingsError(
                "this tokenizer's tokens span words, so its words cannot be encoded one by one"
            )

    @classmethod
    def load(cls, file_name: str, folder: str | None = None) -> Vocabulary:
        """Load a tokenizer JSON file from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
        return cls(read_tokenizer_json(file_name, folder))

    @property
    def separator(self) -> bytes:
        """The bytes inserted between pieces when decoding."""
        return b"" if self.is_byte_level else b" "

    def encode(self, words: list[str]) -> np.ndarray:
        """Encode `words` into a flat array of ids, ending each word with the out-of-vocabulary sentinel `size`."""
        batches = (
            words[start : start + _WORDS_PER_BATCH]
            for start in range(0, len(words), _WORDS_PER_BATCH)
        )
        encodings = (
            self._loaded().encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        terminated = (
            [*encoding.ids, self.size] for encoding in chain.from_iterable(encodings)
        )
        return np.fromiter(chain.from_iterable(terminated), self.id_type)

    def pieces(self, spark: SparkSession) -> DataFrame:
        """Return one row per token `id`, including special tokens, with its decoded bytes as `piece`."""
        char_to_byte = _byte_level_alphabet() if self.is_byte_level else {}
        rows = (
            (
                token_id,
                (
                    bytes(map(char_to_byte.get, token))
                    if char_to_byte.keys() >= set(token)
                    else token.encode()
                ),
            )
            for token, token_id in self._loaded().get_vocab().items()
        )
        return create_literal_df(spark, rows, "id int, piece binary")

    def __getstate__(self) -> dict:
        return {**vars(self), "_tokenizer": None}

    def _loaded(self) -> Tokenizer:
        if self._tokenizer is None:
            # Each Spark task has one core, so tokenizer threads would only contend with other tasks.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return self._tokenizer


def _byte_level_alphabet() -> dict[str, int]:
    """Map byte-level BPE characters to bytes: visible Latin-1 to its own byte, U+0100 onwards to the rest in order."""
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    remapped_bytes = sorted(set(range(256)).difference(visible_bytes))
    return {chr(byte): byte for byte in visible_bytes} | {
        chr(256 + i): byte for i, byte in enumerate(remapped_bytes)
    }
