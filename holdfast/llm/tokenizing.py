"""Encode text with a `tokenizers` vocabulary, packing the token ids into binary values as little-endian uint32.

This format lets Spark measure, slice, concatenate and checksum token sequences with built-in functions.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from holdfast.errors import InputError, SettingsError
from holdfast.llm.arrays import GOLDEN_GAMMA, RaggedArray, mix64
from holdfast.llm.frames import broadcast_object
from holdfast.llm.text import (
    to_binary_array,
    to_ragged_bytes,
    in_ascii_range,
    to_python_strings,
    make_text_udf,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

# Uncached words are concatenated in batches of this size, with a delimiter after each word, and encoded as one text.
_WORDS_PER_TEXT, _DIVIDER = 256, b" ^"

# Lookup table of the UTF-8 lead bytes that can start a whitespace or control character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)

# Punctuation that starts a new word when it follows a letter.
_PUNCTUATION = b".,!?:;)#$%&*"

_PROBE_TEXT = "It's one of the  1 234 tests, isn't it! \n\n New York.   é ́ ΟΔΟΣ 中 文 ... ( a ) \t's\nso "


class Encoder:
    """Encodes texts to token ids, exactly matching the tokenizer's output with `add_special_tokens=False`.

    Most tokenizers never merge a word with trailing punctuation or across the preceding space. For those, each word is
    encoded once and cached, which is several times faster. A probe text determines whether word-level encoding is safe;
    `by_words=False` disables it.
    """

    def __init__(
        self,
        definition: str,
        plain_specials: bool = False,
        by_words: bool = True,
        cached_words: int = 750_000,
    ) -> None:
        """If `plain_specials` is set, special token strings in the input are encoded as ordinary text.

        `cached_words` is the cache capacity. Each entry uses about 50 bytes in every Python worker.
        """
        self._definition = definition
        self._plain_specials = plain_specials
        self._cached_words = cached_words
        self._tokenizer: Tokenizer | None = None
        self._cache: _WordCache | None = None
        self.largest_id = max(self._loaded().get_vocab().values())

        special_tokens = [
            token.content
            for token in self._loaded().get_added_tokens_decoder().values()
        ]
        probe = pa.array([" ".join([_PROBE_TEXT, *special_tokens, _PROBE_TEXT])])
        expected = self._encode_whole(probe)
        self.by_words = by_words and _encode_by_word(probe, self._encode_words).equals(
            expected
        )
        self._ignores_case = self._encode_whole(pc.ascii_lower(probe)).equals(expected)
        self._special_starts = {token.encode().lower()[0] for token in special_tokens}

    @classmethod
    def load(
        cls, file_name: str, folder: str | None = None, **options: bool | int
    ) -> Encoder:
        """Load a tokenizer JSON file from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
        return cls(read_tokenizer_json(file_name, folder), **options)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, without truncation. Null text produces an empty sequence."""
        if not self.by_words:
            return self._encode_whole(texts)
        if self._ignores_case:
            # Lowercasing reduces the number of distinct words, but special tokens are matched case-sensitively.
            lowercased = pc.ascii_lower(texts)
            if not any(
                first_byte in to_ragged_bytes(lowercased).values
                for first_byte in self._special_starts
            ):
                texts = lowercased
        return _encode_by_word(texts, self._recall_words)

    def __getstate__(self) -> dict:
        return {**vars(self), "_tokenizer": None, "_cache": None}

    def _loaded(self) -> Tokenizer:
        if self._tokenizer is None:
            # Each Spark task has one core, so tokenizer threads would only contend with other tasks.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
            self._tokenizer.encode_special_tokens = self._plain_specials
        return self._tokenizer

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        encodings = self._loaded().encode_batch_fast(
            to_python_strings(texts), add_special_tokens=False
        )
        return pa.array(
            [
                np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
                for encoding in encodings
            ],
            pa.binary(),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, batching those with leading whitespace and splitting their ids on the delimiter token."""
        has_leading_space = pc.or_(
            pc.starts_with(words, " "), pc.starts_with(words, "\n")
        )
        is_batchable = np.array(
            pc.and_not(has_leading_space, pc.match_substring(words, _DIVIDER.strip()))
        )
        batchable = words.filter(is_batchable)
        delimiter = self._encode_whole(pa.array([_DIVIDER]))[0].as_py()
        delimited = to_ragged_bytes(
            pc.binary_join_element_wise(batchable, _DIVIDER, b"")
        )
        texts = RaggedArray(
            delimited.values,
            np.append(delimited.offsets[::_WORDS_PER_TEXT], delimited.offsets[-1]),
        )
        ids = to_ragged_bytes(self._encode_whole(to_binary_array(texts))).values.view(
            TOKEN_ID_DTYPE
        )
        is_delimiter = np.isin(ids, np.frombuffer(delimiter, TOKEN_ID_DTYPE))
        if len(delimiter) != TOKEN_ID_DTYPE.itemsize or is_delimiter.sum() != len(
            batchable
        ):
            return self._encode_whole(words)
        word_ids = RaggedArray(ids, np.append(0, np.flatnonzero(is_delimiter))).where(
            ~is_delimiter
        )
        return _interleave_by_mask(
            is_batchable,
            to_binary_array(word_ids),
            self._encode_whole(words.filter(~is_batchable)),
        )

    def _recall_words(self, words: pa.Array) -> pa.Array:
        self._cache = self._cache or _WordCache(self._cached_words, self.largest_id)
        return self._cache.ids_of(words, self._encode_words)


class _WordCache:
    """A fixed-size, direct-mapped cache from short words to token ids. On a collision, the older entry is evicted."""

    KEY_BYTES, MAX_IDS = 24, 11

    def __init__(self, n_slots: int, max_id: int) -> None:
        self._n_slots = n_slots
        # Key layout: word bytes, zero padding, word length. Entry layout: token count, token ids.
        self._keys = self._table(self.KEY_BYTES // 8, np.dtype(np.uint64))
        self._entries = self._table(1 + self.MAX_IDS, np.min_scalar_type(max_id))

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of non-empty words, calling `encode` for cache misses."""
        word_bytes = to_ragged_bytes(words)
        keys = _pad_rows(word_bytes, self.KEY_BYTES)
        keys[:, -1] = np.minimum(word_bytes.sizes, self.KEY_BYTES)
        keys = keys.view(np.uint64)
        slots = (
            mix64(keys[:, 0] + mix64(keys[:, 1] + GOLDEN_GAMMA * keys[:, 2]))
            % self._n_slots
        ).view(np.int64)
        is_hit = (self._keys.take(slots, axis=0) == keys).all(axis=1)
        entries = self._entries.take(slots[is_hit], axis=0)
        cached_ids = RaggedArray.of_sizes(
            entries[:, 1:][np.arange(self.MAX_IDS) < entries[:, :1]].astype(
                TOKEN_ID_DTYPE
            ),
            entries[:, 0],
        )

        encoded = encode(words.filter(~is_hit))
        packed = to_ragged_bytes(encoded)
        new_ids = RaggedArray(
            packed.values.view(TOKEN_ID_DTYPE),
            packed.offsets // TOKEN_ID_DTYPE.itemsize,
        )
        cacheable = np.flatnonzero(
            (word_bytes.sizes[~is_hit] < self.KEY_BYTES)
            & (new_ids.sizes <= self.MAX_IDS)
        )
        new_slots, first_idx = np.unique(slots[~is_hit][cacheable], return_index=True)
        self._keys[new_slots] = keys[~is_hit][cacheable[first_idx]]
        self._entries[new_slots] = np.column_stack(
            [new_ids.sizes, _pad_rows(new_ids, self.MAX_IDS)]
        )[cacheable[first_idx]]
        return _interleave_by_mask(is_hit, to_binary_array(cached_ids), encoded)

    def _table(self, width: int, dtype: np.dtype) -> np.ndarray:
        """Allocate a zeroed table in regular pages. NumPy would request huge pages, which some VMs allocate slowly."""
        return np.frombuffer(
            bytearray(self._n_slots * width * dtype.itemsize), dtype
        ).reshape(-1, width)


def read_tokenizer_json(file_name: str, folder: str | None = None) -> str:
    """Read a tokenizer JSON file as text from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise SettingsError(
            "name the folder of the tokenizer files, or set TOKENIZER_DIR"
        )
    path = Path(folder, file_name)
    if not path.is_file():
        raise InputError(f"input not found: {path}")
    return path.read_text(encoding="utf-8")


def encode_text_column(
    spark: SparkSession, encoder: Encoder, text: Column | str
) -> Column:
    """Encode a text column to token ids. The encoder is broadcast, so executors do not need the tokenizer file."""
    encoder_bc = broadcast_object(spark, encoder)
    return make_text_udf(lambda texts: encoder_bc.value.encode(texts), "binary")(text)


def ids_to_bytes(*ids: int) -> bytes:
    """Pack token ids as little-endian uint32 bytes."""
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


def _encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Split texts into words, `encode` the distinct words, and concatenate the ids for each text."""
    text_bytes = to_ragged_bytes(texts)
    data = text_bytes.values
    space_idx = np.flatnonzero(data[:-1] == 0x20)
    punct_idx = (
        np.flatnonzero(
            np.logical_or.reduce([data[1:] == punct for punct in _PUNCTUATION])
        )
        + 1
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_idx[~_IS_WHITESPACE_LEAD_BYTE[data[space_idx + 1]]]] = True
    is_boundary[punct_idx[in_ascii_range(data[punct_idx - 1] | 0x20, "a", "z")]] = True
    is_boundary[1:-1] |= (data[1:] == 0x0A) & in_ascii_range(data[:-1], "!", "~")
    is_boundary[text_bytes.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = to_binary_array(RaggedArray(data, boundaries)).dictionary_encode()
    ids = to_ragged_bytes(encode(words.dictionary).take(words.indices))
    return to_binary_array(
        RaggedArray(
            ids.values, ids.offsets[np.searchsorted(boundaries, text_bytes.offsets)]
        )
    )


def _pad_rows(rows: RaggedArray, width: int) -> np.ndarray:
    """Truncate or zero-pad each row to `width` values."""
    windows = sliding_window_view(np.pad(rows.values, (0, width)), width)
    return windows[rows.offsets[:-1]] * np.tri(width + 1, width, -1, bool).take(
        np.minimum(rows.sizes, width), axis=0
    )


def _interleave_by_mask(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)
