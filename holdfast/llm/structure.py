"""Text structure counts used by the quality rules and the quality classifier."""

from __future__ import annotations

import numpy as np

from holdfast.llm.arrays import RaggedArray, factorize
from holdfast.llm.text import TokenizedText, hash_shingles

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)


def compute_structure_counts(tokenized: TokenizedText) -> dict[str, np.ndarray]:
    """Compute the `COUNT_COLUMNS` for each text.

    `word_chars` counts code points in words, and `n_symbols` counts characters in `SYMBOLS`. `n_lines` counts non-blank
    lines, and `n_dup_lines` those that duplicate an earlier line. `n_repeat_words` counts the words covered by any
    window of `REPEAT_WINDOW` words that occurs more than once in the text, including its first occurrence.
    """
    data = tokenized.bytes.values
    line_hashes = tokenized.line_hashes()
    return {
        "n_words": tokenized.counts,
        "word_chars": tokenized.count_bytes(tokenized.in_word & (data & 0xC0 != 0x80)),
        "n_symbols": tokenized.count_bytes(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
        ),
        "n_dup_lines": line_hashes.sizes - line_hashes.distinct()[0].sizes,
        "n_repeat_words": _count_repeated_words(tokenized.hashes()),
        "n_lines": line_hashes.sizes,
    }


def _count_repeated_words(word_hashes: RaggedArray) -> np.ndarray:
    windows = hash_shingles(word_hashes, REPEAT_WINDOW)
    _, window_ids = factorize(windows.values + windows.owners().astype(np.uint64))
    repeat_starts = RaggedArray.of_ranges(
        word_hashes.offsets[:-1], windows.sizes
    ).values[np.bincount(window_ids)[window_ids] > 1]
    is_covered = np.zeros(len(word_hashes.values), bool)
    for shift in range(REPEAT_WINDOW):
        is_covered[repeat_starts + shift] = True
    return word_hashes.holding(is_covered).reduce(np.add)
