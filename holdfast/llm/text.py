"""Vectorised tokenization and hashing of words, lines and shingles over batches of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.llm.arrays import GOLDEN_GAMMA, RaggedArray, run_start_mask, mix64
from holdfast.llm.memory import release_freed_memory

# Process texts in slices of about this size, so task memory scales with the longest text rather than the batch size.
SLICE_BYTES = 1 << 20


class TokenizedText:
    """The UTF-8 bytes of a batch of texts, split into words on ASCII whitespace (space and 0x09 to 0x0D).

    Null text is treated as empty. A line feed is appended to every text, so no word or line spans two texts.
    """

    def __init__(self, texts: pa.Array) -> None:
        empty = pa.scalar(b"", pa.large_binary())
        line_feed = pa.scalar(b"\n", pa.large_binary())
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, line_feed
        )
        self.bytes = to_ragged_bytes(terminated)
        data = self.bytes.values
        self.in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.bytes.offsets)
        self.counts = np.diff(self.offsets)

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return self.bytes.holding(mask).reduce(np.add)

    def hashes(self, fold_case: bool = False) -> RaggedArray:
        """Return a 64-bit hash of each word. With `fold_case`, ASCII letters are lowercased first."""
        data = self.bytes.values
        if fold_case:
            data = data + in_ascii_range(data, "A", "Z") * np.uint8(0x20)
        return RaggedArray(_hash_spans(data, self.starts, self.ends), self.offsets)

    def stem_hashes(self, n_bytes: int) -> np.ndarray:
        """Return a 64-bit hash of each word's first `n_bytes`, distinct from whole-word hashes; 0 for shorter words."""
        stems = np.zeros(len(self.starts), np.uint64)
        eligible_idx = np.flatnonzero(self.ends - self.starts >= n_bytes)
        starts = self.starts[eligible_idx]
        stems[eligible_idx] = (
            _hash_spans(self.bytes.values, starts, starts + n_bytes) + GOLDEN_GAMMA
        )
        return stems

    def line_hashes(self) -> RaggedArray:
        """Return a 64-bit hash of each non-blank line."""
        ends = np.flatnonzero(self.bytes.values == 0x0A)
        starts = np.concatenate([[0], ends + 1])[:-1]
        has_word = np.searchsorted(self.starts, ends) > np.searchsorted(
            self.starts, starts
        )
        starts, ends = starts[has_word], ends[has_word]
        return RaggedArray(
            _hash_spans(self.bytes.values, starts, ends),
            np.searchsorted(starts, self.bytes.offsets),
        )


def hash_shingles(word_hashes: RaggedArray, width: int) -> RaggedArray:
    """Return a 64-bit hash of each window of `width` words. A shorter text yields one shingle, or none if it is blank."""
    padding = width - 1
    padded = np.zeros(
        len(word_hashes.values) + padding * (len(word_hashes) + 1), np.uint64
    )
    padded[np.arange(len(word_hashes.values)) + padding * word_hashes.owners()] = (
        word_hashes.values
    )
    rolling_hashes = padded[: len(padded) - padding].copy()
    for shift in range(1, width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    counts = np.maximum(word_hashes.sizes - padding, word_hashes.sizes > 0)
    positions = RaggedArray.of_ranges(
        word_hashes.offsets[:-1] + padding * np.arange(len(word_hashes)), counts
    )
    return positions.holding(mix64(rolling_hashes[positions.values]))


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's distinct shingle hashes, ignoring ASCII case."""
    return hash_shingles(TokenizedText(texts).hashes(fold_case=True), width).distinct()[
        0
    ]


def in_ascii_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes between two ASCII characters, inclusive."""
    return (data >= ord(first)) & (data <= ord(last))


def to_ragged_bytes(values: pa.Array) -> RaggedArray:
    """Convert a string or binary array to a ragged array of bytes. Nulls become empty rows."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(rows: RaggedArray) -> pa.Array:
    """Convert each row to a single binary value; the inverse of `to_ragged_bytes`."""
    buffers = [
        None,
        pa.py_buffer(rows.offsets * rows.values.itemsize),
        pa.py_buffer(rows.values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(rows), buffers).cast(
        pa.binary()
    )


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose `text` column exceeds `n_bytes` by at most one text."""
    for batch in batches:
        for start, end in _slice_bounds(batch["text"], n_bytes):
            yield batch[start:end]


def group_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Group consecutive batches into blocks, yielding each block once it reaches `n_bytes`, and then any remainder."""
    block, size = [], 0
    for batch in batches:
        block.append(batch)
        size += batch.nbytes
        if size >= n_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `kernel` on size-bounded slices of a text column and any columns after it."""
    # Each task gets its own copy of this flag.
    is_first_batch = True

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        nonlocal is_first_batch
        if is_first_batch:
            release_freed_memory()
            is_first_batch = False
        bounds = _slice_bounds(columns[0], SLICE_BYTES)
        return pa.concat_arrays(
            [
                kernel(*(column[start:end] for column in columns))
                for start, end in bounds
            ]
        )

    # Kernels are deterministic, but marking the UDF nondeterministic stops Spark re-running it per filter on its result.
    return F.arrow_udf(apply_kernel, return_type).asNondeterministic()


def _slice_bounds(texts: pa.Array, n_bytes: int) -> Iterator[tuple[int, int]]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(run_start_mask((np.cumsum(sizes) - sizes) // n_bytes))
    return pairwise([*starts.tolist(), len(texts)])


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash non-empty byte spans in 8-byte chunks, mixing each chunk with the remaining length and summing the results."""
    uint64_windows = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )

    def hash_chunks(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        n_remaining = n_remaining.view(np.uint64)
        return mix64(
            mix64(uint64_windows[positions] << (64 - 8 * np.minimum(n_remaining, 8)))
            + n_remaining * GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, ends - starts)
    long_spans = np.flatnonzero(ends - starts > 8)
    extra_chunks = RaggedArray.of_ranges(
        1, (ends[long_spans] - starts[long_spans] - 1) >> 3
    )
    span_idx = np.repeat(long_spans, extra_chunks.sizes)
    positions = starts[span_idx] + 8 * extra_chunks.values
    hashes[long_spans] += extra_chunks.holding(
        hash_chunks(positions, ends[span_idx] - positions)
    ).reduce(np.add)
    return hashes
