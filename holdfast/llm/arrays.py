"""NumPy helpers for vectorised processing of document batches within a task."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

# SplitMix64 constants: the increment, then the two finaliser multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class RaggedArray:
    """An array of variable-length rows, where row i is `values[offsets[i]:offsets[i + 1]]`."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray) -> None:
        self.values = values
        self.offsets = offsets
        self.sizes = np.diff(offsets)

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_ranges(cls, starts: np.ndarray | int, sizes: np.ndarray) -> RaggedArray:
        """Build an array whose row i holds `sizes[i]` consecutive integers starting at `starts[i]`."""
        shifts = np.repeat(starts + sizes - np.cumsum(sizes), sizes)
        return cls.of_sizes(shifts + np.arange(len(shifts)), sizes)

    @classmethod
    def from_arrow(cls, list_array: pa.Array | pa.ChunkedArray) -> RaggedArray:
        list_array = (
            list_array.combine_chunks()
            if isinstance(list_array, pa.ChunkedArray)
            else list_array
        )
        return cls.of_sizes(
            list_array.flatten().to_numpy(), list_array.value_lengths().to_numpy()
        )

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def __len__(self) -> int:
        return len(self.sizes)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return an array with the same offsets and the given `values`."""
        return RaggedArray(values, self.offsets)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter each row to the values where `mask` is true."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def reduce(self, ufunc: np.ufunc) -> np.ndarray:
        """Reduce each row with `ufunc`, returning 0 for empty rows."""
        is_nonempty = self.sizes > 0
        reduced = ufunc.reduceat(self.values, self.offsets[:-1][is_nonempty])
        result = np.zeros((len(self), *reduced.shape[1:]), reduced.dtype)
        result[is_nonempty] = reduced
        return result

    def sorted(self) -> RaggedArray:
        """Return a copy with each row sorted in ascending order."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        return self.holding(values)

    def distinct(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within the row."""
        values = self.sorted().values
        is_run_start = run_start_mask(values)
        is_run_start[self.offsets[:-1][self.sizes > 0]] = True
        return self.holding(values).where(is_run_start), np.diff(
            np.flatnonzero(is_run_start), append=len(values)
        )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every input bit affects every output bit."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `values`, returning the index of one occurrence per distinct value and each value's code."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    unique_indices = np.empty(len(encoded.dictionary), np.intp)
    unique_indices[codes] = np.arange(len(codes))
    return unique_indices, codes


def lookup_indices(sorted_keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return each query hash's index in `sorted_keys`, or -1. A low-bit prefilter skips the search for most misses."""
    low_bit_mask = (1 << (8 * len(sorted_keys)).bit_length()) - 1
    bitmap = np.zeros(low_bit_mask + 1, bool)
    bitmap[sorted_keys.view(np.int64) & low_bit_mask] = True
    candidates = np.flatnonzero(bitmap[query_keys.view(np.int64) & low_bit_mask])
    positions = np.minimum(
        np.searchsorted(sorted_keys, query_keys[candidates]), len(sorted_keys) - 1
    )
    indices = np.full(len(query_keys), -1)
    indices[candidates] = np.where(
        sorted_keys[positions] == query_keys[candidates], positions, -1
    )
    return indices


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
