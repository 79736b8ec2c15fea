"""NumPy helpers for ragged arrays: flat values split into segments by ascending ``offsets``."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each segment. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def segment_unique(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the new values and offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = change_mask(values)
    is_first[offsets[offsets < len(values)]] = True
    unique_indices = np.flatnonzero(is_first)
    return values[unique_indices], np.searchsorted(unique_indices, offsets)


def chunk_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into consecutive slices that exceed the budget by at most their last item."""
    starts = np.flatnonzero(change_mask(lengths_to_offsets(costs)[:-1] // budget))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(costs)])
    )


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that fits them all."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, which must not contain nulls."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values, lengths_to_offsets(lists.value_lengths().to_numpy())


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


class HashIndex:
    """Index over sorted, distinct 64-bit hashes for vectorized lookups in roughly O(1) each."""

    def __init__(self, keys: np.ndarray):
        bits = min(len(keys).bit_length() + 3, 22)
        self._shift = np.uint64(64 - bits)
        bucket_lower_bounds = np.arange(1 << bits, dtype=np.uint64) << self._shift
        self._first = np.searchsorted(keys, bucket_lower_bounds).astype(np.int32)
        self._keys = np.append(keys, ~np.uint64(0))

    def __len__(self) -> int:
        return len(self._keys) - 1

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash in the keys, or ``len(self)`` if it is not found."""
        indices = self._first.take((hashes >> self._shift).view(np.int64)).astype(
            np.int64
        )
        pending = np.flatnonzero(self._keys.take(indices) < hashes)
        while len(pending):
            indices[pending] += 1
            pending = pending[self._keys[indices[pending]] < hashes[pending]]
        return np.where(self._keys.take(indices) == hashes, indices, len(self))

    def matches(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hashes that match a key, and the indices of those keys."""
        key_indices = self.find(hashes)
        matched = np.flatnonzero(key_indices < len(self))
        return matched, key_indices[matched]
