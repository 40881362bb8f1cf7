"""NumPy helpers for hashing and ragged arrays, which are stored as values plus n + 1 offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_GOLDEN_RATIO_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed uint64 values with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_ranges(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a rolling hash of each ``hashes[start:end]`` range, in constant time per range."""
    powers = np.cumprod(np.full(len(hashes), GOLDEN_RATIO_64))
    inverse_powers = np.cumprod(np.full(len(hashes) + 1, _GOLDEN_RATIO_INVERSE))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to offsets."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group ID of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group ID and index within its group."""
    offsets = sizes_to_offsets(sizes)
    group_ids = offsets_to_group_ids(offsets)
    return group_ids, np.arange(offsets[-1]) - offsets[group_ids]


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each group in a ragged array of integers or booleans. Empty groups sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def first_occurrence_mask(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each hash within its group."""
    is_first = np.zeros(len(hashes), bool)
    is_first[np.unique(hashes + mix64(group_ids), return_index=True)[1]] = True
    return is_first


def iter_group_slices(
    offsets: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Iterate over ranges of whole groups, each containing about ``target_size`` values."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // target_size, prepend=-1))
    return pairwise([*starts.tolist(), len(offsets) - 1])


def to_list_array(
    values: np.ndarray | pa.Array, group_ids: np.ndarray, num_groups: int
) -> pa.Array:
    """Collect values into ``num_groups`` Arrow lists. The input must be sorted by group ID."""
    offsets = np.searchsorted(group_ids, np.arange(num_groups + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def pack(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to one Arrow binary value per group, without copying the data."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack(values: pa.Array, dtype: type = np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Convert Arrow string or binary values to a ragged ``dtype`` array. Nulls become empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    items = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return items, (offsets - offsets[0]) // items.itemsize


def compress_zero_bytes(
    rows: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Compress each group of 64-bit integer rows into a bitmap and the nonzero bytes it marks."""
    data = rows.ravel().view(np.uint8)
    is_nonzero = data != 0
    bitmaps = np.packbits(is_nonzero)
    bounds = offsets * rows.shape[1]
    return pack(bitmaps, bounds), pack(
        data[is_nonzero], sizes_to_offsets(np.bitwise_count(bitmaps))[bounds]
    )


def decompress_zero_bytes(
    bitmaps: pa.Array, nonzero_bytes: pa.Array, width: int
) -> np.ndarray:
    """Restore rows of ``width`` integers from any groups produced by ``compress_zero_bytes``."""
    data = np.unpackbits(unpack(bitmaps)[0])
    data[np.flatnonzero(data.view(bool))] = unpack(nonzero_bytes)[0]
    return data.view(np.int64).reshape(-1, width)


def release_unused_memory() -> None:
    """Release unused memory from Arrow's memory pools to the operating system."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
