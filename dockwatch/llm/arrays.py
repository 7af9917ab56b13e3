"""NumPy utilities: hashing, ragged arrays and a vectorised hash table."""

import numpy as np
import pyarrow as pa

# The odd multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` hashes, indexed by its start position."""
    if len(hashes) < window_size:
        return hashes[:0]
    window_hashes, width = hashes, 1
    for bit in f"{window_size:b}"[1:]:
        window_hashes = (
            window_hashes[:-width] * np.uint64(pow(int(GOLDEN_GAMMA), width, 2**64))
            + window_hashes[width:]
        )
        width *= 2
        if bit == "1":
            window_hashes = window_hashes[:-1] * GOLDEN_GAMMA + hashes[width:]
            width += 1
    return mix64(window_hashes)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values. For hashes, sorting is much faster than ``numpy.unique``."""
    sorted_values = np.sort(values, axis=None)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each of the consecutive segments that make up ``values``. Empty segments sum to zero."""
    is_nonempty = offsets[1:] > offsets[:-1]
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty])
    sums = np.zeros(len(is_nonempty), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open intervals. Adjacent intervals are not merged."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = starts[1:] >= max_ends[:-1]
    return starts[is_group_start], max_ends[np.roll(is_group_start, -1)]


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return an Arrow list array's flattened values and offsets, treating null lists as empty."""
    sizes = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(column: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class HashIndex:
    """Vectorised hash table mapping up to ``capacity`` distinct 64-bit keys to sequential IDs."""

    def __init__(self, keys: np.ndarray, capacity: int = 0):
        self.size = 0
        self.missing = max(len(keys), capacity)
        bits = max(2, (3 * self.missing).bit_length())
        self._shift = np.uint64(64 - bits)
        self._keys = np.zeros(self.missing + 1, np.uint64)
        self._slots = np.full(1 << bits, self.missing, np.int32)
        self.add(keys)

    def add(self, keys: np.ndarray) -> None:
        """Insert keys and assign them the next IDs. The keys must not already be in the index."""
        pending_ids = np.arange(self.size, self.size + len(keys), dtype=np.int32)
        self._keys[pending_ids], slots = keys, self._home(keys)
        self.size += len(keys)
        while len(pending_ids):
            is_free = self._slots[slots] == self.missing
            self._slots[slots[is_free]] = pending_ids[is_free]
            is_collision = self._slots[slots] != pending_ids
            pending_ids = pending_ids[is_collision]
            slots = (slots[is_collision] + 1) % len(self._slots)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys * GOLDEN_GAMMA >> self._shift).view(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's ID, or the ``missing`` sentinel (equal to the capacity) if absent."""
        slots = self._home(keys)
        ids = self._slots.take(slots).astype(np.int64)
        unresolved = np.flatnonzero(
            (self._keys.take(ids) != keys) & (ids != self.missing)
        )
        slots = slots[unresolved]
        while len(unresolved):
            slots = (slots + 1) % len(self._slots)
            ids[unresolved] = probed_ids = self._slots[slots]
            is_collision = (self._keys[probed_ids] != keys[unresolved]) & (
                probed_ids != self.missing
            )
            unresolved = unresolved[is_collision]
            slots = slots[is_collision]
        return ids
