"""Vectorized helpers for ragged arrays: variable-length sequences concatenated into one flat NumPy array."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sequence_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_sequence(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each element within its sequence."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is several times faster here than hash-based `np.unique`."""
    values = np.sort(values)
    return values[find_run_offsets(values)[:-1]]


class HashIndex:
    """Static index of uniformly distributed 64-bit keys. A bitmap of their low bits filters out most misses."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys, kind="stable")
        self._keys = keys[self._order]
        self._mask = 2 ** min(len(keys).bit_length() + 6, 24) - 1
        self._occupied = np.zeros(self._mask + 1, bool)
        self._occupied[keys.view(np.int64) & self._mask] = True

    def matches(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe indices and key indices of all matching pairs, in probe order."""
        candidates, starts, counts = self._runs(probes)
        return (
            np.repeat(candidates, counts),
            self._order[
                np.repeat(starts, counts)
                + positions_in_sequence(lengths_to_offsets(counts))
            ],
        )

    def count(self, probes: np.ndarray) -> int:
        """Count the pairs that `matches` would return, without materializing them."""
        return int(self._runs(probes)[2].sum())

    def _runs(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        candidates = np.flatnonzero(self._occupied[probes.view(np.int64) & self._mask])
        starts, ends = (
            np.searchsorted(self._keys, probes[candidates], side)
            for side in ("left", "right")
        )
        return candidates, starts, ends - starts
