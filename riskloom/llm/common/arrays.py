"""NumPy building blocks for work inside a task."""

from collections.abc import Iterator

import numpy as np

# The multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Map unsigned 64-bit integers one-to-one to evenly spread hashes."""
    values = values + GOLDEN_RATIO_64
    values ^= values >> 30
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """The stable ascending order of evenly spread hashes.

    Sorting values is several times quicker than sorting positions, so the positions take the place of the
    lowest bits. Hashes that differ in those alone are put right afterwards.
    """
    low_bits = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~low_bits
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= low_bits
    order = packed.view(np.int64)
    lined_up = hashes.take(order)
    return (
        order[np.argsort(lined_up, kind="stable")]
        if (lined_up[1:] < lined_up[:-1]).any()
        else order
    )


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where pieces of these lengths begin when laid end to end, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For pieces laid end to end, the number of the piece at every position."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + length)``, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which any of the columns differs from the position before."""
    changes = np.zeros(len(columns[0]), bool)
    changes[:1] = True
    for column in columns:
        changes[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changes)


def sum_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each piece along the first axis; 0 for an empty one."""
    sums = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    filled = lengths > 0
    sums[filled] = np.add.reduceat(values, lengths_to_offsets(lengths)[:-1][filled])
    return sums


def slice_by_cost(costs, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices that cost at most ``limit``, or hold a single dearer element."""
    spent, start = lengths_to_offsets(costs), 0
    while start < len(costs):
        stop = max(
            int(np.searchsorted(spent, spent[start] + limit, "right")) - 1, start + 1
        )
        yield slice(start, stop)
        start = stop


class SortedHashes:
    """An ascending array of distinct hashes, searched through a directory of their leading bits."""

    def __init__(self, hashes: np.ndarray):
        bits = len(hashes).bit_length() + 1
        self._shift = 64 - bits
        self._guarded = np.append(hashes, np.uint64(2**64 - 1))
        occupancy = np.bincount(
            (hashes >> self._shift).view(np.int64), minlength=1 << bits
        )
        self._directory = lengths_to_offsets(occupancy).astype(np.int32)

    def __len__(self) -> int:
        return len(self._guarded) - 1

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The position of each wanted hash, or -1."""
        places = self._directory[(wanted >> self._shift).view(np.int64)].astype(
            np.int64
        )
        seen = self._guarded[places]
        behind = np.flatnonzero(seen < wanted)
        while len(behind):
            places[behind] += 1
            seen[behind] = self._guarded[places[behind]]
            behind = behind[seen[behind] < wanted[behind]]
        return np.where((seen == wanted) & (places < len(self)), places, -1)
