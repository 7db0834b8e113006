"""Depth-limited most-significant-digit (MSD) radix sort of suffixes."""

import numpy as np

_DIGIT_BYTES = 8


def find_duplicate_suffixes(
    data: np.ndarray, starts: np.ndarray, is_group_start: np.ndarray, depth: int
) -> np.ndarray:
    """Return the `starts` of suffixes whose first `depth` bytes match another in the same group.

    `is_group_start` marks the first suffix of each group. Each pass sorts within groups by the next
    eight bytes and splits the groups where those bytes differ. Singleton groups cannot contain
    duplicates and are dropped. The result is ordered by group, then by suffix.
    """
    padded = np.concatenate([data, np.zeros(_DIGIT_BYTES, np.uint8)])
    digit_view = np.ndarray(len(data), ">u8", padded, strides=(1,))
    starts, is_group_start = _drop_singletons(starts, is_group_start)
    for offset in range(0, depth, _DIGIT_BYTES):
        excess_bits = 8 * max(offset + _DIGIT_BYTES - depth, 0)
        digits = digit_view[offset:][starts] >> np.uint64(excess_bits)
        splits = np.flatnonzero((digits[1:] != digits[:-1]) & ~is_group_start[1:])
        if len(splits):
            group_ids = np.cumsum(is_group_start, dtype=np.int32)
            needs_sort = np.zeros(group_ids[-1] + 1, dtype=bool)
            needs_sort[group_ids[splits]] = True
            to_sort = np.flatnonzero(needs_sort[group_ids])
            order = to_sort[np.lexsort((digits[to_sort], group_ids[to_sort]))]
            starts[to_sort], digits[to_sort] = starts[order], digits[order]
            is_group_start[1:] |= digits[1:] != digits[:-1]
            starts, is_group_start = _drop_singletons(starts, is_group_start)
    return starts


def _drop_singletons(
    starts: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    non_singleton = ~(is_group_start & np.roll(is_group_start, -1))
    return starts[non_singleton], is_group_start[non_singleton]
