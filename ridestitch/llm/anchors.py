"""Split texts into runs of byte windows so that identical windows fall in runs with equal anchors.

A window's anchor is its minimizer (Roberts et al., 2004): the minimum hash of its fixed-length
substrings. It depends only on the window's bytes, and adjacent windows usually share it.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ridestitch.llm import arrays

MAX_RUN_WINDOWS = 256

_HASH_BASE = 0x9E3779B97F4A7C15
_TILE_SIZE = 1 << 15


class Runs(NamedTuple):
    """Run i covers `length[i]` bytes at offset `start[i]` of text `text[i]`.

    `recurs` is true if the anchor occurs at multiple positions, so windows may repeat in the run.
    """

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def find_anchored_runs(texts: pa.Array, width: int, anchor_width: int) -> Runs:
    """Assign each `width`-byte window to exactly one run of at most MAX_RUN_WINDOWS windows."""
    data, bounds = arrays.flat_bytes(texts)
    change_points, positions, anchors = _minimizers(data, width, anchor_width)
    limits = bounds[1:] - width + 1

    starts = np.sort(np.concatenate([change_points, bounds[:-1][limits > bounds[:-1]]]))
    text_idx = np.searchsorted(bounds, starts, side="right") - 1
    is_valid = (starts < limits[text_idx]) & arrays.run_start_mask(starts)
    starts = starts[is_valid]
    text_idx = text_idx[is_valid]
    ends = np.minimum(np.append(starts[1:], len(data)), limits[text_idx])
    change_idx = np.searchsorted(change_points, starts, side="right") - 1
    positions = positions[change_idx]
    anchors = anchors[change_idx]

    run_bounds = arrays.run_bounds(text_idx, anchors)
    num_splits = -(
        -(ends[run_bounds[1:] - 1] - starts[run_bounds[:-1]]) // MAX_RUN_WINDOWS
    )
    first = np.repeat(run_bounds[:-1], num_splits)
    last = np.repeat(run_bounds[1:] - 1, num_splits)
    run_starts = starts[first] + MAX_RUN_WINDOWS * arrays.concat_ranges(
        np.zeros_like(num_splits), num_splits
    )
    num_windows = np.minimum(ends[last] - run_starts, MAX_RUN_WINDOWS)
    return Runs(
        text=text_idx[first],
        start=(run_starts - bounds[text_idx[first]]).astype(np.int32),
        length=(num_windows + width - 1).astype(np.int32),
        anchor=anchors[first],
        recurs=positions[first] != positions[last],
    )


def _minimizers(data: np.ndarray, width: int, anchor_width: int) -> np.ndarray:
    """Return three rows: the window offsets where the anchor changes, its position, and its hash.

    Data is processed in tiles that fit in the CPU cache. Each hash's low bits are replaced with its
    offset in the tile, so a single minimum finds both and breaks ties by leftmost position.
    """
    rolling_hash = arrays.RollingHash(_HASH_BASE)
    offsets = np.arange(_TILE_SIZE + width, dtype=np.uint64)
    offset_mask = np.uint64((1 << len(offsets).bit_length()) - 1)
    results = [np.empty((3, 0), np.int64)]
    for tile in range(0, len(data) - width + 1, _TILE_SIZE):
        hashes = rolling_hash(data[tile : tile + _TILE_SIZE + width - 1], anchor_width)
        packed = (hashes & ~offset_mask) | offsets[: len(hashes)]
        minima = _sliding_minimum(packed, width - anchor_width + 1)
        change_points = np.flatnonzero(arrays.run_start_mask(minima))
        positions = (minima[change_points] & offset_mask).astype(np.int64)
        results.append(
            np.stack(
                [
                    change_points + tile,
                    positions + tile,
                    hashes[positions].view(np.int64),
                ]
            )
        )
    return np.concatenate(results, axis=1)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
