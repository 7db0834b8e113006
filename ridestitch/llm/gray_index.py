"""A hierarchical index for Hamming distance search, based on Tang et al., EDBT 2015.

Fingerprints are sorted by Gray code rank, so adjacent ones share many bits. Each tree node stores
the bits common to its children. If the common bits of two nodes already differ by more than the
search radius, no pair of their descendants can match and the search prunes that pair of subtrees.
"""

from typing import NamedTuple

import numpy as np

from ridestitch.llm import arrays
from ridestitch.operators.components import min_reachable_nodes

_FAN_OUT = 4
_PAIR_BATCH_SIZE = 1 << 14
_MIXED = -1


class _Level(NamedTuple):
    """One tree level: each subtree's always-set and always-clear bit masks, and child bounds."""

    ones: np.ndarray
    zeros: np.ndarray
    child_bounds: np.ndarray | None

    def differences(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a lower bound on the Hamming distance between fingerprints in the two subtrees."""
        diff_bits = (self.ones[left] & self.zeros[right]) | (
            self.zeros[left] & self.ones[right]
        )
        return np.bitwise_count(diff_bits)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each uint64 value in the reflected binary (Gray) code."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """An index of uint64 fingerprints with one tree per cell. Searches never cross cells."""

    def __init__(self, fingerprints: np.ndarray, cells: np.ndarray) -> None:
        order = np.lexsort((gray_rank(fingerprints), cells))
        self.fingerprints = fingerprints[order]
        cells = cells[order]
        self._levels = [_Level(self.fingerprints, ~self.fingerprints, None)]
        while not arrays.run_start_mask(cells).all():
            sizes = np.diff(arrays.run_bounds(cells))
            starts = np.flatnonzero(
                arrays.concat_ranges(np.zeros_like(sizes), sizes) % _FAN_OUT == 0
            )
            child_level = self._levels[-1]
            ones, zeros = (
                np.bitwise_and.reduceat(bits, starts) for bits in child_level[:2]
            )
            self._levels.append(_Level(ones, zeros, np.append(starts, len(cells))))
            cells = cells[starts]

    def representatives(self, radius: int) -> np.ndarray:
        """Map each of `self.fingerprints` to the first fingerprint in its connected component.

        Fingerprints are connected if their Hamming distance is at most `radius`. Node pairs are
        traversed depth-first in bounded batches. Pairs already entirely in one component are also
        pruned, which avoids an all-pairs comparison in dense clusters.
        """
        labels = np.arange(len(self.fingerprints))
        components = self._components(labels)
        root_nodes = np.arange(len(self._levels[-1].ones))
        stack = [(len(self._levels) - 1, root_nodes, root_nodes)]
        while stack:
            height, left, right = stack.pop()
            node_labels = components[height]
            is_unmerged = (node_labels[left] == _MIXED) | (
                node_labels[left] != node_labels[right]
            )
            left = left[is_unmerged]
            right = right[is_unmerged]
            if height:
                left, right = self._close_children(height, left, right, radius)
                for start in range(0, len(left), _PAIR_BATCH_SIZE):
                    batch = slice(start, start + _PAIR_BATCH_SIZE)
                    stack.append((height - 1, left[batch], right[batch]))
            elif len(left):
                labels = min_reachable_nodes(len(labels), labels[left], labels[right])[
                    labels
                ]
                components = self._components(labels)
        return self.fingerprints[labels]

    def _close_children(
        self,
        height: int,
        left_parent: np.ndarray,
        right_parent: np.ndarray,
        radius: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        bounds = self._levels[height].child_bounds
        offsets = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
        left = bounds[left_parent, None] + offsets[0]
        right = bounds[right_parent, None] + offsets[1]
        is_valid = (
            (left < bounds[left_parent + 1, None])
            & (right < bounds[right_parent + 1, None])
            & (left <= right)
        )
        left, right = left[is_valid], right[is_valid]
        within_radius = self._levels[height - 1].differences(left, right) <= radius
        return left[within_radius], right[within_radius]

    def _components(self, labels: np.ndarray) -> list[np.ndarray]:
        """Return each node's component label by level, or _MIXED if its subtree spans several."""
        components = [labels]
        for level in self._levels[1:]:
            min_labels = np.minimum.reduceat(components[-1], level.child_bounds[:-1])
            max_labels = np.maximum.reduceat(components[-1], level.child_bounds[:-1])
            components.append(np.where(min_labels == max_labels, min_labels, _MIXED))
        return components
