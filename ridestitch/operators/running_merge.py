"""Task-local step of pane firing: merge spans sequentially.

Each row either starts a session or merges with the sessions it overlaps. A short loop finds the
later row that each row's session is merged into, and NumPy then aggregates along those links.
"""

from bisect import bisect_left, bisect_right
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridestitch.operators.sessions import POINT_SCHEMA

NO_ROW = -1

_MERGE_FUNCTIONS = {
    "reach": np.minimum,
    "last_ts": np.maximum,
    "first_ts": np.minimum,
    "count_events": np.add,
    "begin": np.minimum,
    "end": np.maximum,
    "watermark": np.maximum,
}


class RunningMergeResult(NamedTuple):
    """For each input row, the resulting session state and the index of the row it is merged into."""

    sessions: pa.Table
    taken_by: np.ndarray


def compute_running_merge(
    summaries: pa.Table, bounds: np.ndarray
) -> RunningMergeResult:
    """Merge each group's live summaries in row order, leaving other columns unchanged."""
    merge_targets = _find_merge_targets(summaries, bounds)
    # Encode point structs as sort ranks so that NumPy can aggregate them.
    sort_indices = {name: _sort_indices(summaries[name]) for name in ("begin", "end")}
    values = {
        name: (
            np.argsort(sort_indices[name])
            if name in sort_indices
            else summaries[name].to_numpy().copy()
        )
        for name in _MERGE_FUNCTIONS
    }
    _propagate_values(values, merge_targets)
    for name, merged in values.items():
        column = (
            summaries[name].take(sort_indices[name][merged])
            if name in sort_indices
            else pa.array(merged)
        )
        summaries = summaries.set_column(
            summaries.column_names.index(name), name, column
        )
    return RunningMergeResult(summaries, merge_targets)


def _find_merge_targets(summaries: pa.Table, bounds: np.ndarray) -> np.ndarray:
    reach, last_ts = (
        summaries[name].to_numpy().tolist() for name in ("reach", "last_ts")
    )
    get_reach = reach.__getitem__
    get_last_ts = last_ts.__getitem__
    merge_targets = [NO_ROW] * len(summaries)
    for start, stop in pairwise(bounds.tolist()):
        # Index of each session's latest row, ordered by event time.
        latest_rows: list[int] = []
        for row in range(start, stop):
            low = bisect_right(latest_rows, reach[row], key=get_last_ts)
            high = bisect_left(latest_rows, last_ts[row], low, key=get_reach)
            for prev in latest_rows[low:high]:
                merge_targets[prev] = row
                reach[row], last_ts[row] = min(reach[row], reach[prev]), max(
                    last_ts[row], last_ts[prev]
                )
            latest_rows[low:high] = [row]
    return np.array(merge_targets)


def _propagate_values(values: dict[str, np.ndarray], merge_targets: np.ndarray) -> None:
    """Merge each row's values into all downstream rows in place, using pointer doubling."""
    pointers = merge_targets.copy()
    active_rows = np.flatnonzero(pointers != NO_ROW)
    while len(active_rows):
        targets = pointers[active_rows]
        for name, merge_fn in _MERGE_FUNCTIONS.items():
            merge_fn.at(values[name], targets, values[name][active_rows])
        pointers[active_rows] = pointers[targets]
        active_rows = active_rows[pointers[active_rows] != NO_ROW]


def _sort_indices(points: pa.ChunkedArray) -> np.ndarray:
    sort_keys = [(name, "ascending") for name in POINT_SCHEMA.names]
    return pc.sort_indices(pa.Table.from_struct_array(points), sort_keys).to_numpy()
