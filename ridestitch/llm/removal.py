"""Merge intervals into maximal spans and remove those spans from documents."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestitch.llm.arrays import list_column, parent_indices, run_bounds
from ridestitch.operators.groups import map_groups

SPANS_TYPE = "array<struct<start: int, end: int>>"
"""Sorted, non-overlapping, half-open spans."""

SPANS_BY_KEY_SCHEMA = f"key binary, spans {SPANS_TYPE}"


def merge_spans(stretches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent (key, start, length) intervals into (key, spans) rows."""
    return map_groups(stretches, ["key"], [], _merge_by_key, SPANS_BY_KEY_SCHEMA)


def span_table(
    keys: pa.Array,
    doc_indices: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray | int,
) -> pa.Table:
    """Build a (key, spans) table; the task-local equivalent of `merge_spans`.

    Interval i belongs to `keys[doc_indices[i]]`. Every key must have at least one interval.
    """
    doc_indices, starts, ends = merge(doc_indices, starts, lengths)
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.table({"key": keys, "spans": list_column(spans, run_bounds(doc_indices))})


def merge(
    group_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> list[np.ndarray]:
    """Merge overlapping or adjacent intervals per group; return group ids, starts and ends."""
    packed_starts = (group_ids.astype(np.int64) << 32) + starts
    order = np.argsort(packed_starts)
    packed_starts, max_ends = packed_starts[order], np.maximum.accumulate(
        (packed_starts + lengths)[order]
    )
    is_span_start = np.ones(len(packed_starts), dtype=bool)
    is_span_start[1:] = packed_starts[1:] > max_ends[:-1]
    packed_starts = packed_starts[is_span_start]
    packed_ends = max_ends[np.roll(is_span_start, -1)]
    return [
        packed_starts >> 32,
        packed_starts.astype(np.int32),
        packed_ends.astype(np.int32),
    ]


def spans_or_empty(spans: Column) -> Column:
    """Replace a null span array with an empty array."""
    return F.coalesce(spans, F.array().cast(SPANS_TYPE))


def total_length(spans: Column) -> Column:
    """Return the sum of the span lengths."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def split_around_spans(text: bytes, spans: Iterable[tuple[int, int]]) -> list[bytes]:
    """Return the parts of `text` before, between and after the spans."""
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return [text[start:end] for start, end in zip(offsets[::2], offsets[1::2])]


def zip_with_spans(
    texts: pa.Array, spans: pa.Array
) -> Iterable[tuple[bytes, list[tuple[int, int]]]]:
    """Yield each text as UTF-8 bytes, with its spans as (start, end) pairs."""
    for text, doc_spans in zip(
        texts.cast(pa.large_binary()).to_pylist(), spans.to_pylist()
    ):
        yield text or b"", [(span["start"], span["end"]) for span in doc_spans]


def bytes_outside(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return the UTF-8 bytes of each text with its spans removed."""
    parts = (
        split_around_spans(text, doc_spans)
        for text, doc_spans in zip_with_spans(texts, spans)
    )
    return pa.array(map(b"".join, parts), pa.binary())


def text_outside(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text with its byte spans removed, also dropping partially covered characters."""
    parts = (
        split_around_spans(text, doc_spans)
        for text, doc_spans in zip_with_spans(texts, spans)
    )
    decoded = [
        "".join(part.decode(errors="ignore") for part in doc_parts)
        for doc_parts in parts
    ]
    return pa.array(decoded, pa.string())


def _merge_by_key(stretches: pa.Table, bounds: np.ndarray) -> pa.Table:
    starts = stretches["start"].to_numpy()
    lengths = stretches["length"].to_numpy()
    return span_table(
        stretches["key"].take(bounds[:-1]), parent_indices(bounds), starts, lengths
    )
