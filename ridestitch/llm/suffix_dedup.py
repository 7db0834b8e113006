"""Exact substring deduplication, using a suffix sort limited to the minimum match length.

Partitioning suffixes by their first digit would shuffle the corpus once per byte of sort depth.
Instead, they are partitioned by anchor. Identical windows always share an anchor and adjacent ones
usually do, so one text segment covers dozens of suffixes. Tasks radix-sort each anchor's suffixes
by their raw bytes. Hashes are only used for partitioning, so the result is exact.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestitch.llm import arrays
from ridestitch.llm.anchors import MAX_RUN_WINDOWS, find_anchored_runs
from ridestitch.llm.documents import document_key, join_results
from ridestitch.llm.execution import (
    Store,
    batch_udf,
    lasting,
    map_each_batch,
    working_tables,
)
from ridestitch.llm.radix_sort import find_duplicate_suffixes
from ridestitch.llm.removal import (
    bytes_outside,
    merge,
    merge_spans,
    spans_or_empty,
    text_outside,
    total_length,
)
from ridestitch.operators.groups import map_groups

_NARROWING_FACTOR = 5


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, pieces_per_sort: int = 32 * MAX_RUN_WINDOWS
) -> DataFrame:
    """Remove every substring of at least `min_bytes` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including overlapping ones within a document. Matches never cross
    document boundaries. Each row counts as a document, so duplicate rows match each other. Null
    texts and texts shorter than `min_bytes` have nothing removed. `pieces_per_sort` limits task
    memory and does not affect the result.

    Adds `removed` (maximal half-open byte spans), `n_bytes`, `n_removed`, `kept_bytes`, and
    `kept_text`, which also drops any character partially covered by a span.
    """
    if min_bytes < 1:
        raise ValueError("a repeated string has at least one byte")
    spark, key = docs.sparkSession, document_key()
    texts = docs.select(key.alias("owner"), F.col("text").cast("binary").alias("bytes"))
    n_candidates = max(2 * min_bytes // 3, 1)
    with working_tables(spark, "suffix-dedup") as store:
        sorter = _SuffixSorter(min_bytes, pieces_per_sort, store)
        repeats = sorter.repeats(
            sorter.pieces_with_company(texts, n_candidates), n_candidates
        )
        spans = lasting(
            merge_spans(repeats.withColumnRenamed("owner", "key").distinct())
        )
    annotated = join_results(
        docs, key, spans, lambda result: {"removed": spans_or_empty(result["spans"])}
    )
    return annotated.withColumns(
        {
            "n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"),
            "n_removed": total_length(F.col("removed")),
            "kept_bytes": batch_udf(spark, bytes_outside, "binary")("text", "removed"),
            "kept_text": batch_udf(spark, text_outside, "string")("text", "removed"),
        }
    )


class _SuffixSorter:
    """Runs the Spark passes of the distributed suffix sort.

    A segment (or piece) is a row (owner, start, anchor, bytes) holding the bytes and source
    location of a run of windows. `n_candidates` is the number of anchor candidates per window.
    """

    def __init__(self, depth: int, pieces_per_sort: int, store: Store) -> None:
        self._depth = depth
        self._pieces_per_sort = pieces_per_sort
        self._store = store

    def pieces_with_company(self, texts: DataFrame, n_candidates: int) -> DataFrame:
        """Return the segments of `texts` (owner, bytes) whose anchor occurs more than once.

        Other segments cannot contain a repeated window, so their bytes need not be shuffled.
        """
        runs = self._store(
            map_each_batch(
                texts,
                partial(_list_runs, self._depth, self._depth - n_candidates + 1),
                "owner binary, start int, length int, anchor long, recurs boolean",
            )
        )
        counts = runs.groupBy("anchor").agg(
            F.sum(1 + F.col("recurs").cast("int")).alias("places")
        )
        repeated_anchors = self._store(counts.filter("places > 1").select("anchor"))
        candidate_runs = self._store(
            runs.join(repeated_anchors, "anchor")
            .groupBy("owner")
            .agg(
                F.sort_array(
                    F.collect_set(F.struct("start", "length", "anchor"))
                ).alias("runs")
            )
        )
        # The one-element array binds the bytes to a lambda variable, avoiding a copy for every run.
        segments = F.transform(F.array("bytes"), _split_into_runs)[0]
        return self._store(
            texts.join(candidate_runs, "owner").select("owner", F.inline(segments))
        )

    def repeats(self, segments: DataFrame, n_candidates: int) -> DataFrame:
        """Return the (owner, start, length) intervals covered by repeated windows in `segments`.

        Segments are deduplicated before sorting. If a skewed anchor still has too many for one task
        (e.g. at the boundary of a very common passage), they are split recursively using longer
        anchors. The longest anchor is the whole window, which has at most MAX_RUN_WINDOWS distinct
        segments.
        """
        deduped = self._store(
            segments.groupBy("anchor", "bytes").agg(F.count("*").alias("copies"))
        )
        counts = deduped.groupBy("anchor").count()
        skewed = self._store(
            counts.filter(F.col("count") > self._pieces_per_sort).select("anchor")
        )
        deduped = deduped.withColumn("owner", _digest(F.col("bytes")))
        if n_candidates == 1 or skewed.isEmpty():
            matches = self._sorted(deduped)
        else:
            next_n_candidates = max(n_candidates // _NARROWING_FACTOR, 1)
            to_split = deduped.join(skewed, "anchor")
            subsegments = self.pieces_with_company(
                to_split.select("owner", "bytes"), next_n_candidates
            )
            matches = (
                self._sorted(deduped.join(skewed, "anchor", "left_anti"))
                .union(
                    to_split.filter("copies > 1").selectExpr(
                        "owner", "0", "length(bytes)"
                    )
                )
                .union(self.repeats(subsegments, next_n_candidates))
            )
        locations = segments.select(
            _digest(F.col("bytes")).alias("kind"), "owner", "start"
        )
        spans = matches.selectExpr("owner AS kind", "start AS offset", "length")
        return locations.join(spans, "kind").selectExpr(
            "owner", "start + offset AS start", "length"
        )

    def _sorted(self, kinds: DataFrame) -> DataFrame:
        sort_fn = partial(_sort_suffixes, self._depth)
        return map_groups(
            kinds, ["anchor"], [], sort_fn, "owner binary, start int, length int"
        )


def _split_into_runs(text: Column) -> Column:
    def extract_segment(run: Column) -> Column:
        run_bytes = F.substring(text, run["start"] + 1, run["length"])
        return run.withField("bytes", run_bytes).dropFields("length")

    return F.transform("runs", extract_segment)


def _digest(segment: Column) -> Column:
    return F.unhex(F.substring(F.sha2(segment, 256), 1, 32))


def _list_runs(depth: int, anchor_width: int, texts: pa.RecordBatch) -> dict:
    columns = find_anchored_runs(texts["bytes"], depth, anchor_width)._asdict()
    return {"owner": texts["owner"].take(columns.pop("text")), **columns}


def _sort_suffixes(depth: int, kinds: pa.Table, bounds: np.ndarray) -> pa.Table:
    """Sort each anchor's suffixes and return the repeated intervals within each segment.

    `kinds` holds the distinct segments. A segment with multiple copies is repeated in full.
    """
    data, offsets = arrays.flat_bytes(kinds["bytes"])
    anchors = arrays.parent_indices(bounds)
    is_duplicate = kinds["copies"].to_numpy() > 1
    needs_sort = ~np.logical_and.reduceat(is_duplicate, bounds[:-1])[anchors]
    n_windows = np.where(needs_sort, np.diff(offsets) - depth + 1, 0)
    is_group_start = arrays.run_start_mask(np.repeat(anchors, n_windows))
    matches = np.sort(
        find_duplicate_suffixes(
            data, arrays.concat_ranges(offsets[:-1], n_windows), is_group_start, depth
        )
    )
    match_segments = np.searchsorted(offsets, matches, side="right") - 1
    segment_indices, starts, ends = merge(
        np.concatenate([match_segments, np.flatnonzero(is_duplicate)]),
        np.concatenate(
            [matches - offsets[match_segments], np.zeros(is_duplicate.sum(), np.int64)]
        ),
        np.concatenate([np.full(len(matches), depth), np.diff(offsets)[is_duplicate]]),
    )
    owners = kinds["owner"].take(segment_indices)
    return pa.table({"owner": owners, "start": starts, "length": ends - starts})
