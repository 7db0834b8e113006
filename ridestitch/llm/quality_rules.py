"""Remove per-host boilerplate lines and flag low-quality documents."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestitch.llm.arrays import sizes_to_bounds, window_starts
from ridestitch.llm.documents import document_key, join_results
from ridestitch.llm.execution import batch_udf, lasting, map_each_batch, working_tables
from ridestitch.llm.removal import spans_or_empty, text_outside
from ridestitch.llm.words import WHITE_SPACE, dictionary_encode, split_words

# Characters that are typical of markup and spam.
_SYMBOLS = b"#*$%&|<>"
_UTF8_CONTINUATION = bytes(range(0x80, 0xC0))
_DIGITS_TO_ZERO = bytes.maketrans(string.digits.encode(), b"0" * 10)
_IGNORED_IN_LINES = WHITE_SPACE + string.punctuation.encode()

_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_LINE_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "words": pa.int64(), "line": pa.int64()}
)
_PROFILE_SCHEMA = (
    f"key binary, host long, content long, {', '.join(f'{name} long' for name in _METRICS)}, "
    "lines array<struct<start: int, end: int, words: long, line: long>>"
)


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for the quality rules.

    A line is boilerplate when its document frequency within a host exceeds both
    `max_line_documents` (a count) and `max_line_share` (a fraction of the host's documents).
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 3
    max_line_share: float = 0.002
    min_kept_words: int = 20
    min_kept_percent: int = 30


def apply_quality_rules(
    docs: DataFrame, host: str = "source", limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """Compute quality metrics, remove boilerplate lines and flag which documents to keep.

    Lines are normalized for comparison by lowercasing, stripping whitespace and ASCII punctuation,
    and mapping all digits to 0. A line that is empty after normalization is never removed. Exact
    duplicates, including repeated rows, count as one document: they are left to deduplication,
    which keeps one copy. Null is treated as a separate host. A null or empty text has 0 for every
    metric and is rejected.

    Adds these columns:

    - `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (non-blank lines
      that duplicate an earlier line) and `n_repeat_words` (words in a trigram that repeats within
      the text), all computed on the original text;
    - `base_failed`: the text has too few words or too many repeated words;
    - `removed` (UTF-8 byte spans of the removed lines, including line breaks), `n_kept_words`
      and `kept_text`;
    - `kept`: `base_failed` is false, and the remaining words meet both the minimum count and the
      minimum percentage. A value exactly at a threshold passes.
    """
    spark, key = docs.sparkSession, document_key(host)
    inputs = docs.select(key, F.xxhash64(host), F.xxhash64("text"), "text")
    inputs = inputs.toDF("key", "host", "content", "text")
    with working_tables(spark, "quality-rules") as store:
        profiles = store(map_each_batch(inputs, _profile_batch, _PROFILE_SCHEMA))
        lines = profiles.select("key", "host", "content", F.inline("lines"))
        boilerplate = (
            lines.join(
                store(_frequent_lines(profiles, lines, limits)), ["host", "line"]
            )
            .groupBy("key")
            .agg(
                F.sort_array(F.collect_set(F.struct("start", "end", "words"))).alias(
                    "lines"
                )
            )
        )
        metrics = profiles.select("key", *_METRICS).distinct()
        results = lasting(metrics.join(boilerplate, "key", "left"))
    annotated = join_results(
        docs, key, results, lambda result: _quality_columns(result, limits)
    )
    remove_spans_udf = batch_udf(spark, text_outside, "string")
    return annotated.withColumn("kept_text", remove_spans_udf("text", "removed"))


def _frequent_lines(
    profiles: DataFrame, lines: DataFrame, limits: QualityLimits
) -> DataFrame:
    """Return the (host, line) pairs that exceed both boilerplate thresholds.

    The rebalance hints add shuffles before the join so that Spark can split skewed hosts.
    """
    doc_count = F.count_distinct("content")
    host_counts = profiles.groupBy("host").agg(doc_count.alias("of_host"))
    return (
        lines.groupBy("host", "line")
        .agg(doc_count.alias("with_line"))
        .filter(F.col("with_line") > limits.max_line_documents)
        .hint("rebalance")
        .join(host_counts.hint("rebalance"), "host")
        .filter(F.col("with_line") > limits.max_line_share * F.col("of_host"))
        .select("host", "line")
    )


def _quality_columns(result: Column, limits: QualityLimits) -> dict[str, Column]:
    n_words = result["n_words"]
    lines = result["lines"]
    n_removed = F.aggregate(
        lines["words"], F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    n_kept = n_words - F.coalesce(n_removed, F.lit(0))
    too_repetitive = (
        100 * result["n_repeat_words"] > limits.max_repeat_percent * n_words
    )
    base_failed = (n_words < limits.min_words) | too_repetitive
    too_few_kept = (n_kept < limits.min_kept_words) | (
        100 * n_kept < limits.min_kept_percent * n_words
    )
    return {
        **{name: result[name] for name in _METRICS},
        "base_failed": base_failed,
        "removed": spans_or_empty(
            F.transform(lines, lambda line: line.dropFields("words"))
        ),
        "n_kept_words": n_kept,
        "kept": ~base_failed & ~too_few_kept,
    }


def _profile_batch(batch: pa.RecordBatch) -> dict:
    column = batch["text"].fill_null("")
    texts = column.cast(pa.large_binary()).to_pylist()
    lowered = pc.utf8_lower(column).cast(pa.large_binary()).to_pylist()
    words, bounds = split_words(column)
    return {
        **{name: batch[name] for name in ("key", "host", "content")},
        "n_words": np.diff(bounds),
        "word_chars": [
            len(t.translate(None, WHITE_SPACE + _UTF8_CONTINUATION)) for t in texts
        ],
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in texts
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
        "n_repeat_words": _count_repeated_words(words, bounds),
        "lines": pa.array(map(_hash_lines, texts, lowered), pa.list_(_LINE_TYPE)),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Count the words covered by repeated trigrams in each text, using collision-free ids."""
    ids, vocabulary = dictionary_encode(words)
    n_vocab = len(vocabulary)
    starts, text_ids = window_starts(bounds, 3)
    bigrams, _ = dictionary_encode(
        (text_ids * n_vocab + ids[starts]) * n_vocab + ids[starts + 1]
    )
    trigrams, _ = dictionary_encode(
        bigrams.astype(np.int64) * n_vocab + ids[starts + 2]
    )
    repeat_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    covered = np.zeros(len(ids), dtype=bool)
    covered[repeat_starts[:, None] + np.arange(3)] = True
    return np.diff(sizes_to_bounds(covered)[bounds])


def _hash_lines(text: bytes, lowered: bytes) -> list[tuple[int, int, int, int]]:
    lines, start = [], 0
    for line, lowered_line in zip(text.split(b"\n"), lowered.split(b"\n")):
        end = min(start + len(line) + 1, len(text))
        if normalized := lowered_line.translate(_DIGITS_TO_ZERO, _IGNORED_IN_LINES):
            signed_hash = xxhash.xxh3_64_intdigest(normalized) - (1 << 63)
            lines.append((start, end, len(line.split()), signed_hash))
        start = end
    return lines
