"""Remove duplicate passages by counting the Rabin-Karp hashes of sliding word windows.

Each batch of documents, identified by `sender`, partitions its hashes into buckets, shuffling only
each window's hash and position in the batch. Each bucket counts its hashes and emits the duplicate
positions per sender. These are then grouped with the sender's document index and merged into spans.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestitch.llm import arrays
from ridestitch.llm.documents import (
    KEY_DTYPE,
    document_key,
    with_derived_columns,
    join_results,
)
from ridestitch.llm.execution import (
    batch_udf,
    lasting,
    map_batches_with_id,
    shuffle_partitions,
)
from ridestitch.llm.removal import (
    SPANS_BY_KEY_SCHEMA,
    split_around_spans,
    span_table,
    spans_or_empty,
    total_length,
    zip_with_spans,
)
from ridestitch.llm.words import dictionary_encode, split_words, word_starts
from ridestitch.operators.groups import map_batches, map_groups
from ridestitch.runtime import MEGABYTE

_DOCUMENT_DTYPE = np.dtype([("key", KEY_DTYPE), ("first_word", "<i4")])
_MATCH_SCHEMA = "sender long, places binary, documents binary"
_BLOCK_SCHEMA = f"{_MATCH_SCHEMA}, bucket long, hashes binary"
_TEXT_BYTES_PER_BUCKET = 16 * MEGABYTE
# Two independent odd constants.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def remove_repeated_windows(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once.

    All occurrences are removed, including those within one document. Each row is a separate
    document, so duplicate rows match each other. Null texts and texts shorter than a window are
    left unchanged.

    Two windows are considered equal if one 64-bit hash assigns them to the same bucket and a second
    hash matches. Bucket size stays constant as the corpus grows, so the false positive probability
    is about 1e-13 per window at any scale. Windows are deduplicated within each batch before the
    shuffle, so a passage that appears in every document does not cause skew.

    Adds `removed` (maximal half-open spans of word positions), `n_words`, `n_removed` and
    `kept_text`, from which words are removed along with their trailing whitespace.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    spark, key = docs.sparkSession, document_key()
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(
        shuffle_partitions(spark), math.ceil(total_bytes / _TEXT_BYTES_PER_BUCKET)
    )
    hash_blocks = partition_window_hashes(docs, window, buckets).repartition("bucket")
    matches = map_batches(
        hash_blocks.sortWithinPartitions("bucket"), _count_hashes, _MATCH_SCHEMA
    )
    merge = partial(_merge_windows, window)
    spans = lasting(
        map_groups(matches, ["sender"], [], merge, SPANS_BY_KEY_SCHEMA).distinct()
    )
    docs_with_spans = join_results(
        docs, key, spans, lambda result: {"removed": spans_or_empty(result["spans"])}
    )
    return with_derived_columns(
        docs_with_spans,
        batch_udf(spark, _remove_word_spans, "n_words long, text string")(
            "text", "removed"
        ),
        lambda result: {
            "n_words": result["n_words"],
            "n_removed": total_length(F.col("removed")),
            "kept_text": result["text"],
        },
    )


def partition_window_hashes(docs: DataFrame, window: int, buckets: int) -> DataFrame:
    """Return the `hashes` and positions (`places`) of distinct windows per `sender` and `bucket`.

    One extra row per sender, in a negative bucket, holds its document index (`documents`) and the
    positions of windows duplicated within the batch.
    """
    hash_batch = partial(
        _hash_windows,
        window,
        buckets,
        [arrays.RollingHash(base) for base in _HASH_BASES],
    )
    return map_batches_with_id(
        docs.select(document_key().alias("key"), "text"), hash_batch, _BLOCK_SCHEMA
    )


def _hash_windows(
    window: int,
    buckets: int,
    rollers: list[arrays.RollingHash],
    sender: int,
    batch: pa.RecordBatch,
) -> Iterator[dict]:
    words, bounds = split_words(batch["text"])
    word_ids, distinct_words = dictionary_encode(words)
    digests = b"".join(
        map(xxhash.xxh3_128_digest, distinct_words.cast(pa.large_binary()).to_pylist())
    )
    digest_halves = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
    starts, _ = arrays.window_starts(bounds, window)
    hashes, bucket_ids = (
        hasher(half[word_ids], window)[starts]
        for hasher, half in zip(rollers, digest_halves)
    )
    bucket_ids = ((bucket_ids >> np.uint64(24)) % np.uint64(buckets)).astype(
        np.min_scalar_type(buckets)
    )

    order = np.argsort(hashes)
    group_bounds = arrays.run_bounds(hashes[order], bucket_ids[order])
    sizes = np.diff(group_bounds)
    distinct_idx = np.sort(order[group_bounds[:-1]])
    duplicate_idx = np.sort(order[np.repeat(sizes > 1, sizes)])
    distinct_idx = distinct_idx[np.argsort(bucket_ids[distinct_idx], kind="stable")]
    bucket_bounds = arrays.run_bounds(bucket_ids[distinct_idx])
    yield {
        "sender": np.full(len(bucket_bounds) - 1, sender),
        "places": arrays.pack_positions(starts[distinct_idx], bucket_bounds),
        "documents": pa.nulls(len(bucket_bounds) - 1, pa.binary()),
        "bucket": bucket_ids[distinct_idx[bucket_bounds[:-1]]].astype(np.int64),
        "hashes": arrays.binary_column(hashes[distinct_idx], bucket_bounds),
    }

    documents = np.empty(len(batch), _DOCUMENT_DTYPE)
    documents["key"] = arrays.flat_bytes(batch["key"])[0].view(KEY_DTYPE)
    documents["first_word"] = bounds[:-1]
    yield {
        "sender": [sender],
        "places": arrays.pack_positions(
            starts[duplicate_idx], np.array([0, len(duplicate_idx)])
        ),
        "documents": [documents.tobytes()],
        "bucket": [~sender],
        "hashes": pa.nulls(1, pa.binary()),
    }


def _count_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate positions in each bucket, passing document index rows through."""
    chunks = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(arrays.run_bounds(batch["bucket"].to_numpy()))
    )
    for bucket, bucket_chunks in groupby(
        chunks, lambda chunk: chunk["bucket"][0].as_py()
    ):
        for matches in (
            bucket_chunks
            if bucket < 0
            else _filter_repeated_hashes(list(bucket_chunks))
        ):
            yield matches.drop_columns(["bucket", "hashes"])


def _filter_repeated_hashes(chunks: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Filter one bucket's rows to the positions whose hash occurs more than once in the bucket."""
    hashes = np.hstack(
        [arrays.flat_bytes(chunk["hashes"])[0] for chunk in chunks]
    ).view(np.uint64)
    order = np.argsort(hashes)
    duplicate_idx = np.flatnonzero(~arrays.run_start_mask(hashes[order]))
    is_duplicate = np.zeros(len(hashes), dtype=bool)
    is_duplicate[order[duplicate_idx]] = is_duplicate[order[duplicate_idx - 1]] = True
    for chunk in chunks:
        positions, bounds = arrays.unpack_positions(chunk["places"])
        mask, is_duplicate = np.split(is_duplicate, [len(positions)])
        bounds = arrays.sizes_to_bounds(mask)[bounds]
        column_idx = chunk.schema.get_field_index("places")
        filtered = chunk.set_column(
            column_idx, "places", arrays.pack_positions(positions[mask], bounds)
        )
        yield filtered.filter(np.diff(bounds) > 0)


def _merge_windows(window: int, answers: pa.Table, bounds: np.ndarray) -> pa.Table:
    sender_offsets = arrays.parent_indices(bounds) << 32
    positions, row_bounds = arrays.unpack_positions(answers["places"])
    positions += np.repeat(sender_offsets, np.diff(row_bounds))
    doc_bytes, row_bounds = arrays.flat_bytes(answers["documents"])
    documents = doc_bytes.view(_DOCUMENT_DTYPE)
    doc_starts = documents["first_word"] + np.repeat(
        sender_offsets, np.diff(row_bounds) // _DOCUMENT_DTYPE.itemsize
    )
    doc_idx = np.searchsorted(doc_starts, positions, side="right") - 1
    keys = arrays.binary_column(documents["key"][np.flatnonzero(np.bincount(doc_idx))])
    return span_table(keys, doc_idx, positions - doc_starts[doc_idx], window)


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    word_counts, cleaned_texts = [], []
    for text, text_spans in zip_with_spans(texts, spans):
        offsets = np.append(word_starts(text), len(text))
        word_counts.append(len(offsets) - 1)
        cleaned_texts.append(
            b"".join(
                split_around_spans(
                    text, ((offsets[start], offsets[end]) for start, end in text_spans)
                )
            )
        )
    columns = [pa.array(word_counts, pa.int64()), pa.array(cleaned_texts, pa.string())]
    return pa.StructArray.from_arrays(columns, ["n_words", "text"])
