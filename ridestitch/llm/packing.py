"""Best-fit bin packing of documents into training sequences, keeping related documents apart."""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestitch.llm.execution import limit_arrow_batch_size, lasting
from ridestitch.operators.groups import map_groups

_COPY_CHUNK_SIZE = 4096


def pack_sequences(
    docs: DataFrame,
    length: Column | str = "n_tokens",
    source: Column | str = "source",
    cluster: Column | str = "cluster",
    context: int = 2048,
    pieces_per_shard: int = 4096,
) -> DataFrame:
    """Pack all tokens into sequences of at most `context` tokens, with little unused capacity.

    Only documents longer than the context are split, into full sequences and a final piece. No
    sequence contains two pieces from the same `source` or duplicate `cluster`; nulls never
    conflict. Pieces are hash-partitioned into shards of about `pieces_per_shard`, which spreads even
    the largest source or cluster evenly. Each shard is packed in descending order of length, except
    that its largest source or cluster goes first, since those pieces need separate sequences anyway.

    Returns one row per piece: `doc_id`, `source`, `cluster`, the piece's `token_start` and
    `n_tokens` within its document, its `sequence_id`, and its `offset` in that sequence. Other
    columns are dropped. A document with a null or non-positive length yields one empty piece.
    Duplicate rows are each packed. Ties are broken by value, never by input row order.
    """
    if context < 1:
        raise ValueError("a sequence holds at least one token")
    metadata = docs.select("doc_id", source, cluster, length)
    metadata = metadata.toDF("doc_id", "source", "cluster", "length").withColumn(
        "length", F.greatest(F.col("length").cast("long"), F.lit(0))
    )
    doc_counts = lasting(
        metadata.groupBy(metadata.columns).agg(F.count("*").alias("copies"))
    )
    last_piece = f"greatest(length - 1, 0) DIV {context}"
    n_pieces = (
        doc_counts.selectExpr(f"sum(copies * (1 + {last_piece}))").first()[0] or 1
    )
    n_shards = math.ceil(n_pieces / pieces_per_shard)
    key_columns = ["doc_id", "source", "cluster", "token_start", "n_tokens"]
    pieces = (
        _explode_copies(doc_counts)
        .withColumn("piece", F.expr(f"explode(sequence(0L, {last_piece}))"))
        .withColumn("token_start", F.col("piece") * context)
        .withColumn("n_tokens", F.expr(f"least(length - token_start, {context})"))
        .select(
            *key_columns,
            F.pmod(F.xxhash64(*key_columns, "copy"), F.lit(n_shards)).alias("shard"),
        )
    )
    output_schema = pieces.selectExpr(
        *key_columns, "0L AS sequence_id", "0L AS offset"
    ).schema
    limit_arrow_batch_size(docs.sparkSession)
    sort_columns = [F.desc("n_tokens"), *key_columns]
    return map_groups(
        pieces, ["shard"], sort_columns, partial(_pack_shards, context), output_schema
    )


def best_fit(
    pieces: Iterable[tuple[int, int, int]], capacity: int
) -> list[tuple[int, int]]:
    """Assign a bin and offset to each piece (size, source bit, cluster bit), in the given order.

    Bins are sorted by free space, with ties going to the older bin. The search starts at the first
    bin with enough space and continues until it finds one whose bitmasks contain neither bit.
    """
    sorted_bins: list[tuple[int, int, int, int]] = []
    placements = []
    for size, source_bit, cluster_bit in pieces:
        for i in range(bisect_left(sorted_bins, (size,)), len(sorted_bins)):
            free_space, bin_id, source_mask, cluster_mask = sorted_bins[i]
            if not (source_mask & source_bit or cluster_mask & cluster_bit):
                del sorted_bins[i]
                break
        else:
            free_space = capacity
            bin_id = len(sorted_bins)
            source_mask = 0
            cluster_mask = 0
        placements.append((bin_id, capacity - free_space))
        insort(
            sorted_bins,
            (
                free_space - size,
                bin_id,
                source_mask | source_bit,
                cluster_mask | cluster_bit,
            ),
        )
    return placements


def _explode_copies(doc_counts: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, indexed by `copy`. Exploding twice keeps the arrays small."""
    chunk_starts = f"explode(sequence(0L, copies - 1, {_COPY_CHUNK_SIZE}))"
    copy_indices = f"explode(sequence(first_copy, least(first_copy + {_COPY_CHUNK_SIZE}, copies) - 1))"
    return doc_counts.withColumn("first_copy", F.expr(chunk_starts)).withColumn(
        "copy", F.expr(copy_indices)
    )


def _pack_shards(context: int, pieces: pa.Table, bounds: np.ndarray) -> pa.Table:
    placements = []
    for start, end in zip(bounds, bounds[1:]):
        shard = pieces[start:end]
        bitmasks = _encode_bitmasks(shard["source"]), _encode_bitmasks(shard["cluster"])
        placements += _pack_shard(
            list(zip(shard["n_tokens"].to_pylist(), *bitmasks)), context
        )
    bin_ids, offsets = np.array(placements, np.int64).T
    sequence_ids = (pieces["shard"].to_numpy() << 32) | bin_ids
    packed = pieces.drop_columns("shard").append_column(
        "sequence_id", pa.array(sequence_ids)
    )
    return packed.append_column("offset", pa.array(offsets))


def _pack_shard(
    pieces: list[tuple[int, int, int]], context: int
) -> list[tuple[int, int]]:
    """Run `best_fit` with the largest group of conflicting pieces moved to the front.

    If packed last, its short pieces would not fit in existing bins and would open nearly empty ones.
    """
    groups = [{(source, 0), (0, cluster)} - {(0, 0)} for _, source, cluster in pieces]
    group_sizes = Counter(
        key for keys, piece in zip(groups, pieces) if piece[0] < context for key in keys
    )
    largest_group = max(sorted(group_sizes), key=group_sizes.get, default=None)
    sort_indices = sorted(
        range(len(pieces)), key=lambda i: largest_group not in groups[i]
    )
    placements = dict(
        zip(sort_indices, best_fit((pieces[i] for i in sort_indices), context))
    )
    return [placements[i] for i in range(len(pieces))]


def _encode_bitmasks(values: pa.ChunkedArray) -> list[int]:
    """Encode each distinct value as a unique single-bit mask, and null as 0."""
    indices = pc.dictionary_encode(values.combine_chunks()).indices.to_pylist()
    return [0 if index is None else 1 << index for index in indices]
