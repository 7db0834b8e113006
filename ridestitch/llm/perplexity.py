"""Score documents with a sharded n-gram model and reject high-perplexity outliers per language.

The model is never broadcast. Model and document n-grams are hash-partitioned by their last two
words, or by the last word alone if it is hashed, so that n-grams of all lengths ending at a word are
co-located with their weights. Each shard sums the weights per document and emits one row of partial
sums per batch of documents. A batch's keys are sent only once, regardless of the number of shards.
"""

import math
from collections.abc import Iterator
from functools import cached_property, partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridestitch.llm import arrays
from ridestitch.llm.documents import KEY_DTYPE, document_key, join_results
from ridestitch.llm.execution import (
    Store,
    lasting,
    map_each_batch,
    map_batches_with_id,
    working_tables,
)
from ridestitch.llm.kneser_ney import (
    END,
    HASHED,
    START,
    Lexicon,
    NgramModel,
    assign_buckets,
    hash_columns,
    combine_hashes,
    train_kneser_ney,
)
from ridestitch.operators.groups import map_batches, map_groups

# Weights are summed as fixed-point integers, so that scores do not depend on summation order.
_UNITS_PER_NAT = 1 << 22
_BINS_PER_NAT = 1000
# Lookups per n-gram of shard capacity that one task handles before the shard is replicated again.
_LOOKUPS_PER_NGRAM = 24
# Documents are scored in parts, so that only one part's lookups are on disk at a time.
_PARTS = 4
# Weights are serialized once for all parts, in large batches to amortize the per-block overhead.
_WEIGHT_BATCH_SIZE = 1 << 19
_BLOCK_SCHEMA = "shard int, size int, planes array<binary>, hashes binary, sender long, documents binary"
_LOOKUP_RESULT_SCHEMA = "sender long, documents binary, places binary, units binary"
_TOTALS_SCHEMA = "key binary, units long, tokens long"
_DOCUMENT_DTYPE = np.dtype([("key", KEY_DTYPE), ("tokens", "<i4")])


class _NgramBlock(NamedTuple):
    """N-grams for one shard, split into their last two words (`pairs`) and prefixes (`heads`).

    N-grams are sorted by pair, and `hashes` has one row per word position. Each entry in `values`
    is either a weight or a document index within the batch whose id is `sender`. Exactly one block
    per batch includes the batch's `documents` metadata.
    """

    shard: int
    pairs: np.ndarray
    heads: np.ndarray
    hashes: np.ndarray
    values: np.ndarray
    sender: int | None = None
    documents: bytes = b""


class _ShardedModel(NamedTuple):
    """A model with per-id unigram weights in `word_units` and the rest as blocks in `parcels`."""

    lexicon: Lexicon
    order: int
    word_units: np.ndarray
    parcels: DataFrame
    shards: int
    shard_size: int


def score_perplexity(
    docs: DataFrame, model: NgramModel, shard_size: int = 1 << 19
) -> DataFrame:
    """Add per-token `perplexity`, counting words and END. It is null for a text without words.

    `shard_size` is the number of model n-grams held by each task. It does not affect scores.
    """
    key = document_key()
    with working_tables(docs.sparkSession, "perplexity") as store:
        sharded = _shard_model(model, shard_size, store)
        scores = _compute_perplexities(
            docs.select(key.alias("key"), "text"), sharded, store
        )
        return join_results(docs, key, lasting(scores))


def filter_by_perplexity(
    docs: DataFrame,
    trusted: DataFrame,
    language: str = "lang",
    quantiles: tuple[float, float] = (0.25, 0.75),
    reach: float = 2.0,
    min_ratio: float = 2.0,
    shard_size: int = 1 << 19,
    **model_options: int,
) -> DataFrame:
    """Train a model on the `text` of `trusted`, and add `perplexity`, `threshold` and `kept`.

    Each language's threshold is `high * max(min_ratio, (high / low) ** reach)`, where `low` and
    `high` are the two `quantiles` of perplexity over all its documents. This rejects almost nothing
    from a clean corpus, whereas dropping a fixed fraction would also remove clean documents. Use
    `reach=0, min_ratio=1` for such a cutoff at the upper quantile. Quantiles are rounded up to a
    thousandth of a nat.

    The threshold is inclusive. Documents without words have null perplexity and are rejected. A null
    language forms its own group, and duplicate rows count once toward the quantiles.
    """
    key = document_key(language)
    with working_tables(docs.sparkSession, "perplexity") as store:
        with working_tables(docs.sparkSession, "ngram-weights") as store_temp:
            model = train_kneser_ney(trusted, keep=store_temp, **model_options)
            sharded = _shard_model(model, shard_size, store)
        scores = _compute_perplexities(
            docs.select(key.alias("key"), "text"), sharded, store
        )
        languages = docs.select(
            key.alias("key"), F.xxhash64(language).alias("language")
        ).distinct()
        scores = store(scores.join(languages, "key"))
        thresholds = store(_compute_thresholds(scores, quantiles, reach, min_ratio))
        results = scores.join(thresholds, "language", "left").selectExpr(
            "key",
            "perplexity",
            "threshold",
            "(perplexity <= threshold) IS TRUE AS kept",
        )
        return join_results(docs, key, lasting(results))


def _compute_thresholds(
    scores: DataFrame, quantiles: tuple[float, float], reach: float, min_ratio: float
) -> DataFrame:
    """Compute per-language thresholds from a log-perplexity histogram of all documents."""
    bin_edge = (F.floor(F.log("perplexity") * _BINS_PER_NAT) + 1) / _BINS_PER_NAT
    bins = (
        scores.where("perplexity IS NOT NULL")
        .groupBy("language", bin_edge.alias("level"))
        .count()
    )
    window = Window.partitionBy("language")
    cdf = F.sum("count").over(window.orderBy("level")) / F.sum("count").over(window)
    low, high = (F.min(F.when(F.col("share") >= q, F.col("level"))) for q in quantiles)
    threshold = F.exp(
        high + F.greatest(F.lit(math.log(min_ratio)), reach * (high - low))
    )
    return (
        bins.withColumn("share", cdf)
        .groupBy("language")
        .agg(threshold.alias("threshold"))
    )


def _shard_model(model: NgramModel, shard_size: int, store: Store) -> _ShardedModel:
    lexicon = model.lexicon
    order = model.order
    weights = model.weights
    start_weight = F.sum(F.when(F.col("gram") == START, F.col("weight")))
    size, start_weight = weights.agg(F.count("*"), start_weight).first()
    shards = max(
        math.ceil(size / shard_size),
        weights.sparkSession.sparkContext.defaultParallelism,
    )
    # Every text has exactly one END, so add the weights of the START contexts to it.
    word_weights = model.word_weights.copy()
    word_weights[END] += word_weights[START] + (start_weight or 0)
    blocks = map_batches(
        weights, partial(_partition_weights, lexicon.size, order, shards), _BLOCK_SCHEMA
    )
    word_units = _to_fixed_point(word_weights)
    return _ShardedModel(lexicon, order, word_units, store(blocks), shards, shard_size)


def _compute_perplexities(
    texts: DataFrame, model: _ShardedModel, store: Store
) -> DataFrame:
    """Compute (key, perplexity) from (key, text) rows, tokenizing each text only once."""
    partition_fn = partial(_partition_lookups, model.lexicon, model.order, model.shards)

    def score_part(part: DataFrame) -> DataFrame:
        with working_tables(texts.sparkSession, "lookups") as store_temp:
            return store(
                _score_lookups(
                    store_temp(map_batches_with_id(part, partition_fn, _BLOCK_SCHEMA)),
                    model,
                )
            )

    parts = (
        texts.where(F.pmod(F.xxhash64("key"), F.lit(_PARTS)) == n)
        for n in range(_PARTS)
    )
    return reduce(DataFrame.union, map(score_part, parts))


def _score_lookups(lookups: DataFrame, model: _ShardedModel) -> DataFrame:
    """Compute (key, perplexity) from a table of lookup blocks.

    Block sizes give the load on each shard. To handle skew, a hot shard, such as one holding a very
    common bigram, is replicated across as many tasks as it needs.
    """
    replica_counts = np.ones(model.shards, np.int32)
    for shard, load in lookups.groupBy("shard").sum("size").collect():
        replica_counts[shard] = math.ceil(
            _PARTS * load / (_LOOKUPS_PER_NGRAM * model.shard_size)
        )
    replica_counts = F.lit(replica_counts)[F.col("shard")]

    weights = model.parcels.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), replica_counts - 1))
    )
    blocks = weights.union(
        lookups.withColumn("copy", F.pmod(F.xxhash64("sender"), replica_counts))
    )
    weights_first = blocks.repartition("shard", "copy").sortWithinPartitions(
        "shard", "copy", F.col("sender").isNotNull()
    )
    join_fn = partial(_join_shards, model.word_units, model.order)
    sums = map_groups(
        map_batches(weights_first, join_fn, _LOOKUP_RESULT_SCHEMA),
        ["sender"],
        [],
        _sum_lookup_results,
        _TOTALS_SCHEMA,
    )
    mean_log_prob = F.sum("units") / F.sum("tokens") / _UNITS_PER_NAT
    perplexity = F.when(F.max("tokens") > 1, F.exp(-mean_log_prob))
    return sums.groupBy("key").agg(perplexity.alias("perplexity"))


def _to_fixed_point(weights: np.ndarray) -> np.ndarray:
    return np.rint(weights.astype(float) * _UNITS_PER_NAT).astype(np.int32)


def _assign_shards(pairs: np.ndarray, hashes: np.ndarray, shards: int) -> np.ndarray:
    return assign_buckets(
        np.where(hashes[0] != 0, hashes[0], pairs ^ hashes[1]), shards
    )


def _partition_weights(
    base: int, order: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for first_batch in batches:
        buffered, n_rows = [first_batch], len(first_batch)
        while (
            n_rows < _WEIGHT_BATCH_SIZE and (batch := next(batches, None)) is not None
        ):
            buffered.append(batch)
            n_rows += len(batch)
        yield pa.record_batch(
            _pack_weights(base, order, shards, pa.Table.from_batches(buffered))
        )


def _pack_weights(base: int, order: int, shards: int, batch: pa.Table) -> dict:
    """Serialize weights by shard. A leading digit 1 distinguishes n-grams of different lengths."""
    grams = batch["gram"].to_numpy() + base ** batch["n"].to_numpy().astype(np.int64)
    hashes = np.stack([batch[name].to_numpy() for name in hash_columns(order)])
    units = _to_fixed_point(batch["weight"].to_numpy())
    return _serialize_blocks(list(_split_by_shard(grams, hashes, units, base, shards)))


def _partition_lookups(
    lexicon: Lexicon, order: int, shards: int, sender: int, batch: pa.RecordBatch
) -> Iterator[dict]:
    grams, hashes, doc_indices = lexicon.ngrams(batch["text"], order)
    documents = np.empty(len(batch), _DOCUMENT_DTYPE)
    documents["key"] = arrays.flat_bytes(batch["key"])[0].view(KEY_DTYPE)
    documents["tokens"] = np.bincount(doc_indices)
    shard_blocks = _split_by_shard(
        grams, hashes, doc_indices.astype(np.int32), lexicon.size, shards
    )
    blocks = [block._replace(sender=sender) for block in shard_blocks]
    # Pick the block by document key, so that no single shard forwards every batch's metadata.
    block_index = int.from_bytes(batch["key"][0].as_py()) % len(blocks)
    blocks[block_index] = blocks[block_index]._replace(documents=documents.tobytes())
    yield _serialize_blocks(blocks)


def _split_by_shard(
    grams: np.ndarray, hashes: np.ndarray, values: np.ndarray, base: int, shards: int
) -> Iterator[_NgramBlock]:
    heads = grams // base**2
    pairs = grams - heads * base**2
    shard_ids = _assign_shards(pairs, hashes, shards)
    # NumPy uses a stable radix sort for 16-bit keys, preserving document order within each pair.
    digits = [
        (pairs >> shift).astype(np.uint16)
        for shift in range(0, (base**2).bit_length(), 16)
    ]
    sort_indices = np.lexsort([*digits, shard_ids])
    for indices in np.split(
        sort_indices, arrays.run_bounds(shard_ids[sort_indices])[1:-1]
    ):
        columns = (
            column.take(indices, axis=-1) for column in (pairs, heads, hashes, values)
        )
        yield _NgramBlock(int(shard_ids[indices[0]]), *columns)


def _serialize_blocks(blocks: list[_NgramBlock]) -> dict:
    """Serialize each block to a row, delta-encoding pairs and compressing byte planes separately.

    Unused high-order planes are left empty. Most hashes are 0, so a bitmap marks the nonzero ones.
    """
    compress = partial(pa.Codec("zstd").compress, asbytes=True)

    def encode_byte_planes(*columns: np.ndarray) -> Iterator[bytes]:
        for column in columns:
            max_value = int(column.view(f"u{column.itemsize}").max())
            for byte, plane in enumerate(
                column.view(np.uint8).reshape(len(column), -1).T
            ):
                yield compress(plane.copy()) if max_value >> 8 * byte else b""

    def encode_sparse(hashes: np.ndarray) -> bytes:
        is_nonzero = hashes != 0
        return np.packbits(is_nonzero).tobytes() + hashes.compress(is_nonzero).tobytes()

    planes = [
        list(
            encode_byte_planes(
                np.diff(block.pairs, prepend=0), block.heads, block.values
            )
        )
        for block in blocks
    ]
    hashes = [encode_sparse(block.hashes.ravel()) for block in blocks]
    return {
        "shard": pa.array([block.shard for block in blocks], pa.int32()),
        "size": pa.array([len(block.pairs) for block in blocks], pa.int32()),
        "planes": pa.array(planes, pa.list_(pa.binary())),
        "hashes": pa.array(hashes, pa.binary()),
        "sender": pa.array([block.sender for block in blocks], pa.int64()),
        "documents": pa.array([block.documents for block in blocks], pa.binary()),
    }


def _deserialize_block(order: int, row: dict) -> _NgramBlock:
    codec = pa.Codec("zstd")
    size = row["size"]
    planes = row["planes"]

    def decode_byte_planes(column_planes: list[bytes]) -> np.ndarray:
        data = np.zeros((size, len(column_planes)), np.uint8)
        for byte, plane in enumerate(filter(None, column_planes)):
            data[:, byte] = np.frombuffer(codec.decompress(plane, size), np.uint8)
        return data.view(f"i{len(column_planes)}").ravel()

    deltas, heads, values = map(
        decode_byte_planes, (planes[:8], planes[8:16], planes[16:])
    )
    hashes = np.zeros(order * size, np.int64)
    bitmap_size = math.ceil(order * size / 8)
    is_nonzero = np.unpackbits(
        np.frombuffer(row["hashes"], np.uint8, bitmap_size)
    ).view(bool)
    hashes[np.flatnonzero(is_nonzero)] = np.frombuffer(
        row["hashes"][bitmap_size:], np.int64
    )
    pairs = np.cumsum(deltas)
    hashes = hashes.reshape(order, -1)
    return _NgramBlock(
        row["shard"], pairs, heads, hashes, values, row["sender"], row["documents"]
    )


def _join_shards(
    word_weights: np.ndarray, order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-join streamed lookups to weights, holding one shard's weights in memory at a time."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, shard_rows in groupby(rows, itemgetter("shard", "copy")):
        shard = _Shard(word_weights, order)
        for block in map(partial(_deserialize_block, order), shard_rows):
            if block.sender is None:
                shard.add(block)
            else:
                yield shard.answer(block)


def _sum_lookup_results(answers: pa.Table, bounds: np.ndarray) -> pa.Table:
    """Aggregate the shards' partial sums for each document in the given batches."""
    doc_bytes, offsets = arrays.flat_bytes(answers["documents"])
    documents = doc_bytes.view(_DOCUMENT_DTYPE)
    batch_starts = offsets[bounds[:-1]] // _DOCUMENT_DTYPE.itemsize
    doc_indices, offsets = arrays.unpack_positions(answers["places"])
    doc_indices += np.repeat(batch_starts, np.diff(offsets[bounds]))
    units = np.zeros(len(documents), np.int64)
    np.add.at(units, doc_indices, arrays.flat_bytes(answers["units"])[0].view(np.int64))
    keys = arrays.binary_column(documents["key"])
    return pa.table(
        {"key": keys, "units": units, "tokens": documents["tokens"].astype(np.int64)}
    )


class _Shard:
    """One shard of model weights, in a hash table keyed by a code of pair, head and hashes."""

    def __init__(self, word_weights: np.ndarray, order: int) -> None:
        self._word_weights = word_weights
        self._leading_ones = [
            len(word_weights) ** n_words for n_words in range(order - 1)
        ]
        self._parts = [(np.empty(0, np.int64), np.empty(0, np.int32))]

    def add(self, weights: _NgramBlock) -> None:
        """Add a block of weights. Must be called before the first call to `answer`."""
        codes = self._codes(weights.pairs, weights.heads, weights.hashes)
        self._parts.append((codes, weights.values))

    def answer(self, lookups: _NgramBlock) -> pa.RecordBatch:
        """Look up the weights of the n-grams and their suffixes; return one row of per-document sums."""
        base = len(self._word_weights)
        pairs = lookups.pairs
        hashes = lookups.hashes
        word_ids = pairs % base
        units = self._word_weights[word_ids].astype(float)
        hashed_indices = np.flatnonzero(word_ids == HASHED)
        units[hashed_indices] += self._weights_of(
            self._codes(base + HASHED, 0, hashes[:1, hashed_indices])
        )
        for n, leading_one in enumerate(self._leading_ones, 2):
            units += self._weights_of(
                self._codes(
                    pairs, leading_one + lookups.heads % leading_one, hashes[:n]
                )
            )
        doc_indices = np.flatnonzero(np.bincount(lookups.values))
        sums = np.bincount(lookups.values, units)[doc_indices].astype(np.int64)
        return pa.record_batch(
            {
                "sender": [lookups.sender],
                "documents": [lookups.documents],
                "places": arrays.pack_positions(
                    doc_indices, np.array([0, len(doc_indices)])
                ),
                "units": [sums.tobytes()],
            }
        )

    def _codes(
        self, pairs: np.ndarray | int, heads: np.ndarray | int, hashes: np.ndarray
    ) -> np.ndarray:
        return (pairs * (2 * self._leading_ones[-1]) + heads) ^ combine_hashes(hashes)

    def _weights_of(self, codes: np.ndarray) -> np.ndarray:
        index, weights = self._table
        return weights[index.get_indexer(codes)]

    @cached_property
    def _table(self) -> tuple[pd.Index, np.ndarray]:
        """The deduplicated code index and its weights, with a trailing 0 for missing codes."""
        codes, weights = map(np.concatenate, zip(*self._parts))
        index = pd.Index(codes)
        is_first = ~index.duplicated()
        return index if is_first.all() else index[is_first], np.append(
            weights[is_first], np.int32(0)
        )
