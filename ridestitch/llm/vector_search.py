"""Exact top-k inner product search, using branch and bound over vectors in a columnar layout.

Based on de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data" (2002).
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridestitch.llm.execution import limit_arrow_batch_size
from ridestitch.operators.groups import map_groups

_DIMENSIONS_PER_BLOCK = 8
_QUERIES_PER_TILE = 128
_FIRST_TILE, _LARGEST_TILE = 64, 2048
# Gathering individual pairs is cheaper than a matrix product only when at most this fraction remains.
_SPARSE_THRESHOLD = 0.02
_NO_SCORE = np.iinfo(np.int64).min


def quantize_vectors(
    vectors: DataFrame, column: str = "embedding", scale: int = 1024
) -> DataFrame:
    """Return (vec_id, vector) with each component x quantized to floor(scale * x) for exact scores.

    Null vectors and vectors with a null or non-finite component are dropped.
    """
    components = F.col(column).cast("array<double>")
    all_finite = F.forall(components, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    quantized = F.transform(components, lambda x: F.floor(x * scale))
    return vectors.filter(all_finite).select("vec_id", quantized.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    numbers_per_block: int = 1 << 21,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for up to `k` top-scoring candidates per query.

    Both inputs need an integer `vec_id` and an integer array `vector`; other columns are ignored.
    Ties go to the smaller id, and a query never matches its own id. Rows with a null in the id or
    vector are dropped, as are duplicate rows. Different vectors with the same id are searched
    separately. Shorter vectors are zero-padded. The search fails if a score could overflow.

    Both sides are hash-partitioned into blocks of about `numbers_per_block` components. Each task
    searches one pair of blocks, so neither side is broadcast and hot keys cannot skew block sizes.
    """
    if k < 1:
        raise ValueError("k is at least 1")
    spark = queries.sparkSession
    queries, candidates = _filter_valid_vectors(queries), _filter_valid_vectors(
        candidates
    )
    grid_rows, grid_cols = (
        _block_count(side, numbers_per_block) for side in (queries, candidates)
    )
    grid_cols = max(
        grid_cols, math.ceil(spark.sparkContext.defaultParallelism / grid_rows)
    )
    query_side = queries.select(
        "*", F.lit(True), _block_id(grid_rows), _explode_block_ids(grid_cols)
    )
    candidate_side = candidates.select(
        "*", F.lit(False), _explode_block_ids(grid_rows), _block_id(grid_cols)
    )
    grid = query_side.union(candidate_side).toDF(
        *queries.columns, "asks", "row", "column"
    )

    def search(cells: pa.Table, bounds: np.ndarray) -> pa.Table:
        return pa.concat_tables(
            _search_cell(cells[a:b], k) for a, b in zip(bounds, bounds[1:])
        )

    limit_arrow_batch_size(spark)
    schema = "query_id long, hash long, vec_id long, score long"
    cell_top_k = map_groups(grid, ["row", "column"], ["vec_id"], search, schema)
    rank_window = Window.partitionBy("query_id", "hash").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = cell_top_k.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid = typed.filter(F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull))
    return valid.distinct().withColumn("hash", F.xxhash64("vec_id", "vector"))


def _block_count(vectors: DataFrame, numbers_per_block: int) -> int:
    n_rows, max_dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(
        math.ceil(
            n_rows * max(max_dim or 0, _DIMENSIONS_PER_BLOCK) / numbers_per_block
        ),
        1,
    )


def _block_id(n_blocks: int) -> Column:
    return F.pmod("hash", F.lit(n_blocks))


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1)))


class _ColumnarVectors:
    """Vectors stored as `blocks[block, dimension, vector]`. `mass[block, vector]` is an upper bound
    on the norm of the dimensions after that block."""

    def __init__(
        self, vectors: np.ndarray, dimension_order: np.ndarray, dtype: type
    ) -> None:
        shape = (
            len(dimension_order) // _DIMENSIONS_PER_BLOCK,
            _DIMENSIONS_PER_BLOCK,
            len(vectors),
        )
        self.blocks = np.ascontiguousarray(vectors.T[dimension_order], dtype).reshape(
            shape
        )
        squared_norms = np.square(self.blocks, dtype=float).sum(axis=1)
        suffix_norms = np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])
        # The margin exceeds any rounding error, so no candidate is pruned incorrectly.
        self.mass = (
            np.vstack([suffix_norms[1:], np.zeros(len(vectors))])
            + 1e-6 * suffix_norms[0]
        )


def _search_cell(cell: pa.Table, k: int) -> pa.Table:
    is_query = cell["asks"].to_numpy()
    ids = cell["vec_id"].to_numpy()
    vectors = _pad_vectors(cell["vector"])
    squares = np.square(vectors, dtype=float)
    max_score = squares.sum(axis=1).max()
    dimension_order = np.argsort(-squares.sum(axis=0))
    if max_score >= 2**62:
        raise OverflowError("the inner products of these vectors may not fit a long")
    dtype = np.float64 if max_score < 2**52 else np.int64
    queries = _ColumnarVectors(vectors[is_query], dimension_order, dtype)
    candidates = _ColumnarVectors(vectors[~is_query], dimension_order, dtype)
    query_ids = ids[is_query]
    candidate_ids = ids[~is_query]

    results = [np.empty((3, 0), np.int64)]
    for start in range(0, len(query_ids), _QUERIES_PER_TILE):
        query_tile = np.arange(start, min(start + _QUERIES_PER_TILE, len(query_ids)))
        top_k = results[0]
        thresholds = np.full(len(query_tile), _NO_SCORE)
        for candidate_tile in _growing_tiles(len(candidate_ids)):
            pairs = _find_pairs_above_threshold(
                queries, query_tile, candidates, candidate_tile, thresholds
            )
            top_k = np.hstack(
                [top_k, pairs[:, query_ids[pairs[0]] != candidate_ids[pairs[1]]]]
            )
            top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
            ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
            thresholds[top_k[0, ranks == k - 1] - start] = top_k[2, ranks == k - 1]
            top_k = top_k[:, ranks < k]
        results.append(top_k)
    query_idx, candidate_idx, scores = np.hstack(results)
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "hash": cell["hash"].to_numpy()[is_query][query_idx],
            "vec_id": candidate_ids[candidate_idx],
            "score": scores,
        }
    )


def _growing_tiles(size: int) -> list[np.ndarray]:
    """Split indices into tiles, starting small because there is no pruning threshold at first."""
    tiles, start = [], 0
    while start < size:
        stop = min(start + np.clip(start, _FIRST_TILE, _LARGEST_TILE), size)
        tiles.append(np.arange(start, stop))
        start = stop
    return tiles


def _find_pairs_above_threshold(
    queries: _ColumnarVectors,
    query_tile: np.ndarray,
    candidates: _ColumnarVectors,
    candidate_tile: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    """Return a 3-row array (query index, candidate index, score) of pairs above their threshold.

    Candidates are processed in id order, so one that ties its query's threshold is excluded. After
    each block of dimensions, the Cauchy-Schwarz inequality bounds the rest of the inner product.
    """
    blocks = iter(range(len(queries.blocks)))
    scores = np.zeros((len(query_tile), len(candidate_tile)), queries.blocks.dtype)
    for block in blocks:
        scores += (
            queries.blocks[block][:, query_tile].T
            @ candidates.blocks[block][:, candidate_tile]
        )
        upper_bounds = np.outer(
            queries.mass[block, query_tile], candidates.mass[block, candidate_tile]
        )
        upper_bounds += scores
        viable = upper_bounds >= thresholds[:, None].astype(float)
        if np.count_nonzero(viable) <= _SPARSE_THRESHOLD * viable.size:
            break
        if not (keep_mask := viable.any(axis=0)).all():
            candidate_tile = candidate_tile[keep_mask]
            scores = scores[:, keep_mask]
            viable = viable[:, keep_mask]
    rows, columns = np.nonzero(viable)
    query_idx = query_tile[rows]
    candidate_idx = candidate_tile[columns]
    scores = scores[rows, columns]
    thresholds = thresholds[rows]
    for block in blocks:
        scores += (
            queries.blocks[block][:, query_idx]
            * candidates.blocks[block][:, candidate_idx]
        ).sum(axis=0)
        viable = (
            scores
            + queries.mass[block, query_idx] * candidates.mass[block, candidate_idx]
            >= thresholds
        )
        query_idx = query_idx[viable]
        candidate_idx = candidate_idx[viable]
        scores = scores[viable]
        thresholds = thresholds[viable]
    scores = scores.astype(np.int64)
    return np.stack([query_idx, candidate_idx, scores])[:, scores > thresholds]


def _pad_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to a multiple of the block size."""
    sizes = pc.list_value_length(vectors).to_numpy()
    width = (
        max(math.ceil(sizes.max() / _DIMENSIONS_PER_BLOCK), 1) * _DIMENSIONS_PER_BLOCK
    )
    matrix = np.zeros((len(sizes), width), np.int64)
    matrix[np.arange(width) < sizes[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix
