"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints."""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestitch.llm import arrays
from ridestitch.llm.documents import document_key, temp_column_name, join_results
from ridestitch.llm.execution import Store, batch_udf, lasting, working_tables
from ridestitch.llm.gray_index import GrayIndex
from ridestitch.llm.words import split_words
from ridestitch.operators.components import connected_components
from ridestitch.operators.groups import map_groups

_SEED = 42
_CELL_KEYS = ["mask", "pattern"]
_BITS = [*(1 << bit_index for bit_index in range(63)), -(1 << 63)]
_BITS_OF_BYTES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_size: int = 50_000,
) -> DataFrame:
    """Transitively group documents whose fingerprints differ in at most `max_distance` bits.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's
    ASCII-lowercased shingles. A text shorter than `shingle_words` forms a single shingle. A null or
    blank text has fingerprint 0 and is grouped like any other. `cell_size` limits the number of
    fingerprints per index and does not affect the result.

    Adds `fingerprint` (64 bits as a long) and `component_id`, the minimum id in the document's
    group, which is null only if every id in the group is null.
    """
    groups = _assign_groups(docs, shingle_words, max_distance, cell_size)
    return join_results(docs, document_key(), groups.drop("leads"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_size: int = 50_000,
) -> DataFrame:
    """Keep exactly one unmodified row from each group found by `group_near_duplicates`.

    The canonical row is the one with the minimum id, nulls last. Ties are broken by text hash, and
    identical rows are deduplicated.
    """
    key = temp_column_name()
    canonical = _assign_groups(docs, shingle_words, max_distance, cell_size).filter(
        "leads"
    )
    keyed = docs.withColumn(key, document_key())
    return (
        keyed.join(canonical.select(F.col("key").alias(key)), key)
        .dropDuplicates([key])
        .drop(key)
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, cell_size: int, store: Store
) -> DataFrame:
    """Return edges (a, b) with the same connected components as all pairs within `radius`.

    `fingerprints` must be distinct. By the pigeonhole principle, two fingerprints within `radius`
    match on at least one of `radius + 1` bit blocks. Each fingerprint is therefore assigned to one
    cell per block, keyed by its masked bits, and a task searches each cell's Gray index. Oversized
    cells are split the same way on the bits that still vary among their members. Each cell emits
    at most one edge per member instead of enumerating all pairs.
    """
    cell_size = max(cell_size, 1 << radius)
    blocks = [sum(_BITS[offset :: radius + 1]) for offset in range(radius + 1)]
    root_cell = fingerprints.withColumns(
        {"mask": F.lit(0).cast("long"), "blocks": F.lit(blocks)}
    )
    members = _partition_into_cells(root_cell)
    leaf_cells = []
    while True:
        cell_stats = members.groupBy(*_CELL_KEYS).agg(
            F.count("*").alias("size"),
            F.bit_and("fingerprint")
            .bitwiseXOR(F.bit_or("fingerprint"))
            .alias("varying"),
        )
        oversized = cell_stats.filter(F.col("size") > cell_size)
        oversized = store(
            oversized.select(*_CELL_KEYS, _block_masks(radius).alias("blocks"))
        )
        if oversized.isEmpty():
            break
        leaf_cells.append(members.join(oversized, _CELL_KEYS, "left_anti"))
        members = store(
            _partition_into_cells(members.join(oversized, _CELL_KEYS)).distinct()
        )
    members = reduce(DataFrame.unionByName, leaf_cells, members)
    return map_groups(
        members, _CELL_KEYS, [], partial(_search_cells, radius), "a long, b long"
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, radius: int, cell_size: int
) -> DataFrame:
    """Return (key, fingerprint, component_id, leads) for each distinct row.

    `leads` flags the canonical row of each group.
    """
    if shingle_words < 1 or not 0 <= radius < 16:
        raise ValueError(
            "a shingle has at least one word, and the distance is from 0 to 15"
        )

    def compute_simhash(texts: pa.Array) -> pa.Array:
        return pa.array(_majority_bits(*_shingle_hashes(texts, shingle_words)))

    fingerprint = batch_udf(docs.sparkSession, compute_simhash, "long")("text").alias(
        "fingerprint"
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")
    with working_tables(docs.sparkSession, "simhash") as store:
        rows = store(
            docs.select(document_key().alias("key"), "doc_id", fingerprint).distinct()
        )
        nodes = store(rows.groupBy("fingerprint").agg(F.min(sort_key).alias("first")))
        edges = store(find_near_duplicate_edges(nodes, radius, cell_size, store))
        components = connected_components(edges).withColumnRenamed(
            "node", "fingerprint"
        )
        nodes = nodes.join(components, "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
        canonical = store(
            nodes.groupBy("component").agg(F.min("first").alias("leader"))
        )
        canonical_lookup = nodes.join(canonical, "component").select(
            "fingerprint", "leader"
        )
        return lasting(
            rows.join(canonical_lookup, "fingerprint").selectExpr(
                "key",
                "fingerprint",
                "leader.doc_id AS component_id",
                "key = leader.key AS leads",
            )
        )


def _block_masks(radius: int) -> Column:
    """Distribute the set bits of the `varying` column round-robin across `radius + 1` masks."""
    bits = F.filter(F.lit(_BITS), lambda bit: bit.bitwiseAND(F.col("varying")) != 0)

    def build_mask(block_index: Column) -> Column:
        block_bits = F.filter(bits, lambda _, i: i % (radius + 1) == block_index)
        return F.aggregate(
            block_bits, F.lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(radius)), build_mask)


def _partition_into_cells(members: DataFrame) -> DataFrame:
    exploded = members.select("fingerprint", "mask", F.explode("blocks").alias("block"))
    return exploded.selectExpr(
        "mask | block AS mask", "fingerprint & (mask | block) AS pattern", "fingerprint"
    )


def _search_cells(radius: int, members: pa.Table, bounds: np.ndarray) -> pa.Table:
    index = GrayIndex(
        members["fingerprint"].to_numpy().view(np.uint64), arrays.parent_indices(bounds)
    )
    src = index.fingerprints.view(np.int64)
    dst = index.representatives(radius).view(np.int64)
    return pa.table({"a": src[src != dst], "b": dst[src != dst]})


def _shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes and each text's offsets into it."""
    words, bounds = split_words(pc.ascii_lower(texts))
    joined = pc.binary_join(
        arrays.list_column(words.cast(pa.binary()), bounds[[0, -1]]), b" "
    )
    data = joined[0].as_py()
    hash_fn = xxhash.xxh64_intdigest
    offsets = arrays.sizes_to_bounds(pc.binary_length(words).to_numpy() + 1)
    word_counts = np.diff(bounds)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingle_starts = arrays.concat_ranges(bounds[:-1], shingle_counts)
    shingle_ends = shingle_starts + np.repeat(
        np.minimum(word_counts, width), shingle_counts
    )
    spans = zip(
        memoryview(offsets[shingle_starts]), memoryview(offsets[shingle_ends] - 1)
    )
    hashes = np.fromiter(
        (hash_fn(data[start:end], _SEED) for start, end in spans), np.uint64
    )
    return hashes, arrays.sizes_to_bounds(shingle_counts)


def _majority_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the bits set in more than half of each text's hashes, counted via byte histograms."""
    n_texts = len(bounds) - 1
    bin_offsets = 256 * arrays.parent_indices(bounds)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * n_texts).reshape(n_texts, 256)
        @ _BITS_OF_BYTES
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    is_majority = 2 * np.hstack(bit_counts) > np.diff(bounds)[:, None]
    return np.packbits(is_majority, axis=1).view(np.int64).ravel()
