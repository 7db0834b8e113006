"""Tests for best-fit sequence packing with source and cluster conflict constraints."""

import random
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from ridestitch.llm.packing import best_fit, pack_sequences
from tests.llm.builders import to_sorted_tuples, with_conflicting_columns

SCHEMA = "doc_id long, n_tokens long, source string, cluster long"
BITS = st.sampled_from([0, 1, 2, 4, 8])


def pack_brute_force(chunks, capacity):
    bins, placements = [], []
    for size, source, cluster in chunks:
        candidates = [
            (-used, bin_index)
            for bin_index, bin_chunks in enumerate(bins)
            if (used := sum(chunk[0] for chunk in bin_chunks)) + size <= capacity
            and not any(chunk[1] & source or chunk[2] & cluster for chunk in bin_chunks)
        ]
        used, bin_index = min(candidates, default=(0, len(bins)))
        bins += [[]] * (bin_index == len(bins))
        bins[bin_index].append((size, source, cluster))
        placements.append((bin_index, -used))
    return placements


def collect_validated_sequences(packed, context_length):
    """Group chunks by sequence, asserting they are contiguous, fit the context and do not conflict."""
    sequences = defaultdict(list)
    for chunk in sorted(packed, key=lambda chunk: (chunk.offset, chunk.n_tokens)):
        assert chunk.offset == sum(
            previous.n_tokens for previous in sequences[chunk.sequence_id]
        )
        assert chunk.offset + chunk.n_tokens <= context_length
        sequences[chunk.sequence_id].append(chunk)
    for chunks in sequences.values():
        for column in ("source", "cluster"):
            values = [chunk[column] for chunk in chunks if chunk[column] is not None]
            assert len(values) == len(set(values))
    return sequences


def test_best_fit_skips_tighter_bins_with_conflicts():
    chunks = [(8, 1, 1), (7, 2, 2), (6, 4, 4), (5, 8, 8), (2, 1, 2)]
    assert best_fit(chunks, 10)[-1] == (2, 6)


@given(st.lists(st.tuples(st.integers(0, 10), BITS, BITS), max_size=40))
def test_best_fit_selects_tightest_compatible_bin(chunks):
    assert best_fit(chunks, 10) == pack_brute_force(chunks, 10)


def test_preserves_all_tokens_for_edge_case_rows(spark):
    rows = [
        (1, None, "a", 1),
        (2, 0, None, None),
        (3, 10, "a", 3),
        (None, 4, None, None),
    ]
    rows += [(5, 3, "b", 5), (5, 3, "b", 5), (5, 11, "c", 6), (6, 5000, "a", 7)]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "shard", "offset", "length", "copies"
    )
    packed = pack_sequences(docs, context=10, pieces_per_shard=100).collect()
    collect_validated_sequences(packed, 10)
    expected = [
        (1, 0, 0),
        (2, 0, 0),
        (3, 0, 10),
        (None, 0, 4),
        (5, 0, 3),
        (5, 0, 3),
        (5, 0, 10),
    ]
    expected += [(5, 10, 1), *((6, start, 10) for start in range(0, 5000, 10))]
    assert to_sorted_tuples(
        [(row.doc_id, row.token_start, row.n_tokens) for row in packed]
    ) == to_sorted_tuples(expected)
    assert pack_sequences(spark.createDataFrame([], SCHEMA)).collect() == []


def test_short_chunks_from_hot_source_share_sequences_with_other_sources(spark):
    rows = [(n, 5, f"s{n}", n) for n in range(20)] + [
        (n, 1, "hot", n) for n in range(20, 40)
    ]
    packed = pack_sequences(spark.createDataFrame(rows, SCHEMA), context=10).collect()
    assert len(collect_validated_sequences(packed, 10)) == 20


def test_packing_is_dense_and_order_independent_under_source_and_cluster_skew(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            rng.randint(1, 100),
            f"s{n % 3 and n % 20}",
            n if rng.random() > 1 / 3 else -1,
        )
        for n in range(6000)
    ]
    dfs = (
        spark.createDataFrame(ordered_rows, SCHEMA)
        for ordered_rows in (rows, rows[::-1])
    )
    packed, packed_reversed = (
        pack_sequences(df, context=100, pieces_per_shard=2000).collect() for df in dfs
    )
    assert to_sorted_tuples(packed) == to_sorted_tuples(packed_reversed)
    assert sum(row[1] for row in rows) > 0.95 * 100 * len(
        collect_validated_sequences(packed, 100)
    )
