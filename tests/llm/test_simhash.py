"""Tests for SimHash fingerprints, the Gray code index and near-duplicate grouping."""

import random
from collections import defaultdict

import numpy as np
import pytest

from ridestitch.llm.execution import lasting
from ridestitch.llm.gray_index import GrayIndex, gray_rank
from ridestitch.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    find_near_duplicate_edges,
)
from ridestitch.operators.components import connected_components
from tests.llm.brute_force import fingerprint, group_by_hamming_distance
from tests.llm.builders import (
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    make_random_text,
    make_document_rows,
    with_conflicting_columns,
)


def make_clustered_fingerprints(seed: int, size: int) -> set[int]:
    """Generate fingerprints by random walks that flip 1-5 bits per step and occasionally restart."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < size:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        restart = rng.random() < 0.02
        fingerprints.append(
            rng.getrandbits(64) if restart else rng.choice(fingerprints) ^ flip_mask
        )
    return set(fingerprints)


def groups_from_pairs(pairs) -> set[frozenset[int]]:
    groups = defaultdict(set)
    for member, group_id in pairs:
        groups[group_id].add(member)
    return set(map(frozenset, groups.values()))


def make_near_duplicate_rows() -> list[tuple]:
    body = make_random_text(1, 900)
    edited = [f"{body} {make_random_text(n, n)}" for n in range(30)]
    reformatted = body.replace("b", "B").replace(" ", "\n")
    return make_edge_case_rows() + make_document_rows(
        [*edited, reformatted, "two words", "ONE"]
    )


def test_neighbours_in_gray_rank_differ_in_one_bit():
    codes = np.arange(512, dtype=np.uint64) << np.uint64(55)
    ordered = codes[np.argsort(gray_rank(codes))]
    assert set(np.bitwise_count(ordered[1:] ^ ordered[:-1])) == {1}


@pytest.mark.parametrize("radius", [0, 1, 3, 6])
def test_gray_index_groups_match_brute_force(radius):
    fingerprints = make_clustered_fingerprints(radius, 1500)
    index = GrayIndex(
        np.array(list(fingerprints), np.uint64), np.zeros(len(fingerprints), int)
    )
    assignments = zip(
        index.fingerprints.tolist(), index.representatives(radius).tolist()
    )
    assert groups_from_pairs(assignments) == group_by_hamming_distance(
        fingerprints, radius
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = make_clustered_fingerprints(1, 900)
    signed = np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(value,) for value in signed], "fingerprint long")
    components = dict(
        connected_components(
            lasting(find_near_duplicate_edges(df, 3, 40, lasting))
        ).collect()
    )
    assignments = ((value % 2**64, components.get(value, value)) for value in signed)
    assert groups_from_pairs(assignments) == group_by_hamming_distance(fingerprints, 3)


def test_groups_edge_case_rows_and_near_duplicates(spark):
    rows = [(row[0], fingerprint(row[1])) for row in make_near_duplicate_rows()]
    component_ids = {
        member: min(
            (
                doc_id
                for doc_id, simhash in rows
                if simhash in group and doc_id is not None
            ),
            default=None,
        )
        for group in group_by_hamming_distance({simhash for _, simhash in rows}, 3)
        for member in group
    }
    assert (
        list(component_ids.values()).count(100) > 3
    ), "different fingerprints should be linked"
    docs = with_conflicting_columns(
        documents(spark, make_near_duplicate_rows()),
        "fingerprint",
        "component_id",
        "leads",
    )
    actual = group_near_duplicates(docs).select(
        "doc_id", "fingerprint", "component_id", "leads"
    )
    assert to_sorted_tuples(
        [
            (doc_id, simhash % 2**64, *rest)
            for doc_id, simhash, *rest in actual.collect()
        ]
    ) == to_sorted_tuples(
        [(doc_id, simhash, component_ids[simhash], "mine") for doc_id, simhash in rows]
    )


def test_deduplication_keeps_one_row_per_group(spark):
    docs = with_conflicting_columns(
        documents(spark, make_near_duplicate_rows()), "leads"
    )
    deduplicated = drop_near_duplicates(docs)
    groups = group_by_hamming_distance(
        {fingerprint(row[1]) for row in make_near_duplicate_rows()}, 3
    )
    ids = [row.doc_id for row in deduplicated.collect()]
    assert deduplicated.columns == docs.columns and len(ids) == len(groups)
    assert [ids.count(doc_id) for doc_id in (1, 2, 3, 7, 8, 100, 101)] == [
        1,
        0,
        0,
        1,
        2,
        1,
        0,
    ]


def test_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
