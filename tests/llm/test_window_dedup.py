"""Tests for word-level sliding window deduplication."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ridestitch.llm.arrays import (
    RollingHash,
    sizes_to_bounds,
    pack_positions,
    unpack_positions,
)
from ridestitch.llm.window_dedup import remove_repeated_windows, partition_window_hashes
from ridestitch.runtime import settings
from tests.llm.brute_force import (
    mark_repeated_positions,
    find_marked_spans,
    unmarked,
    split_words,
)
from tests.llm.builders import (
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    make_random_text,
    make_document_rows,
    with_conflicting_columns,
)

SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}


def assert_matches_brute_force(spark, rows, window):
    docs = with_conflicting_columns(
        documents(spark, rows), "removed", "n_words", "bucket"
    )
    actual = [
        (
            r.doc_id,
            r.n_words,
            r.n_removed,
            [*map(tuple, r.removed)],
            split_words(r.kept_text),
            r.key,
        )
        for r in remove_repeated_windows(docs, window).collect()
    ]
    tokenized_docs = [tuple(split_words(row[1])) for row in rows]
    expected = [
        (
            row[0],
            len(words),
            sum(mask),
            find_marked_spans(mask),
            unmarked(words, mask),
            "mine",
        )
        for row, words, mask in zip(
            rows, tokenized_docs, mark_repeated_positions(tokenized_docs, window)
        )
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_rolling_hash_matches_polynomial_hash_of_each_window():
    values = [3, 2**63 + 1, 4, 1, 5, 9]
    base = 0xDEADBEEF
    expected = [
        sum(values[offset + j] * base ** (3 - j) for j in range(3)) % 2**64
        for offset in range(4)
    ]
    assert RollingHash(base)(np.array(values, np.uint64), 3).tolist() == expected


@given(st.lists(st.lists(st.integers(0, 2**31 - 1)).map(sorted)))
def test_pack_unpack_positions_round_trip(groups):
    flat = [position for group in groups for position in group]
    bounds = sizes_to_bounds(list(map(len, groups)))
    unpacked, unpacked_bounds = unpack_positions(
        pack_positions(np.array(flat, np.int64), bounds)
    )
    assert (unpacked.tolist(), unpacked_bounds.tolist()) == (flat, bounds.tolist())


def test_partitioned_hashes_are_independent_of_row_order(spark):
    rows = make_edge_case_rows() + make_document_rows(
        [f"{make_random_text(n, 9)} {make_random_text(n % 3, 9)}" for n in range(20)]
    )
    with settings(spark, SMALL_ARROW_BATCH_CONF):
        baseline, reordered = (
            to_sorted_tuples(
                partition_window_hashes(
                    documents(spark, input_rows).coalesce(1), 5, buckets=4
                ),
                "*",
            )
            for input_rows in (rows, random.Random(0).sample(rows, len(rows)))
        )
    assert baseline == reordered


@pytest.mark.parametrize("batches", [{}, SMALL_ARROW_BATCH_CONF], ids=["usual", "tiny"])
def test_edge_case_rows_and_passages_near_window_size(spark, batches):
    texts = [
        f"{make_random_text(n, 9)}\n{make_random_text(-k, k)}"
        for k in (34, 35, 36)
        for n in (k, 9 * k)
    ]
    texts += [
        f"{make_random_text(1000 + n, 40)} {make_random_text(77, 60)} {make_random_text(2000 + n, n)}"
        for n in range(40)
    ]
    with settings(spark, batches):
        assert_matches_brute_force(
            spark, make_edge_case_rows() + make_document_rows(texts), 35
        )


def test_duplicate_row_count_is_preserved_across_batches(spark):
    with settings(spark, SMALL_ARROW_BATCH_CONF):
        assert_matches_brute_force(
            spark,
            make_document_rows([make_random_text(1, 40)]) * 20
            + make_document_rows(["a b"], 0),
            35,
        )


@pytest.mark.parametrize("window", [1, 7])
def test_texts_with_few_distinct_words(spark, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("abA", k=rng.randrange(50))) for _ in range(60)]
    assert_matches_brute_force(spark, make_document_rows([*texts, "unique"]), window)


def test_preserves_whitespace_in_remaining_text(spark):
    docs = documents(spark, make_document_rows([" Title\n\nx  y\tz\nEnd.\n", "x y z"]))
    assert to_sorted_tuples(remove_repeated_windows(docs, 3), "kept_text") == [
        (" Title\n\nEnd.\n",),
        ("",),
    ]


def test_empty_input_and_texts_without_windows(spark):
    assert_matches_brute_force(spark, [], 35)
    assert_matches_brute_force(spark, make_document_rows([None, ""]), 35)
