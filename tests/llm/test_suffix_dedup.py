"""Tests for byte-level substring deduplication and its radix sort and anchor selection."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridestitch.llm.anchors import MAX_RUN_WINDOWS, find_anchored_runs
from ridestitch.llm.radix_sort import find_duplicate_suffixes
from ridestitch.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.brute_force import mark_repeated_positions, find_marked_spans, unmarked
from tests.llm.builders import (
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    make_random_text,
    make_document_rows,
    with_conflicting_columns,
)


def assert_matches_brute_force(spark, rows, min_bytes, **options):
    docs = with_conflicting_columns(
        documents(spark, rows), "removed", "bytes", "owner", "n_bytes"
    )
    actual = [
        (
            r.doc_id,
            r.n_bytes,
            r.n_removed,
            list(map(tuple, r.removed)),
            r.kept_bytes,
            r.owner,
        )
        for r in remove_repeated_bytes(docs, min_bytes, **options).collect()
    ]
    texts = [(row[1] or "").encode() for row in rows]
    expected = [
        (
            row[0],
            len(text),
            sum(mask),
            find_marked_spans(mask),
            bytes(unmarked(text, mask)),
            "mine",
        )
        for row, text, mask in zip(
            rows, texts, mark_repeated_positions(texts, min_bytes)
        )
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"abcabcabc"]), max_size=40),
    st.integers(1, 26),
)
def test_radix_sort_returns_duplicate_windows_in_sorted_order(parts, depth):
    data = b"".join(parts)
    starts = np.arange(max(len(data) - depth + 1, 0))
    counts = Counter(data[offset : offset + depth] for offset in starts)
    duplicate_starts = find_duplicate_suffixes(
        np.frombuffer(data, np.uint8), starts, starts == 0, depth
    )
    assert len(set(duplicate_starts)) == len(duplicate_starts)
    expected = sorted(window for window in counts.elements() if counts[window] > 1)
    assert [data[offset : offset + depth] for offset in duplicate_starts] == expected


@pytest.mark.parametrize("anchor_width", [1, 9, 24])
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(anchor_width):
    long_text = make_random_text(1, 9000).encode()
    texts = [
        long_text,
        b"",
        b"short",
        long_text[5:] + b"ab" * 900,
        b"y" * 24,
        b"z" * 700,
    ]
    anchors, seen = {}, Counter()
    for text_idx, start, length, anchor, _ in zip(
        *find_anchored_runs(pa.array(texts), 24, anchor_width)
    ):
        assert 1 <= length - 23 <= MAX_RUN_WINDOWS
        for offset in range(start, start + length - 23):
            seen[text_idx, offset] += 1
            assert (
                anchors.setdefault(texts[text_idx][offset : offset + 24], anchor)
                == anchor
            )
    assert seen == {
        (n, offset): 1
        for n, text in enumerate(texts)
        for offset in range(len(text) - 23)
    }


def test_edge_case_rows_and_passages_near_min_bytes(spark):
    passages = [
        make_random_text(n, 99).encode("ascii", "ignore")[:n].decode()
        for n in (199, 200, 201)
    ]
    texts = [
        f"{delimiter}{passage}{delimiter}" for passage in passages for delimiter in "12"
    ]
    cross_doc_passage = make_random_text(55, 40)
    texts += [
        cross_doc_passage,
        cross_doc_passage[:140],
        cross_doc_passage[140:280],
        "q" * 200,
        "w" * 201,
    ]
    assert_matches_brute_force(
        spark, make_edge_case_rows() + make_document_rows(texts), 200
    )


def test_skewed_group_from_shared_passage_is_split_to_fit_a_task(spark):
    texts = [
        f"{make_random_text(n, n % 9)} {make_random_text(0, 12)} {make_random_text(-n, n % 7)}"
        for n in range(1, 120)
    ]
    assert_matches_brute_force(spark, make_document_rows(texts), 40, pieces_per_sort=3)


def test_texts_with_few_distinct_bytes(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aé", k=rng.randrange(70))) for _ in range(60)]
    assert_matches_brute_force(spark, make_document_rows(texts), 19)


def test_partially_removed_utf8_character_is_dropped_from_text(spark):
    deduplicated = remove_repeated_bytes(
        documents(spark, make_document_rows(["1 same é!", "2 same è?"])), 5
    )
    assert to_sorted_tuples(deduplicated, "kept_bytes", "kept_text") == [
        (b"1\xa9!", "1!"),
        (b"2\xa8?", "2?"),
    ]


def test_removes_multi_megabyte_duplicate(spark):
    large_text = random.Random(0).randbytes(3_000_000).hex()
    deduplicated = remove_repeated_bytes(
        documents(spark, make_document_rows([f"<{large_text}>", f"[{large_text}]"]))
    )
    assert to_sorted_tuples(deduplicated, "n_removed", "kept_text") == [
        (len(large_text), "<>"),
        (len(large_text), "[]"),
    ]


def test_empty_input(spark):
    assert_matches_brute_force(spark, [], 200)
