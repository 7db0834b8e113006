"""Tests that token length histogram statistics match those computed directly from the documents."""

import math
from fractions import Fraction

import pytest

from ridestitch.llm.bpe import Tokenizer
from ridestitch.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.llm.builders import (
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    make_document_rows,
    with_conflicting_columns,
)

ROWS = make_edge_case_rows() + make_document_rows(
    [" a" * size for size in (1023, 1024, 1024, 1025, 5000)]
)


@pytest.fixture(scope="module")
def lengths(library_tokenizer):
    return sorted(len(library_tokenizer.encode(row[1] or "").ids) for row in ROWS)


@pytest.fixture(scope="module")
def histogram(spark):
    docs = with_conflicting_columns(
        documents(spark, ROWS), "n_tokens", "n_docs", "block"
    )
    return length_histogram(docs, Tokenizer(spark))


def test_histogram_matches_brute_force(histogram, lengths):
    expected = [
        (
            n_tokens,
            lengths.count(n_tokens),
            sum(length >= n_tokens for length in lengths),
            sum(length for length in lengths if length >= n_tokens),
            len(lengths),
            sum(lengths),
            max((length + 1 for length in lengths if length < n_tokens), default=0),
            sum(length <= n_tokens for length in lengths) / len(lengths),
            sum(min(length, n_tokens) for length in lengths),
        )
        for n_tokens in set(lengths)
    ]
    assert to_sorted_tuples(histogram, "*") == to_sorted_tuples(expected)


def test_quantiles(histogram, lengths):
    ranks = {
        n / 100: max(math.ceil(Fraction(n, 100) * len(lengths)), 1) for n in range(101)
    }
    expected = [(quantile, lengths[rank - 1]) for quantile, rank in ranks.items()]
    assert to_sorted_tuples(
        length_quantiles(histogram, list(ranks)), "*"
    ) == to_sorted_tuples(expected)


def test_truncated_totals_at_between_and_beyond_observed_lengths(histogram, lengths):
    limits = sorted(
        {max(length + delta, 0) for length in lengths for delta in (-1, 0, 1, 10**10)}
    )
    retained_tokens = {
        limit: sum(min(length, limit) for length in lengths) for limit in limits
    }
    expected = [
        (
            limit,
            sum(length > limit for length in lengths),
            retained_tokens[limit],
            sum(lengths) - retained_tokens[limit],
        )
        for limit in limits
    ]
    assert to_sorted_tuples(
        truncated_totals(histogram, limits), "*"
    ) == to_sorted_tuples(expected)


def test_empty_input(spark):
    empty = length_histogram(documents(spark, []), Tokenizer(spark))
    assert empty.isEmpty()
    assert (
        length_quantiles(empty, [0.5]).isEmpty()
        and truncated_totals(empty, [8]).isEmpty()
    )
