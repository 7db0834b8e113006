"""Tests for base quality metrics and per-host boilerplate line removal."""

from ridestitch.llm.quality_rules import QualityLimits, apply_quality_rules
from tests.llm.brute_force import compute_base_metrics
from tests.llm.builders import (
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    make_random_text,
    make_document_rows,
    with_conflicting_columns,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def collect_quality_results(spark, rows, **limits):
    result = apply_quality_rules(documents(spark, rows), limits=QualityLimits(**limits))
    return {row.doc_id: row for row in result.collect()}


def test_base_metrics_with_edge_case_rows_and_conflicting_columns(spark):
    repeated_passage = make_random_text(1, 13)
    texts = [
        "a #b\n\n \n \na #b\na #b \n<|>\n<|>",
        make_random_text(2, 49),
        make_random_text(3, 50),
        f"{repeated_passage} {make_random_text(4, 26)} {repeated_passage}",
        f"{repeated_passage} {make_random_text(5, 25)} {repeated_passage}",
    ]
    rows = make_edge_case_rows() + make_document_rows(texts)
    result = apply_quality_rules(
        with_conflicting_columns(documents(spark, rows), "kept", "lines", "host")
    )
    expected = [(row[0], *compute_base_metrics(row[1])) for row in rows]
    assert [row[-1] for row in expected[-4:]] == [True, False, False, True]
    assert to_sorted_tuples(
        result, "doc_id", *BASE_METRIC_COLUMNS, "kept", "lines"
    ) == to_sorted_tuples([(*row, not row[-1], "mine") for row in expected])


def test_line_is_removed_only_from_hosts_where_it_exceeds_frequency_limit(spark):
    footers = ["Page 1 of the Édition", "PAGE 2 of the édition!"]
    footers += [" page 3  of the édition", "page 4, of the édition"]
    texts = [
        f"{footer}\n{make_random_text(n, 60)}\n---\n{footer}"
        for n, footer in enumerate(footers)
    ]
    rows = make_document_rows(texts, 10, "busy") + make_document_rows(
        texts[:3], 20, "quiet"
    )
    results = collect_quality_results(spark, rows + make_document_rows(texts, 30, None))
    for n in range(4):
        assert (
            results[10 + n].kept_text
            == results[30 + n].kept_text
            == f"{make_random_text(n, 60)}\n---\n"
        )
        assert (results[10 + n].n_kept_words, results[10 + n].kept) == (61, True)
    assert [results[20 + n].kept_text for n in range(3)] == texts[:3]


def test_line_is_removed_only_above_max_line_share(spark):
    texts = [f"menu\n{make_random_text(n, 60)}" for n in range(5)] + [
        make_random_text(n, 60) for n in range(5, 10)
    ]
    rows = make_document_rows(texts, 10, "a") + make_document_rows(texts[:9], 30, "b")
    results = collect_quality_results(spark, rows, max_line_share=0.5)
    assert (results[10].n_kept_words, results[30].n_kept_words) == (61, 60)


def test_rejects_mostly_boilerplate_documents_but_keeps_exact_duplicates(spark):
    boilerplate = make_random_text(0, 70)
    texts = [
        f"{boilerplate}\n{make_random_text(n_words, n_words)}"
        for n_words in (1, 29, 30, 200)
    ]
    results = collect_quality_results(
        spark, make_document_rows(texts + [make_random_text(99, 70)] * 9)
    )
    assert [results[100 + n].kept for n in range(13)] == [False, False] + [True] * 11


def test_empty_input(spark):
    assert collect_quality_results(spark, []) == {}
