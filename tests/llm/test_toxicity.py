"""Tests for ordinal regression on numeric features and on text. The toxic terms are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridestitch.llm.ordinal_regression import (
    exceedance_probabilities,
    fit_cumulative_logit,
)
from ridestitch.llm.toxicity import (
    fit_severity,
    grade_by_intensity,
    score_severity,
    select_toxic_terms,
)
from tests.llm.builders import (
    to_sorted_tuples,
    documents,
    make_markov_text,
    make_edge_case_rows,
    with_conflicting_columns,
)

TERMS_BY_GRADE = [[""], ["Grumph,", "pfuit"], ["snarx!", "drubb"], ["xkrull", "WROGG"]]


def make_graded_texts(spark, seeds):
    rows = [
        (
            f"{make_markov_text(n, 40)} {random.Random(n).choice(TERMS_BY_GRADE[n % 4])}",
            n % 4,
        )
        for n in seeds
    ]
    return spark.createDataFrame(
        [*rows, (None, 0), ("xkrull", None)], "text string, grade int"
    )


def fit_model(graded):
    return fit_severity(graded, select_toxic_terms(graded, "grade"))


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(make_graded_texts(spark, [*range(400), *range(400, 6000, 4)]))


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    features = rng.random((20_000, 4)) < 0.3
    weights = [0, 1, 2, 4]
    thresholds = [1, 2.5, 5]
    probabilities = exceedance_probabilities(features @ weights, np.array(thresholds))
    grades = (rng.random((len(probabilities), 1)) < probabilities).sum(axis=1)
    fitted_params = fit_cumulative_logit(*np.nonzero(features), grades, 4, penalty=0)
    assert np.concatenate(fitted_params) == pytest.approx(
        weights + thresholds, abs=0.12
    )


def test_predicts_held_out_grades(spark, model):
    holdout = make_graded_texts(spark, range(7000, 7200)).withColumn(
        "truth", F.col("grade")
    )
    scored = score_severity(holdout.filter("truth IS NOT NULL"), model).collect()
    assert np.mean([row.grade == row.truth for row in scored]) > 0.97
    assert np.mean([abs(row.expected_severity - row.truth) for row in scored]) < 0.2
    assert all(row.toxic == (row.p_toxic > 0.5) for row in scored)


def test_edge_case_rows_are_scored_as_non_toxic(spark, model):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "toxic", "grade", "terms"
    )
    assert to_sorted_tuples(
        score_severity(docs, model), "doc_id", "grade", "toxic", "terms"
    ) == to_sorted_tuples([(row[0], 0, False, "mine") for row in make_edge_case_rows()])
    assert score_severity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("rows, grade", [([], 0), ([("a", 2), ("b", 2), ("b", 2)], 2)])
def test_fewer_than_two_grades_yield_constant_model(spark, rows, grade):
    constant_model = fit_model(spark.createDataFrame(rows, "text string, grade int"))
    scored = score_severity(documents(spark, make_edge_case_rows()[:4]), constant_model)
    assert set(to_sorted_tuples(scored, "expected_severity", "grade", "toxic")) == {
        (grade, grade, grade > 0)
    }


def test_binary_labels_are_graded_by_toxic_term_count(spark):
    toxic_terms = ["grumph", "snarx", "xkrull"]
    term_counts = [0] * 600 + [1, 2, 3] * 20
    rows = [
        (" ".join([make_markov_text(n, 5), *toxic_terms[:count]]), min(count, 1))
        for n, count in enumerate(term_counts)
    ]
    labelled = spark.createDataFrame([*rows, (None, None)], "text string, toxic int")
    graded = grade_by_intensity(labelled, select_toxic_terms(labelled))
    expected = [(text, count) for (text, _), count in zip(rows, term_counts)]
    assert to_sorted_tuples(graded, "text", "grade") == to_sorted_tuples(
        [*expected, (None, None)]
    )
