"""Predict document toxicity with ordinal regression on term presence features.

A term is either a lowercased word stripped of surrounding punctuation, or a prefix of that word.
Prefixes act as stems, so the model generalizes to word forms missing from the training data.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestitch.llm import arrays
from ridestitch.llm.documents import with_derived_columns
from ridestitch.llm.execution import batch_udf, map_each_batch
from ridestitch.llm.ordinal_regression import (
    exceedance_probabilities,
    fit_cumulative_logit,
)
from ridestitch.llm.words import dictionary_encode, split_words

_STEM_LETTERS = 4
# Minimum log-likelihood ratio, in nats, for a term to count as more frequent in toxic text.
_MIN_LIKELIHOOD_RATIO = 8.0
# Large samples make even weak associations significant, so also require a minimum effect size.
_MIN_ODDS_RATIO = 4.0


@dataclass(frozen=True)
class SeverityModel:
    """Per-term weights, grades in ascending order, and the thresholds between adjacent grades."""

    terms: list[str]
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray


def select_toxic_terms(
    labelled: DataFrame, label: str = "toxic", limit: int = 2048
) -> list[str]:
    """Return up to `limit` terms most significantly associated with a `label` above 0.

    Terms are counted over all rows with a non-null label and ranked by likelihood ratio, which
    keeps rare terms from ranking highly by chance. Ties are broken lexicographically.
    """
    examples = labelled.select(
        "text", (F.col(label).cast("int") > 0).cast("int").alias("toxic")
    )
    examples = examples.dropna(subset="toxic")
    (base_rate,) = examples.agg(F.avg("toxic")).first()
    if base_rate in (None, 0, 1):
        return []
    term_counts = map_each_batch(
        examples, _count_terms, "term string, documents long, toxic long"
    )
    n_docs = F.sum("documents")
    n_toxic = F.sum("toxic")
    log_likelihood_ratio = sum(
        F.zeroifnull(observed * F.log(observed / (n_docs * expected_rate)))
        for observed, expected_rate in (
            (n_toxic, base_rate),
            (n_docs - n_toxic, 1 - base_rate),
        )
    )
    has_high_odds = n_toxic * (1 - base_rate) >= _MIN_ODDS_RATIO * base_rate * (
        n_docs - n_toxic
    )
    terms = term_counts.groupBy("term").agg(
        F.when(has_high_odds, log_likelihood_ratio).alias("nats")
    )
    ranked = terms.filter(F.col("nats") >= _MIN_LIKELIHOOD_RATIO).orderBy(
        F.desc("nats"), "term"
    )
    return [row.term for row in ranked.limit(limit).collect()]


def fit_severity(
    graded: DataFrame,
    terms: list[str],
    max_examples: int = 50_000,
    penalty: float = 0.3,
) -> SeverityModel:
    """Fit a weight for each of `terms` from rows with a `text` and a `grade` (0 is non-toxic).

    Training runs on the driver, on at most `max_examples` rows sampled by hash and reduced to their
    matching terms. Duplicate rows and rows with a null grade are dropped. If only one grade occurs,
    the model always predicts it; with no examples, it predicts 0.
    """
    graded = graded.select("text", F.col("grade").cast("int")).dropna(subset="grade")
    matched_terms = _match_terms(graded.sparkSession, terms).alias("terms")
    examples = graded.select(
        F.xxhash64("text").alias("hash"), "grade", matched_terms
    ).distinct()
    sample = examples.orderBy("hash", "grade").limit(max_examples).toArrow()
    grades, ranks = np.unique(sample["grade"].to_numpy(), return_inverse=True)
    term_lists = sample["terms"].combine_chunks()
    rows = pc.list_parent_indices(term_lists).to_numpy()
    features = term_lists.flatten().to_numpy()
    weights, thresholds = fit_cumulative_logit(
        rows, features, ranks, len(terms), penalty
    )
    return SeverityModel(
        terms, weights, grades if len(grades) else np.zeros(1, int), thresholds
    )


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add `expected_severity`, the median `grade`, `p_toxic` (P(grade > 0)) and `toxic`.

    A text that is null, empty or has no known terms gets the model's lowest severity. If two grades
    tie for the median, the lower one is used.
    """

    def predict(texts: pa.Array) -> pa.Array:
        rows, features = _find_term_occurrences(texts, model.terms)
        exceedance = exceedance_probabilities(
            np.bincount(rows, model.weights[features], len(texts)), model.thresholds
        )
        grade_probs = -np.diff(exceedance, axis=1, prepend=1, append=0)
        median = model.grades[(exceedance > 0.5).sum(axis=1)].astype(np.int32)
        columns = [grade_probs @ model.grades, median, grade_probs @ (model.grades > 0)]
        return pa.StructArray.from_arrays(columns, names)

    names = ["expected_severity", "grade", "p_toxic"]
    return_type = "expected_severity double, grade int, p_toxic double"
    return with_derived_columns(
        docs,
        batch_udf(docs.sparkSession, predict, return_type)("text"),
        lambda result: {
            **{name: result[name] for name in names},
            "toxic": result["grade"] > 0,
        },
    )


def grade_by_intensity(
    labelled: DataFrame, terms: list[str], levels: int = 3
) -> DataFrame:
    """Derive (text, grade) from rows with a `text` and a binary `toxic` label.

    Non-toxic rows get 0 and unlabelled rows get null. Toxic rows are binned into grades 1 to
    `levels` by how many of the `terms` they contain, as evenly as ties allow.
    """
    examples = labelled.select(
        "text", (F.col("toxic").cast("int") > 0).cast("int").alias("grade")
    )
    toxic = examples.filter("grade = 1").select(
        "text", F.size(_match_terms(labelled.sparkSession, terms)).alias("used")
    )
    histogram = sorted(toxic.groupBy("used").count().collect())
    term_counts, doc_counts = np.array(histogram, np.int64).reshape(-1, 2).T
    bins = levels * (np.cumsum(doc_counts) - doc_counts) // max(doc_counts.sum(), 1)
    cutoffs = term_counts[arrays.run_start_mask(bins)][1:].tolist()
    grade = sum(((F.col("used") >= cutoff).cast("int") for cutoff in cutoffs), F.lit(1))
    return examples.filter("grade IS DISTINCT FROM 1").union(
        toxic.select("text", grade)
    )


def _count_terms(batch: pa.RecordBatch) -> dict:
    rows, word_ids, word_terms, terms = _terms(batch["text"])
    rows, word_ids = _distinct_pairs(rows, word_ids)
    rows, term_ids = _distinct_pairs(np.tile(rows, 2), word_terms[:, word_ids].ravel())
    toxic_counts = np.bincount(term_ids, batch["toxic"].to_numpy()[rows], len(terms))
    doc_counts = np.bincount(term_ids, minlength=len(terms))
    return {
        "term": terms,
        "documents": doc_counts,
        "toxic": toxic_counts.astype(np.int64),
    }


def _match_terms(spark: SparkSession, vocabulary: list[str]) -> Column:
    def match_batch(texts: pa.Array) -> pa.Array:
        rows, features = _find_term_occurrences(texts, vocabulary)
        bounds = arrays.sizes_to_bounds(np.bincount(rows, minlength=len(texts)))
        return arrays.list_column(features.astype(np.int32), bounds)

    return batch_udf(spark, match_batch, "array<int>")("text")


def _find_term_occurrences(
    texts: pa.Array, vocabulary: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, vocabulary index) pairs of the terms found in `texts`."""
    rows, word_ids, word_terms, terms = _terms(texts)
    vocab_indices = (
        pc.index_in(terms, pa.array(vocabulary, terms.type))
        .fill_null(-1)
        .to_numpy()[word_terms]
    )
    matches = np.flatnonzero((vocab_indices >= 0).any(axis=0)[word_ids])
    rows = np.tile(rows[matches], 2)
    features = vocab_indices[:, word_ids[matches]].ravel()
    return _distinct_pairs(rows[features >= 0], features[features >= 0])


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Return each word's row index and id, the two term ids per word id, and the distinct terms."""
    words, bounds = split_words(texts)
    word_ids, distinct_words = dictionary_encode(words.cast(pa.string()))
    normalized = pc.utf8_lower(pc.utf8_trim(distinct_words, string.punctuation))
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(normalized, 0, _STEM_LETTERS), "-", ""
    )
    word_terms, terms = dictionary_encode(pa.concat_arrays([normalized, stems]))
    return arrays.parent_indices(bounds), word_ids, word_terms.reshape(2, -1), terms


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort((left.astype(np.int64) << 32) | right)
    return np.divmod(pairs[arrays.run_start_mask(pairs)], 1 << 32)
