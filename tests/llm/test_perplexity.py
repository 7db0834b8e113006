"""Tests for the sharded Kneser-Ney model against the textbook recursion, and for the perplexity filter."""

import random

import pytest

from ridestitch.llm import kneser_ney
from ridestitch.llm.kneser_ney import modified_discounts, train_kneser_ney
from ridestitch.llm.perplexity import filter_by_perplexity, score_perplexity
from ridestitch.runtime import settings
from tests.llm.brute_force import KneserNey
from tests.llm.builders import (
    to_sorted_tuples,
    documents,
    make_markov_text,
    make_edge_case_rows,
    make_random_text,
    make_document_rows,
    with_conflicting_columns,
)


def test_discounts_match_hand_computed_values():
    assert modified_discounts(60, 20, 10, 5) == pytest.approx([0.6, 1.1, 1.8])
    assert (
        modified_discounts(60, 0, 10, 5)
        == modified_discounts(60, 1, 50, 5)
        == [0.5, 1.0, 1.5]
    )


@pytest.mark.parametrize(
    "order, common_words, min_count", [(2, 999, 1), (3, 120, 2), (4, 999, 1), (4, 0, 2)]
)
def test_perplexity_matches_reference_model(spark, order, common_words, min_count):
    train_texts = [make_markov_text(n, 60) for n in range(50)] + [
        None,
        "",
        "Hello, hello. HELLO",
        make_random_text(3, 20),
    ]
    rows = make_edge_case_rows() + make_document_rows(
        [make_markov_text(n, n) for n in range(45, 60)] + ["hello Hello;"]
    )
    rows += make_document_rows(["hello " * 6000], first_id=200)
    model = train_kneser_ney(
        documents(spark, make_document_rows(train_texts)),
        order,
        common_words,
        min_count,
    )
    docs = with_conflicting_columns(documents(spark, rows), "perplexity", "shard")
    # A small shard size forces shard replication for the hot key: the word that one text repeats.
    scored = score_perplexity(docs, model, shard_size=200).collect()
    reference_model = KneserNey(train_texts, order, min_count)
    assert reference_model.discounts[order] != (0.5, 1.0, 1.5)
    assert to_sorted_tuples(
        [(*row[:4], row.shard) for row in scored]
    ) == to_sorted_tuples([(*row, "mine") for row in rows])
    for row in scored:
        expected = reference_model.perplexity(row.text)
        assert row.perplexity == (expected and pytest.approx(expected, rel=1e-5))


def test_known_words_in_large_vocabulary_have_lower_perplexity_than_gibberish(spark):
    # Both the vocabulary and the gibberish are synthetic.
    train_texts = [
        " ".join(f"w{line:03}x{n:02}" for n in range(100)) for line in range(400)
    ] * 2
    texts = [train_texts[0], train_texts[-1], " ".join(f"q{n}" for n in range(100))]
    model = train_kneser_ney(documents(spark, make_document_rows(train_texts)))
    scored = score_perplexity(
        documents(spark, make_document_rows(texts)), model
    ).orderBy("doc_id")
    first, last, gibberish = actual = [row.perplexity for row in scored.collect()]
    assert last == pytest.approx(first, rel=1e-5) and 100 * last < gibberish
    reference_model = KneserNey(train_texts, order=3, min_count=2)
    assert actual == pytest.approx(
        [reference_model.perplexity(text) for text in texts], rel=1e-5
    )


def test_scores_are_independent_of_batch_size_shard_size_and_row_order(spark):
    rows = make_edge_case_rows() + make_document_rows(
        [make_markov_text(n, n) for n in range(20, 40)]
    )
    model = train_kneser_ney(documents(spark, rows[-20:]), order=2)
    baseline = to_sorted_tuples(score_perplexity(documents(spark, rows), model), "*")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert (
            to_sorted_tuples(
                score_perplexity(documents(spark, rows[::-1]), model, 5), "*"
            )
            == baseline
        )


def test_ngrams_are_extracted_once_for_scoring_and_twice_for_training(
    spark, monkeypatch
):
    extraction_count = spark.sparkContext.accumulator(0)

    class CountingLexicon(kneser_ney.Lexicon):
        def ngrams(self, texts, order):
            extraction_count.add(len(texts))
            return super().ngrams(texts, order)

    monkeypatch.setattr(kneser_ney, "Lexicon", CountingLexicon)
    rows = make_document_rows([make_markov_text(n, 30) for n in range(12)])
    result = filter_by_perplexity(
        documents(spark, rows), documents(spark, rows[:5]), order=2
    )
    assert len(result.collect()) == 12 and extraction_count.value == 12 + 2 * 5


def test_perplexity_matches_reference_model_with_many_ngram_buckets(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "_NGRAMS_PER_BUCKET", 40)
    train_texts = [make_markov_text(n, 60) for n in range(50)] + ["hello " * 500, None]
    model = train_kneser_ney(
        documents(spark, make_document_rows(train_texts)), common_words=60
    )
    texts = [make_markov_text(n, 40) for n in range(45, 55)] + ["hello hello hello"]
    scored = score_perplexity(
        documents(spark, make_document_rows(texts)), model
    ).orderBy("doc_id")
    expected = list(map(KneserNey(train_texts, order=3, min_count=2).perplexity, texts))
    assert [row.perplexity for row in scored.collect()] == pytest.approx(
        expected, rel=1e-5
    )


def test_filter_keeps_fluent_texts_and_rejects_shuffled_texts_per_language(spark):
    def shuffle_words(text):
        return " ".join(random.Random(0).sample(text.split(), len(text.split())))

    def make_corpus(seeds, transform=str):
        languages = enumerate(["en", None])
        return [
            (n, transform(make_markov_text(n, 200, k)), lang, "a")
            for k, lang in languages
            for n in seeds
        ]

    unseen_language_rows = [
        (n, make_random_text(n, 200), "xx", "a") for n in range(200, 220)
    ]
    rows = make_corpus(range(100, 140)) + unseen_language_rows
    rows += make_corpus(range(-4, 0), shuffle_words) + [(-5, " ", "yy", "a")]
    docs = with_conflicting_columns(
        documents(spark, rows + rows[:3]), "kept", "language", "threshold"
    )
    result = filter_by_perplexity(
        docs, documents(spark, make_corpus(range(60)))
    ).collect()
    assert len(result) == len(rows) + 3
    assert all(row.kept == (row.doc_id > 0) for row in result)
    thresholds = {row.lang: row.threshold for row in result}
    assert thresholds["xx"] > 10 * thresholds["en"] and thresholds["yy"] is None


def test_filter_with_quantile_only_threshold(spark):
    docs = documents(
        spark, make_document_rows([make_markov_text(n, 30) for n in range(40)])
    )
    result = filter_by_perplexity(
        docs, docs, quantiles=(0, 0.9), reach=0, min_ratio=1, order=2
    )
    assert [row.kept for row in result.orderBy("perplexity").collect()] == [
        True
    ] * 36 + [False] * 4


def test_empty_training_set_or_empty_input(spark):
    empty_docs = documents(spark, [])
    docs = documents(spark, make_document_rows(["a b", "c", None]))
    assert to_sorted_tuples(
        filter_by_perplexity(docs, empty_docs), "doc_id", "kept"
    ) == [
        (100, True),
        (101, True),
        (102, False),
    ]
    assert filter_by_perplexity(empty_docs, docs).collect() == []
