"""Tests that each pipeline stage removes exactly the bad data injected for that stage."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.builders import (
    to_sorted_tuples,
    documents,
    make_markov_text,
    make_edge_case_rows,
    make_document_rows,
    with_conflicting_columns,
)

CLEAN_TEXTS = {doc_id: make_markov_text(doc_id, 300) for doc_id in range(100, 160)}
PASSAGE = make_markov_text(1, 80)


def make_corpus_rows() -> list[tuple]:
    shuffled = " ".join(random.Random(0).sample(make_markov_text(2, 300).split(), 300))
    original = make_markov_text(3, 351)
    near_duplicate = f"{original} {make_markov_text(4, 1)}"
    injected = [
        None,
        "",
        "too short",
        "again " * 90,
        shuffled,
        original,
        near_duplicate,
    ]
    injected += [
        original,
        f"{make_markov_text(5, 99)}\n{PASSAGE}",
        f"{PASSAGE}\n{make_markov_text(6, 99)}",
    ]
    with_footer = [f"{text}\nPage {doc_id}" for doc_id, text in CLEAN_TEXTS.items()]
    null_id_row = (None, make_markov_text(7, 300), None, None)
    return [
        *make_document_rows(injected, 0),
        *make_document_rows(with_footer, 100),
        null_id_row,
        null_id_row,
    ]


def write_corpus(spark, corpus_dir, rows) -> str:
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    with_conflicting_columns(docs, "kept", "kept_text", "n_tokens").write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = [(doc_id, 1, 0) for doc_id in [*CLEAN_TEXTS, 100, None]] + [
        (4, 0, 0),
        (5, None, None),
    ]
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    corpus_dir = write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), make_corpus_rows()
    )
    corpus_pipeline.run(spark, corpus_dir, output=corpus_dir)
    names = ["documents.parquet", *dict(corpus_pipeline.STAGES)]
    tables = {name: spark.read.parquet(f"{corpus_dir}/{name}") for name in names}
    return {name: (df.schema, df.collect()) for name, df in tables.items()}


@pytest.mark.parametrize(
    "stage, survivors",
    [
        ("quality_rules", [4, 5, 6, 7, 8, 9, None, None]),
        ("quality_classifier", [5, 6, 7, 8, 9, None, None]),
        ("simhash_near_dedup", [5, 8, 9, None]),
        ("suffix_array_dedup", [5, 8, 9, None]),
    ],
)
def test_stage_preserves_clean_documents_and_schema(results, stage, survivors):
    schema, rows = results[stage]
    assert schema == results["documents.parquet"][0]
    assert to_sorted_tuples([(row.doc_id,) for row in rows]) == to_sorted_tuples(
        [(doc_id,) for doc_id in [*survivors, *CLEAN_TEXTS]]
    )
    for row in rows:
        assert (row.n_chars, row.kept, row.others) == (len(row.text), "mine", "mine")


def test_removes_footers_and_duplicate_passage_before_packing(
    results, library_tokenizer
):
    texts = {row.doc_id: row.text for row in results["suffix_array_dedup"][1]}
    assert all(texts[doc_id] == f"{text}\n" for doc_id, text in CLEAN_TEXTS.items())
    assert (texts[8], texts[9]) == (
        f"{make_markov_text(5, 99)}\n",
        f"\n{make_markov_text(6, 99)}",
    )
    chunks = results["best_fit_packing"][1]
    for doc_id, text in texts.items():
        n_packed_tokens = sum(
            chunk.n_tokens for chunk in chunks if chunk.doc_id == doc_id
        )
        assert n_packed_tokens == len(library_tokenizer.encode(text).ids)


@pytest.mark.parametrize(
    "stage, ids_that_stay",
    [
        (corpus_pipeline.quality_rules, [6, 7, 7, 8, 8]),
        (corpus_pipeline.quality_classifier, [4, 5, 6, 7, 7, 8, 8]),
        (corpus_pipeline.near_dedup, [1, 4, 5, 6, 7, 8, 8]),
        (corpus_pipeline.suffix_dedup, [1, 2, 3, 4, 5, 6, 7, 7, 8, 8]),
        (corpus_pipeline.packing, [1, 2, 3, 4, 5, 6, 7, 7, 8, 8]),
    ],
)
def test_stage_handles_raw_edge_case_rows(spark, tmp_path, stage, ids_that_stay):
    corpus_dir = write_corpus(spark, tmp_path, make_edge_case_rows())
    rows = stage(
        spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"), corpus_dir
    ).collect()
    ids = [row.doc_id for row in rows if not row.asDict().get("token_start")]
    assert sorted(doc_id for doc_id in ids if doc_id in range(9)) == ids_that_stay
    assert ids.count(None) == (3 if 2 in ids_that_stay else 2)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
