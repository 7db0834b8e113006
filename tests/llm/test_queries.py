"""Tests for the predefined queries on the sample corpus."""

import math
import struct
from hashlib import sha256

import duckdb
import numpy as np
import pytest

from ridestitch.llm import queries, statements
from tests.compare import read_input_rows
from tests.llm import brute_force
from tests.llm.builders import to_sorted_tuples, documents, make_random_text


@pytest.fixture(scope="module")
def folder(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    return {
        row["doc_id"]: row["text"] or "" for row in read_input_rows(folder, "documents")
    }


def make_holdout_corpus(spark, source_dir, target_dir):
    """Copy a corpus, holding out a third of its labels. Return the new path and the held-out labels."""
    spark.read.parquet(f"{source_dir}/documents.parquet").write.parquet(
        f"{target_dir}/documents.parquet"
    )
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    labels.filter("doc_id % 3 > 0").write.parquet(f"{target_dir}/labels.parquet")
    return str(target_dir), labels.filter("doc_id % 3 = 0").collect()


def sha256_hex(data: bytes) -> str:
    return sha256(data).hexdigest()


def test_quality_verdicts(spark, folder, texts):
    actual = queries.quality_verdicts(spark, folder).collect()
    expected = [
        (doc_id, *brute_force.compute_base_metrics(text))
        for doc_id, text in texts.items()
    ]
    assert to_sorted_tuples([row[:7] for row in actual]) == to_sorted_tuples(expected)
    assert not any(row.kept for row in actual if row.base_failed)
    assert np.mean([row.kept for row in actual if not row.base_failed]) > 0.97


def test_bpe_round_trip(spark, folder, texts, library_tokenizer):
    expected = []
    for doc_id, text in texts.items():
        ids = library_tokenizer.encode(text, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected.append(
            (doc_id, len(ids), sha256_hex(packed), sha256_hex(text.encode()))
        )
    assert to_sorted_tuples(
        queries.bpe_round_trip(spark, folder), "*"
    ) == to_sorted_tuples(expected)


def test_repeated_word_windows(spark, folder, texts):
    tokenized_docs = [tuple(brute_force.split_words(text)) for text in texts.values()]
    expected = [
        (
            doc_id,
            len(words),
            sum(mask),
            sha256_hex(" ".join(brute_force.unmarked(words, mask)).encode()),
        )
        for doc_id, words, mask in zip(
            texts,
            tokenized_docs,
            brute_force.mark_repeated_positions(tokenized_docs, 35),
        )
    ]
    assert to_sorted_tuples(
        queries.repeated_word_windows(spark, folder), "*"
    ) == to_sorted_tuples(expected)


def test_repeated_byte_strings(spark, folder, texts):
    encoded_texts = [text.encode() for text in texts.values()]
    expected = []
    for doc_id, text_bytes, mask in zip(
        texts, encoded_texts, brute_force.mark_repeated_positions(encoded_texts, 200)
    ):
        kept_bytes = bytes(brute_force.unmarked(text_bytes, mask))
        spans = brute_force.find_marked_spans(mask)
        expected.append(
            (doc_id, len(text_bytes), sum(mask), len(spans), sha256_hex(kept_bytes))
        )
    assert to_sorted_tuples(
        queries.repeated_byte_strings(spark, folder), "*"
    ) == to_sorted_tuples(expected)


def test_near_duplicate_groups(spark, folder, texts):
    fingerprints = {
        doc_id: brute_force.fingerprint(text) for doc_id, text in texts.items()
    }
    expected = []
    for group in brute_force.group_by_hamming_distance(set(fingerprints.values()), 3):
        members = [doc_id for doc_id in fingerprints if fingerprints[doc_id] in group]
        expected += [
            (doc_id, f"{fingerprints[doc_id]:016x}", min(members)) for doc_id in members
        ]
    assert to_sorted_tuples(
        queries.near_duplicate_groups(spark, folder), "*"
    ) == to_sorted_tuples(expected)


def test_nearest_embeddings(spark, folder):
    rows = [
        (row["vec_id"], [math.floor(1024 * x) for x in row["embedding"]])
        for row in read_input_rows(folder, "embeddings")
    ]
    expected = brute_force.top_k_by_dot_product(
        [row for row in rows if row[0] % 100 == 0], rows, 10
    )
    assert to_sorted_tuples(
        queries.nearest_embeddings(spark, folder), "*"
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.repeated_word_windows, statements.REPEATED_WORD_WINDOWS),
        (queries.nearest_embeddings, statements.NEAREST_EMBEDDINGS),
    ],
    ids=["windows", "embeddings"],
)
def test_query_matches_reference_sql(spark, samples, query, statement):
    folder = samples / "sf0.01"
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = connection.sql(statement)
        actual = query(spark, str(folder))
        assert (actual.columns, to_sorted_tuples(actual, "*")) == (
            expected.columns,
            to_sorted_tuples(expected.fetchall()),
        )


def test_histogram_and_packed_sequences_preserve_token_counts(
    spark, folder, texts, library_tokenizer
):
    lengths = {
        doc_id: len(library_tokenizer.encode(text).ids)
        for doc_id, text in texts.items()
    }
    packed = queries.packed_sequences(spark, folder).groupBy("doc_id").sum("n_tokens")
    assert dict(packed.collect()) == lengths
    totals = to_sorted_tuples(
        queries.token_length_histogram(spark, folder), "total_docs", "total_tokens"
    )
    assert set(totals) == {(len(lengths), sum(lengths.values()))}


@pytest.mark.parametrize(
    "ids", [(1, 2, 3), (None, None, None)], ids=["named", "unnamed"]
)
def test_near_duplicates_across_sources_are_packed_into_separate_sequences(
    spark, tmp_path, ids
):
    # The text and its near duplicates are synthetic.
    near_duplicates = [
        make_random_text(1, 100),
        make_random_text(1, 100).capitalize(),
        make_random_text(1, 100).replace(" ", "  ", 1),
    ]
    rows = [
        (doc_id, text, "en", source)
        for doc_id, text, source in zip(ids, near_duplicates, "abc")
    ]
    docs = documents(spark, [*rows, (4, make_random_text(2, 20), "en", "d")])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    chunks = queries.packed_sequences(spark, str(tmp_path)).orderBy("source").collect()
    assert [chunk.doc_id for chunk in chunks] == [*ids, 4]
    *duplicate_sequence_ids, unrelated_sequence_id = [
        chunk.sequence_id for chunk in chunks
    ]
    assert (
        len(set(duplicate_sequence_ids)) == 3
        and unrelated_sequence_id in duplicate_sequence_ids
    )


def test_toxicity_on_held_out_labels(spark, samples, tmp_path):
    # The smaller samples have too few toxic examples in languages other than English.
    folder, labels = make_holdout_corpus(spark, samples / "sf0.1", tmp_path)
    predictions = dict(
        queries.toxicity_severity(spark, folder).select("doc_id", "toxic").collect()
    )
    assert (
        np.mean([predictions[label.doc_id] for label in labels if label.toxic]) > 0.85
    )
    assert (
        np.mean([predictions[label.doc_id] for label in labels if not label.toxic])
        < 0.02
    )


def test_perplexity_on_held_out_labels(spark, samples, tmp_path):
    folder, labels = make_holdout_corpus(spark, samples / "sf0.01", tmp_path)
    predictions = dict(
        queries.perplexity_verdicts(spark, folder).select("doc_id", "kept").collect()
    )
    assert (
        np.mean([predictions[label.doc_id] for label in labels if label.quality]) > 0.97
    )
    assert (
        np.mean([predictions[label.doc_id] for label in labels if not label.quality])
        < 0.5
    )
