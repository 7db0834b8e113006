"""Queries that run each operator with production settings on a full table of a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestitch.llm.bpe import Tokenizer
from ridestitch.llm.corpus import (
    read_corpus_table,
    read_documents,
    toxicity_examples,
    select_trusted_texts,
)
from ridestitch.llm.execution import working_tables
from ridestitch.llm.packing import pack_sequences
from ridestitch.llm.perplexity import filter_by_perplexity
from ridestitch.llm.quality_rules import apply_quality_rules
from ridestitch.llm.simhash import group_near_duplicates
from ridestitch.llm.suffix_dedup import remove_repeated_bytes
from ridestitch.llm.token_counts import length_histogram
from ridestitch.llm.toxicity import (
    fit_severity,
    grade_by_intensity,
    score_severity,
    select_toxic_terms,
)
from ridestitch.llm.vector_search import quantize_vectors, top_inner_products
from ridestitch.llm.window_dedup import remove_repeated_windows


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate removal counts and `kept` flag."""
    return apply_quality_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.size("removed").cast("long").alias("n_removed_lines"),
        "n_kept_words",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    tokenizer = Tokenizer(spark, tokenizer_file)
    return docs.select("doc_id", tokenizer.round_trip("text").alias("trip")).select(
        "doc_id",
        F.expr("length(trip.ids) DIV 4").alias("n_tokens"),
        F.sha2("trip.ids", 256).alias("ids_sha256"),
        F.sha2("trip.text", 256).alias("decoded_sha256"),
    )


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows; return word counts and a kept-text hash per document."""
    normalized_text = F.trim(F.regexp_replace("kept_text", r"\s{2,}|[\t-\r]", " "))
    return remove_repeated_windows(read_documents(spark, data_dir), window=35).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity (0 to 3) with a model fit on labelled documents."""
    docs = read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    with working_tables(spark, "toxicity") as store:
        examples = store(toxicity_examples(docs, labels))
        terms = select_toxic_terms(examples)
        model = fit_severity(grade_by_intensity(examples, terms), terms)
    scored = score_severity(docs, model)
    return scored.select("doc_id", "expected_severity", "grade", "p_toxic", "toxic")


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and `kept` flag, using a model fit on trusted texts."""
    docs = read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    scored = filter_by_perplexity(docs, select_trusted_texts(docs, labels))
    return scored.select("doc_id", "lang", "perplexity", "threshold", "kept")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Assign document chunks to sequences, with no source or cluster repeated in a sequence.

    A cluster is a group of exact and near duplicates, as computed by `near_duplicate_groups`.
    """
    token_count = Tokenizer(spark, tokenizer_file).count("text")
    # A cluster's id is its minimum doc_id. Fill nulls, which would bypass the cluster constraint.
    non_null_id = F.coalesce("doc_id", F.xxhash64("text")).alias("doc_id")
    docs = read_documents(spark, data_dir).select(
        non_null_id,
        "text",
        "source",
        F.col("doc_id").alias("own_id"),
        token_count.alias("n_tokens"),
    )
    groups = group_near_duplicates(docs, shingle_words=3, max_distance=3)
    return pack_sequences(
        groups.withColumn("doc_id", F.col("own_id")), cluster="component_id"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its connected component.

    Documents are linked when their fingerprints are within a Hamming distance of 3.
    """
    groups = group_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    fingerprint_hex = F.format_string("%016x", "fingerprint")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the document count, quantile and truncated token total for each token length."""
    return length_histogram(
        read_documents(spark, data_dir), Tokenizer(spark, tokenizer_file)
    )


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings; return counts and a kept-bytes hash per document."""
    return remove_repeated_bytes(read_documents(spark, data_dir), min_bytes=200).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 embeddings by inner product for each `vec_id` divisible by 100."""
    vectors = quantize_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), scale=1024
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)
