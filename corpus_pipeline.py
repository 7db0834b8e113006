"""Corpus preprocessing pipeline: filter, deduplicate and pack documents into training sequences.

Each stage consumes the previous stage's output. All stages except the last preserve the schema of
`documents` and modify only `text` and `n_chars`. Long texts are processed without truncation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestitch.llm.bpe import Tokenizer
from ridestitch.llm.corpus import (
    read_corpus_table,
    read_documents,
    select_trusted_texts,
)
from ridestitch.llm.packing import pack_sequences
from ridestitch.llm.perplexity import filter_by_perplexity
from ridestitch.llm.quality_rules import apply_quality_rules
from ridestitch.llm.simhash import drop_near_duplicates
from ridestitch.llm.suffix_dedup import remove_repeated_bytes
from ridestitch.runtime import new_workspace


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines and drop documents that are short, repetitive or heavily stripped.

    Null and empty texts are dropped. Duplicate rows are kept or dropped together, and a null
    source is treated as a separate host.
    """
    flagged_df = apply_quality_rules(_carried(docs, "source"))
    return _restore_columns(flagged_df.filter("kept"), docs, "kept_text")


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with very high perplexity under a language model of the approved documents.

    Texts without words are dropped. Duplicate rows are kept or dropped together, and a null
    language is treated as a separate language.
    """
    trusted_df = select_trusted_texts(docs, read_corpus_table(spark, sf_dir, "labels"))
    flagged_df = filter_by_perplexity(_carried(docs, "lang"), trusted_df)
    return _restore_columns(flagged_df.filter("kept"), docs, "text")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group.

    Null and empty texts form one group, duplicate rows are kept once, and null IDs sort last.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def suffix_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every repeated substring of at least 200 bytes, including across duplicate rows.

    All rows are kept, even if their text ends up empty. Null texts become empty strings.
    """
    return _restore_columns(
        remove_repeated_bytes(_carried(docs), min_bytes=200), docs, "kept_text"
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences, with no source or text repeated within a sequence.

    Long texts span multiple sequences. Every row is packed; null or empty texts become zero-token
    chunks.
    """
    return pack_sequences(
        docs, Tokenizer(spark).count("text"), cluster=F.xxhash64("text")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("simhash_near_dedup", near_dedup),
    ("suffix_array_dedup", suffix_dedup),
    ("best_fit_packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks.

    Each stage writes Parquet to `<output>/<stage name>`, by default under a new directory in
    `spark.checkpoint.dir`. Chunks reference the texts written by the stage before packing. The
    first three stages drop null, empty and duplicate texts. Empty input produces empty output.
    """
    docs = read_documents(spark, sf_dir)
    output = output or new_workspace(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


def _carried(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select an operator's inputs and nest passthrough columns in a struct to avoid collisions."""
    passthrough_cols = [
        _quote_identifier(name) for name in docs.columns if name != "text"
    ]
    return docs.select(
        "doc_id", "text", *required_cols, F.struct(*passthrough_cols).alias("others")
    )


def _restore_columns(
    df: DataFrame, reference_df: DataFrame, text_col: str
) -> DataFrame:
    """Restore the schema of `reference_df`, deriving `text` and `n_chars` from `text_col`."""
    overrides = {"text": F.col(text_col), "n_chars": F.length(text_col)}
    columns = [
        overrides.get(field.name, F.col("others")[field.name])
        .cast(field.dataType)
        .alias(field.name)
        for field in reference_df.schema
    ]
    return df.select(columns)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
