"""Read tables from a corpus directory and select documents by label."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestitch.sources.tables import repartition_small_input


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory at <data_dir>/<name>.parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning small inputs to use the available cores."""
    return repartition_small_input(read_corpus_table(spark, data_dir, "documents"))


def select_trusted_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the `text` of each document whose id has a label with `quality` = 1."""
    trusted_ids = labels.filter(F.col("quality") == 1).select("doc_id")
    return docs.join(trusted_ids, "doc_id", "left_semi").select("text")


def toxicity_examples(
    docs: DataFrame, labels: DataFrame, max_labels: int = 1_000_000
) -> DataFrame:
    """Return one (text, toxic) row per document and distinct toxicity label for its id.

    At most `max_labels` labels are used, sampled by hash. The limit keeps them small enough to
    broadcast, which avoids shuffling the text.
    """
    distinct_labels = labels.select("doc_id", "toxic").dropna().distinct()
    sampled_labels = distinct_labels.orderBy(F.xxhash64("doc_id"), "toxic").limit(
        max_labels
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )
