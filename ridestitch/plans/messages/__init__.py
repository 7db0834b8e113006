"""Queries on raw messages: ingestion, feed health and dead letters."""

from pyspark.sql import DataFrame, SparkSession

from ridestitch.operators.parsing import validate_messages
from ridestitch.sources.tables import read_table, repartition_small_input


def checked_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every delivery with its parsed payload and validation error, if any."""
    return validate_messages(
        repartition_small_input(read_table(spark, data_dir, "ride_messages"))
    )
