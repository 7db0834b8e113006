"""The shared writer and settings for all of the library's Parquet output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ridestitch.runtime import settings

# Unlike Spark's legacy INT96 default, this type has statistics and other readers treat it as UTC.
_PARQUET_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
_MAX_ROWS_PER_FILE = 5_000_000
# Without adaptive sizing, even the smallest file would get a 1 MB Bloom filter.
_ADAPTIVE_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number": "11",
}


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    append: bool = False,
    rows_per_file: int = _MAX_ROWS_PER_FILE,
    indexed: Sequence[str] = (),
) -> None:
    """Write `df` as Parquet without overwriting. Fails if `path` exists, unless `append` is set.

    If `rows_per_file` is 0, each task writes one file per partition with no size limit. The
    `indexed` columns get Bloom filters, so point lookups can skip non-matching row groups.
    """
    writer = df.write.partitionBy(*partition_by).option(
        "maxRecordsPerFile", rows_per_file
    )
    for column in indexed:
        writer.options(
            **_ADAPTIVE_BLOOM_FILTER_OPTIONS,
            **{f"parquet.bloom.filter.enabled#{column}": True},
        )
    with settings(df.sparkSession, _PARQUET_CONF):
        writer.parquet(path, mode="append" if append else "errorifexists")
