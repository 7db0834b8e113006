"""Salted joins for skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SALTS_PER_CORE = 4


def salted_left_join(
    df: DataFrame, lookup: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Left-join `df` with `lookup`, which must have at most one row per `join_key`.

    Rows are salted by the hash of `salt_by`. A lookup row is replicated only to the salts that
    occur for its key, so rare keys cost no more than in an unsalted join.
    """
    num_salts = _SALTS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(num_salts)))
    salted_lookup = salted.select(join_key, "_salt").distinct().join(lookup, join_key)
    return salted.join(salted_lookup, [join_key, "_salt"], "left").drop("_salt")
