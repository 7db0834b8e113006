"""Join operator results back to the input rows, even when ids are null or duplicated."""

import uuid
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_DTYPE = np.dtype("V12")


def document_key(*extra_cols: str) -> Column:
    """Hash `doc_id`, `text` and `extra_cols` into a null-safe 96-bit key.

    The text distinguishes rows with the same id, and the id distinguishes rows with the same text.
    """
    columns = [F.col(name) for name in ("doc_id", "text", *extra_cols)]
    hash_inputs = [*columns, *(column.isNull() for column in columns)]
    return F.unhex(
        F.format_string("%016x%08x", F.xxhash64(*hash_inputs), F.hash(*hash_inputs))
    )


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_derived_columns(
    docs: DataFrame, value: Column, derive: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Add the columns that `derive` builds from `value`, which is evaluated once, then dropped."""
    temp_col = temp_column_name()
    return (
        docs.withColumn(temp_col, value)
        .withColumns(derive(F.col(temp_col)))
        .drop(temp_col)
    )


def join_results(
    docs: DataFrame,
    join_key: Column,
    results: DataFrame,
    derive: Callable[[Column], dict[str, Column]] | None = None,
) -> DataFrame:
    """Left join `results` to `docs`, adding its columns or those that `derive` builds from them.

    `results` must have at most one row per `key`. For unmatched rows, `derive` receives a null
    struct. The text column is shuffled only if it is used downstream.
    """
    key_col = temp_column_name()
    result_col = temp_column_name()
    fields = [name for name in results.columns if name != "key"]
    result_structs = results.select(
        F.col("key").alias(key_col), F.struct(*fields).alias(result_col)
    )
    joined = docs.withColumn(key_col, join_key).join(result_structs, key_col, "left")
    columns = (
        derive(F.col(result_col))
        if derive
        else {name: F.col(result_col)[name] for name in fields}
    )
    return joined.withColumns(columns).drop(key_col, result_col)
