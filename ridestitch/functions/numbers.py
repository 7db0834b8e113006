"""Guards against NaN and infinite readings from faulty meters."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(col_name: str) -> Column:
    """Check whether a double column is neither NaN nor infinite. Spark sorts NaN above infinity."""
    return F.abs(col_name) < float("inf")


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null so that aggregations ignore them."""
    return F.when(is_finite(col_name), F.col(col_name))
