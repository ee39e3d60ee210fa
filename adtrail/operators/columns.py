"""Helpers for adding columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent downstream filters from recomputing it.

    Spark pushes a filter through a projection by inlining the expression. A generator blocks that pushdown.
    """
    return df.withColumn(name, F.explode(F.array(value)))
