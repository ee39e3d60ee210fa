"""Top-N selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    name: str = "position",
) -> DataFrame:
    """Keep the first ``limit`` rows of each group, with a 1-based row number in column ``name``.

    Spark applies limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` before the shuffle, so even the
    largest group shuffles at most ``limit`` rows per task.
    """
    if limit < 1:
        raise ValueError(f"limit must be at least 1, not {limit}")
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(F.col(name) <= limit)
