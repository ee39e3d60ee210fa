"""Replay a table as a log by appending one slice at a time."""

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.operators.timeline import count_at_or_before
from adtrail.sources.files import StoragePath


def append_slices(
    df: DataFrame, order_col: str, num_slices: int, log: str
) -> Iterator[int]:
    """Split ``df`` into ``num_slices`` ranges of the integer ``order_col`` and append one to ``log`` per iteration.

    All slices are written in one pass to a hidden staging directory, so each iteration only needs a rename.
    """
    spark = df.sparkSession
    staging_dir = f"{log}/_slices-{uuid.uuid4().hex}"
    quantiles = [i / num_slices for i in range(num_slices)]
    boundaries = df.agg(
        F.percentile_approx(order_col, quantiles, 100 * num_slices)
    ).first()[0] or [0]
    slice_id = F.greatest(
        count_at_or_before(F.lit(boundaries), len(boundaries), F.col(order_col)) - 1,
        F.lit(0),
    )
    df.withColumn("slice", slice_id).write.partitionBy("slice").parquet(staging_dir)
    for slice_id in range(num_slices):
        slice_dir = StoragePath(spark, f"{staging_dir}/slice={slice_id}")
        if not slice_dir.exists():
            df.limit(0).write.parquet(slice_dir.qualified())
        slice_dir.move(f"{log}/slice-{uuid.uuid4().hex}")
        yield slice_id
