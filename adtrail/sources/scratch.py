"""Scratch space in the cluster's shared checkpoint directory, where data survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from adtrail.sources.files import StoragePath

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="adtrail-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory that is deleted when the application exits."""
    return StoragePath(spark, _shared_root(spark)).make_temporary_child(
        f"adtrail-{label}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Evaluate a DataFrame once by writing it to scratch space and reading it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it also allows downstream column
    pruning and gives the planner accurate size statistics for choosing broadcast joins.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, 'step')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
