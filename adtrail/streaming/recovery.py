"""Ingest recovery drill: restart the job and inject a failure between sinks to check for data loss or duplicates."""

from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions.row_keys import key_user_id
from adtrail.operators.cells import RECORD_KEY
from adtrail.operators.joins import union_by_name
from adtrail.sources.datasets import read_log_table
from adtrail.sources.keyed_store import KeyedStore
from adtrail.sources.message_log import read_messages
from adtrail.sources.scratch import create_scratch_dir
from adtrail.sources.slices import append_slices
from adtrail.sources.tables import Batch
from adtrail.streaming.ingest import Sinks, run_dual_write

_OUTAGE_MESSAGE = "recovery drill: the keyed store is unreachable"


class _UnreachableStore(KeyedStore):
    """Simulates a store outage. The history table is written first, so the batch fails between the two sinks."""

    def append(self, df: DataFrame, *batches: Batch) -> None:
        raise ConnectionError(_OUTAGE_MESSAGE)


def run_recovery_drill(messages: DataFrame, root: str) -> Sinks:
    """Ingest a table of messages into sinks under ``root`` in three batches, over four runs.

    The job stops after the first batch and fails during the second. It is restarted to process the second and third,
    then once more with no new input. Each run reopens the sinks, as a new process would.
    """
    spark = messages.sparkSession
    log_path = f"{root}/log"

    def run_ingest(simulate_outage: bool = False) -> Sinks:
        sinks = Sinks.under(spark, root, "history", "store", "quarantine")
        if simulate_outage:
            sinks = replace(sinks, store=_UnreachableStore(spark, sinks.store.path))
        run_dual_write(
            read_messages(spark, log_path), sinks, f"{root}/checkpoint"
        ).awaitTermination()
        return sinks

    slices = append_slices(messages, "seq", 3, log_path)
    next(slices)
    run_ingest()
    next(slices)
    try:
        run_ingest(simulate_outage=True)
    except StreamingQueryException as error:
        if _OUTAGE_MESSAGE not in str(error):
            raise
    else:
        raise RuntimeError("the outage did not stop the ingest")
    next(slices)
    run_ingest()
    return run_ingest()


def ingest_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recovery drill on the message log, and count history rows and store records per user."""
    sinks = run_recovery_drill(
        read_log_table(spark, data_dir), create_scratch_dir(spark, "recovery")
    )
    history = sinks.history.read().select(
        key_user_id(F.col("user_id")).alias("user_id")
    )
    records = sinks.store.read().select(*RECORD_KEY).distinct()
    return (
        union_by_name(history, records)
        .groupBy("user_id")
        .agg(
            F.count_if(F.col("row_key").isNull()).alias("history_rows"),
            F.count("row_key").alias("store_records"),
            F.min("row_key").alias("first_key"),
        )
    )
