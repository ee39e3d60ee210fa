"""Standalone jobs for the parser's two outputs: typed events and quarantined messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail import schemas
from adtrail.operators.messages import ACCEPTED, classify_table, to_rejects
from adtrail.sources.datasets import read_log_table
from adtrail.sources.scratch import create_scratch_dir
from adtrail.sources.tables import Table


def parse_with_schema_diff(messages: DataFrame) -> DataFrame:
    """Parse messages into typed events, listing each payload's missing wire fields and unexpected keys."""
    expected_fields = F.lit(sorted(schemas.WIRE_FIELDS))
    events = classify_table(messages).filter(F.col("outcome").isin(*ACCEPTED))
    return events.select(
        "seq",
        *schemas.WIRE_FIELDS,
        F.array_except(expected_fields, "names").alias("absent_fields"),
        F.sort_array(F.array_except("names", expected_fields)).alias("extra_fields"),
    )


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the message log into typed events."""
    return parse_with_schema_diff(read_log_table(spark, data_dir))


def write_quarantine(messages: DataFrame, path: str) -> DataFrame:
    """Append rejected messages to the quarantine table at ``path``, skipping existing ones, and read the table back."""
    quarantine = Table(messages.sparkSession, path, schemas.QUARANTINE_SCHEMA)
    new_rejects = to_rejects(classify_table(messages)).join(
        quarantine.read(), ["seq", "payload"], "left_anti"
    )
    quarantine.append(
        new_rejects.select(*schemas.QUARANTINE_SCHEMA.names).hint("rebalance")
    )
    return quarantine.read()


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages rejected from one or both sinks, and return each with its reason and hex-encoded payload."""
    rejects = write_quarantine(
        read_log_table(spark, data_dir), create_scratch_dir(spark, "quarantine")
    )
    return rejects.select(
        "seq", "stage", "reason", F.hex("payload").alias("payload_hex")
    )
