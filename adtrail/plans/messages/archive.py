"""Load archived JSON Lines files into the history."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions.measures import revenue_or_zero
from adtrail.operators.messages import (
    decode_messages,
    may_be_parser_limit_error,
    get_malformed_messages,
    to_history_rows,
    with_event_fields,
)
from adtrail.operators.oversized import reparse_oversized
from adtrail.sources.files import StoragePath
from adtrail.sources.history import History
from adtrail.sources.scratch import cached
from adtrail.sources.tables import Batch, Table

REJECTED_LINES_SCHEMA = "file string, reason string, payload binary"
LOADED_FOLDERS_SCHEMA = "folder string, lines bigint, rejected bigint, history_rows bigint, users bigint, revenue double"


@dataclass(frozen=True)
class ArchiveSinks:
    """Backfill output tables: the history, a quarantine for rejected lines, and a report row per loaded folder."""

    history: History
    quarantine: Table
    report: Table

    @classmethod
    def at(
        cls, spark: SparkSession, history: str, quarantine: str, report: str
    ) -> "ArchiveSinks":
        return cls(
            History(spark, history),
            Table(spark, quarantine, REJECTED_LINES_SCHEMA),
            Table(spark, report, LOADED_FOLDERS_SCHEMA),
        )


def read_lines(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read each line of the folders' files as a raw binary ``payload``, with its ``file`` path and ``folder`` name."""
    file_path = F.col("_metadata.file_path")
    # File paths are URIs, so escape plus signs to prevent them from being decoded as spaces.
    folder = F.url_decode(
        F.replace(F.element_at(F.split(file_path, "/"), -2), F.lit("+"), F.lit("%2B"))
    )
    lines = spark.read.text(list(folders))
    return lines.select(
        F.col("value").cast("binary").alias("payload"),
        file_path.alias("file"),
        folder.alias("folder"),
    )


def load_archive(spark: SparkSession, archive_path: str, sinks: ArchiveSinks) -> None:
    """Load archive folders not yet committed to the sinks in a single pass. Corrupt lines don't fail the load.

    Each folder is loaded only once, so it must be complete beforehand.
    """
    root = StoragePath(spark, archive_path)
    batches = {name: Batch(f"{root.qualified()}/{name}") for name in root.children()}
    tables = (sinks.history, sinks.quarantine, sinks.report)
    snapshots = [table.snapshot() for table in tables]
    pending_by_sink = [
        [name for name, batch in batches.items() if not snapshot.holds(batch)]
        for snapshot in snapshots
    ]
    pending_folders = sorted(set().union(*pending_by_sink))
    if not pending_folders:
        return

    with cached(
        _parse_lines(
            read_lines(spark, [batches[name].writer for name in pending_folders])
        )
    ) as lines:
        if not lines.filter(may_be_parser_limit_error("problem")).isEmpty():
            lines = reparse_oversized(
                lines, may_be_parser_limit_error("problem"), _parse_lines
            )
        for table, folders, build_rows in zip(
            tables,
            pending_by_sink,
            (_get_history_rows, _get_rejected_lines, _build_folder_report),
        ):
            if folders:
                table.append(
                    build_rows(lines.filter(F.col("folder").isin(folders))),
                    *(batches[name] for name in folders),
                )


def _parse_lines(lines: DataFrame) -> DataFrame:
    base_cols = [
        "folder",
        "problem",
        "user_id",
        "event_type",
        "product_id",
        "event_time",
        "revenue",
    ]
    quarantine_cols = [
        F.when(F.col("problem").isNotNull(), F.col(name)).alias(name)
        for name in ("file", "payload")
    ]
    return with_event_fields(decode_messages(lines)).select(
        *base_cols, *quarantine_cols
    )


def _get_history_rows(lines: DataFrame) -> DataFrame:
    return to_history_rows(lines.filter(F.col("problem").isNull()))


def _get_rejected_lines(lines: DataFrame) -> DataFrame:
    return (
        get_malformed_messages(lines)
        .select("file", "reason", "payload")
        .hint("rebalance")
    )


def _build_folder_report(lines: DataFrame) -> DataFrame:
    is_accepted = F.col("problem").isNull()
    return lines.groupBy("folder").agg(
        F.count("*").alias("lines"),
        F.count("problem").alias("rejected"),
        F.count_if(is_accepted).alias("history_rows"),
        F.count_distinct(F.when(is_accepted, F.col("user_id"))).alias("users"),
        F.sum(F.when(is_accepted, revenue_or_zero()).otherwise(0.0)).alias("revenue"),
    )
