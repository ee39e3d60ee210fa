"""Streaming ingest: parse each message once, append it to the history table and upsert it into the keyed store.

Writes are not atomic across sinks. Instead, each sink's commit is idempotent, so when a batch is retried after a
failure, it is written only to the sinks that have not committed it.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtrail import schemas
from adtrail.functions.clock import utc_date
from adtrail.operators.cells import to_keyed_rows
from adtrail.operators.joins import lookup_join
from adtrail.operators.messages import (
    ACCEPTED,
    KEYED,
    classify_messages,
    may_be_parser_limit_error,
    to_rejects,
)
from adtrail.operators.oversized import reparse_oversized
from adtrail.sources.datasets import default_batch_bytes
from adtrail.sources.history import History
from adtrail.sources.keyed_store import KeyedStore, processing_time_literal
from adtrail.sources.message_log import with_line_seq, read_json_lines, read_messages
from adtrail.sources.tables import Batch, Table
from adtrail.streaming.runner import start_stream

# Retention period for unread messages, and the outcome assigned to messages that exceed it.
RETENTION = timedelta(days=7)
EXPIRED = "expired"

LEDGER_SCHEMA = "batch_id bigint, publish_day date, outcome string, messages bigint, payload_bytes bigint"


@dataclass(frozen=True)
class Sinks:
    """Output tables of the ingest job, all optional. ``ledger`` records message counts per batch and outcome."""

    history: History | None = None
    store: KeyedStore | None = None
    quarantine: Table | None = None
    ledger: Table | None = None

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        history: str | None = None,
        store: str | None = None,
        quarantine: str | None = None,
        ledger: str | None = None,
    ) -> "Sinks":
        """Open the sinks at the given paths, failing if an existing table has a different schema."""
        return cls(
            History(spark, history) if history else None,
            KeyedStore(spark, store) if store else None,
            Table(spark, quarantine, schemas.QUARANTINE_SCHEMA) if quarantine else None,
            Table(spark, ledger, LEDGER_SCHEMA) if ledger else None,
        )

    @classmethod
    def under(cls, spark: SparkSession, root: str, *names: str) -> "Sinks":
        """Open the named sinks as subdirectories of ``root``."""
        return cls.at(spark, **{name: f"{root}/{name}" for name in names})

    def columns(self) -> list[str]:
        """Return the classified message columns these sinks require. Other columns are neither computed nor cached."""
        sink_columns = [
            (self.history, ["event_type", "product_id", "event_time", "revenue"]),
            (
                self.store,
                ["row_key", *(f"{name}_cell" for name in schemas.EVENT_QUALIFIERS)],
            ),
            (self.ledger, ["publish_ts", "payload_bytes"]),
        ]
        return [
            "outcome",
            "payload",
            "user_id",
            *(name for sink, names in sink_columns if sink for name in names),
        ]

    def write(self, classified: DataFrame, batch: Batch, cell_ts: Column) -> None:
        """Write a batch of classified messages to each sink that has not committed it yet."""
        outcome = F.col("outcome")
        summary_aggs = (
            F.count_if(may_be_parser_limit_error()),
            F.unix_micros(cell_ts),
            F.min("seq"),
            F.max("seq"),
        )
        reparse_count, write_ts, *seq_range = classified.agg(*summary_aggs).first()
        if reparse_count:
            classified = reparse_oversized(
                classified, may_be_parser_limit_error(), classify_messages
            )
        if self.history:
            self.history.append_events(
                classified.filter(outcome.isin(*ACCEPTED)), batch
            )
        if self.store:
            _upsert_in_log_order(
                self.store,
                classified.filter(outcome == KEYED),
                batch,
                write_ts,
                *seq_range,
            )
        if self.quarantine:
            self.quarantine.append(to_rejects(classified).hint("rebalance"), batch)
        if self.ledger:
            counts = classified.groupBy(
                utc_date(F.col("publish_ts")).alias("publish_day"), "outcome"
            ).agg(
                F.count("*").alias("messages"),
                F.sum("payload_bytes").alias("payload_bytes"),
            )
            self.ledger.append(
                counts.select(
                    F.lit(batch.number).cast("bigint").alias("batch_id"), "*"
                ),
                batch,
            )


def _upsert_in_log_order(
    store: KeyedStore,
    events: DataFrame,
    batch: Batch,
    write_ts: int,
    min_seq: int | None,
    max_seq: int | None,
) -> None:
    """Upsert events at ``write_ts`` (microseconds) so the highest ``seq`` per key wins regardless of batch order.

    Each commit also records the writer's first and last write timestamps and its ``seq`` high-water mark. A batch
    entirely above that mark reads no stored rows. Otherwise, an event whose key already has a version with a higher
    ``seq`` reuses that version's timestamp, so it does not supersede that version.
    """
    if store.holds(batch):
        return
    metadata_keys = [
        f"{batch.writer} {name}"
        for name in ("first stamp", "last stamp", "greatest seq")
    ]
    first_ts, last_ts, high_water_mark = map(
        store.snapshot().batches.get, metadata_keys
    )
    write_ts = max(write_ts, last_ts or write_ts)
    keyed = to_keyed_rows(events, F.timestamp_micros(F.lit(write_ts)))
    if None not in (min_seq, high_water_mark) and min_seq < high_water_mark:
        in_ts_range = F.col("cell_ts").between(
            *(F.timestamp_micros(F.lit(bound)) for bound in (first_ts, last_ts))
        )
        in_seq_range = F.col("seq").between(min_seq, high_water_mark) & (
            F.col("column_family") == schemas.EVENT_FAMILY
        )
        stored = store.read().filter(in_ts_range & in_seq_range).groupBy("row_key")
        keyed = lookup_join(
            keyed,
            stored.agg(F.max(F.struct("seq", "cell_ts")).alias("ahead")),
            ["row_key"],
            "left",
        )
        cell_ts = F.when(
            F.col("ahead.seq") > F.col("seq"), F.col("ahead.cell_ts")
        ).otherwise(F.col("cell_ts"))
        keyed = keyed.withColumn("cell_ts", cell_ts).drop("ahead")
    high_water_mark = max(
        (seq for seq in (high_water_mark, max_seq) if seq is not None), default=None
    )
    metadata = zip(metadata_keys, (first_ts or write_ts, write_ts, high_water_mark))
    store.upsert(
        keyed,
        batch,
        *(Batch(key, value) for key, value in metadata if value is not None),
    )


def run_dual_write(
    messages: DataFrame,
    sinks: Sinks,
    checkpoint: str,
    interval: str | None = None,
    expired: Column | None = None,
    write_time: Column | None = None,
) -> StreamingQuery:
    """Ingest a stream of messages into ``sinks``. Messages matching ``expired`` are only counted.

    Cell timestamps are the batch's processing time, with ``write_time`` as a lower bound. Within one checkpoint, the
    highest ``seq`` per key wins, regardless of file order and across restarts.
    """
    payload = F.col("payload")
    expired = F.lit(False) if expired is None else expired
    with_sizes = messages.withColumns(
        {"payload_bytes": F.length(payload), "payload": F.when(~expired, payload)}
    )
    classified = classify_messages(with_sizes).withColumns(
        {
            "outcome": F.when(expired, EXPIRED).otherwise(F.col("outcome")),
            "payload": F.when(F.col("outcome") != KEYED, payload),
        }
    )
    order_col = "seq" if "seq" in messages.columns else "block"

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        cell_ts = (
            processing_time_literal()
            if write_time is None
            else F.greatest(write_time, processing_time_literal())
        )
        sinks.write(
            batch_df if order_col == "seq" else with_line_seq(batch_df, batch.number),
            batch,
            cell_ts,
        )

    return start_stream(
        classified.select(order_col, *sinks.columns()),
        checkpoint,
        write_batch,
        interval,
    )


def ingest_log(
    spark: SparkSession,
    log_path: str,
    checkpoint: str,
    history: str | None = None,
    store: str | None = None,
    quarantine: str | None = None,
    ledger: str | None = None,
    interval: str | None = None,
    batch_bytes: int | None = None,
    json_lines: bool = False,
) -> StreamingQuery:
    """Start ingesting the message log at ``log_path`` into the sinks at the given paths.

    Each micro-batch reads up to ``batch_bytes`` of log files, by default enough for one task per core.
    """
    sinks = Sinks.at(spark, history, store, quarantine, ledger)
    reader = read_json_lines if json_lines else read_messages
    messages = reader(
        spark, log_path, batch_bytes=batch_bytes or default_batch_bytes(spark)
    )
    return run_dual_write(messages, sinks, checkpoint, interval)


def replay_backlog(
    messages: DataFrame,
    sinks: Sinks,
    checkpoint: str,
    as_of: datetime,
    retention: timedelta = RETENTION,
) -> None:
    """Process all unread messages, then stop. Messages published before ``as_of - retention`` are marked expired."""
    expired = F.col("publish_ts") < F.lit(as_of - retention)
    run_dual_write(messages, sinks, checkpoint, expired=expired).awaitTermination()
