"""Per-user state maintained from an event stream: a page of the most recent events, and lifetime totals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtrail.functions.measures import event_count, revenue_sum, event_type_counts
from adtrail.functions.row_keys import key_user_id, key_prefix
from adtrail.operators.cells import cells_to_records, to_keyed_rows, with_row_key
from adtrail.operators.joins import prefilter, union_by_name
from adtrail.operators.profiles import PAGE_SIZE, recent_events
from adtrail.schemas import EVENT_QUALIFIERS, TOTALS_FAMILY
from adtrail.sources.datasets import read_table, stream_table
from adtrail.sources.keyed_store import KeyedStore
from adtrail.sources.scratch import create_scratch_dir
from adtrail.sources.tables import Batch, Table
from adtrail.sources.upserts import UpsertTable
from adtrail.streaming.runner import start_stream

PAGES_SCHEMA = (
    "user_id string, "
    "page array<struct<row_key: string, seq: bigint, event_type: string, product_id: string, revenue: string>>"
)

# Additive totals. ``last_product`` is stored alongside them.
COUNTER_COLUMNS = ("events", "impressions", "clicks", "conversions", "revenue")
INITIAL_TOTALS_SCHEMA = "user_id string, events bigint, impressions bigint, clicks bigint, conversions bigint, revenue double"


def pages_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of each user's most recent events."""
    return UpsertTable(spark, path, PAGES_SCHEMA, ["user_id"])


def maintain_recent_events(
    events: DataFrame,
    pages: UpsertTable,
    checkpoint: str,
    limit: int = PAGE_SIZE,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of events into the stored pages of the affected users.

    Events are ordered by row key and deduplicated by highest ``seq``, so the result is independent of arrival order.
    A key evicted from a page can never re-enter it, so no state beyond the page is needed.
    """

    def upsert_pages(batch_df: DataFrame, batch: Batch) -> None:
        users = batch_df.select("user_id").distinct()
        stored_pages = pages.read(
            lambda df: prefilter(df, batch_df, ["user_id"]).join(
                users, "user_id", "left_semi"
            )
        )
        latest_records = (
            union_by_name(batch_df, stored_pages.select("user_id", F.inline("page")))
            .groupBy("user_id", "row_key")
            .agg(F.max(F.struct("row_key", "seq", *EVENT_QUALIFIERS)).alias("record"))
        )
        page = F.sort_array(F.collect_list("record")).alias("page")
        pages.upsert(
            recent_events(latest_records, limit).groupBy("user_id").agg(page), batch
        )

    return start_stream(
        to_keyed_rows(with_row_key(events)).drop("cell_ts"),
        checkpoint,
        upsert_pages,
        interval,
    )


def stream_recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the producer events and return each user's five most recent events."""
    root = create_scratch_dir(spark, "recent-events")
    pages = pages_table(spark, f"{root}/pages")
    maintain_recent_events(
        stream_table(spark, data_dir, "ad_events"), pages, f"{root}/checkpoint"
    ).awaitTermination()
    return explode_pages(pages)


def explode_pages(pages: UpsertTable) -> DataFrame:
    """Explode the stored pages into one row per event."""
    records = pages.read().select(
        "user_id", F.posexplode("page").alias("index", "record")
    )
    return records.select(
        "user_id", (F.col("index") + 1).alias("position"), "record.*"
    ).drop("revenue")


class ProfileTotals:
    """Lifetime totals per user, stored under ``root`` as the ``profile_agg`` cells of a keyed store.

    Totals use the row key ``<user_id>#``. Profile lookups count every key as an event, so they need a separate store.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.store = KeyedStore(spark, f"{root}/store")
        self._starting = Table(spark, f"{root}/starting", INITIAL_TOTALS_SCHEMA)

    def start_from(self, history: DataFrame) -> None:
        """Initialise each user's totals from the history. Subsequent calls have no effect."""
        batch = Batch("history", -1)
        self._starting.append(_aggregate_user_totals(history), batch)
        self._publish(self._starting.read(), batch, F.timestamp_micros(F.lit(0)))

    def maintain(
        self, events: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Aggregate the stream per user, and upsert initial plus streamed totals for the users in each micro-batch."""
        last_product = F.max_by(
            "product_id", F.when(F.col("product_id").isNotNull(), F.col("seq"))
        )
        stream_totals = _aggregate_user_totals(
            events, last_product.alias("last_product")
        )
        return start_stream(
            stream_totals, checkpoint, self._update, interval, stateful=True
        )

    def read(self) -> DataFrame:
        """Return each user's latest totals."""
        records = cells_to_records(
            self.store.read(), [*COUNTER_COLUMNS, "last_product"]
        )
        typed_counters = (
            F.col(name).cast(self._starting.schema[name].dataType)
            for name in COUNTER_COLUMNS
        )
        return records.select("user_id", *typed_counters, "last_product")

    def _update(self, batch_df: DataFrame, batch: Batch) -> None:
        initial = prefilter(self._starting.read(), batch_df, ["user_id"])
        joined = batch_df.join(
            initial.select("user_id", F.struct(*COUNTER_COLUMNS).alias("starting")),
            "user_id",
            "left",
        )
        lifetime_totals = {
            name: F.col(name) + F.coalesce(F.col("starting")[name], F.lit(0))
            for name in COUNTER_COLUMNS
        }
        self._publish(
            joined.withColumns(lifetime_totals).drop("starting"),
            batch,
            F.current_timestamp(),
        )

    def _publish(self, totals: DataFrame, batch: Batch, cell_ts: Column) -> None:
        keyed_totals = totals.select(
            key_prefix(F.col("user_id")).alias("row_key"),
            *(F.col(name).cast("string") for name in totals.columns),
            cell_ts.alias("cell_ts"),
            F.lit(batch.number).cast("bigint").alias("seq"),
        )
        self.store.upsert(keyed_totals, batch, family=TOTALS_FAMILY)


def _aggregate_user_totals(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    by_user = events.groupBy(key_user_id(F.col("user_id")).alias("user_id"))
    return by_user.agg(event_count(), *event_type_counts(), revenue_sum(), *extra_aggs)


def stream_profile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime totals per user, initialised from the history and updated from the producer events."""
    root = create_scratch_dir(spark, "profile-totals")
    totals = ProfileTotals(spark, root)
    totals.start_from(read_table(spark, data_dir, "ad_history"))
    totals.maintain(
        stream_table(spark, data_dir, "ad_events"), f"{root}/checkpoint"
    ).awaitTermination()
    return totals.read()
