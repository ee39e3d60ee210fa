"""Streaming product metrics over event-time windows.

There is no watermark, so a late event updates its window no matter how old it is. The state holds one small row per
window and product, and events are partially aggregated in each task before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtrail.functions import clock
from adtrail.functions.measures import (
    event_count,
    is_event_type,
    revenue_sum,
    event_type_counts,
)
from adtrail.operators.activity import with_event_time
from adtrail.operators.joins import union_by_name
from adtrail.operators.messages import parse_events
from adtrail.operators.ranking import top_n_per_group
from adtrail.schemas import CLICK
from adtrail.sources.datasets import read_log_table, stream_table
from adtrail.sources.scratch import create_scratch_dir
from adtrail.sources.tables import Batch
from adtrail.sources.upserts import UpsertTable
from adtrail.streaming.runner import start_stream

PRODUCT_WINDOWS_SCHEMA = (
    "window_start timestamp, product_id string, "
    "events bigint, impressions bigint, clicks bigint, conversions bigint, revenue double"
)
TOP_PRODUCTS_SCHEMA = "window_start timestamp, position int, product_id string, clicks bigint, window_clicks bigint"


def product_windows_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of metrics per window and product."""
    return UpsertTable(
        spark, path, PRODUCT_WINDOWS_SCHEMA, ["window_start", "product_id"]
    )


def maintain_product_windows(
    messages: DataFrame,
    windows: UpsertTable,
    checkpoint: str,
    duration: str = "5 minutes",
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate raw messages per product and window, and upsert the windows changed by each micro-batch."""
    seconds = F.col("event_timestamp")
    events = parse_events(messages).filter(
        (seconds >= 0) & (seconds < clock.END_EPOCH_SECOND)
    )
    metrics = (
        events.groupBy(
            F.window(F.timestamp_seconds(F.floor(seconds)), duration), "product_id"
        )
        .agg(event_count(), *event_type_counts(), revenue_sum())
        .withColumn("window_start", F.col("window.start"))
    )
    return start_stream(
        metrics.drop("window"), checkpoint, windows.upsert, interval, stateful=True
    )


def stream_product_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log and return events, clicks and revenue per product in five-minute tumbling windows."""
    root = create_scratch_dir(spark, "product-windows")
    windows = product_windows_table(spark, f"{root}/windows")
    messages = read_log_table(spark, data_dir, streaming=True)
    maintain_product_windows(messages, windows, f"{root}/checkpoint").awaitTermination()
    return windows.read()


def top_products_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of each window's most clicked products."""
    return UpsertTable(spark, path, TOP_PRODUCTS_SCHEMA, ["window_start", "position"])


def maintain_trending_products(
    events: DataFrame,
    top_products: UpsertTable,
    checkpoint: str,
    top_n: int = 3,
    duration: str = "60 minutes",
    slide: str = "15 minutes",
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``top_n`` most clicked products per sliding window.

    Counts only increase, so only a window's previous top products and those changed by the batch need to be ranked.
    """
    clicks = with_event_time(events, "product_id").filter(is_event_type(CLICK))
    # Also count each click under a null product to get the window total.
    with_total = clicks.select(
        "at", F.explode(F.array("product_id", F.lit(None))).alias("product_id")
    )
    counts = with_total.groupBy(
        F.window(F.timestamp_micros("at"), duration, slide), "product_id"
    ).count()

    def upsert_top_products(batch_df: DataFrame, batch: Batch) -> None:
        is_total = F.col("product_id").isNull()
        totals = batch_df.filter(is_total).select(
            "window_start", F.col("clicks").alias("window_clicks")
        )
        previous_top = top_products.read(
            lambda df: df.join(totals, "window_start", "left_semi")
        )
        candidates = (
            union_by_name(batch_df.filter(~is_total), previous_top)
            .groupBy("window_start", "product_id")
            .agg(F.max("clicks").alias("clicks"))
        )
        ranked = top_n_per_group(
            candidates, ["window_start"], [F.desc("clicks"), "product_id"], top_n
        )
        top_products.upsert(ranked.join(totals, "window_start"), batch)

    changes = counts.select(
        F.col("window.start").alias("window_start"),
        "product_id",
        F.col("count").alias("clicks"),
    )
    return start_stream(
        changes, checkpoint, upsert_top_products, interval, stateful=True
    )


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the producer events and return the top three products by clicks per hour, sliding every 15 minutes."""
    root = create_scratch_dir(spark, "trending")
    top_products = top_products_table(spark, f"{root}/leaders")
    events = stream_table(spark, data_dir, "ad_events")
    maintain_trending_products(
        events, top_products, f"{root}/checkpoint"
    ).awaitTermination()
    return top_products.read()
