"""Time-based train/test split and model evaluation metrics."""

import logging
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions import clock
from adtrail.functions.numbers import safe_ratio
from adtrail.operators.loads import aggregate
from adtrail.operators.timeline import Timeline, running_sum
from adtrail.sources.scratch import materialize
from adtrail.sources.tables import Table

logger = logging.getLogger(__name__)

# By default, models are trained on data before this UTC date and evaluated on data from this date onward.
DEFAULT_CUTOFF = date(2025, 3, 24)

METRICS_SCHEMA = "measure string, value double"


def day_start_micros(day: date) -> int:
    """Return the start of a UTC day in epoch microseconds."""
    return (day - date(1970, 1, 1)).days * clock.DAY


def filter_date_range(
    history: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Filter rows to the UTC date range ``[start_date, end_date)``. The predicate is pushed down to the file scan."""
    start_ts, end_ts = (
        F.timestamp_micros(F.lit(day_start_micros(day)))
        for day in (start_date, end_date)
    )
    return history.filter(
        (F.col("event_timestamp") >= start_ts) & (F.col("event_timestamp") < end_ts)
    )


def compute_classifier_metrics(
    scored: DataFrame, label_col: str
) -> dict[str, float | None]:
    """Compute ``auc`` and mean ``log_loss`` of ``probability`` against a boolean label. Undefined metrics are None."""
    probability = F.col("probability")
    is_positive = F.col(label_col)
    loss = -F.log(
        F.greatest(
            F.when(is_positive, probability).otherwise(1 - probability), F.lit(1e-15)
        )
    )
    counts = F.count_if(is_positive).alias("positives"), F.count_if(~is_positive).alias(
        "negatives"
    )
    histogram = materialize(
        aggregate(scored, ["probability"], *counts, F.sum(loss).alias("loss"))
    )
    ranked = Timeline(histogram, [], ["probability"]).running(
        histogram, at_or_below=running_sum(F.col("negatives"))
    )
    # A tie counts as half a concordant pair.
    concordant_pairs = F.sum(
        F.col("positives") * (F.col("at_or_below") - F.col("negatives") / 2)
    )
    positives, negatives = (
        F.sum(name).cast("double") for name in ("positives", "negatives")
    )
    auc = safe_ratio(concordant_pairs, positives * negatives)
    log_loss = safe_ratio(F.sum("loss"), positives + negatives)
    return ranked.agg(auc.alias("auc"), log_loss.alias("log_loss")).first().asDict()


def report_metrics(
    spark: SparkSession, path: str, metrics: dict[str, float | None]
) -> None:
    """Log a model's metrics and overwrite the table at ``path`` with them."""
    logger.info("%s: %s", path, metrics)
    rows = pa.table(
        {"measure": list(metrics), "value": pa.array(metrics.values(), pa.float64())}
    )
    Table(spark, path, METRICS_SCHEMA).replace(
        spark.createDataFrame(rows).hint("rebalance")
    )
