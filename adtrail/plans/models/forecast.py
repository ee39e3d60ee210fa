"""Forecast each product's daily event counts for one week.

A forecast is the product's daily baseline times a weekday factor. The factors are pooled across products, because few
have enough traffic to estimate their own. The baseline is a trimmed mean, so it is robust to promotions and outages.
"""

from datetime import date, timedelta
from statistics import fmean, median

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions import clock
from adtrail.functions.numbers import floor_div
from adtrail.operators.activity import with_event_time
from adtrail.plans.models.evaluation import (
    DEFAULT_CUTOFF,
    day_start_micros,
    filter_date_range,
    report_metrics,
)
from adtrail.sources.datasets import read_table
from adtrail.sources.scratch import materialize, create_scratch_dir

DAYS_PER_WEEK = 7
OBSERVED_DAYS = 3 * DAYS_PER_WEEK

# Number of days trimmed from each tail (lowest and highest traffic) when computing a product's baseline.
TRIMMED_DAYS = 5

# Prevents division by zero for a weekday with no traffic.
MIN_FACTOR = 0.01


def _compute_weekday_factors(daily_counts: DataFrame) -> list[float]:
    """Return each weekday's median traffic relative to the mean of those medians, starting at the cutoff's weekday."""
    totals = dict(
        daily_counts.filter(F.col("offset") < 0)
        .groupBy("offset")
        .sum("events")
        .collect()
    )
    observed = [totals.get(offset, 0) for offset in range(-OBSERVED_DAYS, 0)]
    weekday_medians = [
        median(observed[weekday::DAYS_PER_WEEK]) for weekday in range(DAYS_PER_WEEK)
    ]
    mean = fmean(weekday_medians)
    return [max(level / mean, MIN_FACTOR) if mean else 1.0 for level in weekday_medians]


def forecast_traffic(history: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Forecast daily events in the week starting at ``cutoff`` for each product seen in the preceding three weeks.

    The result includes the ``actual`` count and the ``last_week`` count, which serves as a seasonal naive benchmark.
    """
    offset = floor_div(F.col("at") - day_start_micros(cutoff), clock.DAY).cast("int")
    period = filter_date_range(
        history,
        cutoff - timedelta(days=OBSERVED_DAYS),
        cutoff + timedelta(days=DAYS_PER_WEEK),
    )
    events = with_event_time(period, "product_id").withColumn("offset", offset)
    daily_counts = materialize(
        events.groupBy("product_id", "offset").agg(F.count("*").alias("events"))
    )
    factors = F.lit(_compute_weekday_factors(daily_counts))

    def get_count(day: Column) -> Column:
        return F.coalesce(F.try_element_at("series", day), F.lit(0))

    def get_factor(day: Column) -> Column:
        return F.get(factors, F.pmod(day, F.lit(DAYS_PER_WEEK)))

    series = daily_counts.groupBy("product_id").agg(
        F.map_from_entries(F.collect_list(F.struct("offset", "events"))).alias(
            "series"
        ),
        F.min("offset").alias("first"),
    )
    adjusted = F.transform(
        F.sequence(F.lit(-OBSERVED_DAYS), F.lit(-1)),
        lambda day: get_count(day) / get_factor(day),
    )
    num_retained_days = OBSERVED_DAYS - 2 * TRIMMED_DAYS
    trimmed = F.slice(F.sort_array(adjusted), TRIMMED_DAYS + 1, num_retained_days)
    trimmed_mean = (
        F.aggregate(trimmed, F.lit(0.0), lambda acc, x: acc + x) / num_retained_days
    )
    day = F.col("offset")
    return (
        series.filter(F.col("first") < 0)
        .withColumn("typical", trimmed_mean)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(DAYS_PER_WEEK - 1))))
        .select(
            "product_id",
            F.date_add(F.lit(cutoff.isoformat()).cast("date"), day).alias("day"),
            get_count(day).alias("actual"),
            get_count(day - DAYS_PER_WEEK).alias("last_week"),
            (F.col("typical") * get_factor(day)).alias("forecast"),
        )
    )


def forecast_errors(forecasts: DataFrame) -> dict[str, float | None]:
    """Return the total absolute error of the forecast and of the seasonal naive ``last_week`` benchmark."""
    errors = (
        F.sum(F.abs(F.col(name) - F.col("actual"))).alias(f"{name}_error")
        for name in ("forecast", "last_week")
    )
    return forecasts.agg(*errors).first().asDict()


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the week starting at the default cutoff, and report the forecast and benchmark errors."""
    forecasts = forecast_traffic(read_table(spark, data_dir, "ad_history"))
    report_metrics(
        spark, create_scratch_dir(spark, "forecast-errors"), forecast_errors(forecasts)
    )
    return forecasts
