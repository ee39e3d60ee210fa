"""Data quality checks and deduplication for the history table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, StringType, StructField, StructType

from adtrail.functions.clock import utc_date
from adtrail.functions.measures import revenue_or_zero, is_event_type
from adtrail.functions.numbers import safe_ratio
from adtrail.operators.joins import lookup_join
from adtrail.schemas import (
    CLICK,
    CLICK_REVENUE_RANGE,
    CONVERSION,
    EVENT_TYPES,
    HISTORY_SCHEMA,
    IMPRESSION,
)
from adtrail.sources.datasets import read_table
from adtrail.sources.scratch import cached, materialize, create_scratch_dir
from adtrail.sources.tables import Table

DAILY_HISTORY_SCHEMA = StructType(
    [*HISTORY_SCHEMA.fields, StructField("day", DateType())]
)
VIOLATIONS_SCHEMA = StructType(
    [*HISTORY_SCHEMA.fields, StructField("rules", ArrayType(StringType()))]
)


def daily_history_table(spark: SparkSession, path: str) -> Table:
    """Return a history table partitioned by UTC event date."""
    return Table(spark, path, DAILY_HISTORY_SCHEMA, partition_by=["day"])


def deduplicate_history(history: DataFrame, target: Table) -> DataFrame:
    """Overwrite ``target`` with the deduplicated history, and report the daily effect on row counts and revenue."""
    row_counts = (
        history.groupBy(*HISTORY_SCHEMA.names)
        .count()
        .withColumn("day", utc_date(F.col("event_timestamp")))
    )
    with cached(row_counts):
        # Rebalancing writes one file for a small partition and splits a large one across many tasks.
        deduplicated = target.replace(row_counts.drop("count").hint("rebalance", "day"))
        revenue_removed = F.sum((F.col("count") - 1) * revenue_or_zero()).alias(
            "revenue_removed"
        )
        stats_before = materialize(
            row_counts.groupBy("day").agg(
                F.sum("count").alias("rows_before"), revenue_removed
            )
        )
    stats_after = deduplicated.groupBy("day").agg(
        F.count("*").alias("rows_after"),
        F.sum(revenue_or_zero()).alias("revenue_after"),
    )
    daily_stats = lookup_join(stats_before, stats_after, ["day"])
    return daily_stats.select(
        "day", "rows_before", "rows_after", "revenue_after", "revenue_removed"
    )


def history_dedup_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the history partitioned by day, dropping duplicate rows caused by redelivered messages."""
    target = daily_history_table(spark, create_scratch_dir(spark, "daily-history"))
    return deduplicate_history(read_table(spark, data_dir, "ad_history"), target)


def quality_rules() -> dict[str, Column]:
    """Map each data quality rule that producers must satisfy to the condition under which a row violates it."""

    def is_false_or_null(condition: Column) -> Column:
        return ~F.coalesce(condition, F.lit(False))

    revenue = F.col("revenue")
    return {
        "bad_user": is_false_or_null(F.col("user_id").rlike(r"\Auser_[0-9]+\z")),
        "bad_type": is_false_or_null(is_event_type(*EVENT_TYPES)),
        "bad_product": is_false_or_null(F.col("product_id").rlike(r"\APROD-[A-Z]+\z")),
        "missing_time": F.col("event_timestamp").isNull(),
        "missing_revenue": revenue.isNull(),
        "click_revenue": is_event_type(CLICK) & ~revenue.between(*CLICK_REVENUE_RANGE),
        "unearned_revenue": is_event_type(IMPRESSION, CONVERSION) & (revenue != 0),
    }


def check_quality(history: DataFrame, path: str) -> DataFrame:
    """Write the rows that violate any rule to the table at ``path``, and count the violations of each rule."""
    rules = quality_rules()
    violated_rules = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in rules.items())
    )
    invalid_rows = history.filter(violated_rules != "").withColumn(
        "rules", F.split(violated_rules, ",")
    )
    written_rows = Table(history.sparkSession, path, VIOLATIONS_SCHEMA).replace(
        invalid_rows.hint("rebalance")
    )
    counts = written_rows.agg(
        *(F.count_if(F.array_contains("rules", name)).alias(name) for name in rules)
    )
    violations = counts.unpivot([], list(rules), "rule", "violations")
    return violations.withColumn(
        "share", safe_ratio(F.col("violations"), F.lit(history.count()))
    )


def history_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the history rows that violate each of the seven data quality rules."""
    return check_quality(
        read_table(spark, data_dir, "ad_history"),
        create_scratch_dir(spark, "offenders"),
    )
