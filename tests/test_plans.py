"""Test the physical plan properties that the jobs rely on to scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adtrail.functions import clock
from adtrail.operators import joins, periods
from adtrail.operators.messages import classify_messages, to_rejects
from adtrail.operators.profiles import lookup_profiles, get_latest_records, scan_user
from adtrail.plans.models.churn import build_churn_examples
from adtrail.plans.models.evaluation import DEFAULT_CUTOFF
from adtrail.plans.profiles.lookups import recent_events_per_user
from adtrail.plans.reports.users import rolling_active_users
from adtrail.sources.datasets import read_table
from tests.support import get_final_plan, collect_sorted_rows, settings


def test_parsing_runs_once_in_jvm_without_shuffle(spark, awkward_dir):
    plan = get_final_plan(
        to_rejects(classify_messages(read_table(spark, awkward_dir, "ad_messages")))
    )
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
    assert plan.count('"event_id": ?') == 1


@pytest.mark.parametrize("step", [classify_messages])
def test_parser_codegen_stays_within_jit_method_size_limit(
    spark, awkward_dir, capsys, step
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        step(read_table(spark, awkward_dir, "ad_messages")).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


def test_user_scan_uses_predicate_pushdown_and_top_k(spark, awkward_dir):
    plan = get_final_plan(scan_user(read_table(spark, awkward_dir, "store_cells"), "a"))
    assert "EqualTo(user_id,a)" in plan and "TakeOrderedAndProject" in plan


def test_page_limit_is_applied_before_first_shuffle(spark, awkward_dir):
    pre_shuffle_plan = get_final_plan(
        recent_events_per_user(spark, awkward_dir)
    ).rpartition("Exchange")[2]
    assert re.search("WindowGroupLimit.*Partial", pre_shuffle_plan)


def test_hot_key_versions_are_resolved_across_multiple_tasks(spark):
    key_exprs = (
        "'u#1' AS row_key",
        "'u' AS user_id",
        "'event_data' AS column_family",
        "'revenue' AS qualifier",
    )
    value_exprs = (
        "string(id) AS cell_value",
        "timestamp_micros(id) AS cell_ts",
        "id AS seq",
    )
    records = get_latest_records(
        spark.range(8000, numPartitions=8).selectExpr(*key_exprs, *value_exprs)
    )
    assert "origin" in get_final_plan(records).rpartition("Exchange")[2].splitlines()[0]
    assert collect_sorted_rows(records) == [("u", "u#1", None, None, "7999", 1)]


def test_reports_prune_unused_columns(spark, awkward_dir):
    plan = get_final_plan(rolling_active_users(spark, awkward_dir))
    assert "ReadSchema: struct<user_id:string,event_timestamp:timestamp>" in plan


def test_model_time_range_filter_is_pushed_down(spark, awkward_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(
            build_churn_examples(
                read_table(spark, awkward_dir, "ad_history"), DEFAULT_CUTOFF
            )
        )
    assert (
        "GreaterThanOrEqual(event_timestamp" in plan
        and "LessThan(event_timestamp" in plan
    )


def test_skew_join_optimization_applies_to_join_with_aggregate(spark, as_at_scale):
    df = spark.range(60_000, numPartitions=8).select(
        F.expr("if(id % 3 = 0, 0, id) AS key"), F.xxhash64("id")
    )
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    }
    with settings(spark, small_partition_conf):
        assert "skew=true" in get_final_plan(
            joins.lookup_join(df, df.groupBy("key").count(), ["key"], "left")
        )


def test_salted_join_distributes_hot_key_without_aqe(spark, as_at_scale):
    df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, NULL, id % 500) AS key")
    lookup_df = spark.range(400).selectExpr("nullif(id, 0) AS key", "id AS value")
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        joined = collect_sorted_rows(
            joins.salted_join(df, lookup_df, "key", "id", "left").withColumn(
                "task", F.spark_partition_id()
            )
        )
    assert [row[:3] for row in joined] == collect_sorted_rows(
        joins.lookup_join(df, lookup_df, ["key"], "left")
    )
    assert max(Counter(row[3] for row in joined).values()) < 900


@pytest.mark.parametrize(
    ("listed", "broadcast", "kept"), [(3, 3, 3), (2, 3, 3), (2, 2, 10)]
)
def test_prefilter_respects_in_list_and_broadcast_limits(
    spark, monkeypatch, listed, broadcast, kept
):
    monkeypatch.setattr(joins, "MAX_LISTED_ROWS", listed)
    monkeypatch.setattr(joins, "MAX_PREFILTER_ROWS", broadcast)
    df, keys_df = (
        spark.range(size).selectExpr("nullif(id, 0) AS key") for size in (10, 3)
    )
    assert joins.prefilter(df, keys_df, ["key"]).count() == kept


def test_small_lookup_pushes_down_user_id_filter(spark, awkward_dir):
    requests, cells = (
        read_table(spark, awkward_dir, name)
        for name in ("profile_requests", "store_cells")
    )
    assert re.search(
        r"PushedFilters: \[.*In\(user_id",
        get_final_plan(lookup_profiles(requests, cells)),
    )


@pytest.mark.parametrize(
    ("max_days", "kept"), [(3, [1, 2, 3, 7, 8]), (2, list(range(10)))]
)
def test_batch_reads_only_overlapping_days(spark, monkeypatch, max_days, kept):
    monkeypatch.setattr(periods, "MAX_LISTED_DAYS", max_days)
    days = spark.range(10).withColumn("at", F.col("id") * clock.DAY)
    midnight = F.timestamp_micros("at")
    overlaps_batch = periods.time_overlap_condition(
        days.filter("id IN (1, 2, 7)"), midnight, midnight, clock.HOUR
    )
    assert [day for day, _ in collect_sorted_rows(days.filter(overlaps_batch))] == kept
