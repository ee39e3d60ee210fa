"""Large steps scale their task count with row count, regardless of shuffle partitions, without changing results."""

import json
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.operators.activity import USER_PRODUCT, build_interaction_timeline
from adtrail.operators.cells import cells_to_records
from adtrail.operators.profiles import build_profiles
from adtrail.operators.timeline import Frame, Timeline, running_sum
from adtrail.plans.fraud.billing import compute_billable_clicks, billable_revenue_report
from adtrail.plans.fraud.bots import compute_behaviour_features, bot_scores
from adtrail.plans.fraud.clicks import get_clicks_and_impressions, unmatched_clicks
from adtrail.plans.journeys.attribution import last_touch_attribution
from adtrail.plans.journeys.response import (
    conversion_paths,
    frequency_response,
    count_conversion_paths,
)
from adtrail.plans.maintenance.reconciliation import backfill_store
from adtrail.plans.maintenance.store_upkeep import trim
from adtrail.plans.models import recommendations
from adtrail.plans.models.propensity import PropensityModel, find_next_responses
from adtrail.schemas import CLICK, IMPRESSION, MESSAGES_SCHEMA
from adtrail.sources.datasets import read_table, table_path
from adtrail.sources.keyed_store import KeyedStore
from adtrail.sql import get_query_sql
from adtrail.streaming.ingest_runs import ingest_dual_write, ingest_store_upsert
from tests.support import (
    AT_SCALE_CONF,
    MONDAY,
    arrow_table,
    assert_same_result,
    get_final_plan,
    collect_sorted_rows,
    run_sql,
    settings,
)

NUM_TASKS = 16


def override_rows_per_task(spark, rows_per_task: int):
    """Return a context manager that sets the target rows per task, with only two shuffle partitions configured."""
    return settings(
        spark,
        {
            **AT_SCALE_CONF,
            "spark.sql.shuffle.partitions": "2",
            "spark.adtrail.taskRows": str(rows_per_task),
        },
    )


def max_task_rows(df: DataFrame) -> int:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist())


@contextmanager
def stage_widths(spark) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    for job in map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)):
        task_counts += [
            stage.numTasks for stage in map(tracker.getStageInfo, job.stageIds) if stage
        ]


def assert_tasks_scale_with_history(spark, data_dir: str, query: Callable) -> None:
    sql = get_query_sql(query)
    expected = run_sql(sql, data_dir) if sql else query(spark, data_dir).toArrow()
    rows_per_task = read_table(spark, data_dir, "ad_history").count() // (2 * NUM_TASKS)
    with override_rows_per_task(spark, rows_per_task), stage_widths(
        spark
    ) as task_counts:
        assert_same_result(query(spark, data_dir), expected)
    assert max(task_counts) >= NUM_TASKS


@pytest.mark.parametrize(
    "busy_time", ["id", "0"], ids=["distinct_times", "copies_of_one_row"]
)
def test_timeline_limits_task_size(spark, busy_time):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id % 997) AS key", f"if(key < 0, {busy_time}, id) AS at"
    )
    with override_rows_per_task(spark, 1000):
        timeline = Timeline(df, ["key"], ["at"])
        counts_df = timeline.group_by_position(df).count()
        running_df = timeline.running(counts_df, so_far=running_sum(F.col("count")))
        assert max(max_task_rows(counts_df), max_task_rows(running_df)) < 3000
        assert running_df.agg(F.sum("count"), F.max("so_far")).first() == (
            30_000,
            10_000,
        )


def test_timeline_least_limits_task_size(spark):
    df = spark.range(20_000).selectExpr(
        "if(id % 3 = 0, -1, id % 997) AS key", "id AS at"
    )
    with override_rows_per_task(spark, 1000):
        result_df = Timeline(df, ["key"], ["at"]).least(
            df.withColumn("value", F.col("at")), df, "value", 2
        )
        assert max_task_rows(result_df) < 3000
        assert result_df.filter("at = 19998").first().least == [0, 3]


def test_last_touch_attribution_scales_task_count(spark, awkward_dir):
    assert_tasks_scale_with_history(spark, awkward_dir, last_touch_attribution)


def test_unmatched_clicks_scales_task_count(spark, awkward_dir):
    assert_tasks_scale_with_history(spark, awkward_dir, unmatched_clicks)


def test_conversion_paths_scales_task_count(spark, awkward_dir):
    assert_tasks_scale_with_history(spark, awkward_dir, conversion_paths)


def make_skewed_cells(spark, hot_key_expr: str = "id") -> DataFrame:
    """Build synthetic cells in one partition. A third belong to one user, with row keys from ``hot_key_expr``."""
    user_expr = "if(id % 3 = 0, 'busy', concat('u', id % 1999))"
    key_expr = f"if(id % 3 = 0, {hot_key_expr}, id) + 100000"
    key_cols = (
        f"concat({user_expr}, '#', {key_expr}) AS row_key",
        f"{user_expr} AS user_id",
        "'event_data' AS column_family",
    )
    value_cols = (
        "'revenue' AS qualifier",
        "string(id) AS cell_value",
        "timestamp_seconds(id) AS cell_ts",
        "id AS seq",
    )
    return spark.range(18_000, numPartitions=1).selectExpr(*key_cols, *value_cols)


def max_file_rows(store: KeyedStore) -> int:
    return max(pq.read_metadata(path).num_rows for path in store.read().inputFiles())


@pytest.mark.parametrize(
    "busy_key", ["id", "0"], ids=["distinct_keys", "versions_of_one_key"]
)
def test_cells_to_records_limits_task_size(spark, busy_key):
    cells_df = make_skewed_cells(spark, busy_key)
    expected = collect_sorted_rows(cells_to_records(cells_df))
    with override_rows_per_task(spark, 1000):
        records_df = cells_to_records(cells_df)
        assert collect_sorted_rows(records_df) == expected
        assert max_task_rows(records_df) < 1500


def test_backfill_limits_read_and_write_task_size(spark, tmp_path):
    event_cols = (
        "'click' AS event_type",
        "'p' AS product_id",
        "timestamp_seconds(id) AS event_timestamp",
        "1d AS revenue",
    )
    history_df = spark.range(6000).selectExpr(
        "if(id % 3 = 0, NULL, string(id % 97)) AS user_id", *event_cols
    )
    store = KeyedStore(spark, str(tmp_path))
    with override_rows_per_task(spark, 1000):
        assert max_task_rows(backfill_store(history_df, store)) < 500
    assert store.read().count() == 18_000
    assert max_file_rows(store) < 1500


def test_find_next_responses_scales_task_count(spark, awkward_dir):
    assert_tasks_scale_with_history(
        spark,
        awkward_dir,
        lambda *args: find_next_responses(
            read_table(*args, "ad_history"), IMPRESSION, CLICK
        ),
    )


def test_frequency_response_scales_task_count(spark, awkward_dir):
    assert_tasks_scale_with_history(spark, awkward_dir, frequency_response)


def test_bot_scores_scales_task_count(spark, awkward_dir):
    assert_tasks_scale_with_history(spark, awkward_dir, bot_scores)


def test_billable_clicks_scales_task_count(spark, awkward_dir):
    assert_tasks_scale_with_history(spark, awkward_dir, billable_revenue_report)
    event_cols = (
        "'click' AS event_type",
        "string(id % 7) AS product_id",
        "timestamp_seconds(id) AS event_timestamp",
    )
    history_df = spark.range(16_000).selectExpr(
        "string(id % 997) AS user_id", *event_cols, "id / 1e4 AS revenue"
    )
    with override_rows_per_task(spark, 1000):
        (num_partitions,) = re.findall(
            r"hashpartitioning\(user_id.*, (\d+)\)",
            get_final_plan(compute_billable_clicks(history_df)),
        )
    assert int(num_partitions) >= NUM_TASKS


@pytest.mark.parametrize(
    ("busy_key", "kept"), [("id", "true"), ("0", "true"), ("id", "user_id != 'busy'")]
)
def test_build_profiles_limits_task_size_without_sorting_input_splits(
    spark, busy_key, kept
):
    cells_df = make_skewed_cells(spark, busy_key).filter(kept)
    expected = collect_sorted_rows(build_profiles(cells_df))
    with override_rows_per_task(spark, 1000):
        profiles_df = build_profiles(cells_df)
        assert collect_sorted_rows(profiles_df) == expected
        assert max_task_rows(profiles_df) < 250
        assert "Sort" not in get_final_plan(profiles_df).rpartition("Exchange")[2]


def write_synthetic_log(data_dir: str) -> None:
    """Write 6,000 synthetic messages, each with a unique key."""
    events = ({"user_id": f"u{n % 97}", "event_timestamp": n} for n in range(6000))
    messages = [
        (seq, MONDAY, json.dumps(event).encode()) for seq, event in enumerate(events)
    ]
    pq.write_table(
        arrow_table(messages, MESSAGES_SCHEMA), table_path(data_dir, "ad_messages")
    )


def test_store_upsert_limits_read_task_size(spark, tmp_path):
    write_synthetic_log(str(tmp_path))
    make_skewed_cells(spark).write.parquet(table_path(str(tmp_path), "store_cells"))
    with override_rows_per_task(spark, 2000):
        records_df = ingest_store_upsert(spark, str(tmp_path))
        assert collect_sorted_rows(records_df.groupBy("change").count()) == [
            ("inserted", 6000),
            ("kept", 18_000),
        ]
        assert max_task_rows(records_df) < 2000


def test_dual_write_limits_read_task_size(spark, tmp_path):
    write_synthetic_log(str(tmp_path))
    with override_rows_per_task(spark, 1000):
        result_df = ingest_dual_write(spark, str(tmp_path))
        assert collect_sorted_rows(result_df.groupBy("sink").count()) == [
            ("history", 6000),
            ("store", 6000),
        ]
        assert max_task_rows(result_df.filter("sink = 'store'")) < 500


def test_matrix_recommendations_match_join_fallback(spark, monkeypatch):
    product_expr = (
        "concat(if(id % 2 = 0, 'é', 'Z'), pmod(xxhash64(id), 20)) AS product_id"
    )
    event_cols = "'click' AS event_type", "timestamp_seconds(id) AS event_timestamp"
    history_df = spark.range(900).selectExpr(
        "string(pmod(hash(id), 250)) AS user_id", product_expr, *event_cols
    )
    matrix_result_df = recommendations.recommend(history_df)
    assert "MapInArrow" in get_final_plan(matrix_result_df)
    monkeypatch.setattr(recommendations, "MAX_MATRIX_PRODUCTS", 0)
    assert_same_result(
        matrix_result_df, recommendations.recommend(history_df).toArrow()
    )


@pytest.mark.parametrize(
    "busy_key", ["id", "0"], ids=["distinct_keys", "versions_of_one_key"]
)
def test_store_append_and_trim_limit_task_size(spark, tmp_path, busy_key):
    cell_ts = F.timestamp_seconds((18_000 - F.col("seq")) * 60)
    user_id = F.expr("nullif(user_id, 'u1')")
    cells_df = make_skewed_cells(spark, busy_key).withColumns(
        {"cell_ts": cell_ts, "user_id": user_id}
    )
    baseline_store, sized_store = (
        KeyedStore(spark, str(tmp_path / name)) for name in ("plain", "sized")
    )
    baseline_store.append(cells_df)
    trim(baseline_store)
    with override_rows_per_task(spark, 500):
        sized_store.append(cells_df)
        assert max_file_rows(sized_store) < 800
        trim(sized_store)
        assert max_file_rows(sized_store) < 800
    assert collect_sorted_rows(sized_store.read()) == collect_sorted_rows(
        baseline_store.read()
    )
    assert sized_store.read().count() < 18_000


def make_skewed_history(spark) -> DataFrame:
    """Build 8,000 synthetic events, one per second. A third belong to one user, across five products."""
    user_expr = "if(id % 3 = 0, 'busy', concat('u', id % 2999)) AS user_id"
    event_cols = (
        "if(id % 4 = 0, 'click', 'impression') AS event_type",
        "concat('p', id % 5) AS product_id",
    )
    return spark.range(8000).selectExpr(
        user_expr,
        *event_cols,
        "timestamp_seconds(id) AS event_timestamp",
        "1d AS revenue",
    )


def test_click_timeline_stays_below_target_task_size(spark):
    events_df = get_clicks_and_impressions(make_skewed_history(spark))
    with override_rows_per_task(spark, 1000):
        timeline = Timeline(events_df, USER_PRODUCT, ["at"])
        running_df = timeline.running(
            timeline.group_by_position(events_df).count(),
            so_far=running_sum(F.col("count")),
        )
        assert max_task_rows(running_df) < 1000


def find_default_sized_shuffles(df: DataFrame) -> str:
    """Return the partition keys of shuffles that use the session's default partition count."""
    return " ".join(
        re.findall(
            r"Exchange hashpartitioning\((.*)\), ENSURE_REQUIREMENTS",
            get_final_plan(df),
        )
    )


def test_conversion_paths_span_chunks_without_default_sized_user_shuffle(spark):
    user_expr = "if(id < 3000, 'busy', string(id % 1500)) AS user_id"
    type_expr = "CASE WHEN id = 2999 OR id >= 4500 THEN 'conversion' WHEN id = 2997 THEN 'click' ELSE 'impression' END"
    event_cols = (
        f"{type_expr} AS event_type",
        "'p' AS product_id",
        "timestamp_seconds(id) AS event_timestamp",
    )
    with override_rows_per_task(spark, 1000):
        paths_df = count_conversion_paths(
            spark.range(6000).selectExpr(user_expr, *event_cols)
        )
        assert collect_sorted_rows(paths_df) == [
            ("impression", 1500, 1500, 1.0, 1500 / 1501),
            (
                "impression>impression>impression>click>impression",
                1,
                1,
                2999.0,
                1 / 1501,
            ),
        ]
        assert "user_id" not in find_default_sized_shuffles(paths_df)


def test_propensity_scoring_limits_task_size(spark, tmp_path):
    examples_df = make_skewed_history(spark).withColumn(
        "user_id", F.expr("nullif(user_id, 'u1')")
    )
    is_click = F.col("event_type") == CLICK
    expected = (
        PropensityModel.fit(examples_df, is_click, f"{tmp_path}/plain")
        .score(examples_df)
        .toArrow()
    )
    with override_rows_per_task(spark, 1000):
        scored_df = PropensityModel.fit(
            examples_df, is_click, f"{tmp_path}/sized"
        ).score(examples_df)
        assert max_task_rows(scored_df) < 2000
        assert_same_result(scored_df, expected)


def test_interaction_timeline_stays_below_target_task_size(spark):
    exposure_number = running_sum(F.col(IMPRESSION).cast("int"))
    expected = collect_sorted_rows(
        build_interaction_timeline(
            make_skewed_history(spark), [IMPRESSION, CLICK], number=exposure_number
        )
    )
    with override_rows_per_task(spark, 1000):
        numbered_df = build_interaction_timeline(
            make_skewed_history(spark), [IMPRESSION, CLICK], number=exposure_number
        )
        assert max_task_rows(numbered_df) < 1000
        assert collect_sorted_rows(numbered_df) == expected


def test_behaviour_feature_aggregation_limits_task_size(spark):
    expected = compute_behaviour_features(make_skewed_history(spark)).toArrow()
    with override_rows_per_task(spark, 1000):
        features_df = compute_behaviour_features(make_skewed_history(spark))
        assert max_task_rows(features_df) < 500
        assert_same_result(features_df, expected)


def test_interaction_timeline_uses_single_sort_without_hash_aggregate(spark):
    history_df = make_skewed_history(spark).filter("user_id != 'busy'")
    with override_rows_per_task(spark, 1000):
        plan = get_final_plan(
            build_interaction_timeline(
                history_df,
                [IMPRESSION],
                number=running_sum(F.col(IMPRESSION).cast("int")),
            )
        )
    assert re.findall(r"\b(Sort|\w+Aggregate|Exchange)\b", plan) == ["Sort", "Exchange"]


@pytest.mark.parametrize(
    "busy_time", ["id div 60", "0"], ids=["few_ties", "copies_of_one_instant"]
)
def test_interaction_timeline_deduplicates_tied_timestamps_at_scale(spark, busy_time):
    user_expr = "if(id % 3 = 0, 'busy', string(id % 49)) AS user_id"
    product_expr = "string(id % 2) AS product_id"
    type_expr = "if(pmod(hash(id), 3) = 0, 'impression', 'click') AS event_type"
    timestamp_expr = (
        f"timestamp_seconds(if(id % 3 = 0, {busy_time}, id div 300)) AS event_timestamp"
    )
    history_df = spark.range(6000).selectExpr(
        user_expr, product_expr, type_expr, timestamp_expr
    )
    impression_flag = F.col(IMPRESSION).cast("int")
    measures = {
        "so_far": running_sum(impression_flag),
        "to_come": running_sum(impression_flag, Frame.AFTER),
    }
    expected = build_interaction_timeline(
        history_df, [IMPRESSION, CLICK], **measures
    ).toArrow()
    with override_rows_per_task(spark, 1000):
        assert_same_result(
            build_interaction_timeline(history_df, [IMPRESSION, CLICK], **measures),
            expected,
        )


def test_read_table_splits_large_history_without_changing_session(
    spark, tmp_path, monkeypatch
):
    history_table = make_skewed_history(spark).toArrow()
    path = tmp_path / "ad_history.parquet"
    pq.write_table(history_table, path, row_group_size=100)
    monkeypatch.setattr(
        "adtrail.sources.datasets.SPLIT_BYTES",
        path.stat().st_size // NUM_TASKS,
        raising=False,
    )
    with settings(
        spark,
        {
            "spark.sql.files.openCostInBytes": "1",
            "spark.sql.files.minPartitionNum": "2",
        },
    ):
        original_conf = spark.conf.getAll
        df = read_table(spark, str(tmp_path), "ad_history")
        assert max_task_rows(df) < 1000
        assert collect_sorted_rows(df) == collect_sorted_rows(history_table)
        assert "EqualTo(user_id,busy)" in get_final_plan(df.filter("user_id = 'busy'"))
        assert (
            df.sparkSession is spark is SparkSession.active()
            and spark.conf.getAll == original_conf
        )
