"""Running aggregates match a brute-force scan however keys are split, and a hot key is spread over many tasks."""

import random

import pytest
from pyspark.sql import functions as F

from adtrail.operators.timeline import (
    Frame,
    Timeline,
    running_max,
    running_min,
    running_sum,
)
from tests.support import frame, collect_sorted_rows, settings

FRAME_PREDICATES = {
    Frame.BEFORE: lambda other, current: other < current,
    Frame.SO_FAR: lambda other, current: other <= current,
    Frame.FROM_HERE: lambda other, current: other >= current,
    Frame.AFTER: lambda other, current: other > current,
    Frame.ALL: lambda other, current: True,
}
AGGREGATES = {running_sum: sum, running_min: min, running_max: max}
SCHEMA = "id int, key string, at bigint, value bigint"


def random_rows(ties: bool) -> list[tuple]:
    rng = random.Random(2)
    keys = ["busy"] * 6 + [None] * 3 + ["", "é", "other"]
    timestamps = (
        rng.choices(range(-30, 30), k=400)
        if ties
        else rng.sample(range(-400, 400), 400)
    )
    return [
        (n, rng.choice(keys), ts, rng.choice([None, rng.randrange(-500, 500)]))
        for n, ts in enumerate(timestamps)
    ]


def values_in_frame(
    rows: list[tuple], current_row: tuple, frame_kind: Frame, by_key: bool
) -> list[int]:
    candidate_rows = [
        row
        for row in rows
        if row[3] is not None and (not by_key or row[1] == current_row[1])
    ]
    return [
        value
        for _, _, ts, value in candidate_rows
        if FRAME_PREDICATES[frame_kind](ts, current_row[2])
    ]


@pytest.mark.parametrize("keys", [["key"], []], ids=["by_key", "whole_table"])
@pytest.mark.parametrize("ties", [False, True], ids=["unique", "ties"])
def test_running_aggregates(spark, as_at_scale, keys, ties):
    rows = random_rows(ties)
    frames = [
        kind for kind in Frame if not (ties and kind in (Frame.BEFORE, Frame.AFTER))
    ]
    cases = [(agg_fn, kind) for agg_fn in AGGREGATES for kind in frames]
    df = frame(spark, rows, SCHEMA)
    timeline = Timeline(df, keys, ["at"])
    measures = {
        f"measure_{n}": agg_fn(F.col("value"), kind)
        for n, (agg_fn, kind) in enumerate(cases)
    }

    def build_expected_row(row: tuple) -> tuple:
        frame_values = (
            (agg_fn, values_in_frame(rows, row, kind, bool(keys)))
            for agg_fn, kind in cases
        )
        return *row, *(
            AGGREGATES[agg_fn](values) if values else None
            for agg_fn, values in frame_values
        )

    assert timeline.is_split
    assert collect_sorted_rows(timeline.running(df, **measures)) == list(
        map(build_expected_row, rows)
    )


@pytest.mark.parametrize("keys", [["key"], []], ids=["by_key", "whole_table"])
@pytest.mark.parametrize("kind", [Frame.SO_FAR, Frame.FROM_HERE])
def test_least_returns_smallest_values_in_frame(spark, as_at_scale, keys, kind):
    rows = random_rows(ties=True)
    df = frame(spark, rows, SCHEMA)
    entries_df = df.filter("value IS NOT NULL")
    probes_df = df.filter("value IS NULL").drop("value")
    result_df = Timeline(df, keys, ["at"]).least(
        entries_df, probes_df, "value", 3, kind
    )
    probe_rows = [row for row in rows if row[3] is None]
    assert collect_sorted_rows(result_df) == [
        (*row[:3], sorted(values_in_frame(rows, row, kind, bool(keys)))[:3])
        for row in probe_rows
    ]


@pytest.mark.parametrize(
    "busy_time", ["id", "0"], ids=["distinct_times", "copies_of_one_row"]
)
def test_hot_key_does_not_skew_partitions(spark, as_at_scale, busy_time):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id % 997) AS key", f"if(key < 0, {busy_time}, id) AS at"
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        timeline = Timeline(df, ["key"], ["at"])
        running_df = timeline.running(
            timeline.group_by_position(df).count(), so_far=running_sum(F.col("count"))
        )
        by_partition = running_df.withColumn("task", F.spark_partition_id()).groupBy(
            "task"
        )
        partition_stats = collect_sorted_rows(
            by_partition.agg(F.count("*").alias("rows"), F.max("so_far"))
        )
    assert max(running_total for _, _, running_total in partition_stats) == 20_000
    assert max(row_count for _, row_count, _ in partition_stats) < 6000
