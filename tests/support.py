"""Helpers for building small inputs and comparing results."""

import math
import os
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adtrail import schemas
from adtrail.operators.chunks import MIN_CHUNK_ROWS_SETTING
from adtrail.sources.datasets import SCHEMAS, table_path

MONDAY = datetime(2025, 3, 3, tzinfo=UTC)

# Force small inputs through the large-scale code paths: hot keys are split into chunks and joins shuffle.
AT_SCALE_CONF = {
    MIN_CHUNK_ROWS_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def timestamp_at(seconds: float = 0, **kwargs: float) -> datetime:
    """Return the timestamp at the given offset from MONDAY (midnight UTC)."""
    return MONDAY + timedelta(seconds=seconds, **kwargs)


def arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def frame(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def make_messages(
    spark: SparkSession, payloads: list[str | bytes], first_seq: int = 0
) -> DataFrame:
    encoded = [
        payload.encode() if isinstance(payload, str) else payload
        for payload in payloads
    ]
    return frame(
        spark,
        [(seq, MONDAY, payload) for seq, payload in enumerate(encoded, first_seq)],
        schemas.MESSAGES_SCHEMA,
    )


def append_file(source_dir: Path, rows: list[tuple], schema: StructType) -> None:
    """Atomically add a Parquet file to a streaming source directory, with an mtime that orders it after earlier files."""
    source_dir.mkdir(exist_ok=True)
    file_index = len(list(source_dir.iterdir()))
    temp_path = source_dir / ".draft"
    pq.write_table(arrow_table(rows, schema), temp_path)
    os.utime(temp_path, (time.time() + file_index,) * 2)
    temp_path.rename(source_dir / f"{file_index}.parquet")


def delete_last_commit(checkpoint: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the batch's writes, forcing a replay."""
    last_commit = max(
        (checkpoint / "commits").glob("[0-9]*"), key=lambda commit: int(commit.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def simulate_previous_run():
    """Return a context manager in which writes are treated as coming from another process."""
    return patch("adtrail.sources.tables._own_folders", set())


def run_sql(sql: str, data_dir) -> pa.Table:
    """Run SQL in DuckDB against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(str(data_dir), name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return list(map(_normalize_value, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples with timestamps in UTC. Nulls sort first, and float columns only break ties."""

    def sort_key(row: tuple) -> list:
        ordered = sorted(
            enumerate(row),
            key=lambda item: pa.types.is_floating(table.schema[item[0]].type),
        )
        return [
            (
                value is not None,
                repr(value) if isinstance(value, (list, tuple)) else value,
            )
            for _, value in ordered
        ]

    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(map(_normalize_value, table.to_pylist()), key=sort_key)


def collect_sql_rows(sql: str, data_dir) -> list[tuple]:
    return collect_sorted_rows(run_sql(sql, data_dir))


def history_rows(data_dir) -> list[tuple]:
    return collect_sorted_rows(
        pq.read_table(
            table_path(str(data_dir), "ad_history"),
            columns=schemas.HISTORY_SCHEMA.names,
        )
    )


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_same_result(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order and comparing floats with a 1e-9 tolerance."""
    assert actual.schema.names == expected.schema.names, (
        actual.schema.names,
        expected.schema.names,
    )
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    diffs = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not all(map(_values_match, left, right))
    ]
    assert (len(actual_rows), diffs) == (
        len(expected_rows),
        [],
    ), f"{len(actual_rows)} rows for {len(expected_rows)}: {diffs[:2]}"


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
