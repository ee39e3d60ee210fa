"""Helpers for running vectorized code on bounded-size batches in Spark's Python workers."""

import io
import pickle
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adtrail.llm.arrays import lengths_to_offsets, runs
from adtrail.sources.files import StoragePath
from adtrail.sources.scratch import create_scratch_dir

Kernel = Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]]
Model = TypeVar("Model")

_ARCHIVE = "adtrail-workers.zip"
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so they do not need it installed."""
    with _ship_lock:
        if any(name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles):
            return
        package_dir = Path(__file__).parents[1]
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in package_dir.rglob("*.py"):
                archive.write(source, source.relative_to(package_dir.parent))
        path = f"{create_scratch_dir(spark, 'code')}/{_ARCHIVE}"
        StoragePath(spark, path).publish_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(path)


def map_arrow_batches(
    df: DataFrame, kernel: Kernel, schema: StructType | str
) -> DataFrame:
    """Apply ``kernel`` to each partition's Arrow batches. It must yield the output columns as NumPy or Arrow arrays."""
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in kernel(batch for batch in batches if batch.num_rows):
            table = pa.table(list(columns), names=arrow_schema.names)
            if table.num_rows:
                yield from table.cast(arrow_schema).to_batches()

    return df.mapInArrow(apply_kernel, schema)


def map_arrow_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Like :func:`map_arrow_batches`, but pass ``kernel`` tables of complete groups, sorted by the integer ``keys``.

    Unlike a grouped map, this batches many small groups into one call. The caller must bound the size of each group.
    """

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for table in _rebatch_by_group(batches, keys):
            yield from kernel(table)

    return map_arrow_batches(
        df.repartition(*keys).sortWithinPartitions(*keys), apply_kernel, schema
    )


def fit_on_executor(sample: DataFrame, fit: Callable[[pa.Table], Model]) -> Model:
    """Fit a small model in a single task and return it to the driver. ``sample`` must be bounded and non-empty."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        yield [[pickle.dumps(fit(pa.Table.from_batches(batches)))]]

    return pickle.loads(
        map_arrow_batches(sample.coalesce(1), fit_partition, "model binary").collect()[
            0
        ]["model"]
    )


def group_runs(
    table: pa.Table | pa.RecordBatch, keys: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and row count of each group in a table sorted by ``keys``."""
    return runs(*(table[key].to_numpy() for key in keys))


def iter_groups(
    table: pa.Table | pa.RecordBatch, keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Iterate over the groups in a table sorted by ``keys``."""
    return (
        table.slice(start, length) for start, length in zip(*group_runs(table, keys))
    )


def bounded_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into ranges whose sizes sum to at most ``limit``. An oversized item gets its own range."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, end
        start = end


def bounded_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most ``max_bytes`` of text in ``column``. An oversized row gets its own batch."""
    for batch in batches:
        for start, end in bounded_ranges(byte_lengths(batch[column]), max_bytes):
            yield batch.slice(start, end - start)


def byte_lengths(strings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the byte length of each string, or zero for nulls."""
    return pc.binary_length(strings).fill_null(0).to_numpy().astype(np.int64)


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        last_group_start = group_runs(table, keys)[0][-1]
        if last_group_start:
            yield table.slice(0, last_group_start)
        pending = table.slice(last_group_start).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)
