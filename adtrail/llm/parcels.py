"""Shuffle billions of small integer records as compressed binary blocks (parcels).

A Spark row of three word ids is several times larger than its payload. Each task therefore packs all its records for a
destination into one binary value, in a columnar layout split into byte planes. With very many destinations each parcel
would hold only a record or two, so the shuffle then runs in multiple stages, each splitting the data ``fan_out`` ways.
"""

import itertools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from adtrail.llm.arrays import runs, splitmix64
from adtrail.llm.tasks import map_arrow_batches

SCHEMA = "route int, parcel binary"
FAN_OUT = 2048

# Values below this use three byte planes. Others are replaced by this marker and appended in eight planes.
_OVERFLOW_MARKER = 2**24 - 1
_RECORDS_PER_BATCH = 2**17


@dataclass(frozen=True)
class RecordShuffler:
    """Shuffles records to destinations numbered from 0. Compression is best when the first column is ascending."""

    destinations: int
    fan_out: int = FAN_OUT

    def pack(self, destinations: np.ndarray, columns: Sequence[np.ndarray]) -> tuple:
        """Pack records into parcels for the first shuffle stage, returning the columns of ``SCHEMA``."""
        return _pack(destinations, columns, self._strides()[0])

    def spread(self, keys: np.ndarray) -> np.ndarray:
        """Hash-partition integer keys, returning the destination of each."""
        return (splitmix64(keys) % np.uint64(self.destinations)).astype(np.int32)

    def forward(self, parcels: DataFrame) -> DataFrame:
        """Apply every shuffle stage except the last, after which ``route`` is the final destination."""
        for stride in self._strides()[1:]:
            parcels = map_arrow_batches(
                partition_by_route(parcels),
                partial(_repack_batches, stride=stride),
                SCHEMA,
            )
        return parcels

    def _strides(self) -> list[int]:
        strides = [1]
        while strides[0] * self.fan_out < self.destinations:
            strides.insert(0, strides[0] * self.fan_out)
        return strides


def partition_by_route(parcels: DataFrame) -> DataFrame:
    """Partition and sort parcels by route. Adaptive query execution splits skewed routes across tasks."""
    return parcels.hint("rebalance", "route").sortWithinPartitions("route")


def unpack_by_route(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(route, records)`` pairs, unpacking each route in batches of bounded size."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["route"].to_pylist(), batch["parcel"])
    )
    for route, route_rows in itertools.groupby(rows, lambda row: row[0]):
        buffer, num_buffered = [], 0
        for _, parcel in route_rows:
            buffer.append(unpack(parcel.as_buffer()))
            num_buffered += buffer[-1].shape[1]
            if num_buffered >= _RECORDS_PER_BATCH:
                yield route, np.hstack(buffer)
                buffer, num_buffered = [], 0
        if buffer:
            yield route, np.hstack(buffer)


def unpack_all(parcels: pa.ChunkedArray, num_columns: int) -> np.ndarray:
    """Unpack all parcels into a single array with one row per record column, dropping the destinations."""
    return np.hstack(
        [
            np.zeros((num_columns, 0), np.int64),
            *(unpack(parcel.as_buffer())[1:] for parcel in parcels),
        ]
    )


def unpack(parcel: bytes | pa.Buffer) -> np.ndarray:
    """Decode a parcel into an array with the destinations in the first row, followed by one row per record column."""
    payload = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(parcel), np.uint8
    )
    num_columns, num_records = payload[:16].view("<i8")
    records = np.empty((num_columns, num_records), np.int64)
    offset = 16
    for column in records:
        column[:] = _from_byte_planes(
            payload[offset : offset + 3 * num_records], 3, "<i4"
        )
        overflow_indices = np.flatnonzero(column == _OVERFLOW_MARKER)
        offset += 3 * num_records + 8 * len(overflow_indices)
        column[overflow_indices] = _from_byte_planes(
            payload[offset - 8 * len(overflow_indices) : offset], 8, "<i8"
        )
    np.cumsum(records[1], out=records[1])
    return records


def _repack_batches(batches: Iterator[pa.RecordBatch], stride: int) -> Iterator[tuple]:
    return (
        _pack(records[0], records[1:], stride)
        for _, records in unpack_by_route(batches)
    )


def _pack(
    destinations: np.ndarray, columns: Sequence[np.ndarray], stride: int
) -> tuple:
    routes = destinations // stride
    # A stage has few routes, so their low 16 bits are unique, and numpy sorts those in linear time.
    order = np.argsort(routes.astype(np.uint16), kind="stable")
    starts, lengths = runs(routes[order])
    compressor = zstandard.ZstdCompressor(level=1)
    parcels = []
    for start, length in zip(starts, lengths):
        records = np.array(
            [
                column[order[start : start + length]]
                for column in (destinations, *columns)
            ],
            "<i8",
        )
        records[1] = np.diff(records[1], prepend=0)
        stream, parts = compressor.compressobj(), []
        for plane in _to_byte_planes(records):
            parts += stream.compress(np.ascontiguousarray(plane)), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
        parcels.append(b"".join([*parts, stream.flush()]))
    return routes[order[starts]], pa.array(parcels, pa.binary())


def _to_byte_planes(records: np.ndarray) -> Iterator[np.ndarray]:
    yield np.array(records.shape, "<i8")
    for column in records.view("<u8"):
        yield from np.minimum(column, _OVERFLOW_MARKER).view(np.uint8).reshape(-1, 8).T[
            :3
        ]
        if len(overflow_values := column[column >= _OVERFLOW_MARKER]):
            yield from overflow_values.view(np.uint8).reshape(-1, 8).T


def _from_byte_planes(payload: np.ndarray, num_planes: int, dtype: str) -> np.ndarray:
    values = np.zeros((len(payload) // num_planes, np.dtype(dtype).itemsize), np.uint8)
    for byte_index, plane in enumerate(payload.reshape(num_planes, len(values))):
        values[:, byte_index] = plane
    return values.view(dtype).ravel()
