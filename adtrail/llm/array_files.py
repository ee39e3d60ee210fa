"""Store named NumPy arrays in Arrow IPC files on shared storage for tasks to memory-map."""

import posixpath
import re
import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyarrow import fs

from adtrail.llm.arrays import list_column


def write_arrays(uri: str, arrays: Mapping[str, np.ndarray]) -> int:
    """Write the arrays atomically, even if a retried task writes the same file. Return the file size in bytes."""
    filesystem, path = _resolve_filesystem(uri)
    batch = pa.record_batch(
        {
            name: list_column(values, np.array([len(values)]))
            for name, values in arrays.items()
        }
    )
    temp_path = posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write(batch)
    filesystem.move(temp_path, path)
    return filesystem.get_file_info(path).size


def mmap_arrays(uri: str) -> dict[str, np.ndarray]:
    """Return read-only views of a file's arrays. Non-local files can't be memory-mapped and are read instead."""
    filesystem, path = _resolve_filesystem(uri)
    with (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    ) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
