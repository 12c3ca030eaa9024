"""Binary file I/O for tasks, using a folder shared by all executors.

Each task attempt writes to unique file names and returns them as rows. Spark commits the rows of only one attempt, so
the resulting catalog never references a file from an attempt that failed or whose executor was lost.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext

CATALOG = "catalog.parquet"


def attempt_file_name(ordinal: int, suffix: str) -> str:
    """Return a unique file name for the current task attempt. Names sort by partition, then by ``ordinal``."""
    return f"{TaskContext.get().partitionId():08d}-{ordinal:07d}-{uuid.uuid4().hex[:12]}{suffix}"


def create_file(uri: str) -> pa.NativeFile:
    filesystem, path = _locate(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None, buffer_size=1024**2)


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _locate(uri)
    return filesystem.open_input_file(path)


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    # Hadoop path strings are not percent-encoded.
    return fs.FileSystem.from_uri(quote(uri, safe=":/@"))
