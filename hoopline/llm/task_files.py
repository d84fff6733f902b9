"""Helpers for reading and writing binary files on shared storage from Spark tasks.

Each task attempt writes to unique file names and reports them in rows that Spark commits as a
manifest table. Readers open only the files in the manifest, so orphaned files from failed or
speculative attempts are never read.
"""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3a://", "s3://", path))


def unique_file_name(suffix: str) -> str:
    """Return a file name that sorts by partition id and is unique across task attempts."""
    return f"{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex}{suffix}"


def create(folder: str, file_name: str) -> pa.NativeFile:
    """Open a new file for writing."""
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    return filesystem.open_output_stream(f"{path}/{file_name}", compression=None)


def open_seekable(folder: str, file_name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(folder)
    return filesystem.open_input_file(f"{path}/{file_name}")
