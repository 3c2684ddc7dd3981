"""Binary files that tasks write to and read from storage shared by all executors.

Spark has no writer for raw bytes, so tasks open the files themselves through ``pyarrow.fs``, which reaches mounted
folders as well as the remote stores it has drivers for. Each task attempt writes a file of its own and reports it in a
row. Spark commits the rows of one attempt per task, so the resulting manifest names exactly the files that count,
whatever executors were lost on the way.
"""

from __future__ import annotations

import posixpath
import uuid
from typing import BinaryIO

from pyarrow import fs


def new_file(folder: str, suffix: str) -> str:
    """An unused file name in ``folder`` for the task attempt that calls it, led by the number of its partition."""
    from pyspark import TaskContext

    task = TaskContext.get()
    partition = task.partitionId() if task else 0
    return f"{folder.rstrip('/')}/part-{partition:06d}-{uuid.uuid4().hex[:12]}{suffix}"


def open_output(uri: str) -> BinaryIO:
    """Open a file for writing, with its folder created if absent."""
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(posixpath.dirname(path), recursive=True)
    return store.open_output_stream(path)


def open_stream(uri: str) -> BinaryIO:
    """Open a file for reading from start to end."""
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_stream(path)


def open_random(uri: str) -> BinaryIO:
    """Open a file for reading at any position."""
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)
