"""Files that tasks write to, and read from, the folder that all executors share."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs


#: Hadoop's names of stores, and the names that Arrow has for the same ones.
SCHEMES = {"s3a": "s3", "s3n": "s3", "abfss": "abfs", "wasbs": "abfs", "gs": "gs", "s3": "s3", "abfs": "abfs", "hdfs": "hdfs", "viewfs": "viewfs", "file": "file"}


def arrow_uri(folder: str) -> str:
    """A folder's address as Arrow takes it; credentials come from the executors' environment."""
    scheme, colon, rest = folder.partition(":")
    if not colon or not re.fullmatch(r"[a-zA-Z][\w+.-]+", scheme):
        return folder
    if scheme not in SCHEMES:
        raise ValueError(f"{folder}: tasks can't write files of their own to {scheme}:, only to {', '.join(SCHEMES)}")
    return f"{SCHEMES[scheme]}:{rest}"


@contextmanager
def finished_file(folder: str, name: str) -> Iterator:
    """A stream to write; the file appears under its name only when it is complete.

    A task that is lost leaves no half-written file under that name, and one that runs
    twice replaces its own output with the same bytes.
    """
    store, root = fs.FileSystem.from_uri(arrow_uri(folder))
    part = f"{root}/_{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(part, compression=None) as out:
        yield out
    store.move(part, f"{root}/{name}")


def open_file(folder: str, name: str):
    """A stream that reads a file of the folder."""
    store, root = fs.FileSystem.from_uri(arrow_uri(folder))
    return store.open_input_stream(f"{root}/{name}", compression=None)
