"""Files that tasks write and read themselves, on the file system Spark would use.

Spark resolves a path without a scheme on its default file system, which on a
cluster is shared storage. ``qualified`` does the same on the driver; tasks
then open the full address through Arrow.
"""

from __future__ import annotations

import posixpath
import uuid
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import SparkSession


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host that Spark resolves it to."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = where.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.makeQualified(where).toString()


def locate(address: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of a full address and the path on it."""
    if address.startswith("file:"):
        return fs.LocalFileSystem(), "/" + address[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(address)


@contextmanager
def new_file(address: str):
    """Write a file under a temporary name and give it its own name once it is complete.

    If another attempt of the same task has put the file there, that one stays.
    """
    system, path = locate(address)
    folder, name = posixpath.split(path)
    system.create_dir(folder, recursive=True)
    draft = posixpath.join(folder, f".{name}.{uuid.uuid4().hex}.tmp")
    with system.open_output_stream(draft, compression=None) as out:
        yield out
    try:
        system.move(draft, path)
    except OSError:
        if system.get_file_info(path).type != fs.FileType.File:
            raise
        system.delete_file(draft)
