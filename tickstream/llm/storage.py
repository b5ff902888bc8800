"""Binary files in the folder that the whole cluster shares.

Archives and token files have their own byte layout, so tasks write them
through pyarrow's file systems (local or mounted paths, HDFS, S3, GCS).  A
task writes under a name of its own attempt and publishes the file by a
rename, so a repeated task never leaves half a file under a final name.
"""

from __future__ import annotations

import re
import uuid
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import SparkSession

DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI as Spark writes it, and the path within."""
    if re.match(r"file:/*", uri):
        return fs.LocalFileSystem(), "/" + re.sub(r"^file:/*", "", uri)
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


@contextmanager
def publish(store: fs.FileSystem, path: str):
    """An output stream whose file appears as ``path`` once the block ends without an error."""
    store.create_dir(path.rpartition("/")[0], recursive=True)
    attempt = f"{path}.{uuid.uuid4().hex[:12]}.tmp"
    with store.open_output_stream(attempt) as out:
        yield out
    store.move(attempt, path)


@contextmanager
def shuffles_deleted(spark: SparkSession):
    """Delete the shuffle files of each query run in this block when it ends, not when the session gets to it."""
    before = spark.conf.get(DELETE_SHUFFLES, "false")
    spark.conf.set(DELETE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(DELETE_SHUFFLES, before)


def slices(lengths, most: int):
    """``(start, end)`` runs of consecutive items whose lengths add up to about ``most`` (one item at least)."""
    start, total = 0, 0
    for i, n in enumerate(lengths):
        if i > start and total + n > most:
            yield start, i
            start, total = i, 0
        total += n
    if start < len(lengths):
        yield start, len(lengths)
