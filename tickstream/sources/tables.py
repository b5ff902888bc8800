"""Input tables and replaceable output tables.

An output table is a folder of versions.  Replacing the table writes a new
version next to the old ones; the version becomes visible only when Spark's
commit has written its ``_SUCCESS`` marker, so a failed job leaves the
previous contents in place and readers never see half a write.  Old versions
are left for the operator's retention policy; jobs never delete them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstream.schemas import ENVELOPE, FEED_FRAMES, LAKE_FILES, TOPIC_RECORDS

SCHEMAS = {
    "feed_frames": FEED_FRAMES,
    "topic_records": TOPIC_RECORDS,
    "lake_files": LAKE_FILES,
    "ticker_envelopes": ENVELOPE,
}

VERSION_PREFIX = "version-"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the captured tables, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def _versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """``(number, folder name)`` of a table's versions, newest first, half-written ones included."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(hroot) if s.isDirectory()]
    return sorted(((int(n.split("-")[1]), n) for n in names if n.startswith(VERSION_PREFIX)), reverse=True)


def current_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest committed version, or None."""
    for _, name in _versions(spark, root):
        fs, marker = _fs(spark, f"{root.rstrip('/')}/{name}/_SUCCESS")
        if fs.exists(marker):
            return f"{root.rstrip('/')}/{name}"
    return None


def replace_table(df: DataFrame, root: str, fmt: str = "parquet", tag: str | None = None) -> str:
    """Replace the table's contents with ``df`` in one step; returns the new version's folder.

    Versions are numbered in order, so the newest one does not depend on any
    clock.  An empty ``df`` gives an empty table.  Write errors raise.  ``tag``
    is appended to the version name (streaming writers record their batch id).
    """
    found = _versions(df.sparkSession, root)
    number = found[0][0] + 1 if found else 1
    version = f"{root.rstrip('/')}/{VERSION_PREFIX}{number:013d}"
    if tag:
        version += f"-{tag}"
    df.write.format(fmt).mode("errorifexists").save(version)
    return version


def append_table(df: DataFrame, root: str, fmt: str = "parquet") -> None:
    """Add rows to the table's current version; a table without one starts with them."""
    version = current_version(df.sparkSession, root)
    if version is None:
        replace_table(df, root, fmt)
    else:
        df.write.format(fmt).mode("append").save(version)


def read_table(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The current contents of a table written by :func:`replace_table`."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version of table {root}")
    return spark.read.format(fmt).load(version)
