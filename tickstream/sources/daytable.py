"""Tables kept by day, of which single days can be added to or replaced.

Rows are written in batches, each in files of its own by day.  A log says which
batches make up a day, and a batch counts only once the log names it.  So a failed
write changes nothing, and days that a batch does not touch keep their files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickstream.functions.timebuckets import DAY_MS
from tickstream.sources.tables import path_exists

# The day of rows without a time.
NO_DAY = -1_000_000
_LOG = "number bigint, folder string, batch string, day int, replaces boolean"


def day_of(ts: Column) -> Column:
    return F.coalesce(F.floor(F.unix_millis(ts) / F.lit(DAY_MS)), F.lit(NO_DAY)).cast("int")


def _log(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/log"
    return spark.read.schema(_LOG).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], _LOG)


def write_days(df: DataFrame, root: str, replaced: list[int] | None = None, batch: str | None = None) -> bool:
    """Add the rows of ``df``, which has a column ``day``, or put them in place of all rows of the ``replaced`` days.

    A ``batch`` that the log names already is not written again; returns whether anything was written.
    """
    spark, batch = df.sparkSession, batch or uuid.uuid4().hex
    log = _log(spark, root)
    number, known = log.agg(F.max("number"), F.max(F.col("batch") == batch)).first()
    if known:
        return False
    # Each attempt has a folder of its own, so that what a failed one left does no harm.
    folder = uuid.uuid4().hex
    df.write.partitionBy("day").parquet(f"{root}/rows/folder={folder}")
    if replaced is None:
        days = spark.read.schema(df.schema).parquet(f"{root}/rows/folder={folder}").select("day").distinct()
        entries = days.select("day", F.lit(False).alias("replaces"))
    else:
        entries = spark.createDataFrame([(d, True) for d in replaced], "day int, replaces boolean")
    named = entries.select(F.lit((number or 0) + 1).cast("bigint").alias("number"), F.lit(folder).alias("folder"), F.lit(batch).alias("batch"), "day", "replaces")
    named.coalesce(1).write.mode("append").parquet(f"{root}/log")
    return True


def current_parts(spark: SparkSession, root: str) -> DataFrame:
    """``folder, day`` of the files that hold the table's rows now."""
    log = _log(spark, root)
    since = log.where("replaces").groupBy("day").agg(F.max("number").alias("since"))
    return log.join(since, "day", "left").where("since IS NULL OR number >= since").select("folder", "day").distinct()


def read_days(spark: SparkSession, root: str, schema: StructType, days: list[int] | None = None) -> DataFrame:
    """The current rows of the given ``days``, or of all."""
    if not path_exists(spark, f"{root}/rows"):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(StructType([*schema, StructField("folder", StringType())])).parquet(f"{root}/rows")
    if days is not None:
        rows = rows.where(F.col("day").isin(days))
    return rows.join(current_parts(spark, root), ["folder", "day"], "left_semi").select(*schema.names)


def compact_days(spark: SparkSession, root: str, schema: StructType, merge: Callable[[DataFrame], DataFrame], most: int) -> list[int]:
    """Rewrite the days that consist of more than ``most`` batches, with their rows merged; returns these days."""
    crowded = current_parts(spark, root).groupBy("day").count().where(F.col("count") > most)
    days = sorted(r["day"] for r in crowded.collect())
    if days:
        write_days(merge(read_days(spark, root, schema, days)).select(*schema.names), root, replaced=days)
    return days
