"""Keeping the training table up to date without building it anew.

A new tick changes few rows: its own, the one before it, whose next price it is, and
the nine after it, whose averages reach back to it.  The ticks and the training rows
are both kept by day of event time.  Counts of ticks by symbol and day tell which days
of a symbol hold such rows, and which further days are needed to compute them.  Only
the days with changed rows are written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstream.operators.features import THRESHOLD, TRAIN_COLUMNS, train_features_of
from tickstream.operators.ticks import flat_ticks_with_keys
from tickstream.sources.daytable import day_of, read_days, write_days

# How many rows before and after a row have a part in its features and label.
BEFORE, AFTER = 9, 1

_NUMBERS = ["close_24h", "base_volume_24h", "quote_volume_24h"]
TICKS = T.StructType(
    [T.StructField("ts", T.TimestampType()), T.StructField("symbol", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in [*_NUMBERS, "open_24h", "high_24h", "low_24h"]]
    + [T.StructField("ts_ms", T.LongType()), T.StructField("t_ms", T.LongType()), T.StructField("pos", T.IntegerType()), T.StructField("day", T.IntegerType())]
)
ROWS = T.StructType(
    [T.StructField("ts", T.TimestampType()), T.StructField("symbol", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in TRAIN_COLUMNS[2:-1]]
    + [T.StructField("target", T.StringType()), T.StructField("day", T.IntegerType())]
)


def changed_days(counts: DataFrame) -> DataFrame:
    """``symbol, day, changed`` of all days needed, from ``symbol, day, n, n_new`` of every day with ticks.

    ``changed`` days hold rows that the new ticks change; the others only help to compute them.
    """
    order = Window.partitionBy("symbol").orderBy("day")
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    through = F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, 0))

    def near(marked: F.Column, rows_back: int, rows_ahead: int) -> F.Column:
        """Whether fewer than so many rows lie between a day and the marked days before and after it."""
        after_last = F.col("through") - F.col("n") - F.max(F.when(marked, F.col("through"))).over(earlier)
        before_next = F.min(F.when(marked, F.col("through") - F.col("n"))).over(later) - F.col("through")
        return marked | F.coalesce(after_last < rows_back, F.lit(False)) | F.coalesce(before_next < rows_ahead, F.lit(False))

    summed = counts.withColumn("through", through)
    changed = summed.withColumn("changed", near(F.col("n_new") > 0, BEFORE, AFTER))
    return changed.withColumn("needed", near(F.col("changed"), AFTER, BEFORE)).where("needed").select("symbol", "day", "changed")


def merge_envelopes(spark: SparkSession, envelopes: DataFrame, root: str, threshold: float = THRESHOLD) -> list[int]:
    """Bring the training table under ``root`` up to date with new envelopes; returns the days it wrote.

    The first call builds the table.
    """
    ticks, rows = f"{root}/ticks", f"{root}/rows"
    added = flat_ticks_with_keys(envelopes).withColumn("day", day_of(F.col("ts"))).select(*TICKS.names)
    before = read_days(spark, ticks, TICKS).groupBy("symbol", "day").agg(F.count(F.lit(1)).alias("n"), F.lit(0).cast("bigint").alias("n_new"))
    new = added.groupBy("symbol", "day").agg(F.count(F.lit(1)).alias("n"), F.count(F.lit(1)).alias("n_new"))
    counts = before.unionByName(new).groupBy("symbol", "day").agg(F.sum("n").alias("n"), F.sum("n_new").alias("n_new"))
    # Written down, for the ticks that it counts are about to change.
    plan_path = f"{root}/plans/{uuid.uuid4().hex}"
    changed_days(counts).write.parquet(plan_path)
    plan = spark.read.parquet(plan_path)
    days = {r["day"]: r["changed"] for r in plan.groupBy("day").agg(F.max("changed").alias("changed")).collect()}
    written = sorted(day for day, changed in days.items() if changed)
    if not written:
        return []
    write_days(added, ticks)
    needed = read_days(spark, ticks, TICKS, sorted(days)).join(plan.select("symbol", "day"), ["symbol", "day"], "left_semi")
    changed = plan.where("changed").select("symbol", "day")
    computed = train_features_of(needed, threshold).withColumn("day", day_of(F.col("ts"))).join(changed, ["symbol", "day"], "left_semi")
    kept = read_days(spark, rows, ROWS, written).join(changed, ["symbol", "day"], "left_anti")
    write_days(kept.select(*ROWS.names).unionByName(computed.select(*ROWS.names)), rows, replaced=written)
    return written


def training_table(spark: SparkSession, root: str) -> DataFrame:
    return read_days(spark, f"{root}/rows", ROWS).select(*TRAIN_COLUMNS)
