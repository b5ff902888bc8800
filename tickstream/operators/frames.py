"""Reports over the raw feed: data quality per day and the message rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.timebuckets import floor_ms, utc_day
from tickstream.operators.normalize import with_parse


def frame_quality_report(frames: DataFrame) -> DataFrame:
    """Per UTC receive day: frames, malformed, empty, replayed, tickers and incomplete tickers.

    Equal messages have equal findings, so frames are first counted per text and
    day.  Texts are told apart by their SHA-256, which keeps long messages out of
    the shuffle, and a text sent very often combines before it.
    """
    staged, c = with_parse(frames, "message")
    objects = F.when(c["valid"], c["objects"])

    def lacking(key: str) -> Column:
        return F.coalesce(F.array_size(F.filter(objects, lambda o: ~F.map_contains_key(o, key))), F.lit(0))

    found = {
        "malformed": c["reason"].isNotNull().cast("int"),
        "empty": F.coalesce(c["empty"] & c["reason"].isNull(), F.lit(False)).cast("int"),
        "tickers": F.coalesce(F.array_size(objects), F.lit(0)),
        "no_symbol": lacking("s"),
        "no_close": lacking("c"),
        "no_event_time": lacking("E"),
    }
    rows = staged.select(F.sha2("message", 256).alias("_text"), utc_day(F.col("received_ms")).alias("day"), "frame_seq",
                         *[value.alias(name) for name, value in found.items()])
    texts = rows.groupBy("_text", "day").agg(
        F.count(F.lit(1)).alias("frames"), F.min("frame_seq").alias("_first"), *[F.max(name).alias(name) for name in found]
    )
    original = F.col("_first") == F.min("_first").over(Window.partitionBy("_text"))  # one row for each day
    counted = texts.withColumn("replayed", F.col("frames") - original.cast("int"))
    total = {name: F.sum(F.col(name) * F.col("frames")).cast("bigint").alias(name) for name in found}
    return counted.groupBy("day").agg(
        F.sum("frames").alias("frames"), total["malformed"], total["empty"], F.sum("replayed").alias("replayed"),
        total["tickers"], total["no_symbol"], total["no_close"], total["no_event_time"],
    )


def frame_throughput(frames: DataFrame, interval_ms: int = 250) -> DataFrame:
    """Frames received per epoch-aligned interval, and the rate per second."""
    return (
        frames.groupBy(floor_ms(F.col("received_ms"), interval_ms).alias("_start"))
        .agg(F.count(F.lit(1)).alias("frames"))
        .select(
            F.timestamp_millis("_start").alias("window_start"),
            "frames",
            (F.col("frames") / F.lit(interval_ms / 1000.0)).alias("frames_per_sec"),
        )
    )


FRAME_THROUGHPUT_SQL = """
SELECT epoch_ms(received_ms - (((received_ms % 250) + 250) % 250)) AS window_start, count(*) AS frames,
       count(*) / 0.25 AS frames_per_sec
FROM feed_frames GROUP BY 1"""
