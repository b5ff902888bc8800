"""Envelope-table quality: daily counts and removal of exact repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.functions.numeric import MAX_EPOCH_MS, MIN_EPOCH_MS
from tickstream.functions.timebuckets import utc_day
from tickstream.schemas import ENVELOPE_COLUMNS


def canonical_payload(payload: Column) -> Column:
    """The payload with each ``raw`` map as a key-sorted entry array, so it can be grouped and compared."""
    return F.transform(
        payload,
        lambda t: F.struct(
            t["symbol"].alias("symbol"), t["close"].alias("close"), F.array_sort(F.map_entries(t["raw"])).alias("raw")
        ),
    )


def distinct_envelopes(envelopes: DataFrame) -> DataFrame:
    """One row per distinct envelope (maps compared as key-value sets, NULLs equal)."""
    keyed = envelopes.withColumn("_p", canonical_payload(F.col("payload")))
    return keyed.dropDuplicates(["t_ms", "_p", "corrupt_message"]).select(*ENVELOPE_COLUMNS)


def envelope_quality_report(envelopes: DataFrame) -> DataFrame:
    """Per UTC receive day: empty, NULL, corrupt and repeated envelopes and incomplete ticks."""
    keyed = envelopes.select(
        utc_day(F.col("t_ms")).alias("day"), "t_ms", "payload", "corrupt_message", canonical_payload(F.col("payload")).alias("_p")
    )

    def count_ticks(pred) -> Column:
        return F.coalesce(F.array_size(F.filter("payload", pred)), F.lit(0))

    per_env = keyed.select(
        "day",
        "t_ms",
        "_p",
        "corrupt_message",
        (F.size("payload") == 0).alias("_empty"),
        F.col("payload").isNull().alias("_null"),
        F.coalesce(F.array_size("payload"), F.lit(0)).alias("_ticks"),
        count_ticks(lambda t: t["symbol"].isNull()).alias("_no_symbol"),
        count_ticks(lambda t: t["close"].isNull()).alias("_no_close"),
        count_ticks(lambda t: t["raw"]["e"].isNull()).alias("_no_e"),
        count_ticks(
            lambda t: t["raw"]["e"].isNotNull()
            & ~F.coalesce(t["raw"]["e"].try_cast("bigint").between(MIN_EPOCH_MS, MAX_EPOCH_MS), F.lit(False))
        ).alias("_bad_e"),
    )
    distinct_per_day = keyed.select("day", "t_ms", "_p", "corrupt_message").distinct().groupBy("day").agg(
        F.count(F.lit(1)).alias("_distinct")
    )

    def flag(c: str) -> Column:
        return F.count(F.when(F.col(c), 1))

    daily = per_env.groupBy("day").agg(
        F.count(F.lit(1)).alias("envelopes"),
        flag("_empty").alias("empty_payloads"),
        flag("_null").alias("null_payloads"),
        F.count("corrupt_message").alias("corrupt"),
        F.sum("_ticks").cast("bigint").alias("ticks"),
        F.sum("_no_symbol").cast("bigint").alias("no_symbol"),
        F.sum("_no_close").cast("bigint").alias("no_close"),
        F.sum("_no_e").cast("bigint").alias("no_event_time"),
        F.sum("_bad_e").cast("bigint").alias("bad_event_time"),
    )
    out = daily.join(distinct_per_day, daily["day"].eqNullSafe(distinct_per_day["day"])).drop(distinct_per_day["day"])
    return out.select(
        "day", "envelopes", "empty_payloads", "null_payloads", "corrupt",
        (F.col("envelopes") - F.col("_distinct")).alias("repeated"),
        "ticks", "no_symbol", "no_close", "no_event_time", "bad_event_time",
    )
