"""The whole market in one number: a volume-weighted price index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.timebuckets import DAY_MS, MINUTE_MS, floor_ms
from tickstream.operators.cleaning import CLEAN_TICKS_SQL

START_VALUE = 100.0


def market_index(clean: DataFrame, quote: str = "USDT") -> DataFrame:
    """``minute, index_value, n_members`` from clean ticks.

    The members of a day are the symbols priced in ``quote`` that had a volume at their
    last tick of the previous day with ticks; that volume is their weight all day.  The
    index grows with the weighted mean of their prices against that last tick, and each
    day goes on from where the one before ended.

    A price stays until the next one, so a minute only needs what its new prices change.
    These changes are summed per minute over all symbols, and the running total over the
    minutes of a day gives the mean.  Only the days are chained in one window.
    """
    ms = F.unix_millis("ts")
    closes = (
        clean.where(F.col("symbol").endswith(quote))
        .groupBy("symbol", floor_ms(ms, MINUTE_MS).alias("minute_ms"))
        .agg(F.max_by(F.struct("close", "quote_volume_24h"), "ts").alias("last"))
        .select("symbol", "minute_ms", floor_ms(F.col("minute_ms"), DAY_MS).alias("day"), "last.close", F.col("last.quote_volume_24h").alias("volume"))
    )
    days = closes.select("day").distinct().withColumn("next_day", F.lead("day").over(Window.orderBy("day")))
    members = (
        closes.groupBy("symbol", "day")
        .agg(F.max_by(F.struct("close", "volume"), "minute_ms").alias("last"))
        .where("last.volume > 0")
        .join(days.where("next_day IS NOT NULL"), "day")
        .select("symbol", F.col("next_day").alias("day"), F.col("last.close").alias("base"), F.col("last.volume").alias("weight"))
    )
    totals = members.groupBy("day").agg(F.sum("weight").alias("total"), F.count(F.lit(1)).alias("n_members"))
    growth = F.col("close") / F.col("base")
    before = F.lag(growth, 1).over(Window.partitionBy("symbol", "day").orderBy("minute_ms"))
    changes = closes.join(members, ["symbol", "day"]).select("day", "minute_ms", (F.col("weight") * (growth - F.coalesce(before, F.lit(1.0)))).alias("change"))
    so_far = Window.partitionBy("day").orderBy("minute_ms").rowsBetween(Window.unboundedPreceding, 0)
    minutes = changes.groupBy("day", "minute_ms").agg(F.sum("change").alias("change")).join(totals, "day")
    means = minutes.select("day", "minute_ms", "n_members", (1 + F.sum("change").over(so_far) / F.col("total")).alias("mean"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    starts = means.groupBy("day").agg(F.max_by("mean", "minute_ms").alias("end")).select(
        "day", (F.coalesce(F.product("end").over(earlier), F.lit(1.0)) * START_VALUE).alias("start")
    )
    return means.join(starts, "day").select(F.timestamp_millis("minute_ms").alias("minute"), (F.col("start") * F.col("mean")).alias("index_value"), "n_members")


MARKET_INDEX_SQL = f"""WITH RECURSIVE clean AS ({CLEAN_TICKS_SQL}),
usdt AS (SELECT symbol, ts, close, quote_volume AS volume, CAST(ts AS DATE) AS day FROM clean WHERE symbol LIKE '%USDT'),
days AS (SELECT day, lead(day) OVER (ORDER BY day) AS next_day FROM (SELECT DISTINCT day FROM usdt)),
members AS (
  SELECT symbol, next_day AS day, arg_max(close, ts) AS base, arg_max(struct_pack(v := volume), ts).v AS weight
  FROM usdt JOIN days USING (day) WHERE next_day IS NOT NULL GROUP BY 1, 2 HAVING weight > 0
),
minutes AS (SELECT DISTINCT day, date_trunc('minute', ts) AS minute FROM usdt JOIN members USING (symbol, day)),
priced AS (SELECT DISTINCT symbol, day, minute, base, weight FROM minutes JOIN members USING (day)),
latest AS (SELECT symbol, day, date_trunc('minute', ts) AS minute, arg_max(close, ts) AS close FROM usdt GROUP BY ALL),
means AS (
  SELECT p.day, p.minute, sum(weight * coalesce(l.close, base) / base) / sum(weight) AS mean, count(*) AS n_members
  FROM priced p ASOF LEFT JOIN latest l ON p.symbol = l.symbol AND p.day = l.day AND p.minute >= l.minute GROUP BY ALL
),
ends AS (SELECT day, arg_max(mean, minute) AS last, row_number() OVER (ORDER BY day) AS n FROM means GROUP BY day),
chain AS (
  SELECT n, day, {START_VALUE}::DOUBLE AS start, last FROM ends WHERE n = 1
  UNION ALL SELECT e.n, e.day, c.start * c.last, e.last FROM chain c JOIN ends e ON e.n = c.n + 1
)
SELECT minute, start * mean AS index_value, n_members FROM means JOIN chain USING (day)"""
