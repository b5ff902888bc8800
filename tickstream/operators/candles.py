"""Event-time price bars: candles, per-minute closes, a gap-filled grid and daily VWAP."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.timebuckets import MINUTE_MS, floor_ms, utc_day
from tickstream.operators.ticks import FLAT_CTE, FLAT_ORDER, flat_ticks_with_keys
from tickstream.session import run_dir

# About so many silent minutes are filled by one task.
FILLED_PER_TASK = 5_000_000


def timed_flat_ticks(envelopes: DataFrame) -> DataFrame:
    """Flat ticks that have an event time."""
    return flat_ticks_with_keys(envelopes).where(F.col("ts_ms").isNotNull())


def _candles(flat: DataFrame, width_ms: int, start_name: str) -> DataFrame:
    # Order inside a bar: ts, t_ms, pos, then the smaller close first.
    key = F.struct("ts_ms", "t_ms", "pos", "close_24h")
    return (
        flat.groupBy("symbol", floor_ms(F.col("ts_ms"), width_ms).alias("_start"))
        .agg(
            F.min_by("close_24h", key).alias("open"),
            F.max("close_24h").alias("high"),
            F.min("close_24h").alias("low"),
            F.max_by("close_24h", key).alias("close"),
            F.count(F.lit(1)).alias("n_ticks"),
        )
        .select("symbol", F.timestamp_millis("_start").alias(start_name), "open", "high", "low", "close", "n_ticks")
    )


def minute_candles(envelopes: DataFrame) -> DataFrame:
    """One-minute OHLC candles of tick closes per symbol; partial aggregation keeps hot symbols cheap."""
    return _candles(timed_flat_ticks(envelopes), MINUTE_MS, "minute")


def candles(envelopes: DataFrame, width_ms: int = 5 * MINUTE_MS) -> DataFrame:
    """Candles over epoch-aligned windows of ``width_ms``; they roll up exactly from minute candles."""
    return _candles(timed_flat_ticks(envelopes), width_ms, "window_start")


def minute_closes(envelopes: DataFrame) -> DataFrame:
    """``symbol, minute_ms, close``: each symbol's last close per UTC event minute.

    Last by ``(ts, t_ms, pos)``; among full ties the smallest close.
    """
    key = F.struct("ts_ms", "t_ms", "pos", (-F.col("close_24h")).alias("_neg_close"))
    return timed_flat_ticks(envelopes).groupBy(
        "symbol", floor_ms(F.col("ts_ms"), MINUTE_MS).alias("minute_ms")
    ).agg(F.max_by("close_24h", key).alias("close"))


def minute_price_grid(envelopes: DataFrame, chunk_minutes: int = 1440) -> DataFrame:
    """Every minute from each symbol's first to last active minute, the last close carried forward.

    Each active minute emits itself and the silent minutes up to the next
    active one, so no window runs over the grid.  Long silences are cut into
    chunks of ``chunk_minutes`` before they are expanded, so no single row
    holds a whole gap (an event time given in seconds lands in 1970 and
    spans decades of minutes).  The chunks are dealt out evenly, since a few
    symbols may have nearly all silent minutes.
    """
    spark = envelopes.sparkSession
    closes = minute_closes(envelopes)
    folder = run_dir(spark, "minute_closes")
    closes.withColumn("_next", F.lead("minute_ms").over(Window.partitionBy("symbol").orderBy("minute_ms"))).write.parquet(folder)
    nxt = spark.read.parquet(folder)
    active = nxt.select("symbol", "minute_ms", "close", F.lit(False).alias("filled"))
    gaps = nxt.where(F.col("_next") - F.col("minute_ms") > MINUTE_MS).select(
        "symbol", "close", (F.col("minute_ms") + MINUTE_MS).alias("_lo"), (F.col("_next") - MINUTE_MS).alias("_hi")
    )
    silent = gaps.agg(F.sum((F.col("_hi") - F.col("_lo")) / MINUTE_MS + 1)).first()[0] or 0
    step = chunk_minutes * MINUTE_MS
    chunks = gaps.select("symbol", "close", "_hi", F.explode(F.sequence("_lo", "_hi", F.lit(step))).alias("_c"))
    chunks = chunks.repartition(1 + int(silent) // FILLED_PER_TASK)
    fill = chunks.select(
        "symbol",
        F.explode(F.sequence("_c", F.least(F.col("_c") + F.lit(step - MINUTE_MS), F.col("_hi")), F.lit(MINUTE_MS))).alias("minute_ms"),
        "close",
        F.lit(True).alias("filled"),
    )
    return active.unionByName(fill).select("symbol", F.timestamp_millis("minute_ms").alias("minute"), "close", "filled")


def last_ticks_of_day(envelopes: DataFrame) -> DataFrame:
    """``symbol, day, last``: close and 24h volumes of each symbol's last tick per UTC day of event time."""
    return timed_flat_ticks(envelopes).groupBy("symbol", utc_day(F.col("ts_ms")).alias("day")).agg(
        F.max_by(F.struct("close_24h", "quote_volume_24h", "base_volume_24h"), F.struct(*FLAT_ORDER)).alias("last")
    )


def vwap_24h(envelopes: DataFrame) -> DataFrame:
    """Per symbol and UTC day of event time: the day's last close, its 24h VWAP and the premium."""
    last = last_ticks_of_day(envelopes)
    vwap = F.when(F.col("last.base_volume_24h") != 0, F.col("last.quote_volume_24h") / F.col("last.base_volume_24h"))
    return last.select(
        "symbol",
        "day",
        F.col("last.close_24h").alias("close_24h"),
        vwap.alias("vwap_24h"),
    ).withColumn(
        "premium_pct", F.when(F.col("vwap_24h") != 0, (F.col("close_24h") / F.col("vwap_24h") - 1) * 100)
    )


def ticks_with_btc_price(envelopes: DataFrame, anchor: str = "BTCUSDT", bucket_ms: int = 600_000) -> DataFrame:
    """As-of join: each tick gets the latest ``anchor`` close known at its event time.

    The answer depends on the event time alone.  So the ticks are first reduced
    to their distinct milliseconds, each with the anchor's last close in it.
    A window per time bucket fills the milliseconds without one; its size is
    bounded by ``bucket_ms``, not by the feed.  A bucket that starts without an
    anchor tick takes the last one of the earlier buckets.  Each tick then
    looks up its own millisecond.
    """
    flat = timed_flat_ticks(envelopes)
    key = F.struct("t_ms", "pos", (-F.col("close_24h")).alias("_neg_close"))
    price = F.struct(F.col("close_24h").alias("btc_close"), F.col("ts").alias("btc_ts"))
    moments = flat.groupBy("ts_ms").agg(F.max_by(price, F.when(F.col("symbol") == anchor, key)).alias("_own")).withColumn(
        "_b", F.floor(F.col("ts_ms") / F.lit(bucket_ms))
    )
    last = moments.groupBy("_b").agg(F.max_by("_own", F.when(F.col("_own").isNotNull(), F.col("ts_ms"))).alias("_last"))
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = last.select("_b", F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    so_far = Window.partitionBy("_b").orderBy("ts_ms").rowsBetween(Window.unboundedPreceding, 0)
    known = moments.withColumn("_seen", F.last("_own", ignorenulls=True).over(so_far)).join(carry, "_b").select(
        "ts_ms", F.coalesce("_seen", "_carry").alias("_m")
    )
    return flat.join(known, "ts_ms").select(
        "ts", "symbol", "t_ms", "pos", "close_24h", F.col("_m.btc_close").alias("btc_close"), F.col("_m.btc_ts").alias("btc_ts")
    )


def _candles_sql(width_ms: int, start_name: str) -> str:
    return "WITH " + FLAT_CTE + f"""
SELECT symbol, epoch_ms(ts_ms - (((ts_ms % {width_ms}) + {width_ms}) % {width_ms})) AS {start_name},
       arg_min(close_24h, (ts_ms, t_ms, pos, close_24h)) AS open, max(close_24h) AS high, min(close_24h) AS low,
       arg_max(close_24h, (ts_ms, t_ms, pos, close_24h)) AS close, count(*) AS n_ticks
FROM flat WHERE ts_ms IS NOT NULL GROUP BY 1, 2"""


MINUTE_CANDLES_SQL = _candles_sql(MINUTE_MS, "minute")
CANDLES_5M_SQL = _candles_sql(5 * MINUTE_MS, "window_start")

VWAP_24H_SQL = "WITH " + FLAT_CTE + """,
last AS (
  SELECT symbol, CAST(epoch_ms(ts_ms) AS DATE) AS day,
         arg_max(struct_pack(close_24h, quote_volume_24h, base_volume_24h),
                 (ts_ms, t_ms, pos, close_24h, quote_volume_24h, base_volume_24h)) AS l
  FROM flat WHERE ts_ms IS NOT NULL GROUP BY 1, 2
)
SELECT symbol, day, l.close_24h AS close_24h,
       CASE WHEN l.base_volume_24h <> 0 THEN l.quote_volume_24h / l.base_volume_24h END AS vwap_24h,
       CASE WHEN l.base_volume_24h <> 0 AND l.quote_volume_24h <> 0
            THEN (l.close_24h / (l.quote_volume_24h / l.base_volume_24h) - 1) * 100 END AS premium_pct
FROM last"""

TICKS_WITH_BTC_PRICE_SQL = "WITH " + FLAT_CTE + """,
timed AS (SELECT * FROM flat WHERE ts_ms IS NOT NULL),
btc AS (
  SELECT ts_ms, arg_max(close_24h, (t_ms, pos, -close_24h)) AS btc_close
  FROM timed WHERE symbol = 'BTCUSDT' GROUP BY ts_ms
)
SELECT epoch_ms(f.ts_ms) AS ts, f.symbol, f.t_ms, f.pos, f.close_24h, b.btc_close, epoch_ms(b.ts_ms) AS btc_ts
FROM timed f ASOF LEFT JOIN btc b ON f.ts_ms >= b.ts_ms"""
