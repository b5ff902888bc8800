"""Every version of each minute candle, as late ticks changed it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.timebuckets import MINUTE_MS, floor_ms
from tickstream.operators.candles import timed_flat_ticks
from tickstream.operators.ticks import FLAT_CTE

REFRESH_MS = 5 * MINUTE_MS


def candle_versions(envelopes: DataFrame, refresh_ms: int = REFRESH_MS) -> DataFrame:
    """``symbol, minute, version, valid_from, valid_to`` and the candle as it stood in that time.

    The envelope table is refreshed at every multiple of ``refresh_ms`` and then holds
    what was received until then.  The ticks that one refresh adds to a candle are
    summed up first; the running totals over the refreshes are the versions.  Each
    refresh with new ticks raises ``n_ticks``, so it always starts a version.
    Envelopes without a receive time never arrive.
    """
    refresh = F.col("t_ms") + F.pmod(-F.col("t_ms"), F.lit(refresh_ms))
    tick = F.struct("ts_ms", "t_ms", "pos", "close_24h")
    added = (
        timed_flat_ticks(envelopes.where(F.col("t_ms").isNotNull()))
        .groupBy("symbol", floor_ms(F.col("ts_ms"), MINUTE_MS).alias("start"), refresh.alias("refresh"))
        .agg(F.min(tick).alias("first"), F.max(tick).alias("last"), F.max("close_24h").alias("high"), F.min("close_24h").alias("low"), F.count(F.lit(1)).alias("n"))
    )
    in_order = Window.partitionBy("symbol", "start").orderBy("refresh")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    return added.select(
        "symbol",
        F.timestamp_millis("start").alias("minute"),
        F.row_number().over(in_order).cast("bigint").alias("version"),
        F.timestamp_millis("refresh").alias("valid_from"),
        F.timestamp_millis(F.lead("refresh").over(in_order)).alias("valid_to"),
        F.min("first").over(so_far)["close_24h"].alias("open"),
        F.max("high").over(so_far).alias("high"),
        F.min("low").over(so_far).alias("low"),
        F.max("last").over(so_far)["close_24h"].alias("close"),
        F.sum("n").over(so_far).alias("n_ticks"),
    )


CANDLE_VERSIONS_SQL = "WITH " + FLAT_CTE + f""",
seen AS (
  SELECT symbol, ts_ms - (((ts_ms % {MINUTE_MS}) + {MINUTE_MS}) % {MINUTE_MS}) AS start, ts_ms, t_ms, pos, close_24h,
         CAST(ceil(t_ms / {REFRESH_MS}.0) AS BIGINT) * {REFRESH_MS} AS refresh
  FROM flat WHERE ts_ms IS NOT NULL AND t_ms IS NOT NULL
),
refreshes AS (SELECT DISTINCT symbol, start, refresh FROM seen),
candles AS (
  SELECT r.symbol, r.start, r.refresh, arg_min(s.close_24h, (ts_ms, t_ms, pos, s.close_24h)) AS open, max(s.close_24h) AS high,
         min(s.close_24h) AS low, arg_max(s.close_24h, (ts_ms, t_ms, pos, s.close_24h)) AS close, count(*) AS n_ticks
  FROM refreshes r JOIN seen s ON s.symbol = r.symbol AND s.start = r.start AND s.refresh <= r.refresh
  GROUP BY ALL
)
SELECT symbol, epoch_ms(start) AS minute, row_number() OVER w AS version, epoch_ms(refresh) AS valid_from,
       epoch_ms(lead(refresh) OVER w) AS valid_to, open, high, low, close, n_ticks
FROM candles WINDOW w AS (PARTITION BY symbol, start ORDER BY refresh)"""
