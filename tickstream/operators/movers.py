"""Top movers: per-symbol window statistics and the ranked gainers and losers.

Everything stays in one plan: filter, unnest, one aggregation shuffle to one
row per symbol, and two small top-k selections.  Nothing is collected.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.numeric import pct_change, strict_double
from tickstream.operators.ticks import AS_OF_SQL, FLAT_CTE, TICKS_CTE, explode_ticks, flat_ticks_with_keys

RANKING_COLUMNS = ["symbol", "pct_change", "direction", "rank", "window_ts", "n_events"]


def _ms(interval: timedelta | int) -> int:
    return int(interval.total_seconds() * 1000) if isinstance(interval, timedelta) else int(interval)


def received_since(envelopes: DataFrame, as_of_ms: int, lookback=timedelta(minutes=10)) -> DataFrame:
    """Envelopes received at or after ``as_of - lookback`` (no upper bound, NULL receipt out).

    The bare ``t_ms`` comparison reaches the Parquet scan as a pushed filter.
    """
    return envelopes.where(F.col("t_ms") >= F.lit(as_of_ms - _ms(lookback)))


def _stats_aggs(close: Column, key: Column) -> list[Column]:
    return [
        F.max_by(close, key).alias("last_price"),
        F.min_by(close, key).alias("first_price"),
        F.count(F.lit(1)).alias("n_events"),
    ]


def window_stats(ticks: DataFrame, group: list[str]) -> DataFrame:
    """Mean, first, last close and tick count per group of ``t_ms, pos, symbol, close`` ticks (``t_ms`` not NULL)."""
    close = strict_double(F.col("close"), "close")
    # The close settles ties between repeated envelopes, so rankings repeat.
    key = F.struct("t_ms", "pos", close)
    return ticks.groupBy(*group).agg(F.avg(close).alias("avg_price"), *_stats_aggs(close, key))


def symbol_window_stats(envelopes: DataFrame, as_of_ms: int, lookback=timedelta(minutes=10)) -> DataFrame:
    """``symbol, avg_price, last_price, first_price, n_events`` over recent receipts.

    First and last follow ``(t_ms, pos)`` and keep a NULL close; the NULL
    symbol (fallback ticks) is a group of its own.
    """
    ticks = explode_ticks(received_since(envelopes, as_of_ms, lookback))
    return window_stats(ticks, ["symbol"]).select("symbol", "avg_price", "last_price", "first_price", "n_events")


def _ranked(df: DataFrame, by: str, k: int, partition: list[str] | None = None) -> DataFrame:
    """'up' = k largest ``by``, 'down' = k smallest; NULLs last, ties by symbol; rank 1..k."""
    out = []
    for direction, order in (("up", F.col(by).desc_nulls_last()), ("down", F.col(by).asc_nulls_last())):
        if partition:
            w = Window.partitionBy(*partition).orderBy(order, F.col("symbol").asc_nulls_first())
            top = df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        else:
            # Global top-k: TakeOrderedAndProject keeps k rows per task, then
            # numbers the k survivors.
            top = df.orderBy(order, F.col("symbol").asc_nulls_first()).limit(k)
            w = Window.orderBy(order, F.col("symbol").asc_nulls_first())
            top = top.withColumn("rank", F.row_number().over(w))
        out.append(top.withColumn("direction", F.lit(direction)))
    return out[0].unionByName(out[1]).withColumn("rank", F.col("rank").cast("bigint"))


def top_movers(envelopes: DataFrame, as_of_ms: int, lookback=timedelta(minutes=10), k: int = 5) -> DataFrame:
    """The k biggest gainers ('up') and losers ('down') of the window before ``as_of``.

    Both lists come from the same statistics, so with fewer than 2k symbols
    they overlap and an 'up' row may be negative.
    """
    stats = symbol_window_stats(envelopes, as_of_ms, lookback).select(
        "symbol", pct_change(F.col("first_price"), F.col("last_price")).alias("pct_change"), "n_events"
    )
    ranked = _ranked(stats, "pct_change", k)
    return ranked.select(
        "symbol",
        "pct_change",
        "direction",
        "rank",
        F.timestamp_millis(F.lit(as_of_ms)).alias("window_ts"),
        "n_events",
    )


def rolling_top_movers(
    envelopes: DataFrame,
    first_ms: int,
    last_ms: int,
    every=timedelta(minutes=5),
    lookback=timedelta(minutes=10),
    k: int = 5,
) -> DataFrame:
    """Top movers replayed at every grid point from ``first_ms`` to ``last_ms`` (both rounded up).

    Each window is ``[as_of - lookback, as_of]``.  A tick is copied only into
    the few windows that contain it, and the per-window statistics are
    aggregated with map-side combining, so no window is ever gathered whole.
    """
    step, back = _ms(every), _ms(lookback)
    grid_hi = -(-last_ms // step) * step
    ticks = explode_ticks(envelopes.where(F.col("t_ms").isNotNull()))
    first_grid = (F.ceil(F.col("t_ms") / F.lit(step)) * F.lit(step)).cast("bigint")
    n_windows = back // step + 1
    windows = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(n_windows - 1)), lambda i: first_grid + i * F.lit(step)),
        lambda a: (a <= F.col("t_ms") + F.lit(back)) & (a <= F.lit(grid_hi)),
    )
    per_window = ticks.withColumn("as_of_ms", F.explode(windows))
    stats = window_stats(per_window, ["as_of_ms", "symbol"]).select(
        "as_of_ms", "symbol", pct_change(F.col("first_price"), F.col("last_price")).alias("pct_change"), "n_events"
    )
    ranked = _ranked(stats, "pct_change", k, partition=["as_of_ms"])
    return ranked.select(
        F.timestamp_millis("as_of_ms").alias("window_ts"), "direction", "rank", "symbol", "pct_change", "n_events"
    )


def movers_24h(envelopes: DataFrame, as_of_ms: int, k: int = 10) -> DataFrame:
    """Largest 24h changes by the exchange's own 24h open, from each symbol's last tick up to ``as_of``."""
    flat = flat_ticks_with_keys(envelopes).where(F.col("ts_ms") <= F.lit(as_of_ms))
    order = F.struct("ts_ms", "t_ms", "pos", (-F.col("close_24h")).alias("neg_close"))
    last = flat.groupBy("symbol").agg(
        F.max_by(F.struct("close_24h", "open_24h", "ts"), order).alias("last")
    )
    changes = last.select(
        "symbol",
        F.when(F.col("last.open_24h") != 0,
               (F.col("last.close_24h") - F.col("last.open_24h")) / F.col("last.open_24h") * F.lit(100.0)).alias("change_pct"),
        F.col("last.ts").alias("last_ts"),
    )
    ranked = _ranked(changes, "change_pct", k)
    return ranked.select("direction", "rank", "symbol", "change_pct", "last_ts")


SYMBOL_WINDOW_STATS_SQL = "WITH " + TICKS_CTE + f"""
SELECT tk.symbol AS symbol, avg(CAST(tk.close AS DOUBLE)) AS avg_price,
       arg_max(CAST(tk.close AS DOUBLE), (t_ms, pos)) AS last_price,
       arg_min(CAST(tk.close AS DOUBLE), (t_ms, pos)) AS first_price,
       count(*) AS n_events
FROM ticks WHERE t_ms >= {AS_OF_SQL} - 600000
GROUP BY 1"""

TOP_MOVERS_SQL = "WITH " + TICKS_CTE + f""",
stats AS (
  SELECT tk.symbol AS symbol,
         arg_max(CAST(tk.close AS DOUBLE), (t_ms, pos)) AS last_price,
         arg_min(CAST(tk.close AS DOUBLE), (t_ms, pos)) AS first_price,
         count(*) AS n_events
  FROM ticks WHERE t_ms >= {AS_OF_SQL} - 600000 GROUP BY 1
),
scored AS (
  SELECT symbol, CASE WHEN first_price <> 0 THEN (last_price - first_price) / first_price * 100 END AS pct_change, n_events
  FROM stats
),
ranked AS (
  SELECT *, 'up' AS direction, row_number() OVER (ORDER BY pct_change DESC NULLS LAST, symbol ASC NULLS FIRST) AS rank FROM scored
  UNION ALL
  SELECT *, 'down' AS direction, row_number() OVER (ORDER BY pct_change ASC NULLS LAST, symbol ASC NULLS FIRST) AS rank FROM scored
)
SELECT symbol, pct_change, direction, CAST(rank AS BIGINT) AS rank, epoch_ms({AS_OF_SQL}) AS window_ts, n_events
FROM ranked WHERE rank <= 5"""

MOVERS_24H_SQL = "WITH " + FLAT_CTE + f""",
last AS (
  SELECT symbol, arg_max(struct_pack(close_24h, open_24h, ts_ms), (ts_ms, t_ms, pos, -close_24h)) AS l
  FROM flat WHERE ts_ms <= {AS_OF_SQL} GROUP BY 1
),
scored AS (
  SELECT symbol, CASE WHEN l.open_24h <> 0 THEN (l.close_24h - l.open_24h) / l.open_24h * 100 END AS change_pct,
         epoch_ms(l.ts_ms) AS last_ts FROM last
),
ranked AS (
  SELECT *, 'up' AS direction, row_number() OVER (ORDER BY change_pct DESC NULLS LAST, symbol ASC NULLS FIRST) AS rank FROM scored
  UNION ALL
  SELECT *, 'down' AS direction, row_number() OVER (ORDER BY change_pct ASC NULLS LAST, symbol ASC NULLS FIRST) AS rank FROM scored
)
SELECT direction, CAST(rank AS BIGINT) AS rank, symbol, change_pct, last_ts FROM ranked WHERE rank <= 10"""
