"""Feed health and symbol activity: universe, daily activity, silences, gaps, sessions, latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.numeric import strict_double
from tickstream.functions.timebuckets import MINUTE_MS, utc_day
from tickstream.operators.candles import timed_flat_ticks
from tickstream.operators.ticks import AS_OF_SQL, FLAT_CTE, TICKS_CTE, explode_ticks


def symbol_universe(envelopes: DataFrame) -> DataFrame:
    """Every symbol text ever seen: first and last receipt, ticks and priced ticks."""
    t = explode_ticks(envelopes).where(F.col("symbol").isNotNull())
    return t.groupBy("symbol").agg(
        F.timestamp_millis(F.min("t_ms")).alias("first_seen"),
        F.timestamp_millis(F.max("t_ms")).alias("last_seen"),
        F.count(F.lit(1)).alias("n_ticks"),
        F.count(strict_double(F.col("close"), "close")).alias("n_priced"),
    )


def symbol_activity_daily(envelopes: DataFrame) -> DataFrame:
    """Per symbol and UTC receive day: ticks, priced ticks and the close range."""
    t = explode_ticks(envelopes).where(F.col("symbol").isNotNull() & F.col("t_ms").isNotNull())
    close = strict_double(F.col("close"), "close")
    return t.groupBy("symbol", utc_day(F.col("t_ms")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_ticks"),
        F.count(close).alias("n_priced"),
        F.min(close).alias("min_close"),
        F.max(close).alias("max_close"),
    )


def stale_symbols(envelopes: DataFrame, as_of_ms: int, silence_ms: int = 30 * MINUTE_MS) -> DataFrame:
    """Symbols whose latest receipt up to ``as_of`` is older than ``silence_ms``."""
    t = explode_ticks(envelopes.where(F.col("t_ms") <= F.lit(as_of_ms))).where(F.col("symbol").isNotNull())
    last = t.groupBy("symbol").agg(F.max("t_ms").alias("_last"))
    return last.where(F.col("_last") < F.lit(as_of_ms - silence_ms)).select(
        "symbol",
        F.timestamp_millis("_last").alias("last_seen"),
        ((F.lit(as_of_ms) - F.col("_last")) / F.lit(60000.0)).alias("minutes_silent"),
    )


def _receipt_buckets(envelopes: DataFrame, width_ms: int) -> DataFrame:
    """One row per occupied receive bucket: first and last ``t_ms``, envelopes and ticks.

    A gap longer than ``width_ms`` can only lie between two buckets, so gap
    and session logic runs on this small summary instead of ordering every
    envelope in one task.
    """
    env = envelopes.where(F.col("t_ms").isNotNull())
    return env.groupBy(F.floor(F.col("t_ms") / F.lit(width_ms)).alias("_b")).agg(
        F.min("t_ms").alias("_first"),
        F.max("t_ms").alias("_last"),
        F.count(F.lit(1)).alias("_envelopes"),
        F.sum(F.coalesce(F.array_size("payload"), F.lit(0))).alias("_ticks"),
    )


def _with_previous(buckets: DataFrame) -> DataFrame:
    return buckets.withColumn("_prev_last", F.lag("_last").over(Window.orderBy("_b")))


def feed_gaps(envelopes: DataFrame, threshold_ms: int = 60_000) -> DataFrame:
    """Silences longer than ``threshold_ms`` between consecutive distinct receive times."""
    b = _with_previous(_receipt_buckets(envelopes, threshold_ms))
    gaps = b.where(F.col("_first") - F.col("_prev_last") > threshold_ms)
    return gaps.select(
        F.timestamp_millis("_prev_last").alias("gap_start"),
        F.timestamp_millis("_first").alias("gap_end"),
        ((F.col("_first") - F.col("_prev_last")) / F.lit(1000.0)).alias("gap_seconds"),
    )


def feed_sessions(envelopes: DataFrame, silence_ms: int = 60_000) -> DataFrame:
    """Runs of reception without a silence longer than ``silence_ms``."""
    b = _with_previous(_receipt_buckets(envelopes, silence_ms))
    starts = F.when(F.col("_prev_last").isNull() | (F.col("_first") - F.col("_prev_last") > silence_ms), 1).otherwise(0)
    numbered = b.withColumn("_session", F.sum(starts).over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("_session").agg(
        F.timestamp_millis(F.min("_first")).alias("session_start"),
        F.timestamp_millis(F.max("_last")).alias("session_end"),
        F.sum("_envelopes").cast("bigint").alias("envelopes"),
        F.sum("_ticks").cast("bigint").alias("ticks"),
    ).drop("_session")


def _latencies(envelopes: DataFrame) -> DataFrame:
    """Flat ticks with an event time; ``latency_ms`` is NULL where the receive time is missing."""
    flat = timed_flat_ticks(envelopes)
    return flat.withColumn("latency_ms", F.col("t_ms") - F.col("ts_ms"))


def ingest_latency(envelopes: DataFrame, quantiles: tuple[int, ...] = (50, 99)) -> DataFrame:
    """Per symbol: ticks, nearest-rank latency percentiles and the maximum.

    Exact percentiles without gathering a symbol's latencies: ticks are
    first counted per distinct (symbol, latency), and the cumulative count
    runs over those distinct values only.
    """
    lat = _latencies(envelopes)
    counts = lat.groupBy("symbol", "latency_ms").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("symbol").orderBy("latency_ms")
    known = F.when(F.col("latency_ms").isNotNull(), F.col("_c"))
    cum = counts.select(
        "symbol",
        "latency_ms",
        F.sum(known).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        F.sum(known).over(Window.partitionBy("symbol")).alias("_n"),
        "_c",
    )
    aggs = [F.sum("_c").alias("n_ticks")]
    for q in quantiles:
        reached = F.col("_cum") * 100 >= F.col("_n") * q
        aggs.append(F.min(F.when(reached, F.col("latency_ms"))).alias(f"p{q}_ms"))
    aggs.append(F.max("latency_ms").alias("max_ms"))
    return cum.groupBy("symbol").agg(*aggs)


def late_ticks(envelopes: DataFrame, threshold_ms: int = 60_000) -> DataFrame:
    """Ticks received more than ``threshold_ms`` after their exchange event time."""
    return _latencies(envelopes).where(F.col("latency_ms") > threshold_ms).select("ts", "symbol", "t_ms", "pos", "latency_ms")


def approx_latency_quantiles(envelopes: DataFrame, quantiles: tuple[int, ...] = (50, 90, 99), accuracy: int = 10_000) -> DataFrame:
    """Per symbol: exact tick count and sketch-based latency percentiles (rank error about 1/accuracy)."""
    lat = _latencies(envelopes)
    pct = F.percentile_approx("latency_ms", [q / 100 for q in quantiles], accuracy)
    g = lat.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_ticks"), pct.alias("_p"))
    return g.select("symbol", "n_ticks", *[F.col("_p")[i].cast("bigint").alias(f"p{q}_ms") for i, q in enumerate(quantiles)])


def approx_distinct_symbols(envelopes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC receive hour: HyperLogLog estimate of distinct symbol texts."""
    t = explode_ticks(envelopes.where(F.col("t_ms").isNotNull())).where(F.col("symbol").isNotNull())
    hour = F.timestamp_millis(F.col("t_ms") - F.pmod(F.col("t_ms"), F.lit(3_600_000)))
    return t.groupBy(hour.alias("hour")).agg(F.approx_count_distinct("symbol", rsd).cast("double").alias("symbols_est"))


def heavy_hitter_symbols(envelopes: DataFrame, share: float = 0.01) -> DataFrame:
    """Symbols holding at least ``share`` of all ticks with a symbol, with their counts.

    Counting per symbol combines map-side, so the shuffle carries one row
    per symbol and task; the total comes from the small per-symbol result.
    """
    t = explode_ticks(envelopes).where(F.col("symbol").isNotNull())
    counts = t.groupBy("symbol").agg(F.count(F.lit(1)).alias("_c"))
    with_total = counts.withColumn("_n", F.sum("_c").over(Window.partitionBy()))
    return with_total.where(F.col("_c") >= F.col("_n") * share).select("symbol", F.col("_c").cast("double").alias("ticks_est"))


SYMBOL_UNIVERSE_SQL = "WITH " + TICKS_CTE + """
SELECT tk.symbol AS symbol, epoch_ms(min(t_ms)) AS first_seen, epoch_ms(max(t_ms)) AS last_seen,
       count(*) AS n_ticks, count(CAST(tk.close AS DOUBLE)) AS n_priced
FROM ticks WHERE tk.symbol IS NOT NULL GROUP BY 1"""

SYMBOL_ACTIVITY_DAILY_SQL = "WITH " + TICKS_CTE + """
SELECT tk.symbol AS symbol, CAST(epoch_ms(t_ms) AS DATE) AS day, count(*) AS n_ticks,
       count(CAST(tk.close AS DOUBLE)) AS n_priced, min(CAST(tk.close AS DOUBLE)) AS min_close,
       max(CAST(tk.close AS DOUBLE)) AS max_close
FROM ticks WHERE tk.symbol IS NOT NULL AND t_ms IS NOT NULL GROUP BY 1, 2"""

STALE_SYMBOLS_SQL = "WITH " + TICKS_CTE + f""",
last AS (SELECT tk.symbol AS symbol, max(t_ms) AS l FROM ticks
         WHERE tk.symbol IS NOT NULL AND t_ms <= {AS_OF_SQL} GROUP BY 1)
SELECT symbol, epoch_ms(l) AS last_seen, ({AS_OF_SQL} - l) / 60000.0 AS minutes_silent
FROM last WHERE l < {AS_OF_SQL} - 1800000"""

FEED_GAPS_SQL = """
WITH d AS (SELECT DISTINCT t_ms FROM ticker_envelopes WHERE t_ms IS NOT NULL),
p AS (SELECT t_ms, lag(t_ms) OVER (ORDER BY t_ms) AS prev FROM d)
SELECT epoch_ms(prev) AS gap_start, epoch_ms(t_ms) AS gap_end, (t_ms - prev) / 1000.0 AS gap_seconds
FROM p WHERE t_ms - prev > 60000"""

FEED_SESSIONS_SQL = """
WITH e AS (SELECT t_ms, coalesce(len(payload), 0) AS n FROM ticker_envelopes WHERE t_ms IS NOT NULL),
p AS (SELECT *, CASE WHEN lag(t_ms) OVER (ORDER BY t_ms) IS NULL OR t_ms - lag(t_ms) OVER (ORDER BY t_ms) > 60000
                     THEN 1 ELSE 0 END AS new_session FROM e),
s AS (SELECT *, sum(new_session) OVER (ORDER BY t_ms ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM p)
SELECT epoch_ms(min(t_ms)) AS session_start, epoch_ms(max(t_ms)) AS session_end, count(*) AS envelopes, sum(n) AS ticks
FROM s GROUP BY sid"""

INGEST_LATENCY_SQL = "WITH " + FLAT_CTE + """,
l AS (SELECT symbol, t_ms - ts_ms AS latency_ms FROM flat WHERE ts_ms IS NOT NULL)
SELECT symbol, count(*) AS n_ticks,
       CAST(quantile_disc(latency_ms, 0.5) AS BIGINT) AS p50_ms,
       CAST(quantile_disc(latency_ms, 0.99) AS BIGINT) AS p99_ms,
       max(latency_ms) AS max_ms
FROM l GROUP BY symbol"""

LATE_TICKS_SQL = "WITH " + FLAT_CTE + """
SELECT epoch_ms(ts_ms) AS ts, symbol, t_ms, pos, t_ms - ts_ms AS latency_ms
FROM flat WHERE ts_ms IS NOT NULL AND t_ms - ts_ms > 60000"""
