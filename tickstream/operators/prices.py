"""Price reports on receive time: recent and latest ticks, minute averages, one symbol's history."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.numeric import strict_double
from tickstream.operators.movers import _ms
from tickstream.operators.ticks import AS_OF_SQL, TICKS_CTE, explode_ticks, typed_ticks
from tickstream.schemas import ENVELOPE_COLUMNS


def peek(envelopes: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` envelopes, unchanged: a quick look at the table."""
    return envelopes.select(*ENVELOPE_COLUMNS).limit(n)


def _newest(ticks: DataFrame, n: int) -> DataFrame:
    # TakeOrderedAndProject: each task keeps its n best rows, one task merges them.
    return ticks.orderBy(F.col("t_ms").desc_nulls_last(), F.col("pos").asc()).limit(n)


def recent_prices(envelopes: DataFrame, as_of_ms: int, lookback=timedelta(minutes=10), n: int = 50) -> DataFrame:
    """Newest ``n`` ticks received strictly after ``as_of - lookback``: ``ts, symbol, close_price``."""
    recent = envelopes.where(F.col("t_ms") > F.lit(as_of_ms - _ms(lookback)))
    ticks = typed_ticks(explode_ticks(recent))
    return _newest(ticks, n).select("ts", "symbol", "close_price")


def latest_prices(envelopes: DataFrame, n: int = 50) -> DataFrame:
    """Newest ``n`` ticks of the whole table: ``ts, symbol, close_price``."""
    return _newest(typed_ticks(explode_ticks(envelopes)), n).select("ts", "symbol", "close_price")


def minute_average(ticks: DataFrame) -> DataFrame:
    """Mean close per receive minute and symbol; no gap filling."""
    return (
        ticks.groupBy(F.date_trunc("minute", F.col("ts")).alias("time_bucket"), "symbol")
        .agg(F.avg("close_price").alias("avg_price"))
    )


def recent_minute_prices(envelopes: DataFrame, as_of_ms: int, lookback=timedelta(minutes=30)) -> DataFrame:
    """``time_bucket, symbol, avg_price`` for receipts in ``[as_of - lookback, as_of]``."""
    window = envelopes.where(F.col("t_ms").between(F.lit(as_of_ms - _ms(lookback)), F.lit(as_of_ms)))
    return minute_average(typed_ticks(explode_ticks(window))).orderBy("time_bucket", "symbol")


def minute_prices(envelopes: DataFrame) -> DataFrame:
    """``time_bucket, symbol, avg_price`` over the whole history."""
    return minute_average(typed_ticks(explode_ticks(envelopes))).orderBy("time_bucket", "symbol")


def write_symbol_ticks(envelopes: DataFrame, path: str) -> None:
    """Write all ticks in order of symbol and receive time.

    Each file then holds few symbols, and busy symbols span many files.  A reader that
    wants one symbol skips the rest by the files' statistics.
    """
    ticks = explode_ticks(envelopes)
    ticks.repartitionByRange("symbol", "t_ms").sortWithinPartitions("symbol", "t_ms", "pos").write.parquet(path)


def symbol_ohlcv(envelopes: DataFrame, symbol: str = "BTCUSDT", n: int = 100) -> DataFrame:
    """Newest ``n`` ticks of one symbol with its 24h snapshot fields (not candles)."""
    return ohlcv_of_ticks(explode_ticks(envelopes), symbol, n)


def ohlcv_of_ticks(ticks: DataFrame, symbol: str = "BTCUSDT", n: int = 100) -> DataFrame:
    """:func:`symbol_ohlcv` over ticks, such as those of :func:`write_symbol_ticks`."""
    ticks = typed_ticks(ticks.where(F.col("symbol") == F.lit(symbol)))
    raw = F.col("raw")
    return _newest(ticks, n).select(
        "ts",
        "symbol",
        "close_price",
        strict_double(raw["open"], "open").alias("open_price"),
        strict_double(raw["high"], "high").alias("high_price"),
        strict_double(raw["low"], "low").alias("low_price"),
        strict_double(raw["volume"], "volume").alias("volume"),
    )


def symbol_minute_stats(envelopes: DataFrame, symbol: str = "BTCUSDT") -> DataFrame:
    """Per receive minute: mean close and mean 24h base volume of one symbol."""
    return minute_stats_of_ticks(explode_ticks(envelopes), symbol)


def minute_stats_of_ticks(ticks: DataFrame, symbol: str = "BTCUSDT") -> DataFrame:
    """:func:`symbol_minute_stats` over ticks, such as those of :func:`write_symbol_ticks`."""
    ticks = typed_ticks(ticks.where(F.col("symbol") == F.lit(symbol)))
    return (
        ticks.groupBy(F.date_trunc("minute", F.col("ts")).alias("time_bucket"))
        .agg(
            F.avg("close_price").alias("avg_close_price"),
            F.avg(strict_double(F.col("raw")["volume"], "volume")).alias("avg_volume"),
        )
        .select("time_bucket", F.lit(symbol).alias("symbol"), "avg_close_price", "avg_volume")
        .orderBy("time_bucket")
    )


MINUTE_PRICES_SQL = "WITH " + TICKS_CTE + """
SELECT date_trunc('minute', epoch_ms(t_ms)) AS time_bucket, tk.symbol AS symbol, avg(CAST(tk.close AS DOUBLE)) AS avg_price
FROM ticks GROUP BY 1, 2"""

RECENT_MINUTE_PRICES_SQL = "WITH " + TICKS_CTE + f"""
SELECT date_trunc('minute', epoch_ms(t_ms)) AS time_bucket, tk.symbol AS symbol, avg(CAST(tk.close AS DOUBLE)) AS avg_price
FROM ticks WHERE t_ms BETWEEN {AS_OF_SQL} - 1800000 AND {AS_OF_SQL}
GROUP BY 1, 2"""

SYMBOL_MINUTE_STATS_SQL = "WITH " + TICKS_CTE + """
SELECT date_trunc('minute', epoch_ms(t_ms)) AS time_bucket, 'BTCUSDT' AS symbol,
       avg(CAST(tk.close AS DOUBLE)) AS avg_close_price, avg(CAST(tk.raw['volume'] AS DOUBLE)) AS avg_volume
FROM ticks WHERE tk.symbol = 'BTCUSDT' GROUP BY 1"""
