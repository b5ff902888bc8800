"""Clean ticks for analysis: tidy symbols, mended event times, valid prices and no repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.operators.ticks import TICKS_CTE, explode_ticks

NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
DAY_MS = 86_400_000


def finite_number(text: Column) -> Column:
    """The text as a double, NULL if it is no finite decimal number."""
    value = F.when(text.rlike(NUMBER), text.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def mended_event_ms(text: Column, received_ms: Column, within_ms: int = DAY_MS) -> Column:
    """The event time in ms: the text read as milliseconds, or else as seconds, if that is close to the receipt."""
    number = F.when(text.rlike(WHOLE_NUMBER), text.try_cast("bigint"))
    low, high = F.try_subtract(received_ms, F.lit(within_ms)), F.try_add(received_ms, F.lit(within_ms))
    seconds = F.try_multiply(number, F.lit(1000))
    return F.when(number.between(low, high), number).when(seconds.between(low, high), seconds)


def judge_ticks(envelopes: DataFrame) -> DataFrame:
    """Every tick with its cleaned values and ``reason``, which is NULL if the tick is acceptable."""
    tidy = F.upper(F.btrim("symbol", F.lit(" \t\r\n")))
    judged = explode_ticks(envelopes).withColumns({
        "clean_symbol": F.when(tidy != "", tidy),
        "event_ms": mended_event_ms(F.col("raw")["e"], F.col("t_ms")),
        "price": finite_number(F.col("close")),
        "base_volume_24h": finite_number(F.col("raw")["volume"]),
        "quote_volume_24h": finite_number(F.col("raw")["quantity"]),
    })
    reason = (
        F.when(F.col("clean_symbol").isNull(), "no symbol")
        .when(~F.coalesce(F.col("price") > 0, F.lit(False)), "no valid price")
        .when(F.col("event_ms").isNull(), "no plausible event time")
    )
    return judged.withColumn("reason", reason)


def clean_ticks(judged: DataFrame) -> DataFrame:
    """One row for each symbol and event time among the acceptable ticks, the one received last."""
    newest = F.max(F.struct("t_ms", "pos", "price", "base_volume_24h", "quote_volume_24h")).alias("last")
    kept = judged.where("reason IS NULL").groupBy("clean_symbol", "event_ms").agg(newest, F.count(F.lit(1)).alias("copies"))
    return kept.select(
        F.col("clean_symbol").alias("symbol"),
        F.timestamp_millis("event_ms").alias("ts"),
        F.col("last.price").alias("close"),
        "last.base_volume_24h",
        "last.quote_volume_24h",
        F.timestamp_millis("last.t_ms").alias("received_ts"),
        "copies",
    )


def rejected_ticks(judged: DataFrame) -> DataFrame:
    """The ticks that were not accepted, as they came, with the reason."""
    return judged.where("reason IS NOT NULL").select("t_ms", "pos", "symbol", "close", "raw", "reason")


def _number_sql(text: str) -> str:
    return f"CASE WHEN regexp_matches({text}, '{NUMBER}') AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END"


CLEAN_TICKS_SQL = "WITH " + TICKS_CTE + f""",
parsed AS (
  SELECT t_ms, pos, upper(trim(tk.symbol, ' ' || chr(9) || chr(10) || chr(13))) AS symbol, {_number_sql("tk.close")} AS close,
         {_number_sql("tk.raw['volume']")} AS base_volume, {_number_sql("tk.raw['quantity']")} AS quote_volume,
         CAST(CASE WHEN regexp_matches(tk.raw['e'], '{WHOLE_NUMBER}') THEN TRY_CAST(tk.raw['e'] AS BIGINT) END AS HUGEINT) AS e
  FROM ticks
),
timed AS (
  SELECT *, CAST(CASE WHEN abs(e - t_ms) <= {DAY_MS} THEN e WHEN abs(e * 1000 - t_ms) <= {DAY_MS} THEN e * 1000 END AS BIGINT) AS ms
  FROM parsed WHERE symbol <> '' AND close > 0
)
SELECT symbol, epoch_ms(ms) AS ts, close, base_volume, quote_volume, epoch_ms(t_ms) AS received_ts,
       count(*) OVER (PARTITION BY symbol, ms) AS copies
FROM timed WHERE ms IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, ms ORDER BY t_ms DESC, pos DESC, close DESC,
                           base_volume DESC NULLS LAST, quote_volume DESC NULLS LAST) = 1"""
