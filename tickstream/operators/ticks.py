"""From envelopes to ticks: unnesting, typing and the flat-tick view.

Two clocks exist.  ``t_ms`` is the receiver's clock (when the frame arrived)
and ``raw['e']`` the exchange's event time.  Price and mover reports use the
receive time; the flat ticks and everything built on them use event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.numeric import event_ms, ms_to_ts, strict_double
from tickstream.schemas import FLAT_TICK_COLUMNS


def explode_ticks(envelopes: DataFrame) -> DataFrame:
    """One row per payload element: ``t_ms, pos, symbol, close, raw``.

    ``pos`` is the 0-based position in the frame and breaks ties between
    ticks received in the same millisecond.  NULL and empty payloads give
    no rows; repeated envelopes repeat their ticks.
    """
    return envelopes.select("t_ms", F.posexplode("payload").alias("pos", "tick")).select(
        "t_ms",
        F.col("pos").cast("int").alias("pos"),
        F.col("tick.symbol").alias("symbol"),
        F.col("tick.close").alias("close"),
        F.col("tick.raw").alias("raw"),
    )


def typed_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks on receive time with numbers cast strictly: ``ts, t_ms, pos, symbol, close_price, raw``."""
    return ticks.select(
        ms_to_ts(F.col("t_ms")).alias("ts"),
        "t_ms",
        "pos",
        "symbol",
        strict_double(F.col("close"), "close").alias("close_price"),
        "raw",
    )


def flat_ticks_with_keys(envelopes: DataFrame) -> DataFrame:
    """Flat ticks plus the keys that order them: ``ts_ms, t_ms, pos``.

    Keeps ticks with symbol and close; ``ts`` is the event time from
    ``raw['e']``.
    """
    ticks = explode_ticks(envelopes).where(F.col("symbol").isNotNull() & F.col("close").isNotNull())
    raw = F.col("raw")
    ms = event_ms(raw["e"])
    return ticks.select(
        ms_to_ts(ms).alias("ts"),
        "symbol",
        strict_double(F.col("close"), "close").alias("close_24h"),
        strict_double(raw["volume"], "volume").alias("base_volume_24h"),
        strict_double(raw["quantity"], "quantity").alias("quote_volume_24h"),
        strict_double(raw["open"], "open").alias("open_24h"),
        strict_double(raw["high"], "high").alias("high_24h"),
        strict_double(raw["low"], "low").alias("low_24h"),
        ms.alias("ts_ms"),
        "t_ms",
        "pos",
    )


def flat_ticks(envelopes: DataFrame) -> DataFrame:
    """The flat-tick view: one typed row per tick with symbol and close, on event time."""
    return flat_ticks_with_keys(envelopes).select(*FLAT_TICK_COLUMNS)


def sample_ticks(envelopes: DataFrame, fraction: float, seed: int) -> DataFrame:
    """A random share of the flat ticks of a table read from files.

    Whether a tick is taken depends on the seed and on its address: the file, the row
    in it and the place in the payload.  So the sample does not change with the way
    files are split into tasks, and copies of an envelope are drawn on their own.
    """
    address = F.struct(F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    addressed = envelopes.select("payload", "t_ms", address.alias("address"))
    drawn = F.pmod(F.xxhash64(F.lit(seed), "address.file", "address.row", "pos"), F.lit(1 << 53)) < F.lit(int(fraction * (1 << 53)))
    chosen = addressed.select("t_ms", "address", F.posexplode("payload").alias("pos", "tick")).where(drawn)
    return flat_ticks(chosen.select("t_ms", F.array("tick").alias("payload")))


def register_flat_ticks(envelopes: DataFrame, view: str = "flat_ticks") -> DataFrame:
    """Register the flat ticks as a reusable temporary view and return them."""
    df = flat_ticks(envelopes)
    df.createOrReplaceTempView(view)
    return df


# Total order of flat ticks within a symbol: event time (missing first), then
# receipt, position, and finally the values themselves so that exact repeats
# are the only ties left.
FLAT_ORDER = ["ts_ms", "t_ms", "pos", "close_24h", "quote_volume_24h", "base_volume_24h"]


# DuckDB statements that state the same results over the captured tables
# (registered as views under their table names); tests compare the jobs
# with them.  ``TICKS_CTE`` and ``FLAT_CTE`` are shared WITH-clause parts.
TICKS_CTE = """
ticks AS (
  SELECT t_ms, pos, payload[pos + 1] AS tk
  FROM (SELECT t_ms, payload, CAST(unnest(generate_series(0, len(payload) - 1)) AS INTEGER) AS pos
        FROM ticker_envelopes)
)"""

FLAT_CTE = TICKS_CTE + """,
flat AS (
  SELECT t_ms, pos, tk.symbol AS symbol,
         CASE WHEN CAST(tk.raw['e'] AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
              THEN CAST(tk.raw['e'] AS BIGINT) END AS ts_ms,
         CAST(tk.close AS DOUBLE) AS close_24h,
         CAST(tk.raw['volume'] AS DOUBLE) AS base_volume_24h,
         CAST(tk.raw['quantity'] AS DOUBLE) AS quote_volume_24h,
         CAST(tk.raw['open'] AS DOUBLE) AS open_24h,
         CAST(tk.raw['high'] AS DOUBLE) AS high_24h,
         CAST(tk.raw['low'] AS DOUBLE) AS low_24h
  FROM ticks WHERE tk.symbol IS NOT NULL AND tk.close IS NOT NULL
)"""

FLAT_TICKS_SQL = "WITH " + FLAT_CTE + """
SELECT epoch_ms(ts_ms) AS ts, symbol, close_24h, base_volume_24h, quote_volume_24h, open_24h, high_24h, low_24h
FROM flat"""

AS_OF_SQL = "(SELECT max(t_ms) FROM ticker_envelopes)"
