"""Getting intact tickers out of frames that are broken as a whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.functions.json_text import is_single_value, parse_single_value, quote_bare_numbers
from tickstream.operators.normalize import CLOSE_KEY, SYMBOL_KEY, quarantine_frames, tick_of

# Braces never nest in a ticker, so pieces without inner braces cannot overlap.
PIECE = r"\{[^{}]*+\}"


def recovered_envelopes(frames: DataFrame) -> DataFrame:
    """``frame_seq, t_ms, payload, corrupt_message``: the intact tickers of each malformed frame that has any.

    A ticker is intact if it is a JSON object whose symbol and close are strings or
    numbers.  Messages that use single quotes throughout are read as if they used
    double ones.  Each piece is judged by the same JSON reader as whole frames.
    """
    message = F.when(F.col("message").contains('"'), F.col("message")).otherwise(F.translate("message", "'", '"'))
    pieces = F.regexp_extract_all(message, F.lit(PIECE), 0)

    def read(piece: Column) -> Column:
        text = quote_bare_numbers(piece)
        return F.struct(
            parse_single_value(text, "map<string,string>").alias("text"),
            parse_single_value(text, f"struct<{SYMBOL_KEY}: variant, {CLOSE_KEY}: variant>").alias("value"),
        )

    def is_intact(found: Column) -> Column:
        # Numbers have been quoted, so they count as strings here.
        is_text = lambda key: F.coalesce(F.schema_of_variant(found["value"]["v"][key]) == "STRING", F.lit(False))
        return is_single_value(found["text"]) & found["text"]["v"].isNotNull() & is_text(SYMBOL_KEY) & is_text(CLOSE_KEY)

    found = quarantine_frames(frames).select("frame_seq", F.col("received_ms").alias("t_ms"), F.transform(pieces, read).alias("found"))
    intact = found.select("frame_seq", "t_ms", F.filter("found", is_intact).alias("found")).where(F.size("found") > 0)
    return intact.select(
        "frame_seq", "t_ms", F.transform("found", lambda x: tick_of(x["text"]["v"])).alias("payload"), F.lit(None).cast("string").alias("corrupt_message")
    )


def recovered_tickers(envelopes: DataFrame) -> DataFrame:
    """``frame_seq, ticker_no, t_ms, symbol, close, raw``, one row for each ticker of the recovered envelopes."""
    return envelopes.select("frame_seq", "t_ms", F.posexplode("payload").alias("place", "tick")).select(
        "frame_seq", (F.col("place") + 1).cast("bigint").alias("ticker_no"), "t_ms", "tick.symbol", "tick.close", "tick.raw"
    )
