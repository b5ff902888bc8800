"""One tick history from several captures of the same feed."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.operators.cleaning import judge_ticks

VALUES = ["clean_symbol", "event_ms", "price", "base_volume_24h", "quote_volume_24h"]


def judged_captures(captures: dict[str, DataFrame]) -> DataFrame:
    """The ticks of all captures (name to envelopes) with ``source``, cleaned values and ``reason``.

    Accepted ticks have no ``reason`` and do without their original text.
    """
    refused = F.col("reason").isNotNull()
    original = [F.when(refused, F.col(c)).alias(c) for c in ("symbol", "close", "raw")]
    parts = [judge_ticks(env).select(F.lit(name).alias("source"), "t_ms", "pos", *VALUES, "reason", *original) for name, env in captures.items()]
    return functools.reduce(DataFrame.unionByName, parts)


def merged_history(judged: DataFrame, sources: list[str]) -> DataFrame:
    """One row for each symbol and event time of an accepted tick, with the captures that hold it.

    The tick received last gives the values.  ``n_prices`` above 1 means that the
    captures, or ticks of one capture, disagree.  Ticks are summed up by price first,
    so prices are counted without gathering them.
    """
    last = F.struct("t_ms", "pos", "price", "base_volume_24h", "quote_volume_24h")
    flags = [f"in_{s}" for s in sources]
    by_price = judged.where("reason IS NULL").groupBy("clean_symbol", "event_ms", "price").agg(
        F.max(last).alias("last"), F.min("t_ms").alias("first_ms"), *[F.max(F.col("source") == s).alias(f) for s, f in zip(sources, flags)]
    )
    merged = by_price.groupBy("clean_symbol", "event_ms").agg(
        F.max("last").alias("last"), F.min("first_ms").alias("first_ms"), *[F.max(f).alias(f) for f in flags], F.count(F.lit(1)).alias("n_prices")
    )
    return merged.select(
        F.col("clean_symbol").alias("symbol"),
        F.timestamp_millis("event_ms").alias("ts"),
        F.col("last.price").alias("close"),
        "last.base_volume_24h",
        "last.quote_volume_24h",
        F.timestamp_millis("first_ms").alias("first_received"),
        *flags,
        "n_prices",
    )
