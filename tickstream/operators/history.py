"""What the scheduled refresh of the envelope table showed at each of its runs, replayed from the lake."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.numeric import pct_change, strict_double
from tickstream.operators.movers import _ms, _ranked
from tickstream.sources.lake import ENVELOPE_SUFFIX, decode_lines, lake_lines


def _next_mark(ms: F.Column, step: int) -> F.Column:
    return (F.ceil(ms / F.lit(step)) * F.lit(step)).cast("bigint")


def arrived_envelopes(objects: DataFrame, every=timedelta(minutes=5)) -> DataFrame:
    """``mark_ms, t_ms, payload``: every envelope of the lake with the first refresh that finds it."""
    found = decode_lines(lake_lines(objects, "written_ms")).where("decodable")
    return found.select(_next_mark(F.col("written_ms"), _ms(every)).alias("mark_ms"), "t_ms", "payload")


def marks(objects: DataFrame, every=timedelta(minutes=5)) -> DataFrame:
    """``mark_ms`` of every refresh from the lake's first envelope file to its last, whether or not files came."""
    step = _ms(every)
    bounds = objects.where(F.col("object_path").endswith(ENVELOPE_SUFFIX)).agg(
        _next_mark(F.min("written_ms"), step).alias("low"), _next_mark(F.max("written_ms"), step).alias("high")
    ).where(F.col("low").isNotNull())
    return bounds.select(F.explode(F.sequence("low", "high", F.lit(step))).alias("mark_ms"))


def window_movers(arrived: DataFrame, last_mark_ms: int, every=timedelta(minutes=5), lookback=timedelta(minutes=10)) -> DataFrame:
    """``mark_ms, symbol, pct_change, n_events`` of every symbol in the window of each refresh.

    A tick counts from the refresh that finds it until the lookback has passed over
    its receive time.  Ticks that count at the same refreshes are summed up first,
    so only these sums are copied to every refresh, however many ticks a symbol has.
    """
    step = _ms(every)
    until = F.least(F.floor((F.col("t_ms") + _ms(lookback)) / F.lit(step)) * F.lit(step), F.lit(last_mark_ms)).cast("bigint")
    ticks = arrived.where(F.col("t_ms").isNotNull()).select("mark_ms", "t_ms", until.alias("until_ms"), F.posexplode("payload").alias("pos", "tick")).select(
        "mark_ms", "t_ms", "until_ms", "pos", "tick.symbol", strict_double(F.col("tick.close"), "close").alias("close")
    )
    tick = F.struct("t_ms", "pos", "close")
    spans = ticks.where(F.col("mark_ms") <= F.col("until_ms")).groupBy("symbol", "mark_ms", "until_ms").agg(
        F.min(tick).alias("first"), F.max(tick).alias("last"), F.count(F.lit(1)).alias("n")
    )
    seen = spans.withColumn("mark_ms", F.explode(F.sequence("mark_ms", "until_ms", F.lit(step)))).groupBy("mark_ms", "symbol").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n_events")
    )
    return seen.select("mark_ms", "symbol", pct_change(F.col("first.close"), F.col("last.close")).alias("pct_change"), "n_events")


def rankings_history(movers: DataFrame, k: int = 5) -> DataFrame:
    """The rankings as each refresh wrote them; a refresh with an empty window has none."""
    ranked = _ranked(movers, "pct_change", k, partition=["mark_ms"])
    return ranked.select("symbol", "pct_change", "direction", "rank", F.timestamp_millis("mark_ms").alias("window_ts"), "n_events")


def refresh_history(arrived: DataFrame, all_marks: DataFrame, movers: DataFrame) -> DataFrame:
    """``cycle_ts, envelopes, new_envelopes, newest_receipt, stale_seconds, ranked_symbols``, one row for each refresh.

    The running totals see one row a refresh, whatever the size of the lake.
    """
    came = arrived.groupBy("mark_ms").agg(F.count(F.lit(1)).alias("new"), F.max("t_ms").alias("newest"))
    ranked = movers.groupBy("mark_ms").agg(F.count(F.lit(1)).alias("ranked"))
    so_far = Window.orderBy("mark_ms").rowsBetween(Window.unboundedPreceding, 0)
    new, newest = F.coalesce("new", F.lit(0)), F.max("newest").over(so_far)
    return all_marks.join(came, "mark_ms", "left").join(ranked, "mark_ms", "left").select(
        F.timestamp_millis("mark_ms").alias("cycle_ts"),
        F.sum(new).over(so_far).alias("envelopes"),
        new.alias("new_envelopes"),
        F.timestamp_millis(newest).alias("newest_receipt"),
        ((F.col("mark_ms") - newest) / F.lit(1000.0)).alias("stale_seconds"),
        F.coalesce("ranked", F.lit(0)).alias("ranked_symbols"),
    )
