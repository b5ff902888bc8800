"""Trading the top gainers on paper: what buying them at regular marks would have earned."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.numeric import strict_double
from tickstream.operators.movers import _ms
from tickstream.operators.ticks import explode_ticks


def priced_ticks(envelopes: DataFrame) -> DataFrame:
    """``symbol, t_ms, pos, close`` of ticks with a receive time, a symbol and a price above 0."""
    ticks = explode_ticks(envelopes.where(F.col("t_ms").isNotNull())).where(F.col("symbol").isNotNull())
    return ticks.select("symbol", "t_ms", "pos", strict_double(F.col("close"), "close").alias("close")).where(F.col("close") > 0)


def movers_backtest(envelopes: DataFrame, k: int = 5, every=timedelta(minutes=5), lookback_steps: int = 2, benchmark: str = "BTCUSDT") -> DataFrame:
    """``mark_ts, n_held, period_return, value, btc_value`` for every mark at which something was bought.

    At each mark the ``k`` symbols that gained most over the lookback are bought in
    equal parts at their last price, and sold at their last price one step later.

    Ticks are reduced once, to the first and last price of each symbol and step.
    Every window is put together from these, so a busy symbol costs no more than
    others after the first aggregation.  The windows over all marks see one row a mark.
    """
    step = _ms(every)
    tick = F.struct("t_ms", "pos", "close")
    # A step ends with its mark: (mark - step, mark].  A window also holds the very
    # millisecond at which it starts, which is the end of the step before.
    end = (F.ceil(F.col("t_ms") / F.lit(step)) * F.lit(step)).cast("bigint")
    steps = priced_ticks(envelopes).groupBy("symbol", end.alias("end_ms")).agg(
        F.min(tick).alias("first"), F.max(tick).alias("last"), F.min(F.when(F.col("t_ms") == end, tick)).alias("at_end")
    )
    roles = [F.struct((F.col("end_ms") + i * step).alias("mark_ms"), F.col("first"), F.col("last"), F.lit(None).cast("double").alias("sale")) for i in range(lookback_steps)]
    edge = F.struct((F.col("end_ms") + lookback_steps * step).alias("mark_ms"), F.col("at_end").alias("first"), F.when(F.col("at_end").isNotNull(), F.col("last")).alias("last"), F.lit(None).cast("double").alias("sale"))
    later = F.struct((F.col("end_ms") - step).alias("mark_ms"), F.lit(None).cast(steps.schema["first"].dataType).alias("first"), F.lit(None).cast(steps.schema["last"].dataType).alias("last"), F.col("last.close").alias("sale"))
    windows = steps.select("symbol", F.inline(F.array(*roles, edge, later))).groupBy("mark_ms", "symbol").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("sale").alias("sale")
    ).where(F.col("first").isNotNull())
    gain = (F.col("last.close") - F.col("first.close")) / F.col("first.close")
    best = Window.partitionBy("mark_ms").orderBy(F.desc("gain"), "symbol")
    bought = windows.withColumn("gain", gain).withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)
    held = bought.groupBy("mark_ms").agg(
        F.count(F.lit(1)).alias("n_held"), F.avg(F.coalesce("sale", "last.close") / F.col("last.close") - 1).alias("period_return")
    )

    # The benchmark's last price up to one step after each mark, carried over silent times.
    prices = steps.where(F.col("symbol") == benchmark).select((F.col("end_ms") - step).alias("mark_ms"), F.col("first.close").alias("opening"), F.col("last.close").alias("price"))
    so_far = Window.orderBy("mark_ms").rowsBetween(Window.unboundedPreceding, 0)
    joined = held.join(prices, "mark_ms", "full_outer").select(
        "mark_ms", "n_held", "period_return",
        F.exp(F.sum(F.log1p("period_return")).over(so_far)).alias("value"),
        (F.last("price", ignorenulls=True).over(so_far) / F.first("opening", ignorenulls=True).over(so_far)).alias("btc_value"),
    )
    return joined.where(F.col("n_held").isNotNull()).select(F.timestamp_millis("mark_ms").alias("mark_ts"), "n_held", "period_return", "value", "btc_value")
