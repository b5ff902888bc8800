"""Price alerts: a symbol is reported whenever its price has moved far enough since its last report.

Each alert depends on the one before, so a symbol's ticks form one long chain.  It is
still worked on in parallel, in segments of time.  All that a segment needs to know
of the past is the price of the last alert.  And all that the past needs to know of a
segment is a short table: the first alert of a segment comes with a new highest or
lowest price, and what follows it does not depend on the past any more.

1. Every segment makes its table: from which prices on its highs and lows raise the
   first alert, and which price is the last one alerted then.
2. A pass over the tables of a symbol finds the price that each segment starts from.
3. Every segment lists its alerts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.operators.backtest import priced_ticks
from tickstream.operators.ordered import SEG, auto_segment_ms, time_segment

CHANGE = 0.05
SEGMENT_ROWS = 100_000


def _next_alert(close: np.ndarray, start: int, base: float, change: float) -> int:
    """The first place from ``start`` on whose price is ``change`` away from ``base``, or the length."""
    size = 64
    while start < len(close):
        far = np.flatnonzero(np.abs(close[start : start + size] / base - 1) >= change)
        if len(far):
            return start + int(far[0])
        start, size = start + size, size * 4
    return len(close)


def _alerts(close: np.ndarray, start: int, base: float, change: float) -> list[int]:
    found = []
    while (start := _next_alert(close, start, base, change)) < len(close):
        found.append(start)
        base = close[start]
        start += 1
    return found


def segment_table(close: np.ndarray, change: float) -> tuple[float, list[float], list[float], list[float]]:
    """What a segment does to any base price.

    First the last alerted price if the segment's first tick is the base, then for
    each possible first alert, in order, the highest and lowest price so far and the
    last alerted price.
    """
    high, low = np.maximum.accumulate(close), np.minimum.accumulate(close)
    new = np.flatnonzero(np.concatenate([[True], (high[1:] > high[:-1]) | (low[1:] < low[:-1])]))
    last: dict[int, float] = {}

    def last_price(place: int) -> float:
        # Chains of alerts that meet once stay together.
        path = []
        while place < len(close) and place not in last:
            path.append(place)
            place = _next_alert(close, place + 1, close[place], change)
        end = last[place] if place < len(close) else close[path[-1]]
        last.update(dict.fromkeys(path, end))
        return end

    ends = np.array([last_price(i) for i in new.tolist()])
    # Of first alerts in a row with the same outcome, the last covers the others.
    kept = np.append(ends[1:] != ends[:-1], True)
    return last_price(0), high[new][kept].tolist(), low[new][kept].tolist(), ends[kept].tolist()


def base_after(base: float | None, table: tuple[float, list[float], list[float], list[float]], change: float) -> float:
    """The last alerted price after a segment; None stands for no tick so far."""
    alone, high, low, ends = table
    if base is None:
        return alone
    far = np.flatnonzero((np.array(high) / base - 1 >= change) | (np.abs(np.array(low) / base - 1) >= change) & (np.array(low) < base))
    return ends[far[0]] if len(far) else base


def price_alerts(envelopes: DataFrame, change: float = CHANGE, segment_ms: int | None = None) -> DataFrame:
    """``symbol, alert_no, alert_ts, base_price, price, change_pct``, one row for each alert.

    A symbol's first priced tick sets its base without an alert.
    """
    ticks = priced_ticks(envelopes)
    width = segment_ms or auto_segment_ms(ticks, "symbol", F.col("t_ms"), F.col("t_ms"), SEGMENT_ROWS)
    ticks = ticks.withColumn(SEG, time_segment(F.col("t_ms"), F.col("t_ms"), width))
    ordered = lambda pdf: pdf.sort_values(["t_ms", "pos", "close"], kind="stable")

    def summarize(pdf: pd.DataFrame) -> pd.DataFrame:
        alone, high, low, ends = segment_table(ordered(pdf)["close"].to_numpy(), change)
        return pd.DataFrame({"symbol": [pdf["symbol"].iloc[0]], SEG: [pdf[SEG].iloc[0]], "alone": [alone], "high": [high], "low": [low], "ends": [ends]})

    def link(pdf: pd.DataFrame) -> pd.DataFrame:
        base, bases = None, []
        for row in pdf.sort_values(SEG).itertuples():
            bases.append(base)
            base = base_after(base, (row.alone, row.high, row.low, row.ends), change)
        return pd.DataFrame({"symbol": pdf["symbol"].iloc[0], SEG: np.sort(pdf[SEG].to_numpy()), "base": np.array(bases, "f8")})

    def report(pdf: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
        pdf = ordered(pdf)
        close, base = pdf["close"].to_numpy(), start["base"].iloc[0]
        first = int(np.isnan(base))
        base = close[0] if first else base
        at = _alerts(close, first, base, change)
        bases = np.concatenate([[base], close[at]])[: len(at)]
        return pd.DataFrame({"symbol": pdf["symbol"].iloc[0], SEG: pdf[SEG].iloc[0], "place": np.arange(len(at)), "t_ms": pdf["t_ms"].to_numpy()[at], "base_price": bases, "price": close[at]})

    tables = ticks.groupBy("symbol", SEG).applyInPandas(summarize, f"symbol string, {SEG} bigint, alone double, high array<double>, low array<double>, ends array<double>")
    bases = tables.groupBy("symbol").applyInPandas(link, f"symbol string, {SEG} bigint, base double")
    alerts = ticks.groupBy("symbol", SEG).cogroup(bases.groupBy("symbol", SEG)).applyInPandas(
        report, f"symbol string, {SEG} bigint, place bigint, t_ms bigint, base_price double, price double"
    )
    return alerts.select(
        "symbol",
        F.row_number().over(Window.partitionBy("symbol").orderBy(SEG, "place")).cast("bigint").alias("alert_no"),
        F.timestamp_millis("t_ms").alias("alert_ts"),
        "base_price",
        "price",
        ((F.col("price") / F.col("base_price") - 1) * 100).alias("change_pct"),
    )
