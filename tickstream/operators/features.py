"""Per-symbol tick features for the direction model and tick analytics.

Rows of a symbol are ordered by event time (missing first), receipt,
position in the frame and finally by value, so the order is total apart from
exact repeats.  "Previous" and "next" mean adjacent rows in that order; the
``5m`` in the return names is historical: it is one row, not five minutes.

All frames are built on :mod:`tickstream.operators.ordered`, so a hot symbol
is processed in time segments by many tasks.  By default the segment width
is chosen from the data so the busiest segment holds about 250,000 rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstream.functions.numeric import finite, safe_div, safe_log_ratio
from tickstream.functions.timebuckets import HOUR_MS
from tickstream.operators.movers import _ms
from tickstream.operators.ordered import (
    SEG,
    auto_segment_ms,
    drop_halo,
    segment_window,
    time_segment,
    with_halo,
)
from tickstream.operators.ticks import AS_OF_SQL, FLAT_CTE, FLAT_ORDER, flat_ticks_with_keys
from tickstream.session import run_dir

THRESHOLD = 0.0002
FEATURES = ["close_24h", "base_volume_24h", "quote_volume_24h", "ret_5m_back", "sma_3", "sma_10", "vol_chg"]
FEATURE_COLUMNS = ["ts", "symbol", *FEATURES]
TRAIN_COLUMNS = [*FEATURE_COLUMNS, "target"]
TICK_FEATURE_COLUMNS = [*FEATURE_COLUMNS, "t_ms", "pos", "ret_5m_future", "target"]


def written_ticks(envelopes: DataFrame) -> DataFrame:
    """Flat ticks with their ordering keys, read back from a new run folder, so that several passes unpack the envelopes once."""
    spark, flat = envelopes.sparkSession, flat_ticks_with_keys(envelopes)
    folder = run_dir(spark, "flat_ticks")
    flat.write.parquet(folder)
    return spark.read.schema(flat.schema).parquet(folder)


def _segment_width(flat: DataFrame, segment_ms: int | None) -> int:
    if segment_ms is None:
        return auto_segment_ms(flat, "symbol", F.col("ts_ms"), F.col("t_ms"))
    return segment_ms


def _segmented(flat: DataFrame, before: int, after: int, segment_ms: int | None) -> DataFrame:
    seg = time_segment(F.col("ts_ms"), F.col("t_ms"), _segment_width(flat, segment_ms))
    return with_halo(flat, "symbol", FLAT_ORDER, seg, before, after)


# Guarded arithmetic names its arguments several times, and Spark evaluates a window
# function wherever it is named.  So windows get columns of their own first.

def _back_features(df: DataFrame) -> DataFrame:
    w = segment_window("symbol")
    close, quote = F.col("close_24h"), F.col("quote_volume_24h")
    seen = df.select(
        "*",
        F.lag(close).over(w).alias("_prev_close"),
        F.lag(quote).over(w).alias("_prev_quote"),
        F.avg(close).over(w.rowsBetween(-2, 0)).alias("_avg_3"),
        F.avg(close).over(w.rowsBetween(-9, 0)).alias("_avg_10"),
    )
    return seen.select(
        "*",
        safe_log_ratio(close, F.col("_prev_close")).alias("ret_5m_back"),
        finite(F.col("_avg_3")).alias("sma_3"),
        finite(F.col("_avg_10")).alias("sma_10"),
        safe_div(quote - F.col("_prev_quote"), F.col("_prev_quote")).alias("vol_chg"),
    )


def _label(ret: F.Column, threshold: float) -> F.Column:
    return F.when(ret > threshold, F.lit("SUBE")).when(ret < -threshold, F.lit("BAJA"))


def tick_features(envelopes: DataFrame, threshold: float = THRESHOLD, segment_ms: int | None = None) -> DataFrame:
    """Every flat tick with its features, the next-row return and the label; nothing filtered."""
    return tick_features_of(flat_ticks_with_keys(envelopes), threshold, segment_ms)


def tick_features_of(flat: DataFrame, threshold: float = THRESHOLD, segment_ms: int | None = None) -> DataFrame:
    """:func:`tick_features` over flat ticks that carry their ordering keys."""
    h = _segmented(flat, before=9, after=1, segment_ms=segment_ms)
    w = segment_window("symbol")
    feats = _back_features(h.withColumn("_next_close", F.lead("close_24h").over(w))).withColumn(
        "ret_5m_future", safe_log_ratio(F.col("_next_close"), F.col("close_24h"))
    )
    return drop_halo(feats.withColumn("target", _label(F.col("ret_5m_future"), threshold))).select(*TICK_FEATURE_COLUMNS)


def train_features(envelopes: DataFrame, threshold: float = THRESHOLD, segment_ms: int | None = None) -> DataFrame:
    """Labelled training rows: complete features and a next-row move beyond the dead band."""
    return train_features_of(flat_ticks_with_keys(envelopes), threshold, segment_ms)


def train_features_of(flat: DataFrame, threshold: float = THRESHOLD, segment_ms: int | None = None) -> DataFrame:
    """:func:`train_features` over flat ticks that carry their ordering keys."""
    feats = tick_features_of(flat, threshold, segment_ms)
    complete = F.col("ret_5m_future").isNotNull()
    for c in ("ret_5m_back", "sma_3", "sma_10", "vol_chg"):
        complete = complete & F.col(c).isNotNull()
    return feats.where(complete & (F.abs("ret_5m_future") > threshold)).select(*TRAIN_COLUMNS)


def infer_features(
    envelopes: DataFrame, as_of_ms: int, horizon=timedelta(days=2), segment_ms: int | None = None
) -> DataFrame:
    """Unlabelled rows from ticks with event time at or after ``as_of - horizon``.

    The horizon is applied before the windows, so each symbol's first tick in
    the horizon has no previous row and is dropped; this is not a filter
    over the training rows.
    """
    return infer_features_of(flat_ticks_with_keys(envelopes), as_of_ms, horizon, segment_ms)


def infer_features_of(flat: DataFrame, as_of_ms: int, horizon=timedelta(days=2), segment_ms: int | None = None) -> DataFrame:
    """:func:`infer_features` over flat ticks that carry their ordering keys."""
    recent = flat.where(F.col("ts_ms") >= F.lit(as_of_ms - _ms(horizon)))
    feats = drop_halo(_back_features(_segmented(recent, before=9, after=0, segment_ms=segment_ms)))
    complete = F.lit(True)
    for c in ("ret_5m_back", "sma_3", "sma_10", "vol_chg"):
        complete = complete & F.col(c).isNotNull()
    return feats.where(complete).select(*FEATURE_COLUMNS)


def rolling_volatility(envelopes: DataFrame, rows: int = 30, segment_ms: int | None = None) -> DataFrame:
    """Sample standard deviation of the last ``rows`` tick log returns (this row included)."""
    h = _segmented(flat_ticks_with_keys(envelopes), before=rows, after=0, segment_ms=segment_ms)
    w = segment_window("symbol")
    frame = w.rowsBetween(-(rows - 1), 0)
    seen = h.withColumn("_prev_close", F.lag("close_24h").over(w))
    with_ret = seen.withColumn("_ret", safe_log_ratio(F.col("close_24h"), F.col("_prev_close")))
    out = with_ret.withColumn(
        "vol_30",
        F.when(F.count("_ret").over(frame) >= 2, F.stddev_samp("_ret").over(frame)),
    )
    return drop_halo(out).select("ts", "symbol", "t_ms", "pos", "close_24h", "vol_30")


def price_jumps(
    envelopes: DataFrame, rows: int = 30, min_rows: int = 10, z: float = 5.0, segment_ms: int | None = None
) -> DataFrame:
    """Ticks whose return exceeds ``z`` standard deviations of the previous ``rows`` returns."""
    h = _segmented(flat_ticks_with_keys(envelopes), before=rows + 1, after=0, segment_ms=segment_ms)
    w = segment_window("symbol")
    seen = h.withColumn("_prev_close", F.lag("close_24h").over(w))
    with_ret = seen.withColumn("ret_5m_back", safe_log_ratio(F.col("close_24h"), F.col("_prev_close")))
    frame = w.rowsBetween(-rows, -1)
    sigma = F.when(F.count("ret_5m_back").over(frame) >= min_rows, F.stddev_samp("ret_5m_back").over(frame))
    scored = drop_halo(with_ret.withColumn("_sigma", sigma))
    return scored.where(
        F.col("ret_5m_back").isNotNull() & (F.col("_sigma") > 0) & (F.abs("ret_5m_back") > F.lit(z) * F.col("_sigma"))
    ).select("ts", "symbol", "t_ms", "pos", "close_24h", "ret_5m_back", (F.col("ret_5m_back") / F.col("_sigma")).alias("z_score"))


def volume_spikes(envelopes: DataFrame, threshold: float = 0.5, segment_ms: int | None = None) -> DataFrame:
    """Ticks whose 24h quote volume rose by more than ``threshold`` (a fraction) over the previous tick."""
    h = _segmented(flat_ticks_with_keys(envelopes), before=1, after=0, segment_ms=segment_ms)
    w = segment_window("symbol")
    prev = F.col("_prev_quote")
    seen = h.withColumn("_prev_quote", F.lag("quote_volume_24h").over(w))
    out = drop_halo(seen.withColumn("vol_chg", safe_div(F.col("quote_volume_24h") - prev, prev)))
    return out.where(F.col("vol_chg") > threshold).select("ts", "symbol", "t_ms", "pos", "quote_volume_24h", "vol_chg")


def ewma_prices(envelopes: DataFrame, span: int = 20, segment_ms: int | None = None) -> DataFrame:
    """Exponentially weighted moving average of close per symbol, ``alpha = 2 / (span + 1)``.

    The first row of a symbol starts the average at its close.  The
    recursion is linear, so it splits exactly over segments of a symbol:
    each segment computes its own average from zero in pandas, a pass over
    the one-row-per-segment summary carries the value each segment starts
    from, and every row adds its decayed share of that carry.  Sorted rows
    pass through pandas in batches, each with many small segments or a part
    of a large one, so memory does not depend on the size of a segment.
    """
    alpha = 2.0 / (span + 1)
    decay = 1.0 - alpha
    flat = written_ticks(envelopes)
    flat = flat.withColumn(SEG, time_segment(F.col("ts_ms"), F.col("t_ms"), _segment_width(flat, segment_ms)))
    ordered = flat.repartition("symbol", SEG).sortWithinPartitions("symbol", SEG, *FLAT_ORDER)

    def local(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_segment, rows_before, value_before = None, 0, 0.0
        for pdf in batches:
            if pdf.empty:
                continue
            symbol, seg, close = pdf["symbol"], pdf[SEG], pdf["close_24h"]
            starts = (symbol.ne(symbol.shift()) | seg.ne(seg.shift(fill_value=0))).to_numpy()
            run, first = starts.cumsum() - 1, np.flatnonzero(starts)
            k = np.arange(len(pdf)) - first[run]
            started = close.groupby(run).ewm(alpha=alpha, adjust=False).mean().to_numpy()
            value = started - np.power(decay, k + 1) * close.to_numpy()[first][run]
            if open_segment == (symbol.iloc[0], seg.iloc[0]):
                going_on = run == 0
                value[going_on] += np.power(decay, k[going_on] + 1) * value_before
                k[going_on] += rows_before
            open_segment, rows_before, value_before = (symbol.iloc[-1], seg.iloc[-1]), k[-1] + 1, value[-1]
            yield pdf.assign(_k=k, _local=value)

    # Only the event time in milliseconds passes through pandas, whose own timestamps end in 2262.
    averaged = ordered.select("ts_ms", "symbol", "t_ms", "pos", "close_24h", SEG).mapInPandas(local, _EWMA_LOCAL)
    folder = run_dir(envelopes.sparkSession, "segment_averages")
    averaged.write.parquet(folder)
    rows = envelopes.sparkSession.read.schema(_EWMA_LOCAL).parquet(folder)
    summary = rows.groupBy("symbol", SEG).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by("_local", "_k").alias("_last"),
        F.min_by("close_24h", "_k").alias("_first"),
    )

    def carry(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(SEG).reset_index(drop=True)
        out = np.empty(len(pdf))
        c = float(pdf["_first"].iloc[0])
        for i, (n, last) in enumerate(zip(pdf["_n"].to_numpy(), pdf["_last"].to_numpy())):
            out[i] = c
            c = decay ** int(n) * c + float(last)
        pdf["_carry"] = out
        return pdf[["symbol", SEG, "_carry"]]

    carries = summary.groupBy("symbol").applyInPandas(carry, _EWMA_CARRY)
    joined = rows.join(carries, ["symbol", SEG])
    ewma = F.pow(F.lit(decay), F.col("_k") + 1) * F.col("_carry") + F.col("_local")
    return joined.select(F.timestamp_millis("ts_ms").alias("ts"), "symbol", "t_ms", "pos", "close_24h", ewma.alias("ewma_20"))


_EWMA_LOCAL = T.StructType(
    [
        T.StructField("ts_ms", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("t_ms", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("close_24h", T.DoubleType()),
        T.StructField(SEG, T.LongType()),
        T.StructField("_k", T.LongType()),
        T.StructField("_local", T.DoubleType()),
    ]
)

_EWMA_CARRY = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField(SEG, T.LongType()), T.StructField("_carry", T.DoubleType())]
)


def label_balance(train: DataFrame) -> DataFrame:
    """Up and down label counts per symbol of the training rows."""
    return train.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("target") == "SUBE", 1)).alias("n_sube"),
        F.count(F.when(F.col("target") == "BAJA", 1)).alias("n_baja"),
    ).withColumn("share_sube", F.col("n_sube") / F.col("n_rows"))


def _moments(df: DataFrame, prefix: str) -> DataFrame:
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in FEATURES])).alias("s")
    ).select("s.*")
    return stacked.groupBy("feature").agg(
        F.count("x").alias(f"{prefix}_n"),
        F.avg("x").alias(f"{prefix}_mean"),
        F.stddev_samp("x").alias(f"{prefix}_std"),
    )


def feature_drift(train: DataFrame, infer: DataFrame) -> DataFrame:
    """Per feature: count, mean and sample deviation in both tables and the standardized mean shift."""
    spark = train.sparkSession
    names = spark.createDataFrame([(f,) for f in FEATURES], "feature string")
    joined = names.join(_moments(train, "train"), "feature", "left").join(_moments(infer, "infer"), "feature", "left")
    return joined.select(
        "feature",
        F.coalesce("train_n", F.lit(0)).alias("train_n"),
        "train_mean",
        "train_std",
        F.coalesce("infer_n", F.lit(0)).alias("infer_n"),
        "infer_mean",
        "infer_std",
        F.when(F.col("train_std") != 0, (F.col("infer_mean") - F.col("train_mean")) / F.col("train_std")).alias("shift"),
    )


_FEATURE_ORDER_SQL = (
    "PARTITION BY symbol ORDER BY ts_ms ASC NULLS FIRST, t_ms ASC NULLS FIRST, pos, close_24h, "
    "quote_volume_24h ASC NULLS FIRST, base_volume_24h ASC NULLS FIRST"
)


def _features_sql(source: str, with_future: bool) -> str:
    future = f", lead(close_24h) OVER ({_FEATURE_ORDER_SQL}) AS _next" if with_future else ""
    return f"""
w AS (
  SELECT *, lag(close_24h) OVER ({_FEATURE_ORDER_SQL}) AS _prev,
         lag(quote_volume_24h) OVER ({_FEATURE_ORDER_SQL}) AS _prev_q,
         avg(close_24h) OVER ({_FEATURE_ORDER_SQL} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS sma_3,
         avg(close_24h) OVER ({_FEATURE_ORDER_SQL} ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS sma_10{future}
  FROM {source}
),
f AS (
  SELECT *,
    CASE WHEN _prev <> 0 AND close_24h / _prev > 0 AND isfinite(close_24h / _prev) THEN ln(close_24h / _prev) END AS ret_5m_back,
    CASE WHEN _prev_q <> 0 AND isfinite((quote_volume_24h - _prev_q) / _prev_q) THEN (quote_volume_24h - _prev_q) / _prev_q END AS vol_chg
    {", CASE WHEN close_24h <> 0 AND _next / close_24h > 0 AND isfinite(_next / close_24h) THEN ln(_next / close_24h) END AS ret_5m_future" if with_future else ""}
  FROM w
)"""


TICK_FEATURES_SQL = "WITH " + FLAT_CTE + "," + _features_sql("flat", True) + """
SELECT epoch_ms(ts_ms) AS ts, symbol, close_24h, base_volume_24h, quote_volume_24h, ret_5m_back, sma_3, sma_10, vol_chg,
       t_ms, pos, ret_5m_future,
       CASE WHEN ret_5m_future > 0.0002 THEN 'SUBE' WHEN ret_5m_future < -0.0002 THEN 'BAJA' END AS target
FROM f"""

TRAIN_FEATURES_SQL = "WITH " + FLAT_CTE + "," + _features_sql("flat", True) + """
SELECT epoch_ms(ts_ms) AS ts, symbol, close_24h, base_volume_24h, quote_volume_24h, ret_5m_back, sma_3, sma_10, vol_chg,
       CASE WHEN ret_5m_future > 0.0002 THEN 'SUBE' ELSE 'BAJA' END AS target
FROM f
WHERE ret_5m_back IS NOT NULL AND sma_3 IS NOT NULL AND sma_10 IS NOT NULL AND vol_chg IS NOT NULL
  AND ret_5m_future IS NOT NULL AND abs(ret_5m_future) > 0.0002"""

INFER_FEATURES_SQL = "WITH " + FLAT_CTE + f""",
recent AS (SELECT * FROM flat WHERE ts_ms >= {AS_OF_SQL} - 172800000),""" + _features_sql("recent", False) + """
SELECT epoch_ms(ts_ms) AS ts, symbol, close_24h, base_volume_24h, quote_volume_24h, ret_5m_back, sma_3, sma_10, vol_chg
FROM f
WHERE ret_5m_back IS NOT NULL AND sma_3 IS NOT NULL AND sma_10 IS NOT NULL AND vol_chg IS NOT NULL"""

LABEL_BALANCE_SQL = "WITH train AS (" + TRAIN_FEATURES_SQL + """)
SELECT symbol, count(*) AS n_rows, count(*) FILTER (WHERE target = 'SUBE') AS n_sube,
       count(*) FILTER (WHERE target = 'BAJA') AS n_baja,
       count(*) FILTER (WHERE target = 'SUBE') / count(*) AS share_sube
FROM train GROUP BY symbol"""

VOLUME_SPIKES_SQL = "WITH " + FLAT_CTE + "," + _features_sql("flat", False) + """
SELECT epoch_ms(ts_ms) AS ts, symbol, t_ms, pos, quote_volume_24h, vol_chg FROM f WHERE vol_chg > 0.5"""

ROLLING_VOLATILITY_SQL = "WITH " + FLAT_CTE + "," + _features_sql("flat", False) + f"""
SELECT epoch_ms(ts_ms) AS ts, symbol, t_ms, pos, close_24h,
       CASE WHEN count(ret_5m_back) OVER ({_FEATURE_ORDER_SQL} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) >= 2
            THEN stddev_samp(ret_5m_back) OVER ({_FEATURE_ORDER_SQL} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS vol_30
FROM f"""
