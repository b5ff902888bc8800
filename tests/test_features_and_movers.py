"""Hand-worked feature and mover cases, and segmented windows against one plain window.

All envelopes here are made up for the tests.
"""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickstream.operators import features, movers
from tickstream.operators.features import ewma_prices, infer_features, rolling_volatility, tick_features, train_features
from tickstream.schemas import ENVELOPE

T0 = 1704067200000


def envelopes(spark, ticks):
    """ticks: (t_ms, [(symbol, close, raw dict)])"""
    return spark.createDataFrame([(t, payload, None) for t, payload in ticks], ENVELOPE)


def one_symbol(spark, closes, quotes, symbol="A", start=T0):
    rows = []
    for i, (c, q) in enumerate(zip(closes, quotes)):
        raw = {"e": str(start + i * 1000), "volume": "1", "quantity": str(q)}
        rows.append((start + i * 1000 + 50, [(symbol, str(c), raw)]))
    return envelopes(spark, rows)


FIXTURE_CLOSES = [100, 110, 110.01, 99, 108]
FIXTURE_QUOTES = [1000, 1100, 1100, 1650, 825]


@pytest.mark.parametrize("segment_ms", [1, 2000, 3_600_000])
def test_feature_fixture(spark, segment_ms):
    env = one_symbol(spark, FIXTURE_CLOSES, FIXTURE_QUOTES)
    rows = sorted(tick_features(env, segment_ms=segment_ms).collect(), key=lambda r: r.t_ms)
    assert rows[0].ret_5m_back is None and rows[0].vol_chg is None
    assert rows[1].ret_5m_back == pytest.approx(math.log(1.1))
    assert rows[2].sma_3 == pytest.approx(106.67, abs=1e-9)
    assert rows[3].sma_3 == pytest.approx(106.336667, abs=1e-6)
    assert rows[3].sma_10 == pytest.approx(104.7525)
    assert rows[4].vol_chg == pytest.approx(-0.5)
    assert rows[4].ret_5m_future is None
    assert [r.target for r in rows] == ["SUBE", None, "BAJA", "SUBE", None]
    train = sorted(train_features(env, segment_ms=segment_ms).collect(), key=lambda r: r.ts)
    assert [r.target for r in train] == ["BAJA", "SUBE"]


def test_infer_cuts_before_windows(spark):
    env = one_symbol(spark, FIXTURE_CLOSES, FIXTURE_QUOTES)
    all_rows = infer_features(env, as_of_ms=T0 + 172_800_000)
    assert all_rows.count() == 4
    cut = infer_features(env, as_of_ms=T0 + 2000 + 172_800_000).orderBy("ts").collect()
    assert len(cut) == 2
    assert cut[0].sma_3 == pytest.approx(104.505) and cut[0].sma_10 == pytest.approx(104.505)


def test_zero_and_missing_values(spark):
    env = envelopes(spark, [
        (T0, [("Z", "0", {"e": str(T0), "quantity": "0"})]),
        (T0 + 1, [("Z", "5", {"e": str(T0 + 1), "quantity": "3"})]),
        (T0 + 2, [("Z", "6", {"quantity": "4"})]),
    ])
    rows = {r.t_ms: r for r in tick_features(env).collect()}
    assert rows[T0 + 1].ret_5m_back is None and rows[T0 + 1].vol_chg is None
    assert rows[T0 + 2].ts is None  # missing event time sorts first
    assert rows[T0].sma_3 == 3.0  # the row without event time comes first: mean of 6 and 0
    assert rows[T0].ret_5m_back is None  # ln(0 / 6) is undefined


def test_non_numeric_close_fails(spark):
    env = envelopes(spark, [(T0, [("A", "abc", {"e": str(T0)})])])
    with pytest.raises(Exception):
        features.tick_features(env).collect()


def _random_envelopes(spark, n=400, symbols=("BTCUSDT", "ETHUSDT", "X"), seed=3):
    import random

    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        t = T0 + rnd.randrange(0, 6 * 3_600_000)
        payload = []
        for _ in range(rnd.randrange(1, 4)):
            s = rnd.choice(symbols)
            e = t - rnd.randrange(0, 5000) if rnd.random() > 0.05 else None
            raw = {"quantity": str(rnd.choice([0, 1, 2, 3.5, 10])), "volume": "2"}
            if e is not None:
                raw["e"] = str(e)
            payload.append((s, str(round(rnd.uniform(1, 2), 3)), raw))
        rows.append((t, payload))
        if rnd.random() < 0.05:
            rows.append((t, payload))  # an exact repeat
    return envelopes(spark, rows)


@pytest.mark.parametrize("segment_ms", [60_000, 900_000])
def test_segments_match_one_window(spark, segment_ms):
    env = _random_envelopes(spark)
    cols = ["symbol", "t_ms", "pos", "ret_5m_back", "sma_3", "sma_10", "vol_chg", "ret_5m_future", "target"]

    def key(r):
        return repr(tuple(round(v, 9) if isinstance(v, float) else v for v in r))

    whole = sorted((tuple(r) for r in tick_features(env, segment_ms=1 << 50).select(*cols).collect()), key=key)
    split = sorted((tuple(r) for r in tick_features(env, segment_ms=segment_ms).select(*cols).collect()), key=key)
    assert [key(r) for r in whole] == [key(r) for r in split]
    vol_whole = sorted(key(r) for r in rolling_volatility(env, segment_ms=1 << 50).collect())
    vol_split = sorted(key(r) for r in rolling_volatility(env, segment_ms=segment_ms).collect())
    assert vol_whole == vol_split


def test_ewma_matches_sequential(spark):
    env = _random_envelopes(spark, n=300)
    got = ewma_prices(env, segment_ms=600_000).toPandas()
    flat = tick_features(env, segment_ms=1 << 50).select("symbol", "t_ms", "pos", "ts", "close_24h").toPandas()
    assert len(got) == len(flat)
    # Sequential check: one pandas pass per symbol in the tick order.
    from tickstream.operators.ticks import flat_ticks_with_keys

    keys = flat_ticks_with_keys(env).toPandas().sort_values(
        ["symbol", "ts_ms", "t_ms", "pos", "close_24h", "quote_volume_24h", "base_volume_24h"], na_position="first"
    )
    keys["ref"] = keys.groupby("symbol")["close_24h"].transform(lambda s: s.ewm(alpha=2 / 21, adjust=False).mean())
    want = sorted(zip(keys["symbol"], keys["t_ms"], keys["pos"], keys["ref"].round(9)))
    have = sorted(zip(got["symbol"], got["t_ms"], got["pos"], got["ewma_20"].round(9)))
    assert have == want


def test_movers_fixture(spark):
    env = envelopes(spark, [
        (T0, [("A", "100", {}), ("B", "50", {}), ("C", "7", {}), ("D", "0", {})]),
        (T0 + 1000, [("A", "110", {}), ("B", "45", {}), ("D", "5", {})]),
    ])
    rows = movers.top_movers(env, as_of_ms=T0 + 2000, k=4).collect()
    up = {r.symbol: r.rank for r in rows if r.direction == "up"}
    down = {r.symbol: r.rank for r in rows if r.direction == "down"}
    assert up == {"A": 1, "C": 2, "B": 3, "D": 4}
    assert down == {"B": 1, "C": 2, "A": 3, "D": 4}
    assert movers.top_movers(env, as_of_ms=T0 + 10_000_000).count() == 0


def test_time_bounds(spark):
    from tickstream.operators import prices

    as_of, lookback = T0 + 600_000, 600_000
    cutoff = as_of - lookback
    times = [cutoff - 1, cutoff, as_of, as_of + 1]
    env = envelopes(spark, [(t, [("A", "1", {"e": str(t)})]) for t in times] + [(None, [("A", "1", {})])])
    p4 = sorted(r.ts for r in prices.recent_prices(env, as_of, n=10).collect())
    assert len(p4) == 2
    p5 = movers.symbol_window_stats(env, as_of).collect()[0].n_events
    assert p5 == 3
    p6 = prices.recent_minute_prices(env, as_of, lookback=lookback)
    assert p6.count() >= 1
