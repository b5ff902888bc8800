"""Price alerts and the movers backtest against plain Python.  All ticks are made up for the tests."""

import random
from datetime import datetime, timezone

import numpy as np
import pytest

from tickstream.operators import alerts, backtest
from tickstream.schemas import ENVELOPE

T0 = 1709510400000
STEP = 300_000


def random_walks(spark, n=1500, seed=1, drift=0.0):
    """Ticks out of order, with ties in time, repeats, missing values and an outage of BTCUSDT."""
    rnd, price, rows = random.Random(seed), {}, []
    for i in range(n):
        t = T0 + rnd.choice([i * 4000, i // 10 * 40_000, i // 75 * STEP])
        payload = []
        for _ in range(rnd.randint(0, 3)):
            s = rnd.choice(["BTCUSDT", "BTCUSDT", "A", "B", "C", "D", "E", "F", "a", None])
            if s == "BTCUSDT" and n / 3 < i < n / 2:
                continue
            price[s] = price.get(s, 10.0) * (1 + rnd.gauss(drift, 0.02))
            payload.append((s, rnd.choice([f"{price[s]:.4f}"] * 8 + ["0", "-1", None, "10"]), {}))
        rows.append((rnd.choice([t] * 20 + [None]), rnd.choice([payload] * 20 + [None]), None))
    rows += rows[::50]
    rnd.shuffle(rows)
    return spark.createDataFrame(rows, ENVELOPE)


def ticks_by_symbol(env):
    found = {}
    for r in env.collect():
        for pos, t in enumerate(r.payload or []):
            if r.t_ms is not None and t.symbol is not None and t.close is not None and float(t.close) > 0:
                found.setdefault(t.symbol, set()).add((r.t_ms, pos, float(t.close)))
    return {s: sorted(v) for s, v in found.items()}


def utc(ms):
    return datetime.fromtimestamp(ms / 1000, timezone.utc).replace(tzinfo=None)


@pytest.mark.parametrize("drift", [0.0, 0.01])
def test_alerts_do_not_depend_on_segments(spark, drift):
    env = random_walks(spark, drift=drift)
    expected = set()
    for symbol, ticks in ticks_by_symbol(env).items():
        base, number = ticks[0][2], 0
        for t, _, close in ticks[1:]:
            if abs(close / base - 1) >= 0.05:
                number += 1
                expected.add((symbol, number, t, base, close, (close / base - 1) * 100))
                base = close
    assert len(expected) > 100
    to_ms = lambda ts: round(ts.replace(tzinfo=timezone.utc).timestamp() * 1000)
    for width in (None, 1000, 60_000, 3_000_000):
        found = alerts.price_alerts(env, segment_ms=width).selectExpr("symbol", "alert_no", "unix_millis(alert_ts) t", "base_price", "price", "change_pct").collect()
        assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_segment_table_gives_the_last_alert_for_any_base():
    rng = np.random.default_rng(2)
    for _ in range(100):
        close = np.exp(np.cumsum(rng.normal(0, 0.03, rng.integers(1, 80))))
        table = alerts.segment_table(close, 0.05)
        for base in [None, *np.exp(rng.normal(0, 0.2, 20))]:
            last = close[0] if base is None else base
            for x in close:
                if abs(x / last - 1) >= 0.05:
                    last = x
            assert alerts.base_after(base, table, 0.05) == last


def test_backtest_equals_plain_python(spark):
    env = random_walks(spark)
    ticks = ticks_by_symbol(env)
    last_until = lambda symbol, t: next((c for u, _, c in reversed(ticks[symbol]) if u <= t), None)
    end = max(t[-1][0] for t in ticks.values()) + 3 * STEP
    expected, value = [], 1.0
    for mark in range(T0 - T0 % STEP, end, STEP):
        gains = []
        for symbol, rows in ticks.items():
            window = [c for t, _, c in rows if mark - 2 * STEP <= t <= mark]
            if window:
                gains.append((-(window[-1] - window[0]) / window[0], symbol, window[-1]))
        bought = sorted(gains)[:5]
        if bought:
            r = sum(last_until(s, mark + STEP) / price - 1 for _, s, price in bought) / len(bought)
            value *= 1 + r
            btc = last_until("BTCUSDT", mark + STEP)
            expected.append((utc(mark), len(bought), r, value, btc and btc / ticks["BTCUSDT"][0][2]))
    found = backtest.movers_backtest(env).orderBy("mark_ts").collect()
    assert len(found) == len(expected) > 15
    for row, other in zip(found, expected):
        assert tuple(row)[:2] == other[:2] and tuple(row)[2:] == pytest.approx(other[2:], abs=1e-12)


def test_no_ticks(spark):
    empty = spark.createDataFrame([], ENVELOPE)
    assert alerts.price_alerts(empty).collect() == backtest.movers_backtest(empty).collect() == []
