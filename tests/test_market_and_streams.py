"""Market statistics against brute force, graph components, sketches and stream restarts.

All ticks here are made up for the tests.
"""

import math
import random

import numpy as np
import pandas as pd
import pytest

from tickstream.operators import activity
from tickstream.operators.graph import connected_components
from tickstream.schemas import ENVELOPE, FEED_FRAMES

T0 = 1704067200000


def minute_envelopes(spark, n_minutes=90, symbols=("BTCUSDT", "AUSDT", "ABTC", "BUSDT", "BUSD"), seed=5):
    rnd = random.Random(seed)
    price = {s: 100.0 for s in symbols}
    rows = []
    for m in range(n_minutes):
        payload = []
        common = rnd.gauss(0, 0.01)
        for s in symbols:
            if rnd.random() < 0.9:
                price[s] *= math.exp(common * (1.0 if s != "BUSDT" else -1.0) + rnd.gauss(0, 0.003))
                e = T0 + m * 60_000 + rnd.randrange(0, 59_000)
                payload.append((s, f"{price[s]:.6f}", {"e": str(e)}))
        rows.append((T0 + m * 60_000 + 59_500, payload, None))
    return spark.createDataFrame(rows, ENVELOPE)


def brute_force_returns(env_rows):
    closes = {}
    for r in env_rows:
        for t in r.payload:
            minute = int(t.raw["e"]) // 60_000
            closes[(t.symbol, minute)] = float(t.close)  # one tick per symbol and minute here
    rets = {}
    for (s, m), c in closes.items():
        p = closes.get((s, m - 1))
        if p and p > 0 and c > 0:
            rets.setdefault(s, {})[m] = math.log(c / p)
    return rets


def test_components(spark):
    nodes = spark.createDataFrame([(n,) for n in "abcdef"], "node string")
    edges = spark.createDataFrame([("a", "b"), ("c", "b"), ("d", "e")], "src string, dst string")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "f": "f"}


def test_heavy_hitters_and_distinct(spark):
    env = minute_envelopes(spark)
    hh = {r.symbol for r in activity.heavy_hitter_symbols(env, share=0.01).collect()}
    assert hh == {"BTCUSDT", "AUSDT", "ABTC", "BUSDT", "BUSD"}
    est = activity.approx_distinct_symbols(env).collect()
    assert all(abs(r.symbols_est - 5) <= 0.25 for r in est)


def _frames_file(spark, folder, lo, hi):
    rows = [(i, T0 + i, '[{"s":"S%d","c":"1"}]' % i if i % 7 else "junk") for i in range(lo, hi)]
    spark.createDataFrame(rows, FEED_FRAMES).coalesce(1).write.parquet(f"{folder}/part-{lo}")
