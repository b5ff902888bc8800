"""Reports against plain Python.  All ticks, records and files are made up for the tests."""

import random

import numpy as np
import pytest

from tickstream.operators import features, lake_reports, movers
from tickstream.schemas import ENVELOPE, LAKE_FILES, TOPIC_RECORDS

T0, STEP = 1709510400000, 300_000


def test_rolling_rankings_equal_a_ranking_at_each_moment(spark):
    rnd = random.Random(6)
    rows = []
    for _ in range(300):
        t = T0 + rnd.randrange(12) * STEP // 2
        rows.append((t, [(rnd.choice("ABCDEFG"), f"{rnd.uniform(1, 2):.3f}", {})], None))
    env = spark.createDataFrame(rows, ENVELOPE)
    last = max(r[0] for r in rows)
    found = {}
    for r in movers.rolling_top_movers(env, T0, last).selectExpr("unix_millis(window_ts) t", "direction", "rank", "symbol", "pct_change", "n_events").collect():
        found.setdefault(r.t, set()).add(tuple(r)[1:])
    marks = range(T0, -(-last // STEP) * STEP + 1, STEP)
    assert set(found) == set(marks)
    for mark in list(marks)[::3]:
        then = movers.top_movers(env.where(f"t_ms <= {mark}"), mark)
        assert found[mark] == {(r.direction, r.rank, r.symbol, r.pct_change, r.n_events) for r in then.collect()}


def test_price_jumps_equal_plain_python(spark):
    rnd, price, closes = random.Random(7), 100.0, []
    for i in range(400):
        price *= np.exp(rnd.gauss(0, 0.001) + (0.05 if i % 90 == 60 else 0))
        closes.append(round(price, 6))
    env = spark.createDataFrame([(T0 + i, [("A", str(c), {"e": str(T0 + i)})], None) for i, c in enumerate(closes)], ENVELOPE)
    returns = np.diff(np.log(closes))
    expected = {}
    for i, r in enumerate(returns):
        before = returns[max(0, i - 30) : i]
        if len(before) >= 10 and abs(r) > 5 * before.std(ddof=1):
            expected[T0 + i + 1] = r / before.std(ddof=1)
    found = {r.t_ms: r.z_score for r in features.price_jumps(env, segment_ms=50).collect()}
    assert len(expected) >= 4 and found == pytest.approx(expected, rel=1e-6)


def test_reconciliation_states(spark):
    topic = {"ok": 1, "missing": 2, "duplicated": 1, "short": 3}
    lake = {"ok": 1, "extra": 1, "duplicated": 2, "short": 1}
    values = [v for v, n in topic.items() for _ in range(n)]
    records = spark.createDataFrame([(i, 0, "t", None, None, bytearray(v.encode())) for i, v in enumerate(values)], TOPIC_RECORDS)
    files = [(f"f/{v}{i}.json", 1, f"{v}\r\n") for v, n in lake.items() for i in range(n)]
    found = lake_reports.reconcile(records, spark.createDataFrame(files, LAKE_FILES)).collect()
    assert {(r.envelope, r.topic_count, r.lake_count) for r in found} == {(v, topic.get(v, 0), lake.get(v, 0)) for v in {*topic, *lake}}
    assert all(r.status == r.envelope for r in found)
