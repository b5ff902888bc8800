"""Streams that keep sums by day, and samples by row address.  All ticks are made up for the tests."""

import random

from tests.compare import normalize
from tickstream.operators import ticks
from tickstream.schemas import ENVELOPE

T0 = 1709510400000


def some_envelopes(spark, seed, n=200):
    rnd, rows = random.Random(seed), []
    for _ in range(n):
        payload = [(rnd.choice(["A", "B", "C", None]), rnd.choice(["1", "2.5", "0", "7", None]), {}) for _ in range(rnd.randint(0, 3))]
        rows.append((rnd.choice([T0 + rnd.randrange(3 * 86_400) * 1000 // 7 * 7, None, T0]), payload, None))
    return spark.createDataFrame(rows, ENVELOPE)


def movers_in_plain_python(rows, width=600_000):
    windows = {}
    for r in rows:
        for pos, t in enumerate(r.payload or []):
            if r.t_ms is not None:
                close = (t.close is not None, float(t.close or 0))
                windows.setdefault(r.t_ms // width, {}).setdefault(t.symbol, []).append((r.t_ms, pos, close))
    out = set()
    for window, symbols in windows.items():
        found = []
        for symbol, ts in symbols.items():
            (_, _, (a_set, a)), (_, _, (b_set, b)) = min(ts), max(ts)
            found.append((symbol, (b - a) / a * 100 if a_set and b_set and a else None, len(ts)))
        for direction, sign in (("up", -1), ("down", 1)):
            order = sorted(found, key=lambda f: (f[1] is None, sign * (f[1] or 0), f[0] or ""))
            out |= {((window + 1) * width, direction, i, s, p and round(p, 9), n) for i, (s, p, n) in enumerate(order[:5], 1)}
    return out


def test_a_sample_does_not_depend_on_file_splits(spark, scratch_dir):
    path = f"{scratch_dir}/envelopes"
    some_envelopes(spark, 9, 4000).repartition(3).write.option("parquet.block.size", 4096).parquet(path)
    all_ticks = normalize(ticks.flat_ticks(spark.read.parquet(path)).collect())
    samples = []
    for size in ("128m", "2k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        samples.append(normalize(ticks.sample_ticks(spark.read.parquet(path), 0.25, 1).collect()))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert samples[0] == samples[1] != normalize(ticks.sample_ticks(spark.read.parquet(path), 0.25, 2).collect())
    assert abs(len(samples[0]) - 0.25 * len(all_ticks)) < 4 * (0.25 * 0.75 * len(all_ticks)) ** 0.5
