"""Lake replay, mending, recovery and compaction.  All frames, records and files are made up for the tests."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tickstream.operators import cleaning, compaction, history, mending, recovery
from tickstream.schemas import ENVELOPE, LAKE_FILES, TOPIC_RECORDS

T0, STEP = 1709510400000, 300_000


def envelope(t_ms, *ticks):
    return json.dumps({"t_ms": t_ms, "payload": [{"symbol": s, "close": c, "raw": {}} for s, c in ticks]})


def random_lake(spark, n=150):
    rnd, rows = random.Random(3), [("raw/a.txt", T0 - 10 * STEP, "note"), ("raw/b.json", T0 + 7 * STEP, "")]
    for i in range(n):
        t = T0 + rnd.randrange(60) * STEP // 2 if i % 9 else None
        written = (t or T0) + rnd.choice([0, 100, STEP, 7 * STEP, -2 * STEP])
        ticks = [(rnd.choice(["A", "B", "C", "D", None]), rnd.choice(["1", "2.5", "3", "0", None])) for _ in range(rnd.randint(0, 3))]
        rows.append((f"raw/x/{i}.json", written, envelope(t, *ticks) + rnd.choice(["\n", "\r\n", "\nnot json\n", ""])))
    return spark.createDataFrame(rows, LAKE_FILES)


def test_refresh_history_equals_a_replay(spark):
    objects = random_lake(spark)
    files = [r for r in objects.collect() if r.object_path.endswith(".json")]
    marks = history.marks(objects)
    up = lambda ms: -(-ms // STEP) * STEP
    low, high = up(min(r.written_ms for r in files)), up(max(r.written_ms for r in files))
    arrived = history.arrived_envelopes(objects)
    movers = history.window_movers(arrived, high)
    found = {int(r.ms): r for r in history.refresh_history(arrived, marks, movers).withColumn("ms", F.unix_millis("cycle_ts")).collect()}
    assert sorted(found) == list(range(low, high + 1, STEP))
    stats = {(r.mark_ms, r.symbol): (r.pct_change, r.n_events) for r in movers.collect()}
    before = expected_stats = 0
    for mark in sorted(found):
        table = [json.loads(line) for r in files if r.written_ms <= mark for line in r.body.split("\n") if line.startswith("{")]
        newest = max((e["t_ms"] for e in table if e["t_ms"] is not None), default=None)
        window = {}
        for e in table:
            if e["t_ms"] is not None and e["t_ms"] >= mark - 2 * STEP:
                for pos, t in enumerate(e["payload"]):
                    close = None if t["close"] is None else float(t["close"])
                    window.setdefault(t["symbol"], []).append((e["t_ms"], pos, close is not None, close or 0.0))
        row = found[mark]
        assert (row.envelopes, row.new_envelopes, row.ranked_symbols) == (len(table), len(table) - before, len(window))
        assert row.stale_seconds == (None if newest is None else (mark - newest) / 1000)
        for symbol, ticks in window.items():
            first, last = min(ticks), max(ticks)
            change = (last[3] - first[3]) / first[3] * 100 if first[2] and last[2] and first[3] else None
            assert stats[mark, symbol] == (pytest.approx(change), len(ticks))
        before, expected_stats = len(table), expected_stats + len(window)
    assert len(stats) == expected_stats
    ranked = history.rankings_history(movers).groupBy("window_ts", "direction").count()
    assert ranked.agg(F.max("count")).first()[0] <= 5


def test_mending_a_lake_twice_changes_nothing(spark, scratch_dir):
    both, old, new, odd = envelope(T0, ("A", "1")), envelope(T0 + 1, ("B", "1")), envelope(T0 + STEP, ("C", "1")), envelope(None, ("D", "1"))
    split = new.replace(", ", ",\r\n ")
    values = [both, both, split, odd, "[1]", "junk", None]
    records = spark.createDataFrame([(i, 0, "t", None, None, None if v is None else bytearray(v.encode())) for i, v in enumerate(values)], TOPIC_RECORDS)
    objects = spark.createDataFrame([
        ("raw/late/2.json", 9, both + "\n"), ("raw/first/3.json", 5, f"{both}\r\n{old}\n{old[:20]}\n"), ("raw/z/1.json", 5, both), ("raw/note.md", 1, both),
    ], LAKE_FILES)
    mending.write_mended_lake(records, objects, f"{scratch_dir}/one")
    once = {tuple(r) for r in spark.read.parquet(f"{scratch_dir}/one/envelopes").collect()}
    assert once == {
        (both, "raw/first", "kept"), (old, "raw/first", "kept"), (split.replace("\r\n", ""), "raw/ticker_stream/2024/03/03/19/05", "relanded"), (odd, None, "relanded"),
    }
    assert [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/one/damaged").collect()] == [("raw/first/3.json", 3, old[:20])]
    assert sorted(r.value for r in spark.read.parquet(f"{scratch_dir}/one/refused").collect()) == ["[1]", "junk"]
    mended = mending.as_objects(spark, f"{scratch_dir}/one")
    assert {r.object_path for r in mended.collect() if not r.object_path.endswith(".json")} == {"raw/note.md"}
    twice = {tuple(r) for r in mending.mended_lake(records, mended).collect()}
    assert twice == {(text, folder or mending.ROOT_FOLDER, "kept") for text, folder, _ in once}


def test_prices_with_a_line_break_are_rejected(spark):
    env = spark.createDataFrame([(T0, [("A", "1.5\n", {"e": str(T0)}), ("B", "1.5", {"e": f"{T0}\n"}), ("C", "1.5", {"e": str(T0)})], None)], ENVELOPE)
    assert {r.symbol: r.reason for r in cleaning.judge_ticks(env).collect()} == {"A": "no valid price", "B": "no plausible event time", "C": None}
