"""The merged tick history and the restored topic against plain Python.  All small inputs are made up for the tests."""

import re
from collections import defaultdict

import pytest

from tests.compare import normalize
from tickstream.operators import captures, cleaning, restoring
from tickstream.plans import jobs
from tickstream.schemas import ENVELOPE, LAKE_FILES

T0 = 1709510400000


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merged_history_holds_the_clean_ticks_of_every_capture(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    merged = {(r.symbol, r.ts): r for r in jobs.merge_captures(spark, data_dir).collect()}
    sources = {"in_frames": jobs.ingest_frames, "in_topic": jobs.decode_topic_records, "in_lake": jobs.read_lake, "in_table": jobs._envelopes}
    ticks = defaultdict(list)
    for flag, read in sources.items():
        judged = cleaning.judge_ticks(read(spark, data_dir)).where("reason IS NULL")
        for r in judged.selectExpr("clean_symbol", "timestamp_millis(event_ms)", "t_ms", "pos", "price", "timestamp_millis(t_ms) AS received").collect():
            ticks[r[0], r[1]].append((r.t_ms, r.pos, r.price, r.received, flag))
    assert merged.keys() == ticks.keys()
    for key, found in ticks.items():
        r = merged[key]
        assert r.close == max(found)[2] and r.first_received == min(found)[3] and r.n_prices == len({f[2] for f in found})
        assert {f for f in sources if r[f]} == {f[4] for f in found}


def test_disagreeing_captures_and_rejected_ticks(spark):
    env = lambda *rows: spark.createDataFrame([(t, [(s, c, {"e": str(T0)})], None) for t, s, c in rows], ENVELOPE)
    judged = captures.judged_captures({"a": env((T0 + 5, " btcusdt", "1.50"), (T0 + 5, "BTCUSDT", "1.5"), (T0, "X", "none")), "b": env((T0 + 9, "BTCUSDT", "2"))})
    assert [tuple(r) for r in judged.where("reason IS NOT NULL").select("source", "symbol", "close").collect()] == [("a", "X", "none")]
    row = captures.merged_history(judged, ["a", "b"]).collect()
    assert len(row) == 1 and (row[0].symbol, row[0].close, row[0].in_a, row[0].in_b, row[0].n_prices) == ("BTCUSDT", 2.0, True, True, 2)


def restored_in_python(rows, decodable):
    files = defaultdict(list)
    for path, written, line_no, line in rows:
        files[path.rsplit("/", 1)[-1], path, written].append((line_no, line))
    best = {}
    for (name, path, written), lines in files.items():
        kept = sorted((n, x) for n, x in lines if (path, n) in decodable)
        best[name] = min(best.get(name, (1, 0, "", [])), (-len(kept), written, path, kept))
    out = []
    for name, (_, _, path, kept) in best.items():
        found = re.search(r"\+(\d+)\.json$", name)
        old = int(found[1]) if found and int(found[1]) < 1 << 63 else None
        out += [((old is None, old or 0, name, n), (text, old, path, n)) for n, text in kept]
    return [(i, *row) for i, (_, row) in enumerate(sorted(out))]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_topic_is_restored_in_its_old_order(spark, data_root, scale):
    lines = restoring.landed_lines(jobs._lake_files(spark, f"{data_root}/{scale}")).collect()
    decodable = {(r.object_path, r.line_no) for r in lines if r.decodable}
    want = restored_in_python([(r.object_path, r.written_ms, r.line_no, r.line) for r in lines], decodable)
    got = jobs.restore_topic(spark, f"{data_root}/{scale}")
    assert got.columns == ["record_offset", "record_value", "old_offset", "object_path", "line_no"]
    assert normalize(got.collect()) == normalize(want) and len(want) > 10


def test_landing_again_changes_nothing_and_gaps_are_reported(spark, scratch_dir):
    good = '{"t_ms": 1, "payload": []}'
    objects = [
        ("raw/a/t+0+0000000002.json", 5, f"{good}\r\nbroken\n{good}\n"),
        ("raw/b/t+0+0000000002.json", 9, f"{good}\r\nbroken\n{good}\n"),
        ("raw/a/t+0+0000000009.json", 5, f"{good}\n"),
        ("raw/a/t+0+99999999999999999999.json", 5, f"{good}\n"),
        ("raw/a/other.json", 5, f"{good}\n"),
        ("raw/a/empty+0+7.json", 5, ""),
    ]
    lines = restoring.landed_lines(spark.createDataFrame(objects, LAKE_FILES))
    counting = restoring.counting_objects(lines)
    restoring.write_in_order(lines, counting, f"{scratch_dir}/records")
    found = restoring.numbered(spark.read.parquet(f"{scratch_dir}/records")).orderBy("record_offset").collect()
    assert [(r.record_offset, r.old_offset, r.object_path[4:9], r.line_no) for r in found] == [
        (0, 2, "a/t+0", 1), (1, 2, "a/t+0", 3), (2, 9, "a/t+0", 1), (3, None, "a/oth", 1), (4, None, "a/t+0", 1)
    ]
    for block in (1, 4, 1_000_000):
        assert sorted(map(tuple, restoring.missing_offsets(counting, block).collect())) == [(0, 1), (5, 8)]


class Appender:
    """A stand-in for a producer, which adds each value to the end of a file."""

    def __init__(self, path):
        self.path = path

    def send(self, name, value):
        with open(self.path, "ab") as out:
            out.write(value + b"\n")
        return self

    def get(self):
        return None

    def flush(self):
        pass


def test_records_are_sent_in_their_order(spark, scratch_dir):
    path = f"{scratch_dir}/topic"
    records = spark.range(60).selectExpr("id AS record_offset", "CAST(id AS string) AS record_value", "CAST(id DIV 25 AS int) AS part").repartition(7)
    Appender.__module__ = "__main__"  # so that the class travels to the tasks by value
    restoring.send_in_order(records, lambda: Appender(path), f"{scratch_dir}/refused")
    with open(path) as sent:
        assert [int(line) for line in sent] == list(range(60))
