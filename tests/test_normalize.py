"""Frame normalization and quarantine on hand-written frames (all made up for the tests)."""

import pytest

from tickstream.operators.frames import frame_quality_report

GOOD = '[{"e":"24hrMiniTicker","E":1704067200000,"s":"BTCUSDT","c":"100.5","o":"99","h":"101","l":"98","v":"10","q":"1005"}]'

CASES = [
    (GOOD, [("BTCUSDT", "100.5", {"event_time": "24hrMiniTicker", "e": "1704067200000", "open": "99", "high": "101",
                                   "low": "98", "volume": "10", "quantity": "1005"})], None),
    ('[{"s":"A"}]', [("A", None, {})], None),
    ('[{"s":"A","c":"1","Q":"7"}]', [("A", "1", {"q": "7"})], None),
    ('[{"s":"A","c":"1","Z":"1","z":"2"}]', [("A", "1", {"z": "2"})], None),
    ('[{"s":"A","s":"B","c":0.00002028}]', [("B", "0.00002028", {})], None),
    ('[{"s":"A","c":1.50,"E":17}]', [("A", "1.50", {"e": "17"})], None),
    ("[]", [], None),
    ("{}", [], None),
    ('""', [], None),
    (" [ ] ", [], None),
    ("oops", None, "not_json"),
    ("", None, "not_json"),
    ("null", None, "not_array"),
    ('{"s":"A"}', None, "not_array"),
    ("[1]", None, "bad_element"),
    ("[null]", None, "bad_element"),
    ("[{'s':'A'}]", None, "not_json"),
    ('[{"s":"A","c":"1"},1]', None, "bad_element"),
    ('[{"s":"A"}] {"result":null,"id":1}', None, "not_json"),
    ('[{"s":"A"}]]', None, "not_json"),
    ('[{"s":"A","c":"1"', None, "not_json"),
    ('"abc"', None, "not_array"),
    ("[[]]", None, "bad_element"),
]


@pytest.fixture()
def frames(spark):
    rows = [(i, 1704067200050 + i, m) for i, (m, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "frame_seq bigint, received_ms bigint, message string")


def test_quality_counts(spark, frames):
    replay = spark.createDataFrame([(100, 1704067300000, GOOD)], frames.schema)
    report = frame_quality_report(frames.unionByName(replay)).collect()
    assert len(report) == 1
    r = report[0]
    assert r.frames == len(CASES) + 1
    assert r.malformed == sum(1 for _, p, _ in CASES if p is None)
    assert r.empty == 4
    assert r.replayed == 1
    assert r.no_event_time == sum(1 for m, p, _ in CASES if p is not None for _ in p if '"E"' not in m) + 0
