"""Values at the edge of what the feed may hold; all rows are made up for the tests."""

from pyspark.sql import functions as F

from tickstream.functions.json_text import is_single_value, parse_single_value, quote_bare_numbers
from tickstream.operators import activity, features, lake_reports, movers
from tickstream.operators.graph import connected_components
from tickstream.operators.frames import frame_quality_report
from tickstream.schemas import ENVELOPE, FEED_FRAMES, LAKE_FILES


def envelope(t_ms, *ticks):
    return (t_ms, [(s, c, {"e": str(e)}) for s, c, e in ticks], None)


def test_number_as_key_is_no_json(spark):
    texts = ['[{1:"x"}]', '[{"a":1, "b":[2,-3.50]}]', '[{12 : 1}]']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(is_single_value(parse_single_value(quote_bare_numbers(F.col("t")), "array<map<string,string>>")).alias("ok")).collect()
    assert [r.ok for r in got] == [False, True, False]


def test_ewma_keeps_far_event_times(spark):
    far = [-62135596800000, 10413792000000, 253402300799000]
    env = spark.createDataFrame([envelope(i, ("A", "2.0", e)) for i, e in enumerate(far)], ENVELOPE)
    got = features.ewma_prices(env).select(F.unix_millis("ts").alias("ms"), "ewma_20").collect()
    assert sorted(r.ms for r in got) == far
    assert all(abs(r.ewma_20 - 2.0) < 1e-12 for r in got)


def test_latency_counts_ticks_without_receipt(spark):
    env = spark.createDataFrame([envelope(None, ("A", "1", 1000)), envelope(1500, ("A", "1", 1000)), envelope(None, ("B", "1", 1000))], ENVELOPE)
    got = {r.symbol: r for r in activity.ingest_latency(env).collect()}
    assert (got["A"].n_ticks, got["A"].p50_ms, got["A"].max_ms) == (2, 500, 500)
    assert (got["B"].n_ticks, got["B"].p50_ms) == (1, None)
    assert {r.symbol: (r.n_ticks, r.p50_ms) for r in activity.approx_latency_quantiles(env).collect()} == {"A": (2, 500), "B": (1, None)}


def test_first_and_last_price_with_huge_times_and_ties(spark):
    t = 9_300_000_000_000
    env = spark.createDataFrame([envelope(t, ("A", "3", 1)), envelope(t, ("A", "2", 1)), envelope(t - 1, ("A", "1", 1))], ENVELOPE)
    row = movers.symbol_window_stats(env, t).first()
    assert (row.first_price, row.last_price, row.n_events) == (1.0, 3.0, 3)


def test_folders_that_are_no_date(spark):
    rows = [("raw/t/2024/13/45/00/00/a.json", 10**13, "x"), ("raw/t/2024/03/04/14/05/b.json", 10**13, "x")]
    got = lake_reports.late_files(spark.createDataFrame(rows, LAKE_FILES)).collect()
    assert [r.object_path for r in got] == [rows[1][0]]


def test_components_of_a_long_chain(spark):
    edges = spark.range(300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    nodes = spark.range(303).select(F.col("id").alias("node"))
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {i: 0 if i <= 300 else i for i in range(303)}


def test_frame_quality_counts_replays_across_days(spark):
    """Made-up frames: one text sent three times over two days, an empty array, and junk."""
    day = 86_400_000
    good = '[{"s":"A","c":"1","E":1},{"s":"B"}]'
    rows = [(1, 0, good), (2, 5, good), (3, day, good), (4, day, "[]"), (5, day, "junk")]
    got = frame_quality_report(spark.createDataFrame(rows, FEED_FRAMES)).orderBy("day").drop("day").collect()
    # frames, malformed, empty, replayed, tickers, no_symbol, no_close, no_event_time
    assert [tuple(r) for r in got] == [(2, 0, 0, 1, 4, 0, 2, 2), (3, 1, 1, 1, 2, 0, 1, 1)]
