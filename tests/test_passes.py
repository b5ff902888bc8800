"""How often jobs unpack the envelopes, and how they deal out their work.  All ticks are made up for the tests."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tickstream.functions.numeric import safe_div, safe_log_ratio
from tickstream.operators import candles, features
from tickstream.plans import jobs
from tickstream.schemas import ENVELOPE

T0 = 1709510400000


@pytest.fixture()
def counted(spark):
    """Envelopes of three days, the number of them, and a counter of those that were read."""
    rnd, rows = random.Random(3), []
    for m in range(300):
        t = T0 + (m // 100 * 1440 + m % 100) * 60_000
        raw = lambda: {"e": str(t), "quantity": str(rnd.randint(1, 99))}
        rows.append((t, [(s, str(math.exp(rnd.gauss(0, 0.1))), raw()) for s in ("BTCUSDT", "AUSDT", "BUSDT")], None))
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return spark.createDataFrame(rows, ENVELOPE).mapInArrow(count, ENVELOPE), len(rows), seen


def test_averages_take_one_pass_and_run_on_across_batches(spark, counted):
    envelopes, n, seen = counted
    whole = {(r.symbol, r.t_ms): r.ewma_20 for r in features.ewma_prices(envelopes).collect()}
    assert seen.value == n and len(whole) == 3 * n
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        parts = {(r.symbol, r.t_ms): r.ewma_20 for r in features.ewma_prices(envelopes).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert parts == pytest.approx(whole, rel=1e-12)


def test_the_direction_model_is_trained_in_one_pass(spark, counted, monkeypatch):
    envelopes, n, seen = counted
    monkeypatch.setattr(jobs, "_envelopes", lambda *_: envelopes)
    assert jobs.direction_model_train(spark, "").count() > 0
    assert seen.value == n


def test_direction_scores_take_one_pass_and_the_newest_receipt(spark, counted, monkeypatch):
    envelopes, n, seen = counted
    monkeypatch.setattr(jobs, "_envelopes", lambda *_: envelopes)
    assert jobs.direction_model_score(spark, "").count() > 0
    assert seen.value == 2 * n


def test_one_long_silence_is_filled_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(candles, "FILLED_PER_TASK", 10_000)
    rows = [(t, [("AUSDT", "1", {"e": str(t)})], None) for t in (T0, T0 + 100_000 * 60_000)]
    grid = candles.minute_price_grid(spark.createDataFrame(rows, ENVELOPE)).where("filled")
    sizes = [r["count"] for r in grid.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 99_999 and max(sizes) < 30_000


def test_each_window_of_the_features_is_evaluated_once(spark, capsys):
    features.tick_features(spark.createDataFrame([(T0, [("AUSDT", "1", {"e": str(T0)})], None)], ENVELOPE)).explain()
    plan = capsys.readouterr().out
    assert [plan.count(f"{f}#") for f in ("lag(close_24h", "lag(quote_volume_24h", "lead(close_24h", "avg(close_24h")] == [1, 1, 1, 2]


def test_guarded_ratios(spark):
    inf, nan = float("inf"), float("nan")
    pairs = [(2.0, 1.0), (0.0, 1.0), (-1.0, 1.0), (1.0, 0.0), (inf, 1.0), (nan, 1.0), (1.0, nan), (1.0, inf), (None, 1.0), (1e300, 1e-300)]
    rows = spark.createDataFrame(pairs, "a double, b double").select(safe_div(F.col("a"), F.col("b")), safe_log_ratio(F.col("a"), F.col("b")))
    assert [tuple(r) for r in rows.collect()] == [(2.0, math.log(2.0)), (0.0, None), (-1.0, None), *[(None, None)] * 4, (0.0, None), *[(None, None)] * 2]
