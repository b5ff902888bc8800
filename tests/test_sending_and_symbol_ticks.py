"""Sending records with errors, and reading one symbol from a sorted tick table.  All values are made up for the tests."""

import os

from tests.compare import normalize
from tests.test_incremental_streams import some_envelopes
from tickstream.operators import prices


class StandIn:
    """A producer that keeps each value in a file, and refuses some at once and some later."""

    def __init__(self, folder):
        self.folder = folder

    def send(self, name, value):
        number = int(value)
        if number % 10 == 3:
            raise ValueError("too large")
        if number % 10 != 7:
            with open(f"{self.folder}/{name}-{number}", "wb") as out:
                out.write(value)
        return Outcome(number)

    def flush(self):
        pass


class Outcome:
    def __init__(self, number):
        self.number = number

    def get(self):
        if self.number % 10 == 7:
            raise TimeoutError("no answer")


def test_one_symbol_is_read_from_the_sorted_table(spark, scratch_dir):
    env = some_envelopes(spark, 2)
    path = f"{scratch_dir}/ticks"
    prices.write_symbol_ticks(env, path)
    table = spark.read.parquet(path)
    assert normalize(prices.minute_stats_of_ticks(table, "A").collect()) == normalize(prices.symbol_minute_stats(env, "A").collect())
    last = lambda df: [(r.ts, r.symbol) for r in df.collect()]
    assert last(prices.ohlcv_of_ticks(table, "B", 20)) == last(prices.symbol_ohlcv(env, "B", 20))
    plan = prices.minute_stats_of_ticks(table, "A")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(symbol,A)" in plan
