"""Day tables, and the training table kept up to date piece by piece.  All ticks are made up for the tests."""

import os
import random

from tests.compare import normalize
from tickstream.operators import features, upkeep
from tickstream.schemas import ENVELOPE
from tickstream.sources import daytable

DAY = 86_400_000
T0 = 1709510400000


def envelopes(spark, rows):
    return spark.createDataFrame([(t + 100 if t else None, [(s, f"{c:.3f}", {"e": str(e), "quantity": str(q)} if e is not None else {"quantity": "5"})], None) for t, s, c, e, q in rows], ENVELOPE)


def random_rows(rnd, n, days):
    out = []
    for _ in range(n):
        e = T0 + rnd.choice(days) * DAY + rnd.randrange(DAY // 1000) * 1000
        s = rnd.choice(["A", "A", "A", "B", "C", "D"])
        out.append((e, s, rnd.uniform(1, 2), rnd.choice([e] * 30 + [None]), rnd.randint(1, 9)))
    return out


def files(root):
    return {os.path.join(f, n) for f, _, names in os.walk(root) for n in names if n.endswith(".parquet")}


def test_merged_table_equals_a_full_rebuild(spark, scratch_dir):
    rnd = random.Random(4)
    parts = [random_rows(rnd, 150, range(12)), random_rows(rnd, 12, [12, 13]), [], random_rows(rnd, 3, [5]), [(T0 + 40 * DAY, "E", 1.0, T0, 1)], random_rows(rnd, 40, range(3, 20))]
    seen = []
    for part in parts:
        before = files(f"{scratch_dir}/rows/rows")
        days = upkeep.merge_envelopes(spark, envelopes(spark, part), scratch_dir)
        seen += part
        merged = upkeep.training_table(spark, scratch_dir)
        full = features.train_features(envelopes(spark, seen))
        assert merged.columns == full.columns and normalize(merged.collect()) == normalize(full.collect())
        new = files(f"{scratch_dir}/rows/rows") - before
        assert {int(f.split("day=")[1].split("/")[0]) for f in new if "day=" in f} <= set(days)
    # Three ticks of one day touch that day, and at most a few around it.
    days = upkeep.merge_envelopes(spark, envelopes(spark, [(T0, "A", 1.5, T0 + 3 * DAY, 1)]), scratch_dir)
    assert 1 <= len(days) <= 4


def test_days_are_added_to_replaced_and_merged(spark, scratch_dir):
    rows = lambda *r: spark.createDataFrame(r, "x int, day int")
    schema = rows((1, 1)).schema
    read = lambda *a: sorted(map(tuple, daytable.read_days(spark, scratch_dir, schema, *a).collect()))
    assert read() == []
    assert daytable.write_days(rows((1, 1), (2, 2), (3, daytable.NO_DAY)), scratch_dir, batch="one")
    assert not daytable.write_days(rows((1, 1)), scratch_dir, batch="one")
    daytable.write_days(rows((4, 1)), scratch_dir)
    assert read() == [(1, 1), (2, 2), (3, daytable.NO_DAY), (4, 1)] and read([1]) == [(1, 1), (4, 1)]
    daytable.write_days(rows((5, 2)), scratch_dir, replaced=[1, 2])
    assert read() == [(3, daytable.NO_DAY), (5, 2)]
    daytable.write_days(rows((6, 2)), scratch_dir)
    merge = lambda df: df.groupBy("day").agg({"x": "sum"}).selectExpr("cast(`sum(x)` as int) x", "day")
    assert daytable.compact_days(spark, scratch_dir, schema, merge, 1) == [2]
    assert read() == [(3, daytable.NO_DAY), (11, 2)]
    assert not daytable.write_days(rows((1, 1)), scratch_dir, batch="one")
