"""Jobs against hand-worked results, brute force, or a sibling job that owes the same rows.

All ticks here are made up for the tests.
"""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import normalize
from tickstream.__main__ import main
from tickstream.operators import candles
from tickstream.plans import jobs
from tickstream.schemas import ENVELOPE
from tickstream.sources.tables import read_table, replace_table

T0 = 1704067200000


@pytest.fixture(scope="module")
def made(spark, tmp_path_factory):
    """A folder with 300 envelopes of up to three ticks in shuffled order, and the ticks as plain rows."""
    folder = str(tmp_path_factory.mktemp("ticks"))
    rows, plain = [], []
    for i in range(300):
        t = T0 + (i * 7919 % 300) * 20_000
        ticks = [(("BTCUSDT", "AUSDT", "BUSDT")[(i + p) % 3], str(100 + i % 17 + p), {"e": str(t - 100), "open": "1", "high": "3", "low": "0.5", "volume": str(i)}) for p in range(i % 4)]
        rows.append((t, ticks, None))
        plain += [(t, p, s, float(c), float(raw["volume"])) for p, (s, c, raw) in enumerate(ticks)]
    spark.createDataFrame(rows, ENVELOPE).write.parquet(f"{folder}/ticker_envelopes.parquet")
    return folder, plain


def _newest(plain):
    return sorted(plain, key=lambda r: (-r[0], r[1]))


def _as_ms(df, *names):
    return [tuple(r) for r in df.select(F.unix_millis("ts"), *names).collect()]


def test_newest_prices(spark, made):
    folder, plain = made
    newest = [(t, s, c) for t, _, s, c, _ in _newest(plain)]
    assert _as_ms(jobs.latest_prices(spark, folder), "symbol", "close_price") == newest[:50]
    end = max(t for t, *_ in newest)
    recent = [r for r in newest if r[0] > T0 + 299 * 20_000 - 600_000][:50]
    assert _as_ms(jobs.recent_prices(spark, folder), "symbol", "close_price") == recent
    assert jobs.recent_prices(spark, folder, as_of_ms=end + 1_200_000).count() == 0
    assert jobs.top_movers(spark, folder, as_of_ms=end + 1_200_000).count() == 0


def test_history_of_one_symbol(spark, made):
    folder, plain = made
    want = [(t, c, 1.0, 3.0, 0.5, v) for t, _, s, c, v in _newest(plain) if s == "BTCUSDT"][:100]
    assert _as_ms(jobs.symbol_ohlcv(spark, folder), "close_price", "open_price", "high_price", "low_price", "volume") == want


def test_peek_returns_rows_of_the_table(spark, made):
    folder, _ = made
    table = Counter(map(repr, spark.read.parquet(f"{folder}/ticker_envelopes.parquet").collect()))
    seen = Counter(map(repr, jobs.peek_envelopes(spark, folder).collect()))
    assert sum(seen.values()) == 5 and not seen - table


def test_reports_of_a_table_without_receipts_are_empty(spark, tmp_path):
    spark.createDataFrame([(None, [], None)], ENVELOPE).write.parquet(f"{tmp_path}/ticker_envelopes.parquet")
    for job in (jobs.top_movers, jobs.recent_prices, jobs.movers_24h, jobs.stale_symbols, jobs.infer_features):
        assert job(spark, str(tmp_path)).count() == 0


def test_command_line_prints_movers(spark, made, capsys):
    main(["top_movers", made[0]])
    assert "pct_change" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["_envelopes", made[0]])


def test_price_grid_carries_closes_forward(spark, made):
    folder, plain = made
    closes = {}
    for t, p, s, c, _ in sorted(plain, key=lambda r: (r[0], r[1])):
        closes[s, (t - 100) // 60_000] = c
    want = []
    for s in {k[0] for k in closes}:
        minutes = [m for name, m in closes if name == s]
        for m in range(min(minutes), max(minutes) + 1):
            last = closes.get((s, m), None)
            carried = last if last is not None else carried
            want.append((s, m * 60, carried, last is None))
    got = jobs.minute_price_grid(spark, folder).select("symbol", F.unix_seconds("minute"), "close", "filled")
    assert normalize(got.collect()) == normalize(want)


def test_newest_table_version_needs_no_clock(spark, scratch_dir):
    root = f"{scratch_dir}/table"
    for n in range(12):
        replace_table(spark.range(n), root)
    assert read_table(spark, root).count() == 11
    broken = spark.range(5).select(F.raise_error(F.lit("made-up failure")).alias("x"))
    with pytest.raises(Exception, match="made-up failure"):
        replace_table(broken, root)
    assert read_table(spark, root).count() == 11
    replace_table(spark.range(3), root)
    assert read_table(spark, root).count() == 3


def test_lake_jobs_agree(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    columns = ["t_ms", "payload", "corrupt_message"]
    table = normalize(jobs.read_lake(spark, data_dir).select(*columns).collect())
    assert table
    assert normalize(jobs.reload_envelope_table(spark, data_dir).select(*columns).collect()) == table
    assert normalize(jobs.refresh_envelope_table_stream(spark, data_dir).select(*columns).collect()) == table
    schema = jobs.infer_lake_schema(spark, data_dir).schema
    assert schema["t_ms"].dataType.simpleString() == "bigint"
    assert {"symbol", "close", "raw"} <= set(schema["payload"].dataType.elementType.names)


def test_streams_agree_with_batch_jobs(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    for stream, batch in ((jobs.land_lake_stream, jobs.land_lake), (jobs.minute_prices_stream, jobs.minute_prices)):
        assert normalize(stream(spark, data_dir).collect()) == normalize(batch(spark, data_dir).collect())


def test_distinct_envelopes(spark, data_root):
    data_dir = f"{data_root}/odd"
    table = normalize(spark.read.parquet(f"{data_dir}/ticker_envelopes.parquet").collect())
    got = normalize(jobs.distinct_envelopes(spark, data_dir).collect())
    assert got == sorted(set(table), key=repr) and len(got) < len(table)


def test_direction_model_beats_the_commonest_label(spark, data_root):
    scored = jobs.direction_model_train(spark, f"{data_root}/sf0.001")
    rows = scored.collect()
    guess = [c for c in scored.columns if "predict" in c][0]
    labels = Counter(r["target"] for r in rows)
    assert sum(r[guess] == r["target"] for r in rows) > max(labels.values())


def test_anchor_price_in_a_crowded_hour(spark, made):
    folder, plain = made
    env = spark.read.parquet(f"{folder}/ticker_envelopes.parquet")
    anchors = defaultdict(list)
    for t, p, s, c, _ in plain:
        if s == "BTCUSDT":
            anchors[t].append((p, -c))
    want = []
    for t, p, s, c, _ in plain:
        known = max((a for a in anchors if a <= t), default=None)
        want.append((t - 100, s, p, c, None if known is None else -max(anchors[known])[1]))
    for bucket_ms in (50_000, 3_600_000):
        got = candles.ticks_with_btc_price(env, bucket_ms=bucket_ms).select(F.unix_millis("ts"), "symbol", "pos", "close_24h", "btc_close")
        assert normalize(got.collect()) == normalize(want)
