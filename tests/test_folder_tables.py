"""Streams over tables stored as folders of part files.  All rows are made up for the tests."""

import json

import pytest

from tests.compare import normalize
from tickstream.plans import jobs
from tickstream.schemas import ENVELOPE, FEED_FRAMES, LAKE_FILES, TOPIC_RECORDS

T0 = 1709510400000


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Each captured table as a folder of two part files."""
    root, times = str(tmp_path_factory.mktemp("tables")), [T0 + i * 1000 for i in range(20)]
    line = lambda t: json.dumps({"t_ms": t, "payload": [{"symbol": "A", "close": "2", "raw": {"e": str(t)}}]})
    rows = {
        "feed_frames": ([(i, t, '[{"s":"A","c":"2"}]' if i % 5 else "junk") for i, t in enumerate(times)], FEED_FRAMES),
        "topic_records": ([(i, 0, "ticker_stream", None, None, line(t).encode()) for i, t in enumerate(times)], TOPIC_RECORDS),
        "lake_files": ([(f"2024/03/03/19/00/{i}.json", t, line(t)) for i, t in enumerate(times)], LAKE_FILES),
        "ticker_envelopes": ([(t, [("A", str(i), {})], None) for i, t in enumerate(times)], ENVELOPE),
    }
    for name, (values, schema) in rows.items():
        spark.createDataFrame(values, schema).repartition(2).write.parquet(f"{root}/{name}.parquet")
    return root


def same_rows(stream, batch, n=20):
    got = normalize(stream.collect())
    assert len(got) == n and got == normalize(batch.select(*stream.columns).collect())


def test_frames_are_ingested(spark, folder):
    same_rows(jobs.ingest_frames_stream(spark, folder), jobs.ingest_frames(spark, folder))


def test_records_are_landed(spark, folder):
    same_rows(jobs.land_lake_stream(spark, folder), jobs.land_lake(spark, folder))


def test_latest_prices_are_kept(spark, folder):
    (row,) = jobs.latest_price_upsert(spark, folder).collect()
    assert (row.symbol, row.last_close, row.updates) == ("A", 19.0, 20)


def test_frames_are_published(spark, folder):
    same_rows(jobs.publish_envelopes_stream(spark, folder), jobs.publish_envelopes(spark, folder))


def test_lake_objects_refresh_the_table(spark, folder):
    same_rows(jobs.refresh_envelope_table_stream(spark, folder), jobs.reload_envelope_table(spark, folder))
