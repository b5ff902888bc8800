"""Topic decoding, lake folders, lake reading and landing round trips."""

from pyspark.sql import functions as F

from tickstream.functions.timebuckets import local_folder
from tickstream.operators.compaction import compact_lake, compacted_records


def test_folder_boundaries(spark):
    df = spark.createDataFrame([(1704067499999,), (1704067500000,)], "t bigint")
    got = [r.f for r in df.select(local_folder(F.col("t")).alias("f")).collect()]
    assert got == ["2023/12/31/19/00", "2023/12/31/19/05"]


def _records(spark, values):
    rows = [(i, 0, "ticker_stream", None, None, v.encode() if v is not None else None) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "record_offset bigint, topic_partition int, topic_name string, append_ts timestamp, record_key binary, record_value binary"
    )


WIRE = [
    '{"t_ms": 5, "payload": [{"symbol": "A", "close": 0.5, "raw": {"e": 1704067200000, "open": "1"}}]}',
    '{"t_ms": 6, "payload": [{"raw": "[{\\"s\\": oops"}]}',
    '{"t_ms": 7, "payload": []}',
    '{"t_ms": 8, "payload": [{"symbol": null, "close": "1", "raw": {}}]}',
    "truncated {\"t_ms\": 9",
    None,
]


def _objects(spark):
    rows = [
        ("raw/t/2024/03/04/09/05/t+0+1.json", 1, WIRE[0] + "\r\n\n" + WIRE[2] + "\n"),
        ("raw/t/2024/03/04/09/05/t+0+2.json", 2, WIRE[1] + "\n" + WIRE[4] + "\n"),
        ("raw/t/2024/03/04/09/05/notes.txt", 3, "not an envelope\n"),
        ("raw/t/2024/03/04/09/10/t+0+3.json", 4, ""),
    ]
    return spark.createDataFrame(rows, "object_path string, written_ms bigint, body string")
