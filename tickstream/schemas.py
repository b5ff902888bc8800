"""Declared schemas of the feed's data sets.  Nothing is inferred at read time."""

from pyspark.sql import types as T

RAW = T.MapType(T.StringType(), T.StringType())

TICK = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("close", T.StringType()),
        T.StructField("raw", RAW),
    ]
)

PAYLOAD = T.ArrayType(TICK)

# One normalized frame plus its receive time.  ``corrupt_message`` holds the
# original text of a frame that could not be normalized.
ENVELOPE = T.StructType(
    [
        T.StructField("t_ms", T.LongType()),
        T.StructField("payload", PAYLOAD),
        T.StructField("corrupt_message", T.StringType()),
    ]
)

ENVELOPE_COLUMNS = ["t_ms", "payload", "corrupt_message"]

FEED_FRAMES = T.StructType(
    [
        T.StructField("frame_seq", T.LongType()),
        T.StructField("received_ms", T.LongType()),
        T.StructField("message", T.StringType()),
    ]
)

TOPIC_RECORDS = T.StructType(
    [
        T.StructField("record_offset", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic_name", T.StringType()),
        T.StructField("append_ts", T.TimestampType()),
        T.StructField("record_key", T.BinaryType()),
        T.StructField("record_value", T.BinaryType()),
    ]
)

LAKE_FILES = T.StructType(
    [
        T.StructField("object_path", T.StringType()),
        T.StructField("written_ms", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)

# The wire form of an envelope on the topic and in the lake.  ``raw`` is read
# as text first: a fallback element carries the original frame as a JSON
# string there instead of an object.
WIRE_TICK = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("close", T.StringType()),
        T.StructField("raw", T.StringType()),
    ]
)

WIRE_ENVELOPE = T.StructType(
    [
        T.StructField("t_ms", T.LongType()),
        T.StructField("payload", T.ArrayType(WIRE_TICK)),
    ]
)

FLAT_TICK_COLUMNS = [
    "ts",
    "symbol",
    "close_24h",
    "base_volume_24h",
    "quote_volume_24h",
    "open_24h",
    "high_24h",
    "low_24h",
]


def null_tick():
    """The all-NULL tick that stands for a malformed frame (a struct of NULLs, not a NULL struct)."""
    from pyspark.sql import functions as F

    return F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in TICK.fields])
