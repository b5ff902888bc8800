"""Reports over the topic and the lake: redeliveries, inventory, late files, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.timebuckets import BOGOTA_OFFSET_MS, DAY_MS, HOUR_MS, MINUTE_MS, local_folder
from tickstream.sources.lake import ENVELOPE_SUFFIX, folder_of, lake_lines
from tickstream.sources.topic import value_text


def _first_copies(records: DataFrame) -> DataFrame:
    """Per distinct value (exact bytes): the smallest offset and its append time.

    The aggregate combines map-side, so a value repeated many times is
    reduced before it is shuffled.
    """
    return records.where(F.col("record_value").isNotNull()).groupBy("record_value").agg(
        F.min_by(F.struct("record_offset", "append_ts"), F.col("record_offset")).alias("first")
    )


def topic_redeliveries(records: DataFrame) -> DataFrame:
    """Records whose value repeats an earlier record's value byte for byte."""
    firsts = _first_copies(records)
    joined = records.where(F.col("record_value").isNotNull()).join(firsts, "record_value")
    return joined.where(F.col("record_offset") > F.col("first.record_offset")).select(
        "record_offset",
        F.col("first.record_offset").alias("first_offset"),
        (F.col("record_offset") - F.col("first.record_offset")).alias("offset_gap"),
        (F.unix_millis("append_ts") - F.unix_millis("first.append_ts")).alias("append_delay_ms"),
    )


def dedupe_records(records: DataFrame) -> DataFrame:
    """One record per distinct value: the first offset, its append time and the value as text."""
    return _first_copies(records).select(
        F.col("first.record_offset").alias("record_offset"),
        F.col("first.append_ts").alias("append_ts"),
        value_text(F.col("record_value")).alias("record_value"),
    )


def partition_paths(envelopes: DataFrame) -> DataFrame:
    """``t_ms, folder``: the local 5-minute lake folder of every envelope with a receive time."""
    return envelopes.where(F.col("t_ms").isNotNull()).select("t_ms", local_folder(F.col("t_ms")).alias("folder"))


def _line_count(body: F.Column) -> F.Column:
    lines = F.split(body, "\n", -1)
    return F.size(F.filter(lines, lambda l: F.regexp_replace(l, r"\r\z", "") != ""))


def file_inventory(objects: DataFrame) -> DataFrame:
    """Per folder: objects, envelope files, stray files, records, bytes and first/last write."""
    is_json = F.col("object_path").endswith(ENVELOPE_SUFFIX)
    return objects.groupBy(folder_of(F.col("object_path")).alias("folder")).agg(
        F.count(F.lit(1)).alias("objects"),
        F.count(F.when(is_json, 1)).alias("json_objects"),
        F.count(F.when(~is_json, 1)).alias("other_objects"),
        F.coalesce(F.sum(F.when(is_json, _line_count(F.col("body")))), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.sum(F.octet_length("body")), F.lit(0)).cast("bigint").alias("bytes"),
        F.timestamp_millis(F.min("written_ms")).alias("first_written"),
        F.timestamp_millis(F.max("written_ms")).alias("last_written"),
    )


FOLDER_IN_PATH = r"(?:^|/)([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/([0-9]{2})/[^/]+$"


def late_files(objects: DataFrame, lateness_ms: int = 5 * MINUTE_MS, width_ms: int = 5 * MINUTE_MS,
               offset_ms: int = BOGOTA_OFFSET_MS) -> DataFrame:
    """Envelope files written more than ``lateness_ms`` after their folder's window closed.

    Folders whose name is no date, such as ``2024/13/45``, are left out.
    """
    path = F.col("object_path")
    part = [F.regexp_extract(path, FOLDER_IN_PATH, i).cast("int") for i in range(1, 6)]
    day = F.try_to_timestamp(F.regexp_extract(path, r"([0-9]{4}/[0-9]{2}/[0-9]{2})/[0-9]{2}/[0-9]{2}/[^/]+$", 1), F.lit("yyyy/MM/dd")).cast("date")
    start_local = F.unix_date(day).cast("bigint") * DAY_MS + part[3] * HOUR_MS + part[4] * MINUTE_MS
    start_ms = start_local - F.lit(offset_ms)
    end_ms = start_ms + F.lit(width_ms)
    candidates = objects.where(path.endswith(ENVELOPE_SUFFIX) & path.rlike(FOLDER_IN_PATH))
    return candidates.select(
        "object_path",
        F.timestamp_millis(start_ms).alias("folder_start"),
        F.timestamp_millis("written_ms").alias("written"),
        (F.col("written_ms") - end_ms).alias("delay_ms"),
    ).where(F.col("delay_ms") > F.lit(lateness_ms))


def reconcile(records: DataFrame, objects: DataFrame) -> DataFrame:
    """Distinct envelope texts with their count on the topic and in the lake, and a status."""
    topic = (
        records.where(F.col("record_value").isNotNull())
        .groupBy(value_text(F.col("record_value")).alias("envelope"))
        .agg(F.count(F.lit(1)).alias("topic_count"))
    )
    lake = lake_lines(objects).groupBy(F.col("line").alias("envelope")).agg(F.count(F.lit(1)).alias("lake_count"))
    both = topic.join(lake, "envelope", "full_outer").select(
        "envelope",
        F.coalesce("topic_count", F.lit(0)).alias("topic_count"),
        F.coalesce("lake_count", F.lit(0)).alias("lake_count"),
    )
    status = (
        F.when(F.col("lake_count") == 0, "missing")
        .when(F.col("topic_count") == 0, "extra")
        .when(F.col("lake_count") > F.col("topic_count"), "duplicated")
        .when(F.col("lake_count") < F.col("topic_count"), "short")
        .otherwise("ok")
    )
    return both.withColumn("status", status)


TOPIC_REDELIVERY_REPORT_SQL = """
WITH r AS (SELECT record_offset, append_ts, record_value FROM topic_records WHERE record_value IS NOT NULL),
f AS (SELECT record_value, min(record_offset) AS first_offset, arg_min(append_ts, record_offset) AS first_ts
      FROM r GROUP BY record_value)
SELECT r.record_offset, f.first_offset, r.record_offset - f.first_offset AS offset_gap,
       epoch_ms(r.append_ts) - epoch_ms(f.first_ts) AS append_delay_ms
FROM r JOIN f USING (record_value) WHERE r.record_offset > f.first_offset"""

DEDUPE_TOPIC_RECORDS_SQL = """
SELECT min(record_offset) AS record_offset, arg_min(append_ts, record_offset) AS append_ts,
       decode(record_value) AS record_value
FROM topic_records WHERE record_value IS NOT NULL GROUP BY record_value"""

LAKE_PARTITION_PATHS_SQL = """
SELECT t_ms, strftime(epoch_ms((t_ms - 18000000) - (((t_ms - 18000000) % 300000) + 300000) % 300000), '%Y/%m/%d/%H/%M') AS folder
FROM ticker_envelopes WHERE t_ms IS NOT NULL"""

LAKE_FILE_INVENTORY_SQL = r"""
WITH o AS (
  SELECT regexp_extract(object_path, '^(.*)/[^/]*$', 1) AS folder, object_path, written_ms, body,
         object_path LIKE '%.json' AS is_json
  FROM lake_files
),
lines AS (
  SELECT folder, count(*) AS n FROM (
    SELECT folder, unnest(string_split(body, chr(10))) AS line FROM o WHERE is_json)
  WHERE regexp_replace(line, '\r$', '') <> '' GROUP BY folder
)
SELECT o.folder, count(*) AS objects, count(*) FILTER (WHERE is_json) AS json_objects,
       count(*) FILTER (WHERE NOT is_json) AS other_objects, coalesce(any_value(lines.n), 0) AS records,
       sum(octet_length(encode(body))) AS bytes, epoch_ms(min(written_ms)) AS first_written,
       epoch_ms(max(written_ms)) AS last_written
FROM o LEFT JOIN lines USING (folder) GROUP BY o.folder"""
