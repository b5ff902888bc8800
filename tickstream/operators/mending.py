"""Mending the lake from what the topic still holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions.timebuckets import local_folder
from tickstream.sources.lake import ENVELOPE_SUFFIX, decode_lines, folder_of, lake_lines, undecodable_lines
from tickstream.sources.topic import value_text

ROOT_FOLDER = "raw/ticker_stream"
KEPT, RELANDED = "kept", "relanded"


def topic_lines(records: DataFrame) -> DataFrame:
    """``record_offset, line, t_ms, decodable`` of every record with a value.

    A record must fit on one line of the lake.  JSON strings hold no bare line
    breaks, so taking them out changes no envelope.
    """
    lines = records.where(F.col("record_value").isNotNull()).select(
        "record_offset", F.regexp_replace(value_text(F.col("record_value")), r"[\r\n]+", "").alias("line")
    )
    return decode_lines(lines).select("record_offset", "line", "t_ms", "decodable")


def mended_lake(records: DataFrame, objects: DataFrame) -> DataFrame:
    """``envelope, folder, origin``: every distinct envelope text of the topic and the lake, once.

    Envelopes stay in the folder where they landed first.  Those only on the topic
    go to the folder of their receive time.  Mending a mended lake changes nothing.
    """
    landing = F.struct("written_ms", "object_path")
    on_topic = topic_lines(records).where("decodable").select("line", "t_ms", F.lit(None).cast("struct<written_ms: bigint, object_path: string>").alias("landing"))
    in_lake = decode_lines(lake_lines(objects, "written_ms")).where("decodable").select("line", F.lit(None).cast("bigint").alias("t_ms"), landing.alias("landing"))
    merged = on_topic.unionByName(in_lake).groupBy("line").agg(F.max("t_ms").alias("t_ms"), F.min("landing").alias("landing"))
    kept = F.col("landing").isNotNull()
    return merged.select(
        F.col("line").alias("envelope"),
        F.when(kept, folder_of(F.col("landing.object_path"))).when(F.col("t_ms").isNotNull(), F.concat(F.lit(f"{ROOT_FOLDER}/"), local_folder(F.col("t_ms")))).alias("folder"),
        F.when(kept, KEPT).otherwise(RELANDED).alias("origin"),
    )


def write_mended_lake(records: DataFrame, objects: DataFrame, root: str) -> None:
    """Write the mended lake and what does not belong in it.

    ``root/envelopes`` holds the envelopes, ``root/data`` the same as lines of text by
    folder, ``root/other`` the objects that are no envelope files, and ``root/damaged`` and
    ``root/refused`` the lines of the lake and values of the topic that are no envelope.
    """
    spark = records.sparkSession
    mended_lake(records, objects).write.parquet(f"{root}/envelopes")
    lines = spark.read.parquet(f"{root}/envelopes").select(F.col("envelope").alias("value"), F.coalesce("folder", F.lit(ROOT_FOLDER)).alias("folder"))
    lines.repartition("folder").write.partitionBy("folder").text(f"{root}/data")
    objects.where(~F.col("object_path").endswith(ENVELOPE_SUFFIX)).write.parquet(f"{root}/other")
    undecodable_lines(objects).write.parquet(f"{root}/damaged")
    topic_lines(records).where("NOT decodable").select("record_offset", F.col("line").alias("value")).write.parquet(f"{root}/refused")


def as_objects(spark: SparkSession, root: str) -> DataFrame:
    """The lake written by :func:`write_mended_lake` as a listing of objects, one for each folder and stray object."""
    lines = spark.read.schema("value string, folder string").text(f"{root}/data", lineSep="\n")
    files = lines.groupBy("folder").agg(F.array_join(F.collect_list("value"), "\n").alias("body"))
    envelopes = files.select(F.concat("folder", F.lit("/mended.json")).alias("object_path"), F.lit(0).cast("bigint").alias("written_ms"), F.concat("body", F.lit("\n")).alias("body"))
    return envelopes.unionByName(spark.read.parquet(f"{root}/other").select("object_path", "written_ms", "body"))
