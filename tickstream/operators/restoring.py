"""Rebuilding the lost message topic from what landed in the lake."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.sources import topic
from tickstream.sources.lake import decode_lines, lake_lines

OFFSET_BLOCK = 1_000_000


def landed_lines(objects: DataFrame) -> DataFrame:
    """``object_path, written_ms, file_name, old_offset, line_no, line, decodable`` of every line in the lake.

    ``old_offset`` is the topic offset of the object's first record, as its name tells.
    """
    name = F.regexp_extract("object_path", r"([^/]*)\z", 1)
    old_offset = F.regexp_extract("file_name", r"\+([0-9]+)\.json\z", 1).try_cast("bigint")
    lines = decode_lines(lake_lines(objects, "written_ms")).select("object_path", "written_ms", name.alias("file_name"), "line_no", "line", "decodable")
    return lines.withColumn("old_offset", old_offset)


def counting_objects(lines: DataFrame) -> DataFrame:
    """One object for each file name: that with most records, then the one written first.  Adds its number of lines."""
    sizes = lines.groupBy("file_name", "old_offset", "object_path", "written_ms").agg(
        F.count_if("decodable").alias("n_records"), F.count(F.lit(1)).alias("n_lines")
    )
    best = F.min_by(F.struct("object_path", "n_records", "n_lines"), F.struct(-F.col("n_records"), "written_ms", "object_path"))
    return sizes.groupBy("file_name", "old_offset").agg(best.alias("best")).select("file_name", "old_offset", "best.*")


def write_in_order(lines: DataFrame, counting: DataFrame, path: str) -> None:
    """Write the records of the counting objects in the topic's order, split into ranges (``part``) and numbered in each."""
    order = [F.col("old_offset").asc_nulls_last(), "file_name", "line_no"]
    records = lines.where("decodable").join(counting.select("object_path"), "object_path", "left_semi")
    in_order = records.repartitionByRange(*order).sortWithinPartitions(*order)
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    in_order.select(F.spark_partition_id().alias("part"), place.alias("place"), F.col("line").alias("record_value"), "old_offset", "object_path", "line_no").write.parquet(path)


def numbered(written: DataFrame) -> DataFrame:
    """The records written by :func:`write_in_order` with their new offsets, which have no gaps."""
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = written.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    return written.join(starts, "part").select((F.col("start") + F.col("place")).alias("record_offset"), "record_value", "old_offset", "object_path", "line_no", "part")


def missing_offsets(counting: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """``first_offset, last_offset`` of each run of old offsets, from 0 on, that no object covers.

    Damaged lines cover their offset.  Objects are compared within blocks of offsets;
    only the furthest offset of each block is carried on to the next.
    """
    spans = counting.where("old_offset IS NOT NULL").select(
        F.col("old_offset").alias("start"), F.try_add("old_offset", "n_lines").alias("end"), F.floor(F.col("old_offset") / block).alias("block")
    )
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.groupBy("block").agg(F.max("end").alias("end")).select("block", F.max("end").over(before(Window.orderBy("block"))).alias("carried"))
    reached = F.greatest(F.max("end").over(before(Window.partitionBy("block").orderBy("start", "end"))), "carried", F.lit(0))
    return spans.join(carried, "block").select(reached.alias("first_offset"), (F.col("start") - 1).alias("last_offset")).where("first_offset <= last_offset")


def send_in_order(records: DataFrame, connect: Callable, refused: str) -> None:
    """Send numbered records to the topic, range after range, so that it holds them in their order.

    Records that were refused are listed under ``refused``.
    """
    for row in records.select("part").distinct().orderBy("part").collect():
        part = records.where(F.col("part") == row["part"]).select(F.col("record_offset").alias("frame_seq"), "record_value")
        topic.send(part, connect, f"{refused}/{row['part']}", tasks=1)
