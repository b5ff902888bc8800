"""Lake compaction: many small envelope files into one file per folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.sources.lake import ENVELOPE_SUFFIX, decode_lines, folder_of, lake_lines


def compact_lake(objects: DataFrame, out_root: str) -> None:
    """Write a compacted copy of the lake under ``out_root``.

    Decodable envelope lines of each folder go to ``out_root/data`` as JSON
    lines, one file per folder (``folder=<path>``).  Objects that are not
    envelope files, and envelope files holding any undecodable line, are
    carried over whole to ``out_root/carried`` in the listing layout
    (``object_path, written_ms, body``).  Nothing in the source lake is
    touched; swapping the compacted copy in is a separate step that happens
    only after both writes have committed.
    """
    decoded = decode_lines(lake_lines(objects))
    damaged = decoded.where(~F.col("decodable")).select("object_path").distinct()
    records = (
        decoded.where("decodable")
        .join(damaged, "object_path", "left_anti")
        .select(folder_of(F.col("object_path")).alias("folder"), F.col("line").alias("value"))
    )
    records.repartition("folder").write.mode("errorifexists").partitionBy("folder").text(f"{out_root}/data")
    carried = objects.where(~F.col("object_path").endswith(ENVELOPE_SUFFIX)).unionByName(
        objects.join(damaged, "object_path", "left_semi")
    )
    carried.write.mode("errorifexists").parquet(f"{out_root}/carried")


def compacted_records(spark: SparkSession, out_root: str) -> DataFrame:
    """Read a compacted lake back: ``folder, t_ms, payload, corrupt_message`` per decodable record."""
    data = spark.read.schema("value string, folder string").text(f"{out_root}/data", lineSep="\n")
    d = decode_lines(data.select("folder", F.col("value").alias("line")))
    from_data = d.where("decodable").select("folder", "t_ms", "payload", "corrupt_message")
    carried = spark.read.parquet(f"{out_root}/carried")
    c = decode_lines(lake_lines(carried)).where("decodable")
    from_carried = c.select(folder_of(F.col("object_path")).alias("folder"), "t_ms", "payload", "corrupt_message")
    return from_data.unionByName(from_carried)
