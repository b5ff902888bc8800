"""Removal of boilerplate: lines that stand on many different sites.

For every distinct line a HyperLogLog sketch collects the sites it was seen on.
Sketches merge while Spark aggregates, so a line on a hot site, or one on all of
them, costs each task one small sketch.  Lines whose estimate lies near the
threshold are counted exactly before the decision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SITES = 10
SKETCH_LOG2 = 12
# Over five standard errors of a sketch with 2**12 registers (1.04 / 64).
NEAR = 0.1


def _bare(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))


def _line_key(line: Column) -> Column:
    """Names a line in 96 bits; lines that differ only in surrounding white space are the same."""
    bare = _bare(line)
    return F.struct(F.xxhash64(bare).alias("a"), F.hash(bare).alias("b"))


def site_lines(documents: DataFrame) -> DataFrame:
    """``line, site, doc_id`` for every line with text; rows without ``doc_id`` are left out."""
    lines = F.filter(F.split("text", "\n"), lambda x: _bare(x) != "")
    return documents.where("doc_id IS NOT NULL").select(
        F.explode(F.transform(lines, _line_key)).alias("line"), F.col("source").alias("site"), "doc_id"
    )


def boilerplate_lines(documents: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``line, first_doc, n_sites`` of the lines on at least ``min_sites`` distinct sites.

    ``n_sites`` is exact near the threshold and estimated beyond it.  Documents
    without site add none, but may be the first to hold a line.
    """
    lines = site_lines(documents)
    # A line cannot be on more sites than it has occurrences, so rare lines need no closer look.
    spread = (
        lines.groupBy("line")
        .agg(F.count("site").alias("_n"), F.min("doc_id").alias("first_doc"), F.hll_sketch_agg("site", F.lit(SKETCH_LOG2)).alias("_sites"))
        .where(F.col("_n") >= min_sites)
        .select("line", "first_doc", F.hll_sketch_estimate("_sites").alias("n_sites"))
        .where(F.col("n_sites") >= min_sites * (1 - NEAR))
        .checkpoint()
    )
    near = spread.where(F.col("n_sites") <= min_sites * (1 + NEAR))
    exact = (
        lines.join(near.select("line"), "line", "left_semi")
        .select("line", "site")
        .distinct()
        .groupBy("line")
        .agg(F.count("site").alias("n_sites"))
        .where(F.col("n_sites") >= min_sites)
    )
    return spread.where(F.col("n_sites") > min_sites * (1 + NEAR)).unionByName(near.drop("n_sites").join(exact, "line"))


def remove_boilerplate(documents: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``documents`` with boilerplate lines taken out of ``text``, and ``lines_removed``.

    The first document that holds a boilerplate line (the smallest ``doc_id``)
    keeps it, so no text leaves the collection altogether; all others lose it.
    Every input row is returned, with its other columns as they are.  Rows
    without text or ``doc_id`` are not changed.
    """
    found = boilerplate_lines(documents, min_sites).select("line", "first_doc")
    hits = (
        site_lines(documents)
        .select("line", "doc_id")
        .join(found, "line")
        .where(F.col("doc_id") != F.col("first_doc"))
        .groupBy(F.col("doc_id").alias("_doc"))
        .agg(F.collect_set("line").alias("_drop"))
    )
    drop = F.col("_drop").isNotNull()
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda x: (_bare(x) == "") | ~F.array_contains("_drop", _line_key(x)))
    joined = documents.join(hits, F.col("doc_id") == F.col("_doc"), "left")
    removed = F.when(drop, F.size(lines) - F.size(kept)).otherwise(0)
    return joined.select(
        *[F.when(drop, F.array_join(kept, "\n")).otherwise(F.col("text")).alias("text") if c == "text" else F.col(c) for c in documents.columns],
        F.coalesce(removed, F.lit(0)).alias("lines_removed"),
    )
