"""Row-ordered windows per key that stay balanced when one key is hot.

A plain ``Window.partitionBy(symbol)`` sends all of a symbol's ticks to one
task; with one symbol carrying a tenth (or a third) of the feed that task
becomes the job.  Here each key is cut into segments along its order (by
default one hour of event time), every segment is numbered, and each
segment receives copies of the few neighbouring rows its frames reach
across the cut (the *halo*).  Windows then run per ``(key, segment)`` and
give exactly the results of one window over the whole key.

Shuffles: one to number rows inside segments, one small aggregate of
segment sizes, one equi-join that fetches halo rows by global row number,
and one for the final windows.  None of them groups a whole key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEG = "_seg"
IDX = "_idx"
HALO = "_halo"

# Segment number for rows whose ordering time is missing; they sort first.
_MISSING_TIME_SEGMENT = -(1 << 62)


def time_segment(time_ms: Column, fallback_ms: Column, width_ms: int) -> Column:
    """Segment number that never decreases along ``(time_ms NULLS FIRST, fallback_ms NULLS FIRST, ...)``.

    Rows without ``time_ms`` are split by ``fallback_ms`` (the next ordering
    column) below every real segment, so they are not one big segment either.
    """
    real = F.floor(time_ms / F.lit(width_ms))
    missing = F.lit(_MISSING_TIME_SEGMENT) + F.coalesce(
        F.floor(fallback_ms / F.lit(width_ms)), F.lit(-(1 << 40))
    )
    return F.when(time_ms.isNotNull(), real).otherwise(missing).cast("bigint")


HOUR_MS = 3_600_000
TARGET_SEGMENT_ROWS = 250_000


def auto_segment_ms(df: DataFrame, key: str, time_ms: Column, fallback_ms: Column,
                    target_rows: int = TARGET_SEGMENT_ROWS) -> int:
    """Segment width that puts about ``target_rows`` rows in the busiest segment.

    Counts rows per key and hour (a map-side combined aggregate, one scalar
    to the driver) and scales the hour by ``target_rows`` over the busiest
    hour, as a power of two of seconds between one second and about a year.
    Sparse data gets few wide segments (little halo overhead); a hot key in
    dense data gets narrow ones.
    """
    hour = F.floor(F.coalesce(time_ms, fallback_ms) / F.lit(HOUR_MS))
    busiest = df.groupBy(key, hour.alias("_h")).count().agg(F.max("count")).first()[0]
    width = HOUR_MS * target_rows / (busiest or target_rows)
    seconds = 1
    while seconds * 2000 <= width and seconds < (1 << 25):
        seconds *= 2
    return seconds * 1000


def with_halo(
    df: DataFrame,
    key: str,
    order: list[str],
    segment: Column,
    before: int,
    after: int,
) -> DataFrame:
    """Rows of ``df`` plus halo copies, ready for windows over ``(key, _seg)`` ordered by ``_idx``.

    ``_idx`` is the row's 0-based position within its key under ``order``;
    ``_halo`` marks copies that only serve as frame context for the segment
    they were copied into and must be dropped after the windows.  ``before``
    and ``after`` bound how many rows any frame reaches back and ahead.
    """
    seg = df.withColumn(SEG, segment)
    local = seg.withColumn(
        "_lrn", F.row_number().over(Window.partitionBy(key, SEG).orderBy(*[F.col(c).asc_nulls_first() for c in order]))
    )
    sizes = seg.groupBy(key, SEG).agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.withColumn(
        "_start",
        F.sum("_n").over(Window.partitionBy(key).orderBy(SEG).rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n"),
    )
    numbered = (
        local.join(starts, [key, SEG])
        .withColumn(IDX, F.col("_start") + F.col("_lrn") - 1)
    )
    if before == 0 and after == 0:
        return numbered.drop("_lrn", "_start").withColumn(HALO, F.lit(False)).drop("_n")

    # Global row numbers each segment needs from its neighbours.
    wanted = []
    if before > 0:
        wanted.append(F.sequence(F.col("_start") - before, F.col("_start") - 1))
    if after > 0:
        wanted.append(F.sequence(F.col("_start") + F.col("_n"), F.col("_start") + F.col("_n") + after - 1))
    needs = starts.select(
        key,
        F.col(SEG).alias("_target"),
        F.explode(F.array_union(*wanted) if len(wanted) == 2 else wanted[0]).alias(IDX),
    ).where(F.col(IDX) >= 0)

    # Only a segment's first ``after`` and last ``before`` rows can be needed.
    edge = numbered.where((F.col("_lrn") <= after) | (F.col("_lrn") > F.col("_n") - before))
    halo = (
        edge.join(needs, [key, IDX])
        .withColumn(SEG, F.col("_target"))
        .drop("_target")
        .withColumn(HALO, F.lit(True))
    )
    core = numbered.withColumn(HALO, F.lit(False))
    return core.unionByName(halo).drop("_lrn", "_start", "_n")


def segment_window(key: str) -> Window:
    """The window every frame over :func:`with_halo` output is built on."""
    return Window.partitionBy(key, SEG).orderBy(IDX)


def drop_halo(df: DataFrame) -> DataFrame:
    return df.where(~F.col(HALO)).drop(HALO, SEG, IDX)
