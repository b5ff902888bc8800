"""Packing of token sequences of all lengths into as few full-length rows as possible.

Only lengths matter for the plan, and there are no more of them than a row has
places.  So Spark counts the pieces of each length, the plan is made from that
short table, and each piece finds its place by its rank among the pieces of its
length.  The plan names patterns of lengths and how often each is used.

Long pieces come first.  The gap each leaves is looked up among single lengths,
sums of two and sums of three; a combination that fills it exactly is used as
often as the counts allow.  What remains is packed by best fit.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.llm.bpe import encode_documents
from tickstream.session import run_dir

ROW_TOKENS = 4096
GROUP_PIECES = 50_000
# Only longer texts are worth encoding in several tasks.
WHOLE_CHARS = 4_000_000


def _exact_fill(counts: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One to three available lengths that add up to ``gap``, the largest first, or None."""
    if counts[gap]:
        return (gap,)
    have = np.flatnonzero(counts[:gap])
    if not len(have):
        return None
    enough = lambda a, b: (counts[b] > 0) & ((a != b) | (counts[b] > 1))
    pairs = have[(2 * have >= gap) & enough(have, gap - have)]
    if len(pairs):
        return int(pairs[-1]), gap - int(pairs[-1])
    for a in have[3 * have >= gap][::-1].tolist():
        rest = gap - a
        b = have[(have <= a) & (have < rest) & (2 * have >= rest)]
        c = rest - b
        need = 1 + (b == a).astype(int) + (c == a), 1 + (b == a) + (b == c).astype(int), 1 + (c == a) + (b == c).astype(int)
        fits = b[(counts[a] >= need[0]) & (counts[b] >= need[1]) & (counts[c] >= need[2])]
        if len(fits):
            return a, int(fits[-1]), rest - int(fits[-1])
    return None


def plan_rows(lengths: dict[int, int], capacity: int = ROW_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """``(pattern, times)``: lengths that share a row, and how many rows hold them.

    ``lengths`` maps each length from 1 to ``capacity`` to its number of
    pieces.  The work depends on the number of different lengths only.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in lengths.items():
        counts[length] = n
    plan: list[tuple[tuple[int, ...], int]] = []

    def use(pattern: tuple[int, ...]) -> None:
        sizes, each = np.unique(pattern, return_counts=True)
        times = int((counts[sizes] // each).min())
        counts[sizes] -= times * each
        plan.append((pattern, times))

    if counts[capacity]:
        use((capacity,))
    for length in range(capacity - 1, 0, -1):
        while counts[length]:
            counts[length] -= 1
            fill = _exact_fill(counts, capacity - length)
            counts[length] += 1
            if fill is None:
                break
            use((length, *fill))

    rows: dict[int, list[tuple[tuple[int, ...], int]]] = {}  # by free places
    gaps: list[int] = []

    def put(pattern: tuple[int, ...], times: int) -> None:
        free = capacity - sum(pattern)
        if free not in rows:
            rows[free] = []
            insort(gaps, free)
        rows[free].append((pattern, times))

    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                many = min(capacity // length, left)
                put((length,) * many, left // many)
                left %= many
                continue
            free = gaps[at]
            pattern, times = rows[free].pop()
            if not rows[free]:
                del rows[free], gaps[at]
            many = min(free // length, left)
            now = min(times, left // many)
            if now < times:
                put(pattern, times - now)
            put(pattern + (length,) * many, now)
            left -= now * many
    return plan + [entry for same in rows.values() for entry in same]


def _layout(plan: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """For each length and run of ranks: the first row's number and the offset in it."""
    used: dict[int, int] = {}
    first, out = 0, []
    for pattern, times in plan:
        offset = 0
        for length in pattern:
            out.append((length, used.get(length, 0), first, offset))
            used[length] = used.get(length, 0) + times
            offset += length
        first += times
    return pd.DataFrame(out, columns=["length", "rank", "row", "offset"]).sort_values(["length", "rank"])


def place_pieces(pieces: DataFrame, capacity: int = ROW_TOKENS) -> DataFrame:
    """``pieces`` (with ``doc_id, piece, length``) and, for each, its ``sequence_id`` and ``offset``.

    Lengths must lie between 1 and ``capacity``.  ``pieces`` is read more than
    once, so it should be a written table.  Pieces are ranked in groups of
    bounded size, so a length that very many pieces share is spread over tasks.
    """
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    layout = _layout(plan_rows(histogram, capacity))
    groups = 1 + max(histogram.values(), default=0) // GROUP_PIECES
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = grouped.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    rank = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece")) - 1
    ranked = grouped.withColumn("_rank", rank).join(starts, ["length", "_group"]).withColumn("_rank", F.col("_rank") + F.col("_start"))
    names = [*pieces.columns]
    key = (layout["length"].to_numpy("int64") << 44) + layout["rank"].to_numpy("int64")
    row, offset, from_rank = (layout[c].to_numpy("int64") for c in ("row", "offset", "rank"))

    def place(batches):
        for pdf in batches:
            at = np.searchsorted(key, (pdf["length"].to_numpy("int64") << 44) + pdf["_rank"].to_numpy("int64"), "right") - 1
            yield pdf[names].assign(sequence_id=row[at] + pdf["_rank"].to_numpy("int64") - from_rank[at], offset=offset[at])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.select(*names, "_rank").mapInPandas(place, f"{schema}, sequence_id bigint, offset bigint")


def cut_documents(encoded: DataFrame, capacity: int = ROW_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of encoded documents (``doc_id, ids``).

    Documents longer than ``capacity`` are cut into pieces of that length, the
    last of which may be shorter; others stay whole.
    """
    n = F.floor(F.octet_length("ids") / 4).cast("bigint")
    pieces = encoded.select("doc_id", "ids", n.alias("_n")).where("_n > 0").select(
        "doc_id", "ids", "_n", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / capacity).cast("int"))).alias("piece")
    )
    start = F.col("piece").cast("bigint") * capacity
    part = F.substring("ids", (start * 4 + 1).cast("int"), F.lit(capacity * 4))
    return pieces.select("doc_id", "piece", start.alias("start"), F.least(F.lit(capacity), F.col("_n") - start).alias("length"), F.crc32(part).alias("ids_crc32"))


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = ROW_TOKENS) -> DataFrame:
    """Tokenize all documents and place them in rows of ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``,
    one row for each piece.  A NULL or empty text is a document of its end id
    alone.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "pieces")
    cut_documents(encode_documents(documents, tokenizer, WHOLE_CHARS, end_id), capacity).write.parquet(folder)
    return place_pieces(spark.read.parquet(folder), capacity)
