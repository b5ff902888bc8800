"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Vectors are turned into whole numbers and cut into equal parts; every part position
has a codebook of its own, improved in rounds.  All arithmetic is on integers, so
the codes do not depend on how rows are spread over tasks.

Equal parts are counted once, over all vectors.  A task sorts its distinct parts,
which makes them the leaves of a trie: parts that begin alike share a path.  The
trie is walked depth first.  Each node adds its own component to the distances from
all entries that its parent has summed up so far, so a common beginning is compared
only once.  At the leaves the nearest entry is known.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.session import run_dir

SCALE = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6
# Squared distances of larger components could exceed 64 bits.
LARGEST = 1 << 27
NODES = 8192


def whole_components(vector: Column) -> Column:
    """The components times ``SCALE``, rounded down; NULL for vectors that are NULL or hold NULL or non-finite components."""
    x = vector.cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(x, lambda c: F.floor(c * SCALE)))


def nearest_entries(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest row of ``book`` and its squared distance for each of the sorted, distinct ``points``."""
    size, width = points.shape
    code, error = np.empty(size, "i8"), np.empty(size, "i8")
    # The component in which a row leaves the path of the row before it.
    fork = np.concatenate([[0], (points[1:] != points[:-1]).argmax(1)])[:size]
    stack = [(0, np.zeros(min(size, 1), "i8"), size, np.zeros((min(size, 1), len(book)), "i8"))]
    while stack:
        depth, nodes, end, sums = stack.pop()
        if not len(nodes):
            continue
        if depth == width:
            code[nodes] = sums.argmin(1)
            error[nodes] = sums.min(1)
            continue
        children = nodes[0] + np.flatnonzero(fork[nodes[0] : end] <= depth)
        parent = np.searchsorted(nodes, children, "right") - 1
        for low in range((len(children) - 1) // NODES * NODES, -1, -NODES):
            some = children[low : low + NODES]
            last = children[low + NODES] if low + NODES < len(children) else end
            stack.append((depth + 1, some, last, sums[parent[low : low + NODES]] + (points[some, depth, None] - book[:, depth]) ** 2))
    return code, error


def _rows(column: pa.Array, width: int) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if len(flat) and np.abs(flat).max() >= LARGEST:
        raise ValueError(f"vector components must lie within {LARGEST // SCALE} of zero")
    return flat.reshape(-1, width)


def _improve(distinct: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the parts nearest to them."""
    parts, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), "i8")
        for batch in batches:
            position, times = batch["part"].to_numpy(), batch["times"].to_numpy()
            points = _rows(batch["point"], width)
            for part in np.unique(position).tolist():
                mine = np.flatnonzero(position == part)
                code, _ = nearest_entries(points[mine], books[part])
                weighted = np.column_stack([np.ones(len(mine), "i8"), points[mine]]) * times[mine, None]
                np.add.at(total[part], code, weighted)
        part, entry = np.nonzero(total[:, :, 0])
        yield pa.record_batch([part.astype("i4"), entry.astype("i4"), pa.array(total[part, entry].tolist(), pa.list_(pa.int64()))], names=["part", "entry", "sums"])

    sums = distinct.mapInArrow(add, "part int, entry int, sums array<bigint>").groupBy("part", "entry")
    better = books.copy()
    for row in sums.agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(width + 1)]).alias("sums")).collect():
        better[row.part, row.entry] = [s // row.sums[0] for s in row.sums[1:]]
    return better


def _encode(books: np.ndarray):
    parts, _, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _rows(batch["point"], parts * width)
            codes, errors = np.empty((len(whole), parts), "i8"), np.zeros(len(whole), "i8")
            for part in range(parts):
                points = whole[:, part * width : (part + 1) * width]
                order = np.lexsort(points.T[::-1])
                new = np.concatenate([[True], (points[order][1:] != points[order][:-1]).any(1)])[: len(order)]
                code, error = nearest_entries(points[order][new], books[part])
                place = np.empty(len(order), "i8")
                place[order] = np.cumsum(new) - 1
                codes[:, part] = code[place]
                errors += error[place]
            text = pa.array(["".join(f"{c:02x}" for c in row) for row in codes.tolist()], pa.string())
            yield pa.record_batch([batch["id"], batch["label"], text, errors], names=["id", "label", "code", "error"])

    return run


def encode_vectors(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label",
                   parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """``id, code, error, label_error, codebooks_sha256`` of every usable vector; ``id`` keeps its name.

    A codebook starts as the parts of the ``entries`` vectors with the smallest ids.
    ``code`` has two hexadecimal digits for each part, ``error`` is the squared
    distance to the entries, and ``label_error`` its sum over all vectors of the
    same label, those without one together.  Repeated rows count each time.
    Vectors that are NULL, empty or hold NULL or non-finite components take no
    part.  All others must have one length, a multiple of ``parts``.
    """
    if not 0 < entries <= 256:
        raise ValueError("two hexadecimal digits can number 1 to 256 entries")
    folder = run_dir(vectors.sparkSession, "vector_codes")
    usable = vectors.select(F.col(id).alias("id"), F.col(label).alias("label"), whole_components(F.col(vector)).alias("point")).where(F.size("point") > 0)
    first = [r["point"] for r in usable.orderBy("id", "point").limit(entries).collect()]
    empty = usable.select(F.col("id").alias(id), F.lit("").alias("code"), F.lit(0).cast("bigint").alias("error"), F.lit(0).cast("bigint").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    if not first:
        return empty
    width, rest = divmod(len(first[0]), parts)
    if rest:
        raise ValueError(f"vectors of {len(first[0])} components do not have {parts} equal parts")
    books = np.array(first, "i8").reshape(len(first), parts, width).transpose(1, 0, 2)

    pieces = F.array(*[F.slice("point", i * width + 1, width) for i in range(parts)])
    distinct = usable.select(F.posexplode(pieces).alias("part", "point")).groupBy("part", "point").agg(F.count(F.lit(1)).alias("times"))
    distinct.sortWithinPartitions("part", "point").write.parquet(f"{folder}/parts")
    distinct = vectors.sparkSession.read.parquet(f"{folder}/parts")
    for _ in range(rounds):
        books = _improve(distinct, books)

    schema = f"id {usable.schema['id'].dataType.simpleString()}, label {usable.schema['label'].dataType.simpleString()}, code string, error bigint"
    usable.mapInArrow(_encode(books), schema).write.parquet(f"{folder}/codes")
    coded = vectors.sparkSession.read.parquet(f"{folder}/codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(F.col("id").alias(id), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
