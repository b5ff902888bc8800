"""Groups of near-duplicate documents: an exact similarity join on word shingles.

Two documents link when the Jaccard similarity of their sets of five-word
shingles reaches a threshold.  Linked documents, directly or through others, form
a group.

Candidates come from keys that similar sets must share.  Shingles are put in one
global order, common ones last.  If two sets are similar enough, the first few
of their shingles (the prefix) have at least one in common, and slightly longer
prefixes have two.  Small sets are therefore indexed by all pairs of shingles in
their prefix, large sets by the single shingles; the size at which it changes is
the one with the least estimated cost, and sets around it are indexed both ways.

Candidates are not listed as pairs.  Most sets of a list only share a passage.  They
are told apart by sketches: bitmaps with one bit for each shingle, whose common bits
tell how many shingles two sets can share at most.  Sets that may be similar by their
sketches, directly or through others, form a cluster.  Only then do whole sets travel,
each to its cluster, where the groups are traced: once a set has joined a group, no
other set of that group is compared with it.  No two similar sets are in different
clusters, so the result is complete.  Of lists that hold the same sets, as a shared
passage makes them, only one is kept.

Shingles and sets are named by 64-bit hashes.  To be compared, a set travels as
its compressed text, which takes about a third of the room of its hashes.
"""

from __future__ import annotations

import functools
import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tickstream.llm.storage import shuffles_deleted, slices
from tickstream.operators.graph import connected_components
from tickstream.session import run_dir

SHINGLE_WORDS = 5
PERCENT = 80
SLICE_BYTES = 2_000_000
# How many common shingles are put last.  The order only affects the speed.
COMMON_SHINGLES = 500_000
# Larger sets always have more pairs in their prefix than single shingles are worth.
LARGEST_SMALL_SET = 64
BLOCK_SHINGLES = 1_000_000

_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256))
_BYTES = np.random.default_rng(5).integers(1, 2**63, 256).astype("u8")[_LOWER] | np.uint64(1)
_STEP, _WORD_STEP = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads differences over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse modulo 2**64."""
    up, down = np.full(n, _STEP, "u8"), np.full(n, pow(_STEP, -1, 2**64), "u8")
    up[0] = down[0] = 1
    return np.cumprod(up, dtype="u8"), np.cumprod(down, dtype="u8")


def shingle_sets(texts: pa.StringArray, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased.  A text with fewer words than a shingle has one shingle of all
    its words; NULL and blank texts have none.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], "i8")[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]] if offsets[-1] > offsets[0] else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    n = len(data)
    if not n:
        return [np.empty(0, "u8")] * len(texts)
    space = np.ones(n + 2, bool)
    space[1:-1] = _SPACES[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(~space[1:-1] & (space[:-2] | edge[:-1]))
    ends = np.flatnonzero(~space[1:-1] & (space[2:] | edge[1:])) + 1
    up, down = _powers(1 << int(n).bit_length())
    sums = np.concatenate([np.zeros(1, "u8"), np.cumsum(_BYTES[data] * up[:n], dtype="u8")])
    words = _mix((sums[ends] - sums[starts]) * down[starts])
    first = np.searchsorted(starts, offsets)
    padded = np.concatenate([words, np.zeros(size, "u8")])
    runs = np.zeros(len(words), "u8")
    for i in range(size):
        runs = runs * np.uint64(_WORD_STEP) + padded[i : i + len(words)]
    runs = _mix(runs)
    out = []
    for a, b in zip(first.tolist(), first[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(runs[a : b - size + 1]))
        elif b > a:
            out.append(np.frombuffer(hashlib.blake2b(words[a:b].tobytes(), digest_size=8).digest(), "u8"))
        else:
            out.append(np.empty(0, "u8"))
    return out


def set_name(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def sketch(shingles: np.ndarray) -> bytes:
    """A bitmap with a bit for each shingle; several may share one.  Its length is a power of two above their number."""
    bits = np.zeros(1 << max(6, len(shingles).bit_length()), bool)
    bits[shingles & np.uint64(len(bits) - 1)] = True
    return np.packbits(bits).tobytes()


def sketch_clusters(sizes: np.ndarray, sketches: list[bytes]) -> np.ndarray:
    """For each set one of its cluster: sets that may be similar, as far as their sketches tell, are in the same."""
    lengths = np.array([len(s) // 8 for s in sketches])
    order = np.argsort(sizes, kind="stable")
    cluster = np.arange(len(sizes))
    for length in np.unique(lengths):
        # Similar sets have sketches of the same length or of the next, which is folded.
        own, longer = order[lengths[order] == length], order[lengths[order] == 2 * length]
        bits = np.frombuffer(b"".join(sketches[i] for i in own), "u8").reshape(-1, length)
        folded = np.frombuffer(b"".join(sketches[i] for i in longer), "u8").reshape(-1, 2, length)
        bits, sets = np.concatenate([bits, folded[:, 0] | folded[:, 1]]), np.concatenate([own, longer])
        n = sizes[sets]
        hidden = n - np.bitwise_count(bits).sum(1, dtype="i8")
        for i, end in enumerate(np.searchsorted(n, n[: len(own)] * 100 // PERCENT, "right").tolist()):
            if end > i + 1:
                others = slice(i + 1, end)
                both = np.bitwise_count(bits[others] & bits[i]).sum(1, dtype="i8") + np.minimum(hidden[others], hidden[i])
                near = both * 100 >= PERCENT * (n[others] + n[i] - both)
                met = np.unique(cluster[np.append(sets[others][near], sets[i])])
                if len(met) > 1:
                    cluster[np.isin(cluster, met)] = met[0]
    return cluster


def prefix_length(n: np.ndarray | int, shared: int, percent: int = PERCENT):
    """How many of ``n`` ordered shingles hold at least ``shared`` common ones with any similar set."""
    return np.minimum(n, n - -(-n * percent // 100) + shared)


def _over_sets(documents: DataFrame, make, schema: str) -> DataFrame:
    """Run ``make(ids, sets, texts)``, which returns columns, over slices of bounded size."""
    names = [x.split()[0] for x in schema.split(", ")]

    def run(batches):
        for batch in batches:
            for a, b in slices(pc.fill_null(pc.binary_length(batch["text"]), 0).to_pylist(), SLICE_BYTES):
                part = batch.slice(a, b - a)
                yield pa.record_batch(make(part["doc_id"], shingle_sets(part["text"]), part["text"]), names=names)

    return documents.select("doc_id", "text").mapInArrow(run, schema)


def _summaries(documents: DataFrame, folder: str) -> DataFrame:
    """``doc_id, n_shingles, set_id, sketch, repeats``; ``repeats`` are shingles of several neighbouring documents."""

    def make(ids, sets, texts):
        found, times = np.unique(np.concatenate(sets), return_counts=True)
        often = times > 1
        repeats = [found[often].view("i8").tolist()] + [None] * (len(sets) - 1)
        return [
            ids,
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([set_name(s) for s in sets], pa.int64()),
            pa.array([sketch(s) for s in sets], pa.binary()),
            pa.array(repeats, pa.list_(pa.int64())),
        ]

    _over_sets(documents, make, "doc_id bigint, n_shingles bigint, set_id bigint, sketch binary, repeats array<bigint>").write.parquet(folder)
    return documents.sparkSession.read.parquet(folder)


def common_shingles(summaries: DataFrame, most: int = COMMON_SHINGLES) -> np.ndarray:
    """The hashes of the shingles seen most often, the least common first; ``most`` bounds their number."""
    counts = summaries.select(F.explode("repeats").alias("h")).groupBy("h").count().orderBy(F.desc("count"), "h").limit(most)
    return np.array([r["h"] for r in counts.collect()][::-1], "i8").view("u8")


def largest_small_set(sizes: dict[int, int], list_length: float) -> int:
    """The set size up to which indexing by pairs of shingles costs less than scanning lists.

    ``sizes`` counts the sets of each size; ``list_length`` is how many sets an
    average entry of a single shingle's list meets there.
    """
    n = np.arange(LARGEST_SMALL_SET + 1)
    count = np.array([sizes.get(int(i), 0) for i in n])
    two, one = prefix_length(n, 2), prefix_length(n, 1)
    pairs = np.cumsum(count * (two * (two - 1) // 2))
    scans = count * one * (1 + list_length)
    cost = [pairs[b] + scans[n * 100 >= b * PERCENT].sum() for b in n]
    return int(np.argmin(cost))


def _ordered_prefix(shingles: np.ndarray, n: int, common: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The first ``n`` shingles in the global order: by hash, common ones last and by frequency."""
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        is_common = common[at] == shingles
        rare = shingles[~is_common]
        if len(rare) < n:
            return np.concatenate([rare, shingles[is_common][np.argsort(rank[at[is_common]])]])[:n]
        return rare[:n]
    return shingles[:n]


def index_keys(documents: DataFrame, common: np.ndarray, boundary: int, largest: int | None = None) -> DataFrame:
    """``key, set_id``: every document's set under the keys that similar sets share with it.

    Sets of up to ``boundary`` shingles are indexed by pairs.  ``largest`` leaves
    out larger sets.
    """
    by_hash = np.argsort(common)
    common, rank = common[by_hash], by_hash

    def make(ids, sets, texts):
        keys, names = [np.empty(0, "u8")], []
        for s in sets:
            made = []
            if largest is not None and len(s) > largest:
                names.append(np.empty(0, "i8"))
                continue
            if 0 < len(s) <= boundary:
                p = _ordered_prefix(s, int(prefix_length(len(s), 2)), common, rank)
                a, b = np.triu_indices(len(p), 1)
                # Sets of up to four shingles are only similar to equal ones.
                made.append(_mix(np.minimum(p[a], p[b]) * np.uint64(_WORD_STEP) + np.maximum(p[a], p[b])))
            if len(s) and len(s) * 100 >= boundary * PERCENT:
                made.append(_ordered_prefix(s, int(prefix_length(len(s), 1)), common, rank))
            keys += made
            names.append(np.full(sum(map(len, made)), set_name(s), "i8"))
        return [pa.array(np.concatenate(keys).view("i8")), pa.array(np.concatenate(names) if names else np.empty(0, "i8"))]

    return _over_sets(documents.where("doc_id IS NOT NULL"), make, "key bigint, set_id bigint")


def _packed_sets(documents: DataFrame) -> DataFrame:
    """``set_id, n, packed``: every document's set, its size and its compressed text."""

    def make(ids, sets, texts):
        pack = zstandard.ZstdCompressor(level=3).compress
        packed = [pack(t.as_buffer() if t.is_valid else b"") for t in texts]
        return [pa.array([set_name(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array(packed, pa.binary())]

    return _over_sets(documents, make, "set_id bigint, n bigint, packed binary")


def _unpacked(packed: pa.Array):
    """The sets of compressed texts, one after the other."""
    unpack = zstandard.ZstdDecompressor().decompress
    for a, b in slices(pc.binary_length(packed).to_pylist(), SLICE_BYTES // 4):
        texts = pa.array([unpack(x) for x in packed[a:b].to_pylist()], pa.large_binary())
        yield from shingle_sets(texts.cast(pa.large_string()))


def linked_roots(names: np.ndarray, sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """``(set, root)`` for every set that links, directly or through others, to the root of its group.

    Groups are traced from set to set; each is compared only with sets that no
    group has taken yet and whose size allows a link.
    """
    by_size = np.argsort([len(s) for s in sets], kind="stable")
    names, sets = names[by_size], [sets[i] for i in by_size]
    sizes = np.array([len(s) for s in sets])
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    flag = np.zeros(tokens.max() + 1, bool)
    ends = np.cumsum(sizes)
    of = [tokens[e - n : e] for e, n in zip(ends, sizes)]
    free = np.arange(len(sets))
    held, held_tokens, held_starts = free, tokens, ends - sizes
    out = []
    while len(free):
        root, queue, free = free[0], [free[0]], free[1:]
        while queue and len(free):
            i = queue.pop()
            if 2 * len(free) < len(held):
                held = free
                held_tokens = np.concatenate([of[j] for j in held])
                held_starts = np.cumsum(sizes[held]) - sizes[held]
            least, most = -(-sizes[i] * percent // 100), sizes[i] * 100 // percent
            a, b = np.searchsorted(sizes[held], [least, most + 1])
            if a == b:
                continue
            alike, first = held[a:b], held_starts[a]
            flag[of[i]] = True
            both = np.add.reduceat(flag[held_tokens[first : held_starts[b - 1] + sizes[alike[-1]]]], held_starts[a:b] - first, dtype="i8")
            flag[of[i]] = False
            near = alike[both * 100 >= percent * (sizes[alike] + sizes[i] - both)]
            near = near[np.isin(near, free, assume_unique=True)]
            free = np.setdiff1d(free, near, assume_unique=True)
            queue += near.tolist()
            out += [(int(names[j]), int(names[root])) for j in near.tolist()]
    return out


def _over_lists(assigned: DataFrame, sets: DataFrame, unpack, make, schema: str) -> DataFrame:
    """Run ``make(names, sets)``, which returns columns, over each list of ``assigned`` (``set_id, list``), in blocks.

    Two sets of a list meet in at least one block.  ``sets`` has ``set_id``, ``n`` and
    what ``unpack`` takes from a batch, one item for each row.
    """
    sizes = assigned.join(sets.select("set_id", "n").distinct(), "set_id")
    blocks = sizes.groupBy("list").agg((F.floor(F.sum("n") / BLOCK_SHINGLES) + 1).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (
        assigned.join(blocks, "list")
        .select("list", "set_id", own.alias("own"), other.alias("other"))
        .select("set_id", "list", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
        .join(sets, "set_id")
    )
    columns = [x.split()[0] for x in schema.split(", ")]

    def run(batches):
        at, names, held = None, [], []

        def made():
            if len(names) > 1:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in make(np.array(names), held)], names=columns)

        for batch in batches:
            rows = zip(zip(*(batch[c].to_pylist() for c in ("list", "a", "b"))), batch["set_id"].to_pylist(), unpack(batch))
            for key, name, item in rows:
                if key != at:
                    yield from made()
                    at, names, held = key, [], []
                names.append(name)
                held.append(item)
        yield from made()

    return dealt.repartition("list", "a", "b").sortWithinPartitions("list", "a", "b", "set_id").mapInArrow(run, schema)


def _compare_lists(assigned: DataFrame, sets: DataFrame) -> DataFrame:
    """``src, dst`` links within each list of ``assigned`` (``set_id, list``)."""

    def make(names, held):
        found = linked_roots(names, held)
        return [[x[i] for x in found] for i in (0, 1)]

    return _over_lists(assigned, sets.select("set_id", "n", "packed"), lambda batch: _unpacked(batch["packed"]), make, "src bigint, dst bigint")


def _clusters(lists: DataFrame, summaries: DataFrame, folder: str) -> DataFrame:
    """``set_id, list``: the sets that may be similar to another one of their lists (``key, set_id``), by cluster."""
    sketches = summaries.select("set_id", F.col("n_shingles").alias("n"), "sketch").join(lists.select("set_id").distinct(), "set_id", "left_semi")

    def make(names, held):
        first = names[sketch_clusters(np.array([n for n, _ in held]), [s for _, s in held])]
        return [names[names != first], first[names != first]]

    unpack = lambda batch: zip(batch["n"].to_pylist(), batch["sketch"].to_pylist())
    found = _over_lists(lists.withColumnRenamed("key", "list"), sketches.dropDuplicates(["set_id"]), unpack, make, "src bigint, dst bigint")
    with shuffles_deleted(lists.sparkSession):
        found.distinct().write.parquet(folder)
    links = lists.sparkSession.read.parquet(folder)
    nodes = links.select(F.explode(F.array("src", "dst")).alias("node"))
    return connected_components(nodes, links).select(F.col("node").alias("set_id"), F.col("component").alias("list"))


def _distinct_lists(lists: DataFrame) -> DataFrame:
    """``lists`` (``key, set_id``) without those that hold the same sets as another one."""
    members = lists.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("set_id")).alias("x"), F.bit_xor(F.xxhash64("set_id", F.lit(1))).alias("y")
    )
    return lists.join(members.groupBy("n", "x", "y").agg(F.min("key").alias("key")).select("key"), "key", "left_semi")


def similar_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents`` (``doc_id, text``).

    ``component_id`` is the smallest ``doc_id`` of the document's group, its own
    if nothing is similar.  Documents without words link with nothing.  Rows
    without ``doc_id`` take no part and have no ``component_id``.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "similar")

    def written(df: DataFrame, name: str) -> DataFrame:
        with shuffles_deleted(spark):
            df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    summaries = _summaries(documents, f"{folder}/summaries")
    common = common_shingles(summaries)
    distinct = summaries.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    small = distinct.where(F.col("n") <= LARGEST_SMALL_SET)
    sizes = {r["n"]: r["count"] for r in small.groupBy("n").count().collect()}
    met = index_keys(documents, common, 0, LARGEST_SMALL_SET).distinct().groupBy("key").count().agg(F.sum(F.col("count") * F.col("count")) / F.sum("count")).first()[0]
    keys = index_keys(documents, common, largest_small_set(sizes, float(met or 1.0)))
    # A key matters if it stands next to itself under another set.
    order = Window.partitionBy("key").orderBy("set_id")
    shared = keys.select("key", "set_id", F.lag("set_id").over(order).alias("_a"), F.lead("set_id").over(order).alias("_b"))
    entries = shared.where("_a != set_id OR _b != set_id").select("key", "set_id").distinct().join(distinct.select("set_id", "n"), "set_id")
    # Of these, only sets of about the same size can be similar.
    by_size = Window.partitionBy("key").orderBy("n", "set_id")
    near = (F.lag("n").over(by_size) * 100 >= F.col("n") * PERCENT) | (F.col("n") * 100 >= F.lead("n").over(by_size) * PERCENT)
    lists = written(_distinct_lists(written(entries.withColumn("near", near).where("near").select("key", "set_id"), "entries")), "lists")
    clusters = written(_clusters(lists, summaries, f"{folder}/alike"), "clusters")

    wanted = clusters.join(distinct, "set_id").select("doc_id")
    sets = written(_packed_sets(documents.join(wanted, "doc_id", "left_semi")), "sets")

    links = written(_compare_lists(clusters, sets), "links")
    return _finish(summaries, clusters.select(F.col("set_id").alias("node")), links)


def _finish(summaries: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Every document with the smallest id of its group."""
    groups = connected_components(nodes, links).select(F.col("node").alias("set_id"), "component")
    placed = summaries.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least = placed.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("least"))
    own = F.when(F.col("doc_id").isNotNull(), F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")))
    return placed.join(least, "component", "left").select("doc_id", "n_shingles", own.alias("component_id"))
