"""Bottom-k sketches of word shingles: small document fingerprints that merge.

A document's shingles are its distinct runs of five lower-cased words.  Every
shingle is hashed to 48 bits, and the ``k`` smallest hashes form the sketch: an
even sample of the shingles, the same shingles being drawn in every document
that holds them.  Sketches of parts merge into the sketch of the whole, and two
sketches estimate resemblance, containment and numbers of distinct shingles.
Everything is made of column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
HASH_BITS = 48
BLOCK_ROWS = 2000


def shingle_hashes(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """The 48-bit hashes of a text's shingles, repeats included; one for the whole text if it has fewer words.

    NULL, empty and blank texts have none.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")
    hashed = F.transform(words, lambda w: F.xxhash64(w))

    def runs(h: Column) -> Column:
        starts = F.slice(h, 1, F.greatest(F.size(h) - (size - 1), F.least(F.size(h), F.lit(1))))
        return F.transform(starts, lambda x, i: F.shiftrightunsigned(F.xxhash64(x, *[F.get(h, i + j) for j in range(1, size)]), 64 - HASH_BITS))

    # The outer one-element transform names the word hashes, so they are computed once per text.
    return F.get(F.transform(F.array(hashed), runs), 0)


def bottom(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """The ``k`` smallest distinct values of an array, ascending."""
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def sketch(text: Column, k: int = SKETCH_SIZE) -> Column:
    return bottom(shingle_hashes(text), k)


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of the union of what two sketches describe."""
    return bottom(F.concat(a, b), k)


def merge_groups(sketches: DataFrame, key: str, column: str = "sketch", k: int = SKETCH_SIZE) -> DataFrame:
    """``key, column``: one sketch for each key, merged from any number of parts.

    Ranking within a key keeps only ``k`` hashes per task before the shuffle,
    so a key with very many parts neither moves nor gathers them all.  Keys
    whose parts are all empty get an empty sketch.
    """
    hashes = sketches.select(key, F.explode(column).alias("_h")).distinct()
    kept = hashes.withColumn("_rank", F.row_number().over(Window.partitionBy(key).orderBy("_h"))).where(F.col("_rank") <= k)
    merged = kept.groupBy(F.col(key).alias("_key")).agg(F.sort_array(F.collect_list("_h")).alias("_merged"))
    keys = sketches.select(key).distinct()
    empty = F.array().cast("array<bigint>")
    return keys.join(merged, F.col(key).eqNullSafe(F.col("_key")), "left").select(key, F.coalesce("_merged", empty).alias(column))


def distinct_shingles(s: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact while a sketch holds fewer than ``k``."""
    return F.when(F.size(s) < k, F.size(s).cast("double")).otherwise((k - 1) * F.lit(float(2**HASH_BITS)) / F.element_at(s, -1))


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity of two texts' shingle sets; 1 for equal sketches, empty ones included."""
    union = merge(a, b, k)
    shared = F.size(F.array_intersect(F.array_intersect(a, b), union))
    return F.when(a == b, 1.0).otherwise(shared / F.size(union))


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second holds too; 1 if the first has none."""
    overlap = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), overlap / distinct_shingles(a, k)))


def as_text(s: Column) -> Column:
    """A sketch as base64 text, eight characters for each hash."""
    return F.base64(F.unhex(F.array_join(F.transform(s, lambda x: F.lpad(F.hex(x), HASH_BITS // 4, "0")), "")))


def in_order():
    """The window over one block of :func:`with_next_text`."""
    return Window.partitionBy("block").orderBy("order_id", "text")


def with_next_text(documents: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``doc_id, text, next_text, block, order_id``: each document with the next one's text by ascending ``doc_id``.

    The last document is followed by the first.  Ids are cut by quantiles into
    blocks of about ``block_rows`` rows, a thousand at most.  Rows are ordered
    within a block (:func:`in_order`); the last one of a block takes the first text
    of the next.  NULL texts count as empty.  Rows without ``doc_id``
    come first, and rows with equal ids follow one another by text.
    """
    docs = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(-(2**63))).alias("order_id"))
    n = docs.count()
    steps = min(1000, n // block_rows)
    cuts = docs.agg(F.percentile_approx("order_id", [i / steps for i in range(1, steps)], 10000)).first()[0] if steps > 1 else None
    cuts = F.array(*[F.lit(c).cast("bigint") for c in sorted(set(cuts or []))]).cast("array<bigint>")
    docs = docs.withColumn("block", F.size(F.filter(cuts, lambda c: c < F.col("order_id"))))
    starts = [r[0] for r in docs.groupBy("block").agg(F.min("order_id").alias("order_id")).orderBy("block").select("order_id").collect()]
    following = {a: b for a, b in zip(starts, starts[1:] + starts[:1])}
    firsts = docs.where(F.col("order_id").isin(starts)).groupBy("order_id").agg(F.min("text").alias("_after")).withColumnRenamed("order_id", "_first")
    after = F.create_map(*[F.lit(x).cast("bigint") for pair in following.items() for x in pair]) if starts else F.lit(None).cast("map<bigint,bigint>")
    ranked = docs.select(
        "doc_id", "text", "block", "order_id", F.lead("text").over(in_order()).alias("_next"), F.min("order_id").over(Window.partitionBy("block")).alias("_start")
    )
    last = F.when(F.col("_next").isNull(), F.element_at(after, F.col("_start")))
    return ranked.withColumn("_first", last).join(F.broadcast(firsts), "_first", "left").select(
        "doc_id", "text", F.coalesce("_next", "_after").alias("next_text"), "block", "order_id"
    )


def compare_with_edits(documents: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """Fingerprints of all documents and of edited copies, with estimated likenesses.

    The edited copy of a document of ``n`` characters replaces its last
    ``n // 4`` by as many from the start of the next document.  Returns
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``, one row for each input row; NULL texts count as
    empty.
    """
    texts = with_next_text(documents).withColumn("n_chars", F.length("text").cast("bigint"))
    moved = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - moved), F.substring("next_text", F.lit(1), moved))
    # The next document's sketch is the next row's; only the last row of a block makes it anew.
    following = F.lead("_own").over(in_order())
    sketched = texts.withColumn("_own", sketch(F.col("text"), k)).withColumn("_following", following).select(
        "doc_id",
        "n_chars",
        F.sha2(edited, 256).alias("edited_sha256"),
        "_own",
        sketch(edited, k).alias("_edited"),
        F.coalesce("_following", sketch(F.col("next_text"), k)).alias("_next"),
    )
    return sketched.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("_own")).alias("fingerprint"),
        as_text(F.col("_edited")).alias("edited_fingerprint"),
        resemblance(F.col("_own"), F.col("_edited"), k).alias("near_edited"),
        resemblance(F.col("_own"), F.col("_next"), k).alias("near_next"),
    )
