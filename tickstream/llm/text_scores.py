"""Scores of whole texts by a self-attention language model, beside those of plain word counts.

Texts are lower-cased (A to Z) and taken as words between white space, with an end
mark after the last.  Some documents are held out; everything is learned from all
the others:

* how often each word occurs, which gives the base score,
* in how many different words each subword id follows another,
* the attention model (:mod:`tickstream.llm.attention`), which predicts each word's
  first subword id from the words before it.

A text's score multiplies the model's probability of every first id with that of the
rest of the word.  Words seen before have a probability of their own after their first
id, a little less than their share; what is left goes to words spelled out id by id.
Ids that are not among the most frequent share a class, within which counts decide.

Word counts may be many: only those of the most frequent words, a fixed number, are
sent to all tasks.  Rarer words are looked up by a join.  The model learns in rounds.
In each, tasks improve copies of it on their own documents, and the copies are
averaged; every document is used in one round.
"""

from __future__ import annotations

import base64
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.llm import attention
from tickstream.llm.storage import slices
from tickstream.session import run_dir

CLASSES = 512
MARK, REST = 0, CLASSES - 1
ROUNDS = 4
FREQUENT_WORDS, FREQUENT_BYTES = 1 << 16, 64
# Taken off each word's count, to be shared out among spelled words.
DISCOUNT = 0.75
SLICE_CHARS = 2_000_000
SLICE_WORDS = 500_000
WORDS_HELD = 500_000
# No word is empty, so the end mark can be counted under that name.
END = b""
# What is added to the count of every word, known or not.
PRIOR = 0.1
# Longer words are encoded in stretches of this many characters.
STRETCH = 64


def fold(doc_id: Column) -> Column:
    """A number for each document; those with a multiple of 10 are held out."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")))


def _words(texts: pa.Array) -> list[list[bytes]]:
    # Both methods of ``bytes`` know ASCII letters and white space only, as wanted here.
    return [t.lower().split() for t in texts.cast(pa.binary()).to_pylist()]


def _slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    for low, high in slices(pc.binary_length(texts).to_pylist(), SLICE_CHARS):
        yield low, texts.slice(low, high - low)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter[bytes] = Counter()

    def counted() -> pa.RecordBatch:
        found = pa.record_batch([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])
        seen.clear()
        return found

    for batch in batches:
        for _, texts in _slices(batch["text"]):
            for words in _words(texts):
                seen.update(words)
            seen[END] += len(texts)
            if len(seen) > WORDS_HELD:
                yield counted()
    yield counted()


@cache
def _encoding(ranks_path: str) -> tiktoken.Encoding:
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("words", pat_str=rf"[^\n]{{1,{STRETCH}}}|\n", mergeable_ranks=ranks, special_tokens={})


def subword_ids(words: list[bytes], ranks_path: str) -> tuple[np.ndarray, np.ndarray]:
    """The subword ids of all words in a row, and how many each word has."""
    if not words:
        return np.empty(0, "i8"), np.empty(0, "i8")
    encoding = _encoding(ranks_path)
    ids = np.array(encoding.encode_ordinary((b" " + b"\n ".join(words) + b"\n").decode()), "i8")
    breaks = np.flatnonzero(ids == encoding.encode_single_token(b"\n"))
    return np.delete(ids, breaks), np.diff(breaks, prepend=-1) - 1


def _count_ids(ranks_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_encoding(ranks_path).n_vocab, "i8")
        for batch in batches:
            ids, sizes = subword_ids(batch["word"].to_pylist(), ranks_path)
            np.add.at(total, ids, np.repeat(batch["n"].to_numpy(), sizes))
        found = np.flatnonzero(total)
        yield pa.record_batch([found, total[found]], names=["id", "n"])

    return run


def _steps(ids: np.ndarray, sizes: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes passed through by each word, from one mark to the next: ``sizes + 1`` steps, from and to."""
    ends = np.cumsum(sizes)
    inner = classes[ids]
    return np.insert(inner, ends - sizes, MARK), np.insert(inner, ends, MARK)


def _count_steps(ranks_path: str, classes: np.ndarray):
    """In how many words each class follows another, and behind that how often each class begins a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * (CLASSES + 1), "i8")
        for batch in batches:
            ids, sizes = subword_ids(batch["word"].to_pylist(), ranks_path)
            source, target = _steps(ids, sizes, classes)
            total += np.bincount(source * CLASSES + target, minlength=len(total))
            np.add.at(total, CLASSES * CLASSES + target[source == MARK], batch["n"].to_numpy())
        found = np.flatnonzero(total)
        yield pa.record_batch([found, total[found]], names=["id", "n"])

    return run


def _summed(rows: DataFrame, run, size: int) -> np.ndarray:
    total = np.zeros(size, "i8")
    found = rows.mapInArrow(run, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    total[found["id"].to_numpy()] = found["n"].to_numpy()
    return total


def frequent_words(words: DataFrame) -> dict[bytes, int]:
    """The counts of the most frequent words, ``FREQUENT_WORDS`` at most; words of equal counts are all in or all out."""
    short = words.where(F.octet_length("word") <= FREQUENT_BYTES)
    lowest, total = None, 0
    for row in short.groupBy("n").count().orderBy(F.desc("n")).limit(FREQUENT_WORDS).collect():
        total += row["count"]
        if total > FREQUENT_WORDS:
            break
        lowest = row["n"]
    return {bytes(r["word"]): r["n"] for r in short.where(F.col("n") >= lowest).collect()} if lowest else {}


class Spelling:
    """The classes of subword ids, and how likely words are once their first class is known."""

    def __init__(self, words: DataFrame, frequent: dict[bytes, int], ranks_path: str):
        self.ranks_path = ranks_path
        self.frequent = frequent
        named = words.where(F.col("word") != F.lit(END))
        counts = _summed(named, _count_ids(ranks_path), _encoding(ranks_path).n_vocab)
        self.classes = np.full(len(counts), REST)
        self.classes[np.argsort(-counts, kind="stable")[: CLASSES - 2]] = np.arange(1, REST)
        rest = self.classes == REST
        self.share = np.where(rest, np.log10((counts + 1) / (counts[rest].sum() + rest.sum())), 0.0)

        counts = _summed(named, _count_steps(ranks_path, self.classes), CLASSES * (CLASSES + 1)).reshape(-1, CLASSES)
        steps, self.first_counts = counts[:CLASSES], counts[CLASSES]
        inner = steps[1:].sum(0) + 1.0
        self.step = np.log10((steps + inner / inner.sum()) / (steps.sum(1, keepdims=True) + 1))
        self.spelled_share = np.log10((DISCOUNT * steps[MARK] + 1) / (self.first_counts + 1))

    def describe(self, words: list[bytes]) -> tuple[np.ndarray, ...]:
        """Each word's first and last class, and log10 of the probability of the rest of it, given its first class.

        For words that are not frequent this is the probability of spelling them.
        Then come the logarithm of the count at which they would be as likely by their count alone,
        and the counts of frequent words, -1 for others.
        """
        ids, sizes = subword_ids(words, self.ranks_path)
        if not len(ids):
            return np.empty(0, "i2"), np.empty(0, "i2"), np.empty(0), np.empty(0, "f4"), np.empty(0, "i8")
        source, target = _steps(ids, sizes, self.classes)
        starts = np.cumsum(sizes + 1) - sizes - 1
        cost = self.step[source, target]
        cost[starts] = 0
        first = target[starts]
        rest = np.add.reduceat(cost, starts) + np.add.reduceat(self.share[ids], np.cumsum(sizes) - sizes) + self.spelled_share[first]
        even = rest + np.log10(self.first_counts[first] + 1)
        count = np.fromiter((self.frequent.get(w, -1) for w in words), "i8", len(words))
        known = np.flatnonzero(count > 0)
        rest[known] += _gain(np.log10(count[known] - DISCOUNT) - even[known])
        return first.astype("i2"), source[starts + sizes].astype("i2"), rest, even.astype("f4"), count


def _gain(odds: np.ndarray) -> np.ndarray:
    """log10 of 1 + 10^odds, for any odds."""
    return np.maximum(odds, 0) + np.log10(1 + np.power(10, -np.abs(odds)))


def _describe_texts(spelling: Spelling, tokens: int, distinct: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        # Words are described when they first occur, and kept for the texts that follow.
        place: defaultdict[bytes, int] = defaultdict()
        place.default_factory = place.__len__
        words, described = pa.array([], pa.binary()), spelling.describe([])
        for batch in batches:
            for low, texts in _slices(batch["text"]):
                if len(place) > WORDS_HELD:
                    place.clear()
                    words, described = words[:0], spelling.describe([])
                split = _words(texts)
                at = np.fromiter(map(place.__getitem__, chain.from_iterable(split)), "i8")
                new = list(islice(place, len(words), None))
                words = pa.concat_arrays([words, pa.array(new, pa.binary())])
                described = tuple(map(np.concatenate, zip(described, spelling.describe(new))))
                first, last, rest, even, count = described
                base = np.where(count < 0, 0.0, np.log10((np.maximum(count, 0) + PRIOR) / (tokens + PRIOR * (distinct + 1))))
                ends = np.cumsum([len(w) for w in split])
                sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(x[at])])[ends], prepend=0)
                offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
                rare = count[at] < 0
                rare_words = pa.StructArray.from_arrays([words, pa.array(even)], ["word", "even"])
                rare_offsets = pa.array(np.concatenate([[0], np.cumsum(rare)])[np.concatenate([[0], ends])], pa.int32())
                ids = np.arange(number, number + len(split))
                number += len(split)
                yield pa.record_batch({
                    "row": ids,
                    "doc_id": batch["doc_id"].slice(low, len(split)),
                    "fold": batch["fold"].slice(low, len(split)),
                    "first": pa.ListArray.from_arrays(offsets, first[at]),
                    "last": pa.ListArray.from_arrays(offsets, last[at]),
                    "spelled": sums(rest),
                    "base": sums(base),
                    "known": sums((count > 0).astype("i8")),
                    "rare": pa.ListArray.from_arrays(rare_offsets, rare_words.take(pa.array(at[rare]))),
                })

    return run


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in slices(pc.list_value_length(batch["first"]).to_pylist(), SLICE_WORDS):
            yield batch.slice(low, high - low)


def _line(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """All texts of a batch in a line: each word's classes with a mark in front of every text, what comes next, and the texts' bounds."""
    sizes = pc.list_value_length(batch["first"]).to_numpy().astype("i8")
    ends = np.cumsum(sizes)
    first, last = (batch[c].flatten().to_numpy().astype("i8") for c in ("first", "last"))
    bounds = np.cumsum(sizes + 1)
    return np.insert(first, ends - sizes, MARK), np.insert(last, ends - sizes, MARK), np.insert(first, ends, MARK), bounds - sizes - 1, bounds


def _improve(model: dict[str, np.ndarray], rows: DataFrame, rate: float) -> dict[str, np.ndarray]:
    """The average of the models that the tasks make of ``model``, weighted by the words they learned from."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner, weight = attention.Learner(model, rate), 0
        for batch in _parts(batches):
            line = _line(batch)
            learner.learn(*line)
            weight += len(line[0])
        if weight:
            values = [v.ravel().tolist() for v in learner.model.values()]
            yield pa.record_batch([pa.array(list(model)), pa.array([weight] * len(values), pa.int64()), pa.array(values, pa.list_(pa.float32()))], names=["name", "weight", "values"])

    def average(group: pa.Table) -> pa.Table:
        values = np.stack(group["values"].to_pylist())
        mean = np.average(values, axis=0, weights=group["weight"].to_numpy())
        return pa.table({"name": group["name"][:1], "values": pa.array([mean.tolist()], pa.list_(pa.float32()))})

    learned = rows.select("first", "last").mapInArrow(learn, "name string, weight bigint, values array<float>")
    found = {r["name"]: r["values"] for r in learned.groupBy("name").applyInArrow(average, "name string, values array<float>").collect()}
    return {k: np.array(found[k], "f4").reshape(v.shape) if found else v for k, v in model.items()}


def _score(model: dict[str, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            first, last, target, starts, ends = _line(batch)
            found = np.concatenate([[0.0], np.cumsum(attention.log_probabilities(model, first, last, target, starts, ends))])
            score = (found[ends] - found[starts]) / math.log(10) + batch["spelled"].to_numpy()
            kept = [batch[c] for c in ("row", "doc_id", "fold", "base", "known")]
            yield pa.record_batch([*kept, pa.array(ends - starts), pa.array(score)], names=["row", "doc_id", "fold", "base", "known", "n_tokens", "score"])

    return run


def score_texts(documents: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``documents``.

    Scores are base-10 logarithms of a text's probability.  NULL texts count as
    empty: they consist of the end mark.  ``ranks_path`` is a file of byte-pair
    ranks that ``tiktoken`` reads.  Repeated rows are learned from and scored each time.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "text_scores")
    docs = documents.select("doc_id", fold(F.col("doc_id")).alias("fold"), F.coalesce("text", F.lit("")).alias("text"))
    training = docs.where("fold % 10 != 0").select("text")
    training.mapInArrow(_count_words, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words").where("n > 0")
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("n").alias("distinct")).first()
    frequent = frequent_words(words)
    ends = words.where(F.col("word") == F.lit(END)).agg(F.sum("n")).first()[0] or 0
    all_words = PRIOR * (size["distinct"] + 1) + size["tokens"]

    spelling = Spelling(words, frequent, ranks_path)
    described = docs.mapInArrow(
        _describe_texts(spelling, size["tokens"], size["distinct"]),
        "row bigint, doc_id " + docs.schema["doc_id"].dataType.simpleString()
        + ", fold bigint, first array<smallint>, last array<smallint>, spelled double, base double, known bigint, rare array<struct<word: binary, even: float>>",
    )
    turn = F.when(F.col("fold") % 10 == 0, -1).otherwise(F.floor(F.col("fold") / 10) % ROUNDS).cast("int")
    described.withColumn("turn", turn).write.partitionBy("turn").parquet(f"{folder}/texts")
    texts = spark.read.schema(described.schema.add("turn", "integer")).parquet(f"{folder}/texts")

    first_counts = spelling.first_counts.copy()
    first_counts[MARK] = ends
    model = attention.new_model(first_counts)
    for number in range(ROUNDS):
        model = _improve(model, texts.where(F.col("turn") == number), attention.LEARNING_RATE / (1 + number))

    scored = texts.select("row", "doc_id", "fold", "base", "known", "spelled", "first", "last").mapInArrow(
        _score(model), "row bigint, doc_id " + docs.schema["doc_id"].dataType.simpleString() + ", fold bigint, base double, known bigint, n_tokens bigint, score double"
    )
    # As in ``_gain``, for the words whose counts only the join tells.
    odds = F.log10(F.col("n") - DISCOUNT) - F.col("even")
    rare = texts.select("row", F.inline("rare")).join(words, "word", "left").groupBy("row").agg(
        F.sum(F.log10((F.coalesce("n", F.lit(0)) + PRIOR) / all_words)).alias("rare_base"),
        F.count("n").alias("rare_known"),
        F.sum(F.greatest(odds, F.lit(0.0)) + F.log10(1 + F.pow(F.lit(10.0), -F.abs(odds)))).alias("rare_gain"),
    )
    end_base = math.log10((ends + PRIOR) / all_words)
    return scored.join(rare, "row", "left").select(
        "doc_id",
        (F.col("fold") % 10 == 0).alias("held_out"),
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(size["tokens"]).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) + end_base).alias("base_score"),
        (F.col("score") + F.coalesce("rare_gain", F.lit(0.0))).alias("score"),
    )
