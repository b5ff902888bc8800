"""Quality scores from a language model trained on trusted text.

The model is an interpolated modified Kneser-Ney model of words: it predicts
each word of a text from the two before it.  Text unlike the trusted one
(symbol noise, lists of rare words, words in disorder) gets a high perplexity.  Each language has its own threshold, taken from quantiles of
the perplexity of its trusted documents.  A common word said over and over is
not unlikely to such a model, so immediate repetitions are counted as well.

No document is judged by what was learned from itself: documents are dealt into
two halves by their id, and each half is scored by the model of the other.

The model grows with the corpus, so no task ever holds all of it.  It is learned
once from the trusted text and stored by ranges of hashed word sequences.  Texts
are worked on in chunks.  A chunk sends its distinct sequences, sorted, to the
ranges they lie in.  In learning, longest sequences first, each range adds up what
the chunks counted and tells one chunk that it owns a sequence; this one alone
reports the sequence to the counts of the shorter ones.  In scoring, each range
answers with its counts.  Documents are scored in ``WAVES``, so the disk holds the
model and one wave.
"""

from __future__ import annotations

import secrets
import unicodedata
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.storage import open_store, publish, shuffles_deleted, slices
from tickstream.session import run_dir

ORDER = 3
CHUNK_CHARS = 5_000_000
# How many chunks of trusted text a range of the model has the sequences of.
CHUNKS_PER_RANGE = 6
# A range is added up, stored and searched in so many pieces, of which a task expands one at a time.
PIECES = 8
WAVES = 6
SLICE_CHARS = 500_000
# Of a billion sequences, one in 16,000 unseen ones is taken for a seen one.
KEY_BITS = 44
# A language's threshold on the logarithm of the perplexity is its upper
# quartile plus this many interquartile ranges, in trusted documents.
FENCE = 3.0
# Short texts say little: each is judged as if it went on for this many words
# with the median perplexity of its language.
PRIOR_WORDS = 20
# The share of words that repeat the word before may exceed the upper quartile of trusted documents by this much.
MORE_REPEATED = 0.2
FACTOR = 0x9E3779B97F4A7C15
START = np.uint64(1)
# Longer runs without a space count as several words.
LONGEST_WORD = 24
# What is summed for a sequence: its own count, and the total and the numbers of
# sequences seen once, twice and more often among those that go on from it.
COUNTS = ["n", "total", "once", "twice", "more"]
IPC = pa.ipc.IpcWriteOptions(compression="zstd")
BLOCK = "n int, part int, chunk bigint, half int, keys binary, counts binary"


@cache
def _symbols() -> tuple[np.ndarray, np.ndarray]:
    """Kind (0 space, 1 letter or digit, 2 other, 3 a word of its own) and code of each UTF-16 unit; digits are alike."""
    names = [unicodedata.category(chr(i)) for i in range(1 << 16)]
    kinds = np.array([0 if c[0] == "Z" or c == "Cc" else 1 if c[0] in "LNM" else 2 for c in names], "u1")
    for a, b in ((0x3040, 0x3100), (0x3400, 0x4DC0), (0x4E00, 0xA000)):  # scripts without spaces between words
        kinds[a:b] = 3
    codes = np.random.default_rng(0).integers(1, 1 << 63, 1 << 16, dtype="u8")
    codes[[c == "Nd" for c in names]] = codes[ord("0")]
    return kinds, codes


def words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, the number of words of each text and of those that repeat the word before.

    Runs of letters and digits are words, and so are runs of other symbols.
    Numbers of one length have one hash, but do not count as repeated.
    """
    kinds, codes = _symbols()
    units = [np.frombuffer((" " + t).encode("utf-16-le", "surrogatepass"), "<u2") for t in texts]
    if not units:
        return np.empty(0, "u8"), np.empty(0, "i8"), np.empty(0, "i8")
    line = np.concatenate(units)
    kind = kinds[line]
    starts = np.flatnonzero(np.concatenate([[True], (kind[1:] != kind[:-1]) | (kind[1:] == 3)]))
    pieces = -(-np.diff(starts, append=len(line)) // LONGEST_WORD)
    starts = np.repeat(starts - LONGEST_WORD * (np.cumsum(pieces) - pieces), pieces) + LONGEST_WORD * np.arange(pieces.sum())
    powers = lambda x: np.multiply.accumulate(np.full(len(line), x, "u8"))
    hashes = np.add.reduceat(codes[line] * powers(FACTOR), starts) * powers(pow(FACTOR, -1, 1 << 64))[starts]
    is_word = kind[starts] > 0
    starts, hashes = starts[is_word], hashes[is_word]
    ends = np.searchsorted(starts, np.cumsum([len(u) for u in units]))
    sizes = np.diff(ends, prepend=0)
    repeats = np.concatenate([[False], hashes[1:] == hashes[:-1]])[: len(hashes)] & (codes[line[starts]] != codes[ord("0")])
    repeats[(ends - sizes)[sizes > 0]] = False
    return hashes, sizes, np.diff(np.concatenate([[0], np.cumsum(repeats)])[ends], prepend=0)


def half_of(doc_id: int | None) -> int:
    return zlib.crc32(str(doc_id).encode()) & 1


def _key(hashes: np.ndarray) -> np.ndarray:
    x = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ((x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - KEY_BITS)


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and for each key its place among them.

    Numbers that hold a key and its position are sorted several times faster than
    positions by their keys; this takes keys and positions of 64 bits together.
    """
    least = keys.min() if len(keys) else np.uint64(0)
    bits = len(keys).bit_length()
    if not len(keys) or int(keys.max() - least).bit_length() + bits > 64:
        return np.unique(keys, return_inverse=True)
    both = ((keys - least) << np.uint64(bits)) | np.arange(len(keys), dtype="u8")
    both.sort()
    position = (both & np.uint64((1 << bits) - 1)).astype("i8")
    both >>= np.uint64(bits)
    new = np.concatenate([[True], both[1:] != both[:-1]])
    at = np.empty(len(keys), "i8")
    at[position] = np.cumsum(new) - 1
    return both[new] + least, at


class Sequences:
    """The distinct word sequences of a chunk, by length.

    ``keys[n]`` are sorted; ``at[n]`` has the place there of the sequence that ends
    at each word, ``before[n]`` that of the sequence that ends just before it.
    """

    def __init__(self, texts: pa.ChunkedArray, shortest: int):
        parts = [words(texts.slice(a, b - a).to_pylist()) for a, b in slices(pc.utf8_length(texts).to_pylist(), SLICE_CHARS)]
        last = np.concatenate([p[0] for p in parts] or [np.empty(0, "u8")])
        self.sizes = np.concatenate([p[1] for p in parts] or [np.empty(0, "i8")])
        self.repeats = np.concatenate([p[2] for p in parts] or [np.empty(0, "i8")])
        first = (np.cumsum(self.sizes) - self.sizes)[self.sizes > 0]
        self.keys, self.at, self.before = {}, {}, {}
        hashes, start, earlier = last, START, last
        for n in range(1, ORDER + 1):
            if n > 1:
                earlier = np.concatenate([[START], earlier[:-1]])[: len(last)]
                earlier[first] = START
                hashes = hashes + earlier * np.uint64(pow(FACTOR, n - 1, 1 << 64))
                start = np.uint64((int(start) + pow(FACTOR, n - 1, 1 << 64)) % (1 << 64))
            if n >= shortest:
                # The sequence before a text's first word is made of start marks.
                self.keys[n], at = _distinct(_key(np.append(hashes, start)))
                at = at.astype("i4")
                self.at[n] = at[:-1]
                self.before[n] = np.concatenate([at[-1:], at[:-2]])[: len(last)]
                self.before[n][first] = at[-1]


def _bounds(parts: int) -> np.ndarray:
    return np.array([(i << KEY_BITS) // parts for i in range(parts + 1)], "u8")


def _squeeze(values: np.ndarray, size: int) -> bytes:
    """The lowest ``size`` bytes of all values, compressed byte by byte: first the lowest of each, then the next."""
    width = 4 if size <= 4 else 8
    return zstandard.compress(np.ascontiguousarray(values, f"<u{width}").view("u1").reshape(-1, width)[:, :size].T.tobytes(), 1)


def _expand(data: bytes, size: int) -> np.ndarray:
    width = 4 if size <= 4 else 8
    planes = np.frombuffer(zstandard.decompress(data), "u1").reshape(size, -1)
    values = np.zeros((planes.shape[1], width), "u1")
    values[:, :size] = planes.T
    return values.view(f"<u{width}").reshape(-1)


def _counts(data: bytes, n: int) -> np.ndarray:
    """One row for each of the counts kept for sequences of ``n`` words."""
    return _expand(data, 4).reshape(1 if n == ORDER else len(COUNTS), -1)


def _blocks(n: int, chunk: int, half: int, keys: np.ndarray, counts: np.ndarray | None, parts: int) -> pa.RecordBatch:
    """A chunk's keys, as distances, and what it counted for them; one row for each range of keys."""
    cuts = np.searchsorted(keys, _bounds(parts))
    rows = []
    for part in np.flatnonzero(np.diff(cuts)).tolist():
        a, b = cuts[part], cuts[part + 1]
        rows.append((part, _squeeze(np.diff(keys[a:b], prepend=np.uint64(0)), 6), None if counts is None else _squeeze(counts[:, a:b].reshape(-1), 4)))
    same = lambda x, kind: pa.array([x] * len(rows), kind)
    columns = [same(n, pa.int32()), pa.array([r[0] for r in rows], pa.int32()), same(chunk, pa.int64()), same(half, pa.int32())]
    return pa.record_batch([*columns, *[pa.array([r[i] for r in rows], pa.binary()) for i in (1, 2)]], names=["n", "part", "chunk", "half", "keys", "counts"])


def _sum(keys: np.ndarray, half: np.ndarray, given: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """The distinct keys, what the owner of each gets, the sums of both halves, and their counts of counts."""
    distinct, at = _distinct(keys)
    own, model, stats = np.zeros(len(at), "u4"), [], []
    for h in (0, 1):
        for i, counts in enumerate(given):
            some = np.flatnonzero((half == h) & (counts > 0))
            total = np.bincount(at[some], counts[some], len(distinct)).astype("u4")
            model.append(total)
            if i == 0:
                owner = np.full(len(distinct), -1)
                owner[at[some[::-1]]] = some[::-1]  # the first to count it
                own[owner[owner >= 0]] = total[owner >= 0]
                stats += [*[int((total == k).sum()) for k in (1, 2, 3, 4)], int((total > 0).sum()), int(total.sum())]
    return distinct, own, np.concatenate(model), stats


def _sum_range(asked: pa.Table) -> pa.Table:
    """Add up a range of keys over all chunks.

    Each chunk gets the counts of the sequences that it owns.  The rows without chunk
    are the model's, one for each piece of the range: keys, counts of both halves, and
    their counts of counts.
    """
    n, half = asked["n"][0].as_py(), asked["half"].to_numpy().astype("i1")
    keys = [np.cumsum(_expand(x.as_py(), 6), dtype="u8") for x in asked["keys"]]
    given = [_counts(x.as_py(), n) for x in asked["counts"]]
    own = [np.zeros(len(k), "u4") for k in keys]
    low, high = min(int(k[0]) for k in keys), max(int(k[-1]) for k in keys) + 1
    edges = np.array([low + (high - low) * i // PIECES for i in range(PIECES + 1)], "u8")
    cuts = np.array([np.searchsorted(k, edges) for k in keys])
    model = []
    for start, end in zip(cuts.T, cuts.T[1:]):
        if (start == end).all():
            continue
        piece = [slice(a, b) for a, b in zip(start, end)]
        distinct, mine, totals, stats = _sum(
            np.concatenate([k[p] for k, p in zip(keys, piece)]), np.repeat(half, end - start), np.concatenate([g[:, p] for g, p in zip(given, piece)], axis=1)
        )
        for o, p, values in zip(own, piece, np.split(mine, np.cumsum(end - start)[:-1])):
            o[p] = values
        model.append((_squeeze(np.diff(distinct, prepend=np.uint64(0)), 6), _squeeze(totals, 4), stats))
    rows, more = len(keys), len(model)
    return pa.table({
        "n": pa.array([n] * (rows + more), pa.int32()),
        "part": pa.array([asked["part"][0].as_py()] * (rows + more), pa.int32()),
        "chunk": pa.array([*asked["chunk"].to_pylist(), *[None] * more], pa.int64()),
        "keys": pa.array([*[None] * rows, *[m[0] for m in model]], pa.binary()),
        "counts": pa.array([*[_squeeze(o, 4) for o in own], *[m[1] for m in model]], pa.binary()),
        "stats": pa.array([*[None] * rows, *[m[2] for m in model]], pa.list_(pa.int64())),
    })


def _look_up(asked: pa.Table, model: pa.Table) -> pa.Table:
    """Answer each chunk with the counts that the other half's model has for its keys of one range."""
    halves, sizes = asked["half"].to_pylist(), asked["n"].to_pylist()
    keys = [np.cumsum(_expand(x.as_py(), 6), dtype="u8") for x in asked["keys"]]
    answers = [np.zeros((1 if n == ORDER else len(COUNTS), len(k)), "u4") for n, k in zip(sizes, keys)]
    for known, counts in zip(model["keys"], model["counts"]) if keys else ():
        known = np.cumsum(_expand(known.as_py(), 6), dtype="u8")
        counts = _expand(counts.as_py(), 4).reshape(2, len(answers[0]), -1)
        for half, wanted, answer in zip(halves, keys, answers):
            low, high = np.searchsorted(wanted, known[0]), np.searchsorted(wanted, known[-1], "right")
            at = np.searchsorted(known, wanted[low:high])
            hit = np.flatnonzero(known[at] == wanted[low:high])
            answer[:, low + hit] = counts[1 - half][:, at[hit]]
    found = pa.array([_squeeze(a.reshape(-1), 4) for a in answers], pa.binary())
    return pa.table({"chunk": asked["chunk"], "n": asked["n"], "part": asked["part"], "counts": found})


def _reported(seqs: Sequences, n: int, own: np.ndarray) -> np.ndarray:
    """What the sequences of ``n + 1`` words that a chunk owns add to the counts of those of ``n`` words."""
    place = np.zeros(len(own), "i4")
    place[seqs.at[n + 1]] = np.arange(len(seqs.at[n + 1]), dtype="i4")
    mine = np.flatnonzero(own)
    count, before = own[mine], seqs.before[n][place[mine]]
    size = len(seqs.keys[n])
    kinds = [np.bincount(before[some], minlength=size) for some in (count == 1, count == 2, count > 2)]
    return np.array([np.bincount(seqs.at[n][place[mine]], minlength=size), np.bincount(before, count, size).astype("i8"), *kinds])


def discounts(n: list[int]) -> np.ndarray:
    """The discounts for counts of 0, 1, 2 and more, from the numbers of sequences seen one to four times."""
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    # Where too few sequences tell, half of each count is taken; some is always left for unseen words.
    return np.array([0.0] + [min(float(i), max(i / 10, i - (i + 1) * y * n[i] / n[i - 1])) if n[i - 1] and n[i] else i / 2 for i in (1, 2, 3)])


def _log_p(seqs: Sequences, answers: dict[int, dict[str, np.ndarray]], stats: dict[int, list[int]]) -> np.ndarray:
    """The logarithm of each word's probability after the words before it."""
    p = 1.0 / (stats[1][4] + 1)
    for n in range(1, ORDER + 1):
        d = discounts(stats[n][:4])
        count = answers[n]["n"][seqs.at[n]]
        kept = count - d[np.minimum(count, 3)]
        if n == 1:
            total, held = stats[1][5], d[1] * stats[1][0] + d[2] * stats[1][1] + d[3] * (stats[1][4] - stats[1][0] - stats[1][1])
        else:
            a, before = answers[n - 1], seqs.before[n - 1]
            total, held = a["total"][before], (d[1] * a["once"] + d[2] * a["twice"] + d[3] * a["more"])[before]
        p = np.where(total > 0, (kept + held * p) / np.maximum(total, 1), p)
    return np.log(p)


def _store_texts(folder: str):
    """Store documents in chunks of one half each; returns ``chunk, half`` of every chunk."""
    kinds = {"doc_id": pa.int64(), "lang": pa.string(), "text": pa.large_string()}

    def save(rows: list[tuple], half: int) -> pa.RecordBatch:
        chunk = secrets.randbits(63)
        _save(folder, chunk, pa.table({name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(kinds.items())}))
        return pa.record_batch([pa.array([chunk], pa.int64()), pa.array([half], pa.int32())], names=["chunk", "half"])

    def run(batches):
        held, chars = ([], []), [0, 0]
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in kinds)):
                half = half_of(row[0])
                held[half].append(row)
                chars[half] += len(row[2])
                if chars[half] >= CHUNK_CHARS:
                    yield save(held[half], half)
                    held[half].clear()
                    chars[half] = 0
        for half in (0, 1):
            if held[half]:
                yield save(held[half], half)

    return run


def _save(folder: str, chunk: int, table: pa.Table) -> None:
    store, path = open_store(f"{folder}/{chunk}")
    with publish(store, path) as out, pa.ipc.new_file(out, table.schema, options=IPC) as writer:
        writer.write_table(table)


def _load(folder: str, chunk: int) -> pa.Table:
    store, path = open_store(f"{folder}/{chunk}")
    with store.open_input_file(path) as source:
        return pa.ipc.open_file(source).read_all()


def _answers(rows: pa.Table, n: int) -> np.ndarray:
    """The answers of all ranges to one chunk's sequences of ``n`` words, in the order of its keys."""
    found = rows.filter(pc.equal(rows["n"], n)).sort_by("part")
    return np.concatenate([_counts(x.as_py(), n) for x in found["counts"]], axis=1)


def _learn(documents: DataFrame, folder: str) -> tuple[DataFrame, dict[int, np.ndarray], int]:
    """The model of trusted documents by ranges of keys, its counts of counts by length and half, and the number of ranges."""
    spark, texts = documents.sparkSession, f"{folder}/trusted"
    documents.mapInArrow(_store_texts(texts), "chunk bigint, half int").write.parquet(f"{folder}/trusted-chunks")
    chunks = spark.read.parquet(f"{folder}/trusted-chunks")
    size = chunks.count()
    parts = size // CHUNKS_PER_RANGE + 1

    def first(batches):
        for batch in batches:
            for chunk, half in zip(batch["chunk"].to_pylist(), batch["half"].to_pylist()):
                seqs = Sequences(_load(texts, chunk)["text"], ORDER)
                yield _blocks(ORDER, chunk, half, seqs.keys[ORDER], np.bincount(seqs.at[ORDER], minlength=len(seqs.keys[ORDER]))[None], parts)

    def shorter(n: int):
        def run(owned: pa.Table) -> pa.Table:
            chunk = owned["chunk"][0].as_py()
            table = _load(texts, chunk)
            seqs = Sequences(table["text"], n)
            own = np.concatenate([_expand(x.as_py(), 4) for x in owned.sort_by("part")["counts"]])
            return pa.Table.from_batches([_blocks(n, chunk, half_of(table["doc_id"][0].as_py()), seqs.keys[n], _reported(seqs, n, own), parts)])

        return run

    asked = chunks.repartition(size + 1, "chunk").mapInArrow(first, BLOCK)
    stats = {}
    for n in range(ORDER, 0, -1):
        summed = asked.groupBy("n", "part").applyInArrow(_sum_range, "n int, part int, chunk bigint, keys binary, counts binary, stats array<bigint>")
        summed.write.parquet(f"{folder}/sums/n={n}")
        sums = spark.read.parquet(f"{folder}/sums/n={n}")
        totals = sums.select(F.posexplode("stats")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
        stats[n] = np.array([r["total"] for r in totals] or [0] * 12).reshape(2, 6)
        asked = sums.where("chunk IS NOT NULL").select("chunk", "part", "counts").groupBy("chunk").applyInArrow(shorter(n - 1), BLOCK)
    if size:
        store, path = open_store(texts)
        store.delete_dir(path)
    return spark.read.parquet(f"{folder}/sums").where("chunk IS NULL").select("n", "part", "keys", "counts"), stats, parts


def _score_wave(documents: DataFrame, model: DataFrame, stats: dict[int, np.ndarray], parts: int, folder: str, scores: str) -> None:
    spark, texts = documents.sparkSession, f"{folder}/texts"
    documents.mapInArrow(_store_texts(texts), "chunk bigint, half int").write.parquet(f"{folder}/chunks")
    chunks = spark.read.parquet(f"{folder}/chunks")
    size = chunks.count()

    def ask(batches):
        for batch in batches:
            for chunk, half in zip(batch["chunk"].to_pylist(), batch["half"].to_pylist()):
                seqs = Sequences(_load(texts, chunk)["text"], 1)
                for n in range(1, ORDER + 1):
                    yield _blocks(n, chunk, half, seqs.keys[n], None, parts)

    def score(answers: pa.Table) -> pa.Table:
        table = _load(texts, answers["chunk"][0].as_py())
        seqs = Sequences(table["text"], 1)
        found = {n: dict(zip(COUNTS, _answers(answers, n))) for n in range(1, ORDER + 1)}
        other = 1 - half_of(table["doc_id"][0].as_py())
        sums = np.concatenate([[0.0], np.cumsum(_log_p(seqs, found, {n: s[other].tolist() for n, s in stats.items()}))])
        ends = np.cumsum(seqs.sizes)
        value = -(sums[ends] - sums[ends - seqs.sizes]) / np.maximum(seqs.sizes, 1)
        return pa.table({"doc_id": table["doc_id"], "lang": table["lang"], "n_words": seqs.sizes, "n_repeated": seqs.repeats, "log_perplexity": pa.array(value, mask=seqs.sizes == 0)})

    asked = chunks.repartition(size + 1, "chunk").mapInArrow(ask, BLOCK).drop("counts")
    answers = asked.groupBy("n", "part").cogroup(model.groupBy("n", "part")).applyInArrow(_look_up, "chunk bigint, n int, part int, counts binary")
    answers.groupBy("chunk").applyInArrow(score, "doc_id bigint, lang string, n_words bigint, n_repeated bigint, log_perplexity double").write.mode("append").parquet(scores)
    if size:
        store, path = open_store(texts)
        store.delete_dir(path)


def score_documents(documents: DataFrame, trusted: DataFrame, waves: int = WAVES) -> DataFrame:
    """``doc_id, lang, n_words, n_repeated, log_perplexity``, one row for each input row.

    ``trusted`` has the ``doc_id`` of the documents to learn from.  NULL texts and
    those without words have no perplexity.  The number of ``waves`` changes no score.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "quality")
    docs = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "lang", F.coalesce("text", F.lit("")).alias("text"))
    with shuffles_deleted(spark):
        model, stats, parts = _learn(docs.join(trusted.select("doc_id").distinct(), "doc_id", "left_semi").select(docs.columns), folder)
        wave = F.pmod(F.xxhash64("doc_id", "text"), F.lit(waves))
        for i in range(waves):
            _score_wave(docs.where(wave == i), model, stats, parts, f"{folder}/wave-{i}", f"{folder}/scores")
    return spark.read.parquet(f"{folder}/scores")


def judge_documents(documents: DataFrame, trusted: DataFrame, fence: float = FENCE) -> DataFrame:
    """``doc_id, lang, n_words, perplexity, threshold, keep`` for every row of ``documents``.

    A document is rejected when its perplexity exceeds its language's threshold,
    or when far more of its words repeat the word before than is usual there.
    ``perplexity`` is that of the text followed by ``PRIOR_WORDS`` ordinary
    words.  Languages without trusted text learn from all their documents, so
    that those unlike the rest are rejected.  Documents without text are kept.
    """
    with_text = documents.select("doc_id", "lang", F.col("text").rlike(r"\S").alias("_text")).where("_text")
    known = with_text.join(trusted.select("doc_id").distinct(), "doc_id", "left_semi").select(F.col("lang").alias("_lang")).distinct()
    others = with_text.join(known, F.col("lang").eqNullSafe(F.col("_lang")), "left_anti")
    trusted = trusted.select("doc_id").unionByName(others.select("doc_id")).distinct()
    scores = score_documents(documents, trusted)
    learned = scores.join(trusted.select("doc_id").distinct(), "doc_id", "left_semi")
    quartiles = learned.where("n_words > 0").groupBy("lang").agg(
        F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 10000).alias("q"),
        F.percentile_approx(F.col("n_repeated") / F.col("n_words"), 0.75, 10000).alias("r"),
    )
    limits = quartiles.select(
        F.col("lang").alias("_lang"),
        F.col("q")[1].alias("_median"),
        (F.col("q")[2] + fence * (F.col("q")[2] - F.col("q")[0])).alias("_limit"),
        F.col("r").alias("_usual"),
    )
    weighed = (F.col("log_perplexity") * F.col("n_words") + F.col("_median") * PRIOR_WORDS) / (F.col("n_words") + PRIOR_WORDS)
    joined = scores.join(limits, F.col("lang").eqNullSafe(F.col("_lang")), "left").withColumn("_log", F.coalesce(weighed, "log_perplexity"))
    usual = F.col("n_repeated") <= F.col("_usual") * F.col("n_words") + MORE_REPEATED * (F.col("n_words") + PRIOR_WORDS)
    return joined.select(
        "doc_id",
        "lang",
        "n_words",
        F.exp("_log").alias("perplexity"),
        F.exp("_limit").alias("threshold"),
        F.coalesce((F.col("_log") <= F.col("_limit") + 1e-9) & usual, F.lit(True)).alias("keep"),
    )
