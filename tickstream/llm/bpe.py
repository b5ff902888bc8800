"""Byte-pair encoding and decoding of whole texts with a tokenizer file.

Texts up to a set length are encoded in one piece.  Longer ones are cut into
halves, and those again, wherever the middle falls; the pieces are encoded in
parallel and joined pairwise up the tree.  A cut can fall inside a word, so each
join encodes a window around it anew and widens it until the window's tokens
meet the tokens already found on both sides.  Because neighbouring tokens of a
byte-pair encoding fit together independently of what lies further away, the
result equals that of encoding the whole text at once.

Ids travel as binary values of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
import string
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickstream.llm.storage import slices

PIECE_CHARS = 32768
SLICE_CHARS = 1_000_000
WORDS_REMEMBERED = 1_000_000
FIRST_WINDOW = 64


class Encoder:
    """A tokenizer that remembers the words it has seen.

    If the tokenizer drops white space, the words between spaces and line ends
    are encoded on their own: the result is the same, and repeated words cost a
    lookup.  Other tokenizers encode each text as it is.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = not self.tokenizer.encode(" \n ", add_special_tokens=False).ids
        self.lowers, self.letters, self.is_plain = self._plain_words()
        self.merges = Tokenizer(self.tokenizer.model)
        self.known: dict[str, bytes] = {}
        self.known_ends: dict[str, tuple[bytes, bytes]] = {}
        self.tokens = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]

    def _plain_words(self):
        """How to tell words that need only the merges, not the patterns that normalize and split a text.

        These are runs of Latin letters that the tokenizer at most lower-cases,
        with or without punctuation after them, which it cuts off.  Returns
        whether it lower-cases, the letters with their form in the vocabulary,
        and a function that matches such words.
        """
        normal, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        none = False, {}, re.compile("(?!)").fullmatch
        if not self.by_word or normal is None or split is None or any(x.isalpha() for x in added):
            return none
        pieces = lambda x: [p for p, _ in split.pre_tokenize_str(x)]
        lowers = normal.normalize_str("A") == "a"
        small = {c: c.lower() if lowers else c for c in map(chr, range(0x250)) if c.isalpha()}
        small = {c: low for c, low in small.items() if normal.normalize_str(c) == low and len(low) == len(pieces(low)) == 1}
        table = {ord(low): pieces(low)[0] for low in small.values()}
        word = "".join([*small.values(), *reversed(small.values())])
        if not small or pieces(word) != [word.translate(table)]:
            return none
        marks = [c for c in string.punctuation if c not in "'" + "".join(added) and pieces(f"a{c}{c}") == ["a", c + c]]
        return lowers, table, re.compile(f"([{''.join(small)}]+)([{re.escape(''.join(marks))}]*)" if marks else f"([{''.join(small)}]+)()").fullmatch

    def _split(self, text: str) -> list[str]:
        return text.replace("\n", " ").split(" ") if self.by_word else [text]

    def _learn(self, words: set[str]) -> None:
        """Encode new words.  All spellings of a plain word share its tokens."""
        stems, other = {}, set()
        for word in words:
            if plain := self.is_plain(word):
                stem, marks = plain.groups()
                stems[word] = stem.lower() if self.lowers else stem, marks
                other.add(marks)
            else:
                other.add(word)
        new = list({stem for stem, _ in stems.values()}.difference(self.known))
        self._remember(self.merges, new, [x.translate(self.letters) for x in new])
        new = list(other.difference(self.known))
        self._remember(self.tokenizer, new, new)
        known = self.known
        known.update([(word, known[stem] + known[marks]) for word, (stem, marks) in stems.items()])

    def _remember(self, tokenizer: Tokenizer, words: list[str], forms: list[str]) -> None:
        for i in range(0, len(words), 10_000):
            found = tokenizer.encode_batch_fast(forms[i : i + 10_000], add_special_tokens=False)
            self.known.update((w, array("I", e.ids).tobytes()) for w, e in zip(words[i : i + 10_000], found))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, without special tokens added."""
        if len(self.known) > WORDS_REMEMBERED:
            self.known.clear()
        split = [self._split(t) for t in texts]
        self._learn(set(itertools.chain.from_iterable(split)).difference(self.known))
        ids = [b"".join(map(self.known.__getitem__, words)) for words in split]
        if not self.by_word:
            self.known.clear()
        return ids

    def encode_with_ends(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of one text and the character at which each token ends."""
        if len(self.known_ends) > WORDS_REMEMBERED // 4:
            self.known_ends.clear()
        words = self._split(text)
        new = list(set(words).difference(self.known_ends))
        for word, e in zip(new, self.tokenizer.encode_batch(new, add_special_tokens=False)):
            self.known_ends[word] = array("I", e.ids).tobytes(), array("I", [end for _, end in e.offsets]).tobytes()
        found = [self.known_ends[w] for w in words]
        if not self.by_word:
            self.known_ends.clear()
        starts = np.cumsum([0, *[len(w) + 1 for w in words[:-1]]])
        ids = np.frombuffer(b"".join([x for x, _ in found]), "<u4")
        ends = np.frombuffer(b"".join([x for _, x in found]), "<u4").astype("<i8")
        return ids, ends + np.repeat(starts, [len(x) // 4 for x, _ in found])

    def decode(self, ids: bytes) -> str:
        """The text of ids, special tokens included."""
        values = np.frombuffer(ids, "<u4").tolist()
        if self.tokenizer.decoder is None:  # the library then joins the tokens with spaces
            return " ".join([self.tokens[i] for i in values])
        return self.tokenizer.decode(values, skip_special_tokens=False)


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, one for each Python worker; Spark's tasks already use all cores."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(path)


def join_halves(enc: Encoder, left: tuple, right: tuple, window: int = FIRST_WINDOW) -> tuple:
    """Join two encoded neighbours ``(text, ids, ends)`` into the encoding of their whole text.

    The window around the cut doubles until it holds a token of the left side
    and, after it, one of the right side, each with the same id and end.  The
    last token before an artificial end may differ from the true one, so it
    counts for neither side.  A window that reaches an end of the text needs no
    meeting point there.
    """
    (a_text, a_ids, a_ends), (b_text, b_ids, b_ends) = left, right
    text, cut = a_text + b_text, len(a_text)
    b_ends = b_ends + cut
    while True:
        lo, hi = max(0, cut - window), min(len(text), cut + window)
        ids, ends = enc.encode_with_ends(text[lo:hi])
        ends = ends + lo
        before = {(e, i): n for n, (e, i) in enumerate(zip(a_ends[:-1].tolist(), a_ids[:-1].tolist())) if e > lo}
        after = {(e, i): n for n, (e, i) in enumerate(zip(b_ends.tolist(), b_ids.tolist())) if e <= hi}
        pairs = list(zip(ends.tolist(), ids.tolist()))
        head, first = (0, 0) if lo == 0 else next(((before[p] + 1, n + 1) for n, p in enumerate(pairs) if p in before), (None, None))
        tail, last = (len(b_ids), len(ids)) if hi == len(text) else next(
            ((after[pairs[n]], n) for n in range(len(pairs) - 2, -1, -1) if pairs[n] in after), (None, None)
        )
        if head is not None and tail is not None and first <= last:
            return (
                text,
                np.concatenate([a_ids[:head], ids[first:last], b_ids[tail:]]),
                np.concatenate([a_ends[:head], ends[first:last], b_ends[tail:]]),
            )
        window *= 2


def join_tree(enc: Encoder, pieces: list[tuple]) -> np.ndarray:
    """The ids of a text from its encoded pieces, joined pairwise."""
    while len(pieces) > 1:
        pieces = [join_halves(enc, *pieces[i : i + 2]) if i + 1 < len(pieces) else pieces[i] for i in range(0, len(pieces), 2)]
    return pieces[0][1]


def encode_documents(documents: DataFrame, tokenizer: str, piece_chars: int = PIECE_CHARS, end_id: int | None = None) -> DataFrame:
    """``doc_id, ids``: the ids of every document's whole text, one row for each input row.

    ``tokenizer`` is the path of the tokenizer's file on every worker.  NULL
    texts count as empty.  ``end_id`` is appended to each document if given.
    """
    docs = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    schema = "doc_id bigint, ids binary"
    end = b"" if end_id is None else int(end_id).to_bytes(4, "little")

    def whole(batches):
        enc = encoder(tokenizer)
        for batch in batches:
            for a, b in slices(batch["size"].to_pylist(), SLICE_CHARS):
                part = batch.slice(a, b - a)
                ids = [x + end for x in enc.encode(part["text"].to_pylist())]
                yield pa.record_batch([part["doc_id"], pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    def leaves(batches):
        enc = encoder(tokenizer)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                ids, ends = enc.encode_with_ends(row["text"][0].as_py())
                yield pa.record_batch(
                    [*row.columns, pa.array([ids.tobytes()], pa.binary()), pa.array([ends.astype("<u4").tobytes()], pa.binary())],
                    names=[*row.schema.names, "ids", "ends"],
                )

    def joined(key, table):
        rows = sorted(table.to_pylist(), key=lambda r: r["piece"])
        pieces = [(r["text"], np.frombuffer(r["ids"], "<u4"), np.frombuffer(r["ends"], "<u4").astype("<i8")) for r in rows]
        ids = join_tree(encoder(tokenizer), pieces).astype("<u4").tobytes() + end
        return pa.table({"doc_id": pa.array([rows[0]["doc_id"]], pa.int64()), "ids": pa.array([ids], pa.binary())})

    size = F.length("text")
    short = docs.where(size <= piece_chars).withColumn("size", size).mapInArrow(whole, schema)
    # Halving until pieces are short enough gives a power of two of them.
    n = F.pow(F.lit(2), F.ceil(F.log2(size / F.lit(piece_chars)))).cast("int")
    start = F.floor(F.col("piece") * F.col("size") / F.col("n")).cast("int")
    stop = F.floor((F.col("piece") + 1) * F.col("size") / F.col("n")).cast("int")
    long = (
        docs.where(size > piece_chars)
        .select("doc_id", "text", size.cast("bigint").alias("size"), n.alias("n"), F.monotonically_increasing_id().alias("row"))
        .select("*", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("piece"))
        .select("doc_id", "row", "piece", F.substring("text", start + 1, stop - start).alias("text"))
        .repartition("row", "piece")
        .mapInArrow(leaves, "doc_id bigint, row bigint, piece int, text string, ids binary, ends binary")
        .groupBy("row")
        .applyInArrow(joined, schema)
    )
    return short.unionByName(long)


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` (``doc_id, ids``) with the decoded ``text``; special tokens are kept."""

    def run(batches):
        enc = encoder(tokenizer)
        for batch in batches:
            for a, b in slices(pc.binary_length(batch["ids"]).to_pylist(), 4 * SLICE_CHARS):
                part = batch.slice(a, b - a)
                yield pa.record_batch([*part.columns, pa.array([enc.decode(x) for x in part["ids"].to_pylist()], pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids binary, text string")


def round_trip(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every document, encoded and decoded again."""
    return decode_documents(encode_documents(documents, tokenizer), tokenizer).select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
