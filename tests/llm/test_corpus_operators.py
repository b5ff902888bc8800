"""The corpus operators against brute force, exact round trips and edge cases.

All texts, pages and vectors are made up for the tests.
"""

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

import corpus_pipeline
from tickstream.llm import bitplanes, bpe, fingerprints, lines, neighbours, packing, quality, similar, url_filter, warc
from pyspark.sql import functions as F

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, component string"
WORDS = ["sun", "Moon", "star,", "sky", "é", "it's", "a1b2", "rain.", "wind", "snow", "sea", "hill"]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts(n, seed=1):
    rnd = random.Random(seed)
    out = [" ".join(rnd.choice(WORDS) for _ in range(rnd.randint(1, 90))) for _ in range(n)]
    for i in range(0, n, 4):  # near and exact copies
        words = out[i].split()
        words[rnd.randrange(len(words))] = "changed"
        out.append(" ".join(words))
        out.append(out[i])
    return out + [None, "", " \n\t ", "one", "ONE", "x" * 70_000]


def docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", f"s{i % 12}", None, "clash") for i, t in rows], DOCS)


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_url_rules_and_aliases(spark):
    rules = url_filter.rules_table(spark, [("bad.org", "/", "block"), ("ok.bad.org", "/a", "allow")])
    link = '<link href="{}" rel="canonical">'
    rows = [
        (1, "http://X.BAD.org/p?q#f", None), (2, "http://ok.bad.org/abc", ""), (3, "http://bad.organ/", "x"), (4, None, "x"), (5, "no scheme", "x"),
        (6, "http://a.com/1", link.format("http://bad.org/z")), (7, "http://b.com/1", link.format("http://a.com/1#top")),
        (8, "http://c.com/1", link.format("http://bad.org/y")), (9, "http://c.com/1", link.format("http://ok.bad.org/a")), (1, "http://X.BAD.org/p?q#f", None),
    ]
    got = [tuple(r)[:5] for r in url_filter.judge_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string"), rules).collect()]
    assert len(got) == len(rows)
    found = {r[0]: r[1:] for r in got}
    assert found[1] == ("x.bad.org", "/p", "bad.org/", "block")
    assert found[2] == ("ok.bad.org", "/abc", "ok.bad.org/a", "allow")
    assert found[3][2:] == (None, "allow") and found[4] == found[5] == ("", "", None, "allow")
    assert found[6][2:] == found[7][2:] == (None, "block")
    assert found[8][3] == found[9][3] == "allow"


def test_aliases_meet_however_they_are_spelled(spark):
    rules = url_filter.rules_table(spark, [("bad.org", "/", "block")])
    link = '<link rel="canonical" href="{}">'
    rows = [
        (1, "http://a.com/1", link.format("HTTP://E.com/x/./../page")), (2, "http://e.com/page", link.format("http://bad.org/1")),
        (3, "http://g.com/p/q", link.format("?page=2")), (4, "http://g.com/p/q?page=2", link.format("http://bad.org/2")), (5, "http://g.com/p/", None),
    ]
    got = url_filter.judge_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string"), rules).collect()
    assert {r.page_id: r.verdict for r in got} == {1: "block", 2: "block", 3: "block", 4: "block", 5: "allow"}
    keys = {"http://A.b/c/..": "http://a.b/", "http://a.b/../C/.?Q#f": "http://a.b/C/?Q", "http://a.b": "http://a.b", "No/../x": "No/../x"}
    frame = spark.createDataFrame([(k,) for k in keys], "url string")
    assert {r.url: r.key for r in frame.select("url", url_filter.alias_key(F.col("url")).alias("key")).collect()} == keys


def test_quality_model_sums_to_one_and_separates(spark):
    good = [(i, " ".join(random.Random(i).choice(WORDS) for _ in range(60))) for i in range(60)]
    bad = [(100 + i, "".join(random.Random(i).choice("#$%&*QXZ|~") for _ in range(300))) for i in range(5)]
    frame = docs(spark, [*good, *bad, (200, None), (201, "")])
    got = {r.doc_id: r for r in quality.judge_documents(frame, frame.where("doc_id < 60").select("doc_id")).collect()}
    assert len(got) == 67 and got[200].perplexity is None
    assert {i for i, r in got.items() if not r.keep} == {i for i, _ in bad}
    # The scores are those of a model counted word by word, whose probabilities add up to one.
    split = lambda t: re.findall(r"\w{1,24}|[^\w\s]{1,24}", re.sub(r"\d", "0", t))
    for h in (0, 1):
        threes = Counter(x for i, t in good if quality.half_of(i) != h for w in [["", "", *split(t)]] for x in zip(w, w[1:], w[2:]))
        twos = Counter(x[1:] for x in threes)
        levels = [Counter(x[1:] for x in twos), twos, threes]
        cuts = [quality.discounts([sum(n == i for n in c.values()) for i in (1, 2, 3, 4)]) for c in levels]

        @cache
        def p(words):
            if not words:
                return 1 / (len(levels[0]) + 1)
            counts, cut = levels[len(words) - 1], cuts[len(words) - 1]
            after = [n for x, n in counts.items() if x[:-1] == words[:-1]]
            held = sum(cut[min(n, 3)] for n in after)
            n = counts[words] if words in counts else 0
            return (n - cut[min(n, 3)] + held * p(words[1:])) / sum(after) if after else p(words[1:])

        assert abs(sum(p((*next(iter(threes))[:2], w)) for w in [*(x[0] for x in levels[0]), "unseen"]) - 1) < 1e-9
        scores = {r.doc_id: r.log_perplexity for r in quality.score_documents(frame, frame.where("doc_id < 60").select("doc_id")).collect()}
        for i, t in [*good, *bad]:
            if quality.half_of(i) == h:
                w = ["", "", *split(t)]
                assert abs(scores[i] + np.mean([np.log(p(x)) for x in zip(w, w[1:], w[2:])])) < 1e-9


def test_quality_finds_distinct_sequences():
    for top, n in ((1 << 44, 5000), (300, 5000), (1 << 63, 5000), (1, 1), (1, 0)):
        keys = np.random.default_rng(n).integers(0, top, n, dtype="u8")
        for got, want in zip(quality._distinct(keys), np.unique(keys, return_inverse=True)):
            assert got.dtype == want.dtype and np.array_equal(got, want)


def test_quality_sums_and_searches_a_range_in_little_memory():
    """Made-up keys: ten chunks of each half, all in one range."""
    rng = np.random.default_rng(1)
    chunks = [np.unique(rng.integers(0, 1 << 20, 50_000, dtype="u8")) for _ in range(20)]
    size = sum(len(k) for k in chunks)
    blocks = [quality._blocks(2, c, c % 2, k, np.full((len(quality.COUNTS), len(k)), c + 1), 1) for c, k in enumerate(chunks)]
    asked = pa.Table.from_batches(blocks)
    tracemalloc.start()
    sums = quality._sum_range(asked)
    most = [tracemalloc.get_traced_memory()[1]]
    tracemalloc.reset_peak()
    found = quality._look_up(asked.drop_columns("counts"), sums.filter(pc.is_null(sums["chunk"])))
    most.append(tracemalloc.get_traced_memory()[1])
    tracemalloc.stop()
    assert max(most) < 80 * size
    totals = [Counter(), Counter()]
    for c, k in enumerate(chunks):
        totals[c % 2].update(dict.fromkeys(k.tolist(), c + 1))
    for c, (k, counts) in enumerate(zip(chunks, found["counts"])):
        expected = [totals[1 - c % 2][x] for x in k.tolist()]
        assert (quality._counts(counts.as_py(), 2) == expected).all()


def test_quality_sees_word_order_and_repeated_words(spark):
    names = [f"pre{a}{a}ing" for a in "abcdefghijkl"]
    runs = [[names[(i + j + j // (5 + i % 7)) % 12] for j in range(80 + i)] for i in range(80)]
    rows = [(i, " ".join(w)) for i, w in enumerate(runs)]
    rows += [(100 + i, " ".join(random.Random(i).sample(w, len(w)))) for i, w in enumerate(runs[:5])]
    rows += [(200 + i, " ".join([names[i]] * 80)) for i in range(5)] + [(300, " ".join(str(n) for n in range(1000, 1003)) + " " + rows[0][1])]
    frame = docs(spark, rows)
    got = quality.judge_documents(frame, frame.where("doc_id < 80").select("doc_id")).where("NOT keep").collect()
    assert {r.doc_id for r in got} == {*range(100, 105), *range(200, 205)}


def test_quality_judges_languages_without_trusted_text(spark):
    rnd = random.Random(5)
    clean = [(i, " ".join(rnd.choice(WORDS) for _ in range(60))) for i in range(80)]
    noise = [(100 + i, " ".join("".join(rnd.choice("#$%QXZ") for _ in range(6)) for _ in range(60))) for i in range(4)]
    frame = docs(spark, [*clean, *noise, (200, None)])
    alone = docs(spark, [(300, "one text")]).withColumn("lang", F.lit("xx"))
    got = quality.judge_documents(frame.unionByName(alone), frame.where("false").select("doc_id")).where("NOT keep").collect()
    assert {r.doc_id for r in got} == {i for i, _ in noise}


def test_similar_groups_equal_brute_force(spark):
    all_texts = texts(60)
    sets, root = [shingles(t) for t in all_texts], list(range(len(all_texts)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    got = sorted(map(tuple, similar.similar_groups(docs(spark, enumerate(all_texts))).collect()))
    assert got == [(i, len(s), r) for i, (s, r) in enumerate(zip(sets, root))]
    assert similar.similar_groups(docs(spark, [])).count() == 0


def test_sketches_keep_similar_sets_together():
    rnd = np.random.default_rng(3)
    sets = []
    for size in (1, 5, 6, 30, 50, 63, 64, 500, 1100):
        base = rnd.integers(0, 2**63, size).astype("u8")
        sets += [np.unique(np.concatenate([base[: size - cut], rnd.integers(0, 2**63, more).astype("u8")])) for cut, more in ((0, 0), (0, size // 4), (size // 9, size // 9), (size // 2, size // 2))]
    alike = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))
    found = similar.sketch_clusters(np.array([len(s) for s in sets]), [similar.sketch(s) for s in sets]).tolist()
    linked = [(i, j) for i, s in enumerate(sets) for j, t in enumerate(sets[:i]) if alike(s, t)]
    assert len(linked) > 8 and all(found[i] == found[j] for i, j in linked)
    assert found.count(found[-1]) == found.count(found[-5]) == 1


def test_texts_that_only_share_a_passage_are_not_compared(spark, monkeypatch):
    rnd = random.Random(7)
    passage = " ".join(f"p{i}" for i in range(40))
    rows = [(i, passage + " " + " ".join(f"w{rnd.randrange(10**6)}" for _ in range(160))) for i in range(40)]
    rows.append((50, rows[3][1] + " more"))
    pack, packed = similar._packed_sets, []
    monkeypatch.setattr(similar, "_packed_sets", lambda documents: packed.extend(r.doc_id for r in documents.select("doc_id").collect()) or pack(documents))
    got = {r.doc_id: r.component_id for r in similar.similar_groups(docs(spark, rows)).collect()}
    assert got == {i: 3 if i == 50 else i for i, _ in rows}
    assert sorted(packed) == [3, 50]


def test_repeated_rows_are_dropped(spark):
    a, b, c = "one two three four five six", "sun moon star sky rain wind", "sea hill snow wind rain sun"
    frame = docs(spark, [(1, a), (1, a), (2, a), (3, b), (10, a), (11, c), (12, c)]).withColumn("doc_id", F.when(F.col("doc_id") < 10, F.col("doc_id")))
    got = corpus_pipeline.drop_near_duplicates(spark, frame, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, c), (1, a), (3, b)]


def test_warc_round_trip(spark):
    rows = [(3, "http://a/1", "same é"), (1, "http://a/2\n", "same é"), (2, None, None), (4, "u", ""), (5, "u", "<p>\r\n\r\n</p>")]
    frame = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r.page_id: r for r in warc.archive_pages(frame).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 4: ("revisit", 2), 5: ("response", None)
    }
    assert all(r.payload_bytes == len((h or "").encode()) and r.payload_digest == warc.payload_digest((h or "").encode()) for i, _, h in rows for r in [got[i]])


def test_fingerprints(spark):
    all_texts = [t or "" for t in texts(40)]
    frame = docs(spark, enumerate(all_texts))
    got = sorted(fingerprints.compare_with_edits(frame).collect())
    by_text = {}
    for i, r in enumerate(got):
        text, after = all_texts[i], all_texts[(i + 1) % len(all_texts)]
        edited = text[: len(text) - len(text) // 4] + after[: len(text) // 4]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b = shingles(text.lower()), shingles(edited.lower())
        assert abs(r.near_edited - (len(a & b) / len(a | b) if a | b else 1.0)) < 1e-9  # fewer shingles than the sketch holds
        assert by_text.setdefault(text, r.fingerprint) == r.fingerprint
    parts = frame.select((F.col("doc_id") % 3).alias("k"), fingerprints.sketch(F.col("text"), 64).alias("sketch"))
    merged = {r.k: r.sketch for r in fingerprints.merge_groups(parts, "k", k=64).collect()}
    for k, value in merged.items():
        assert value == sorted({h for r in parts.where(F.col("k") == k).collect() for h in r.sketch})[:64]


def test_boilerplate_leaves_first_copy(spark):
    rows = [(i, f"unique {i}\nAll rights reserved.\n\nend") for i in range(24)] + [(30, None), (31, "")]
    got = {r.doc_id: r for r in lines.remove_boilerplate(docs(spark, rows), 12).collect()}
    assert got[0].text == rows[0][1] and got[0].lines_removed == 0
    assert all(got[i].text == f"unique {i}\n" and got[i].lines_removed == 2 for i in range(1, 24))
    assert got[30].text is None and got[31].text == ""
    assert all(r.lines_removed == 0 for r in lines.remove_boilerplate(docs(spark, rows), 13).collect())


def test_boilerplate_leaves_documents_without_site(spark):
    frame = docs(spark, [(i, f"unique {i}\nAll rights reserved.") for i in range(13)])
    frame = frame.withColumn("source", F.when(F.col("doc_id") != 12, F.col("source")))
    assert {r.doc_id: r.text for r in lines.remove_boilerplate(frame, 12).collect()}[12] == "unique 12"
    assert all(r.lines_removed == 0 for r in lines.remove_boilerplate(frame, 13).collect())


def test_boilerplate_ignores_line_ends_and_tabs(spark):
    ends = ["", "\r", "\t", " \r"]
    frame = docs(spark, [(i, f"unique {i}\n\r\nAll rights reserved.{ends[i % 4]}") for i in range(12)])
    got = {r.doc_id: r.text for r in lines.remove_boilerplate(frame, 12).collect()}
    assert all(got[i] == f"unique {i}\n\r" for i in range(1, 12))


def test_packing_is_gapless_and_complete(spark, tokenizer):
    frame = docs(spark, enumerate(texts(60)))
    rows = packing.pack_documents(frame, tokenizer, capacity=64).collect()
    want = {r.doc_id: r.ids for r in bpe.encode_documents(frame, tokenizer, end_id=1).collect()}
    assert sum(r.length for r in rows) == sum(len(x) // 4 for x in want.values())
    at = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == at.get(r.sequence_id, 0) and r.offset + r.length <= 64
        assert r.ids_crc32 == zlib.crc32(want[r.doc_id][4 * r.start : 4 * (r.start + r.length)])
        at[r.sequence_id] = r.offset + r.length
    assert len(at) <= sum(at.values()) / 64 * 1.05 + 1
    assert packing.plan_rows({}) == []


def test_encoding_equals_library(spark, tokenizer):
    enc, rnd = bpe.Encoder(tokenizer), random.Random(3)
    library = enc.tokenizer
    for k in range(200):
        text = "".join(rnd.choice("ab c'sdtre,.1éÉßİſ&!\n!<|endoftext|>Σ́") for _ in range(rnd.randint(2, 300)))
        text = text.replace(" ", "") if k % 3 == 0 else text
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(enc.encode([text])[0], "<u4").tolist() == want
        cuts = [i * len(text) // 4 for i in range(5)]
        pieces = [(text[a:b], *enc.encode_with_ends(text[a:b])) for a, b in zip(cuts, cuts[1:])]
        assert bpe.join_tree(enc, pieces).tolist() == want
        assert enc.decode(np.array(want, "<u4").tobytes()) == library.decode(want, skip_special_tokens=False)
    all_texts = texts(20)
    got = {r.doc_id: r.ids for r in bpe.encode_documents(docs(spark, enumerate(all_texts)), tokenizer, piece_chars=100).collect()}
    assert {i: np.frombuffer(x, "<u4").tolist() for i, x in got.items()} == {
        i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(all_texts)
    }


def test_neighbours_reach_recall(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 16))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[100:140] = x[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(600, None), (620, [0.0] * 16), (640, [float("nan")] * 16), (660, [None] * 16)]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("id") % 20 == 0).collect()
    assert {r.query_id for r in got} == set(range(0, 600, 20))
    hits = 0
    for q in range(0, 600, 20):
        scores = neighbours.inner_products(x[q : q + 1], x)[0]
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:20]
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert [r for r, _, _ in mine] == list(range(1, 21)) and all(s == scores[i] for _, i, s in mine)
        hits += len({i for _, i, _ in mine} & set(best))
    assert hits >= 0.9 * 600
    assert sorted(r.vec_id for r in got if r.query_id == 0) == list(range(100, 120))


def test_neighbours_of_small_tables_are_complete(spark):
    x = np.random.default_rng(4).normal(size=(12, 16))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    got = neighbours.nearest(frame, F.col("id") < 6, tables=1).collect()
    for q in range(6):
        scores = neighbours.inner_products(x[q : q + 1], x)[0]
        best = [i for i in np.argsort(-scores) if i != q]
        assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == q] == best


@pytest.mark.parametrize("bits", [False, True])
def test_planes_round_trip(bits):
    ids = np.random.default_rng(1).integers(0, 2**32, 1001, dtype="u8").astype("<u4")
    assert (bitplanes.from_planes(bitplanes.to_planes(ids, bits), len(ids)) == ids).all()


def test_token_files(spark, tokenizer):
    all_texts = texts(30)
    got = sorted(map(tuple, bitplanes.store_documents(docs(spark, enumerate(all_texts)), tokenizer).collect()))
    start, want = 0, []
    for i, ids in enumerate(bpe.Encoder(tokenizer).encode([t or "" for t in all_texts])):
        ids += (1).to_bytes(4, "little")
        want.append((i, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert got == want
