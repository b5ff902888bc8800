"""The attention model against plain loops, and text scores against plain counts.  All texts are made up for the tests."""

import math
import os
import random
import re
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tickstream.llm import attention, text_scores

DOCS = "doc_id bigint, text string, fold string, row bigint"


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def some_model(classes=70):
    rng = np.random.default_rng(4)
    model = attention.new_model(rng.integers(0, 50, classes))
    return {k: v + rng.normal(0, 0.3, v.shape).astype("f4") for k, v in model.items()}


def some_texts(classes=70, sizes=(1, 70, 3, 32, 33, 130)):
    rng = np.random.default_rng(5)
    ends = np.cumsum(sizes)
    line = lambda: rng.integers(0, classes, ends[-1])
    return line(), line(), line(), ends - sizes, ends


def slow_log_probability(model, first, last, target, start, t):
    """One position of one text, by the definition of the model."""
    low = max(start, start + (t - start) // attention.SPAN * attention.SPAN - attention.SPAN)
    x = lambda i: model["first"][first[i]].astype("f8") + model["last"][last[i]]
    weights = [math.exp(x(t) @ model["query"] @ (x(i) @ model["key"]) / attention.WIDTH**0.5 + model["distance"][t - i]) for i in range(low, t + 1)]
    context = sum(w * (x(i) @ model["value"]) for w, i in zip(weights, range(low, t + 1))) / sum(weights)
    hidden = np.append(np.tanh(x(t) @ model["own"] + context), 1)
    group, member = divmod(target[t], attention.MEMBERS)
    log_share = lambda logits, i: logits[i] - math.log(np.exp(logits).sum())
    return log_share(hidden @ model["group"], group) + log_share(hidden @ model["member"][group], member)


def test_windows_score_each_word_once_and_never_look_ahead():
    model, (first, last, target, starts, ends) = some_model(), some_texts()
    found = attention.log_probabilities(model, first, last, target, starts, ends)
    expected = [slow_log_probability(model, first, last, target, a, t) for a, b in zip(starts, ends) for t in range(a, b)]
    assert found == pytest.approx(expected, abs=1e-4)
    at, inside = attention.windows(starts, ends)
    assert sorted(at[:, attention.SPAN :][inside[:, attention.SPAN :]]) == list(range(ends[-1]))


def test_gradients_equal_small_differences():
    model, (first, last, target, starts, ends) = some_model(), some_texts(sizes=(5, 40, 66))
    model = {k: v.astype("f8") for k, v in model.items()}
    at, inside = attention.windows(starts, ends)
    slopes = attention.gradients(model, first, last, target, at, inside, attention.SPAN)
    loss = lambda: -attention.log_probabilities(model, first, last, target, starts, ends).mean()
    for name, slope in slopes.items():
        for place in np.argsort(-np.abs(slope).ravel())[:3]:
            values, step = model[name].reshape(-1), 1e-4
            values[place] += step
            up = loss()
            values[place] -= 2 * step
            down = loss()
            values[place] += step
            assert slope.ravel()[place] == pytest.approx((up - down) / (2 * step), rel=2e-2, abs=1e-5), name


def two_languages(n):
    """Texts that each keep to one of two vocabularies, so that their beginning tells about the rest."""
    rnd = random.Random(3)
    parts = [["ba", "do", "ki", "lu"], ["sher", "tion", "ing", "and"]]
    word = lambda lang: "".join(rnd.choice(parts[lang]) for _ in range(rnd.choice([1, 1, 2, 4])))
    return [(i, " ".join(word(i % 2) for _ in range(rnd.randint(20, 90))), "clash", 1) for i in range(n)]


def test_counts_equal_plain_python(spark, ranks, monkeypatch):
    rows = two_languages(120) + [(200, None, "", 1), (201, "", "", 1), (202, " \t\n\x0b", "", 1), (203, "É é A a b new-word " + "x" * 5000, "", 1), (204, "w " * 40_000, "", 1)]
    rows += [(None, "no id", "", 1), (3, rows[3][1], "", 1)]
    monkeypatch.setattr(text_scores, "FREQUENT_WORDS", 20)
    scored = text_scores.score_texts(spark.createDataFrame(rows, DOCS).repartition(3), ranks)
    assert scored.columns == ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    tokens = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    held = lambda i: zlib.crc32(("" if i is None else str(i)).encode()) % 10 == 0
    count = Counter(w for i, t, *_ in rows if not held(i) for w in tokens(t))
    total = sum(count.values())
    found = scored.collect()
    assert len(found) == len(rows)
    texts = {i: t for i, t, *_ in rows}
    for r in found:
        words = tokens(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held(r.doc_id), len(words), sum(count[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in words), rel=1e-9)
        assert math.isfinite(r.score) and r.score < 0


def test_scores_do_not_depend_on_which_counts_are_sent_to_all_tasks(spark, ranks, monkeypatch):
    docs = spark.createDataFrame(two_languages(150), DOCS).coalesce(1)
    scores = []
    for size in (0, 30, 1 << 16):
        monkeypatch.setattr(text_scores, "FREQUENT_WORDS", size)
        scores.append({r.doc_id: (r.base_score, r.score) for r in text_scores.score_texts(docs, ranks).collect()})
    for other in scores[1:]:
        assert all(other[i] == pytest.approx(pair, rel=1e-5) for i, pair in scores[0].items())


def test_held_out_texts_are_likelier_than_by_counts(spark, ranks):
    found = text_scores.score_texts(spark.createDataFrame(two_languages(1500), DOCS).repartition(2), ranks).where("held_out").collect()
    assert len(found) > 100
    assert sum(r.score for r in found) > sum(r.base_score for r in found)


def test_probabilities_of_all_words_add_up_to_one_at_most(spark, ranks):
    """After any context, first class, ids of a class and completions of a word are each shared out in full."""
    counts = {b"ab": 50, b"abab": 7, b"zebra": 5, b"zeb": 2, b"abba": 1}
    words = spark.createDataFrame([(bytearray(w), n) for w, n in counts.items()], "word binary, n bigint")
    frequent = text_scores.frequent_words(words)
    assert frequent == counts
    spelling = text_scores.Spelling(words, frequent, ranks)
    assert np.power(10, spelling.step[1:]).sum(1) == pytest.approx(np.ones(text_scores.CLASSES - 1))
    ids, sizes = text_scores.subword_ids(list(counts), ranks)
    first = spelling.classes[ids[np.cumsum(sizes) - sizes]]
    whole = np.bincount(first, [(n - text_scores.DISCOUNT) / (spelling.first_counts[c] + 1) for n, c in zip(counts.values(), first)], text_scores.CLASSES)
    assert whole + np.power(10, spelling.spelled_share) == pytest.approx(np.ones(text_scores.CLASSES))
    rest = spelling.classes == text_scores.REST
    assert np.power(10, spelling.share[rest]).sum() == pytest.approx(1)


def test_words_are_described_once_for_all_texts_of_a_task(spark, ranks, monkeypatch):
    words = spark.createDataFrame([(bytearray(b"ab"), 50), (bytearray(b"abab"), 7), (bytearray(b"zebra"), 5)], "word binary, n bigint")
    spelling, asked = text_scores.Spelling(words, {b"ab": 50}, ranks), []
    describe = spelling.describe
    monkeypatch.setattr(spelling, "describe", lambda w: asked.extend(w) or describe(w))
    monkeypatch.setattr(text_scores, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 3)))
    monkeypatch.setattr(text_scores, "SLICE_CHARS", 10)
    batch = pa.record_batch({"doc_id": [1, 2, 3], "fold": [1, 2, 3], "text": ["ab zebra ab", "zebra new", "Ab new abab"]})
    run = lambda: pa.Table.from_batches(text_scores._describe_texts(spelling, 62, 3)([batch, batch])).to_pylist()
    found = run()
    assert sorted(asked) == [b"ab", b"abab", b"new", b"zebra"]
    monkeypatch.setattr(text_scores, "WORDS_HELD", 0)
    assert run() == found and len(asked) > 8


def test_no_documents(spark, ranks):
    assert text_scores.score_texts(spark.createDataFrame([], DOCS), ranks).collect() == []
