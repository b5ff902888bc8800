"""Moving middles against a plain Python version.  All texts are made up for the tests."""

import hashlib
import re

from tickstream.llm import infilling

DOCS = "doc_id bigint, text string, n bigint, form string, output string"


def plain_python(doc_id, text, seed=7, percent=100, spm_percent=50, unit=r"[^\n]*\n|[^\n]+"):
    text = text or ""
    units = re.findall(unit, text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    if h[3] % 100 < spm_percent:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


TEXTS = [
    None, "", "\n", "\n\n\n", "one line", "one line\n", "a\nb\nc\nd", "a\r\nb\r\n\nc $1 \\ d\n", "é😀\n𝔘 <P\n>S>\n<M", "has <S> inside\nx",
    "x\n" * 200_000, "y" * 300_000 + "\nz", " a\u0085b\n\u000bc",
]


def test_every_text_is_cut_as_in_plain_python_and_comes_back(spark):
    rows = [(i, t, 5, "clash", "clash") for i, t in enumerate(TEXTS * 4)] + [(None, "no\nid\n", 1, None, None), (2, TEXTS[2], 5, "twice", "")]
    moved = infilling.move_middles(spark.createDataFrame(rows, DOCS))
    found = {(r.doc_id, r.n, r.form, r.output) for r in moved.collect()}
    expected = {r[0]: plain_python(r[0], r[1]) for r in rows}
    assert found == {(i, n, form, out) for i, (n, form, _, _, out) in expected.items()}
    digests = infilling.digests(moved).collect()
    assert len(digests) == len(rows)
    sha = lambda x: hashlib.sha256((x or "").encode()).hexdigest()
    texts = {r[0]: r[1] for r in rows}
    for r in digests:
        n, form, a, b, out = expected[r.doc_id]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (n, form, a, b)
        assert r.output_sha256 == sha(out) and r.restored_sha256 == sha(texts[r.doc_id])


def test_shares_and_units_are_parameters(spark):
    rows = [(i, "a b c d e f", 0, "", "") for i in range(300)]
    docs = spark.createDataFrame(rows, DOCS)
    found = infilling.move_middles(docs, seed=3, percent=40, spm_percent=100, unit=r"[^ ]*+ |[^ ]++").collect()
    for r in found:
        n, form, _, _, out = plain_python(r.doc_id, "a b c d e f", 3, 40, 100, r"[^ ]* |[^ ]+")
        assert (r.n, r.form, r.output) == (n, form, out)
    assert 80 < sum(r.form == "spm" for r in found) < 160 and not any(r.form == "psm" for r in found)


def test_no_documents(spark):
    assert infilling.digests(infilling.move_middles(spark.createDataFrame([], DOCS))).collect() == []
