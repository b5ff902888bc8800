"""Vector codes against a plain Python version.  All vectors are made up for the tests."""

import hashlib
import math
import random

import numpy as np
import pytest

from tickstream.llm import vector_codes

VECTORS = "vec_id bigint, embedding array<float>, label int, code string, id string"


def plain_python(rows, parts, entries, rounds):
    whole = {}
    kept = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label, *_ in rows
            if v and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    first = sorted(kept, key=lambda r: (r[0], r[1]))[:entries]
    books = [[cut(v, p) for _, v, _ in first] for p in range(parts)]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    near = lambda v, p: min(range(len(books[p])), key=lambda e: (gap(cut(v, p), books[p][e]), e))
    for _ in range(rounds):
        chosen = [[near(v, p) for p in range(parts)] for _, v, _ in kept]
        for p in range(parts):
            for e in range(len(books[p])):
                mine = [cut(v, p) for (_, v, _), c in zip(kept, chosen) if c[p] == e]
                if mine:
                    books[p][e] = [sum(x) // len(mine) for x in zip(*mine)]
    out = []
    for i, v, label in kept:
        codes = [near(v, p) for p in range(parts)]
        error = sum(gap(cut(v, p), books[p][c]) for p, c in enumerate(codes))
        whole[label] = whole.get(label, 0) + error
        out.append((i, "".join(f"{c:02x}" for c in codes), error, label))
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted((i, c, e, whole[label], digest) for i, c, e, label in out)


def vectors(n, dims, seed=2):
    rnd = random.Random(seed)
    rows = [(i, [float(np.float32(rnd.choice([rnd.uniform(-1, 1), 0.25, -0.0, -0.5]))) for _ in range(dims)], rnd.choice([0, 1, None]), "x", "y") for i in range(3, n)]
    rows += [(1, rows[5][1], 1, "", ""), (1, rows[6][1], 1, "", ""), (2, rows[5][1], None, "", ""), (2, rows[5][1], None, "", "")]
    rows += [(0, None, 1, "", ""), (-1, [float("nan")] + [0.0] * (dims - 1), 1, "", ""), (-2, [None] * dims, 1, "", ""), (-3, [float("inf")] * dims, 1, "", ""), (-4, [], 1, "", "")]
    return rows


@pytest.mark.parametrize("n, dims, parts, entries", [(300, 16, 8, 16), (60, 12, 4, 5), (10, 8, 8, 16)])
def test_codes_equal_plain_python(spark, n, dims, parts, entries):
    rows = vectors(n, dims)
    found = vector_codes.encode_vectors(spark.createDataFrame(rows, VECTORS).repartition(5), parts=parts, entries=entries, rounds=6)
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, found.collect())) == plain_python(rows, parts, entries, 6)


def test_walk_in_small_blocks_finds_the_nearest_entries(monkeypatch):
    rng = np.random.default_rng(1)
    points, book = np.unique(rng.integers(-3, 4, (500, 4)), axis=0), rng.integers(-3, 4, (7, 4))
    gaps = ((points[:, None] - book) ** 2).sum(2)
    for nodes in (1, 3, 8192):
        monkeypatch.setattr(vector_codes, "NODES", nodes)
        code, error = vector_codes.nearest_entries(points, book)
        assert (code == gaps.argmin(1)).all() and (error == gaps.min(1)).all()


def test_odd_tables(spark):
    assert vector_codes.encode_vectors(spark.createDataFrame([], VECTORS)).collect() == []
    assert vector_codes.encode_vectors(spark.createDataFrame([(1, None, 1, "", "")], VECTORS)).collect() == []
    with pytest.raises(ValueError):
        vector_codes.encode_vectors(spark.createDataFrame([(1, [1.0] * 7, 1, "", "")], VECTORS))
