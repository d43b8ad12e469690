"""Vector codes against plain loops over whole numbers. Made-up vectors."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from conftest import data_dir
from tablewise.llm import vector_codes
from tablewise.llm.common import read


def plain(rows, parts, entries, rounds):
    """Codes, errors and books by comparing every piece with every entry."""
    width = len(rows[0][1]) // parts
    cut = [[tuple(v[p * width:(p + 1) * width]) for p in range(parts)] for _, v in rows]
    books = [[cut[i][p] for i in range(min(entries, len(rows)))] for p in range(parts)]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda: [[min(range(len(books[p])), key=lambda e: (gap(c[p], books[p][e]), e)) for p in range(parts)] for c in cut]
    for _ in range(rounds):
        codes = nearest()
        for p in range(parts):
            members = defaultdict(list)
            for c, code in zip(cut, codes):
                members[code[p]].append(c[p])
            for e, some in members.items():
                books[p][e] = tuple(sum(x) // len(some) for x in zip(*some))
    codes = nearest()
    return codes, [sum(gap(c[p], books[p][code[p]]) for p in range(parts)) for c, code in zip(cut, codes)], books


@pytest.mark.parametrize("spread, rounds", [(3, 1), (3, 4), (300, 3)])
def test_codes_equal_full_comparison(spark, spread, rounds):
    rng = np.random.default_rng(spread)
    rows = [(i, [float(x) for x in rng.integers(-spread, spread, 6)]) for i in range(300)]
    got, books = vector_codes.compress(spark.createDataFrame(rows, "vec_id int, vector array<double>"), parts=3, entries=12, rounds=rounds)
    codes, errors, expected = plain([(i, list(map(int, v))) for i, v in rows], 3, 12, rounds)
    got = sorted(got.collect())
    assert books.tolist() == [[list(e) for e in book] for book in expected]
    assert [(r.code, r.error) for r in got] == list(zip(codes, errors))


def test_only_moved_entries_are_compared_for_parts_that_stayed():
    books = np.array([[[0], [10], [4]]])
    vectors, code, distance = np.array([[[2]], [[9]]]), np.array([[0], [1]]), np.array([[4], [1]])
    wrong = np.array([[[0], [10], [9]]])  # entry 2 is nearer to 9 but not marked as moved
    got = vector_codes.assign(vectors, wrong, code.copy(), distance.copy(), np.array([[False, False, False]]))
    assert got[0].tolist() == [[0], [1]]
    got = vector_codes.assign(vectors, books, code.copy(), distance.copy(), np.array([[False, False, True]]))
    assert got[0].tolist() == [[0], [1]]  # 2 is as near to 4 as to 0: the lower index stays


def test_odd_vectors(spark):
    rows = [(5, [1.0, 2.0, 3.0], "a"), (5, [1.0, 2.0, 3.0], "a"), (6, None, "a"), (7, [float("nan"), 1.0, 1.0], "a"),
            (8, [None, 1.0, 1.0], "a"), (9, [1.0], "a"), (10, [], "a"), (11, [1e300, 0.0, 0.0], None)]
    df = spark.createDataFrame(rows, "vec_id int, vector array<double>, error string")
    got, books = vector_codes.compress(df, parts=2, entries=2, rounds=1)
    got = sorted(got.collect(), key=lambda r: r.vec_id)
    assert [(r.vec_id, r.code) for r in got] == [(5, [1, 1]), (5, [1, 1]), (11, [0, 0])]
    assert books.shape == (2, 2, 2)
    none, books = vector_codes.compress(df.limit(0))
    assert none.count() == 0 and books.size == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_embeddings(spark, name):
    rows = read(spark, data_dir(name), "embeddings").orderBy("vec_id").collect()
    kept = [(r.vec_id, [math.floor(256 * x) for x in r.embedding], r.label) for r in rows
            if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)]
    codes, errors, books = plain([k[:2] for k in kept], 16, 64, 2)
    total = defaultdict(int)
    for (_, _, label), error in zip(kept, errors):
        total[label] += error
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    expected = [(i, "".join(f"{c:02x}" for c in code), error, total[label], digest) for (i, _, label), code, error in zip(kept, codes, errors)]
    assert sorted(map(tuple, vector_codes.embedding_codes(spark, data_dir(name)).collect())) == expected
