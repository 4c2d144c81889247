"""Searches over vectors and their whitening, against plain loops over small invented vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinicspark.llm.nearest import nearest_vectors, segment_statistics
from clinicspark.llm.negatives import mine_hard_negatives, packed_products
from clinicspark.llm.whitening import whiten

SCHEMA = "vec_id bigint, embedding array<double>, label int, score string, block string"


def _rows(n: int = 400, width: int = 12, seed: int = 3) -> list[tuple]:
    """Invented vectors: some equal, one null, some with null or infinite components, short and empty ones."""
    rng = np.random.default_rng(seed)
    rows = [(i, rng.normal(size=width).round(2).tolist(), int(rng.integers(4)), "x", "y") for i in range(n)]
    for i in range(0, n, 9):
        rows[i] = (i, rows[0][1], rows[i][2], "x", None)  # many equal vectors, so scores tie
    odd = {5: None, 15: [1.0, None] * 6, 25: [float("inf")] * width, 35: [float("nan")] + [0.0] * (width - 1),
           55: rows[55][1][:5], 65: [], 75: [0.0] * width, 95: [70_000.5] * width, 200: rows[200][1][:3]}
    for i, vector in odd.items():
        rows[i] = (i, vector, i % 4, None, "y")
    rows[40] = (40, rows[40][1], None, "x", "y")
    return [*rows, (None, rows[1][1], 1, "x", "y")]


def _usable(rows: list[tuple], width: int = 12) -> dict[int, tuple[list[int], int | None]]:
    found = {}
    for vec_id, vector, label, *_ in rows:
        if vec_id is not None and vector is not None and all(c is not None and np.isfinite(c) for c in vector):
            found[vec_id] = [int(np.floor(256 * c)) for c in vector] + [0] * (width - len(vector)), label
    return found


def _ranked(known: dict, query: int) -> list[tuple[int, int]]:
    """(score, id) of all other rows, best first."""
    found = [(sum(a * b for a, b in zip(known[query][0], x)), i) for i, (x, _) in known.items() if i != query]
    return sorted(found, key=lambda f: (-f[0], f[1]))


def test_nearest_vectors_equal_a_full_comparison(spark):
    rows = _rows()
    got = nearest_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 5 == 0, most=4)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    known = _usable(rows)
    want = [(q, r, i, s) for q in known if q % 5 == 0 for r, (s, i) in enumerate(_ranked(known, q)[:4], 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_hard_negatives_equal_a_full_comparison(spark):
    rows = _rows()
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 5 == 0)
    known = {i: row for i, row in _usable(rows).items() if row[1] is not None}
    want = []
    for q in known:
        if q % 5 == 0:
            ranked = _ranked(known, q)
            for p, i in [f for f in ranked if known[f[1]][1] == known[q][1]][:5]:
                fits = [f for f in ranked if known[f[1]][1] != known[q][1] and 80 * p <= 100 * f[0] <= 100 * p]
                want += [(q, i, r, j, p, s) for r, (s, j) in enumerate(fits[:5], 1)]
    assert len(want) > 100
    assert sorted(map(tuple, got.collect())) == sorted(want)


@pytest.mark.parametrize("largest", [1, 300, 2 ** 20, 2 ** 29])
def test_packed_products_are_exact(largest):
    rng = np.random.default_rng(largest)
    a, b = (rng.integers(-largest, largest + 1, (n, 7)) for n in (5, 23))
    assert (packed_products(a.astype(float), b.astype(float)) == a @ b.T).all()
    assert (packed_products(-np.abs(a).astype(float), b[:, :3].astype(float)) == -np.abs(a[:, :3]) @ b[:, :3].T).all()


def test_segment_statistics_bound_products():
    rng = np.random.default_rng(0)
    a, b = rng.integers(-300, 300, (20, 10)).astype(float), rng.integers(-300, 300, (30, 10)).astype(float)
    for level in (1, 3, 5, 10, 40):
        assert (segment_statistics(a, level) @ segment_statistics(b, level).T >= a @ b.T - 1e-6).all()


def test_whitening_equals_a_dense_decomposition(spark):
    rows = [r for r in _rows(500, 40, 5) if r[0] != 95]
    rows.append(rows[7])  # a repeated row is returned twice and fitted once
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    usable = [(i, x) for r in rows if r[0] is not None for i, (x, _) in _usable([r], 40).items()]
    fit = np.array(sorted({tuple(x) for _, x in usable}))
    values, vectors = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    turn = vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    n, sums = len(fit), fit.sum(axis=0)
    named = [r for r in got if r.vec_id is not None]
    assert len(named) == 4 * len(usable) and len(got) == len(named) + 4
    x_of = dict(usable)
    sign = {}
    for row in named:
        x = np.array(x_of[row.vec_id])
        want = (x - sums / n) @ turn[:, row.component - 1]
        sign.setdefault(row.component, np.sign(want * row.whitened))
        assert row.whitened == pytest.approx(sign[row.component] * want, abs=1e-8)
        assert (row.n, row.deviation) == (n, ((n * x - sums) ** 2).sum())
        assert row.explained == pytest.approx(values[::-1][row.component - 1] / values.sum(), rel=1e-9)
        assert row.identity_error < 1e-9


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [0.5, 1.0], 1, "x", "y"), (100, [0.5, 1.0], 1, "x", "y")], SCHEMA)
    assert [tuple(r) for r in nearest_vectors(few, F.col("vec_id") == 0).collect()] == [(0, 1, 100, 128 * 128 + 256 * 256)]
    for rows in (few, few.limit(0), few.withColumn("embedding", F.lit(None).cast("array<double>"))):
        assert whiten(rows).collect() == []
        assert mine_hard_negatives(rows, F.col("vec_id") == 0).collect() == []
    assert nearest_vectors(few.limit(0), F.col("vec_id") == 0).collect() == []
