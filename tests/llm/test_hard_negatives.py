"""Hard negatives against a comparison of every anchor with every vector."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from adpulse.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def by_comparing_all(rows: list[tuple], every: int) -> set[tuple]:
    usable = {r[0]: r for r in rows if r[1] is not None and r[2] is not None and all(x is not None and np.isfinite(x) for x in r[1])}
    ids = np.array(sorted(usable))
    labels = np.array([usable[k][2] for k in ids])
    width = max(len(r[1]) for r in usable.values())
    vectors = np.array([np.pad(np.floor(256 * np.array(usable[k][1], np.float32).astype(float)), (0, width - len(usable[k][1]))) for k in ids])
    found = set()
    for k in np.flatnonzero(ids % every == 0):
        scores = (vectors @ vectors[k]).astype(int)
        order = sorted(range(len(ids)), key=lambda j: (-scores[j], ids[j]))
        for p in [j for j in order if labels[j] == labels[k] and j != k][:5]:
            fits = [j for j in order if labels[j] != labels[k] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            found |= {(int(ids[k]), int(ids[p]), n + 1, int(ids[j]), int(scores[p]), int(scores[j])) for n, j in enumerate(fits[:3])}
    return found


@pytest.mark.parametrize("clusters", [0, 12])
def test_equals_comparing_all(spark, clusters):
    rng = np.random.default_rng(clusters)
    points = rng.normal(size=(900, 8))
    if clusters:
        points = rng.normal(size=(clusters, 8))[rng.integers(clusters, size=900)] * 2 + points * 0.2
    rows = [(k, p.tolist(), int(rng.integers(3)), "x") for k, p in enumerate(points)]
    # Ties, zeros, short vectors, and rows that take no part.
    rows += [(1000 + k, rows[0][1], k % 3, None) for k in range(20)] + [(1100, [0.0] * 8, 1, None), (1110, [1.0, 2.0], 0, None)]
    rows += [(1200, None, 1, None), (1210, [1.0] * 7 + [None], 1, None), (1220, [float("nan")] * 8, 1, None)]
    rows += [(1230, [float("inf")] * 8, 1, None), (1240, [1.0] * 8, None, None), (1250, [1e9] * 8, 1, None)]
    wanted = by_comparing_all([r for r in rows if r[0] != 1250], 10)
    vectors = H.usable_vectors(spark.createDataFrame(rows + rows[:7], SCHEMA))
    got = H.mine_hard_negatives(spark, vectors, F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(wanted) > 100 and {tuple(r) for r in got} == wanted


def test_small_tables(spark):
    mine = lambda rows: H.mine_hard_negatives(spark, H.usable_vectors(spark.createDataFrame(rows, SCHEMA)), F.col("vec_id") == 0)
    assert mine([]).collect() == []
    assert mine([(0, [1.0, 1.0], 1, "x")]).collect() == []
    assert mine([(0, [], 1, "x"), (1, [], 1, "x"), (2, [], 2, "x")]).first()["negative_score"] == 0


def test_cells_come_in_falling_order_and_searches_end_early():
    rng = np.random.default_rng(1)
    first, second = rng.normal(size=9), rng.normal(size=7)
    cells = list(H.cells_by_bound(first, second))
    assert [round(b, 9) for b, *_ in cells] == sorted((round(a + b, 9) for a in first for b in second), reverse=True)
    assert len({c[1:] for c in cells}) == 63
    # Far apart clusters: the nearest cells settle the search.
    points = np.repeat(np.eye(8) * 1000, 2_000, axis=0) + rng.integers(-5, 5, size=(16_000, 8))
    books = [H.fit_codebook(points[:, :4], 8), H.fit_codebook(points[:, 4:], 8)]
    index = H.CellIndex(np.arange(16_000), np.zeros(16_000, int), points, books)
    scored = 0

    class Counting(H.CellIndex):
        def __init__(self):
            self.__dict__ = index.__dict__

        def visit(self, query):
            nonlocal scored
            for bound, found, scores in index.visit(query):
                scored += len(found)
                yield bound, found, scores

    H.best_positives(Counting(), 0, 0, points[0], 5)
    assert scored < 8_000
