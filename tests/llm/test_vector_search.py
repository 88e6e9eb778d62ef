"""Vector search and hard negatives against comparing everything with everything, on vectors made up here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandkit.llm import hard_negatives, permutation_index, vector_blocks

VECTOR = "vec_id long, embedding array<float>, label int, size string, level string, score double, anchor string"


def vectors(spark, rows):
    """Rows with columns whose names the jobs also use themselves."""
    return spark.createDataFrame([(i, x, label, "a", "b", 0.5, "c") for i, x, label in rows], VECTOR)


def made_up(n=700, size=12, seed=1):
    """Invented vectors around a few centres, of different length, with copies and unusable ones."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(8, size))
    x = (centres[draw.integers(0, 8, n)] + 0.7 * draw.normal(size=(n, size))) * draw.choice([0.5, 1, 1.1, 3], (n, 1))
    x[100:260] = x[0]
    rows = [(i, [float(part) for part in row.astype(np.float32)], int(i % 3)) for i, row in enumerate(x)]
    odd = [None, [], [0.0] * size, [float("nan")] * size, [float("inf"), *[1.0] * (size - 1)], [None, *[1.0] * (size - 1)]]
    return rows + [(n + i, x, 1) for i, x in enumerate(odd)] + [(n + 20, rows[5][1], None), (None, rows[5][1], 2), rows[7]]


def usable(rows):
    return {i: (np.array(x, np.float64), label) for i, x, label in rows
            if i is not None and x and None not in x and np.isfinite(x).all()}


@pytest.fixture()
def small_blocks(monkeypatch):
    monkeypatch.setattr(vector_blocks, "BLOCK_BYTES", 12 * 8 * 150)
    monkeypatch.setattr(vector_blocks, "QUERY_ROWS", 10)


def nearest(rows, queries, k):
    known = {i: x for i, (x, _) in usable(rows).items() if x.any()}
    for q in filter(queries, known):
        scores = sorted((-float((x * known[q]).sum()), i) for i, x in known.items() if i != q)
        yield from ((q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1))


def test_search_of_all_candidates_equals_brute_force(spark, small_blocks):
    rows = made_up()
    got = permutation_index.nearest_vectors(vectors(spark, rows), "vec_id % 20 = 0").collect()
    assert sorted(map(tuple, got)) == sorted(nearest(rows, lambda i: i % 20 == 0, 20))


def test_search_by_footrule_finds_nearly_all(spark):
    rows = made_up(3000)
    index = permutation_index.build_index(vectors(spark, rows), "vec_id % 20 = 0")
    got = permutation_index.search_index(index, 20, least=0)
    want = {(q, i) for q, _, i, _ in nearest(rows, lambda i: i % 20 == 0, 20)}
    assert len(want & {(row.query_id, row.vec_id) for row in got.collect()}) > 0.9 * len(want)


def test_few_vectors_have_few_neighbours(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [2.0, 2.0], 1), (3, [1.0], 1), (20, [-1.0, 1.0, 0.0], 1)]
    got = permutation_index.nearest_vectors(vectors(spark, rows), "vec_id % 20 = 0").collect()
    assert sorted(map(tuple, got)) == [(0, 1, 2, 2.0), (0, 2, 1, 1.0)]
    assert permutation_index.nearest_vectors(vectors(spark, []), "vec_id % 20 = 0").count() == 0


def negatives(rows, scale=256):
    known = {i: ([int(np.floor(part * scale)) for part in x], label) for i, (x, label) in usable(rows).items() if label is not None}
    for a in (i for i in known if i % 50 == 0):
        score = {i: sum(p * q for p, q in zip(x, known[a][0])) for i, (x, _) in known.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if known[i][1] == known[a][1]][:5]:
            fit = [i for i in order if known[i][1] != known[a][1] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            yield from ((a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fit[:3], 1))


def test_hard_negatives_equal_brute_force(spark, small_blocks):
    rows = made_up()
    got = hard_negatives.mine_hard_negatives(vectors(spark, rows), F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(negatives(rows))
    assert hard_negatives.mine_hard_negatives(vectors(spark, []), F.lit(True)).count() == 0


def test_large_numbers_stay_exact(spark):
    draw = np.random.default_rng(2)
    rows = [(i, [float(np.float32(part)) for part in 1e6 * draw.normal(size=4)], i % 2) for i in range(120)]
    got = hard_negatives.mine_hard_negatives(vectors(spark, rows), F.col("vec_id") % 50 == 0).collect()
    assert got and sorted(map(tuple, got)) == sorted(negatives(rows))


@pytest.mark.parametrize("size, largest", [(1, 9), (64, 90), (64, 10 ** 6), (64, 10 ** 12), (3000, 10 ** 4)])
def test_products_by_remainders_are_exact(size, largest):
    draw = np.random.default_rng(size)
    a, b = (draw.integers(-largest, largest, (n, size), endpoint=True) for n in (3, 5))
    a[0], b[0], b[1] = largest, largest, -largest
    want = [[sum(int(x) * int(y) for x, y in zip(p, q)) for q in b] for p in a]
    assert hard_negatives.exact_products(a.astype(float), b.astype(float)).tolist() == want
