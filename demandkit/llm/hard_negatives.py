"""Mine hard negatives: vectors of another label that score nearly as high as an anchor's positives.

Scores must be exact, because they are compared with each other.  So vectors
are rounded down to whole numbers, and their inner products are found in a
residue number system: the matrices are multiplied modulo several small
primes, in single precision, where every sum stays below 2**24 and so is
exact.  The Chinese remainder theorem puts the signed products together.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.llm.lineage import written
from demandkit.llm.vector_blocks import best, compare_blocks, first_ranks, matrix, vector_rows

PARTS = 1024  # most vector parts summed in single precision at once
ANCHORS = 256  # anchors scored at once
LARGEST = 1 << 63


def _moduli(parts: int, bound: int) -> list[int]:
    """Primes so small that sums over ``parts`` products of residues are exact, enough to tell -bound to bound apart."""
    largest = 2 * math.isqrt((1 << 24) // parts) + 1
    chosen, product = [], 1
    for p in range(largest, 1, -1):
        if product > 2 * bound:
            return chosen
        if all(p % d for d in range(2, math.isqrt(p) + 1)):
            chosen.append(p)
            product *= p
    raise ValueError("vectors hold numbers too large to multiply")


def _residues(x: np.ndarray, p: int) -> np.ndarray:
    """Remainders from -(p - 1) / 2 to (p - 1) / 2, for whole numbers of any size."""
    rest = np.fmod(x, p)
    return (rest - p * np.sign(rest) * (np.abs(rest) > p // 2)).astype(np.float32)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``a`` with those of ``b``; both hold whole numbers as doubles.

    Where they can reach 2**48, they come as Python integers.
    """
    size = a.shape[1]
    largest = lambda x: int(np.abs(x).max(initial=0.0))
    bound = size * largest(a) * largest(b)
    moduli = _moduli(min(size, PARTS), bound)
    kind = np.int64 if bound < 1 << 48 else object
    total, product = np.zeros((len(a), len(b)), kind), 1
    for p in moduli:
        ra, rb = _residues(a, p), _residues(b, p)
        rest = sum((ra[:, i:i + PARTS] @ rb[:, i:i + PARTS].T).astype(np.int64) for i in range(0, size, PARTS))
        # Add the multiple of all earlier primes that gives the right remainder for this one too.
        total += (rest - total) % p * pow(product, -1, p) % p * product
        product *= p
    return np.where(total > product // 2, total - product, total)


def _whole(table: pa.Table, scale: float) -> np.ndarray:
    return np.floor(matrix(table["embedding"]).astype(np.float64) * scale)


def _chunks(rows: pa.Table, anchors: pa.Table, scale: float):
    """Some anchors at a time: their numbers, their scores with all rows, and where the labels are equal."""
    _, label = np.unique(np.concatenate([rows["label"].to_numpy(), anchors["label"].to_numpy()]), return_inverse=True)
    x, queries = _whole(rows, scale), _whole(anchors, scale)
    for start in range(0, len(queries), ANCHORS):
        at = np.arange(start, min(start + ANCHORS, len(queries)))
        yield at, exact_products(queries[at], x), label[len(rows) + at][:, None] == label[:len(rows)]


def _result(out: list[tuple], names: tuple[str, ...]) -> pa.Table:
    columns = [map(_longs, column) for column in zip(*out)] or [()] * len(names)
    return pa.table({name: np.concatenate([np.empty(0, np.int64), *column]) for name, column in zip(names, columns)})


def _longs(values: np.ndarray) -> np.ndarray:
    """Numbers beyond the range of a long count as its limits."""
    return np.clip(values, -LARGEST, LARGEST - 1).astype(np.int64) if values.dtype == object else values


def _positive_finder(scale: float, k: int):
    def find(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        ids, anchor_ids, out = rows["vec_id"].to_numpy(), anchors["vec_id"].to_numpy(), []
        for at, scores, same in _chunks(rows, anchors, scale):
            for i, own, alike in zip(at, scores, same):
                fit = np.flatnonzero(alike & (ids != anchor_ids[i]))
                first = fit[best(own[fit], k)]
                out.append((np.full(len(first), anchor_ids[i]), ids[first], own[first]))
        return _result(out, ("anchor_id", "vec_id", "score"))

    return find


def _negative_finder(scale: float, k: int, window: tuple[int, int]):
    low, high = window

    def find(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        ids, anchor_ids, positives, out = rows["vec_id"].to_numpy(), anchors["vec_id"].to_numpy(), anchors["positives"].to_pylist(), []
        for at, scores, same in _chunks(rows, anchors, scale):
            for i, own, alike in zip(at, scores, same):
                other = np.flatnonzero(~alike)
                hundredfold = own[other] * 100
                for positive in positives[i]:
                    score = positive["score"]
                    fit = other[(low * score <= hundredfold) & (hundredfold <= high * score)]
                    first = fit[best(own[fit], k)]
                    fixed = [np.full(len(first), x) for x in (anchor_ids[i], positive["vec_id"], score)]
                    out.append((*fixed, ids[first], own[first]))
        return _result(out, ("anchor_id", "positive_id", "positive_score", "vec_id", "score"))

    return find


def mine_hard_negatives(vectors: DataFrame, anchors: Column, scale: float = 256, positives: int = 5, negatives: int = 3,
                        window: tuple[int, int] = (50, 95)) -> DataFrame:
    """For every anchor and each of its best positives, the best negatives within a window below the positive.

    Reads ``vec_id``, ``embedding`` and ``label``; ``anchors`` marks the rows
    to mine for.  Each part x of a vector becomes floor(scale * x), and a score
    is the inner product with the anchor.  Positives are the other rows of the
    anchor's label with the highest scores.  Negatives have another label and
    a score from ``window[0]`` to ``window[1]`` percent of the positive's.  Ties
    go to the smaller vec_id.  Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score.

    Rows without an id or label, and those whose vector is null, empty or
    holds a part that is null or not finite, take no part; of rows with the
    same id, one counts.  Vectors of different size don't meet.  A positive
    with no negative in its window has no row, and an empty table gives an
    empty result.
    """
    rows = written(vector_rows(vectors.withColumn("anchor", anchors), F.col("label").isNotNull(), "label", "anchor"))
    asked = rows.filter("anchor")
    scored = compare_blocks(rows, asked, _positive_finder(scale, positives), "anchor_id long, vec_id long, score long")
    chosen = first_ranks(scored, ["anchor_id"], positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    asked = written(asked.join(chosen.withColumnRenamed("anchor_id", "vec_id"), "vec_id"))
    found = compare_blocks(rows, asked, _negative_finder(scale, negatives, window),
                           "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
    return first_ranks(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
