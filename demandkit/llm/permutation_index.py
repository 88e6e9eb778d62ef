"""Find the vectors with the largest inner product, through the order in which they see some pivots.

Vectors that lie close to each other see the same pivots close by, in nearly
the same order.  Every vector is represented by its nearest pivots in order
and posted, with their places in that order, in those pivots' inverted files.
A query reads the files of its own nearest pivots, which gives its footrule
distance to all vectors of a block: the sum, over pivots, of the difference of
their places.  The share of vectors at the smallest distance is then ranked
by exact inner products.

An inner product also grows with a vector's length, of which the order says
nothing.  So only vectors of about the same length share a block, and each
block gives its own nearest ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.functions.shipping import ship_with_tasks
from demandkit.llm.lineage import written
from demandkit.llm.vector_blocks import best, compare_blocks, first_ranks, matrix, vector_rows

LEVELS = 4  # ranges of length between a length and its double
NEAR_COPY = 0.98  # cosine
INDEX = "vec_id long, embedding {}, size int, level int, is_query boolean, near array<short>"


def _directions(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def choose_pivots(rows: DataFrame, n_pivots: int) -> dict[int, np.ndarray]:
    """By vector size, the directions of at most ``n_pivots`` vectors.

    They come from a sample of four times as many different vectors, those
    with the smallest hashes.  A large group of near copies gives one pivot
    only: several would differ just by chance.
    """
    hashed = rows.withColumn("hash", F.xxhash64("embedding"))
    first = F.broadcast(hashed.select("hash").distinct().orderBy("hash").limit(4 * n_pivots))
    found = hashed.join(first, "hash").groupBy("hash").agg(F.min("embedding").alias("x")).orderBy("hash").collect()
    pivots = {}
    for n in {len(row["x"]) for row in found}:
        sample = _directions(np.array([row["x"] for row in found if len(row["x"]) == n], np.float64))
        alike = np.tril(sample @ sample.T > NEAR_COPY, -1)
        pivots[n] = sample[~alike.any(axis=1)][:n_pivots]
    return pivots


def _orderer(pivots: dict[int, np.ndarray], listed: int):
    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near: list[np.ndarray] = [np.empty(0, np.int16)] * len(batch)
            sizes = batch["size"].to_numpy()
            for n in set(sizes.tolist()) & set(pivots):
                at = np.flatnonzero(sizes == n)
                x = matrix(pa.chunked_array([batch["embedding"].take(pa.array(at))])).astype(np.float64)
                places = np.argsort(-(_directions(x) @ pivots[n].T), axis=1, kind="stable")[:, :listed]
                for i, row in zip(at.tolist(), places.astype(np.int16)):
                    near[i] = row
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near, pa.list_(pa.int16()))],
                                             [*batch.schema.names, "near"])

    return order


def build_index(vectors: DataFrame, queries: str, n_pivots: int = 512, listed: int = 96) -> DataFrame:
    """A stored table of all usable vectors, each with its ``listed`` nearest pivots in order.

    ``queries`` is a condition on ``vec_id`` that marks the rows to search for.
    At most ``n_pivots`` vectors of a size are pivots; a sample of four times as many passes
    through the driver.
    """
    ship_with_tasks()
    nonzero = F.exists("embedding", lambda part: part != 0)
    length = F.aggregate("embedding", F.lit(0.0), lambda total, part: F.hypot(total, part.cast("double")))
    rows = written(vector_rows(vectors, nonzero).select(
        "*", F.floor(LEVELS * F.log2(length) + 0.5).cast("int").alias("level"), F.expr(queries).alias("is_query")))
    schema = INDEX.format(rows.schema["embedding"].dataType.simpleString())
    return written(rows.mapInArrow(_orderer(choose_pivots(rows, n_pivots), listed), schema))


def _smallest(distance: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` smallest values in ascending order; of equal values those that come first."""
    if k >= len(distance):
        return np.arange(len(distance))
    cut = np.partition(distance, k - 1)[k - 1]
    chosen = distance < cut
    chosen[np.flatnonzero(distance == cut)[:k - np.count_nonzero(chosen)]] = True
    return np.flatnonzero(chosen)


def _searcher(k: int, share: float, least: int):
    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        x, ids = matrix(rows["embedding"]).astype(np.float64), rows["vec_id"].to_numpy()
        near, own = matrix(rows["near"]), matrix(queries["near"])
        listed = near.shape[1]
        depth = max(least, int(np.ceil(share * len(x))))
        # One inverted file per pivot: who lists it, and how many places before the end.
        posted = np.argsort(near, axis=None, kind="stable")
        owner, place = np.divmod(posted, max(listed, 1))
        left = (listed - place).astype(np.float64)
        files = np.searchsorted(near.ravel()[posted], np.arange(int(max(near.max(initial=0), own.max(initial=0))) + 2))
        largest = np.abs(x).max() * x.shape[1]
        out = []
        for query_id, q, pivots in zip(queries["vec_id"].to_numpy(), matrix(queries["embedding"]).astype(np.float64), own):
            # Two equal orders are at distance 0.  A pivot that only one of them lists counts as if
            # the other had it in the place after its last; each shared pivot brings them closer.
            spans = [slice(files[p], files[p + 1]) for p in pivots]
            closer = [np.minimum(left[s], listed - i) for i, s in enumerate(spans)]
            who = np.concatenate([owner[s] for s in spans] or [np.empty(0, np.int64)])
            shared = np.bincount(who, np.concatenate(closer or [np.empty(0)]), len(x))
            footrule = listed * (listed + 1.0) - 2 * shared
            footrule[ids == query_id] = np.inf
            at = _smallest(footrule, depth)
            at = at[ids[at] != query_id]
            # Products of whole matrices may differ in the last digits between equal vectors, so all
            # that could be among the first are summed again, row by row.
            rough = x[at] @ q
            if len(at) > k:
                slack = 1e-12 * largest * np.abs(q).max()
                at = at[rough >= np.partition(rough, len(at) - k)[len(at) - k] - slack]
            scores = (x[at] * q).sum(axis=1)
            first = best(scores, k)
            out.append((np.full(len(first), query_id), ids[at[first]], scores[first]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))

    return search


def search_index(index: DataFrame, k: int = 20, share: float = 0.2, least: int = 1000) -> DataFrame:
    """The ``k`` other vectors found with the largest inner product, for every query in ``index``.

    Within each block of vectors, the ``share`` at the smallest footrule
    distance, and ``least`` at least, is ranked exactly.  Returns query_id,
    rank (from 1), vec_id and score; ties go to the smaller vec_id, and a query
    has fewer rows only if there are fewer vectors.  Vectors of different size
    don't meet.
    """
    queries = index.filter("is_query")
    found = compare_blocks(index, queries, _searcher(k, share, least), "query_id long, vec_id long, score double", ("level",))
    return first_ranks(found, ["query_id"], k).select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def nearest_vectors(vectors: DataFrame, queries: str, k: int = 20) -> DataFrame:
    """Index ``vectors`` and search it for those that the condition ``queries`` marks.

    Reads ``vec_id`` and ``embedding``.  Rows without an id and vectors that
    are null, empty, zero or hold a part that is null or not finite take no
    part; of rows with the same id, one counts.  An empty table gives an empty
    result.
    """
    return search_index(build_index(vectors, queries), k)
