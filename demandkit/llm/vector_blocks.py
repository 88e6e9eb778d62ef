"""Compare a set of query vectors with all vectors, one block against another at a time.

Vectors are dealt into blocks of a bounded number of bytes and queries into
blocks of a bounded number of rows.  Each task holds one block of each, so its
memory stays the same however many vectors there are, and a lost task is
repeated alone.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandkit.functions.shipping import ship_with_tasks

BLOCK_BYTES = 8 << 20  # of a block's vectors in double precision
QUERY_ROWS = 1024


def vector_rows(vectors: DataFrame, usable: Column | None = None, *more: str) -> DataFrame:
    """One row per ``vec_id``, with its ``embedding``, the embedding's ``size`` and ``more`` columns.

    Left out are rows without an id and those whose embedding is null, empty
    or holds a part that is null or not finite.  Of rows with the same id, the
    smallest counts.
    """
    x = F.col("embedding")
    infinite = F.lit(float("inf"))
    finite = F.forall(x, lambda part: F.coalesce(F.abs(part.cast("double")) < infinite, F.lit(False)))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", *more).filter(
        F.col("vec_id").isNotNull() & (F.size(x) > 0) & finite)
    if usable is not None:
        rows = rows.filter(usable)
    one = rows.groupBy("vec_id").agg(F.min(F.struct("embedding", *more)).alias("one"))
    return one.select("vec_id", "one.*", F.size("one.embedding").alias("size"))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores, the largest first; of equal ones those that come first."""
    at = np.arange(len(scores))
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return at[np.argsort(-scores[at], kind="stable")[:k]]


def compare_blocks(rows: DataFrame, queries: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table],
                   schema: str, within: tuple[str, ...] = ()) -> DataFrame:
    """``compare(some rows, some queries)`` for all blocks of rows and of queries.

    Vectors meet only those of their own ``size``.  ``within`` names further
    columns of ``rows`` by which blocks are kept apart.
    """
    ship_with_tasks()
    blocks = lambda amount, most: F.ceil(F.sum(amount) / most).cast("int")
    row_blocks = rows.groupBy("size", *within).agg(blocks(F.col("size") * 8, BLOCK_BYTES).alias("row_blocks"))
    query_blocks = queries.groupBy("size").agg(blocks(F.lit(1), QUERY_ROWS).alias("query_blocks"))
    own = lambda number: F.pmod(F.xxhash64("vec_id"), number).cast("int")
    every = lambda number: F.explode(F.sequence(F.lit(0), F.col(number) - 1))
    dealt_rows = (
        rows.join(row_blocks, ["size", *within]).join(query_blocks, "size")
        .withColumn("row_block", own("row_blocks")).withColumn("query_block", every("query_blocks")))
    dealt_queries = (
        queries.drop(*within).join(query_blocks, "size").join(row_blocks, "size")
        .withColumn("query_block", own("query_blocks")).withColumn("row_block", every("row_blocks")))
    # Queries may be some of the rows; columns of their own keep the two sides apart.
    dealt_queries = dealt_queries.select(*[F.col(c).alias(c) for c in dealt_queries.columns])
    pair = ["size", *within, "row_block", "query_block"]

    def meet(some_rows: pa.Table, some_queries: pa.Table) -> pa.Table:
        if not len(some_rows) or not len(some_queries):
            return empty
        return compare(some_rows.sort_by("vec_id"), some_queries)

    fields = [field.split() for field in schema.split(",")]
    kinds = {"long": pa.int64(), "double": pa.float64()}
    empty = pa.table({name: pa.array([], kinds[kind]) for name, kind in fields})
    return dealt_rows.groupBy(*pair).cogroup(dealt_queries.groupBy(*pair)).applyInArrow(meet, schema)


def first_ranks(found: DataFrame, by: list[str], k: int) -> DataFrame:
    """The ``k`` rows with the largest ``score`` for each value of ``by``, with their ``rank``; ties to smaller ``vec_id``."""
    order = Window.partitionBy(*by).orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
