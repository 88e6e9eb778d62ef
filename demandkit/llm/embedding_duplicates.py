"""Link embeddings that point almost the same way, and group them.

Random hyperplanes turn a vector into signs; vectors at a small angle mostly
fall on the same sides.  Each of several tables files the vectors under a few
of these signs, and only table mates are compared, by their exact cosine in
double precision.  The number of signs follows the number of vectors, so that
buckets keep their size, and the number of tables is what it takes for a pair
at the threshold to meet with the wanted chance (0.999).

Equal vectors are one class and are compared once.  A large bucket is dealt
out in blocks, and each pair of blocks is one task's work.  A pair that meets
in several tables counts in the first of them only.  Tasks return counts and
the groups they saw, never pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.functions.shipping import ship_with_tasks
from demandkit.llm.columns import hinted
from demandkit.llm.components import connected_components
from demandkit.llm.lineage import materialise

BUCKET = 256  # vectors in a bucket, if they were spread evenly
BLOCK = 1024  # most vectors in a block of a large bucket
CLASS = "row long, vector binary"


def _usable(kind: str):
    """Vectors as the raw numbers they came as; null, zero and non-finite ones and those with missing parts have none."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = []
            for x in batch.column(1):
                x = np.array(x.as_py() or [0.0], np.float64)  # a missing part becomes NaN
                good = np.isfinite(x).all() and x.any() and np.isfinite(np.linalg.norm(x)) and np.linalg.norm(x) > 0
                raw.append((x + 0.0).astype(kind).tobytes() if good else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(raw, pa.binary()), batch.column(2)], ["row", "vector", "vec_id"])

    return read


def _signer(tables: int, bits: int, seed: int, kind: str, code: str):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            codes = []
            for raw in batch.column(1).to_pylist():
                x = np.frombuffer(raw, kind).astype(np.float64)
                if len(x) not in planes:
                    planes[len(x)] = np.random.default_rng([seed, len(x)]).normal(size=(tables * bits, len(x)))
                signs = (planes[len(x)] @ (x / np.abs(x).max()) > 0).reshape(tables, bits)
                codes.append((signs @ (1 << np.arange(bits))).astype(code).tobytes())
            every = np.frombuffer(b"".join(codes), code)
            lists = pa.ListArray.from_arrays(np.arange(len(codes) + 1, dtype=np.int32) * tables, pa.array(every))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "codes"])

    return sign


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each node's component, for links a-b and b-a."""
    root = np.arange(n)
    while len(a):
        low = root.copy()
        np.minimum.at(low, a, root[b])
        low = low[low]
        if (low == root).all():
            break
        root = low
    return root


def _linker(least_cosine: float, kind: str):
    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("row", ignore_index=True)
        table = int(group["table"].iloc[0])
        unit = np.frombuffer(b"".join(group["vector"]), kind).reshape(len(group), -1).astype(np.float64)
        unit = unit / np.abs(unit).max(axis=1, keepdims=True)
        unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
        codes = np.stack(group["codes"].to_numpy())
        copies, block = group["copies"].to_numpy(), group["block"].to_numpy()
        crossing = group["low"].iloc[0] != group["high"].iloc[0]
        links = np.zeros(len(group), np.int64)
        ends: list[tuple[np.ndarray, np.ndarray]] = []
        for start in range(0, len(group), 256):
            a, b = np.nonzero(unit[start:start + 256] @ unit.T >= least_cosine)
            a += start
            new = a != b
            if crossing:
                new &= block[a] != block[b]
            a, b = a[new], b[new]
            for earlier in range(table):
                apart = codes[a, earlier] != codes[b, earlier]
                a, b = a[apart], b[apart]
            np.add.at(links, a, copies[b])
            ends.append((a, b))
        root = _roots(len(group), *(np.concatenate(x) for x in zip(*ends)))
        ids = group["row"].to_numpy()
        out = pd.DataFrame({"row": ids, "links": links, "root": ids[root]})
        return out[out["links"] > 0]

    return link


def group_similar_vectors(vectors: DataFrame, least_cosine: float = 0.9, recall: float = 0.999, seed: int = 5) -> DataFrame:
    """Per vector, how many others have a cosine of at least ``least_cosine`` to it, and its group.

    Reads ``vec_id`` (unique) and ``embedding``.  Vectors that are null,
    empty, zero, or hold null or non-finite parts are linked with nothing,
    and so are vectors of different length.  Those without an id count like
    all others.  An empty table gives an empty result.  Returns vec_id,
    n_links, component_id (the smallest vec_id that links can reach, null if
    none of them has an id) and kept, which is true for that vector only, or
    for one vector of a group without ids.
    """
    ship_with_tasks()
    # Vectors travel once per table, so they and their codes are sent in as few bytes as they need.
    single = dict(vectors.dtypes)["embedding"] == "array<float>"
    kind = "f4" if single else "f8"
    embedding = F.col("embedding").cast("array<float>" if single else "array<double>")
    rows = materialise(
        vectors.select(F.monotonically_increasing_id().alias("row"), embedding.alias("embedding"), F.col("vec_id").cast("long"))
        .mapInArrow(_usable(kind), f"{CLASS}, vec_id long"))
    classes = materialise(rows.filter("vector is not null").groupBy("vector")
                          .agg(F.min("row").alias("row"), F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    bits = max(4, round(math.log2(max(classes.count(), 1) / BUCKET)))
    meet = (1 - math.acos(least_cosine) / math.pi) ** bits
    tables = math.ceil(math.log(1 - recall) / math.log(1 - meet))
    code = "i2" if bits < 16 else "i4"
    signed = materialise(classes.select("row", "vector", "copies").mapInArrow(
        _signer(tables, bits, seed, kind, code), f"{CLASS}, copies long, codes array<{'short' if code == 'i2' else 'int'}>"))
    size = F.octet_length("vector")
    filed = signed.select("*", size.alias("size"), F.posexplode("codes").alias("table", "code"))
    bucket = ["size", "table", "code"]
    buckets = filed.groupBy(*bucket).agg(F.count("*").alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = (
        filed.join(buckets, bucket)
        .withColumn("block", F.pmod(F.xxhash64("row"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    )
    seen = materialise(dealt.groupBy(*bucket, "low", "high").applyInPandas(
        _linker(least_cosine, kind), "row long, links long, root long"))
    links = seen.groupBy("row").agg(F.sum("links").alias("links"))
    components = connected_components(seen.select("row", "root"))
    grouped = materialise(
        classes.join(links, "row", "left").join(components, F.col("row") == F.col("id"), "left")
        .select("vector", "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "row").alias("first_row")))
    names = materialise(grouped.groupBy("first_row").agg(F.min("vec_id").alias("component_id")))
    named = grouped.drop("vec_id").join(hinted(names, 500_000), "first_row")
    # A vector that can't be compared is a group by itself.
    alone = F.col("first_row").isNull()
    component = F.when(alone, F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.join(named, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.when(component.isNull(), alone | (F.col("row") == F.col("first_row")))
        .otherwise(component.eqNullSafe(F.col("vec_id"))).alias("kept"))
