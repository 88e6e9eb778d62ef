"""Find documents that share nearly all their word sequences, and group them.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold.  Candidates come from MinHash tables whose keys
are tensored: two small collections of partial keys are made for each set,
and every pair of one from each is the key of one table.  With 8 + 8 partial
keys of two minhashes, 64 tables cost 32 minhashes instead of 256.  A pair at
similarity 0.85 meets in none of them with a chance of 0.00007.

Every link is confirmed on the full sets.  Equal sets are one class and are
never paired.  Classes that meet in a large bucket aren't paired all with
all either: each is compared with the bucket's most central one, which near
copies of one text almost always resemble.  Those that don't match it are
compared with the others as far as a match is possible: a set that differs
much from the central one is only like those that differ from it in the same
shingles.  So groups come out as if all pairs had been compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandkit.functions.shipping import ship_with_tasks
from demandkit.llm.columns import hinted
from demandkit.llm.components import connected_components
from demandkit.llm.lineage import materialise
from demandkit.llm.text import SpanHasher, blocks, mix, words

SIDE = 8  # partial keys in each of the two collections
WIDTH = 2  # minhashes in a partial key
_draw = np.random.default_rng(7)
_SEED = _draw.integers(0, 1 << 63, (2 * SIDE * WIDTH, 1), np.uint64)
_ODD = _draw.integers(0, 1 << 63, (2 * SIDE * WIDTH, 1), np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _draw.integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``size`` words, hashed and sorted.

    A-Z count as a-z.  A text with fewer words has its whole sequence as its
    only shingle; one without words has none.
    """
    hasher = SpanHasher()
    for block in blocks(column):
        begin, end, rows = words(block)
        hashes = hasher(block.data, begin, end, fold_case=True)
        whole = max(len(hashes) - size + 1, 0)
        shingles = np.zeros(whole, np.uint64)
        for k in range(size):
            shingles += hashes[k:k + whole] * _PLACE[k]
        shingles = mix(shingles)
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
            if b - a >= size:
                own = np.sort(shingles[a:b - size + 1])
                yield own[np.concatenate([[True], own[1:] != own[:-1]])]
            elif b > a:
                yield mix((hashes[a:b] * _PLACE[:b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.empty(0, np.uint64)


def _partial_keys(shingles: np.ndarray) -> np.ndarray:
    least = np.full(len(_SEED), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        part = (shingles[None, start:start + 4096] ^ _SEED) * _ODD
        np.minimum(least, part.min(axis=1), out=least)
    return mix((mix(least).reshape(-1, WIDTH) * _PLACE[:WIDTH]).sum(axis=1)).view(np.int64)


def _sketcher(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, first, second, keys = [], [], [], []
            for own in shingle_sets(batch.column(1), size):
                counts.append(len(own))
                first.append(int(own.sum().view(np.int64)) if len(own) else 0)
                second.append(int(mix(own).sum().view(np.int64)) if len(own) else 0)
                keys.append(_partial_keys(own))
            flat = pa.array(np.concatenate(keys) if keys else np.empty(0, np.int64))
            lists = pa.FixedSizeListArray.from_arrays(flat, 2 * SIDE).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(first, pa.int64()),
                 pa.array(second, pa.int64()), lists], ["doc_id", "n_shingles", "set_a", "set_b", "keys"])

    return sketch


def _comparer(size: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared, either = [], []
            for left, right in zip(shingle_sets(batch.column(2), size), shingle_sets(batch.column(3), size)):
                both = np.concatenate([left, right])
                both.sort()
                shared.append(int(np.count_nonzero(both[1:] == both[:-1])))
                either.append(len(both) - shared[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(shared, pa.int64()), pa.array(either, pa.int64())],
                ["a", "b", "shared", "either"])

    return compare


def _differences(size: int):
    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.setxor1d(left, right, assume_unique=True).view(np.int64) for left, right in
                     zip(shingle_sets(batch.column(2), size), shingle_sets(batch.column(3), size))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int64()))], ["a", "b", "apart"])

    return differ


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Materialised, distinct pairs a, b of ids with text_a and text_b."""
    wanted = hinted(materialise(pairs.select("a").union(pairs.select("b")).distinct()), 500_000)
    texts = texts.join(wanted, F.col("doc_id") == F.col("a"), "left_semi")
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")


def _compared(pairs: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """For distinct pairs a, b of ids: how many shingles both have, and how many either has."""
    return materialise(_with_texts(materialise(pairs.distinct()), texts).mapInArrow(
        _comparer(size), "a long, b long, shared long, either long"))


def _alike_despite_pivot(placed: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs own, class_id of a class that doesn't match its pivot and one that may match it.

    Let X and Y match, d(X) be the number of shingles in which X differs from
    the pivot P, and c = (100 - percent) / (100 + percent).  X and Y differ in
    at most c (|X| + |Y|) shingles, so at least (d(X) + d(Y) - c (|X| + |Y|)) / 2
    of those in which they differ from P are the same ones.  With all shingles
    in one order, the first that both have must have that many left behind it.
    With the rarest first, hardly any sets meet that don't match.
    """
    missed = placed.groupBy("pivot").agg(F.count("*").alias("n"), F.count_if(~F.col("linked")).alias("outside"))
    placed = materialise(placed.join(missed.filter("n > 1 and outside > 0"), "pivot", "left_semi"))
    pairs = placed.select(F.col("class_id").alias("a"), F.col("pivot").alias("b"))
    apart = _with_texts(pairs, texts).mapInArrow(_differences(size), "a long, b long, apart array<long>")
    apart = apart.select(F.col("b").alias("pivot"), F.col("a").alias("class_id"), F.explode("apart").alias("shingle"))
    apart = materialise(apart.join(placed, ["pivot", "class_id"]).select(
        "pivot", "shingle", "class_id", "n_shingles", "shared", "either", "linked"))
    common = (
        apart.groupBy("pivot", "shingle").agg(F.count("*").alias("n"), F.count_if(~F.col("linked")).alias("outside"))
        .filter("n > 1 and outside > 0").drop("outside")
    )
    both, spare = 100 + percent, 100 - percent
    own = Window.partitionBy("pivot", "class_id")
    # Shingles that bring nobody together come first in the order. What is left is counted from its end.
    behind = F.count("*").over(own) - F.row_number().over(own.orderBy("n", "shingle"))
    # The fewest shingles that a match must share, whatever it is.
    least = F.expr(f"""if(linked, ({both} * differ + {spare} * (shared + either - 2 * n_shingles)) / {2 * both},
                       differ - {spare} * n_shingles / {percent})""")
    ahead = materialise(
        apart.join(common, ["pivot", "shingle"]).withColumn("differ", F.col("either") - F.col("shared"))
        .withColumn("behind", behind).filter(F.col("behind") + 1 >= least - 1e-6)
        .select("pivot", "shingle", "class_id", "n_shingles", "differ", "behind", "linked"))
    outside = ahead.filter("not linked").select(
        "pivot", "shingle", F.col("class_id").alias("own"), F.col("n_shingles").alias("own_size"),
        F.col("differ").alias("own_differ"), F.col("behind").alias("own_behind"))
    possible = F.expr(f"""
        own != class_id and (linked or own < class_id)
        and 100 * least(n_shingles, own_size) >= {percent} * greatest(n_shingles, own_size)
        and {2 * both} * (1 + least(behind, own_behind))
            >= {both} * (differ + own_differ) - {spare} * (n_shingles + own_size)""")
    return outside.join(ahead, ["pivot", "shingle"]).filter(possible).select("own", "class_id")


def _candidate_links(classes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Confirmed links that connect all classes which any links among table mates connect."""
    keys = (
        classes.select("class_id", "n_shingles", F.slice("keys", 1, SIDE).alias("left"),
                       F.slice("keys", SIDE + 1, SIDE).alias("right"))
        .select("*", F.posexplode("left").alias("i", "l")).select("*", F.posexplode("right").alias("j", "r"))
        .select("class_id", "n_shingles", F.xxhash64("i", "j", "l", "r").alias("key"))
    )
    buckets = materialise(
        keys.groupBy("key").agg(F.count("*").alias("n"), F.min("class_id").alias("a"), F.max("class_id").alias("b"))
        .filter("n > 1"))
    large = buckets.filter("n > 2").select("key", "n")
    members = materialise(keys.join(large, "key"))
    # Whoever meets most others is the most central.
    central = members.groupBy("class_id").agg(F.sum("n").alias("weight"))
    pivots = materialise(
        members.join(central, "class_id").groupBy("key")
        .agg(F.max(F.struct("weight", -F.col("class_id"))).alias("top"))
        .select("key", (-F.col("top")["col2"]).alias("pivot")))
    seen = materialise(
        members.join(pivots, "key").filter("class_id != pivot").select("pivot", "class_id", "n_shingles").distinct())
    ordered = lambda a, b: [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]
    matches = F.expr(f"100 * shared >= {percent} * either")
    first = _compared(seen.select(*ordered("class_id", "pivot")).union(buckets.filter("n = 2").select("a", "b")),
                      texts, size)
    placed = materialise(
        seen.select("*", *ordered("class_id", "pivot")).join(first, ["a", "b"])
        .select("pivot", "class_id", "n_shingles", "shared", "either", matches.alias("linked")))
    rest = _alike_despite_pivot(placed, texts, size, percent).select(*ordered("own", "class_id"))
    second = _compared(rest.join(first, ["a", "b"], "left_anti"), texts, size)
    return first.union(second).filter(matches).select("a", "b")


def group_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` per cent.

    Reads ``doc_id`` (unique) and ``text``.  Words are runs of characters
    other than ASCII white space.  Texts without words, null ones included,
    are alone.  An empty table gives an empty result.  Returns doc_id,
    n_shingles, component_id (the smallest doc_id that links can reach) and
    kept, which is true for that document only.
    """
    ship_with_tasks()
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = materialise(texts.mapInArrow(
        _sketcher(shingle_words), "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>"))
    own = ["n_shingles", "set_a", "set_b"]
    class_ids = sketches.filter("n_shingles > 0").groupBy(*own).agg(F.min("doc_id").alias("class_id"))
    class_ids = materialise(class_ids)
    classes = sketches.drop("n_shingles").join(
        class_ids.select("class_id", "n_shingles"), F.col("doc_id") == F.col("class_id"))
    components = connected_components(_candidate_links(classes, texts, shingle_words, percent))
    grouped = class_ids.join(components, F.col("class_id") == F.col("id"), "left").select(
        *own, F.coalesce("component", "class_id").alias("component"))
    return (
        sketches.drop("keys").join(grouped, own, "left")
        .withColumn("component_id", F.coalesce("component", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
    )
