"""Mix sources to target weights, to the word.

Each source has a target, its share of all words.  A source with fewer words
than its target is repeated.  Its documents stand in the random but fixed
order of a hash of their id; whole passes over the source come first, and
the last pass ends at the word where the target is reached.

Where a document stands in that order, counted in words, is a running sum
over its source.  A source may hold most of the corpus, so the sum is built
from ranges of the hash: sums per range, running sums over the ranges in two
levels, and a running sum over the few thousand documents of one range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandkit.llm.columns import hinted, word_array
from demandkit.llm.lineage import materialise

RANGE_ROWS = 4096


def source_targets(sizes: DataFrame, weights: list[int], most_passes: int) -> DataFrame:
    """Words each source shall give, so that all together give as many as there are.

    ``sizes`` has source and size.  Sources take the weights in turn, by code
    point, null last.  A target stops at ``most_passes`` times the source's
    size, and the others share the excess by weight.  That is the same as one
    level, words per unit of weight, at which all sources that are not full
    stand: sources are taken in order of the level that fills them, until one
    can bear all that is left.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("full_at", "place")
    cycle = F.array(*[F.lit(w) for w in weights])
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
        .withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.get(cycle, F.pmod("place", F.lit(len(weights)))))
        .withColumn("most", F.col("source_size") * most_passes)
        .withColumn("full_at", F.col("most") / F.col("weight"))
    )
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.sum("most").over(by_level) + F.col("most")
    bearing = F.sum("weight").over(everything) - F.sum("weight").over(by_level) + F.col("weight")
    return (
        sources.withColumn("level", left / bearing)
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "place", "level")))
                    .over(everything)["level"])
        .withColumn("target", F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")))
        .select("source", "source_size", "source_rows", "target")
    )


def _running(value: str, within: list[str], order: list[str]) -> Column:
    """Sum of ``value`` over the rows before this one."""
    window = Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def mix_sources(docs: DataFrame, weights: list[int], most_passes: int = 3, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Reads doc_id, source and text.  Null texts and texts without words have
    size 0 and give nothing.  Rows that share a doc_id are ordered by size;
    equal ones are interchangeable.  An empty table gives an empty result.
    The choice depends on the seed and the ids alone, so reruns agree.
    Returns doc_id, source, size, source_size, target (both of the source)
    and taken.
    """
    sizes = materialise(docs.select(
        F.col("doc_id"), F.col("source").cast("string").alias("source"),
        F.size(word_array(F.col("text"))).cast("long").alias("size"),
    ))
    targets = hinted(materialise(source_targets(sizes, weights, most_passes)))
    # Ranges of the hash: as many per source as keep RANGE_ROWS rows in each, and their groups.
    bits = F.greatest(F.lit(0), F.ceil(F.log2(F.col("source_rows") / RANGE_ROWS))).cast("int")
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 1)
    placed = (
        sizes.withColumnRenamed("source", "own").join(targets, F.col("own").eqNullSafe(F.col("source")))
        .drop("own")
        .withColumn("order", order)
        .withColumn("bits", bits)
        .withColumn("range", F.expr("shiftrightunsigned(order, 63 - bits)"))
        .withColumn("range_group", F.expr("shiftrightunsigned(range, bits div 2)"))
    )
    ranges = placed.groupBy("source", "range_group", "range").agg(F.sum("size").alias("size"))
    groups = ranges.groupBy("source", "range_group").agg(F.sum("size").alias("size")).select(
        F.col("source").alias("g_source"), F.col("range_group").alias("g_group"),
        _running("size", ["source"], ["range_group"]).alias("before_group"))
    ranges = ranges.join(
        groups, F.col("source").eqNullSafe(F.col("g_source")) & (F.col("range_group") == F.col("g_group"))
    ).select(
        F.col("source").alias("r_source"), F.col("range").alias("r_range"),
        (F.col("before_group") + _running("size", ["source", "range_group"], ["range"])).alias("before_range"))
    budget = F.round("target").cast("long")
    last_pass = F.when(F.col("source_size") > 0, F.pmod(budget, F.col("source_size"))).otherwise(0)
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    return (
        placed.withColumn("before", _running("size", ["source", "range"], ["order", "doc_id", "size"]))
        .join(ranges, F.col("source").eqNullSafe(F.col("r_source")) & (F.col("range") == F.col("r_range")))
        .withColumn("before", F.col("before") + F.col("before_range"))
        .withColumn("taken", passes * F.col("size")
                    + F.greatest(F.lit(0), F.least(F.col("size"), last_pass - F.col("before"))))
        .select("doc_id", "source", "size", "source_size", "target", F.col("taken").cast("long").alias("taken"))
    )


def mixed_documents(docs: DataFrame, weights: list[int], most_passes: int = 3, seed: int = 17) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``: each as often as it is taken.

    Documents stay whole here, so the one at which a source's last pass ends
    is taken if at least half of it is.  ``doc_id`` must be unique.
    """
    mix = mix_sources(docs, weights, most_passes, seed)
    copies = F.when(F.col("size") > 0, F.floor((2 * F.col("taken") + F.col("size")) / (2 * F.col("size"))))
    chosen = mix.select(F.col("doc_id").alias("mixed_id"), copies.cast("int").alias("mixed_copies"))
    chosen = chosen.filter(F.col("mixed_copies") > 0)
    return (
        docs.join(chosen, docs["doc_id"] == chosen["mixed_id"])
        .withColumn("mixed_copy", F.explode(F.sequence(F.lit(1), F.col("mixed_copies"))))
        .select(*[docs[c] for c in docs.columns])
    )
