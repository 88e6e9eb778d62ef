"""Exact percentiles that never gather a column in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandkit.plans.storage import cut_lineage


def value_counts(rows: DataFrame, value: str) -> DataFrame:
    """How often each non-null value occurs, as ``exact_quantiles`` takes it."""
    return rows.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("n"))


def exact_quantiles(counts: DataFrame, value: str, probabilities: Sequence[float],
                    by: Sequence[str] = ()) -> DataFrame:
    """Percentiles with linear interpolation per group, from rows of (group, distinct value, n).

    The values are range-partitioned; the slices' totals say which slices hold
    the wanted ranks, and only those are sorted and counted through.  Returns
    the group columns and an array ``quantiles`` in the order of
    ``probabilities``; a group without values has no row.
    """
    keys = list(by) or ["everything"]
    if not by:
        counts = counts.withColumn("everything", F.lit(0))
    sliced = counts.repartitionByRange(*keys, value).withColumn("slice", F.spark_partition_id())
    # Two branches read the slices, so they must be drawn once.
    placed = cut_lineage(sliced)
    if placed is sliced:
        placed = sliced.persist()

    group = Window.partitionBy(*keys)
    totals = placed.groupBy(*keys, "slice").agg(F.sum("n").alias("rows")).select(
        *keys, "slice", "rows",
        (F.sum("rows").over(group.orderBy("slice")) - F.col("rows")).alias("before"),
        F.sum("rows").over(group).alias("total"),
    )
    wanted = totals.select(
        "*", F.posexplode(F.array(*map(F.lit, probabilities))).alias("place", "probability")
    ).withColumn("rank", F.col("probability") * (F.col("total") - 1))
    holds = (F.col("before") <= F.ceil("rank")) & (F.col("before") + F.col("rows") > F.floor("rank"))
    upto = F.sum("n").over(Window.partitionBy(*keys, "place", "slice").orderBy(value))
    near = placed.join(wanted.filter(holds), [*keys, "slice"]).withColumn("upto", F.col("before") + upto)

    at = lambda rank: F.min(F.when(F.col("upto") > rank, F.col(value)))
    found = near.groupBy(*keys, "place", "rank").agg(
        at(F.floor("rank")).alias("low"), at(F.ceil("rank")).alias("high"))
    quantile = F.col("low") + (F.col("high") - F.col("low")) * (F.col("rank") - F.floor("rank"))
    return found.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("place", quantile.alias("quantile")))).alias("found")
    ).select(*by, F.col("found.quantile").alias("quantiles"))
