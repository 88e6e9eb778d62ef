"""Exact percentiles from sliced value counts equal Spark's own."""

from __future__ import annotations

from pyspark.sql import functions as F

from demandkit.operators.quantiles import exact_quantiles, value_counts


def test_equal_to_gathered_percentiles_per_group(spark):
    rows = spark.range(5000).select(
        F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("g"),
        (F.pmod(F.col("id") * 7919, F.lit(1013)) / 8 - 20).alias("v"))
    counts = rows.groupBy("g", "v").agg(F.count(F.lit(1)).alias("n"))
    wanted = [0.0, 0.1, 0.5, 0.95, 1.0]
    got = {r["g"]: r["quantiles"] for r in exact_quantiles(counts, "v", wanted, ["g"]).collect()}
    want = {r["g"]: r["q"] for r in rows.groupBy("g").agg(F.percentile("v", wanted).alias("q")).collect()}
    assert {g: [round(x, 9) for x in q] for g, q in got.items()} == {g: [round(x, 9) for x in q] for g, q in want.items()}


def test_without_groups_and_without_values(spark):
    rows = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (10.0,), (None,)], "v double")
    assert exact_quantiles(value_counts(rows, "v"), "v", [0.5, 0.75]).first()["quantiles"] == [2.0, 4.0]
    none = value_counts(rows.filter("v IS NULL"), "v")
    assert exact_quantiles(none, "v", [0.5]).collect() == []
