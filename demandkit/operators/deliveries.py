"""Lines that the extract delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandkit.functions.columns import sum0, week_start

REPEAT_RULE = (
    "equals an earlier line in every column but received_at",
    "The extract sends some lines again; the second copy is the same sale, not another one.",
)


def flag_repeats(raw: DataFrame) -> DataFrame:
    """Every line as delivered, with ``is_repeat`` on all copies of a line but the one received first.

    Lines are copies if they agree in all columns except ``received_at``; null
    equals null.  Of copies received at the same moment, one is the original.
    """
    same = Window.partitionBy(*[c for c in raw.columns if c != "received_at"]).orderBy(F.col("received_at").asc_nulls_last())
    return raw.withColumn("is_repeat", F.row_number().over(same) > 1)


def repeat_log(marked: DataFrame) -> DataFrame:
    """The rule in words, with the rows and units it touches."""
    text, why = REPEAT_RULE
    return marked.agg(F.count_if("is_repeat").alias("rows"), sum0(F.when(F.col("is_repeat"), F.col("qty"))).alias("units")).select(
        F.lit("is_repeat").alias("rule_name"), F.lit(text).alias("rule_text"), "rows", "units", F.lit(why).alias("rationale"))


def repeats_by_week(flagged: DataFrame) -> DataFrame:
    """How far repeated lines inflate each product's weekly demand: one row per row of the weekly panel.

    ``flagged`` has the cleaning flags besides ``is_repeat``.
    """
    rows = flagged.filter(F.col("usable_for_demand") & F.col("sale_date").isNotNull())
    repeated = lambda c: sum0(F.when(F.col("is_repeat"), F.col(c)))
    return rows.groupBy("sku", week_start("sale_date").alias("week_start")).agg(
        sum0("qty").alias("units"), F.count_if("is_repeat").alias("repeats"),
        repeated("qty").alias("repeated_units"), repeated("net").alias("repeated_net"),
    ).withColumn("units_once", F.col("units") - F.col("repeated_units"))
