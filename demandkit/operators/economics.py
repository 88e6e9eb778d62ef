"""Unit economics: markups recovered from delivered cost, break-even discounts.

The delivered cost exceeds list revenue on every priced line: it is list
amount times (1 + markup).  The adopted reading recovers the markup per
product as ``m = sum(cost)/sum(gross) - 1`` and the true unit cost as
``list / (1 + m)``.  Callers may pass their own rates table instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.functions.columns import col, flag, half_even


def margin_rates(lines: DataFrame, low: float = 0.20, high: float = 0.30) -> DataFrame:
    """Per product markup m = sum(cost)/sum(gross) - 1 (half-even, 4 dp) and a plausibility band."""
    rows = lines.filter((F.col("gross") > 0) & (F.col("reported_cost") > 0))
    agg = rows.groupBy("sku").agg(
        half_even(F.sum("reported_cost") / F.sum("gross") - 1, 4).alias("margin_rate"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.withColumn("in_band", F.col("margin_rate").between(low, high))


def with_margin_rate(df: DataFrame, rates: DataFrame, strict: bool = True) -> DataFrame:
    """Attach each row's product markup; an unknown product raises when ``strict``.

    Without ``strict`` the rate is left null and ``has_rate`` says so: an
    unknown product never silently gets a default.
    """
    joined = df.join(rates.select("sku", "margin_rate"), "sku", "left")
    if strict:
        checked = F.when(
            F.col("margin_rate").isNull(),
            F.raise_error(F.concat(F.lit("no margin rate for sku "), F.col("sku"))),
        ).otherwise(F.col("margin_rate"))
        return joined.withColumn("margin_rate", checked)
    return joined.withColumn("has_rate", F.col("margin_rate").isNotNull())


def unit_cost(list_price: str | Column, rate: str | Column) -> Column:
    """True unit cost under the adopted reading: list / (1 + m)."""
    return col(list_price) / (F.lit(1.0) + col(rate))


def margin_columns(price: str | Column, units: str | Column, cost: str | Column) -> dict[str, Column]:
    """Revenue, margin and margin share at a price; share is null at zero revenue."""
    revenue = col(price) * col(units)
    margin = (col(price) - col(cost)) * col(units)
    return {"revenue": revenue, "margin": margin, "margin_share": F.try_divide(margin, F.nullif(revenue, F.lit(0.0)))}


def break_even_discount(rates: DataFrame) -> DataFrame:
    """Deepest discount that still covers cost: m / (1 + m), half-even to 4 dp."""
    return rates.select(
        "sku",
        "margin_rate",
        half_even(F.col("margin_rate") / (1 + F.col("margin_rate")), 4).alias("break_even_discount"),
    )


def promo_discount_rows(flagged: DataFrame) -> DataFrame:
    """Promoted lines fit for a mean discount: not zero quantity, missing money or
    negative discount.  Free goods stay in."""
    return flagged.filter(
        F.col("is_promo")
        & ~F.col("is_zero_quantity")
        & ~F.col("is_missing_money")
        & ~F.col("is_negative_discount")
    )


def mean_promo_discount(flagged: DataFrame) -> DataFrame:
    """Unit-weighted mean promotional discount per product, a null discount taken as 0."""
    rows = promo_discount_rows(flagged)
    return rows.groupBy("sku").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("qty").alias("units"),
        F.try_divide(
            F.sum(F.coalesce(F.col("discount"), F.lit(0.0)) * F.col("qty")), F.sum("qty")
        ).alias("mean_discount"),
    )


def null_discount_share(lines: DataFrame) -> DataFrame:
    """Percent of promoted units whose discount is unrecorded (all promoted lines)."""
    rows = lines.filter(F.col("promo_id").isNotNull())
    agg = rows.groupBy("sku").agg(
        F.coalesce(F.sum("qty"), F.lit(0.0)).alias("promo_units"),
        F.coalesce(F.sum(F.when(F.col("discount").isNull(), F.col("qty"))), F.lit(0.0)).alias(
            "null_discount_units"
        ),
    )
    return agg.withColumn(
        "null_discount_pct",
        half_even(
            F.try_divide(F.col("null_discount_units") * 100.0, F.nullif(F.col("promo_units"), F.lit(0.0))),
            2,
        ),
    )


def discount_cushion(rates: DataFrame, mean_discount: DataFrame, null_share: DataFrame,
                     panel: DataFrame, close_call: float = 0.02) -> DataFrame:
    """Room between the break-even discount and the discount actually given."""
    depth = panel.filter(F.col("is_complete_week")).groupBy("sku").agg(
        F.avg("discount_depth").alias("mean_depth")
    )
    base = break_even_discount(rates).select("sku", "break_even_discount")
    joined = (
        base.join(mean_discount.select("sku", "mean_discount"), "sku", "left")
        .join(null_share.select("sku", "null_discount_pct"), "sku", "left")
        .join(depth, "sku", "left")
    )
    cushion = F.col("break_even_discount") - F.col("mean_discount")
    return joined.select(
        "sku",
        "break_even_discount",
        "mean_discount",
        "null_discount_pct",
        "mean_depth",
        cushion.alias("cushion"),
        flag(cushion < 0).alias("below_cost"),
        flag((cushion >= 0) & (cushion < close_call)).alias("close_call"),
    )


def cost_sensitivity(price_panel: DataFrame, rates: DataFrame) -> DataFrame:
    """Unit cost under the adopted and the literal markup reading against the median price."""
    med = price_panel.groupBy("sku").agg(
        F.median("list_price").alias("median_list_price"),
        F.median("price").alias("median_price"),
    )
    j = med.join(rates.select("sku", "margin_rate"), "sku")
    adopted = F.col("median_list_price") / (1 + F.col("margin_rate"))
    literal = F.col("median_list_price") * (1 + F.col("margin_rate"))
    return j.select(
        "sku",
        "margin_rate",
        "median_list_price",
        "median_price",
        adopted.alias("adopted_cost"),
        literal.alias("literal_cost"),
        (adopted < F.col("median_price")).alias("adopted_below_price"),
        (literal < F.col("median_price")).alias("literal_below_price"),
    )
