"""Split a weekly product forecast across distribution centres.

A centre's share of a product is its share of the product's demand-usable
units over the lookback window before the forecast origin.  Centres that went
silent before the origin keep a row with share 0 and a reason, so a planner
can see what was excluded.  Everything is keyed by (product, centre): the
fact scan is one partial aggregate, and the rest works on pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandkit.functions.columns import half_even, sum0, week_start

SILENT_REASON = "no demand-usable sale in the {weeks} weeks before the origin"


class NoLiveWarehouseError(ValueError):
    """Raised when a planned product has no live distribution centre."""

    def __init__(self, skus: list[str]):
        self.skus = skus
        super().__init__(f"no live warehouse for planned sku(s): {', '.join(skus)}")


def default_origin(panel: DataFrame) -> Column:
    """Monday after the last complete week of the weekly panel, as a scalar column."""
    return F.date_add(
        panel.filter(F.col("is_complete_week")).select(F.max("week_start")).scalar(), 7
    )


def origin_after_history(flagged: DataFrame) -> Column:
    """The same Monday as ``default_origin`` of the flagged lines' panel, without the panel.

    A week is complete when it starts on or after the first demand-usable
    sale date and ends on or before the last one, so only the weeks with sales
    and those two dates matter.  One small job aggregates the sale dates per
    week (at most one row per week of history) and returns the single date,
    which later plans use as a literal instead of re-deriving it per use.
    """
    rows = flagged.filter(F.col("usable_for_demand") & F.col("sale_date").isNotNull())
    weeks = rows.groupBy(week_start("sale_date").alias("week_start")).agg(
        F.min("sale_date").alias("_first"), F.max("sale_date").alias("_last")
    )
    summary = weeks.agg(
        F.min("_first").alias("first"),
        F.max("_last").alias("last"),
        F.collect_list("week_start").alias("weeks"),
    )
    complete = F.filter(
        "weeks", lambda w: (w >= F.col("first")) & (F.date_add(w, 7) <= F.col("last"))
    )
    origin = summary.select(F.date_add(F.array_max(complete), 7).alias("origin")).first()["origin"]
    return F.lit(origin).cast("date")


def warehouse_shares(flagged: DataFrame, origin: Column | str,
                     lookback_weeks: int = 52, silence_weeks: int = 8) -> DataFrame:
    """Each centre's share of a product's recent demand, excluding silent pairs.

    Only rows with ``origin - 7*lookback_weeks <= sale_date < origin`` matter,
    so later data never changes a share.  A pair is live when its last sale is
    on or after ``origin - 7*silence_weeks``; live shares are normalised per
    product and rounded half-even to 6 decimals.  ``origin`` may be a column of
    ``flagged`` that is the same on all rows of a product.
    """
    origin_col = F.to_date(F.lit(origin)) if isinstance(origin, str) else origin
    rows = flagged.filter(
        F.col("usable_for_demand")
        & (F.col("sale_date") >= F.date_sub(origin_col, 7 * lookback_weeks))
        & (F.col("sale_date") < origin_col)
    )
    pairs = rows.groupBy("sku", "warehouse").agg(
        sum0("qty").alias("units"),
        F.max("sale_date").alias("last_sale"),
        F.bool_or(F.col("sale_date") >= F.date_sub(origin_col, 7 * silence_weeks)).alias("is_live"),
    )
    live_total = F.sum(F.when(F.col("is_live"), F.col("units"))).over(Window.partitionBy("sku"))
    return pairs.select(
        "sku",
        "warehouse",
        "units",
        "last_sale",
        "is_live",
        F.when(F.col("is_live"), half_even(F.try_divide(F.col("units"), live_total), 6))
        .otherwise(F.lit(0.0))
        .alias("share"),
        F.when(~F.col("is_live"), F.lit(SILENT_REASON.format(weeks=silence_weeks))).alias("reason"),
    )


def check_live_coverage(plan: DataFrame, shares: DataFrame) -> None:
    """Fail, naming the products, when a planned product has no live centre.

    Distinct planned products are anti-joined with live products.  Every
    offending name is part of the message; there are at most as many as
    planned products.
    """
    live = shares.filter(F.col("is_live")).select("sku").distinct()
    orphans = plan.select("sku").distinct().join(live, "sku", "left_anti")
    names = [r["sku"] for r in orphans.orderBy("sku").collect()]
    if names:
        raise NoLiveWarehouseError(names)


def allocate(plan: DataFrame, shares: DataFrame, units_col: str = "units",
             carry: tuple[str, ...] = (), check: bool = True) -> DataFrame:
    """Plan rows x live centres: allocated units = units x share, half-even to 1 decimal.

    ``carry`` names plan columns to keep beside the allocation.  Fails naming
    the products without a live centre when ``check`` is set.  The live-pair
    side has one row per (product, centre); Spark's adaptive execution
    broadcasts it when its measured size is small and shuffles otherwise.
    """
    if check:
        check_live_coverage(plan, shares)
    live = shares.filter(F.col("is_live")).select("sku", "warehouse", "share")
    return plan.join(live, "sku").select(
        "week_start",
        "sku",
        "warehouse",
        *carry,
        "share",
        half_even(F.col(units_col) * F.col("share"), 1).alias("allocated_units"),
    )


def allocation_basis(shares: DataFrame, plan: DataFrame, allocated: DataFrame) -> DataFrame:
    """Live pairs, excluded pairs, planned products and centres receiving stock."""
    pair_counts = shares.agg(
        F.count_if(F.col("is_live")).alias("live_pairs"),
        F.count_if(~F.col("is_live")).alias("excluded_pairs"),
    )
    planned = plan.agg(F.count_distinct("sku").alias("planned_skus"))
    receiving = allocated.agg(F.count_distinct("warehouse").alias("warehouses_receiving"))
    return pair_counts.select(
        "live_pairs",
        "excluded_pairs",
        planned.select("planned_skus").scalar().alias("planned_skus"),
        receiving.select("warehouses_receiving").scalar().alias("warehouses_receiving"),
    )


def excluded_pairs(shares: DataFrame) -> DataFrame:
    """Side listing of the pairs left out of the allocation, with their reason."""
    return shares.filter(~F.col("is_live")).select("sku", "warehouse", "units", "last_sale", "reason")


def allocation_reconciliation(plan: DataFrame, allocated: DataFrame) -> DataFrame:
    """Per product: planned total against allocated total, exposing rounding drift."""
    planned = plan.groupBy("sku").agg(F.sum("units").alias("forecast_total"))
    alloc = allocated.groupBy("sku").agg(F.sum("allocated_units").alias("allocated_total"))
    return planned.join(alloc, "sku", "full_outer").select(
        "sku",
        "forecast_total",
        "allocated_total",
        (F.col("allocated_total") - F.col("forecast_total")).alias("difference"),
    )
