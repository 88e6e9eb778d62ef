"""Checks of a supplied demand plan, and the stock it takes to cover demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.operators.allocation import warehouse_shares
from demandkit.operators.allocation_check import pair_series


def review_plan(plan: DataFrame, intervals: DataFrame, shares: DataFrame) -> DataFrame:
    """Every planned week, and every forecast week within the plan's span, with the first problem it has.

    ``intervals`` are the engine's own forecast with its usual range, ``shares``
    each centre's share of demand at the plan's start.  Nothing is changed or
    filled in, and no problem in the plan makes the review fail.
    """
    span = plan.select(F.struct(F.min("week_start").alias("first"), F.max("week_start").alias("last"))).scalar()
    expected = intervals.filter(F.col("week_start").between(span["first"], span["last"])).select(
        "sku", "week_start", F.col("units").alias("expected_units"), "lower", "upper")
    planned = plan.select("sku", "week_start", F.col("units").alias("planned_units"), F.lit(True).alias("in_plan"))
    live = shares.filter("is_live").select("sku").distinct().withColumn("is_live", F.lit(True))
    status = (
        F.when(F.col("in_plan").isNull(), "not_planned")
        .when(F.col("is_live").isNull(), "no_live_warehouse")
        .when(F.col("planned_units").isNull(), "blank")
        .when(F.col("expected_units").isNull(), "no_forecast")
        .when(F.col("planned_units") < F.col("lower"), "too_low")
        .when(F.col("planned_units") > F.col("upper"), "too_high")
        .otherwise("ok")
    )
    return planned.join(expected, ["sku", "week_start"], "full").join(live, "sku", "left").select(
        "sku", "week_start", "planned_units", "expected_units", "lower", "upper", status.alias("status"))


def pair_misses(daily: DataFrame, series: DataFrame, arrays: DataFrame, origins: DataFrame, forecasts: DataFrame,
                selection: DataFrame) -> DataFrame:
    """Actual minus forecast units of each product and centre, at every backtest origin and week ahead.

    A centre's forecast is the product's, by its chosen model, times the
    centre's share of demand at that origin; nothing later is used.
    """
    starts = origins.select("sku", "train_length").join(series, "sku").filter(
        F.col("position") == F.col("train_length")).select("sku", "train_length", F.col("week_start").alias("origin"))
    # Shares are taken per key; here a key is a product at one origin.
    at_origin = F.to_json(F.struct("sku", "train_length"))
    dated = daily.join(starts, "sku").withColumn("sku", at_origin).withColumn("usable_for_demand", F.lit(True))
    key = F.from_json("sku", "sku string, train_length int")
    shares = warehouse_shares(dated, F.col("origin")).select(key.alias("key"), "warehouse", "share").select(
        "key.*", "warehouse", "share")
    chosen = forecasts.join(selection.select("sku", "model"), ["sku", "model"]).select("sku", "train_length", "h", "forecast")
    actual = F.try_element_at("y", F.col("train_length") + F.col("h"))
    return (
        pair_series(daily, series, arrays).select("sku", "warehouse", "y").join(chosen, "sku")
        .join(shares, ["sku", "warehouse", "train_length"], "left")
        .select("sku", "warehouse", "train_length", "h",
                (actual - F.col("forecast") * F.coalesce("share", F.lit(0.0))).alias("miss"))
        .filter("miss is not null")  # forecasts of weeks yet to come have no actual units
    )


def replenishment(allocated: DataFrame, misses: DataFrame, service_level: float = 0.95) -> DataFrame:
    """Units that must be available per week, product and centre to cover demand at the service level.

    The expected units plus a margin from the pair's own past misses: their
    exact percentile at the service level, which is negative where forecasts
    were nearly always too high.  Stock on hand is unknown, so this is not what
    must be shipped.
    """
    safety = misses.groupBy("sku", "warehouse").agg(F.percentile("miss", service_level).alias("safety_units"))
    return (
        allocated.join(safety, ["sku", "warehouse"], "left").fillna(0.0, ["safety_units"])
        .withColumn("expected_units", F.col("units") * F.col("share"))
        .select("week_start", "sku", "warehouse", "expected_units", "safety_units",
                F.greatest(F.lit(0.0), F.col("expected_units") + F.col("safety_units")).alias("needed_units"))
    )


def unplanned_products(panel: DataFrame, forward: DataFrame) -> DataFrame:
    """Products that sold but have no forecast, with their last week of sales and their weeks of history."""
    return panel.join(forward.select("sku").distinct(), "sku", "left_anti").groupBy("sku").agg(
        F.max("week_start").alias("last_week"), F.count(F.lit(1)).alias("weeks"), F.sum("units").alias("units"))
