"""Backtest of the allocation: product forecast times centre share against one forecast per centre."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.functions.columns import half_even, sum0, week_start
from demandkit.operators import forecast
from demandkit.operators.allocation import warehouse_shares


def daily_demand(flagged: DataFrame) -> DataFrame:
    """Demand-usable units per product, centre and day, which stand in for the lines below."""
    rows = flagged.filter(F.col("usable_for_demand") & F.col("sale_date").isNotNull())
    return rows.groupBy("sku", "warehouse", "sale_date").agg(sum0("qty").alias("qty"))


def pair_series(daily: DataFrame, series: DataFrame, arrays: DataFrame) -> DataFrame:
    """Each product and centre's units at every position of the product's series, 0 without sales."""
    weekly = daily.groupBy("sku", "warehouse", week_start("sale_date").alias("week_start")).agg(
        F.sum("qty").alias("units"))
    placed = weekly.join(series.select("sku", "week_start", "position"), ["sku", "week_start"])
    sold = placed.groupBy("sku", "warehouse").agg(
        F.map_from_entries(F.collect_list(F.struct("position", "units"))).alias("sold"))
    units = F.transform("w", lambda _, i: F.coalesce(F.col("sold")[i], F.lit(0.0)))
    return sold.join(arrays.select("sku", "w", "n_weeks", "last_week"), "sku").select(
        "sku", "warehouse", units.alias("y"), "w", "n_weeks", "last_week")


def allocation_backtest(daily: DataFrame, series: DataFrame, arrays: DataFrame, origins: DataFrame,
                        selection: DataFrame, models=forecast.DETERMINISTIC_MODELS) -> DataFrame:
    """Per product, the error of both ways to forecast centres over the last backtest horizon.

    ``top_down`` splits the chosen model's product forecast by the centre shares
    of that time; ``bottom_up`` runs the same model on each centre's own
    series.  Neither sees anything from the weeks it is judged on.
    """
    last = origins.groupBy("sku").agg(F.max("train_length").alias("train_length")).join(
        selection.select("sku", "model"), "sku")
    starts = series.join(last, "sku").filter(F.col("position") == F.col("train_length")).select(
        "sku", F.col("week_start").alias("origin"))
    shares = warehouse_shares(
        daily.join(starts, "sku").withColumn("usable_for_demand", F.lit(True)), F.col("origin"))

    # The models know series by one key, so a pair's key names both its parts.
    pairs = pair_series(daily, series, arrays).join(last, "sku").withColumn(
        "pair", F.to_json(F.struct("sku", "warehouse")))
    until = lambda c: F.slice(c, 1, F.col("train_length")).alias(c)
    train = pairs.select(F.col("pair").alias("sku"), "train_length", until("y"), until("w"))
    own = forecast.model_forecasts(train, models).select(
        F.col("sku").alias("pair"), "model", "h", F.col("forecast").alias("bottom_up"))
    whole = forecast.model_forecasts(forecast.training_sets(arrays, last, include_full=False), models).select(
        "sku", "model", "h", F.col("forecast").alias("product_forecast"))

    weeks = (
        pairs.select("pair", "sku", "warehouse", "model", "train_length", "y")
        .join(own, ["pair", "model"])
        .join(whole, ["sku", "model", "h"])
        .join(shares.select("sku", "warehouse", "share"), ["sku", "warehouse"], "left")
        .withColumn("actual", F.element_at("y", F.col("train_length") + F.col("h")))
        .withColumn("top_down", F.col("product_forecast") * F.coalesce("share", F.lit(0.0)))
    )
    wape = lambda way: half_even(F.try_divide(
        F.sum(F.abs(F.col(way) - F.col("actual"))), F.nullif(F.sum("actual"), F.lit(0.0))), 4)
    return weeks.groupBy("sku", "model").agg(
        F.count_distinct("warehouse").alias("pairs"),
        F.sum("actual").alias("actual_units"),
        F.sum("top_down").alias("top_down_units"),
        F.sum("bottom_up").alias("bottom_up_units"),
        wape("top_down").alias("top_down_wape"),
        wape("bottom_up").alias("bottom_up_wape"),
    ).withColumn(
        "better",
        F.when(F.col("top_down_wape") <= F.col("bottom_up_wape"), "top_down")
        .when(F.col("top_down_wape") > F.col("bottom_up_wape"), "bottom_up"),
    )
