"""Checks of the forecasting set-up itself: each changes one thing in the backtest and compares the scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.functions.columns import sum0, week_start
from demandkit.operators import forecast


def _scores(forecasts: DataFrame, arrays: DataFrame) -> DataFrame:
    return forecast.model_leaderboard(forecast.backtest_metrics(forecasts, arrays))


def _wape(board: DataFrame, model: str, name: str) -> DataFrame:
    return board.filter(F.col("model") == model).select("sku", F.col("wape").alias(name))


def ridge_trend_check(board: DataFrame, selection: DataFrame, arrays: DataFrame, origins: DataFrame) -> DataFrame:
    """Whether the ridge model forecasts better when its trend keeps rising over the new year.

    By default the trend follows the ISO week number, which restarts each January.
    """
    train = forecast.training_sets(arrays, origins, include_full=False)
    rising = _scores(forecast.fitted_forecasts(train, (forecast.RISING_RIDGE,)), arrays)
    return (
        selection.select("sku")
        .join(_wape(board, "harmonic_ridge", "restarting_wape"), "sku", "left")
        .join(_wape(rising, forecast.RISING_RIDGE, "rising_wape"), "sku", "left")
        .withColumn("better", F.when(F.col("rising_wape") < F.col("restarting_wape"), "rising")
                    .when(F.col("rising_wape") >= F.col("restarting_wape"), "restarting"))
    )


def promotion_aware_forecasts(series: DataFrame, origins: DataFrame, recent: int = 4, threshold: float = 0.5,
                              horizon: int = forecast.HORIZON) -> DataFrame:
    """A moving average that knows which of the coming weeks are promoted.

    It moves by the usual gap between promoted and other weeks, as far as a
    week differs from the recent ones.  Of the weeks ahead, only whether they
    were promoted is used, as a promotion calendar would tell.
    """
    promoted = F.coalesce(F.col("promo_share") > threshold, F.lit(False))
    weeks = series.select("sku", "position", "units", promoted.cast("int").alias("promoted")).join(
        origins.select("sku", "train_length"), "sku")
    level = lambda flag: F.avg(F.when(F.col("promoted") == flag, F.col("units")))
    latest = F.col("position") >= F.col("train_length") - recent
    past = weeks.filter(F.col("position") < F.col("train_length")).groupBy("sku", "train_length").agg(
        F.avg(F.when(latest, F.col("units"))).alias("average"),
        F.avg(F.when(latest, F.col("promoted"))).alias("usual"),
        F.coalesce(level(1) - level(0), F.lit(0.0)).alias("gap"))
    ahead = weeks.withColumn("h", F.col("position") - F.col("train_length") + 1).filter(F.col("h").between(1, horizon))
    moved = F.col("average") + F.col("gap") * (F.col("promoted") - F.col("usual"))
    return ahead.join(past, ["sku", "train_length"]).select(
        "sku", "train_length", F.lit("promotion_aware").alias("model"), "h", F.greatest(F.lit(0.0), moved).alias("forecast"))


def promo_plan_value(board: DataFrame, selection: DataFrame, series: DataFrame, arrays: DataFrame,
                     origins: DataFrame) -> DataFrame:
    """Whether knowing the promotion calendar beforehand would make each product's forecast better.

    ``aware_wape`` is the calendar-aware average's error, ``blind_wape`` the
    plain one's, and ``chosen_wape`` that of the model in use.
    """
    aware = _scores(promotion_aware_forecasts(series, origins), arrays)
    return (
        selection.select("sku", F.col("wape").alias("chosen_wape"))
        .join(_wape(board, "moving_average", "blind_wape"), "sku", "left")
        .join(_wape(aware, "promotion_aware", "aware_wape"), "sku", "left")
        .select("sku", "blind_wape", "aware_wape", "chosen_wape",
                (F.col("aware_wape") < F.col("chosen_wape")).alias("is_worthwhile"))
    )


def receipts(flagged: DataFrame) -> DataFrame:
    """Demand-usable units per product, week of sale and day of receipt (UTC), which stand in for the lines."""
    rows = flagged.filter(F.col("usable_for_demand") & F.col("sale_date").isNotNull())
    received = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86_400).cast("int"))
    return rows.groupBy("sku", week_start("sale_date").alias("week_start"), received.alias("received")).agg(
        sum0("qty").alias("units"))


def as_known_training_sets(received: DataFrame, series: DataFrame, arrays: DataFrame, origins: DataFrame) -> DataFrame:
    """The backtest's training sets as they stood when the first week to forecast began.

    Each week's units count only lines received by the end of that day; a
    week of which none had arrived counts 0.
    """
    placed = series.select("sku", "position", "week_start")
    starts = origins.select("sku", "train_length").join(placed, "sku").filter(
        F.col("position") == F.col("train_length")).select("sku", "train_length", F.col("week_start").alias("start"))
    known = (
        received.join(placed, ["sku", "week_start"]).join(starts, "sku")
        .filter((F.col("position") < F.col("train_length")) & (F.col("received") <= F.col("start")))
        .groupBy("sku", "train_length", "position").agg(F.sum("units").alias("units"))
        .groupBy("sku", "train_length").agg(F.map_from_entries(F.collect_list(F.struct("position", "units"))).alias("known"))
    )
    final = forecast.training_sets(arrays, origins, include_full=False)
    units = F.transform("y", lambda _, i: F.coalesce(F.col("known")[i], F.lit(0.0)))
    return final.join(known, ["sku", "train_length"], "left").withColumn("y", units).drop("known")


def as_known_backtest(board: DataFrame, received: DataFrame, series: DataFrame, arrays: DataFrame, origins: DataFrame,
                      models=forecast.DETERMINISTIC_MODELS) -> DataFrame:
    """Each model's error and rank beside those it has when it sees only what had arrived in time."""
    train = as_known_training_sets(received, series, arrays, origins)
    known = _scores(forecast.model_forecasts(train, models), arrays)
    return board.select("sku", "model", "wape", "rank").join(
        known.select("sku", "model", F.col("wape").alias("as_known_wape"), F.col("rank").alias("as_known_rank")),
        ["sku", "model"]).select("sku", "model", "wape", "as_known_wape", "rank", "as_known_rank")
