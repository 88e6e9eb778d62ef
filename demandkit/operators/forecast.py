"""Demand forecasting for every product at once, with rolling-origin backtests.

Each product's complete weekly series becomes one row holding its units and
ISO week numbers as arrays (the array length is the number of weeks of
history, which does not grow with line volume).  Training sets are slices of
those arrays, one row per product x origin.  The closed-form models (naive,
moving average, seasonal naive, damped drift) are Spark array expressions;
the fitted models (harmonic ridge, damped ETS) run in ``mapInPandas`` over
the same rows, a narrow step with Arrow batches and no shuffle.  Metrics,
leaderboards and selection are ordinary grouped aggregates and windows over
forecast rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandkit.functions.columns import geometric_sum, half_even, weeks_between
from demandkit.functions.shipping import ship_with_tasks
from demandkit.functions.stats import ets_damped_forecast, harmonic_ridge_forecast

HORIZON = 12
BASELINE_MODELS = ("naive", "moving_average", "seasonal_naive")
CLOSED_FORM_MODELS = ("naive", "moving_average", "seasonal_naive", "damped_drift")
FITTED_MODELS = ("harmonic_ridge", "ets")
DETERMINISTIC_MODELS = CLOSED_FORM_MODELS + ("harmonic_ridge",)
ALL_MODELS = CLOSED_FORM_MODELS + FITTED_MODELS + ("ensemble",)
ENSEMBLE_MEMBERS = ("moving_average", "damped_drift", "ets")

FORECAST_SCHEMA = "sku string, train_length int, model string, h int, forecast double"
RISING_RIDGE = "harmonic_ridge_rising"  # harmonic ridge whose trend does not restart each January


# ---------------------------------------------------------------- series as arrays


def series_arrays(series: DataFrame) -> DataFrame:
    """One row per product: units, ISO weeks and calendar weeks in position order, length, last week.

    The collected arrays hold one product's complete weeks, bounded by the
    history span.
    """
    ordered = F.array_sort(F.collect_list(F.struct("position", "units", "week_of_year", "week_start")))
    return series.groupBy("sku").agg(
        ordered.alias("_pts"),
        F.max("week_start").alias("last_week"),
        F.count(F.lit(1)).cast("int").alias("n_weeks"),
    ).select(
        "sku",
        "n_weeks",
        "last_week",
        F.transform("_pts", lambda p: p["units"]).alias("y"),
        F.transform("_pts", lambda p: p["week_of_year"]).alias("w"),
        F.transform("_pts", lambda p: weeks_between(p["week_start"], F.col("_pts")[0]["week_start"])).alias("t"),
    )


def rolling_origins(arrays: DataFrame, horizon: int = HORIZON, n_origins: int = 5,
                    step: int = 3) -> DataFrame:
    """Training lengths n - H - i*step (i < n_origins) that keep at least 2H weeks."""
    cand = arrays.select(
        "sku",
        "n_weeks",
        F.explode(F.sequence(F.lit(0), F.lit(n_origins - 1))).alias("i"),
    ).withColumn("train_length", (F.col("n_weeks") - horizon - F.col("i") * step).cast("int"))
    kept = cand.filter(F.col("train_length") >= 2 * horizon)
    w = Window.partitionBy("sku").orderBy("train_length")
    return kept.select(
        "sku",
        (F.row_number().over(w) - 1).cast("int").alias("origin_rank"),
        "train_length",
        "n_weeks",
    )


def training_sets(arrays: DataFrame, origins: DataFrame | None = None,
                  include_full: bool = True) -> DataFrame:
    """Rows of (product, train_length, y, w): the backtest origins and/or the full history.

    Backtest lengths are at most n - H, so they never coincide with the full
    history and the union needs no de-duplication.
    """
    weekly = [c for c in ("y", "w", "t") if c in arrays.columns]
    parts = []
    if include_full:
        parts.append(arrays.select("sku", F.col("n_weeks").alias("train_length"), *weekly, "n_weeks", "last_week"))
    if origins is not None:
        parts.append(origins.select("sku", "train_length").join(
            arrays.select("sku", *weekly, "n_weeks", "last_week"), "sku"
        ).select(
            "sku",
            "train_length",
            *[F.slice(c, 1, F.col("train_length")).alias(c) for c in weekly],
            "n_weeks",
            "last_week",
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- closed-form models


def _mean_tail(y: Column, n: Column, k: int, skip: int = 0) -> Column:
    """Mean of the k values ending ``skip`` places before the end (fewer if short)."""
    length = F.least(F.lit(k), n - skip)
    start = F.greatest(n - skip - k + 1, F.lit(1))
    total = F.aggregate(F.slice(y, start, length), F.lit(0.0), lambda acc, x: acc + x)
    return total / length


def closed_form_columns(y: Column, n: Column, h: Column, season: int = 52,
                        window: int = 4, phi: float = 0.85) -> dict[str, Column]:
    """Forecast of each closed-form model at step h from the training array y of length n."""
    naive = F.element_at(y, n)
    moving_average = _mean_tail(y, n, window)
    seasonal = F.when(
        n >= season, F.element_at(y, n - season + F.pmod(h - 1, F.lit(season)) + 1)
    ).otherwise(moving_average)
    level = moving_average
    previous = _mean_tail(y, n, window, skip=window)
    slope = (level - previous) / window
    drift = F.when(n < 2 * window + 1, moving_average).otherwise(
        F.greatest(F.lit(0.0), level + slope * geometric_sum(phi, h))
    )
    return {
        "naive": naive,
        "moving_average": moving_average,
        "seasonal_naive": seasonal,
        "damped_drift": drift,
    }


def closed_form_forecasts(train: DataFrame, horizon: int = HORIZON,
                          models: Sequence[str] = CLOSED_FORM_MODELS) -> DataFrame:
    steps = train.select(
        "sku", "train_length", "y", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    )
    cols = closed_form_columns(F.col("y"), F.col("train_length"), F.col("h"))
    stacked = F.array(*[
        F.struct(F.lit(m).alias("model"), cols[m].cast("double").alias("forecast")) for m in models
    ])
    return steps.select("sku", "train_length", "h", F.inline(stacked)).select(
        "sku", "train_length", "model", "h", "forecast"
    )


# ---------------------------------------------------------------- fitted models


def _fitted_batches(models: tuple[str, ...], horizon: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        steps = np.arange(1, horizon + 1, dtype=np.int32)
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                y, w = np.asarray(row.y, dtype=float), np.asarray(row.w, dtype=float)
                for model in models:
                    fell_back = False
                    if model == "ets":
                        fc, fell_back = ets_damped_forecast(y, horizon)
                    else:
                        week_index = np.asarray(row.t, dtype=float) if model == RISING_RIDGE else None
                        fc = harmonic_ridge_forecast(y, w, horizon, week_index=week_index)
                    out.append(pd.DataFrame({
                        "sku": row.sku,
                        "train_length": np.int32(row.train_length),
                        "model": model,
                        "h": steps,
                        "forecast": fc.astype(float),
                        "used_fallback": fell_back,
                    }))
            if out:
                yield pd.concat(out, ignore_index=True)

    return run


def fitted_forecasts(train: DataFrame, models: Sequence[str] = FITTED_MODELS,
                     horizon: int = HORIZON) -> DataFrame:
    """Harmonic ridge and damped ETS for every (product, origin) row, in Arrow batches.

    ``used_fallback`` tells where the fit failed and the moving average stands in for it.
    """
    ship_with_tasks()
    columns = ["sku", "train_length", "y", "w"] + ["t"] * (RISING_RIDGE in models)
    return train.select(*columns).mapInPandas(
        _fitted_batches(tuple(models), horizon), f"{FORECAST_SCHEMA}, used_fallback boolean"
    )


def forecast_fallbacks(fitted: DataFrame, arrays: DataFrame) -> DataFrame:
    """Per product and origin, whether the smoothing fit failed and fell back to the moving average.

    Covers the backtest's origins and the full history, from which the next
    weeks are forecast.  There a third of the ensemble is then the moving
    average counted twice.  ``forecast_units`` is next week's forecast.
    """
    return fitted.filter((F.col("model") == "ets") & (F.col("h") == 1)).join(arrays.select("sku", "n_weeks"), "sku").select(
        "sku", "train_length", (F.col("train_length") == F.col("n_weeks")).alias("is_full_history"),
        "used_fallback", F.col("forecast").alias("forecast_units"),
    )


def ensemble_forecasts(forecasts: DataFrame, members: Sequence[str] = ENSEMBLE_MEMBERS) -> DataFrame:
    """Equal-weight mean of the member models' forecasts."""
    return (
        forecasts.filter(F.col("model").isin(list(members)))
        .groupBy("sku", "train_length", "h")
        .agg(F.avg("forecast").alias("forecast"))
        .select("sku", "train_length", F.lit("ensemble").alias("model"), "h", "forecast")
    )


def with_ensemble(forecasts: DataFrame, members: Sequence[str] = ENSEMBLE_MEMBERS) -> DataFrame:
    """Every model's rows plus the ensemble, from one grouped pass.

    Each (product, origin, step) group holds one row per model (at most
    seven), so the map built per group is small.  Reading ``forecasts`` once
    keeps the fitted models' Python work from running a second time.
    """
    by_step = forecasts.groupBy("sku", "train_length", "h").agg(
        F.map_from_entries(F.collect_list(F.struct("model", "forecast"))).alias("_m")
    )
    present = F.filter(F.array(*[F.col("_m")[m] for m in members]), lambda x: x.isNotNull())
    mean = F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x) / F.size(present)
    ensemble = F.when(F.size(present) > 0, mean)
    return by_step.select(
        "sku",
        "train_length",
        "h",
        F.explode(F.map_concat("_m", F.create_map(F.lit("ensemble"), ensemble))).alias("model", "forecast"),
    ).select("sku", "train_length", "model", "h", "forecast")


def model_forecasts(train: DataFrame, models: Sequence[str] = ALL_MODELS,
                    horizon: int = HORIZON, fitted_before: DataFrame | None = None) -> DataFrame:
    """Long table (product, train_length, model, h, forecast) for the requested models.

    ``fitted_before`` holds ``fitted_forecasts`` of the same training sets, which are then not fitted again.
    """
    wanted = set(models)
    if "ensemble" in wanted:
        wanted |= set(ENSEMBLE_MEMBERS)
    closed = [m for m in CLOSED_FORM_MODELS if m in wanted]
    fitted = [m for m in FITTED_MODELS if m in wanted]
    parts = []
    if closed:
        parts.append(closed_form_forecasts(train, horizon, closed))
    if fitted:
        fits = fitted_forecasts(train, fitted, horizon) if fitted_before is None else fitted_before
        parts.append(fits.drop("used_fallback"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if "ensemble" in models:
        out = with_ensemble(out)
    return out.filter(F.col("model").isin(list(models)))


def dated(forecasts: DataFrame, train: DataFrame) -> DataFrame:
    """Attach week_start = the product's last complete week + 7h to full-history forecasts."""
    full = train.filter(F.col("train_length") == F.col("n_weeks")).select(
        "sku", "train_length", "last_week"
    )
    return forecasts.join(full, ["sku", "train_length"]).withColumn(
        "week_start", F.date_add("last_week", F.col("h") * 7)
    )


# ---------------------------------------------------------------- backtest


def backtest_metrics(forecasts: DataFrame, arrays: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """MAE, RMSE, WAPE, bias and MASE per product x model x training length.

    Forecast rows meet their actuals by position in the product's series; the
    MASE scale is the mean absolute one-step change over the training part.
    """
    a = arrays.select("sku", "y", "n_weeks")
    joined = forecasts.join(a, "sku").filter(F.col("train_length") + horizon <= F.col("n_weeks"))
    with_actual = joined.select(
        "sku",
        "model",
        "train_length",
        "h",
        "forecast",
        F.try_element_at("y", F.col("train_length") + F.col("h")).alias("actual"),
        F.aggregate(
            F.sequence(F.lit(2), F.col("train_length")),
            F.lit(0.0),
            lambda acc, t: acc + F.abs(F.element_at("y", t) - F.element_at("y", t - 1)),
        ).alias("_scale_sum"),
    ).withColumn("e", F.col("forecast") - F.col("actual"))
    agg = with_actual.groupBy("sku", "model", "train_length").agg(
        F.avg(F.abs("e")).alias("_mae"),
        F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("_rmse"),
        F.sum(F.abs("e")).alias("_abs_err"),
        F.sum("e").alias("_err"),
        F.sum(F.abs("actual")).alias("_abs_act"),
        F.first("_scale_sum").alias("_scale_sum"),
    )
    scale = F.try_divide(F.col("_scale_sum"), F.col("train_length") - 1)
    return agg.select(
        "sku",
        "model",
        "train_length",
        half_even("_mae", 1).alias("mae"),
        half_even("_rmse", 1).alias("rmse"),
        half_even(F.try_divide(F.col("_abs_err"), F.col("_abs_act")), 4).alias("wape"),
        half_even(F.try_divide(F.col("_err"), F.col("_abs_act")), 4).alias("bias"),
        half_even(F.try_divide(F.col("_mae"), scale), 3).alias("mase"),
    )


def model_leaderboard(scores: DataFrame, baselines: Sequence[str] = BASELINE_MODELS) -> DataFrame:
    """Mean rounded scores across origins, skill against the best baseline, and rank."""
    means = scores.groupBy("sku", "model").agg(
        F.count(F.lit(1)).alias("origins"),
        *[half_even(F.avg(m), 4).alias(m) for m in ("mae", "rmse", "wape", "bias", "mase")],
    )
    by_sku = Window.partitionBy("sku")
    best_base = F.min(F.when(F.col("model").isin(list(baselines)), F.col("wape"))).over(by_sku)
    ranked = Window.partitionBy("sku").orderBy(F.col("wape").asc_nulls_last(), F.col("model"))
    return means.select(
        "sku",
        "model",
        "origins",
        "mae",
        "rmse",
        "wape",
        "bias",
        "mase",
        half_even(F.try_divide(F.col("wape"), F.nullif(best_base, F.lit(0.0))), 3).alias("skill"),
        F.row_number().over(ranked).cast("int").alias("rank"),
    )


def model_selection(board: DataFrame, baselines: Sequence[str] = BASELINE_MODELS) -> DataFrame:
    """Each product's lowest-WAPE model and its gain over the best baseline."""
    by_sku = Window.partitionBy("sku")
    best_base = F.min(F.when(F.col("model").isin(list(baselines)), F.col("wape"))).over(by_sku)
    return (
        board.withColumn("best_baseline_wape", best_base)
        .filter((F.col("rank") == 1) & F.col("wape").isNotNull())
        .select(
            "sku",
            "model",
            "wape",
            F.col("model").isin(list(baselines)).alias("is_baseline"),
            "best_baseline_wape",
            F.try_divide(
                (F.col("best_baseline_wape") - F.col("wape")) * 100.0,
                F.nullif(F.col("best_baseline_wape"), F.lit(0.0)),
            ).alias("gain_pct"),
        )
    )


def forward_forecast(full_forecasts: DataFrame, selection: DataFrame) -> DataFrame:
    """The selected model's full-history forecast, floored at 0 and rounded to units."""
    chosen = full_forecasts.join(selection.select("sku", "model"), ["sku", "model"])
    return chosen.select(
        "sku",
        "week_start",
        F.col("h").cast("int").alias("h"),
        "model",
        half_even(F.greatest(F.lit(0.0), F.col("forecast")), 0).alias("units"),
    )


def holdout_forecast(forecasts: DataFrame, arrays: DataFrame, series: DataFrame,
                     origins: DataFrame, selection: DataFrame) -> DataFrame:
    """Last origin's actual weeks beside the chosen, seasonal naive and average forecasts."""
    last = origins.groupBy("sku").agg(F.max("train_length").alias("train_length"))
    last = last.join(selection.select("sku", F.col("model").alias("chosen_model")), "sku")
    fc = forecasts.join(last, ["sku", "train_length"])
    wide = fc.groupBy("sku", "train_length", "h").agg(
        F.max(F.when(F.col("model") == F.col("chosen_model"), F.col("forecast"))).alias("chosen"),
        F.max(F.when(F.col("model") == "seasonal_naive", F.col("forecast"))).alias("seasonal_naive"),
        F.max(F.when(F.col("model") == "moving_average", F.col("forecast"))).alias("moving_average"),
    )
    pos = wide.withColumn("position", F.col("train_length") + F.col("h") - 1)
    return pos.join(
        series.select("sku", "position", "week_start", F.col("units").alias("actual")),
        ["sku", "position"],
    ).select(
        "sku",
        F.col("h").cast("int").alias("h"),
        "week_start",
        "actual",
        "chosen",
        "seasonal_naive",
        "moving_average",
    )


def series_profile(series: DataFrame) -> DataFrame:
    """Length, median level, population CV and median promotion share per product."""
    return series.groupBy("sku").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.median("units").alias("median_units"),
        F.try_divide(F.stddev_pop("units"), F.nullif(F.avg("units"), F.lit(0.0))).alias(
            "cv_population"
        ),
        F.median("promo_share").alias("median_promo_share"),
    )


def forecast_totals(forward: DataFrame) -> DataFrame:
    return forward.groupBy("sku").agg(
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
        F.count(F.lit(1)).alias("weeks"),
        F.sum("units").alias("horizon_units"),
    )


# ---------------------------------------------------------------- what past errors say


def chosen_misses(forecasts: DataFrame, selection: DataFrame, arrays: DataFrame) -> DataFrame:
    """Actual minus forecast of each product's chosen model, per training length and week ahead."""
    actual = F.element_at("y", F.col("train_length") + F.col("h"))
    return (
        forecasts.join(selection.select("sku", "model"), ["sku", "model"])
        .join(arrays.select("sku", "y"), "sku")
        .select("sku", "train_length", "h", (actual - F.col("forecast")).alias("miss"))
    )


def forecast_intervals(forward: DataFrame, misses: DataFrame, low: float = 0.1, high: float = 0.9) -> DataFrame:
    """A range around every forecast week from the chosen model's own past misses.

    The misses of a product (at most origins x horizon values) are pooled, so
    the range keeps the same distance from the forecast at every week, cut at 0.
    A model that always forecast too little has its whole range above the forecast.
    """
    spread = misses.groupBy("sku").agg(
        F.percentile("miss", [low, high]).alias("miss"), F.count("miss").alias("misses")
    )
    bound = lambda i: F.greatest(F.lit(0.0), F.col("units") + F.col("miss")[i])
    return forward.join(spread, "sku").select(
        "sku", "week_start", "units", bound(0).alias("lower"), bound(1).alias("upper"), "misses"
    )


def seasonality_check(series: DataFrame, board: DataFrame, misses: DataFrame, arrays: DataFrame,
                      season: int = 52) -> DataFrame:
    """Whether a product's yearly pattern is strong enough to forecast with.

    Correlation of the series with itself a year earlier, last year's week
    against a plain recent average in the backtest, and the chosen model's
    error relative to repeating last year (mean over origins with over a year
    of training).  Positions count rows, so a calendar gap shifts the lag.
    """
    by_sku = Window.partitionBy("sku")
    centred = series.select(
        "sku", "units",
        (F.col("units") - F.avg("units").over(by_sku)).alias("now"),
        F.lag("units", season).over(by_sku.orderBy("position")).alias("year_ago"),
        F.avg("units").over(by_sku).alias("mean"),
    )
    varies = F.min("units") < F.max("units")
    pattern = centred.groupBy("sku").agg(
        F.count(F.lit(1)).alias("n_weeks"),
        F.when(varies, F.sum(F.col("now") * (F.col("year_ago") - F.col("mean"))) / F.sum(F.col("now") * F.col("now")))
        .alias(f"autocorrelation_{season}"),
    )
    wape = lambda model: F.max(F.when(F.col("model") == model, F.col("wape")))
    scores = board.groupBy("sku").agg(
        wape("seasonal_naive").alias("seasonal_wape"), wape("moving_average").alias("moving_average_wape")
    )
    # Mean change from the same week a year earlier within the training values.
    changes = F.transform(
        F.sequence(F.lit(season + 1), F.col("train_length")),
        lambda t: F.abs(F.element_at("y", t) - F.element_at("y", t - season)),
    )
    scale = F.aggregate(changes, F.lit(0.0), lambda total, change: total + change) / F.size(changes)
    errors = misses.filter(F.col("train_length") > season).groupBy("sku", "train_length").agg(
        F.avg(F.abs("miss")).alias("mae")
    )
    relative = errors.join(arrays.select("sku", "y"), "sku").withColumn("scale", scale).groupBy("sku").agg(
        half_even(F.avg(F.try_divide("mae", F.nullif("scale", F.lit(0.0)))), 3).alias("seasonal_mase")
    )
    return pattern.join(scores, "sku", "left").join(relative, "sku", "left").select(
        "sku", "n_weeks", f"autocorrelation_{season}", "seasonal_wape", "moving_average_wape",
        (F.col("seasonal_wape") < F.col("moving_average_wape")).alias("is_exploitable"),
        "seasonal_mase",
    )
