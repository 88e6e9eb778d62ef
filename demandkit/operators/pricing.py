"""Price elasticity, price bands, price scoring and price recommendations.

The elasticity fit is a grouped job: one product's weekly price panel (at most
one row per week of history) goes to one Python task as an Arrow batch, where
NumPy fits the log-log model with Newey-West errors.  Everything else (bands,
scoring of proposed prices, the 60-point response grid, recommendations and
break-even prices) is built-in Spark over one row per product or per
candidate price.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandkit.functions.columns import flag, half_even
from demandkit.functions.shipping import ship_with_tasks
from demandkit.functions.stats import harmonic_features, newey_west_cov, normal_two_sided_p, ols, r_squared
from demandkit.operators.economics import margin_columns, unit_cost

Z_95 = 1.959964

ELASTICITY_SCHEMA = (
    "sku string, weeks long, elasticity double, std_error double, p_value double, "
    "ci_low double, ci_high double, r_squared double, mean_log_units double, "
    "mean_log_price double, status string"
)


# Weekly prices are quotients of sums; logs this close differ by rounding alone.
SAME_PRICE = 1e-9


def _elasticity_fit(fourier_order: int, hac_lags: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        sku = pdf["sku"].iloc[0]
        n = len(pdf)
        y = np.log(pdf["units"].to_numpy(dtype=float))
        lp = np.log(pdf["price"].to_numpy(dtype=float))
        trend = pdf["t"].to_numpy(dtype=float) / 52.0
        week = pdf["week_of_year"].to_numpy(dtype=float)
        seasonal = harmonic_features(week, week, fourier_order)[:, 1:]
        X = np.column_stack([np.ones(n), lp, trend, seasonal])
        out = {
            "sku": sku, "weeks": n, "elasticity": None, "std_error": None, "p_value": None,
            "ci_low": None, "ci_high": None, "r_squared": None, "mean_log_units": None,
            "mean_log_price": None, "status": "ok",
        }
        if n < X.shape[1]:
            out["status"] = "too_few_weeks"
        elif np.ptp(lp) <= SAME_PRICE:
            out["status"] = "no_price_variation"
        else:
            beta, resid, xtx_pinv, _ = ols(X, y)
            cov = newey_west_cov(X, resid, xtx_pinv, hac_lags)
            se = math.sqrt(max(cov[1, 1], 0.0))
            b = float(beta[1])
            out.update(
                elasticity=b,
                std_error=se,
                p_value=normal_two_sided_p(b / se) if se > 0 else None,
                ci_low=b - Z_95 * se,
                ci_high=b + Z_95 * se,
                r_squared=r_squared(y, resid),
                mean_log_units=float(y.mean()),
                mean_log_price=float(lp.mean()),
            )
        return pd.DataFrame([out])

    return fit


def price_elasticity(price_panel: DataFrame, fourier_order: int = 2, hac_lags: int = 4) -> DataFrame:
    """Per product log-log elasticity with trend and annual seasonality controls.

    ln(units) ~ 1 + ln(price) + t/52 + sin/cos(2 pi k week/52), k <= fourier_order,
    with Newey-West (Bartlett, ``hac_lags``) errors and normal p-values.  Every
    product gets a row; ``status`` says why statistics are missing.
    """
    ship_with_tasks()
    rows = price_panel.select("sku", "t", "units", "price", "week_of_year")
    return rows.groupBy("sku").applyInPandas(_elasticity_fit(fourier_order, hac_lags), ELASTICITY_SCHEMA)


def price_band(price_panel: DataFrame, low_q: float = 0.05, high_q: float = 0.95) -> DataFrame:
    """Trimmed range of weekly prices actually observed, per product."""
    agg = price_panel.groupBy("sku").agg(
        F.percentile("price", [low_q, high_q]).alias("_q"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count(F.lit(1)).alias("weeks"),
    )
    return agg.select(
        "sku",
        F.col("_q")[0].alias("band_low"),
        F.col("_q")[1].alias("band_high"),
        "min_price",
        "max_price",
        "weeks",
    )


def scoring_basis(fits: DataFrame, band: DataFrame, price_panel: DataFrame, rates: DataFrame) -> DataFrame:
    """One row per product: fit, band, median list price and the resulting unit cost."""
    median_list = price_panel.groupBy("sku").agg(F.median("list_price").alias("median_list_price"))
    return (
        fits.filter(F.col("status") == "ok")
        .select("sku", "elasticity", "mean_log_units", "mean_log_price")
        .join(band.select("sku", "band_low", "band_high"), "sku")
        .join(median_list, "sku")
        .join(rates.select("sku", "margin_rate"), "sku", "left")
        .withColumn("unit_cost", unit_cost("median_list_price", "margin_rate"))
    )


def predicted_units(price: str | Column) -> Column:
    """exp(mean ln units + elasticity * (ln price - mean ln price)): controls at their means."""
    return F.exp(F.col("mean_log_units") + F.col("elasticity") * (F.log(price) - F.col("mean_log_price")))


def score_candidates(candidates: DataFrame, basis: DataFrame) -> DataFrame:
    """Score each proposed price; prices outside the product's band are refused (nulls)."""
    j = candidates.select("candidate_id", "sku", "price").join(basis, "sku", "left")
    in_band = flag(
        F.col("price").isNotNull()
        & F.col("elasticity").isNotNull()
        & (F.col("price") >= F.col("band_low"))
        & (F.col("price") <= F.col("band_high"))
    )
    ok = in_band & F.col("margin_rate").isNotNull()
    units = predicted_units("price")
    m = margin_columns("price", units, "unit_cost")
    return j.select(
        "candidate_id",
        "sku",
        "price",
        in_band.alias("in_band"),
        F.when(ok, units).alias("units"),
        F.when(ok, F.col("unit_cost")).alias("unit_cost"),
        F.when(ok, m["revenue"]).alias("revenue"),
        F.when(ok, m["margin"]).alias("margin"),
        F.when(ok, m["margin_share"]).alias("margin_share"),
    )


def price_response(basis: DataFrame, n_points: int = 60) -> DataFrame:
    """n evenly spaced prices across each product's band, ends included, scored and rounded."""
    base = basis.filter(F.col("margin_rate").isNotNull())
    grid = base.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1))).alias("point"))
    step = (F.col("band_high") - F.col("band_low")) / (n_points - 1)
    price = F.when(F.col("point") == n_points - 1, F.col("band_high")).otherwise(
        F.col("band_low") + F.col("point") * step
    )
    scored = grid.withColumn("_price", price).withColumn("_units", predicted_units("_price"))
    m = margin_columns("_price", "_units", "unit_cost")
    return scored.select(
        "sku",
        F.col("point").cast("int").alias("point"),
        half_even("_price", 2).alias("price"),
        half_even("_units", 1).alias("units"),
        half_even(m["revenue"], 0).alias("revenue"),
        half_even(m["margin"], 0).alias("margin"),
        half_even(m["margin_share"], 4).alias("margin_share"),
        half_even("unit_cost", 2).alias("unit_cost"),
    )


def recommend_price(grid: DataFrame, fits: DataFrame) -> DataFrame:
    """Revenue-best, margin-best and balanced prices on the rounded grid; pick by elasticity.

    Elasticity below -1 recommends the margin-best price (``margin_only``);
    otherwise the balanced price (``revenue_margin_balance``).  Every tie goes
    to the lowest price.
    """
    w = Window.partitionBy("sku")
    scored = grid.withColumn(
        "_balance",
        (
            F.try_divide(F.col("revenue"), F.max("revenue").over(w))
            + F.try_divide(F.col("margin"), F.max("margin").over(w))
        ) / 2,
    )
    # Whole grid rows: several points may share a rounded price.
    point = F.struct("price", "units", "revenue", "margin")
    first = lambda score: F.min_by(point, F.struct(score, F.col("price"), F.col("point")))
    picks = scored.groupBy("sku").agg(
        first(-F.col("revenue")).alias("by_revenue"),
        first(-F.col("margin")).alias("by_margin"),
        first(F.coalesce(-F.col("_balance"), F.lit(float("inf")))).alias("by_balance"),
        F.max(F.col("margin") > 0).alias("has_profitable_price"),
    )
    rule = F.when(F.col("elasticity") < -1, F.lit("margin_only")).otherwise(F.lit("revenue_margin_balance"))
    chosen = picks.join(fits.select("sku", "elasticity"), "sku").withColumn("rule", rule).withColumn(
        "_at", F.when(F.col("rule") == "margin_only", F.col("by_margin")).otherwise(F.col("by_balance"))
    )
    return chosen.select(
        "sku",
        "elasticity",
        "rule",
        F.col("by_revenue.price").alias("revenue_best_price"),
        F.col("by_margin.price").alias("margin_best_price"),
        F.col("by_balance.price").alias("balanced_price"),
        F.col("_at.price").alias("recommended_price"),
        F.col("_at.units").alias("units"),
        F.col("_at.revenue").alias("revenue"),
        F.col("_at.margin").alias("margin"),
        "has_profitable_price",
    )


def break_even_price(grid: DataFrame, price_panel: DataFrame) -> DataFrame:
    """Lowest grid price with a positive margin, and how often history priced below it."""
    bep = grid.groupBy("sku").agg(
        F.min(F.when(F.col("margin") > 0, F.col("price"))).alias("break_even_price")
    )
    weeks = price_panel.select("sku", "price").join(bep, "sku")
    agg = weeks.groupBy("sku", "break_even_price").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.count_if(flag(F.col("price") < F.col("break_even_price"))).alias("weeks_below"),
    )
    return agg.select(
        "sku",
        "break_even_price",
        "weeks",
        "weeks_below",
        F.try_divide(F.col("weeks_below"), F.col("weeks")).alias("share_below"),
    )


class RefusedPriceError(ValueError):
    """Raised in strict mode when proposed prices can't be accepted."""

    def __init__(self, candidate_ids: list[int]):
        self.candidate_ids = candidate_ids
        super().__init__(f"refused price proposal(s): {', '.join(map(str, candidate_ids))}")


def judge_proposals(candidates: DataFrame, basis: DataFrame) -> DataFrame:
    """Scored proposals with the elasticity and the first reason to refuse each, null if accepted."""
    why = basis.select("sku", "elasticity", "band_low", "band_high", "margin_rate")
    reason = (
        F.when(F.col("price").isNull(), "no_price")
        .when(F.col("elasticity").isNull(), "no_fit")
        .when(F.col("price") < F.col("band_low"), "below_band")
        .when(F.col("price") > F.col("band_high"), "above_band")
        .when(F.col("margin_rate").isNull(), "no_rate")
    )
    return score_candidates(candidates, basis).join(why, "sku", "left").select(
        "candidate_id", "sku", "price", "units", "revenue", "margin", "elasticity", reason.alias("reason")
    )


def refused_proposals(judged: DataFrame) -> DataFrame:
    return judged.filter("reason IS NOT NULL").select("candidate_id", "sku", "price", "reason")


def check_proposals(refused: DataFrame) -> None:
    """Fail, naming every refused proposal, when there is any."""
    ids = [r["candidate_id"] for r in refused.select("candidate_id").orderBy("candidate_id").collect()]
    if ids:
        raise RefusedPriceError(ids)


def best_proposals(judged: DataFrame) -> DataFrame:
    """Per product: proposals, refusals, and the best accepted one by the recommendation rule.

    Highest margin when demand is elastic, else the best balance of revenue and
    margin; ties go to the lowest price, then to the lowest id.
    """
    accepted = F.col("reason").isNull()
    tops = judged.groupBy("sku").agg(
        F.count(F.lit(1)).alias("proposals"),
        F.count_if(~accepted).alias("refused"),
        F.max("revenue").alias("top_revenue"),
        F.max("margin").alias("top_margin"),
    )
    balance = (F.try_divide("revenue", "top_revenue") + F.try_divide("margin", "top_margin")) / 2
    score = F.when(F.col("elasticity") < -1, F.col("margin")).otherwise(balance)
    order = F.struct(F.coalesce(-score, F.lit(float("inf"))), F.col("price"), F.col("candidate_id"))
    best = judged.filter(accepted).join(tops, "sku").groupBy("sku").agg(
        F.min_by(F.struct("candidate_id", "price", "units", "revenue", "margin"), order).alias("best")
    )
    return tops.join(best, "sku", "left").select("sku", "proposals", "refused", "best.*")
