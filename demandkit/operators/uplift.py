"""Promotion episodes, difference-in-differences uplift and promotion effects.

A complete week is *promoted* when its promotion share is above 0.5 and
*quiet* when it is below 0.2.  Episodes are runs of at least three
consecutive promoted weeks in a product's complete series (gaps and islands
over row positions).  Each usable episode is measured against a baseline of
the quiet weeks before it, scaled by how much quiet control products moved
over the same weeks.  Per-promotion effects are grouped least-squares fits
over each product's weekly promotion shares.

Scale: a product's quiet weeks and an episode's window are bit masks over the
weeks of history, so one comparison of a few numbers tells whether a product
is a control.  The distinct windows, whose number depends on the calendar and
hardly on the number of products, go to all tasks; each task adds up its own
products' units per window, and only these sums are shuffled.  Regressions see
one product's weekly rows per group.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandkit.functions.columns import flag, half_even, weeks_between
from demandkit.functions.shipping import ship_with_tasks
from demandkit.functions.stats import (
    classical_cov,
    newey_west_cov,
    normal_two_sided_p,
    ols,
    student_t_two_sided_p,
)

PROMOTED = 0.5
QUIET = 0.2
HAC_LAGS_SENSITIVITY = (0, 1, 2, 3, 4, 6, 8)
# Rounded money inputs (at most four decimals) and exact intermediate values.
DECIMAL_INPUT = "decimal(18,4)"
DECIMAL_EXACT = "decimal(24,12)"


def _is_promoted(threshold: float = PROMOTED):
    return flag(F.col("promo_share") > threshold)


def _is_quiet(threshold: float = QUIET):
    return flag(F.col("promo_share") < threshold)


# ---------------------------------------------------------------- episodes


def promo_episodes(series: DataFrame, min_weeks: int = 3, threshold: float = PROMOTED) -> DataFrame:
    """Maximal runs of at least ``min_weeks`` consecutive promoted rows per product.

    Consecutive means adjacent positions, so a calendar gap does not break a
    run.  Islands are found as position minus rank among promoted rows.
    """
    n = series.groupBy("sku").agg(F.count(F.lit(1)).alias("_n"))
    promoted = series.filter(_is_promoted(threshold))
    rk = F.row_number().over(Window.partitionBy("sku").orderBy("position"))
    islands = promoted.withColumn("_island", F.col("position") - rk)
    runs = islands.groupBy("sku", "_island").agg(
        F.min("position").alias("start_index"),
        F.max("position").alias("end_index"),
        F.min("week_start").alias("start_week"),
        F.max("week_start").alias("end_week"),
        F.count(F.lit(1)).cast("int").alias("n_weeks"),
        F.sum("units").alias("units"),
        half_even(F.avg("promo_share"), 3).alias("mean_promo_share"),
        half_even(F.avg("discount_depth"), 4).alias("mean_discount_depth"),
    ).filter(F.col("n_weeks") >= min_weeks)
    return runs.join(n, "sku").select(
        "sku",
        F.col("start_index").cast("int").alias("start_index"),
        F.col("end_index").cast("int").alias("end_index"),
        "start_week",
        "end_week",
        "n_weeks",
        "units",
        "mean_promo_share",
        "mean_discount_depth",
        F.col("start_index").cast("int").alias("weeks_before"),
        (F.col("_n") - 1 - F.col("end_index")).cast("int").alias("weeks_after"),
    )


def episode_eligibility(episodes: DataFrame, min_before: int = 4) -> DataFrame:
    """Per product: episodes found, usable (enough history before), still running."""
    return episodes.groupBy("sku").agg(
        F.count(F.lit(1)).alias("detected"),
        F.count_if(F.col("weeks_before") >= min_before).alias("usable"),
        F.count_if(F.col("weeks_after") == 0).alias("still_running"),
    )


def usable_episodes(episodes: DataFrame, min_before: int = 4) -> DataFrame:
    return episodes.filter(F.col("weeks_before") >= min_before)


def _episode_rows(episodes: DataFrame, series: DataFrame, pre_weeks: int, post_weeks: int,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Series rows around each episode, tagged pre / episode / post.

    Positions are generated per episode and equi-joined on (product,
    position), so each episode touches only its own few rows.  ``keep``
    names further episode columns to carry along.
    """
    spans = episodes.select(
        "sku",
        "start_index",
        "end_index",
        "start_week",
        "n_weeks",
        *keep,
        F.explode(
            F.sequence(
                F.greatest(F.col("start_index") - pre_weeks, F.lit(0)),
                F.col("end_index") + post_weeks,
            )
        ).alias("position"),
    )
    phase = (
        F.when(F.col("position") < F.col("start_index"), F.lit("pre"))
        .when(F.col("position") <= F.col("end_index"), F.lit("episode"))
        .otherwise(F.lit("post"))
    )
    return spans.join(series, ["sku", "position"]).withColumn("phase", phase)


# ---------------------------------------------------------------- controls


MOST_WINDOWS = 20_000  # windows that may be sent to every task
SHARES = 256  # into which products are dealt where there are more windows


def _episode_windows(episodes: DataFrame, series: DataFrame, pre_weeks: int) -> DataFrame:
    """The weeks before and during each episode; episodes over the same weeks share a ``window_id``."""
    rows = _episode_rows(episodes, series, pre_weeks, 0)
    weeks = lambda phase: F.array_sort(F.collect_list(F.when(F.col("phase") == phase, F.col("week_start"))))
    windows = rows.groupBy("sku", "start_week").agg(weeks("pre").alias("pre"), weeks("episode").alias("ep"))
    return windows.withColumn("window_id", F.to_json(F.struct("pre", "ep")))


def _mask(weeks: Column, words: int) -> Column:
    """Week numbers as set bits of ``words`` 64-bit numbers."""
    bit = lambda week: F.call_function("shiftleft", F.lit(1).cast("long"), (week % 64).cast("int"))
    word = lambda k: F.aggregate(F.filter(weeks, lambda week: F.floor(week / 64) == k), F.lit(0).cast("long"),
                                 lambda mask, week: mask.bitwiseOR(bit(week)))
    return F.array(*[word(k) for k in range(words)])


def _windows_and_quiet_products(windows: DataFrame, series: DataFrame, quiet: float,
                                fits: Callable[[list[Column], list[Column], list[Column]], Column]) -> DataFrame:
    """Each distinct window beside every product whose quiet weeks fit it.

    ``fits`` compares the quiet weeks' mask with those of the weeks before and
    during the episode, each a list of 64-bit numbers.  ``pre`` and ``ep`` hold
    the product's units in these weeks, null where it was not quiet.
    """
    every = F.concat("pre", "ep")
    n_windows, first, last = windows.agg(
        F.count_distinct("window_id"), F.min(F.array_min(every)), F.max(F.array_max(every))).first()
    if not n_windows:
        first = last = dt.date(1970, 1, 5)
    n_weeks = (last - first).days // 7 + 1
    words = -(-n_weeks // 64)
    number = lambda day: weeks_between(day, F.lit(first))

    by_week = F.map_from_entries(F.collect_list(F.struct(number("week_start").alias("week"), "units")))
    products = (
        series.filter(_is_quiet(quiet) & F.col("week_start").between(F.lit(first), F.lit(last)))
        .groupBy(F.col("sku").alias("other")).agg(by_week.alias("by_week"))
        .select("other", _mask(F.map_keys("by_week"), words).alias("quiet"),
                F.transform(F.sequence(F.lit(0), F.lit(n_weeks - 1)), lambda week: F.col("by_week")[week]).alias("units"))
    )
    numbers = lambda days: F.transform(days, number)
    distinct = (
        windows.dropDuplicates(["window_id"]).select("window_id", numbers("pre").alias("pre"), numbers("ep").alias("ep"))
        .withColumns({"pre_mask": _mask(F.col("pre"), words), "ep_mask": _mask(F.col("ep"), words)})
    )
    fitting = fits(*[[F.col(mask)[k] for k in range(words)] for mask in ("quiet", "pre_mask", "ep_mask")])
    if n_windows <= MOST_WINDOWS:
        pairs = products.join(F.broadcast(distinct), fitting)
    else:
        share = F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)))
        pairs = products.withColumn("own_share", F.pmod(F.xxhash64("other"), F.lit(SHARES)).cast("int")).join(
            distinct.withColumn("share", share), (F.col("own_share") == F.col("share")) & fitting)
    units = lambda weeks: F.transform(weeks, lambda week: F.get("units", week))
    return pairs.select("window_id", "other", units("pre").alias("pre"), units("ep").alias("ep"))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _throughout(quiet: list[Column], pre: list[Column], ep: list[Column]) -> Column:
    """Quiet in every week of both windows."""
    covers = [q.bitwiseAND(a.bitwiseOR(b)) == a.bitwiseOR(b) for q, a, b in zip(quiet, pre, ep)]
    return reduce(Column.__and__, covers)


def _sometimes(quiet: list[Column], pre: list[Column], ep: list[Column]) -> Column:
    """Quiet in some week before and in some week during the episode."""
    meets = lambda weeks: reduce(Column.__or__, [q.bitwiseAND(w) != 0 for q, w in zip(quiet, weeks)])
    return meets(pre) & meets(ep)


def control_factor(episodes: DataFrame, series: DataFrame, pre_weeks: int = 6,
                   quiet: float = QUIET, name_controls: bool = True) -> DataFrame:
    """Market movement during each usable episode, from products quiet throughout.

    Controls are other products with a quiet complete week at every week of
    both the pre window and the episode window.  An episode's own product is
    promoted, so never quiet.  factor = mean weekly summed control units
    during / before, 1.0 without controls or a zero pre rate.  Identical windows
    are computed once.  ``name_controls`` adds the list ``control_skus``, which
    grows with the number of quiet products.
    """
    windows = _episode_windows(episodes, series, pre_weeks)
    controls = _windows_and_quiet_products(windows, series, quiet, _throughout)
    names = [F.array_sort(F.collect_list("other")).alias("control_skus")] if name_controls else []
    sums = controls.groupBy("window_id").agg(
        F.count(F.lit(1)).alias("controls"), F.sum(_total(F.col("pre"))).alias("before"),
        F.sum(_total(F.col("ep"))).alias("during"), *names)
    rate = lambda units, weeks: F.try_divide(F.col(units), F.size(weeks))
    factor = F.try_divide(rate("during", "ep"), F.nullif(rate("before", "pre"), F.lit(0.0)))
    none = {"control_skus": F.array().cast("array<string>")} if name_controls else {}
    return windows.join(sums, "window_id", "left").select(
        "sku", "start_week", F.coalesce("controls", F.lit(0)).alias("controls"),
        *[F.coalesce(c, empty).alias(c) for c, empty in none.items()], F.coalesce(factor, F.lit(1.0)).alias("factor_raw"))


# ---------------------------------------------------------------- uplift


def episode_uplift(episodes: DataFrame, series: DataFrame, factors: DataFrame,
                   pre_weeks: int = 6, post_weeks: int = 6, quiet: float = QUIET) -> DataFrame:
    """Incremental units of each usable episode: naive and difference-in-differences.

    ``series`` must carry ``avg_list_price`` besides the complete-series
    columns.  The baseline is the median of the quiet pre weeks (all pre
    weeks if fewer than three are quiet).  Figures are computed unrounded and
    rounded half-even at the end: units 1 dp, percents 1 dp, prices 2 dp,
    discount 0 dp.
    """
    rows = _episode_rows(episodes, series, pre_weeks, post_weeks)
    pre = F.col("phase") == "pre"
    ep = F.col("phase") == "episode"
    post = F.col("phase") == "post"
    quiet_pre = pre & _is_quiet(quiet)
    agg = rows.groupBy("sku", "start_week", "n_weeks").agg(
        F.count_if(quiet_pre).alias("_quiet"),
        F.percentile(F.when(quiet_pre, F.col("units")), 0.5).alias("_med_quiet"),
        F.percentile(F.when(pre, F.col("units")), 0.5).alias("_med_all"),
        F.sum(F.when(ep, F.col("units"))).alias("_actual"),
        F.count_if(post).alias("post_weeks"),
        F.sum(F.when(post, F.col("units"))).alias("_post_units"),
        F.avg(F.when(ep, F.col("avg_net_price"))).alias("_price"),
        F.avg(F.when(ep, F.col("avg_list_price"))).alias("_list"),
    )
    j = agg.join(factors.select("sku", "start_week", "factor_raw"), ["sku", "start_week"], "left")
    b = F.when(F.col("_quiet") >= 3, F.col("_med_quiet")).otherwise(F.col("_med_all"))
    f = F.coalesce(F.col("factor_raw"), F.lit(1.0))
    n = F.col("n_weeks")
    exp_naive = b * n
    exp_did = b * f * n
    upl_naive = F.col("_actual") - exp_naive
    upl_did = F.col("_actual") - exp_did
    post_delta = F.when(F.col("post_weeks") > 0, F.col("_post_units") - b * f * F.col("post_weeks"))
    net = upl_did + F.coalesce(post_delta, F.lit(0.0))
    return j.select(
        "sku",
        "start_week",
        F.col("n_weeks").cast("int").alias("n_weeks"),
        half_even(b, 1).alias("baseline_units"),
        (F.col("_quiet") >= 3).alias("baseline_is_clean"),
        half_even(f, 3).alias("control_factor"),
        half_even("_actual", 1).alias("actual_units"),
        half_even(exp_naive, 1).alias("expected_naive"),
        half_even(exp_did, 1).alias("expected_did"),
        half_even(upl_naive, 1).alias("uplift_naive"),
        half_even(F.try_divide(upl_naive * 100, F.nullif(exp_naive, F.lit(0.0))), 1).alias("uplift_naive_pct"),
        half_even(upl_did, 1).alias("uplift_did"),
        half_even(F.try_divide(upl_did * 100, F.nullif(exp_did, F.lit(0.0))), 1).alias("uplift_did_pct"),
        F.col("post_weeks").cast("int").alias("post_weeks"),
        half_even(post_delta, 1).alias("post_delta"),
        half_even(net, 1).alias("net_uplift"),
        flag(post_delta < 0).alias("pulled_forward"),
        half_even("_price", 2).alias("avg_net_price"),
        half_even("_list", 2).alias("avg_list_price"),
        half_even((F.col("_list") - F.col("_price")) * F.col("_actual"), 0).alias("discount_given"),
    )


def promo_economics(uplift: DataFrame, rates: DataFrame) -> DataFrame:
    """Did each episode pay: incremental margin against the discount given on baseline units.

    Works from the rounded uplift figures in exact decimal arithmetic: the
    inputs carry at most four decimals and the unit cost is taken at its
    shortest decimal form, so half-even rounding of ties such as
    10.11 / 1.2 = 8.425 does not depend on binary noise.
    """
    j = uplift.join(rates.select("sku", "margin_rate"), "sku", "left")

    def dec(c: str) -> Column:
        return F.col(c).cast(DECIMAL_INPUT)

    cost = (F.col("avg_list_price") / (1 + F.col("margin_rate"))).cast(DECIMAL_EXACT)
    per_unit = dec("avg_net_price") - cost
    inc = per_unit * dec("net_uplift")
    sub = (dec("avg_list_price") - dec("avg_net_price")) * dec("expected_did")
    defined = F.col("baseline_units").isNotNull() & F.col("margin_rate").isNotNull()

    def money(c: Column, digits: int) -> Column:
        return F.bround(c, digits).cast("double")

    return j.select(
        "sku",
        "start_week",
        money(cost, 2).alias("unit_cost"),
        money(per_unit, 2).alias("margin_per_unit"),
        F.col("net_uplift").alias("incremental_units"),
        money(inc, 0).alias("incremental_margin"),
        money(sub, 0).alias("subsidy"),
        money(inc - sub, 0).alias("net_margin_effect"),
        F.when(
            defined, F.when(inc > sub, F.lit("repeat")).otherwise(F.lit("do not repeat"))
        ).alias("verdict"),
    )


def evidence_grade(uplift: DataFrame, factors: DataFrame) -> DataFrame:
    """One point each for a clean baseline, at least one control and a post window."""
    j = uplift.join(factors.select("sku", "start_week", "controls"), ["sku", "start_week"], "left")
    points = (
        F.col("baseline_is_clean").cast("int")
        + flag(F.col("controls") > 0).cast("int")
        + flag(F.col("post_weeks") > 0).cast("int")
    )
    return j.select(
        "sku",
        "start_week",
        points.cast("int").alias("points"),
        F.when(points == 3, F.lit("strong")).when(points == 2, F.lit("moderate")).otherwise(F.lit("weak")).alias(
            "grade"
        ),
    )


def promo_verdicts(economics: DataFrame, grades: DataFrame) -> DataFrame:
    """The best episode to repeat and the worst one not to repeat."""
    j = economics.join(grades, ["sku", "start_week"])
    best = (
        j.filter(F.col("verdict") == "repeat")
        .orderBy(F.col("points").desc(), F.col("net_margin_effect").desc(), "sku", "start_week")
        .limit(1)
        .withColumn("pick", F.lit("best_repeat"))
    )
    worst = (
        j.filter(F.col("verdict") == "do not repeat")
        .orderBy(F.col("net_margin_effect").asc(), "sku", "start_week")
        .limit(1)
        .withColumn("pick", F.lit("worst_do_not_repeat"))
    )
    cols = ["pick", "sku", "start_week", "points", "net_margin_effect", "verdict"]
    return best.select(*cols).unionByName(worst.select(*cols))


def promo_contrast(economics: DataFrame, episodes: DataFrame) -> DataFrame:
    """Winner and loser among products whose episodes ran over the same weeks."""
    j = economics.join(episodes.select("sku", "start_week", "end_week"), ["sku", "start_week"])
    g = j.groupBy("start_week", "end_week").agg(
        F.count_distinct("sku").alias("skus"),
        F.min_by(F.struct("sku", "net_margin_effect"),
                 F.struct(F.coalesce(-F.col("net_margin_effect"), F.lit(float("inf"))), F.col("sku"))).alias("_w"),
        F.min_by(F.struct("sku", "net_margin_effect"),
                 F.struct(F.coalesce(F.col("net_margin_effect"), F.lit(float("inf"))), F.col("sku"))).alias("_l"),
    )
    return g.filter(F.col("skus") >= 2).select(
        "start_week",
        "end_week",
        "skus",
        F.col("_w.sku").alias("winner_sku"),
        F.col("_w.net_margin_effect").alias("winner_effect"),
        F.col("_l.sku").alias("loser_sku"),
        F.col("_l.net_margin_effect").alias("loser_effect"),
    )


def counterfactual_series(uplift: DataFrame, episodes: DataFrame, series: DataFrame,
                          margin: int = 6) -> DataFrame:
    """Weekly actuals beside the DiD expectation per week, around every usable episode."""
    e = uplift.select("sku", "start_week", "expected_did", "n_weeks").join(
        episodes.select("sku", "start_week", "start_index", "end_index"), ["sku", "start_week"]
    )
    rows = _episode_rows(e, series, margin, margin, keep=("expected_did",))
    return rows.select(
        "sku",
        F.col("start_week").alias("episode_start"),
        "week_start",
        F.col("units").alias("actual"),
        (F.col("expected_did") / F.col("n_weeks")).alias("expected"),
        (F.col("phase") == "episode").alias("in_episode"),
    )


# ---------------------------------------------------------------- promotion effects

EFFECTS_SCHEMA = (
    "sku string, promo_id string, coefficient double, std_error double, p_value double, "
    "weeks_active long, weeks_concurrent long, intercept double, n_weeks long, "
    "p_classical double, p_hac_0 double, p_hac_1 double, p_hac_2 double, p_hac_3 double, "
    "p_hac_4 double, p_hac_6 double, p_hac_8 double, single_coefficient double, "
    "single_p_value double"
)


def effect_design(shares: DataFrame, panel: DataFrame, min_weeks: int) -> DataFrame:
    """One row per eligible promotion: its weekly shares, and the weeks it ran alone or beside others.

    Also carries the product's weekly units and week numbers, in the same order.
    """
    rows = shares.join(panel.select("sku", "week_start", "units", "week_index"), ["sku", "week_start"])
    runs = F.col("share") > 0
    rows = rows.withColumn("weeks_active", F.count_if(runs).over(Window.partitionBy("sku", "promo_id")))
    rows = rows.filter(F.col("weeks_active") >= min_weeks)
    rows = rows.withColumn("running", F.count_if(runs).over(Window.partitionBy("sku", "week_start")))
    week = F.struct("week_start", "units", "week_index", "share")
    return rows.groupBy("sku", "promo_id").agg(
        F.first("weeks_active").alias("weeks_active"),
        F.count_if(runs & (F.col("running") > 1)).alias("weeks_concurrent"),
        F.array_sort(F.collect_list(week)).alias("weeks"),
    ).select("sku", "promo_id", "weeks_active", "weeks_concurrent", "weeks.units", "weeks.week_index", "weeks.share")


def _coefficient_tests(design: np.ndarray, y: np.ndarray, at: int, lags: list[int]) -> tuple[float, dict, float]:
    """A coefficient, its robust standard error per lag count, and its classical p-value."""
    beta, resid, pinv, rank = ols(design, y)
    errors = {lag: math.sqrt(max(newey_west_cov(design, resid, pinv, lag)[at, at], 0.0)) for lag in lags}
    classical, dof = classical_cov(resid, pinv, rank)
    spread = math.sqrt(max(classical[at, at], 0.0)) if np.isfinite(classical[at, at]) else 0.0
    coefficient = float(beta[at])
    return coefficient, errors, student_t_two_sided_p(coefficient / spread, dof) if spread > 0 else float("nan")


def _effects_fit(hac_lags: int):
    lags = sorted({*HAC_LAGS_SENSITIVITY, hac_lags})
    p_value = lambda value, error: normal_two_sided_p(value / error) if error > 0 else float("nan")

    def fit(promos: pd.DataFrame) -> pd.DataFrame:
        promos = promos.sort_values("promo_id", ignore_index=True)
        y = np.array(promos["units"][0], float)
        base = np.column_stack([np.ones(len(y)), np.array(promos["week_index"][0], float) / 52.0])
        shares = np.stack(promos["share"]).astype(float).T
        together = np.hstack([base, shares])
        out = promos[["sku", "promo_id", "weeks_active", "weeks_concurrent"]].to_dict("records")
        for j, row in enumerate(out):
            value, errors, classical = _coefficient_tests(together, y, 2 + j, lags)
            alone, alone_errors, _ = _coefficient_tests(np.column_stack([base, shares[:, j]]), y, 2, [hac_lags])
            row |= {f"p_hac_{lag}": p_value(value, errors[lag]) for lag in HAC_LAGS_SENSITIVITY}
            row |= {"coefficient": value, "std_error": errors[hac_lags], "p_value": p_value(value, errors[hac_lags]),
                    "p_classical": classical, "single_coefficient": alone,
                    "single_p_value": p_value(alone, alone_errors[hac_lags]),
                    "intercept": float(ols(together, y)[0][0]), "n_weeks": len(y)}
        return pd.DataFrame(out)

    return fit


def promo_effect_fits(shares: DataFrame, panel: DataFrame, min_weeks: int = 3,
                      hac_lags: int = 4) -> DataFrame:
    """One grouped fit per product: every statistic the effect reports need.

    Regresses each product's weekly units (all weeks with demand, partial
    included) on an intercept, week_index/52 and every eligible promotion's
    share.  One fit serves the main estimate, the eight covariance estimators
    and the one-promotion robustness refits.  Numbers are unrounded; null marks
    an undefined statistic.
    """
    ship_with_tasks()
    fits = effect_design(shares, panel, min_weeks).groupBy("sku").applyInPandas(_effects_fit(hac_lags), EFFECTS_SCHEMA)
    undefined = [c for c in fits.columns if c.startswith("p_") or c in ("std_error", "single_p_value")]
    return fits.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in undefined})


def promo_effects(fits: DataFrame) -> DataFrame:
    """Each eligible promotion's weekly unit effect with Newey-West errors."""
    intercept_ok = F.col("intercept") > 0
    return fits.select(
        "sku",
        "promo_id",
        half_even("coefficient", 1).alias("coefficient"),
        half_even("std_error", 1).alias("std_error"),
        half_even("p_value", 4).alias("p_value"),
        "weeks_active",
        "weeks_concurrent",
        "intercept",
        F.when(intercept_ok, half_even(F.col("coefficient") / F.col("intercept") * 100, 1)).alias(
            "pct_of_intercept"
        ),
        intercept_ok.alias("baseline_is_usable"),
    )


def promo_effect_sensitivity(fits: DataFrame) -> DataFrame:
    """The effect's p-value under classical errors and Newey-West with 0 to 8 lags."""
    entries = [F.struct(F.lit("classical").alias("estimator"), F.col("p_classical").alias("p"))]
    entries += [
        F.struct(F.lit(f"hac_{lag}").alias("estimator"), F.col(f"p_hac_{lag}").alias("p"))
        for lag in HAC_LAGS_SENSITIVITY
    ]
    return fits.select("sku", "promo_id", F.inline(F.array(*entries))).select(
        "sku", "promo_id", "estimator", half_even("p", 4).alias("p_value")
    )


def promo_effect_robustness(fits: DataFrame) -> DataFrame:
    """Controlled effect against a fit with only this promotion and the trend."""
    single = half_even("single_coefficient", 1)
    controlled_p = half_even("p_value", 4)
    holds = flag(
        (controlled_p < 0.05)
        & (single > 0)
        & (half_even("coefficient", 1) >= 0.5 * single)
    )
    return fits.select(
        "sku",
        "promo_id",
        half_even("coefficient", 1).alias("coefficient"),
        controlled_p.alias("p_value"),
        single.alias("single_coefficient"),
        half_even("single_p_value", 4).alias("single_p_value"),
        holds.alias("holds"),
    )


def promo_offers(flagged: DataFrame, calendar: DataFrame, shares: DataFrame, effects: DataFrame, status: DataFrame,
                 robustness: DataFrame, rates: DataFrame) -> DataFrame:
    """Whether each promotion on each product earned more by its own extra units than its discount gave away.

    Extra units are its weekly effect, net of promotions beside it, times the
    sum of its weekly shares.  They earn the margin at list price; the discount
    is given on all units, free goods included.  Lines without a list amount
    are left out of the money.  An effect that can't be estimated, or doesn't
    hold on its own, is ``unproven``.
    """
    rows = flagged.filter("usable_for_demand and is_promo and sale_date is not null and gross is not null")
    money = rows.groupBy("promo_id", "sku").agg(
        F.sum(F.col("gross") - F.col("net")).alias("discount_given"),
        F.try_divide(F.sum("gross"), F.sum("qty")).alias("list_price"))
    fitted = effects.join(status.filter(F.col("status") == "ok").select("sku"), "sku", "left_semi").select(
        "promo_id", "sku", "coefficient")
    exposure = shares.groupBy("promo_id", "sku").agg(F.sum("share").alias("exposure"))
    key = ["promo_id", "sku"]
    rate = F.col("margin_rate")
    effect = F.col("incremental_units") * F.col("list_margin") - F.col("discount_given")
    return (
        calendar.select(*key, "units").join(money, key, "left").join(exposure, key, "left").join(fitted, key, "left")
        .join(robustness.select(*key, "holds"), key, "left").join(rates.select("sku", "margin_rate"), "sku", "left")
        .withColumn("incremental_units", F.col("coefficient") * F.col("exposure"))
        .withColumn("list_margin", F.col("list_price") * F.try_divide(rate, 1 + rate))
        .withColumn("net_margin_effect", effect)
        .select(*key, "units", "incremental_units", "discount_given", "list_margin", "net_margin_effect",
                F.when(F.col("incremental_units").isNull() | ~F.coalesce("holds", F.lit(False)), "unproven")
                .when(F.col("net_margin_effect") > 0, "repeat")
                .when(F.col("net_margin_effect") <= 0, "do not repeat").alias("verdict"))
    )


def promo_effect_fit_status(shares: DataFrame, panel: DataFrame, min_weeks: int = 3) -> DataFrame:
    """Per product, whether its promotion effects could be estimated and, if not, why.

    The design has a constant, a trend and one share per eligible promotion.
    It must have fewer columns than weeks, and none may be a linear combination
    of the others.
    """
    ship_with_tasks()
    design = effect_design(shares, panel, min_weeks).groupBy("sku").applyInPandas(
        _design_rank, "sku string, eligible long, rank long")
    promotions = shares.groupBy("sku").agg(F.count_distinct("promo_id").alias("promotions"))
    parameters = F.col("eligible") + 2
    counts = (
        panel.groupBy("sku").agg(F.count(F.lit(1)).alias("weeks"))
        .join(promotions, "sku", "left").join(design, "sku", "left")
        .fillna(0, ["promotions", "eligible"])
    )
    return counts.select(
        "sku", "weeks", "promotions", "eligible", parameters.alias("parameters"),
        F.when(F.col("eligible") == 0, "no_eligible_promotion")
        .when(F.col("weeks") <= parameters, "too_few_weeks")
        .when(F.col("rank") < parameters, "rank_deficient")
        .otherwise("ok").alias("status"),
    )


def _design_rank(promos: pd.DataFrame) -> pd.DataFrame:
    trend = np.array(promos["week_index"].iloc[0], float)
    columns = np.column_stack([np.ones(len(trend)), trend, *promos["share"]])
    # Columns of equal length, so that small shares count as much as the trend.
    lengths = np.linalg.norm(columns, axis=0)
    rank = np.linalg.matrix_rank(columns / np.where(lengths > 0, lengths, 1.0))
    return pd.DataFrame({"sku": promos["sku"].iloc[:1], "eligible": len(promos), "rank": int(rank)})


# ---------------------------------------------------------------- cannibalisation


def product_categories(lines: DataFrame) -> DataFrame:
    """The category on most of a product's lines (ties: first in code-point order)."""
    counts = lines.filter("category IS NOT NULL").groupBy("sku", "category").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("sku").agg(F.min_by("category", F.struct(-F.col("n"), F.col("category"))).alias("category"))


def promo_cannibalisation(uplift: DataFrame, episodes: DataFrame, series: DataFrame, categories: DataFrame,
                          pre_weeks: int = 6, quiet: float = QUIET) -> DataFrame:
    """Whether an episode took its extra volume from other products of its category.

    Products with quiet weeks both before and during the episode are compared:
    those of the same category with what the others' movement lets expect.
    Their mean weekly units are summed per window and category first, so an
    episode meets categories, not products.  Its own product has no quiet week
    while it is promoted and so never counts.
    """
    windows = _episode_windows(episodes, series, pre_weeks)
    known = lambda weeks: F.filter(weeks, lambda units: units.isNotNull())
    mean = lambda weeks: _total(known(weeks)) / F.size(known(weeks))
    groups = (
        _windows_and_quiet_products(windows, series, quiet, _sometimes)
        .join(categories.select(F.col("sku").alias("other"), F.col("category").alias("other_category")), "other", "left")
        .groupBy("window_id", "other_category")
        .agg(F.count(F.lit(1)).alias("products"), F.sum(mean("pre")).alias("before"), F.sum(mean("ep")).alias("during"))
    )
    same = flag(F.col("category") == F.col("other_category"))
    total = lambda which, c: F.sum(F.when(which, F.col(c)))
    sums = (
        windows.select("sku", "start_week", "window_id")
        .join(categories, "sku", "left").join(groups, "window_id", "left")
        .groupBy("sku", "start_week")
        .agg(
            F.coalesce(total(same, "products"), F.lit(0)).alias("siblings"),
            F.coalesce(total(~same, "products"), F.lit(0)).alias("outsiders"),
            F.coalesce(F.try_divide(total(~same, "during"), F.nullif(total(~same, "before"), F.lit(0.0))), F.lit(1.0))
            .alias("market"),
            total(same, "before").alias("before"),
            total(same, "during").alias("during"),
        )
    )
    expected = F.col("n_weeks") * F.col("market") * F.col("before")
    observed = F.col("n_weeks") * F.col("during")
    return uplift.select("sku", "start_week", "n_weeks", "net_uplift").join(sums, ["sku", "start_week"], "left").select(
        "sku", "start_week", "siblings", "outsiders", "market",
        expected.alias("sibling_expected"), observed.alias("sibling_observed"),
        (observed - expected).alias("displaced_units"),
        (F.col("net_uplift") + observed - expected).alias("uplift_after_displacement"),
    )
