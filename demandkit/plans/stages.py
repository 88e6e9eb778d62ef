"""Stage runs: each reads the extract, computes a family of tables and publishes them.

Every stage takes the folder holding the input tables and an optional output
root on shared storage (default: under the cluster's ``spark.checkpoint.dir``).
Published tables are overwritten on rerun, never appended.  Each returns the
stage's headline table, read back from what it published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.operators import (
    allocation,
    allocation_check,
    audit,
    cleaning,
    deliveries,
    economics,
    explore,
    forecast,
    panels,
    planning,
    pricing,
    uplift,
)
from demandkit.plans.storage import Stage, run_root
from demandkit.plans.tables import SellInData
from demandkit.sources import transactions as src


def _stage(spark: SparkSession, data: SellInData, job: str, out: str | None) -> Stage:
    def fingerprint() -> str:
        return src.layout_fingerprint(spark, data.path("sell_in_lines")).first()["fingerprint"]

    return Stage(spark, run_root(spark, job, data.path("sell_in_lines"), out), fingerprint)


# ---------------------------------------------------------------- audit


def data_quality_audit(spark: SparkSession, folder: str, out: str | None = None,
                       stop_on_gate: bool = True) -> DataFrame:
    """Audit the raw extract end to end and publish every audit table.

    Returns headline metrics (one row each, value as double).  With
    ``stop_on_gate`` the run fails when the margin-convention gate applies and
    does not pass.
    """
    data = SellInData(spark, folder)
    stage = _stage(spark, data, "data_quality_audit", out)
    lines = data.lines
    rates = economics.margin_rates(lines)
    # Four one-row audits share one aggregate: one scan, one stored row.
    measures, finishes = audit.one_pass_measures(lines)
    t = stage.publish_all({
        "audit_measures": measures,
        "time_coverage": audit.time_coverage(lines),
        "discount_profile": lambda: audit.discount_profile(lines),
        "fingerprint": src.table_fingerprint(data.raw),
        "schema_check": audit.schema_check(data.delivered),
        "cardinality": audit.cardinality(data.raw),
        "grain_check": audit.grain_check(lines),
        "duplicate_rows": audit.duplicate_rows(data.raw),
        "cost_structure": audit.cost_structure(lines),
        "price_variation": lambda: audit.price_variation(lines),
        "incomplete_metadata": audit.incomplete_metadata(lines),
        "margin_rates": rates,
        "free_goods_check": audit.free_goods_check(lines, rates, fail=stop_on_gate),
    })
    t.update(stage.publish_all({
        name: finish(t["audit_measures"]) for name, finish in finishes.items()
    }))

    def metric(name: str, df: DataFrame, value) -> DataFrame:
        return df.select(F.lit(name).alias("metric"), value.cast("double").alias("value"))

    sc, gc = t["schema_check"], t["grain_check"]
    de, tc = t["date_evidence"], t["time_coverage"]
    fg = t["free_goods_check"]
    parts = [
        metric("rows", gc, F.col("rows")),
        metric("columns_missing", sc.agg(F.count_if(F.col("note") == "missing").alias("v")), F.col("v")),
        metric("columns_undocumented", sc.agg(F.count_if(F.col("note") == "undocumented").alias("v")), F.col("v")),
        metric("rows_with_null_key", gc, F.col("rows_with_null_key")),
        metric("rows_in_duplicate_groups", gc, F.col("rows_in_duplicate_groups")),
        metric("rows_in_exact_duplicate_groups", t["duplicate_rows"], F.col("rows_in_exact_duplicate_groups")),
        metric("dates_failed", de, F.col("rows_failed")),
        metric("dates_disagreeing", de, F.col("rows_disagreeing")),
        metric("weeks_spanned", tc, F.col("weeks_spanned")),
        metric("weeks_missing", tc, F.col("weeks_missing")),
        metric("products_out_of_band", t["margin_rates"].agg(F.count_if(~F.col("in_band")).alias("v")), F.col("v")),
        metric("free_goods_passed", fg, F.when(F.col("applicable"), F.col("passed").cast("int"))),
    ]
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return stage.publish("headline_metrics", out_df)


# ---------------------------------------------------------------- flag and panel


def flag_and_panel(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish the flagged table (every row), cleaning log, weekly panel and promotion calendar."""
    data = SellInData(spark, folder)
    stage = _stage(spark, data, "flag_and_panel", out)
    flagged = stage.publish("flagged", data.flagged, partition_by=["year", "month"])
    t = stage.publish_all({
        "cleaning_log": cleaning.cleaning_log(flagged),
        "weekly_panel": panels.weekly_panel(flagged),
        "promo_calendar": panels.promo_calendar(flagged),
    })
    return t["weekly_panel"]


def repeated_delivery_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Flag lines that the extract delivered again, and show how far they inflate weekly demand.

    Publishes every line with its flag and the rule with what it touches; returns one row per product and week.
    """
    data = SellInData(spark, folder)
    stage = _stage(spark, data, "repeated_delivery_run", out)
    marked = stage.publish("lines", deliveries.flag_repeats(data.raw))
    t = stage.publish_all({
        "repeat_log": deliveries.repeat_log(marked),
        "repeats_by_week": deliveries.repeats_by_week(cleaning.flag_records(src.parse_lines(marked))),
    })
    return t["repeats_by_week"]


# ---------------------------------------------------------------- exploration


def exploration_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish every exploration profile; return the per-product summary."""
    data = SellInData(spark, folder)
    stage = _stage(spark, data, "exploration_report", out)
    # The lines are read for these five tables only; all profiles start from them.
    flagged = data.flagged
    base = stage.publish_all({
        "weekly_panel": panels.weekly_panel(flagged),
        "promo_calendar": panels.promo_calendar(flagged),
        "warehouse_weekly_price": explore.warehouse_weekly_price(flagged),
        "sales_reach": explore.sales_reach(flagged),
        "discount_population": explore.discount_population(flagged),
    })
    panel, calendar, weekly_price = base["weekly_panel"], base["promo_calendar"], base["warehouse_weekly_price"]
    reach, discounts = base["sales_reach"], base["discount_population"]
    # Several profiles need these, and they are far smaller than what they are counted from.
    counted = stage.publish_all({
        "purchase_sizes": explore.purchase_sizes(reach),
        "client_discount_moments": explore.client_discount_moments(discounts),
    })
    sizes, moments = counted["purchase_sizes"], counted["client_discount_moments"]
    profiles = stage.publish_all({
        "sku_summary": lambda: explore.sku_summary(panel),
        "discount_dispersion": lambda: explore.discount_dispersion(discounts, moments=moments),
        "variance_explained": lambda: explore.variance_explained(discounts, moments=moments),
        "variance_threshold_sweep": lambda: explore.variance_threshold_sweep(discounts, moments=moments),
        "distribution_bins": lambda: explore.distribution_bins(reach, discounts, sizes=sizes),
        "revenue_concentration": lambda: explore.revenue_concentration(reach),
        "customer_base": lambda: explore.customer_base(reach, sizes),
        "warehouse_network": lambda: explore.warehouse_network(reach),
        "warehouse_wind_down": lambda: explore.warehouse_wind_down(reach),
        "warehouse_last_sale": lambda: explore.warehouse_last_sale(reach),
        "price_volume_correlation": lambda: explore.price_volume_correlation(panel, explore.sku_summary(panel)),
        "synchronised_price_drop": lambda: explore.synchronised_price_drop(weekly_price),
        "discount_levels": lambda: explore.discount_levels(discounts),
        "bonus_goods": lambda: explore.bonus_goods(discounts),
        "panel_overview": lambda: explore.panel_overview(panel),
        "promo_overview": lambda: explore.promo_overview(calendar),
        "largest_material_pairs": lambda: explore.largest_material_pairs(calendar),
        "monthly_seasonality": lambda: explore.monthly_seasonality(panel),
    })
    return profiles["sku_summary"]


# ---------------------------------------------------------------- forecasting


def _forward_forecast(panel: DataFrame, models=forecast.ALL_MODELS) -> DataFrame:
    """Backtest the given models per product, select by WAPE and refit the winner."""
    series = panels.complete_series(panel)
    arrays = forecast.series_arrays(series)
    origins = forecast.rolling_origins(arrays)
    back = forecast.training_sets(arrays, origins, include_full=False)
    scores = forecast.backtest_metrics(forecast.model_forecasts(back, models), arrays)
    selection = forecast.model_selection(forecast.model_leaderboard(scores))
    full = forecast.training_sets(arrays, None)
    dated = forecast.dated(forecast.model_forecasts(full, models), full)
    return forecast.forward_forecast(dated, selection)


def demand_forecast_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Backtest all seven models, select per product, refit and export twelve weeks."""
    data = SellInData(spark, folder)
    stage = _stage(spark, data, "demand_forecast_run", out)
    panel = stage.ensure("weekly_panel", lambda: panels.weekly_panel(data.flagged))
    series = panels.complete_series(panel)
    arrays = forecast.series_arrays(series)
    train = forecast.training_sets(arrays, forecast.rolling_origins(arrays))
    fitted = stage.publish("fitted_forecasts", forecast.fitted_forecasts(train))
    forecasts = forecast.model_forecasts(train, forecast.ALL_MODELS, fitted_before=fitted)
    first = stage.publish_all({
        "forecast_fallbacks": forecast.forecast_fallbacks(fitted, arrays),
        "backtest": forecast.backtest_metrics(forecasts, arrays),
        "full_history_forecasts": forecast.dated(forecasts, train),
    })
    board = stage.publish("model_leaderboard", forecast.model_leaderboard(first["backtest"]))
    selection = stage.publish("model_selection", forecast.model_selection(board))
    forward = stage.publish(
        "forward_forecast", forecast.forward_forecast(first["full_history_forecasts"], selection)
    )
    stage.publish("forward_forecast_csv", forward, csv=True)
    return forward


# ---------------------------------------------------------------- pricing


def price_recommendation_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Fit elasticities, bound and score prices, recommend and find break-even prices."""
    data = SellInData(spark, folder)
    stage = _stage(spark, data, "price_recommendation_run", out)
    inputs = stage.publish_all({
        "price_panel": data.price_panel,
        "margin_rates": economics.margin_rates(data.lines),
    })
    price, rates = inputs["price_panel"], inputs["margin_rates"]
    fitted = stage.publish_all({
        "price_elasticity": pricing.price_elasticity(price),
        "price_band": pricing.price_band(price),
    })
    fits, band = fitted["price_elasticity"], fitted["price_band"]
    basis = pricing.scoring_basis(fits, band, price, rates)
    grid = stage.publish("price_response", pricing.price_response(basis))
    rec = pricing.recommend_price(grid, fits)
    bep = pricing.break_even_price(grid, price)
    joined = rec.join(bep.select("sku", "break_even_price", "weeks_below", "share_below"), "sku", "left")
    out = stage.publish_all({
        "price_response_csv": (grid, {"csv": True}),
        "recommendation": joined.select(
            "sku", "elasticity", "rule", "recommended_price", "units", "revenue", "margin",
            "has_profitable_price", "break_even_price", "weeks_below", "share_below",
        ),
    })
    return out["recommendation"]


def price_proposal_run(spark: SparkSession, folder: str, out: str | None = None,
                       strict: bool = False) -> DataFrame:
    """Refuse proposed prices that can't be judged, saying why, and name each product's best one.

    With ``strict`` the run fails instead, naming every refused proposal.
    """
    data = SellInData(spark, folder)
    stage = _stage(spark, data, "price_proposal_run", out)
    price, rates = data.price, economics.margin_rates(data.lines)
    basis = stage.publish("scoring_basis", pricing.scoring_basis(
        pricing.price_elasticity(price), pricing.price_band(price), price, rates))
    judged = stage.publish("judged_proposals", pricing.judge_proposals(data.candidates, basis))
    refused = pricing.refused_proposals(judged)
    if strict:
        pricing.check_proposals(refused)
    t = stage.publish_all({"refused_proposals": refused, "best_proposals": pricing.best_proposals(judged)})
    return t["best_proposals"]


# ---------------------------------------------------------------- promotion uplift


def promo_uplift_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Detect episodes, estimate and value uplift, grade evidence, fit promotion effects."""
    data = SellInData(spark, folder)
    stage = _stage(spark, data, "promo_uplift_run", out)
    flagged = data.flagged
    panel = stage.publish("weekly_panel", panels.weekly_panel(flagged))
    series = stage.publish("complete_series", panels.series_with_prices(panel))
    episodes = stage.publish("promo_episodes", uplift.promo_episodes(series))
    usable = uplift.usable_episodes(episodes)
    first = stage.publish_all({
        "episode_eligibility": uplift.episode_eligibility(episodes),
        "control_factor": uplift.control_factor(usable, series, name_controls=False),
        "margin_rates": economics.margin_rates(flagged),
        "promo_effect_fits": uplift.promo_effect_fits(panels.promo_week_shares(flagged), panel),
    })
    factors, rates, fits = first["control_factor"], first["margin_rates"], first["promo_effect_fits"]
    est = stage.publish("episode_uplift", uplift.episode_uplift(usable, series, factors))
    second = stage.publish_all({
        "episode_uplift_csv": (est, {"csv": True}),
        "promo_economics": uplift.promo_economics(est, rates),
        "evidence_grade": uplift.evidence_grade(est, factors),
        "promo_effects": uplift.promo_effects(fits),
        "promo_effect_sensitivity": uplift.promo_effect_sensitivity(fits),
    })
    econ, grades = second["promo_economics"], second["evidence_grade"]
    result = (
        est.select("sku", "start_week", "n_weeks", "control_factor", "net_uplift")
        .join(econ.select("sku", "start_week", "net_margin_effect", "verdict"), ["sku", "start_week"])
        .join(grades.select("sku", "start_week", "grade"), ["sku", "start_week"])
    )
    last = stage.publish_all({
        "promo_verdicts": uplift.promo_verdicts(econ, grades),
        "episode_summary": result,
    })
    return last["episode_summary"]


def promo_offer_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Judge every promotion on every product by itself: did its own extra units earn more than its discount?

    The run stops before it publishes money figures when the margin-convention
    gate applies and does not pass.
    """
    data = SellInData(spark, folder)
    stage = _stage(spark, data, "promo_offer_run", out)
    flagged = data.flagged
    t = stage.publish_all({
        "margin_rates": economics.margin_rates(flagged),
        "weekly_panel": panels.weekly_panel(flagged),
        "promo_week_shares": panels.promo_week_shares(flagged),
    })
    rates, panel, shares = t["margin_rates"], t["weekly_panel"], t["promo_week_shares"]
    stage.publish("free_goods_check", audit.free_goods_check(flagged, rates, fail=True))
    t = stage.publish_all({
        "promo_calendar": panels.promo_calendar(flagged),
        "promo_effect_fits": uplift.promo_effect_fits(shares, panel),
        "promo_effect_fit_status": uplift.promo_effect_fit_status(shares, panel),
    })
    fits = t["promo_effect_fits"]
    offers = stage.publish("promo_offers", uplift.promo_offers(
        flagged, t["promo_calendar"], shares, uplift.promo_effects(fits), t["promo_effect_fit_status"],
        uplift.promo_effect_robustness(fits), rates))
    stage.publish("promo_offers_csv", offers, csv=True)
    return offers


# ---------------------------------------------------------------- allocation


def warehouse_allocation_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Split the supplied demand plan by centre, with basis and reconciliation tables."""
    data = SellInData(spark, folder)
    stage = _stage(spark, data, "warehouse_allocation_run", out)
    plan = data.plan
    origin = plan.select(F.min("week_start")).scalar()
    shares = stage.publish("warehouse_shares", allocation.warehouse_shares(data.flagged, origin))
    alloc = stage.publish("allocation", allocation.allocate(plan, shares))
    stage.publish_all({
        "allocation_csv": (alloc, {"csv": True}),
        "allocation_basis": allocation.allocation_basis(shares, plan, alloc),
        "excluded_pairs": allocation.excluded_pairs(shares),
        "allocation_reconciliation": allocation.allocation_reconciliation(plan, alloc),
    })
    return alloc


def forecast_then_allocate(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Full refresh from raw extract to centre allocation of the engine's own forecast.

    Resumable: each stage (flagged table and panel, forward forecast,
    allocation) is reused when it was completed for the same input, so a
    restart after a stop redoes only what was not finished.  Outputs are
    overwritten, never appended.
    """
    data = SellInData(spark, folder)
    stage = _stage(spark, data, "forecast_then_allocate", out)
    flagged = stage.ensure("flagged", lambda: data.flagged, partition_by=["year", "month"])
    panel = stage.ensure("weekly_panel", lambda: panels.weekly_panel(flagged))
    forward = stage.ensure(
        "forward_forecast", lambda: _forward_forecast(panel, forecast.DETERMINISTIC_MODELS)
    )
    origin = allocation.default_origin(panel)
    shares = stage.ensure("warehouse_shares", lambda: allocation.warehouse_shares(flagged, origin))
    return stage.ensure(
        "allocation",
        lambda: allocation.allocate(forward, shares, carry=("model", "units")),
    )


def replenishment_run(spark: SparkSession, folder: str, out: str | None = None, service_level: float = 0.95) -> DataFrame:
    """Stock each centre needs per week and product so that demand is covered at the service level.

    Fails naming the products without a live centre; products that sold but
    have no forecast are listed in a table of their own.
    """
    data = SellInData(spark, folder)
    stage = _stage(spark, data, "replenishment_run", out)
    t = stage.publish_all({
        "weekly_panel": panels.weekly_panel(data.flagged),
        "daily_demand": allocation_check.daily_demand(data.flagged),
    })
    panel, daily = t["weekly_panel"], t["daily_demand"]
    series = panels.complete_series(panel)
    arrays = forecast.series_arrays(series)
    origins = forecast.rolling_origins(arrays)
    train = forecast.training_sets(arrays, origins)
    forecasts = stage.publish("forecasts", forecast.model_forecasts(train, forecast.DETERMINISTIC_MODELS))
    selection = stage.publish("model_selection", forecast.model_selection(
        forecast.model_leaderboard(forecast.backtest_metrics(forecasts, arrays))))
    t = stage.publish_all({
        "forward_forecast": forecast.forward_forecast(forecast.dated(forecasts, train), selection),
        "warehouse_shares": allocation.warehouse_shares(
            daily.withColumn("usable_for_demand", F.lit(True)), allocation.default_origin(panel)),
        "pair_misses": planning.pair_misses(daily, series, arrays, origins, forecasts, selection),
    })
    allocated = allocation.allocate(t["forward_forecast"], t["warehouse_shares"], carry=("units",))
    needed = stage.publish("replenishment", planning.replenishment(allocated, t["pair_misses"], service_level))
    stage.publish_all({
        "replenishment_csv": (needed, {"csv": True}),
        "unplanned_products": planning.unplanned_products(panel, t["forward_forecast"]),
    })
    return needed


# ---------------------------------------------------------------- decisions


def commercial_decision_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One decision sheet per product, straight from the raw extract.

    Planned volume, recommended and lowest price, room for discounts, live
    centres, and promotions to repeat or drop.  A product that lacks one of
    these keeps its row.  The run stops before it publishes money figures when
    the margin-convention gate applies and does not pass.
    """
    data = SellInData(spark, folder)
    stage = _stage(spark, data, "commercial_decision_run", out)
    flagged = stage.publish("flagged", data.flagged, partition_by=["year", "month"])
    panel = stage.publish("weekly_panel", panels.weekly_panel(flagged))
    rates = economics.margin_rates(flagged)
    stage.publish("free_goods_check", audit.free_goods_check(flagged, rates, fail=True))

    series = panels.series_with_prices(panel)
    arrays = forecast.series_arrays(series)
    models = forecast.DETERMINISTIC_MODELS
    back = forecast.training_sets(arrays, forecast.rolling_origins(arrays), include_full=False)
    full = forecast.training_sets(arrays, None)
    t = stage.publish_all({
        "margin_rates": rates,
        "price_panel": panels.price_panel(flagged),
        "backtest": forecast.backtest_metrics(forecast.model_forecasts(back, models), arrays),
        "full_history_forecasts": forecast.dated(forecast.model_forecasts(full, models), full),
        "promo_episodes": uplift.promo_episodes(series),
        "warehouse_shares": allocation.warehouse_shares(flagged, allocation.origin_after_history(flagged)),
    })
    rates, price, usable = t["margin_rates"], t["price_panel"], uplift.usable_episodes(t["promo_episodes"])
    t |= stage.publish_all({
        "model_selection": forecast.model_selection(forecast.model_leaderboard(t["backtest"])),
        "price_elasticity": pricing.price_elasticity(price),
        "control_factor": uplift.control_factor(usable, series, name_controls=False),
        "discount_cushion": economics.discount_cushion(
            rates, economics.mean_promo_discount(flagged), economics.null_discount_share(flagged), panel),
    })
    fits, selection = t["price_elasticity"], t["model_selection"]
    t |= stage.publish_all({
        "forward_forecast": forecast.forward_forecast(t["full_history_forecasts"], selection),
        "price_response": pricing.price_response(
            pricing.scoring_basis(fits, pricing.price_band(price), price, rates)),
        "promo_economics": uplift.promo_economics(
            uplift.episode_uplift(usable, series, t["control_factor"]), rates),
    })

    judged = t["promo_economics"].filter("verdict IS NOT NULL").groupBy("sku").agg(
        F.count_if(F.col("verdict") == "repeat").alias("episodes_to_repeat"),
        F.count_if(F.col("verdict") == "do not repeat").alias("episodes_to_drop"),
        F.sum("net_margin_effect").alias("net_margin_effect"),
    )
    findings = [
        forecast.forecast_totals(t["forward_forecast"]).select("sku", F.col("horizon_units").alias("forecast_units")),
        selection.select("sku", F.col("wape").alias("forecast_wape")),
        t["warehouse_shares"].filter("is_live").groupBy("sku").agg(F.count(F.lit(1)).alias("live_warehouses")),
        t["discount_cushion"].select("sku", "cushion", "below_cost"),
        pricing.recommend_price(t["price_response"], fits).select("sku", "recommended_price"),
        pricing.break_even_price(t["price_response"], price).select("sku", "break_even_price"),
        judged,
    ]
    sheet = panel.select("sku").distinct()
    for finding in findings:
        sheet = sheet.join(finding, "sku", "left")
    sheet = stage.publish("decision_sheet", sheet.fillna(
        0, ["live_warehouses", "episodes_to_repeat", "episodes_to_drop"]))
    stage.publish("decision_sheet_csv", sheet, csv=True)
    return sheet
