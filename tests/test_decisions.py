"""Hand-worked cases of forecast ranges, seasonality, allocation backtests, proposals and displaced demand."""

from __future__ import annotations

import datetime as dt

import pytest

from demandkit.operators import allocation_check, audit, forecast, naming, panels, pricing, uplift
from tests.frames import collect_dicts, flagged, lines, monday


def _series(spark, units: dict[str, list[float]], promo: dict | None = None):
    rows = [
        (sku, monday(i, dt.date(2023, 1, 2)), i, float(u), (promo or {}).get((sku, i), 0.0), i % 52 + 1)
        for sku, values in units.items() for i, u in enumerate(values)
    ]
    return spark.createDataFrame(
        rows, "sku string, week_start date, position int, units double, promo_share double, week_of_year int")


def test_forecast_range_pools_past_misses_and_stops_at_zero(spark):
    forward = spark.createDataFrame([("P", monday(0), 5.0), ("P", monday(1), 50.0)], "sku string, week_start date, units double")
    misses = spark.createDataFrame([("P", float(m)) for m in range(-10, 11, 2)], "sku string, miss double")
    got = collect_dicts(forecast.forecast_intervals(forward, misses), ["week_start"])
    assert [(r["lower"], r["upper"], r["misses"]) for r in got] == [(0.0, 13.0, 11), (42.0, 58.0, 11)]


def test_misses_are_actual_minus_the_chosen_models_forecast(spark):
    arrays = forecast.series_arrays(_series(spark, {"P": [1, 2, 3, 10]}))
    forecasts = spark.createDataFrame(
        [("P", 3, "naive", 1, 3.0), ("P", 3, "other", 1, 9.0)],
        "sku string, train_length int, model string, h int, forecast double")
    chosen = spark.createDataFrame([("P", "naive")], "sku string, model string")
    assert [r["miss"] for r in forecast.chosen_misses(forecasts, chosen, arrays).collect()] == [7.0]


def test_seasonality_of_a_repeating_and_a_constant_series(spark):
    year = [float(i) for i in range(52)]
    series = _series(spark, {"P": year + year, "FLAT": [5.0] * 60, "SHORT": [1.0, 2.0]})
    board = spark.createDataFrame(
        [("P", "seasonal_naive", 0.1), ("P", "moving_average", 0.2)], "sku string, model string, wape double")
    misses = spark.createDataFrame([("P", 60, 1, 3.0)], "sku string, train_length int, h int, miss double")
    got = {r["sku"]: r for r in collect_dicts(
        forecast.seasonality_check(series, board, misses, forecast.series_arrays(series)))}
    # Both years are alike, so half of all squared deviations pair up; repeating last year never errs.
    assert got["P"]["autocorrelation_52"] == pytest.approx(0.5)
    assert got["P"]["is_exploitable"] is True and got["P"]["seasonal_mase"] is None
    assert got["FLAT"]["autocorrelation_52"] is None and got["SHORT"]["autocorrelation_52"] is None


def test_allocation_backtest_of_two_steady_centres_and_a_closed_one(spark):
    rows = []
    for i in range(40):
        day = monday(i, dt.date(2024, 1, 1))
        rows += [dict(sale_date=day, warehouse="A", qty=30.0, net=30.0), dict(sale_date=day, warehouse="B", qty=10.0, net=10.0)]
        if i < 5:
            rows.append(dict(sale_date=day, warehouse="CLOSED", qty=8.0, net=8.0))
    data = flagged(spark, rows)
    series = panels.complete_series(panels.weekly_panel(data))
    arrays = forecast.series_arrays(series)
    chosen = spark.createDataFrame([("P1", "naive")], "sku string, model string")
    got = collect_dicts(allocation_check.allocation_backtest(
        allocation_check.daily_demand(data), series, arrays, forecast.rolling_origins(arrays), chosen))
    assert got == [{
        "sku": "P1", "model": "naive", "pairs": 3, "actual_units": 480.0, "top_down_units": 480.0,
        "bottom_up_units": 480.0, "top_down_wape": 0.0, "bottom_up_wape": 0.0, "better": "top_down"}]


def test_proposals_are_refused_for_the_first_reason_and_the_best_is_named(spark):
    basis = spark.createDataFrame(
        [("P", -2.0, 3.0, 2.0, 5.0, 10.0, 0.25, 4.0), ("NORATE", -2.0, 3.0, 2.0, 5.0, 10.0, None, None)],
        "sku string, elasticity double, mean_log_units double, mean_log_price double, band_low double, "
        "band_high double, margin_rate double, unit_cost double")
    candidates = spark.createDataFrame(
        [(1, "P", None), (2, "P", 4.0), (3, "P", 11.0), (4, "P", 8.0), (5, "P", 8.0), (6, "P", 5.0),
         (7, "NEW", 5.0), (8, "NORATE", 6.0)], "candidate_id long, sku string, price double")
    judged = pricing.judge_proposals(candidates, basis)
    refused = pricing.refused_proposals(judged)
    assert {r["candidate_id"]: r["reason"] for r in refused.collect()} == {
        1: "no_price", 2: "below_band", 3: "above_band", 7: "no_fit", 8: "no_rate"}
    best = {r["sku"]: r for r in collect_dicts(pricing.best_proposals(judged))}
    # With elasticity -2 the margin is greatest at twice the unit cost.
    assert (best["P"]["proposals"], best["P"]["refused"], best["P"]["candidate_id"]) == (6, 3, 4)
    assert best["NEW"]["candidate_id"] is None and best["NEW"]["refused"] == 1
    with pytest.raises(pricing.RefusedPriceError) as error:
        pricing.check_proposals(refused)
    assert error.value.candidate_ids == [1, 2, 3, 7, 8]


def test_displaced_units_compare_the_category_with_the_rest(spark):
    promo = {("P", i): 0.9 for i in (6, 7, 8)}
    series = _series(spark, {
        "P": [10] * 6 + [50] * 3 + [10], "SIBLING": [20] * 6 + [12] * 3 + [20],
        "OTHER": [10] * 6 + [9] * 3 + [10], "NAMELESS": [10] * 6 + [9] * 3 + [10]}, promo)
    series = series.selectExpr("*", "0.0D AS discount_depth")
    episodes = uplift.promo_episodes(series)
    gains = episodes.selectExpr("sku", "start_week", "n_weeks", "100.0D AS net_uplift")
    categories = spark.createDataFrame([("P", "C"), ("SIBLING", "C"), ("OTHER", "D")], "sku string, category string")
    got, = collect_dicts(uplift.promo_cannibalisation(gains, episodes, series, categories))
    assert (got["siblings"], got["outsiders"], got["market"]) == (1, 2, 0.9)
    assert got["sibling_expected"] == pytest.approx(54.0) and got["sibling_observed"] == 36.0
    assert got["uplift_after_displacement"] == pytest.approx(82.0)


def test_fit_status_names_why_effects_are_missing(spark):
    weeks = [(sku, monday(i), float(i), i) for sku in ("OK", "TWINS", "FEW", "NONE") for i in range(4 if sku == "FEW" else 12)]
    panel = spark.createDataFrame(weeks, "sku string, week_start date, units double, week_index int")
    on = {("OK", "A"): {1, 4, 5}, ("OK", "RARE"): {2}, ("TWINS", "A"): {1, 4, 5}, ("TWINS", "B"): {1, 4, 5},
          ("FEW", "A"): {0, 1, 3}, ("FEW", "B"): {0, 2, 3}}
    shares = spark.createDataFrame(
        [(sku, monday(i), promo, 0.4 if i in active else 0.0)
         for (sku, promo), active in on.items() for i in range(4 if sku == "FEW" else 12)],
        "sku string, week_start date, promo_id string, share double")
    got = {r["sku"]: (r["promotions"], r["eligible"], r["parameters"], r["status"])
           for r in uplift.promo_effect_fit_status(shares, panel).collect()}
    assert got == {"OK": (2, 1, 3, "ok"), "TWINS": (2, 2, 4, "rank_deficient"),
                   "FEW": (2, 2, 4, "too_few_weeks"), "NONE": (0, 0, 2, "no_eligible_promotion")}


def test_renaming_is_told_from_spelling(spark):
    day = monday(0)
    data = lines(spark, [
        dict(sale_date=day, qty=1.0, net=1.0, client_id="01", client_name=name, sku_name=product, warehouse=centre)
        for name, product, centre in [
            ("Café  Sol", "Old", "North"), ("café sol ", "New", "NORTH "), ("café sol ", "New", "North")]])
    got = {r["entity_type"]: r for r in collect_dicts(naming.entity_name_variants(data))}
    assert (got["client"]["canonical_name"], got["client"]["variant_rows"], got["client"]["is_cosmetic"]) == ("café sol ", 1, True)
    assert got["product"]["is_cosmetic"] is False
    assert (got["warehouse"]["entity_id"], got["warehouse"]["spellings"]) == ("north", 2)


def test_bundle_agrees_where_its_lines_do_not(spark):
    day = monday(0)
    row = dict(sale_date=day, qty=1.0, promo_id="A", discount=0.25)
    data = lines(spark, [
        dict(row, ticket_id="1", gross=100.0, net=100.0), dict(row, ticket_id="1", gross=100.0, net=50.0),
        dict(row, ticket_id="2", gross=-40.0, net=-30.0), dict(row, ticket_id="3", gross=10.0, net=5.0, discount=None)])
    got = {r["level"]: (r["units"], r["match_pct"]) for r in audit.bundle_discount_reconciliation(data).collect()}
    assert got == {"line": (3, pytest.approx(100 / 3)), "bundle": (3, pytest.approx(200 / 3)), "multi_line_bundle": (1, 100.0)}


def test_leaderboard_ranks_by_mean_error_and_scores_against_the_best_baseline(spark):
    scores = spark.createDataFrame(
        [("P", "naive", 24, 0.4), ("P", "naive", 27, 0.2), ("P", "damped_drift", 24, 0.1), ("P", "damped_drift", 27, 0.2)],
        "sku string, model string, train_length int, wape double")
    scores = scores.selectExpr("*", "1.0D AS mae", "1.0D AS rmse", "0.0D AS bias", "1.0D AS mase")
    got = {r["model"]: (r["origins"], r["wape"], r["skill"], r["rank"]) for r in forecast.model_leaderboard(scores).collect()}
    assert got == {"damped_drift": (2, 0.15, 0.5, 1), "naive": (2, 0.3, 1.0, 2)}


def test_holdout_shows_the_chosen_model_beside_actuals(spark):
    series = _series(spark, {"P": range(36)})
    arrays = forecast.series_arrays(series)
    origins = forecast.rolling_origins(arrays)
    made = forecast.model_forecasts(forecast.training_sets(arrays, origins, include_full=False), forecast.CLOSED_FORM_MODELS)
    chosen = spark.createDataFrame([("P", "naive")], "sku string, model string")
    got = collect_dicts(forecast.holdout_forecast(made, arrays, series, origins, chosen), ["h"])
    # 24 training weeks end at 23 units; the last four average 21.5.
    assert [r["actual"] for r in got] == [float(u) for u in range(24, 36)]
    assert {(r["chosen"], r["moving_average"]) for r in got} == {(23.0, 21.5)}


def test_forecast_totals_span_the_horizon(spark):
    forward = spark.createDataFrame([("P", monday(i), 10.0 * i) for i in range(3)], "sku string, week_start date, units double")
    got, = collect_dicts(forecast.forecast_totals(forward))
    assert got == {"sku": "P", "first_week": monday(0), "last_week": monday(2), "weeks": 3, "horizon_units": 30.0}


def test_an_effect_holds_when_it_keeps_half_of_its_uncontrolled_size(spark):
    fits = spark.createDataFrame(
        [("HOLDS", 60.0, 0.01, 100.0), ("SHRINKS", 40.0, 0.01, 100.0), ("WEAK", 90.0, 0.2, 100.0)],
        "promo_id string, coefficient double, p_value double, single_coefficient double",
    ).selectExpr("'P' AS sku", "*", "0.01D AS single_p_value")
    assert {r["promo_id"]: r["holds"] for r in uplift.promo_effect_robustness(fits).collect()} == {
        "HOLDS": True, "SHRINKS": False, "WEAK": False}
