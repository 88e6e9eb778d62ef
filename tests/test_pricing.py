"""Elasticity fits, price bands, candidate scoring, grids and recommendations."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandkit.operators import pricing

PANEL_SCHEMA = "sku string, week_start date, t int, units double, price double, list_price double, week_of_year int"


def _price_weeks(spark, prices, units, sku="P1"):
    start = dt.date(2024, 1, 1)
    rows = []
    for i, (p, u) in enumerate(zip(prices, units)):
        d = start + dt.timedelta(days=7 * i)
        rows.append((sku, d, i, float(u), float(p), float(p) * 1.1, d.isocalendar()[1]))
    return spark.createDataFrame(rows, PANEL_SCHEMA)


def _outlier_panel(spark):
    rng = np.random.default_rng(7)
    prices = list(np.linspace(45, 55, 39)) + [400.0]
    units = [10_000 / p * (1 + rng.uniform(-0.05, 0.05)) for p in prices]
    return _price_weeks(spark, prices, units)


def test_band_drops_the_outlier(spark):
    band = pricing.price_band(_outlier_panel(spark)).first()
    assert band["band_high"] < 100
    assert band["max_price"] == 400.0
    assert band["weeks"] == 40


def test_band_is_linear_interpolation(spark):
    panel = _price_weeks(spark, [1, 2, 3, 4, 5], [1] * 5)
    band = pricing.price_band(panel).first()
    assert band["band_low"] == pytest.approx(1.2)
    assert band["band_high"] == pytest.approx(4.8)


def _basis(spark, panel):
    fits = pricing.price_elasticity(panel)
    band = pricing.price_band(panel)
    rates = spark.createDataFrame([("P1", 0.25)], "sku string, margin_rate double")
    return pricing.scoring_basis(fits, band, panel, rates)


def test_out_of_band_price_is_refused(spark):
    basis = _basis(spark, _outlier_panel(spark))
    cands = spark.createDataFrame(
        [(1, "P1", 400.0), (2, "P1", 50.0), (3, "P1", None), (4, "P1", 0.0), (5, "NOPE", 50.0)],
        "candidate_id long, sku string, price double",
    )
    out = {r["candidate_id"]: r for r in pricing.score_candidates(cands, basis).collect()}
    assert out[1]["in_band"] is False and out[1]["units"] is None
    assert out[2]["in_band"] is True and out[2]["units"] > 0
    assert out[3]["in_band"] is False and out[4]["in_band"] is False
    assert out[5]["in_band"] is False and out[5]["revenue"] is None
    assert len(out) == 5


def test_grid_spans_the_band(spark):
    panel = _outlier_panel(spark)
    basis = _basis(spark, panel)
    band = pricing.price_band(panel).first()
    grid = pricing.price_response(basis).orderBy("point").collect()
    assert len(grid) == 60
    assert grid[0]["price"] == pytest.approx(round(band["band_low"], 2))
    assert grid[-1]["price"] == pytest.approx(round(band["band_high"], 2))
    assert all(g["price"] <= 100 for g in grid)


def test_exact_elasticity_is_recovered(spark):
    rng = np.random.default_rng(3)
    prices = rng.uniform(20, 80, 60)
    units = 1e6 * prices ** -2.0
    fit = pricing.price_elasticity(_price_weeks(spark, prices, units)).first()
    assert fit["status"] == "ok"
    assert fit["elasticity"] == pytest.approx(-2.0, abs=1e-8)
    assert fit["r_squared"] == pytest.approx(1.0, abs=1e-9)
    assert fit["weeks"] == 60


def test_noisy_elasticity_interval_covers_the_truth(spark):
    rng = np.random.default_rng(11)
    prices = rng.uniform(40, 60, 72)
    units = 5e8 * prices ** -3.0 * np.exp(rng.normal(0, 0.05, 72))
    fit = pricing.price_elasticity(_price_weeks(spark, prices, units)).first()
    assert fit["ci_low"] < -3.0 < fit["ci_high"]
    assert 0 <= fit["p_value"] < 0.001
    assert fit["ci_high"] - fit["ci_low"] == pytest.approx(2 * 1.959964 * fit["std_error"])


def test_degenerate_fits_give_status_rows(spark):
    flat = _price_weeks(spark, [10.0] * 20, [5.0 + i for i in range(20)], sku="FLAT")
    short = _price_weeks(spark, [10.0, 11.0, 12.0], [5.0, 4.0, 3.0], sku="SHORT")
    fits = {r["sku"]: r for r in pricing.price_elasticity(flat.unionByName(short)).collect()}
    assert fits["FLAT"]["status"] == "no_price_variation"
    assert fits["SHORT"]["status"] == "too_few_weeks"
    assert fits["SHORT"]["elasticity"] is None


def _grid(spark, rows, sku="P1"):
    data = [(sku, i, p, u, r, m) for i, (p, u, r, m) in enumerate(rows)]
    return spark.createDataFrame(data, "sku string, point int, price double, units double, revenue double, margin double")


def _fits(spark, e, sku="P1"):
    return spark.createDataFrame([(sku, e)], "sku string, elasticity double")


GRID = [(10.0, 10.0, 100.0, 10.0), (20.0, 4.5, 90.0, 40.0), (30.0, 5.0 / 3, 50.0, 42.0)]


def test_elastic_product_takes_the_margin_best_price(spark):
    rec = pricing.recommend_price(_grid(spark, GRID), _fits(spark, -4.734)).first()
    assert rec["rule"] == "margin_only"
    assert rec["recommended_price"] == 30.0
    assert rec["margin"] == 42.0


def test_inelastic_product_takes_the_balanced_price(spark):
    rec = pricing.recommend_price(_grid(spark, GRID), _fits(spark, -0.5)).first()
    assert rec["rule"] == "revenue_margin_balance"
    assert rec["recommended_price"] == 20.0
    assert rec["revenue_best_price"] == 10.0


def test_ties_go_to_the_lowest_price(spark):
    tied = [(10.0, 10.0, 100.0, 10.0), (20.0, 5.0, 100.0, 40.0), (30.0, 3.0, 90.0, 40.0)]
    rec = pricing.recommend_price(_grid(spark, tied), _fits(spark, -2.0)).first()
    assert rec["revenue_best_price"] == 10.0
    assert rec["margin_best_price"] == 20.0


def test_break_even_price_and_weeks_below(spark):
    grid = _grid(spark, [(10.0, 1.0, 10.0, -5.0), (20.0, 1.0, 20.0, 0.0), (30.0, 1.0, 30.0, 3.0)])
    panel = _price_weeks(spark, [15.0, 25.0, 35.0, 29.0], [1, 1, 1, 1])
    out = pricing.break_even_price(grid, panel).first()
    assert out["break_even_price"] == 30.0
    assert out["weeks_below"] == 3 and out["weeks"] == 4
    assert out["share_below"] == pytest.approx(0.75)


def test_no_profitable_price_gives_null_break_even(spark):
    grid = _grid(spark, [(10.0, 1.0, 10.0, -5.0), (20.0, 1.0, 20.0, -1.0)])
    panel = _price_weeks(spark, [15.0], [1])
    out = pricing.break_even_price(grid, panel).first()
    assert out["break_even_price"] is None
    rec = pricing.recommend_price(grid, _fits(spark, -2.0)).first()
    assert rec["has_profitable_price"] is False


def test_scoring_matches_closed_form(spark):
    panel = _outlier_panel(spark)
    basis = _basis(spark, panel).first()
    cands = spark.createDataFrame([(1, "P1", 50.0)], "candidate_id long, sku string, price double")
    basis_df = _basis(spark, panel)
    row = pricing.score_candidates(cands, basis_df).first()
    expect = math.exp(basis["mean_log_units"] + basis["elasticity"] * (math.log(50.0) - basis["mean_log_price"]))
    assert row["units"] == pytest.approx(expect)
    assert row["margin"] == pytest.approx((50.0 - basis["unit_cost"]) * expect)


def test_seven_weeks_is_the_first_fitted_length(spark):
    six = _price_weeks(spark, [10, 11, 12, 13, 14, 15], [9, 8, 7, 6, 5, 4], sku="SIX")
    seven = _price_weeks(spark, [10, 11, 12, 13, 14, 15, 16], [9, 8, 7, 6, 5, 4, 3], sku="SEVEN")
    fits = {r["sku"]: r for r in pricing.price_elasticity(six.unionByName(seven)).collect()}
    assert fits["SIX"]["status"] == "too_few_weeks"
    assert fits["SEVEN"]["status"] == "ok" and fits["SEVEN"]["elasticity"] is not None
