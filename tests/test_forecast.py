"""Closed-form and fitted forecasts, origins, metrics and selection.

Spark results are checked against plain NumPy versions of the same rules,
written here independently of the library.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandkit.operators import forecast, panels
from demandkit.plans import jobs
from demandkit.plans.tables import SellInData

ARRAYS_SCHEMA = "sku string, n_weeks int, last_week date, y array<double>, w array<int>"


def _arrays(spark, series: dict):
    rows = []
    for sku, y in series.items():
        w = [((i % 52) + 1) for i in range(len(y))]
        rows.append((sku, len(y), dt.date(2025, 1, 6), [float(v) for v in y], w))
    return spark.createDataFrame(rows, ARRAYS_SCHEMA)


def test_rolling_origins(spark):
    arrays = _arrays(spark, {"A": range(72), "B": range(35)})
    got = [(r["sku"], r["train_length"], r["origin_rank"])
           for r in forecast.rolling_origins(arrays).orderBy("sku", "train_length").collect()]
    assert got == [("A", 48, 0), ("A", 51, 1), ("A", 54, 2), ("A", 57, 3), ("A", 60, 4)]


def test_damped_drift_case(spark):
    train = forecast.training_sets(_arrays(spark, {"A": range(1, 13)}))
    fc = forecast.closed_form_forecasts(train, models=("damped_drift",)).orderBy("h").collect()
    assert fc[0]["forecast"] == pytest.approx(11.35)
    assert fc[1]["forecast"] == pytest.approx(12.0725)


def test_metrics_case(spark):
    arrays = _arrays(spark, {"A": [1, 3, 5, 10, 20]})
    fc = spark.createDataFrame(
        [("A", 3, "m", 1, 12.0), ("A", 3, "m", 2, 16.0)],
        "sku string, train_length int, model string, h int, forecast double",
    )
    m = forecast.backtest_metrics(fc, arrays, horizon=2).first()
    assert m["mae"] == 3.0 and m["rmse"] == 3.2 and m["wape"] == 0.2
    assert m["bias"] == -0.0667 and m["mase"] == 1.5


def _np_closed_form(y, h, season=52, window=4, phi=0.85):
    y = np.asarray(y, float)
    n = len(y)
    ma = y[-window:].mean()
    out = {"naive": y[-1], "moving_average": ma}
    out["seasonal_naive"] = y[n - season + (h - 1) % season] if n >= season else ma
    if n < 2 * window + 1:
        out["damped_drift"] = ma
    else:
        level, prev = ma, y[-2 * window:-window].mean()
        slope = (level - prev) / window
        out["damped_drift"] = max(0.0, level + slope * sum(phi ** i for i in range(1, h + 1)))
    return out


def _np_ridge(y, w, horizon, alpha=1.0):
    w = np.asarray(w, float)
    def feats(v):
        cols = [(v - w[0]) / 52]
        for k in (1, 2):
            cols += [np.sin(2 * np.pi * k * v / 52), np.cos(2 * np.pi * k * v / 52)]
        return np.column_stack(cols)
    X = np.column_stack([np.ones(len(w)), feats(w)])
    # Penalise every coefficient but the intercept by appending sqrt(alpha) rows.
    pen = np.column_stack([np.zeros(5), math.sqrt(alpha) * np.eye(5)])
    A = np.vstack([X, pen])
    b = np.concatenate([np.log1p(np.asarray(y, float)), np.zeros(5)])
    coef = np.linalg.lstsq(A, b, rcond=None)[0]
    fw = w[-1] + np.arange(1, horizon + 1)
    pred = np.column_stack([np.ones(horizon), feats(fw)]) @ coef
    return np.maximum(0.0, np.expm1(pred))


def test_closed_forms_and_ridge_match_numpy(spark):
    rng = np.random.default_rng(1)
    series = {f"S{i}": list(rng.integers(0, 500, n).astype(float)) for i, n in enumerate((5, 9, 30, 52, 60, 75))}
    arrays = _arrays(spark, series)
    train = forecast.training_sets(arrays)
    got = forecast.model_forecasts(train, forecast.DETERMINISTIC_MODELS).collect()
    assert len(got) == len(series) * 12 * 5
    for r in got:
        y = series[r["sku"]]
        if r["model"] == "harmonic_ridge":
            w = [((i % 52) + 1) for i in range(len(y))]
            want = _np_ridge(y, w, 12)[r["h"] - 1]
        else:
            want = _np_closed_form(y, r["h"])[r["model"]]
        assert r["forecast"] == pytest.approx(want, rel=1e-9, abs=1e-9), (r["sku"], r["model"], r["h"])


def test_backtest_never_sees_the_future(spark):
    rng = np.random.default_rng(2)
    y = list(rng.integers(50, 150, 72).astype(float))
    changed = y[:48] + [v * 10 for v in y[48:]]
    a = _arrays(spark, {"A": y})
    b = _arrays(spark, {"A": changed})
    origins = spark.createDataFrame([("A", 0, 48, 72)], "sku string, origin_rank int, train_length int, n_weeks int")

    def fc(arrays):
        train = forecast.training_sets(arrays, origins, include_full=False)
        return sorted((r["model"], r["h"], r["forecast"]) for r in
                      forecast.model_forecasts(train, forecast.ALL_MODELS).collect())

    assert fc(a) == fc(b)


def test_ets_is_deterministic_and_falls_back(spark):
    rng = np.random.default_rng(4)
    series = {f"S{i}": list(100 + np.cumsum(rng.normal(0, 5, 40))) for i in range(6)}
    series["SHORT"] = [5.0, 7.0, 9.0]
    train = forecast.training_sets(_arrays(spark, series))
    one = sorted(tuple(r) for r in forecast.fitted_forecasts(train.repartition(1), ("ets",)).collect())
    many = sorted(tuple(r) for r in forecast.fitted_forecasts(train.repartition(5), ("ets",)).collect())
    assert one == many
    short = [r for r in one if r[0] == "SHORT"]
    assert all(r[4] == pytest.approx(7.0) for r in short)


def test_ets_follows_a_constant_series(spark):
    train = forecast.training_sets(_arrays(spark, {"C": [40.0] * 30}))
    rows = forecast.fitted_forecasts(train, ("ets",)).collect()
    assert all(r["forecast"] == pytest.approx(40.0, abs=1e-6) for r in rows)


def test_ensemble_is_the_member_mean(spark):
    rng = np.random.default_rng(9)
    train = forecast.training_sets(_arrays(spark, {"A": list(rng.integers(10, 90, 40).astype(float))}))
    fc = forecast.model_forecasts(train, ("moving_average", "damped_drift", "ets", "ensemble"))
    wide = fc.groupBy("h").pivot("model").agg(F.first("forecast")).collect()
    for r in wide:
        assert r["ensemble"] == pytest.approx((r["moving_average"] + r["damped_drift"] + r["ets"]) / 3)


def test_backtest_matches_brute_force(spark, sf001):
    series = SellInData(spark, sf001).series.toPandas().sort_values(["sku", "position"])
    got = {(r["sku"], r["model"], r["train_length"]): r for r in jobs.backtest(spark, sf001).collect()}
    expected = 0
    for sku, g in series.groupby("sku"):
        y = g["units"].to_numpy(float)
        w = g["week_of_year"].to_numpy(int)
        n = len(y)
        for i in range(5):
            L = n - 12 - 3 * i
            if L < 24:
                continue
            actual = y[L:L + 12]
            for model in forecast.DETERMINISTIC_MODELS:
                if model == "harmonic_ridge":
                    pred = _np_ridge(y[:L], w[:L], 12)
                else:
                    pred = np.array([_np_closed_form(y[:L], h)[model] for h in range(1, 13)])
                e = pred - actual
                row = got[(sku, model, L)]
                expected += 1
                assert row["mae"] == pytest.approx(round(np.abs(e).mean(), 1), abs=0.051)
                assert row["wape"] == pytest.approx(np.abs(e).sum() / np.abs(actual).sum(), abs=6e-5)
                scale = np.abs(np.diff(y[:L])).mean()
                assert row["mase"] == pytest.approx(np.abs(e).mean() / scale, abs=6e-4)
    assert expected == len(got) > 0


def test_forward_forecast_uses_the_selected_model(spark, sf001):
    sel = {r["sku"]: r["model"] for r in jobs.model_selection(spark, sf001).collect()}
    fwd = jobs.forward_forecast(spark, sf001).collect()
    assert {r["sku"] for r in fwd} == set(sel)
    for r in fwd:
        assert r["model"] == sel[r["sku"]]
        assert r["units"] >= 0 and r["units"] == round(r["units"])
    assert len(fwd) == 12 * len(sel)
