"""Calendar-complete series and the checks of the forecasting set-up, on hand-built series."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from demandkit.functions.stats import harmonic_ridge_forecast
from demandkit.operators import forecast, forecast_checks, panels, uplift
from tests.frames import flagged, monday

SERIES = ("sku string, week_start date, position int, units double, avg_net_price double, promo_share double, "
          "discount_depth double, week_of_year int")


def series(spark, weeks: dict, start=dt.date(2024, 3, 4)):
    """Complete weeks from {sku: {calendar week: (units, promoted share)}}."""
    rows = []
    for sku, sold in weeks.items():
        for position, (week, (units, share)) in enumerate(sorted(sold.items())):
            day = monday(week, start)
            rows.append((sku, day, position, float(units), 9.0, float(share), 0.1, day.isocalendar()[1]))
    return spark.createDataFrame(rows, SERIES)


def test_empty_weeks_come_back_as_zeros_and_end_runs(spark):
    sold = {week: (10 + week, 0.9) for week in range(9) if week not in (4, 5)}
    gappy = series(spark, {"P": sold, "Q": {week: (5, 0.0) for week in range(2, 6)}})
    rows = sorted(panels.calendar_series(gappy).collect())
    p = [r for r in rows if r["sku"] == "P"]
    assert [(r["week_start"], r["position"]) for r in p] == [(monday(i, dt.date(2024, 3, 4)), i) for i in range(9)]
    assert [r["units"] for r in p] == [10, 11, 12, 13, 0, 0, 16, 17, 18]
    assert [r["position"] for r in p if r["is_filled"]] == [4, 5]
    assert p[4]["promo_share"] is None and p[4]["avg_net_price"] is None and p[4]["week_of_year"] == 14
    assert len(rows) - len(p) == 4 and not any(r["is_filled"] for r in rows if r["sku"] == "Q")
    # Over rows the promotion is one run of seven weeks; over calendar weeks it stops in between.
    assert [e["n_weeks"] for e in uplift.promo_episodes(gappy).collect()] == [7]
    runs = uplift.promo_episodes(panels.calendar_series(gappy)).orderBy("start_week").collect()
    assert [(e["start_index"], e["n_weeks"]) for e in runs] == [(0, 4), (6, 3)]


def test_lags_count_calendar_weeks(spark):
    sold = {week: (week, 0.0) for week in range(70) if week != 60}
    for build, last_year in ((lambda s: s, 17), (panels.calendar_series, 18)):
        arrays = forecast.series_arrays(build(series(spark, {"P": sold})))
        train = forecast.training_sets(arrays)
        first = forecast.closed_form_forecasts(train, 1, ["seasonal_naive"]).first()
        assert first["forecast"] == last_year


def test_short_series_are_reported_as_fallbacks(spark):
    data = series(spark, {"short": {w: (10 * w, 0) for w in range(5)}, "long": {w: (w % 7, 0) for w in range(40)}})
    arrays = forecast.series_arrays(data)
    train = forecast.training_sets(arrays, forecast.rolling_origins(arrays))
    got = forecast.forecast_fallbacks(forecast.fitted_forecasts(train), arrays).collect()
    assert {(r["sku"], r["train_length"], r["is_full_history"], r["used_fallback"]) for r in got} == {
        ("short", 5, True, True), ("long", 40, True, False), ("long", 28, False, False), ("long", 25, False, False)}
    assert next(r for r in got if r["sku"] == "short")["forecast_units"] == 25.0


def _backtest(spark, data):
    arrays = forecast.series_arrays(data)
    origins = forecast.rolling_origins(arrays)
    train = forecast.training_sets(arrays, origins, include_full=False)
    board = forecast.model_leaderboard(forecast.backtest_metrics(
        forecast.model_forecasts(train, forecast.DETERMINISTIC_MODELS), arrays))
    return arrays, origins, board, forecast.model_selection(board)


def test_rising_trend_follows_the_calendar(spark):
    draw = random.Random(6)
    sold = {week: (100 + 3 * week + draw.randint(0, 20), 0) for week in range(75) if week != 30}
    data = series(spark, {"P": sold})
    arrays, origins, board, chosen = _backtest(spark, data)
    row = forecast_checks.ridge_trend_check(board, chosen, arrays, origins).first()
    y, t = np.array([sold[w][0] for w in sorted(sold)], float), np.array(sorted(sold), float)
    w = np.array([monday(i, dt.date(2024, 3, 4)).isocalendar()[1] for i in sorted(sold)])
    errors = []
    for origin in origins.collect():
        n = origin["train_length"]
        features = lambda trend, week: np.column_stack(
            [trend / 52] + [f(2 * np.pi * k * week / 52) for k in (1, 2) for f in (np.sin, np.cos)])
        x, z = features(t[:n], w[:n].astype(float)), np.log1p(y[:n])
        ahead = np.arange(1, 13)
        beta = np.linalg.solve((x - x.mean(0)).T @ (x - x.mean(0)) + np.eye(5), (x - x.mean(0)).T @ (z - z.mean()))
        got = np.maximum(0, np.expm1(z.mean() + (features(t[n - 1] + ahead, w[n - 1] + ahead) - x.mean(0)) @ beta))
        errors.append(round(np.abs(got - y[n:n + 12]).sum() / y[n:n + 12].sum(), 4))
    assert row["rising_wape"] == pytest.approx(np.mean(errors), abs=2e-4)
    assert row["better"] == ("rising" if row["rising_wape"] < row["restarting_wape"] else "restarting")


def test_trends_agree_within_one_year():
    y, w = np.arange(30) % 9 + 5.0, np.arange(3, 33)
    same = harmonic_ridge_forecast(y, w, 12, week_index=np.arange(30))
    assert same == pytest.approx(harmonic_ridge_forecast(y, w, 12))


def test_known_promotions_move_the_average(spark):
    # Made-up product: 100 units a week, 300 when promoted, in the weeks 6, 7 and 8 of every ten.
    sold = {w: ((300, 0.9) if w % 10 in (6, 7, 8) else (100, 0.0)) for w in range(60)}
    data = series(spark, {"P": sold, "plain": {w: (50 + w % 3, 0) for w in range(60)}})
    arrays, origins, board, chosen = _backtest(spark, data)
    got = {r["sku"]: r for r in forecast_checks.promo_plan_value(board, chosen, data, arrays, origins).collect()}
    assert got["P"]["aware_wape"] == 0.0 and got["P"]["blind_wape"] > 0.3 and got["P"]["is_worthwhile"]
    assert got["plain"]["aware_wape"] == got["plain"]["blind_wape"]


def test_training_sees_only_lines_received_in_time(spark):
    first = dt.date(2024, 3, 4)
    rows = []
    for week in range(40):
        day = monday(week, first)
        at = lambda days, hour=12: dt.datetime.combine(day + dt.timedelta(days=days), dt.time(hour))
        rows.append(dict(sku="P", sale_date=day, qty=10.0, net=10.0, received_at=at(1)))
        rows.append(dict(sku="late", sale_date=day, qty=6.0, net=6.0, received_at=at(7, 23)))
        rows.append(dict(sku="late", sale_date=day, qty=4.0, net=4.0, received_at=at(8, 0)))
    lines = flagged(spark, rows)
    data = series(spark, {sku: {w: (10, 0) for w in range(40)} for sku in ("P", "late")})
    arrays, origins, board, _ = _backtest(spark, data)
    received = forecast_checks.receipts(lines)
    known = {(r["sku"], r["train_length"]): r["y"] for r in
             forecast_checks.as_known_training_sets(received, data, arrays, origins).collect()}
    # Of the last training week, what came on the first forecast day counts and what came a day later doesn't.
    assert known["late", 28] == [10.0] * 27 + [6.0] and known["P", 28] == [10.0] * 28
    got = forecast_checks.as_known_backtest(board, received, data, arrays, origins).collect()
    assert all((r["wape"] == r["as_known_wape"]) for r in got if r["sku"] == "P")
    naive = next(r for r in got if r["sku"] == "late" and r["model"] == "naive")
    assert (naive["wape"], naive["as_known_wape"]) == (0.0, 0.4)
