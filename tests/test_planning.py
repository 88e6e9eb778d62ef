"""Repeated deliveries, plan review, replenishment, offers and discount readings, by hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from demandkit.operators import audit, cleaning, deliveries, planning, uplift
from tests.frames import flagged, lines, monday


def test_repeats_are_flagged_and_none_is_deleted(spark):
    early, later = dt.datetime(2025, 1, 8), dt.datetime(2025, 1, 9)
    sale = dict(sale_date=monday(0), qty=5.0, net=50.0, received_at=early)
    rows = [sale, sale | {"received_at": later}, sale | {"received_at": early, "basket": None}, sale | {"qty": 4.0},
            dict(sale_date=monday(1), qty=2.0, net=9.0, received_at=early), dict(sale_date=monday(1), qty=2.0, net=9.0, received_at=early)]
    marked = deliveries.flag_repeats(lines(spark, rows))
    assert marked.count() == len(rows)
    assert [(r["received_at"], r["qty"]) for r in marked.filter("is_repeat").orderBy("received_at").collect()] == [
        (early, 2.0), (later, 5.0)]
    weeks = deliveries.repeats_by_week(cleaning.flag_records(marked)).orderBy("week_start").collect()
    assert [tuple(r)[2:] for r in weeks] == [(19.0, 1, 5.0, 50.0, 14.0), (4.0, 1, 2.0, 9.0, 2.0)]
    log = deliveries.repeat_log(marked).first()
    assert (log["rows"], log["units"]) == (2, 7.0)
    # Delivering everything again changes the units but not those counted once.
    twice = deliveries.flag_repeats(lines(spark, rows + rows))
    again = deliveries.repeats_by_week(cleaning.flag_records(twice)).orderBy("week_start").collect()
    assert [(r["units"], r["units_once"]) for r in again] == [(38.0, 14.0), (8.0, 2.0)]


def test_plan_review_names_the_first_problem(spark):
    week = lambda i: monday(i)
    plan = spark.createDataFrame(
        [(week(0), "A", 50.0), (week(1), "A", 9.0), (week(2), "A", 91.0), (week(3), "A", None), (week(4), "A", 0.0),
         (week(0), "dead", None), (week(0), "never", 5.0), (week(0), "new", 5.0)],
        "week_start date, sku string, units double")
    intervals = spark.createDataFrame(
        [(sku, week(i), 50.0, 10.0, 90.0) for sku in ("A", "B") for i in (-1, 0, 1, 2, 3, 5)],
        "sku string, week_start date, units double, lower double, upper double")
    shares = spark.createDataFrame([("A", "W", True), ("new", "W", True), ("B", "W", True), ("dead", "W", False)],
                                   "sku string, warehouse string, is_live boolean")
    got = {(r["sku"], r["week_start"]): r["status"] for r in planning.review_plan(plan, intervals, shares).collect()}
    assert got == {
        ("A", week(0)): "ok", ("A", week(1)): "too_low", ("A", week(2)): "too_high", ("A", week(3)): "blank",
        ("A", week(4)): "no_forecast", ("dead", week(0)): "no_live_warehouse", ("never", week(0)): "no_live_warehouse",
        ("new", week(0)): "no_forecast", **{("B", week(i)): "not_planned" for i in (0, 1, 2, 3)}}


def test_safety_stock_covers_past_misses(spark):
    allocated = spark.createDataFrame(
        [(monday(0), "P", w, 100.0, share) for w, share in (("W1", 0.5), ("W2", 0.3), ("new", 0.2))],
        "week_start date, sku string, warehouse string, units double, share double")
    misses = spark.createDataFrame([("P", "W1", float(i)) for i in range(-10, 11)] + [("P", "W2", -40.0)] * 3,
                                   "sku string, warehouse string, miss double")
    need = lambda level: {r["warehouse"]: tuple(r)[3:] for r in planning.replenishment(allocated, misses, level).collect()}
    assert need(0.95) == {"W1": (50.0, 9.0, 59.0), "W2": (30.0, -40.0, 0.0), "new": (20.0, 0.0, 20.0)}
    assert need(0.5)["W1"] == (50.0, 0.0, 50.0)


def test_misses_use_shares_of_their_own_origin(spark):
    weeks = range(4)
    daily = spark.createDataFrame(
        [("P", w, monday(i), float(q[i])) for w, q in (("W1", (60, 60, 30, 80)), ("W2", (20, 20, 90, 40))) for i in weeks],
        "sku string, warehouse string, sale_date date, qty double")
    series = spark.createDataFrame([("P", monday(i), i) for i in weeks], "sku string, week_start date, position int")
    arrays = spark.createDataFrame([("P", [1, 2, 3, 4], 4, monday(3))], "sku string, w array<int>, n_weeks int, last_week date")
    origins = spark.createDataFrame([("P", 2), ("P", 3)], "sku string, train_length int")
    forecasts = spark.createDataFrame(
        [("P", n, model, 1, f) for n in (2, 3, 4) for model, f in (("naive", 100.0), ("other", 7.0))],
        "sku string, train_length int, model string, h int, forecast double")
    chosen = spark.createDataFrame([("P", "naive")], "sku string, model string")
    got = {(r["warehouse"], r["train_length"]): r["miss"] for r in
           planning.pair_misses(daily, series, arrays, origins, forecasts, chosen).collect()}
    # Shares are 120:40 at the first origin and 150:130 at the second.
    assert got == {("W1", 2): 30 - 75.0, ("W2", 2): 90 - 25.0, ("W1", 3): pytest.approx(80 - 100 * 150 / 280, abs=1e-4),
                   ("W2", 3): pytest.approx(40 - 100 * 130 / 280, abs=1e-4)}


def test_offers_are_judged_by_their_own_extra_units(spark):
    sale = dict(sku="P", sale_date=monday(0), promo_id="A", qty=10.0, net=80.0, gross=100.0)
    rows = [sale, sale | {"qty": 5.0, "net": 0.0, "gross": 50.0}, sale | {"gross": None}, sale | {"promo_id": "B"}, sale | {"promo_id": "C"}]
    frame = lambda rows, schema: spark.createDataFrame(rows, f"promo_id string, sku string, {schema}")
    promos = "ABC"
    result = uplift.promo_offers(
        flagged(spark, rows), frame([(p, "P", 25.0) for p in promos], "units double"),
        frame([(p, "P", s) for p in promos for s in (0.5, 0.25)], "share double"),
        frame([("A", "P", 80.0), ("B", "P", 4.0)], "coefficient double"),
        spark.createDataFrame([("P", "ok")], "sku string, status string"),
        frame([("A", "P", True), ("B", "P", False)], "holds boolean"),
        spark.createDataFrame([("P", 0.25)], "sku string, margin_rate double"))
    got = {r["promo_id"]: tuple(r)[3:] for r in result.collect()}
    # A: 80 x 0.75 = 60 extra units at a list margin of 10 x 0.2 = 2, less a discount of 20 + 50.
    assert got["A"] == (60.0, 70.0, 2.0, 50.0, "repeat")
    assert got["B"] == (3.0, 20.0, 2.0, -14.0, "unproven")
    assert got["C"] == (None, 20.0, 2.0, None, "unproven")


def test_lines_without_list_amount_match_no_reading(spark):
    rows = [dict(sale_date=monday(0), qty=1.0, net=0.0, gross=0.0, discount=0.0),
            dict(sale_date=monday(0), qty=1.0, net=5.0, gross=5.0, discount=0.0),
            dict(sale_date=monday(0), qty=1.0, net=5.0, gross=None, discount=0.0),
            dict(sale_date=monday(0), qty=1.0, net=5.0, gross=5.0, discount=None)]
    got = {r["reading"]: (r["rows"], r["match_pct"]) for r in
           audit.amount_reconciliation(lines(spark, rows)).filter(F.col("segment") == "all").collect()}
    assert got == {"no_gap": (4, 50.0), "currency": (4, 25.0), "fraction": (4, 25.0), "percent": (4, 25.0)}
