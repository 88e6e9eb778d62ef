"""Warehouse shares and allocation of a weekly plan."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from demandkit.operators import allocation
from tests.frames import flagged

START = dt.date(2025, 6, 2)
ORIGIN = "2026-06-01"


def _network(spark, sku="P1", dead_until=dt.date(2025, 12, 1), extra=()):
    rows = []
    for i in range(52):
        d = START + dt.timedelta(days=7 * i)
        rows.append(dict(sku=sku, warehouse="W1", sale_date=d, qty=300.0, net=300.0))
        rows.append(dict(sku=sku, warehouse="W2", sale_date=d, qty=100.0, net=100.0))
        if d <= dead_until:
            rows.append(dict(sku=sku, warehouse="W3", sale_date=d, qty=200.0, net=200.0))
    return flagged(spark, rows + list(extra))


def _plan(spark, sku="P1", units=1000.0, weeks=1):
    rows = [(dt.date(2026, 6, 1) + dt.timedelta(days=7 * i), sku, units) for i in range(weeks)]
    return spark.createDataFrame(rows, "week_start date, sku string, units double")


def test_shares_sum_to_one_and_silent_pair_gets_a_reason(spark):
    shares = {r["warehouse"]: r for r in allocation.warehouse_shares(_network(spark), ORIGIN).collect()}
    assert shares["W1"]["share"] == pytest.approx(0.75)
    assert shares["W2"]["share"] == pytest.approx(0.25)
    assert shares["W3"]["share"] == 0.0 and shares["W3"]["is_live"] is False
    assert "8 weeks" in shares["W3"]["reason"]
    assert shares["W1"]["reason"] is None


def test_rows_after_the_origin_are_ignored(spark):
    late = [dict(sku="P1", warehouse="W3", sale_date=dt.date(2026, 6, 3), qty=9999.0, net=1.0)]
    base = allocation.warehouse_shares(_network(spark), ORIGIN).orderBy("warehouse").collect()
    more = allocation.warehouse_shares(_network(spark, extra=late), ORIGIN).orderBy("warehouse").collect()
    assert [r.asDict() for r in base] == [r.asDict() for r in more]


def test_allocation_preserves_the_total(spark):
    shares = allocation.warehouse_shares(_network(spark), ORIGIN)
    out = allocation.allocate(_plan(spark), shares)
    total = out.agg(F.sum("allocated_units")).first()[0]
    assert total == pytest.approx(1000.0)
    assert {r["warehouse"] for r in out.collect()} == {"W1", "W2"}


def test_unknown_product_raises_naming_it(spark):
    shares = allocation.warehouse_shares(_network(spark), ORIGIN)
    with pytest.raises(allocation.NoLiveWarehouseError, match="GHOST"):
        allocation.allocate(_plan(spark, sku="GHOST"), shares)


def test_dead_pair_is_per_product(spark):
    a = _network(spark, sku="A")
    b = _network(spark, sku="B", dead_until=dt.date(2026, 12, 31))
    shares = {(r["sku"], r["warehouse"]): r for r in
              allocation.warehouse_shares(a.unionByName(b), ORIGIN).collect()}
    assert shares[("A", "W3")]["is_live"] is False
    assert shares[("B", "W3")]["is_live"] is True
    assert shares[("B", "W3")]["share"] == pytest.approx(200 / 600)


def test_reconciliation_reports_rounding_drift(spark):
    rows = []
    for w, q in (("W1", 1.0), ("W2", 1.0), ("W3", 1.0)):
        rows.append(dict(sku="P1", warehouse=w, sale_date=dt.date(2026, 5, 25), qty=q, net=q))
    shares = allocation.warehouse_shares(flagged(spark, rows), ORIGIN)
    plan = _plan(spark, units=0.5, weeks=4)
    out = allocation.allocate(plan, shares)
    rec = allocation.allocation_reconciliation(plan, out).first()
    assert rec["forecast_total"] == pytest.approx(2.0)
    # Each third of 0.5 rounds half-even to 0.2: 12 cells of 0.2 make 2.4.
    assert rec["allocated_total"] == pytest.approx(2.4)
    assert rec["difference"] == pytest.approx(0.4)


def test_basis_counts_pairs(spark):
    shares = allocation.warehouse_shares(_network(spark), ORIGIN)
    plan = _plan(spark)
    basis = allocation.allocation_basis(shares, plan, allocation.allocate(plan, shares)).first()
    assert basis["live_pairs"] == 2 and basis["excluded_pairs"] == 1
    assert basis["planned_skus"] == 1 and basis["warehouses_receiving"] == 2


def test_origin_from_lines_equals_origin_from_panel(spark, odd_dir, sf001):
    from demandkit.operators import panels
    from demandkit.plans.tables import SellInData

    for folder in (odd_dir, sf001):
        flagged_lines = SellInData(spark, folder).flagged
        a = spark.range(1).select(allocation.default_origin(panels.weekly_panel(flagged_lines)).alias("d")).first()
        b = spark.range(1).select(allocation.origin_after_history(flagged_lines).alias("d")).first()
        assert a["d"] == b["d"] and a["d"] is not None
