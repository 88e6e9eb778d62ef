"""Refusals and reports that must name everything they concern."""

from __future__ import annotations

import pytest

from demandkit.operators import allocation, audit, pricing


def test_every_product_without_a_live_centre_is_named(spark):
    plan = spark.createDataFrame([(f"P{i:03}",) for i in range(60)], "sku string")
    shares = spark.createDataFrame([("P000", "A", True)], "sku string, warehouse string, is_live boolean")
    with pytest.raises(allocation.NoLiveWarehouseError) as error:
        allocation.check_live_coverage(plan, shares)
    assert all(f"P{i:03}" in str(error.value) for i in range(1, 60)) and "P000" not in str(error.value)


def test_schema_check_follows_the_delivered_columns(spark):
    lines = spark.createDataFrame([("1", 2)], "sku string, extra int")
    got = {r.column_name: (r.delivered, r.data_type, r.note) for r in audit.schema_check(lines, ["sku", "brand"]).collect()}
    assert got == {"sku": (True, "string", None), "brand": (False, None, "missing"), "extra": (True, "int", "undocumented")}


def test_one_constant_price_has_no_elasticity(spark):
    """Prices are quotients of made-up amounts at 10.10 each, so they differ by rounding."""
    rows = [("1", t, float(50 + t % 7), (10.10 * (50 + t % 7)) / (50 + t % 7), t % 52 + 1) for t in range(60)]
    panel = spark.createDataFrame(rows, "sku string, t int, units double, price double, week_of_year int")
    assert [r.status for r in pricing.price_elasticity(panel).collect()] == ["no_price_variation"]
