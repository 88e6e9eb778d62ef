"""Markup recovery, the free-goods gate, break-even identity and the mean discount."""

from __future__ import annotations

import pytest

from demandkit.operators import audit, economics
from tests.frames import economics_lines, flagged, monday


def test_markup_recovered_and_in_band(spark):
    rates = economics.margin_rates(economics_lines(spark)).collect()
    assert len(rates) == 1
    assert rates[0]["margin_rate"] == pytest.approx(0.25)
    assert rates[0]["in_band"] is True


def test_break_even_discount_identity(spark):
    rates = economics.margin_rates(economics_lines(spark))
    row = economics.break_even_discount(rates).first()
    assert row["break_even_discount"] == pytest.approx(0.2)
    # Selling at list x (1 - d) with d = m/(1+m) gives exactly list/(1+m), the unit cost.
    m = row["margin_rate"]
    assert 1 - row["break_even_discount"] == pytest.approx(1 / (1 + m), abs=1e-4)


def test_free_goods_gate_passes(spark):
    data = economics_lines(spark)
    row = audit.free_goods_check(data, economics.margin_rates(data)).first()
    assert row["rows"] == 1 and row["units"] == 10.0
    assert row["applicable"] is True and row["passed"] is True
    # adopted: 0 - 500/1.25 = -400; rejected: 625 - 0 = 625
    assert row["adopted_margin"] == pytest.approx(-400.0)
    assert row["rejected_margin"] == pytest.approx(625.0)


def test_free_goods_gate_not_applicable_without_free_rows(spark):
    data = economics_lines(spark, take=3)
    row = audit.free_goods_check(data, economics.margin_rates(data)).first()
    assert row["rows"] == 0
    assert row["applicable"] is False and row["passed"] is False


def test_free_goods_gate_counts_null_cost_rows_without_summing_them(spark):
    extra = [dict(sale_date=monday(3), qty=10.0, net=0.0, gross=500.0, reported_cost=None,
                  promo_id="A", discount=1.0, ticket_id="T2")]
    data = economics_lines(spark, extra=extra)
    row = audit.free_goods_check(data, economics.margin_rates(data)).first()
    assert row["rows"] == 2 and row["units"] == 20.0 and row["null_cost_rows"] == 1
    assert row["adopted_margin"] == pytest.approx(-400.0)
    assert row["rejected_margin"] == pytest.approx(625.0)


def test_free_goods_gate_with_only_null_cost_is_undefined(spark):
    base = economics_lines(spark, take=3)
    free = flagged(spark, [dict(sale_date=monday(3), qty=10.0, net=0.0, gross=500.0,
                                reported_cost=None, promo_id="A", discount=1.0)])
    data = base.unionByName(free)
    row = audit.free_goods_check(data, economics.margin_rates(data)).first()
    assert row["adopted_margin"] is None and row["rejected_margin"] is None
    assert row["applicable"] is True and row["passed"] is False


def test_free_goods_gate_can_stop_the_run(spark):
    base = economics_lines(spark, take=3)
    free = flagged(spark, [dict(sale_date=monday(3), qty=10.0, net=0.0, gross=500.0,
                                reported_cost=None, promo_id="A", discount=1.0)])
    data = base.unionByName(free)
    with pytest.raises(Exception, match="margin convention gate failed"):
        audit.free_goods_check(data, economics.margin_rates(data), fail=True).collect()


def _promo(discounts_and_rows):
    return [dict(sale_date=monday(i), promo_id="A", ticket_id=f"T{i}", **r)
            for i, r in enumerate(discounts_and_rows)]


def test_mean_discount_when_net_equals_gross(spark):
    rows = _promo([dict(qty=10.0, net=100.0, gross=100.0, discount=0.2),
                   dict(qty=28.0, net=280.0, gross=280.0, discount=0.2)])
    out = economics.mean_promo_discount(flagged(spark, rows)).first()
    assert out["mean_discount"] == pytest.approx(0.2)


def test_mean_discount_ignores_negative_discounts(spark):
    rows = _promo([dict(qty=10.0, net=80.0, gross=100.0, discount=0.2),
                   dict(qty=50.0, net=80.0, gross=100.0, discount=-5.0)])
    out = economics.mean_promo_discount(flagged(spark, rows)).first()
    assert out["mean_discount"] == pytest.approx(0.2)


def test_mean_discount_keeps_free_goods(spark):
    rows = _promo([dict(qty=10.0, net=80.0, gross=100.0, discount=0.2),
                   dict(qty=18.0, net=144.0, gross=180.0, discount=0.2),
                   dict(qty=10.0, net=0.0, gross=100.0, discount=1.0)])
    out = economics.mean_promo_discount(flagged(spark, rows)).first()
    assert out["mean_discount"] == pytest.approx(15.6 / 38, abs=1e-9)


def test_null_discount_share_uses_all_promoted_units(spark):
    rows = _promo([dict(qty=30.0, net=80.0, gross=100.0, discount=None),
                   dict(qty=70.0, net=80.0, gross=100.0, discount=0.1),
                   dict(qty=-5.0, net=-40.0, gross=-50.0, discount=None)])
    out = economics.null_discount_share(flagged(spark, rows)).first()
    assert out["promo_units"] == pytest.approx(95.0)
    assert out["null_discount_pct"] == pytest.approx(round(25 / 95 * 100, 2))


def test_strict_rate_lookup_raises_for_unknown_product(spark):
    data = economics_lines(spark)
    rates = economics.margin_rates(data)
    other = flagged(spark, [dict(sale_date=monday(0), qty=1.0, net=1.0, sku="UNKNOWN")])
    with pytest.raises(Exception, match="no margin rate for sku UNKNOWN"):
        economics.with_margin_rate(other, rates).collect()
    lenient = economics.with_margin_rate(other, rates, strict=False).first()
    assert lenient["has_rate"] is False and lenient["margin_rate"] is None
