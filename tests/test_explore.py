"""Network and customer profiles of a few hand-worked sales."""

from __future__ import annotations

import datetime as dt

import pytest

from demandkit.operators import explore
from tests.frames import flagged


@pytest.fixture(scope="module")
def reach(spark):
    """Three centres: W1 sells two products to two shops, W2 one product, W3 only has a return."""
    sale = lambda warehouse, route, client, ticket, sku, day, net, qty=1.0: dict(
        warehouse=warehouse, route=route, client_id=client, ticket_id=ticket, sku=sku, sale_date=day, net=net, qty=qty)
    january, march = dt.date(2025, 1, 10), dt.date(2025, 3, 5)
    return explore.sales_reach(flagged(spark, [
        sale("W1", "0101", "a", "t1", "P", january, 60.0),
        sale("W1", "0101", "a", "t1", "Q", january, 20.0),
        sale("W1", "0102", "a", "t2", "P", march, 10.0),
        sale("W1", "0102", "b", "t3", "P", march, 0.0),
        sale("W2", "0201", "a", "t4", "Q", january, 5.0),
        sale("W2", "0201", "a", "t4", "P", january, 5.0),
        sale("W3", "0301", "c", "t5", "P", march, -9.0, qty=-1.0),
    ]))


def test_network_counts_and_leaders(reach):
    got = {r["warehouse"]: tuple(r)[1:] for r in explore.warehouse_network(reach).collect()}
    # Of equally sold products the first leads.
    assert got == {"W1": (2, 2, 90.0, 45.0, 0.9, "P", 70.0), "W2": (1, 1, 10.0, 10.0, 0.1, "P", 5.0)}
    assert tuple(explore.revenue_concentration(reach).first()) == (1.0, 1.0, 2, 3, 2, True)


def test_centres_wind_down(reach):
    last = {r["warehouse"]: tuple(r)[1:] for r in explore.warehouse_last_sale(reach).collect()}
    assert last == {"W1": (dt.date(2025, 3, 5), 0), "W2": (dt.date(2025, 1, 10), 54)}
    months = sorted(tuple(r) for r in explore.warehouse_wind_down(reach).collect())
    first, third = dt.date(2025, 1, 1), dt.date(2025, 3, 1)
    assert months == [("W1", first, 1, first, third, 2), ("W1", third, 2, first, third, 2), ("W2", first, 1, first, first, 1)]


def test_shops_and_tickets(reach):
    got = explore.customer_base(reach).first().asDict()
    # Shop a has three tickets and b one; two of the four tickets hold a single product.
    assert got == {"clients": 2, "tickets": 4, "median_tickets_per_client": 2.0, "p90_tickets_per_client": pytest.approx(2.8),
                   "share_clients_upto_3": 1.0, "median_products_per_ticket": 1.5, "single_product_tickets": 2,
                   "single_product_share": 0.5}


def test_combinations_carry_revenue_and_last_sale(reach):
    january, march = dt.date(2025, 1, 10), dt.date(2025, 3, 5)
    got = {}
    for r in reach.collect():
        key = tuple(r[c] for c in explore.REACH[r["kind"]])
        assert all(r[c] is None for c in ("warehouse", "route", "client_id", "sku", "month_start", "ticket_id")
                   if c not in explore.REACH[r["kind"]])
        assert key not in got.setdefault(r["kind"], {})
        got[r["kind"]][key] = (r["revenue"], r["last_sale"])
    assert {kind: len(found) for kind, found in got.items()} == {
        "route": 3, "client": 3, "product": 4, "month": 4, "visit": 4, "basket": 6, "any_route": 3, "any_client": 2}
    assert got["any_client"] == {("a",): (100.0, march), ("b",): (0.0, march)}
    assert got["month"]["W1", january.replace(day=1), "t1"] == (80.0, january)
    assert got["basket"]["t1", "Q"] == (20.0, january)


def test_sizes_at_hand_give_the_same_profiles(reach, discounts):
    sizes = explore.purchase_sizes(reach)
    assert sorted(map(tuple, sizes.collect())) == [("basket", 1, 2), ("basket", 2, 2), ("visit", 1, 1), ("visit", 3, 1)]
    assert explore.customer_base(reach, sizes).collect() == explore.customer_base(reach).collect()
    moments = explore.client_discount_moments(discounts)
    for profile in (explore.discount_dispersion, explore.variance_explained):
        assert profile(discounts, 2, moments=moments).collect() == profile(discounts, 2).collect()


@pytest.fixture(scope="module")
def discounts(spark):
    rows = [("a", "A", 0.1, 1.0, 9.0), ("a", "B", 0.1, 1.0, 9.0), ("a", "B", 0.3, 1.0, 7.0), ("b", "A", 1.0, 4.0, 0.0),
            ("b", "B", 1.0, 2.0, 5.0)]
    return spark.createDataFrame(rows, "client_id string, promo_id string, discount double, qty double, net double")


def test_discount_levels_and_bonus_goods(discounts):
    assert [tuple(r) for r in explore.discount_levels(discounts, 2).collect()] == [(0.1, 2, 0.4), (1.0, 2, 0.4)]
    assert tuple(explore.bonus_goods(discounts).first()) == (5, 3, 2, 6.0, 0.5)


def test_discounts_vary_between_shops(discounts):
    # Squares around the mean of 0.5 add up to 0.86; those of the shops' means to 3 x 1/9 + 2 x 1/4.
    by_shop = (1 / 3 + 0.5) / 0.86
    explained = {r["grouping"]: tuple(r)[1:] for r in explore.variance_explained(discounts, 2).collect()}
    assert explained == {"client": (5, 2, pytest.approx(by_shop)), "promotion": (5, 2, pytest.approx((0.005 + 0.01 / 3) / 0.86))}
    sweep = sorted(tuple(r) for r in explore.variance_threshold_sweep(discounts, (2, 3, 9)).collect())
    assert sweep == [(2, 2, 5, pytest.approx(by_shop)), (3, 1, 3, pytest.approx(0.0)), (9, 0, 0, None)]
    spread = explore.discount_dispersion(discounts, 2).first()
    assert tuple(spread) == (2, pytest.approx(0.0577350), pytest.approx(0.5892557), pytest.approx((0.86 / 4) ** 0.5))
