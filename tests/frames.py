"""Small hand-built frames for behaviour tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.operators import cleaning

LINE_SCHEMA = (
    "year int, month int, warehouse string, route string, client_id string, client_name string, "
    "sku string, sku_name string, sale_date date, ticket_id string, qty double, net double, "
    "basket string, category string, brand string, promo_id string, promo_name string, "
    "gross double, subcategory string, discount double, reported_cost double, received_at timestamp"
)


def monday(i: int, start: dt.date = dt.date(2025, 1, 6)) -> dt.date:
    return start + dt.timedelta(days=7 * i)


def lines(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Parsed sell-in lines from partial dicts; unspecified columns get plain defaults."""
    names = [f.split()[0] for f in LINE_SCHEMA.split(", ")]
    defaults = {
        "warehouse": "W1", "route": "0101", "client_id": "001", "client_name": "Shop",
        "sku": "P1", "sku_name": "Product", "ticket_id": "T1", "basket": "B", "category": "C",
        "brand": "R", "subcategory": "S", "discount": 0.0, "promo_id": None, "promo_name": None,
        "received_at": dt.datetime(2025, 1, 1),
    }
    full = []
    for r in rows:
        rec = dict(defaults)
        rec.update(r)
        d = rec.get("sale_date")
        rec.setdefault("year", d.year if d else 2025)
        rec.setdefault("month", d.month if d else 1)
        rec.setdefault("gross", rec.get("net"))
        rec.setdefault("reported_cost", None if rec.get("gross") is None else rec["gross"] * 1.25)
        full.append(tuple(rec.get(n) for n in names))
    return spark.createDataFrame(full, LINE_SCHEMA)


def flagged(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return cleaning.flag_records(lines(spark, rows))


def economics_lines(spark: SparkSession, extra: list[dict] | None = None, take: int = 4) -> DataFrame:
    """One product over four weeks: organic, two promoted, and one free-goods line."""
    base = [
        dict(sale_date=monday(0), qty=20.0, net=1000.0, gross=1000.0),
        dict(sale_date=monday(1), qty=16.0, net=680.0, gross=800.0, promo_id="A", discount=0.15),
        dict(sale_date=monday(2), qty=12.0, net=480.0, gross=600.0, promo_id="A", discount=0.2),
        dict(sale_date=monday(3), qty=10.0, net=0.0, gross=500.0, promo_id="A", discount=1.0),
    ][:take]
    return flagged(spark, base + (extra or []))


def collect_dicts(df: DataFrame, order: list[str] | None = None) -> list[dict]:
    if order:
        df = df.orderBy(*[F.col(c) for c in order])
    return [r.asDict(recursive=True) for r in df.collect()]
