"""Reading the extract, fingerprints, flags and weekly panels on hand-built rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from demandkit.operators import cleaning, panels
from demandkit.sources import transactions as src
from tests.frames import flagged, monday

HEADER = ["year", "month", "warehouse", "route", "client_id", "client_name", "sku", "sku_name",
          "sale_date", "ticket_id", "qty", "net", "basket", "category", "brand", "promo_id",
          "promo_name", "gross", "subcategory", "discount", "reported_cost", "received_at"]


def _csv(folder: str, header: list[str], rows: list[list[str]]) -> str:
    path = os.path.join(folder, "lines.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(",".join(header) + "\n")
        for r in rows:
            fh.write(",".join(r) + "\n")
    return path


def _row(date_text: str, client: str = "007") -> dict:
    return dict(year="2025", month="1", warehouse="W1 ", route="0101", client_id=client,
                client_name="Tienda Núñez", sku="0042", sku_name="Prod", sale_date=date_text,
                ticket_id="T1", qty="3", net="30.5", basket="B", category="C", brand="R",
                promo_id="", promo_name="", gross="33", subcategory="S", discount="0",
                reported_cost="41.25", received_at="2025-01-03 10:00:00")


def test_csv_dates_ids_and_column_order(spark, scratch_dir):
    texts = ["02/01/2025", "2/1/2025", "31/02/2025", "", "2025-01-02", "junk"]
    header = list(reversed(HEADER))
    rows = [[_row(t)[c] for c in header] for t in texts]
    path = _csv(scratch_dir, header, rows)
    got = src.read_transactions(spark, path, fmt="csv").collect()
    assert [r["sale_date"] for r in got] == [dt.date(2025, 1, 2)] * 2 + [None] * 4
    assert all(r["client_id"] == "007" and r["sku"] == "0042" for r in got)
    assert got[0]["warehouse"] == "W1 " and got[0]["qty"] == 3.0
    assert got[0]["client_name"] == "Tienda Núñez"
    assert list(got[0].asDict()) == [n for n, _ in src.RAW_FIELDS]


def test_rename_map_and_row_cap(spark, scratch_dir):
    header = ["product_code" if c == "sku" else c for c in HEADER]
    rows = [[_row("02/01/2025")["sku" if c == "product_code" else c] for c in header]] * 3
    path = _csv(scratch_dir, header, rows)
    df = src.read_transactions(spark, path, fmt="csv", rename={"sku": "product_code"})
    assert df.count() == 3 and df.first()["sku"] == "0042"
    assert src.read_transactions(spark, path, fmt="csv", rename={"sku": "product_code"}, row_cap=2).count() == 2


def test_read_keeps_every_row_and_total(spark, odd_dir):
    import duckdb
    df = src.read_transactions(spark, f"{odd_dir}/sell_in_lines.parquet")
    got = df.agg(F.count(F.lit(1)), F.sum("qty"), F.sum("net")).first()
    want = duckdb.sql(f"SELECT count(*), sum(qty), sum(net) FROM '{odd_dir}/sell_in_lines.parquet'").fetchall()[0]
    assert got[0] == want[0]
    assert got[1] == pytest.approx(want[1]) and got[2] == pytest.approx(want[2])


def test_fingerprint_laws(spark, odd_dir):
    raw = src.read_raw_lines(spark, f"{odd_dir}/sell_in_lines.parquet")
    base = src.table_fingerprint(raw).first()
    shuffled = src.table_fingerprint(raw.repartition(7, "ticket_id").sortWithinPartitions(F.rand(3))).first()
    assert base["fingerprint"] == shuffled["fingerprint"]
    one = raw.limit(1)
    plus_copy = src.table_fingerprint(raw.unionByName(one)).first()
    assert plus_copy["rows"] == base["rows"] + 1 and plus_copy["fingerprint"] != base["fingerprint"]
    changed = raw.withColumn("qty", F.when(F.col("qty") == F.lit(raw.first()["qty"]), F.col("qty") + 1)
                             .otherwise(F.col("qty")))
    assert src.table_fingerprint(changed).first()["fingerprint"] != base["fingerprint"]


def test_fingerprint_tells_null_from_empty(spark):
    a = spark.createDataFrame([(None,)], "s string")
    b = spark.createDataFrame([("",)], "s string")
    assert src.table_fingerprint(a).first()["fingerprint"] != src.table_fingerprint(b).first()["fingerprint"]


def test_layout_fingerprint_reads_no_columns(spark, odd_dir):
    path = f"{odd_dir}/sell_in_lines.parquet"
    fp = src.layout_fingerprint(spark, path)
    assert fp.first()["rows"] == spark.read.parquet(path).count()
    assert fp.first()["fingerprint"] == src.layout_fingerprint(spark, path).first()["fingerprint"]


def test_flags_are_never_null_and_rows_unchanged(spark):
    rows = [
        dict(sale_date=monday(0), qty=0.0, net=0.0),
        dict(sale_date=monday(0), qty=-2.0, net=-20.0),
        dict(sale_date=monday(0), qty=5.0, net=0.0, gross=50.0, promo_id="A", discount=1.0),
        dict(sale_date=monday(0), qty=5.0, net=40.0, gross=None, reported_cost=None),
        dict(sale_date=monday(0), qty=5.0, net=40.0, category=None),
        dict(sale_date=monday(0), qty=5.0, net=40.0, promo_id="A", discount=-0.05),
        dict(sale_date=monday(0), qty=5.0, net=40.0, promo_id="A", discount=None),
        dict(sale_date=monday(0), qty=None, net=40.0),
        dict(sale_date=None, qty=5.0, net=40.0),
    ]
    out = flagged(spark, rows).collect()
    assert len(out) == len(rows)
    for r in out:
        for c in cleaning.FLAG_COLUMNS:
            assert r[c] is not None, c
    assert out[0]["is_zero_quantity"] and not out[0]["usable_for_demand"]
    assert out[2]["is_zero_amount"] and out[2]["usable_for_demand"] and not out[2]["usable_for_price"]
    assert out[3]["is_missing_money"] and not out[3]["usable_for_price"]
    assert out[4]["is_incomplete_metadata"] and out[4]["usable_for_price"]
    assert out[5]["is_negative_discount"] and not out[5]["usable_for_price"]
    assert not out[6]["is_negative_discount"] and out[6]["usable_for_price"]
    assert not out[7]["is_zero_quantity"] and out[7]["usable_for_demand"]


def test_cleaning_log_has_a_row_per_rule_and_selector(spark):
    log = cleaning.cleaning_log(flagged(spark, [dict(sale_date=monday(0), qty=0.0, net=0.0)])).collect()
    assert len(log) == len(cleaning.FLAG_COLUMNS)
    assert all(r["rationale"] for r in log)


def test_week_edges(spark):
    # History from Monday 2024-12-23 to Sunday 2025-01-19, with no sale in the week of 2025-01-06.
    days = [dt.date(2024, 12, 23), dt.date(2024, 12, 30), dt.date(2025, 1, 13), dt.date(2025, 1, 19)]
    rows = [dict(sale_date=d, qty=1.0, net=1.0, ticket_id=str(i)) for i, d in enumerate(days)]
    panel = panels.weekly_panel(flagged(spark, rows))
    weeks = {r["week_start"]: r for r in panel.collect()}
    assert sorted(weeks) == [dt.date(2024, 12, 23), dt.date(2024, 12, 30), dt.date(2025, 1, 13)]
    assert weeks[dt.date(2024, 12, 30)]["week_of_year"] == 1
    # The last week ends on the last sale day, a Sunday, so it is not complete.
    assert weeks[dt.date(2025, 1, 13)]["is_complete_week"] is False
    assert weeks[dt.date(2024, 12, 23)]["is_complete_week"] is True
    assert weeks[dt.date(2024, 12, 30)]["week_index"] == 1
    series = panels.complete_series(panel).orderBy("position").collect()
    assert [r["position"] for r in series] == [0, 1]


def test_price_panel_ranks_weeks_before_dropping_partial_ones(spark):
    # First sale on a Wednesday: that week is partial, yet it takes t = 0.
    days = [dt.date(2025, 1, 8), dt.date(2025, 1, 13), dt.date(2025, 1, 20), dt.date(2025, 1, 28)]
    rows = [dict(sale_date=d, qty=2.0, net=10.0, gross=12.0, ticket_id=str(i)) for i, d in enumerate(days)]
    got = panels.price_panel(flagged(spark, rows)).orderBy("week_start").collect()
    assert [(r["week_start"], r["t"]) for r in got] == [(dt.date(2025, 1, 13), 1), (dt.date(2025, 1, 20), 2)]
    assert got[0]["price"] == pytest.approx(5.0) and got[0]["list_price"] == pytest.approx(6.0)
