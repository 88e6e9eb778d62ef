"""Weekly panels built from flagged sell-in lines.

All panels aggregate fact rows once with a partial (map-side) aggregate on
(product, week); everything after that works on product-weeks, whose number is
bounded by products x weeks of history and never by line volume.  Windows run
only over product-week rows partitioned by product, never over fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandkit.functions.columns import ratio, sum0, week_start, weeks_between


def _demand_rows(flagged: DataFrame) -> DataFrame:
    return flagged.filter(F.col("usable_for_demand") & F.col("sale_date").isNotNull())


def date_bounds(rows: DataFrame, column: str = "sale_date"):
    """First and last value of a date column as one scalar-subquery struct."""
    return rows.select(
        F.struct(F.min(column).alias("first"), F.max(column).alias("last"))
    ).scalar()


def weekly_panel(flagged: DataFrame) -> DataFrame:
    """Demand-usable lines rolled up to product x Monday-Sunday week.

    Volume, money, reach (exact distinct tickets, clients, centres), average net
    and list prices, discount depth, promotion share and whether the week is
    complete.  A week is complete when it starts on or after the first sale
    date and ends on or before the last one, both taken over all products, so
    a history that stops on a Sunday leaves its last week incomplete.  Weeks
    without sales have no row.
    """
    rows = _demand_rows(flagged).withColumn("week_start", week_start("sale_date"))
    agg = rows.groupBy("sku", "week_start").agg(
        sum0("qty").alias("units"),
        sum0("net").alias("net_amount"),
        sum0("gross").alias("gross_amount"),
        sum0("reported_cost").alias("cost"),
        sum0(F.when(F.col("is_promo"), F.col("qty"))).alias("promo_units"),
        F.count_distinct("ticket_id").alias("tickets"),
        F.count_distinct("client_id").alias("clients"),
        F.count_distinct("warehouse").alias("warehouses"),
    )
    # Global first and last sale date: a one-row partial aggregate over the
    # same rows, evaluated once as a scalar subquery.
    bounds = date_bounds(rows)
    first, last = bounds["first"], bounds["last"]
    return agg.select(
        "sku",
        "week_start",
        "units",
        "net_amount",
        "gross_amount",
        "cost",
        "promo_units",
        "tickets",
        "clients",
        "warehouses",
        ratio("net_amount", "units").alias("avg_net_price"),
        ratio("gross_amount", "units").alias("avg_list_price"),
        (F.lit(1.0) - ratio(ratio("net_amount", "units"), ratio("gross_amount", "units"))).alias(
            "discount_depth"
        ),
        ratio("promo_units", "units").alias("promo_share"),
        ((F.col("week_start") >= first) & (F.date_add("week_start", 7) <= last)).alias(
            "is_complete_week"
        ),
        weeks_between(F.col("week_start"), week_start(first)).alias("week_index"),
        F.month("week_start").alias("month"),
        F.weekofyear("week_start").alias("week_of_year"),
    )


def series_with_prices(panel: DataFrame) -> DataFrame:
    """Complete weeks of the panel, every panel column kept, plus ``position``.

    ``position`` is the 0-based rank of the week within its product.  Weeks
    without sales have no row, so positions count rows rather than calendar
    weeks.
    """
    w = Window.partitionBy("sku").orderBy("week_start")
    return (
        panel.filter(F.col("is_complete_week"))
        .withColumn("position", (F.row_number().over(w) - 1).cast("int"))
    )


SERIES_COLUMNS = [
    "sku", "week_start", "position", "units", "avg_net_price", "promo_share",
    "discount_depth", "week_of_year",
]


def complete_series(panel: DataFrame) -> DataFrame:
    """Each product's complete weeks in order, with a 0-based gap-closing position."""
    return series_with_prices(panel).select(*SERIES_COLUMNS)


def calendar_series(series: DataFrame) -> DataFrame:
    """The complete series with the weeks without sales put back, so that positions count calendar weeks.

    A filled week has no units and unknown prices and shares, and
    ``is_filled``; promotion runs end there, and lags and training lengths
    count it.  Nothing is added before a product's first week or after its
    last.  Takes the place of ``complete_series`` wherever a series is read.
    """
    by_sku = Window.partitionBy("sku").orderBy("week_start")
    until = F.coalesce(F.date_sub(F.lead("week_start").over(by_sku), 7), F.col("week_start"))
    # Each row brings the empty weeks behind it.
    weeks = series.withColumn("until", until).withColumn("first", F.min("week_start").over(Window.partitionBy("sku"))).select(
        "*", F.posexplode(F.sequence("week_start", "until", F.expr("interval 7 days"))).alias("behind", "week"))
    filled = F.col("behind") > 0
    known = lambda c: F.when(~filled, F.col(c)).alias(c)
    return weeks.select(
        "sku", F.col("week").alias("week_start"), weeks_between("week", "first").alias("position"),
        F.when(filled, F.lit(0.0)).otherwise(F.col("units")).alias("units"),
        *[known(c) for c in ("avg_net_price", "promo_share", "discount_depth")],
        F.weekofyear("week").alias("week_of_year"), filled.alias("is_filled"),
    )


def price_panel(flagged: DataFrame) -> DataFrame:
    """Weekly realised price and volume per product from price-usable lines.

    ``t`` ranks each product's weeks before partial weeks are dropped; the
    partial-week bounds are the product's own first and last sale dates.
    """
    rows = flagged.filter(F.col("usable_for_price") & F.col("sale_date").isNotNull())
    agg = rows.groupBy("sku", F.trunc("sale_date", "week").alias("week_start")).agg(
        sum0("qty").alias("units"),
        sum0("net").alias("net_amount"),
        sum0("gross").alias("gross_amount"),
        sum0(F.when(F.col("is_promo"), F.col("qty"))).alias("promo_units"),
        F.count_distinct("client_id").alias("clients"),
        F.min("sale_date").alias("_first"),
        F.max("sale_date").alias("_last"),
    )
    by_sku = Window.partitionBy("sku")
    ordered = by_sku.orderBy("week_start")
    ranked = (
        agg.withColumn("t", (F.row_number().over(ordered) - 1).cast("int"))
        .withColumn("_sku_first", F.min("_first").over(by_sku))
        .withColumn("_sku_last", F.max("_last").over(by_sku))
    )
    return ranked.filter(
        (F.col("week_start") >= F.col("_sku_first"))
        & (F.date_add("week_start", 7) <= F.col("_sku_last"))
    ).select(
        "sku",
        "week_start",
        "t",
        "units",
        "net_amount",
        "gross_amount",
        "promo_units",
        "clients",
        ratio("net_amount", "units").alias("price"),
        ratio("gross_amount", "units").alias("list_price"),
        ratio("promo_units", "units").alias("promo_share"),
        F.weekofyear("week_start").alias("week_of_year"),
    )


def promo_calendar(flagged: DataFrame, min_units: float = 500.0) -> DataFrame:
    """One record per promotion x product: dates, reach, volume, money and depth."""
    rows = flagged.filter(
        F.col("usable_for_demand") & F.col("is_promo") & F.col("sale_date").isNotNull()
    )
    agg = rows.groupBy("promo_id", "sku").agg(
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        F.count_distinct(week_start("sale_date")).alias("weeks_active"),
        F.count_distinct("client_id").alias("clients"),
        F.count_distinct("warehouse").alias("warehouses"),
        sum0("qty").alias("units"),
        sum0("net").alias("net_amount"),
        sum0("gross").alias("gross_amount"),
    )
    return agg.select(
        "promo_id",
        "sku",
        "first_date",
        "last_date",
        (F.datediff("last_date", "first_date") + 1).alias("duration_days"),
        "weeks_active",
        "clients",
        "warehouses",
        "units",
        "net_amount",
        "gross_amount",
        (F.lit(1.0) - ratio("net_amount", "gross_amount")).alias("depth"),
        ratio("units", "weeks_active").alias("units_per_week"),
        (F.col("units") >= F.lit(min_units)).alias("is_material"),
    )


def promo_week_shares(flagged: DataFrame) -> DataFrame:
    """Each promotion's share of its product's whole weekly demand, in long form.

    For every product, every week with demand-usable rows (partial and
    unpromoted weeks included) meets every promotion seen on that product; the
    share is the promotion's units over all the product's units that week, and
    0 where the promotion sold nothing.  The week side of that product is
    bounded by the history span, so the output grows with promotions, not with
    lines.
    """
    rows = _demand_rows(flagged).withColumn("week_start", week_start("sale_date"))
    by_promo = rows.groupBy("sku", "week_start", "promo_id").agg(sum0("qty").alias("units"))
    weeks = by_promo.groupBy("sku", "week_start").agg(F.sum("units").alias("week_units"))
    promos = by_promo.filter(F.col("promo_id").isNotNull()).select("sku", "promo_id").distinct()
    promo_units = by_promo.filter(F.col("promo_id").isNotNull())
    grid = weeks.join(promos, "sku")
    return (
        grid.join(promo_units, ["sku", "week_start", "promo_id"], "left")
        .select(
            "sku",
            "week_start",
            "promo_id",
            F.coalesce(ratio("units", "week_units"), F.lit(0.0)).alias("share"),
        )
    )
