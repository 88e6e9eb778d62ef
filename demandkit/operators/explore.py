"""Exploration profiles: panel shape, products, promotions, network, customers, discounts.

Every profile is a grouped aggregate followed, where needed, by a second
small aggregate over its groups (products, centres, clients, tickets).  The
profiles of centres and customers count distinct combinations, which
``sales_reach`` finds for all of them.  Exact
medians and percentiles use Spark's ``percentile``, whose buffer is a map of
distinct value to count merged map-side, so memory follows distinct values
rather than rows.  Top-k reports use ``orderBy().limit()``, which Spark plans
as a distributed top-k.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from demandkit.functions.columns import flag, half_even, month_start, ratio, sum0, week_start
from demandkit.operators.economics import promo_discount_rows
from demandkit.operators.quantiles import exact_quantiles, value_counts
from demandkit.plans.storage import cut_lineage


def _complete(panel: DataFrame) -> DataFrame:
    return panel.filter(F.col("is_complete_week"))


def _demand(flagged: DataFrame) -> DataFrame:
    return flagged.filter(F.col("usable_for_demand"))


def panel_overview(panel: DataFrame) -> DataFrame:
    """Size and shape of the weekly product panel."""
    per_sku = panel.groupBy("sku").agg(F.count_if(F.col("is_complete_week")).alias("complete"))
    median_weeks = per_sku.filter(F.col("complete") > 0).select(
        F.percentile("complete", 0.5)
    ).scalar()
    return panel.agg(
        F.count(F.lit(1)).alias("product_weeks"),
        F.count_if(F.col("is_complete_week")).alias("complete_product_weeks"),
        F.count_if(~F.col("is_complete_week")).alias("partial_product_weeks"),
        F.min(F.when(F.col("is_complete_week"), F.col("week_start"))).alias("first_complete_week"),
        F.max(F.when(F.col("is_complete_week"), F.col("week_start"))).alias("last_complete_week"),
        F.count_distinct("sku").alias("products"),
    ).withColumn("median_weeks_per_product", median_weeks)


def sku_summary(panel: DataFrame) -> DataFrame:
    """Per product demand level, volatility, price range and promotion intensity."""
    agg = _complete(panel).groupBy("sku").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.sum("units").alias("total_units"),
        F.median("units").alias("median_units"),
        F.try_divide(F.stddev_samp("units"), F.nullif(F.avg("units"), F.lit(0.0))).alias("cv_sample"),
        F.median("avg_net_price").alias("median_price"),
        half_even(F.percentile("avg_net_price", 0.1), 2).alias("p10_price"),
        half_even(F.percentile("avg_net_price", 0.9), 2).alias("p90_price"),
        F.median("promo_share").alias("median_promo_share"),
    )
    return agg.select(
        "sku", "weeks", "total_units", "median_units", "cv_sample", "median_price",
        "p10_price", "p90_price",
        half_even(F.try_divide(F.col("p90_price"), F.nullif(F.col("p10_price"), F.lit(0.0))), 2).alias(
            "price_spread"
        ),
        "median_promo_share",
    )


def promo_overview(calendar: DataFrame) -> DataFrame:
    """Headline counts of the promotion calendar."""
    return calendar.agg(
        F.count_distinct("promo_id").alias("promotions"),
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("is_material")).alias("material_pairs"),
        sum0("units").alias("promo_units"),
        F.percentile("duration_days", 0.5).alias("median_duration_days"),
    )


def largest_material_pairs(calendar: DataFrame, k: int = 12) -> DataFrame:
    """The k material promotion-product pairs with most units (ties by promotion, product), numbered in that order."""
    top = calendar.filter(F.col("is_material")).orderBy(F.col("units").desc(), "promo_id", "sku").limit(k)
    pair = F.struct((-F.col("units")).alias("order"), "promo_id", "sku", F.struct(*calendar.columns).alias("row"))
    return (
        top.agg(F.array_sort(F.collect_list(pair)).alias("pairs"))
        .select(F.posexplode("pairs").alias("place", "pair"))
        .select((F.col("place") + 1).alias("position"), "pair.row.*")
    )


def monthly_seasonality(panel: DataFrame) -> DataFrame:
    """Median weekly units per product and calendar month, over complete weeks."""
    return _complete(panel).groupBy("sku", "month").agg(
        F.median("units").alias("median_units"), F.count(F.lit(1)).alias("weeks")
    )


def price_volume_correlation(panel: DataFrame, summary: DataFrame, k: int = 2) -> DataFrame:
    """Pearson correlation of weekly price and units for the k widest price spreads."""
    top = summary.orderBy(F.col("price_spread").desc_nulls_last(), "sku").limit(k).select(
        "sku", "price_spread"
    )
    weeks = _complete(panel).join(top, "sku")
    agg = weeks.groupBy("sku", "price_spread").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.corr("avg_net_price", "units").alias("_r"),
        F.stddev_pop("avg_net_price").alias("_sx"),
        F.stddev_pop("units").alias("_sy"),
    )
    ok = (F.col("weeks") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    return agg.select("sku", "price_spread", "weeks", F.when(ok, F.col("_r")).alias("correlation"))


# Who met whom: the distinct combinations that the network and customer profiles count.
REACH = {
    "route": ("warehouse", "route"),
    "client": ("warehouse", "client_id"),
    "product": ("warehouse", "sku"),
    "month": ("warehouse", "month_start", "ticket_id"),
    "visit": ("client_id", "ticket_id"),
    "basket": ("ticket_id", "sku"),
    "any_route": ("route",),
    "any_client": ("client_id",),
}


def sales_reach(flagged: DataFrame, *kinds: str) -> DataFrame:
    """The distinct combinations of centres, routes, shops, products and tickets, of all ``kinds``.

    Each row has its ``kind``, the columns that ``REACH`` names for it (others
    are null), its revenue and its last sale.  Nearly every line brings a new
    ticket, so combinations with tickets hardly shrink before the shuffle.
    They are counted apart from the others, which would else lose their place
    in memory to them, and the lines are read once for each of the two.
    """
    sets = {kind: REACH[kind] for kind in kinds or REACH}
    columns = list(dict.fromkeys(c for names in sets.values() for c in names))
    rows = _demand(flagged).withColumn("month_start", month_start("sale_date"))
    parts = [{kind: names for kind, names in sets.items() if ("ticket_id" in names) == with_ticket}
             for with_ticket in (True, False)]
    found = [_combinations(rows, part, columns) for part in parts if part]
    return found[0] if len(found) == 1 else found[0].unionByName(found[1])


def _combinations(rows: DataFrame, sets: Mapping[str, Sequence[str]], columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of each kind, found by one short key per line and kind: a month and up to two texts."""
    texts = {kind: [c for c in names if c != "month_start"] for kind, names in sets.items()}

    def key(kind: str) -> Column:
        first, second = [*map(F.col, texts[kind]), F.lit(None).cast("string")][:2]
        month = F.col("month_start") if "month_start" in sets[kind] else F.lit(None).cast("date")
        return F.struct(F.lit(kind).alias("kind"), first.alias("first"), second.alias("second"), month.alias("month_start"))

    def named(column: str) -> Column:
        if column == "month_start":
            return F.col(column)
        places = [_of(kind, ("first", "second")[names.index(column)]) for kind, names in texts.items() if column in names]
        return F.coalesce(*places, F.lit(None).cast("string")).alias(column)

    found = rows.select("net", "sale_date", F.inline(F.array(*map(key, sets)))).groupBy(
        "kind", "first", "second", "month_start").agg(F.sum("net").alias("revenue"), F.max("sale_date").alias("last_sale"))
    return found.select(*map(named, columns), "revenue", "last_sale", "kind")


def _of(kind: str, value: str) -> Column:
    return F.when(F.col("kind") == kind, F.col(value))


def _all_centres() -> WindowSpec:
    """All centres together: they are few and do not grow with the data, so one window over them is cheap."""
    return Window.partitionBy()


def warehouse_network(reach: DataFrame) -> DataFrame:
    """Per centre: routes, clients, revenue, its share, and the leading product.

    Takes the combinations of kind route, client and product.
    """
    revenue = F.coalesce(_of("product", "revenue"), F.lit(0.0))
    centres = reach.filter(F.col("kind").isin("route", "client", "product")).groupBy("warehouse").agg(
        F.count(_of("route", "route")).alias("routes"),
        F.count(_of("client", "client_id")).alias("clients"),
        F.sum(revenue).alias("revenue"),
        F.min_by(F.struct("sku", revenue.alias("revenue")),
                 F.when(F.col("kind") == "product", F.struct(-revenue, F.col("sku")))).alias("top"),
    )
    return centres.select(
        "warehouse",
        "routes",
        "clients",
        "revenue",
        ratio("revenue", "clients").alias("revenue_per_client"),
        F.try_divide(F.col("revenue"), F.sum("revenue").over(_all_centres())).alias("revenue_share"),
        F.col("top.sku").alias("top_sku"),
        F.col("top.revenue").alias("top_sku_revenue"),
    )


def revenue_concentration(reach: DataFrame) -> DataFrame:
    """Top-2 and top-5 centre revenue shares, reach counts, and one product leading everywhere.

    Takes the kinds that ``warehouse_network`` takes, any_route and any_client.
    """
    ranked = warehouse_network(reach).withColumn(
        "rank", F.row_number().over(_all_centres().orderBy(F.col("revenue").desc(), "warehouse")))
    first = lambda k: F.coalesce(F.sum(F.when(F.col("rank") <= k, F.col("revenue_share"))), F.lit(0.0))
    centres = ranked.agg(
        first(2).alias("top2_share"), first(5).alias("top5_share"), F.count(F.lit(1)).alias("warehouses"),
        (F.count_distinct("top_sku") <= 1).alias("one_product_leads"))
    everywhere = reach.select(F.struct(
        F.count(_of("any_route", "route")).alias("routes"), F.count(_of("any_client", "client_id")).alias("clients"))).scalar()
    return centres.select("top2_share", "top5_share", "warehouses", everywhere["routes"].alias("routes"),
                          everywhere["clients"].alias("clients"), "one_product_leads")


def warehouse_last_sale(reach: DataFrame) -> DataFrame:
    """Last sale date per centre and days from it to the end of history, from the combinations of kind product."""
    last = reach.filter((F.col("kind") == "product") & F.col("last_sale").isNotNull()).groupBy("warehouse").agg(
        F.max("last_sale").alias("last_sale_date"))
    return last.withColumn(
        "days_before_end", F.datediff(F.max("last_sale_date").over(_all_centres()), "last_sale_date"))


def warehouse_wind_down(reach: DataFrame) -> DataFrame:
    """Monthly distinct tickets per centre with its first, last and active months, from the kind month."""
    monthly = reach.filter((F.col("kind") == "month") & F.col("month_start").isNotNull()).groupBy(
        "warehouse", "month_start").agg(F.count("ticket_id").alias("tickets"))
    w = Window.partitionBy("warehouse")
    return monthly.select(
        "warehouse",
        "month_start",
        "tickets",
        F.min("month_start").over(w).alias("first_month"),
        F.max("month_start").over(w).alias("last_month"),
        F.count(F.lit(1)).over(w).alias("months_active"),
    )


def purchase_sizes(reach: DataFrame) -> DataFrame:
    """How many shops have ``v`` tickets (kind visit), and how many tickets ``v`` products (kind basket)."""
    visit = F.col("kind") == "visit"
    owner = F.when(visit, F.col("client_id")).otherwise(F.col("ticket_id"))
    part = F.when(visit, F.col("ticket_id")).otherwise(F.col("sku"))
    owners = reach.filter(F.col("kind").isin("visit", "basket")).groupBy("kind", owner.alias("owner")).agg(F.count(part).alias("v"))
    return owners.groupBy("kind", "v").agg(F.count(F.lit(1)).alias("owners"))


def customer_base(reach: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
    """Purchase frequency of shops and breadth of tickets, from the kinds visit and basket.

    ``sizes`` are their ``purchase_sizes``, where these are at hand.
    """
    sizes = purchase_sizes(reach) if sizes is None else sizes
    v, no = F.col("v"), F.lit(0).cast("long")
    owners = lambda kind, where=F.lit(True): F.coalesce(F.sum(F.when(where, _of(kind, "owners"))), no)
    middle = lambda kind, p: F.percentile(_of(kind, "v"), p, F.col("owners"))
    return sizes.agg(
        owners("visit").alias("clients"),
        owners("basket").alias("tickets"),
        middle("visit", 0.5).alias("median_tickets_per_client"),
        middle("visit", 0.9).alias("p90_tickets_per_client"),
        F.try_divide(owners("visit", v <= 3), owners("visit")).alias("share_clients_upto_3"),
        middle("basket", 0.5).alias("median_products_per_ticket"),
        owners("basket", v == 1).alias("single_product_tickets"),
    ).withColumn("single_product_share", F.try_divide("single_product_tickets", "tickets"))


def discount_population(flagged: DataFrame) -> DataFrame:
    """Promoted lines fit for a mean discount that carry a recorded discount: what all discount profiles read."""
    return promo_discount_rows(flagged).filter(F.col("discount").isNotNull()).select(
        "client_id", "promo_id", "discount", "qty", "net")


def discount_levels(population: DataFrame, k: int = 12) -> DataFrame:
    """The k most frequent discounts rounded to 2 dp, with their share of lines."""
    total = population.select(F.count(F.lit(1))).scalar()
    counts = population.groupBy(half_even("discount", 2).alias("level")).agg(F.count(F.lit(1)).alias("lines"))
    return (
        counts.orderBy(F.col("lines").desc(), "level")
        .limit(k)
        .withColumn("share", F.try_divide(F.col("lines"), total))
    )


def bonus_goods(population: DataFrame) -> DataFrame:
    """Full-discount promotional lines: how many, how many units, how many at zero net."""
    at100 = F.col("discount") == 1
    agg = population.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("discount").alias("distinct_discounts"),
        F.count_if(at100).alias("lines_at_100"),
        sum0(F.when(at100, F.col("qty"))).alias("units_at_100"),
        F.count_if(at100 & (F.col("net") == 0)).alias("_zero_net"),
    )
    return agg.select(
        "lines", "distinct_discounts", "lines_at_100", "units_at_100",
        F.try_divide(F.col("_zero_net"), F.nullif(F.col("lines_at_100"), F.lit(0))).alias("zero_net_share"),
    )


def client_discount_moments(population: DataFrame) -> DataFrame:
    """Per shop: lines, mean, sample std, population variance of its discounts."""
    return population.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("discount").alias("mean"),
        F.stddev_samp("discount").alias("std"),
        F.var_pop("discount").alias("var"),
    )


def discount_dispersion(population: DataFrame, min_lines: int = 10, moments: DataFrame | None = None) -> DataFrame:
    """Within-shop against between-shop spread of discounts.

    ``moments`` are the population's ``client_discount_moments``, where these are at hand.
    """
    if moments is None:
        moments = cut_lineage(client_discount_moments(population))
    eligible = moments.filter(F.col("n") >= min_lines)
    pooled = population.select(F.stddev_samp("discount")).scalar()
    median = exact_quantiles(value_counts(eligible, "std"), "std", [0.5]).select("quantiles").scalar()[0]
    return eligible.agg(
        F.count(F.lit(1)).alias("eligible_clients"), F.stddev_samp("mean").alias("between_std")
    ).select("eligible_clients", median.alias("median_within_std"), "between_std", pooled.alias("pooled_std"))


def variance_explained(population: DataFrame, min_lines: int = 10, moments: DataFrame | None = None) -> DataFrame:
    """Share of discount variance explained by the shop and by the promotion.

    Computed from per-group moments: SS_within = sum n_g var_g and
    SS_total = SS_within + sum n_g (mean_g - grand mean)^2.  ``moments`` are
    the population's ``client_discount_moments``, where these are at hand.
    """
    if moments is None:
        moments = cut_lineage(client_discount_moments(population))
    clients = moments.filter((F.col("n") >= min_lines) & F.col("client_id").isNotNull())
    promotions = cut_lineage(population.join(clients, "client_id", "left_semi").groupBy("promo_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("discount").alias("mean"), F.var_pop("discount").alias("var")))
    parts = [
        _eta_from_moments(g).select(
            F.lit(name).alias("grouping"), F.coalesce("lines", F.lit(0)).alias("lines"), "groups", "eta_squared")
        for name, g in (("client", clients), ("promotion", promotions))
    ]
    return parts[0].unionByName(parts[1])


def _eta_from_moments(g: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """eta^2 per key from per-group (n, mean, var_pop) rows, in two aggregate passes.

    SS_within = sum n_g var_g; SS_between = sum n_g (mean_g - grand mean)^2;
    eta^2 = SS_between / (SS_within + SS_between), null when that total is 0.
    """
    keys = list(keys)
    totals = g.groupBy(*keys).agg(
        F.sum("n").alias("lines"),
        F.count(F.lit(1)).alias("groups"),
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("_grand"),
        F.sum(F.col("n") * F.col("var")).alias("_within"),
    )
    if keys:
        between = g.join(totals.select(*keys, "_grand"), keys).groupBy(*keys).agg(
            F.sum(F.col("n") * (F.col("mean") - F.col("_grand")) ** 2).alias("_between")
        )
        out = totals.join(between, keys)
    else:
        grand = totals.select("_grand").scalar()
        between = g.select(F.sum(F.col("n") * (F.col("mean") - grand) ** 2)).scalar()
        out = totals.withColumn("_between", between)
    total = F.col("_within") + F.col("_between")
    return out.withColumn("eta_squared", F.when(total > 0, F.col("_between") / total))


def variance_threshold_sweep(population: DataFrame, thresholds: Sequence[int] = (5, 10, 20, 50),
                             moments: DataFrame | None = None) -> DataFrame:
    """Eligible shops, lines and shop eta^2 at several minimum line counts.

    Each shop's moments row is repeated once per threshold it meets (a narrow
    explode over a fixed, short parameter list), then aggregated per threshold.
    ``moments`` are the population's ``client_discount_moments``, where these are at hand.
    """
    moments = client_discount_moments(population) if moments is None else moments
    levels = F.array(*[F.lit(int(t)) for t in thresholds])
    sweep = moments.select(
        "*", F.explode(F.filter(levels, lambda t: t <= F.col("n"))).alias("min_lines")
    )
    eta = _eta_from_moments(sweep, ["min_lines"])
    grid = moments.sparkSession.range(1).select(F.explode(levels).alias("min_lines"))
    return grid.join(eta, "min_lines", "left").select(
        "min_lines",
        F.coalesce(F.col("groups"), F.lit(0)).cast("long").alias("eligible_clients"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
        "eta_squared",
    )


def warehouse_weekly_price(flagged: DataFrame, start: str | None = None,
                           end: str | None = None) -> DataFrame:
    """Weekly realised price per product and centre within an inclusive date range."""
    rows = flagged.filter(F.col("usable_for_price") & F.col("sale_date").isNotNull())
    if start is not None:
        rows = rows.filter(F.col("sale_date") >= F.to_date(F.lit(start)))
    if end is not None:
        rows = rows.filter(F.col("sale_date") <= F.to_date(F.lit(end)))
    agg = rows.groupBy("sku", week_start("sale_date").alias("week_start"), "warehouse").agg(
        sum0("qty").alias("units"), sum0("net").alias("net_amount")
    )
    return agg.withColumn("price", ratio("net_amount", "units"))


def synchronised_price_drop(weekly: DataFrame, big: float = 0.05, small: float = 0.03) -> DataFrame:
    """Weeks when many centres cut a product's price at once; picks the strongest week."""
    w = Window.partitionBy("sku", "warehouse").orderBy("week_start")
    changes = weekly.withColumn("change", F.col("price") / F.lag("price").over(w) - 1)
    per_week = changes.groupBy("sku", "week_start").agg(
        F.count(F.lit(1)).alias("active_warehouses"),
        F.count_if(flag(F.col("change") <= -big)).alias("drops_5"),
        F.count_if(flag(F.col("change") <= -small)).alias("drops_3"),
    )
    best = Window.partitionBy("sku").orderBy(F.col("drops_5").desc(), "week_start")
    return per_week.withColumn(
        "is_pick", (F.row_number().over(best) == 1) & (F.col("drops_5") > 0)
    )


def distribution_bins(reach: DataFrame, population: DataFrame, max_bin: int = 30,
                      sizes: DataFrame | None = None) -> DataFrame:
    """Histogram tables: tickets per shop, products per ticket, discount in 0.01 bins.

    Takes the combinations of kind visit and basket, and the discount population;
    ``sizes`` are the ``purchase_sizes`` of the former, where these are at hand.
    """
    sizes = purchase_sizes(reach) if sizes is None else sizes
    name = F.when(F.col("kind") == "visit", "tickets_per_client").otherwise("products_per_ticket")
    purchases = sizes.filter(F.col("v").between(1, max_bin + 1)).groupBy(
        name.alias("histogram"), F.least("v", F.lit(max_bin)).cast("double").alias("bin_low")
    ).agg(F.sum("owners").alias("count")).select("histogram", "bin_low", (F.col("bin_low") + 1).alias("bin_high"), "count")
    low = F.floor(F.col("discount") * 100) / 100
    discounts = population.groupBy(low.alias("bin_low")).agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("discount").alias("histogram"), "bin_low", (F.col("bin_low") + 0.01).alias("bin_high"), "count")
    return purchases.unionByName(discounts)
