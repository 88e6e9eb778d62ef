"""Data-quality audit of the raw extract: measures, never modifies.

Each audit is one pass over the lines: conditional aggregates fused into a
single ``agg`` and unpivoted with ``inline`` when the result is one row per
check.  The one-row audits made of conditional counts and sums can also
share one aggregate (``one_pass_measures``), so a full audit scans the
extract once for all of them.  Group-by audits (grain, duplicates, per-product ratios) use partial
aggregation, so hot keys collapse map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandkit.functions.columns import count_where, flag, half_even, sum_where, week_start
from demandkit.operators.quantiles import exact_quantiles, value_counts
from demandkit.plans.storage import cut_lineage
from demandkit.sources.transactions import DOCUMENTED_COLUMNS

ENTITY_COLUMNS = (
    "sku", "warehouse", "route", "client_id", "ticket_id", "promo_id", "promo_name",
    "category", "subcategory", "brand", "basket",
)
GRAIN_KEYS = ("sale_date", "client_id", "sku", "ticket_id", "promo_id")


def _pct(part: Column, whole: Column, digits: int) -> Column:
    return half_even(F.try_divide(part * 100.0, whole), digits)


def _unpivot(one_row: DataFrame, entries: list[Column]) -> DataFrame:
    return one_row.select(F.inline(F.array(*entries)))


# Turns the one-row frame of an audit's measures into the audit's table.
Finish = Callable[[DataFrame], DataFrame]


def _one_pass(lines: DataFrame, parts) -> DataFrame:
    measures, finish = parts(lines, "")
    return finish(lines.agg(*measures))


def schema_check(lines: DataFrame, documented: Sequence[str] = DOCUMENTED_COLUMNS) -> DataFrame:
    """Delivered columns and types against the documented schema of the extract.

    Works on the schema only (metadata on the driver), never on rows.
    """
    delivered = {f.name: f.dataType.simpleString() for f in lines.schema.fields}
    names = list(documented) + [n for n in delivered if n not in set(documented)]
    rows = []
    for name in names:
        is_doc = name in documented
        is_del = name in delivered
        note = None if (is_doc and is_del) else ("missing" if is_doc else "undocumented")
        rows.append((name, is_del, delivered.get(name), note))
    schema = T.StructType([
        T.StructField("column_name", T.StringType()),
        T.StructField("delivered", T.BooleanType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("note", T.StringType()),
    ])
    return lines.sparkSession.createDataFrame(rows, schema)


def _null_parts(lines: DataFrame, p: str) -> tuple[list[Column], Finish]:
    cols = lines.columns
    measures = [F.count(F.lit(1)).alias(f"{p}rows")]
    measures += [F.count_if(F.col(c).isNull()).alias(f"{p}n{i}") for i, c in enumerate(cols)]

    def finish(one: DataFrame) -> DataFrame:
        entries = [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{p}n{i}").alias("nulls"),
                _pct(F.col(f"{p}n{i}"), F.col(f"{p}rows"), 3).alias("null_pct"),
            )
            for i, c in enumerate(cols)
        ]
        return _unpivot(one, entries)

    return measures, finish


def null_profile(lines: DataFrame) -> DataFrame:
    """Null count and percent (half-even, 3 decimals) for every column."""
    return _one_pass(lines, _null_parts)


def cardinality(lines: DataFrame, columns: Sequence[str] = ENTITY_COLUMNS) -> DataFrame:
    """Exact distinct non-null values per column; text compares exactly."""
    one = lines.agg(*[F.count_distinct(c).alias(f"d{i}") for i, c in enumerate(columns)])
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"d{i}").alias("distinct_values"))
        for i, c in enumerate(columns)
    ]
    return _unpivot(one, entries)


def approx_cardinality(lines: DataFrame, columns: Sequence[str] = ENTITY_COLUMNS,
                       rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts with fixed-size sketches merged map-side.

    Lines are unpivoted to (column, value) pairs and one sketch is kept per
    column, so each task ships one small sketch per column to the merge.  With
    ``rsd=0.01`` the standard error is 1%, well inside a 5% bound.
    """
    pairs = lines.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns
    ])))
    sketches = pairs.groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd).cast("long").alias("distinct_values")
    )
    names = lines.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name")
    )
    return names.join(sketches, "column_name", "left").select(
        "column_name", F.coalesce(F.col("distinct_values"), F.lit(0)).cast("long").alias("distinct_values")
    )


def grain_check(lines: DataFrame, keys: Sequence[str] = GRAIN_KEYS) -> DataFrame:
    """Rows, rows with a null key, rows in duplicate key groups, uniqueness.

    Nulls compare equal when grouping.  One partial aggregate on the keys,
    then a one-row total.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    groups = lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).withColumn("_null", any_null)
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("n"))), F.lit(0)).cast("long").alias(
            "rows_with_null_key"
        ),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias(
            "rows_in_duplicate_groups"
        ),
    ).withColumn("grain_is_unique", F.col("rows_in_duplicate_groups") == 0)


VALIDITY_CHECKS: tuple[tuple[str, callable], ...] = (
    ("qty_zero", lambda: F.col("qty") == 0),
    ("qty_negative", lambda: F.col("qty") < 0),
    ("net_zero", lambda: F.col("net") == 0),
    ("net_negative", lambda: F.col("net") < 0),
    ("cost_null", lambda: F.col("reported_cost").isNull()),
    ("cost_nonpositive", lambda: F.col("reported_cost") <= 0),
    ("discount_null", lambda: F.col("discount").isNull()),
    ("discount_negative", lambda: F.col("discount") < 0),
    ("date_null", lambda: F.col("sale_date").isNull()),
    ("in_promotion", lambda: F.col("promo_id").isNotNull()),
)


def _validity_parts(lines: DataFrame, p: str) -> tuple[list[Column], Finish]:
    measures = [F.count(F.lit(1)).alias(f"{p}rows")]
    for i, (_, pred) in enumerate(VALIDITY_CHECKS):
        measures += [
            count_where(pred()).alias(f"{p}r{i}"),
            sum_where(pred(), "qty").alias(f"{p}u{i}"),
            sum_where(pred(), "net").alias(f"{p}a{i}"),
        ]

    def finish(one: DataFrame) -> DataFrame:
        entries = [
            F.struct(
                F.lit(name).alias("check_name"),
                F.col(f"{p}r{i}").alias("rows"),
                _pct(F.col(f"{p}r{i}"), F.col(f"{p}rows"), 3).alias("rows_pct"),
                F.col(f"{p}u{i}").alias("units"),
                F.col(f"{p}a{i}").alias("amount"),
            )
            for i, (name, _) in enumerate(VALIDITY_CHECKS)
        ]
        return _unpivot(one, entries)

    return measures, finish


def validity_checks(lines: DataFrame) -> DataFrame:
    """Ten plausibility checks with the rows, units and money each one carries."""
    return _one_pass(lines, _validity_parts)


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Rows in groups of fully identical rows (all columns, nulls equal), and groups.

    Rows meet by a 128-bit hash of all their values and of which are null, so
    16 bytes a row are shuffled instead of whole rows.
    """
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in raw.columns])
    lane = lambda seed: F.xxhash64(F.lit(seed), nulls, *raw.columns)
    hashes = raw.select(lane(1).alias("first"), lane(2).alias("second"))
    groups = hashes.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows_in_exact_duplicate_groups"),
        F.count(F.lit(1)).alias("groups"),
    )


def _date_parts(lines: DataFrame, p: str) -> tuple[list[Column], Finish]:
    parsed = F.col("sale_date").isNotNull()
    agree = flag(
        (F.year("sale_date") == F.col("year")) & (F.month("sale_date") == F.col("month"))
    )
    names = ["rows_parsed", "rows_failed", "rows_agreeing", "rows_disagreeing", "days_above_12_present"]
    measures = [
        F.count_if(parsed).alias(f"{p}rows_parsed"),
        F.count_if(~parsed).alias(f"{p}rows_failed"),
        F.count_if(parsed & agree).alias(f"{p}rows_agreeing"),
        F.count_if(parsed & ~agree).alias(f"{p}rows_disagreeing"),
        F.coalesce(F.bool_or(F.dayofmonth("sale_date") > 12), F.lit(False)).alias(
            f"{p}days_above_12_present"
        ),
    ]

    def finish(one: DataFrame) -> DataFrame:
        return one.select(*[F.col(f"{p}{n}").alias(n) for n in names])

    return measures, finish


def date_evidence(lines: DataFrame) -> DataFrame:
    """Parsed and failed dates, agreement with year/month, and days above 12."""
    return _one_pass(lines, _date_parts)


def _coverage_parts(lines: DataFrame, p: str) -> tuple[list[Column], Finish]:
    # Null dates drop out by themselves: min, max and distinct counts skip nulls.
    measures = [
        F.min("sale_date").alias(f"{p}first_date"),
        F.max("sale_date").alias(f"{p}last_date"),
        F.count_distinct("sale_date").alias(f"{p}distinct_days"),
        F.count_distinct(week_start("sale_date")).alias(f"{p}weeks_observed"),
    ]

    def finish(one: DataFrame) -> DataFrame:
        spanned = (
            F.datediff(week_start(f"{p}last_date"), week_start(f"{p}first_date")) / 7 + 1
        ).cast("long")
        return one.select(
            F.col(f"{p}first_date").alias("first_date"),
            F.col(f"{p}last_date").alias("last_date"),
            F.col(f"{p}distinct_days").alias("distinct_days"),
            spanned.alias("weeks_spanned"),
            F.col(f"{p}weeks_observed").alias("weeks_observed"),
            (spanned - F.col(f"{p}weeks_observed")).alias("weeks_missing"),
        )

    return measures, finish


def time_coverage(lines: DataFrame) -> DataFrame:
    """First and last date, distinct days, and weeks spanned, observed and missing."""
    return _one_pass(lines, _coverage_parts)


def _reconciliation_parts(lines: DataFrame, p: str, tolerance: float = 0.01,
                          frac_tolerance: float = 0.001) -> tuple[list[Column], Finish]:
    gap = F.col("gross") - F.col("net")
    frac = F.try_divide(gap, F.nullif(F.col("gross"), F.lit(0.0)))
    readings = {
        "no_gap": F.abs(gap) <= tolerance,
        "currency": F.abs(F.col("discount") - gap) <= tolerance,
        "fraction": F.abs(F.col("discount") - frac) <= frac_tolerance,
        "percent": F.abs(F.col("discount") - frac * 100.0) <= frac_tolerance,
    }
    # Without a list amount there is nothing to reconcile, whichever way the discount is read.
    readings = {reading: (F.col("gross") != 0) & matches for reading, matches in readings.items()}
    promoted = F.col("promo_id").isNotNull()
    segments = {
        "all": F.lit(True),
        "organic": F.col("promo_id").isNull(),
        "promoted": promoted,
        "promoted_gap": promoted & (F.col("gross") != F.col("net")),
    }
    measures = []
    for s, seg in segments.items():
        measures.append(count_where(seg).alias(f"{p}{s}__rows"))
        for r, ok in readings.items():
            measures.append(count_where(seg & ok).alias(f"{p}{s}__{r}"))

    def finish(one: DataFrame) -> DataFrame:
        entries = [
            F.struct(
                F.lit(r).alias("reading"),
                F.lit(s).alias("segment"),
                F.col(f"{p}{s}__rows").alias("rows"),
                _pct(F.col(f"{p}{s}__{r}"), F.nullif(F.col(f"{p}{s}__rows"), F.lit(0)), 2).alias("match_pct"),
            )
            for r in readings
            for s in segments
        ]
        return _unpivot(one, entries)

    return measures, finish


def amount_reconciliation(lines: DataFrame, tolerance: float = 0.01,
                          frac_tolerance: float = 0.001) -> DataFrame:
    """Which reading of ``discount`` reconciles gross and net, per segment.

    Readings: no gap, discount in currency, as a fraction of gross, as a
    percent.  Segments: all, organic, promoted, promoted with a gap.  A line whose
    list amount is zero or that lacks an operand matches no reading.
    """
    return _one_pass(lines, lambda df, p: _reconciliation_parts(df, p, tolerance, frac_tolerance))


def discount_profile(lines: DataFrame) -> DataFrame:
    """Counts by sign, range, and exact median and p95 of the non-zero discounts."""
    d = F.col("discount")
    nonzero = exact_quantiles(value_counts(lines.filter(d != 0), "discount"), "discount", [0.5, 0.95])
    typical = nonzero.select("quantiles").scalar()
    return lines.agg(
        F.count_if(d.isNull()).alias("null_count"),
        F.count_if(d == 0).alias("zero_count"),
        F.count_if(d < 0).alias("negative_count"),
        F.count_if(d > 0).alias("positive_count"),
        F.count_if(d > 1).alias("above_one_count"),
        F.min(d).alias("min_value"),
        F.max(d).alias("max_value"),
    ).select("*", typical[0].alias("median_nonzero"), typical[1].alias("p95_nonzero"))


# One-row audits made only of conditional counts and sums.  They share one
# hash aggregate; distinct counts (time coverage) and exact percentiles
# (discount profile) stay in their own passes, because either would move the
# whole shared aggregate onto a slower plan (row expansion, sort-based merge).
ONE_PASS_AUDITS: dict[str, Callable[[DataFrame, str], tuple[list[Column], Finish]]] = {
    "null_profile": _null_parts,
    "validity_checks": _validity_parts,
    "date_evidence": _date_parts,
    "amount_reconciliation": _reconciliation_parts,
}


def one_pass_measures(lines: DataFrame) -> tuple[DataFrame, dict[str, Finish]]:
    """Every one-row audit's measures in a single aggregate over the lines.

    Returns the one-row measures frame and, per audit, the function turning
    that row into the audit's table.  A stage run aggregates once, stores the
    row, and derives the four tables from it, so the extract is scanned once
    for all of them.
    """
    measures: list[Column] = []
    finishes: dict[str, Finish] = {}
    for i, (name, parts) in enumerate(ONE_PASS_AUDITS.items()):
        m, finish = parts(lines, f"m{i}_")
        measures += m
        finishes[name] = finish
    return lines.agg(*measures), finishes


def cost_structure(lines: DataFrame) -> DataFrame:
    """Per product, delivered cost over list amount: level, spread, distinct values."""
    rows = lines.filter((F.col("gross") > 0) & (F.col("reported_cost") > 0)).withColumn(
        "ratio", F.col("reported_cost") / F.col("gross")
    )
    agg = rows.groupBy("sku").agg(
        F.count(F.lit(1)).alias("rows"),
        half_even(F.avg("ratio"), 6).alias("ratio_mean"),
        F.stddev_samp("ratio").alias("ratio_std"),
        F.count_distinct("ratio").alias("ratio_distinct"),
    )
    return agg.select(
        "sku",
        "rows",
        "ratio_mean",
        "ratio_std",
        "ratio_distinct",
        half_even(F.col("ratio_mean") - 1, 4).alias("implied_markup"),
        half_even(1 - F.col("ratio_mean"), 4).alias("literal_margin"),
    )


def price_variation(lines: DataFrame) -> DataFrame:
    """Per product spread of realised unit prices, to find products whose price moved.

    Lines collapse first to counts per (product, net price, list price, week),
    which are kept once; the distinct counts, extremes and the exact median
    (weighted by those counts) come from that much smaller table.
    """
    rows = lines.filter((F.col("qty") > 0) & (F.col("gross") > 0)).select(
        "sku",
        (F.col("gross") / F.col("qty")).alias("unit_list"),
        (F.col("net") / F.col("qty")).alias("unit_net"),
        week_start("sale_date").alias("week"),
    )
    combos = cut_lineage(rows.groupBy("sku", "unit_net", "unit_list", "week").agg(F.count(F.lit(1)).alias("n")))
    by_net = combos.groupBy("sku", "unit_net").agg(F.sum("n").alias("n"))
    medians = exact_quantiles(by_net, "unit_net", [0.5], ["sku"]).select(
        "sku", half_even(F.col("quantiles")[0], 3).alias("net_median"))
    net = by_net.groupBy("sku").agg(
        F.sum("n").alias("rows"),
        F.count("unit_net").alias("distinct_net_prices"),
        half_even(F.min("unit_net"), 3).alias("net_min"),
        half_even(F.max("unit_net"), 3).alias("net_max"),
    )
    lists = combos.groupBy("sku").agg(F.count_distinct("unit_list").alias("distinct_list_prices"))
    weeks = combos.groupBy("sku").agg(F.count_distinct("week").alias("weeks_observed"))
    agg = net.join(medians, "sku").join(lists, "sku").join(weeks, "sku")
    return agg.select(
        "sku",
        "rows",
        "distinct_list_prices",
        "distinct_net_prices",
        "net_min",
        "net_median",
        "net_max",
        "weeks_observed",
        half_even(F.try_divide(F.col("net_max"), F.nullif(F.col("net_median"), F.lit(0.0))), 2).alias(
            "max_over_median"
        ),
    )


def free_goods_check(lines: DataFrame, rates: DataFrame, fail: bool = False) -> DataFrame:
    """Gate the margin convention on free goods (units shipped for no money).

    Under the adopted reading (true cost = list / (1 + m)) free goods must lose
    money; under the rejected reading (cost as delivered) they would earn it.
    With ``fail`` set, executing the result raises when the gate applies and
    does not pass.
    """
    free = lines.filter((F.col("qty") > 0) & (F.col("net") <= 0) & (F.col("gross") > 0))
    joined = free.join(rates.select("sku", "margin_rate"), "sku", "left")
    usable = F.col("reported_cost").isNotNull() & F.col("margin_rate").isNotNull()
    one = joined.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("qty"), F.lit(0.0)).alias("units"),
        F.count_if(~usable).alias("null_cost_rows"),
        half_even(
            F.sum(F.when(usable, F.col("net") - F.col("gross") / (1 + F.col("margin_rate")))), 2
        ).alias("adopted_margin"),
        half_even(F.sum(F.when(usable, F.col("reported_cost") - F.col("net"))), 2).alias(
            "rejected_margin"
        ),
    )
    out = one.withColumn("applicable", F.col("rows") > 0).withColumn(
        "passed",
        flag(F.col("applicable") & (F.col("adopted_margin") < 0) & (F.col("rejected_margin") > 0)),
    )
    if fail:
        gate = F.assert_true(
            ~(F.col("applicable") & ~F.col("passed")),
            F.lit("margin convention gate failed: free goods do not lose money under the adopted reading"),
        )
        # The gate feeds an output column so the optimiser cannot prune it.
        out = out.withColumn("passed", F.coalesce(gate.cast("boolean"), F.col("passed")))
    return out


def incomplete_metadata(lines: DataFrame) -> DataFrame:
    """Lines with a null category, subcategory, brand, basket or product name."""
    cols = ("category", "subcategory", "brand", "basket", "sku_name")
    return lines.filter(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols]))


def bundle_discount_reconciliation(lines: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """How often the recorded discount agrees with the money, per line and per promotion bundle.

    A bundle is all lines of one promotion on one ticket.  Only lines and
    bundles whose list and net amounts differ by half a cent or more count; one
    with an unrecorded discount, or without a list amount, does not match.
    """

    def judged(gross: Column, net: Column, weighted: Column, unrecorded: Column) -> tuple[Column, Column]:
        differs = F.abs(gross - net) >= 0.005
        gap = F.abs(F.try_divide(weighted - (gross - net), F.nullif(gross, F.lit(0.0))))
        return differs, flag(differs & ~unrecorded & (gap <= tolerance))

    discount = F.col("discount")
    rows = lines.filter("promo_id IS NOT NULL AND gross IS NOT NULL")
    line, line_ok = judged(F.col("gross"), F.col("net"), discount * F.col("gross"), discount.isNull())
    bundles = rows.groupBy("ticket_id", "promo_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("gross").alias("gross"),
        F.sum("net").alias("net"),
        F.sum(discount * F.col("gross")).alias("weighted"),
        F.bool_or(discount.isNull()).alias("unrecorded"),
        F.count_if(line).alias("lines"),
        F.count_if(line_ok).alias("lines_ok"),
    )
    bundle, bundle_ok = judged(F.col("gross"), F.col("net"), F.col("weighted"), F.col("unrecorded"))
    several = F.col("n") > 1
    counts = {
        "line": (F.coalesce(F.sum("lines"), F.lit(0)), F.sum("lines_ok")),
        "bundle": (F.count_if(bundle), F.count_if(bundle_ok)),
        "multi_line_bundle": (F.count_if(bundle & several), F.count_if(bundle_ok & several)),
    }
    one = bundles.agg(*[
        F.struct(units.alias("units"), matching.alias("matching")).alias(level)
        for level, (units, matching) in counts.items()
    ])
    return _unpivot(one, [
        F.struct(
            F.lit(level).alias("level"),
            F.col(f"{level}.units").alias("units"),
            F.try_divide(F.col(f"{level}.matching") * 100.0, F.col(f"{level}.units")).alias("match_pct"),
        )
        for level in counts
    ])
