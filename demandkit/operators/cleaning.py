"""Named cleaning rules that flag rows and never delete them.

A rule is a SQL condition and the reason for it, under the name of the flag
column it fills.  The condition is also what the cleaning log shows, so the
log can't disagree with the flags.  A condition on a null value is false.
Two selectors, ``usable_for_demand`` and ``usable_for_price``, are conditions
on the flags.  Callers may pass extra rules; they become extra flags.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.functions.columns import flag, half_even, sum0

RULES = {
    "is_zero_quantity": (
        "qty <= 0", "Lines without positive units (empty lines and returns) carry no demand."),
    "is_zero_amount": (
        "net <= 0 and qty > 0", "Units shipped for no money are free goods; they distort realised prices."),
    "is_missing_money": (
        "gross is null or reported_cost is null",
        "Without list amount or cost the line cannot enter price or margin work."),
    "is_incomplete_metadata": (
        "category is null or brand is null or basket is null",
        "Lines without descriptors cannot be grouped by product hierarchy."),
    "is_negative_discount": (
        "discount < 0", "A negative discount is a recording error in the bundle discount."),
    "is_promo": (
        "promo_id is not null", "Marks lines sold inside a promotion bundle; informative, not a defect."),
}

SELECTORS = {
    "usable_for_demand": (
        "not is_zero_quantity", "Demand counts every line that shipped units, promoted or not."),
    "usable_for_price": (
        "not (is_zero_quantity or is_zero_amount or is_missing_money or is_negative_discount)",
        "Price work needs positive units, positive money, list and cost, and a sane discount."),
}

FLAG_COLUMNS = [*RULES, *SELECTORS]


def flag_records(df: DataFrame, extra_rules: Mapping[str, tuple[str, str]] | None = None) -> DataFrame:
    """Add one never-null boolean column per rule plus the two usability selectors.

    Narrow: one projection over the input, no shuffle, row count unchanged.
    """
    for step in (RULES | dict(extra_rules or {}), SELECTORS):
        df = df.withColumns({name: flag(F.expr(condition)) for name, (condition, _) in step.items()})
    return df


def cleaning_log(flagged: DataFrame, extra_rules: Mapping[str, tuple[str, str]] | None = None) -> DataFrame:
    """One row per rule and selector: rows and units it touches, text and rationale.

    A single pass of conditional aggregates over the flagged table.
    """
    entries = [(name, *rule) for name, rule in (RULES | dict(extra_rules or {}) | SELECTORS).items()]
    aggs = [F.count(F.lit(1)).alias("__all")]
    for name, _, _ in entries:
        aggs.append(F.count_if(F.col(name)).alias(f"{name}__rows"))
        aggs.append(sum0(F.when(F.col(name), F.col("qty"))).alias(f"{name}__units"))
    totals = flagged.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(name).alias("rule_name"),
            F.lit(text).alias("rule_text"),
            F.col(f"{name}__rows").alias("rows"),
            F.col(f"{name}__units").alias("units"),
            F.lit(why).alias("rationale"),
        )
        for name, text, why in entries
    ])
    return (
        totals.select(F.col("__all"), F.inline(rows))
        .select(
            "rule_name",
            "rule_text",
            "rows",
            half_even(F.try_divide(F.col("rows") * 100.0, F.col("__all")), 3).alias("rows_pct"),
            "units",
            "rationale",
        )
    )
