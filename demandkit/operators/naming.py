"""Find names that the extract spells in more than one way."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Entity type: (id column, name column).  Centres have no id; their normal form stands in for it.
NAMED_ENTITIES = {
    "warehouse": (None, "warehouse"),
    "client": ("client_id", "client_name"),
    "product": ("sku", "sku_name"),
    "promotion": ("promo_id", "promo_name"),
}


def normal_form(name: str | Column) -> Column:
    """Outer white space removed, inner runs made one blank, lower case; accents stay."""
    return F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))


def entity_name_variants(lines: DataFrame) -> DataFrame:
    """Centres, shops, products and promotions with two or more exact names.

    The canonical name is the one on most rows (ties: first in code-point
    order).  ``is_cosmetic`` tells spellings of one name from a real renaming.
    Lines collapse to counts per exact name before anything is shuffled.
    """
    named = lines.select(F.inline(F.array(*[
        F.struct(
            F.lit(kind).alias("entity_type"),
            (F.col(key) if key else normal_form(name)).alias("entity_id"),
            F.col(name).alias("name"),
        )
        for kind, (key, name) in NAMED_ENTITIES.items()
    ]))).dropna()
    names = named.groupBy("entity_type", "entity_id", "name").agg(F.count(F.lit(1)).alias("n"))
    names = names.withColumn("normal", normal_form("name"))
    most_used = F.min(F.struct((-F.col("n")).alias("order"), F.col("name")))
    return (
        names.groupBy("entity_type", "entity_id")
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.sum("n").alias("rows"),
            most_used.alias("first"),
            (F.min("normal") == F.max("normal")).alias("is_cosmetic"),
        )
        .filter("spellings > 1")
        .select(
            "entity_type", "entity_id", "spellings", "rows",
            F.col("first.name").alias("canonical_name"),
            (F.col("rows") + F.col("first.order")).alias("variant_rows"),
            "is_cosmetic",
        )
    )
