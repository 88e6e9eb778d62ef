"""Column expressions on texts, all evaluated inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"


def word_array(text: Column) -> Column:
    """The words of a text: runs of characters other than space and tab to carriage return; null has none."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, "[\\x20\\x09-\\x0D]+"))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def hinted(small: DataFrame, most_rows: int = 10_000) -> DataFrame:
    """Ask for a broadcast of a materialised table if its counted rows are few; else leave the join to Spark."""
    return F.broadcast(small) if small.count() <= most_rows else small
