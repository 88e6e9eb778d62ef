"""Lazily built, shared inputs for jobs that read a folder of tables.

``SellInData(spark, folder)`` knows where the extract, the demand plan and the
price proposals live and builds each derived frame (parsed lines, flags,
panels, series, rates) once per instance.  Frames are lazy Spark plans, except
the product-week panels, which are materialised once (see ``cut_lineage``)
because most jobs use them in several branches.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from demandkit.operators import cleaning, panels
from demandkit.plans.storage import cut_lineage
from demandkit.sources import transactions as src

SELL_IN = "sell_in_lines"
DEMAND_PLAN = "demand_plan"
PRICE_CANDIDATES = "price_candidates"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


class SellInData:
    """Derived frames over one folder holding the sell-in tables as Parquet."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    @cached_property
    def raw(self) -> DataFrame:
        return src.read_raw_lines(self.spark, self.path(SELL_IN))

    @cached_property
    def lines(self) -> DataFrame:
        return src.parse_lines(self.raw)

    @cached_property
    def delivered(self) -> DataFrame:
        """The extract with the columns and types its files have; only the sale date is parsed."""
        return src.delivered_lines(self.spark, self.path(SELL_IN))

    @cached_property
    def flagged(self) -> DataFrame:
        return cleaning.flag_records(self.lines)

    @cached_property
    def panel(self) -> DataFrame:
        return cut_lineage(panels.weekly_panel(self.flagged))

    @cached_property
    def demand(self) -> DataFrame:
        """The panel without its counts of tickets, clients and centres, which are dear and which models don't use."""
        return cut_lineage(panels.weekly_panel(self.flagged).drop("tickets", "clients", "warehouses"))

    @cached_property
    def series_full(self) -> DataFrame:
        return panels.series_with_prices(self.demand)

    @cached_property
    def series(self) -> DataFrame:
        return panels.complete_series(self.demand)

    @cached_property
    def price_panel(self) -> DataFrame:
        return panels.price_panel(self.flagged)

    @cached_property
    def price(self) -> DataFrame:
        """The price panel without its count of clients, which models don't use."""
        return cut_lineage(self.price_panel.drop("clients"))

    @cached_property
    def plan(self) -> DataFrame:
        return src.read_demand_plan(self.spark, self.path(DEMAND_PLAN))

    @cached_property
    def candidates(self) -> DataFrame:
        return src.read_price_candidates(self.spark, self.path(PRICE_CANDIDATES))
