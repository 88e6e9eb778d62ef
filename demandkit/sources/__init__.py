"""Readers and writers: the sell-in extract, the demand plan, price proposals,
published tables and CSV exports."""

from demandkit.sources.transactions import (
    read_demand_plan,
    read_price_candidates,
    read_raw_lines,
    read_transactions,
    table_fingerprint,
)

__all__ = [
    "read_demand_plan",
    "read_price_candidates",
    "read_raw_lines",
    "read_transactions",
    "table_fingerprint",
]
