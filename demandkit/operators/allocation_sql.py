"""Reference SQL (DuckDB dialect) for warehouse shares and allocation."""

from demandkit.operators.allocation import SILENT_REASON
from demandkit.operators.panels_sql import WEEKLY_PANEL_CTE

# Shares at the default origin: the Monday after the panel's last complete week.
WAREHOUSE_SHARES_CTE = WEEKLY_PANEL_CTE + r""",
origin AS (SELECT max(week_start) + 7 AS origin FROM weekly_panel WHERE is_complete_week),
pairs AS (
  SELECT sku, warehouse, coalesce(sum(qty), 0.0) AS units, max(sale_date) AS last_sale
  FROM flagged CROSS JOIN origin o
  WHERE usable_for_demand AND sale_date >= o.origin - 364 AND sale_date < o.origin
  GROUP BY sku, warehouse
),
pair_state AS (
  SELECT p.*, p.last_sale >= o.origin - 56 AS is_live FROM pairs p CROSS JOIN origin o
),
warehouse_shares AS (
  SELECT sku, warehouse, units, last_sale, is_live,
         CASE WHEN is_live
              THEN round_even(units / NULLIF(sum(CASE WHEN is_live THEN units END)
                                                OVER (PARTITION BY sku), 0), 6)
              ELSE 0.0 END AS share,
         CASE WHEN NOT is_live THEN '""" + SILENT_REASON.format(weeks=8) + r"""' END AS reason
  FROM pair_state
),
allocated AS (
  SELECT d.week_start, d.sku, s.warehouse, s.share,
         round_even(d.units * s.share, 1) AS allocated_units
  FROM demand_plan d JOIN warehouse_shares s ON s.sku = d.sku AND s.is_live
)"""

WAREHOUSE_SHARES_SQL = "WITH " + WAREHOUSE_SHARES_CTE + "\nSELECT * FROM warehouse_shares"

ALLOCATE_FORECAST_SQL = "WITH " + WAREHOUSE_SHARES_CTE + "\nSELECT * FROM allocated"

ALLOCATION_BASIS_SQL = "WITH " + WAREHOUSE_SHARES_CTE + r"""
SELECT (SELECT count(*) FILTER (WHERE is_live) FROM warehouse_shares) AS live_pairs,
       (SELECT count(*) FILTER (WHERE NOT is_live) FROM warehouse_shares) AS excluded_pairs,
       (SELECT count(DISTINCT sku) FROM demand_plan) AS planned_skus,
       (SELECT count(DISTINCT warehouse) FROM allocated) AS warehouses_receiving"""

EXCLUDED_PAIRS_SQL = "WITH " + WAREHOUSE_SHARES_CTE + r"""
SELECT sku, warehouse, units, last_sale, reason FROM warehouse_shares WHERE NOT is_live"""

ALLOCATION_RECONCILIATION_SQL = "WITH " + WAREHOUSE_SHARES_CTE + r""",
planned AS (SELECT sku, sum(units) AS forecast_total FROM demand_plan GROUP BY sku),
alloc AS (SELECT sku, sum(allocated_units) AS allocated_total FROM allocated GROUP BY sku)
SELECT coalesce(p.sku, a.sku) AS sku, p.forecast_total, a.allocated_total,
       a.allocated_total - p.forecast_total AS difference
FROM planned p FULL OUTER JOIN alloc a ON a.sku = p.sku"""


# Allocation of the supplied plan with the origin at the plan's first week.
WAREHOUSE_ALLOCATION_RUN_SQL = ALLOCATE_FORECAST_SQL.replace(
    "origin AS (SELECT max(week_start) + 7 AS origin FROM weekly_panel WHERE is_complete_week)",
    "origin AS (SELECT min(week_start) AS origin FROM demand_plan)",
)
