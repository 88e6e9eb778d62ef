"""Reference SQL (DuckDB dialect) for the weekly panels."""

from demandkit.operators.cleaning_sql import FLAGGED_LINES_CTE

# Weekly product panel of demand-usable lines with completeness and indices.
WEEKLY_PANEL_CTE = FLAGGED_LINES_CTE + r""",
demand AS (
  SELECT *, date_trunc('week', sale_date)::DATE AS week_start
  FROM flagged WHERE usable_for_demand AND sale_date IS NOT NULL
),
demand_bounds AS (SELECT min(sale_date) AS first_date, max(sale_date) AS last_date FROM demand),
panel_agg AS (
  SELECT sku, week_start,
         coalesce(sum(qty), 0.0) AS units,
         coalesce(sum(net), 0.0) AS net_amount,
         coalesce(sum(gross), 0.0) AS gross_amount,
         coalesce(sum(reported_cost), 0.0) AS cost,
         coalesce(sum(CASE WHEN is_promo THEN qty END), 0.0) AS promo_units,
         count(DISTINCT ticket_id) AS tickets,
         count(DISTINCT client_id) AS clients,
         count(DISTINCT warehouse) AS warehouses
  FROM demand GROUP BY sku, week_start
),
weekly_panel AS (
  SELECT sku, week_start, units, net_amount, gross_amount, cost, promo_units,
         tickets, clients, warehouses,
         net_amount / NULLIF(units, 0) AS avg_net_price,
         gross_amount / NULLIF(units, 0) AS avg_list_price,
         1 - (net_amount / NULLIF(units, 0)) / NULLIF(gross_amount / NULLIF(units, 0), 0)
           AS discount_depth,
         promo_units / NULLIF(units, 0) AS promo_share,
         (week_start >= b.first_date AND week_start + 7 <= b.last_date) AS is_complete_week,
         (datediff('day', date_trunc('week', b.first_date)::DATE, week_start) // 7)::INTEGER
           AS week_index,
         month(week_start)::INTEGER AS month,
         weekofyear(week_start)::INTEGER AS week_of_year
  FROM panel_agg CROSS JOIN demand_bounds b
)"""

COMPLETE_SERIES_CTE = WEEKLY_PANEL_CTE + r""",
complete_series AS (
  SELECT sku, week_start,
         (row_number() OVER (PARTITION BY sku ORDER BY week_start) - 1)::INTEGER AS position,
         units, avg_net_price, avg_list_price, promo_share, discount_depth, week_of_year,
         week_index
  FROM weekly_panel WHERE is_complete_week
)"""

# Complete weeks with the weeks without sales between them put back.
CALENDAR_SERIES_SQL = "WITH " + COMPLETE_SERIES_CTE + r""",
spans AS (SELECT sku, min(week_start) AS first_week, max(week_start) AS last_week FROM complete_series GROUP BY sku),
calendar AS (
  SELECT sku, first_week, unnest(generate_series(first_week, last_week, INTERVAL 7 DAY))::DATE AS week_start FROM spans
)
SELECT c.sku, c.week_start, ((c.week_start - c.first_week) // 7)::INTEGER AS position, coalesce(s.units, 0) AS units,
       s.avg_net_price, s.promo_share, s.discount_depth, weekofyear(c.week_start)::INTEGER AS week_of_year,
       s.sku IS NULL AS is_filled
FROM calendar c LEFT JOIN complete_series s ON s.sku = c.sku AND s.week_start = c.week_start"""

PRICE_PANEL_CTE = FLAGGED_LINES_CTE + r""",
priced AS (
  SELECT *, date_trunc('week', sale_date)::DATE AS week_start
  FROM flagged WHERE usable_for_price AND sale_date IS NOT NULL
),
price_weeks AS (
  SELECT sku, week_start,
         coalesce(sum(qty), 0.0) AS units,
         coalesce(sum(net), 0.0) AS net_amount,
         coalesce(sum(gross), 0.0) AS gross_amount,
         coalesce(sum(CASE WHEN is_promo THEN qty END), 0.0) AS promo_units,
         count(DISTINCT client_id) AS clients
  FROM priced GROUP BY sku, week_start
),
price_bounds AS (
  SELECT sku, min(sale_date) AS first_date, max(sale_date) AS last_date FROM priced GROUP BY sku
),
price_ranked AS (
  SELECT w.*, (row_number() OVER (PARTITION BY w.sku ORDER BY w.week_start) - 1)::INTEGER AS t,
         b.first_date, b.last_date
  FROM price_weeks w JOIN price_bounds b USING (sku)
),
price_panel AS (
  SELECT sku, week_start, t, units, net_amount, gross_amount, promo_units, clients,
         net_amount / NULLIF(units, 0) AS price,
         gross_amount / NULLIF(units, 0) AS list_price,
         promo_units / NULLIF(units, 0) AS promo_share,
         weekofyear(week_start)::INTEGER AS week_of_year
  FROM price_ranked
  WHERE week_start >= first_date AND week_start + 7 <= last_date
)"""

WEEKLY_PANEL_SQL = "WITH " + WEEKLY_PANEL_CTE + "\nSELECT * FROM weekly_panel"

COMPLETE_SERIES_SQL = "WITH " + COMPLETE_SERIES_CTE + r"""
SELECT sku, week_start, position, units, avg_net_price, promo_share, discount_depth, week_of_year
FROM complete_series"""

PRICE_PANEL_SQL = "WITH " + PRICE_PANEL_CTE + "\nSELECT * FROM price_panel"

PROMO_CALENDAR_CTE = FLAGGED_LINES_CTE + r""",
promo_calendar AS (
  SELECT promo_id, sku,
         min(sale_date) AS first_date, max(sale_date) AS last_date,
         (datediff('day', min(sale_date), max(sale_date)) + 1)::INTEGER AS duration_days,
         count(DISTINCT date_trunc('week', sale_date)) AS weeks_active,
         count(DISTINCT client_id) AS clients,
         count(DISTINCT warehouse) AS warehouses,
         coalesce(sum(qty), 0.0) AS units,
         coalesce(sum(net), 0.0) AS net_amount,
         coalesce(sum(gross), 0.0) AS gross_amount,
         1 - coalesce(sum(net), 0.0) / NULLIF(coalesce(sum(gross), 0.0), 0) AS depth,
         coalesce(sum(qty), 0.0) / NULLIF(count(DISTINCT date_trunc('week', sale_date)), 0)
           AS units_per_week,
         coalesce(sum(qty), 0.0) >= 500 AS is_material
  FROM flagged
  WHERE usable_for_demand AND is_promo AND sale_date IS NOT NULL
  GROUP BY promo_id, sku
)"""

PROMO_CALENDAR_SQL = "WITH " + PROMO_CALENDAR_CTE + "\nSELECT * FROM promo_calendar"

PROMO_WEEK_SHARES_SQL = "WITH " + FLAGGED_LINES_CTE + r""",
demand AS (
  SELECT *, date_trunc('week', sale_date)::DATE AS week_start
  FROM flagged WHERE usable_for_demand AND sale_date IS NOT NULL
),
weeks AS (SELECT sku, week_start, sum(qty) AS week_units FROM demand GROUP BY 1, 2),
promos AS (SELECT DISTINCT sku, promo_id FROM demand WHERE promo_id IS NOT NULL),
promo_units AS (
  SELECT sku, week_start, promo_id, sum(qty) AS units
  FROM demand WHERE promo_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT w.sku, w.week_start, p.promo_id, coalesce(u.units / NULLIF(w.week_units, 0), 0.0) AS share
FROM weeks w JOIN promos p ON p.sku = w.sku
LEFT JOIN promo_units u ON u.sku = w.sku AND u.week_start = w.week_start AND u.promo_id = p.promo_id
"""

# The flag-and-panel stage returns the weekly panel it publishes.
FLAG_AND_PANEL_SQL = WEEKLY_PANEL_SQL
