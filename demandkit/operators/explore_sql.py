"""Reference SQL (DuckDB dialect) for the exploration profiles."""

from demandkit.operators.cleaning_sql import FLAGGED_LINES_CTE
from demandkit.operators.panels_sql import PROMO_CALENDAR_CTE, WEEKLY_PANEL_CTE

PANEL_OVERVIEW_SQL = "WITH " + WEEKLY_PANEL_CTE + r""",
per_sku AS (SELECT sku, count(*) FILTER (WHERE is_complete_week) AS complete FROM weekly_panel GROUP BY sku)
SELECT count(*) AS product_weeks,
       count(*) FILTER (WHERE is_complete_week) AS complete_product_weeks,
       count(*) FILTER (WHERE NOT is_complete_week) AS partial_product_weeks,
       min(week_start) FILTER (WHERE is_complete_week) AS first_complete_week,
       max(week_start) FILTER (WHERE is_complete_week) AS last_complete_week,
       count(DISTINCT sku) AS products,
       (SELECT quantile_cont(complete::DOUBLE, 0.5) FROM per_sku WHERE complete > 0)
         AS median_weeks_per_product
FROM weekly_panel"""

SKU_SUMMARY_CTE = WEEKLY_PANEL_CTE + r""",
sku_summary_raw AS (
  SELECT sku, count(*) AS weeks, sum(units) AS total_units, median(units) AS median_units,
         stddev_samp(units) / NULLIF(avg(units), 0) AS cv_sample,
         median(avg_net_price) AS median_price,
         round_even(quantile_cont(avg_net_price, 0.1), 2) AS p10_price,
         round_even(quantile_cont(avg_net_price, 0.9), 2) AS p90_price,
         median(promo_share) AS median_promo_share
  FROM weekly_panel WHERE is_complete_week GROUP BY sku
),
sku_summary AS (
  SELECT sku, weeks, total_units, median_units, cv_sample, median_price, p10_price, p90_price,
         round_even(p90_price / NULLIF(p10_price, 0), 2) AS price_spread, median_promo_share
  FROM sku_summary_raw
)"""

SKU_SUMMARY_SQL = "WITH " + SKU_SUMMARY_CTE + "\nSELECT * FROM sku_summary"

PROMO_OVERVIEW_SQL = "WITH " + PROMO_CALENDAR_CTE + r"""
SELECT count(DISTINCT promo_id) AS promotions, count(*) AS pairs,
       count(*) FILTER (WHERE is_material) AS material_pairs,
       coalesce(sum(units), 0.0) AS promo_units,
       quantile_cont(duration_days::DOUBLE, 0.5) AS median_duration_days
FROM promo_calendar"""

LARGEST_MATERIAL_PAIRS_SQL = "WITH " + PROMO_CALENDAR_CTE + r"""
SELECT row_number() OVER (ORDER BY units DESC, promo_id, sku)::INTEGER AS position, *
FROM promo_calendar WHERE is_material
ORDER BY position LIMIT 12
"""

MONTHLY_SEASONALITY_SQL = "WITH " + WEEKLY_PANEL_CTE + r"""
SELECT sku, month, median(units) AS median_units, count(*) AS weeks
FROM weekly_panel WHERE is_complete_week GROUP BY sku, month"""

PRICE_VOLUME_CORRELATION_SQL = "WITH " + SKU_SUMMARY_CTE + r""",
top AS (
  SELECT sku, price_spread FROM sku_summary ORDER BY price_spread DESC NULLS LAST, sku LIMIT 2
),
a AS (
  SELECT t.sku, t.price_spread, count(*) AS weeks, corr(p.avg_net_price, p.units) AS r,
         stddev_pop(p.avg_net_price) AS sx, stddev_pop(p.units) AS sy
  FROM top t JOIN weekly_panel p ON p.sku = t.sku AND p.is_complete_week
  GROUP BY t.sku, t.price_spread
)
SELECT sku, price_spread, weeks, CASE WHEN weeks >= 2 AND sx > 0 AND sy > 0 THEN r END AS correlation
FROM a"""

WAREHOUSE_NETWORK_CTE = FLAGGED_LINES_CTE + r""",
demand_all AS (SELECT * FROM flagged WHERE usable_for_demand),
reach AS (
  SELECT warehouse, count(DISTINCT route) AS routes, count(DISTINCT client_id) AS clients
  FROM demand_all GROUP BY warehouse
),
by_sku AS (SELECT warehouse, sku, coalesce(sum(net), 0.0) AS rev FROM demand_all GROUP BY warehouse, sku),
ranked_sku AS (
  SELECT *, row_number() OVER (PARTITION BY warehouse ORDER BY rev DESC, sku) AS rk,
         sum(rev) OVER (PARTITION BY warehouse) AS revenue
  FROM by_sku
),
warehouse_network AS (
  SELECT r.warehouse, r.routes, r.clients, s.revenue,
         s.revenue / NULLIF(r.clients, 0) AS revenue_per_client,
         s.revenue / NULLIF((SELECT sum(net) FROM demand_all), 0) AS revenue_share,
         s.sku AS top_sku, s.rev AS top_sku_revenue
  FROM reach r JOIN ranked_sku s ON s.warehouse = r.warehouse AND s.rk = 1
)"""

WAREHOUSE_NETWORK_SQL = "WITH " + WAREHOUSE_NETWORK_CTE + "\nSELECT * FROM warehouse_network"

REVENUE_CONCENTRATION_SQL = "WITH " + WAREHOUSE_NETWORK_CTE + r""",
ranked AS (
  SELECT *, row_number() OVER (ORDER BY revenue DESC, warehouse) AS rk FROM warehouse_network
)
SELECT coalesce(sum(revenue_share) FILTER (WHERE rk <= 2), 0.0) AS top2_share,
       coalesce(sum(revenue_share) FILTER (WHERE rk <= 5), 0.0) AS top5_share,
       count(*) AS warehouses,
       (SELECT count(DISTINCT route) FROM demand_all) AS routes,
       (SELECT count(DISTINCT client_id) FROM demand_all) AS clients,
       count(DISTINCT top_sku) <= 1 AS one_product_leads
FROM ranked"""

WAREHOUSE_LAST_SALE_SQL = "WITH " + FLAGGED_LINES_CTE + r""",
d AS (SELECT * FROM flagged WHERE usable_for_demand AND sale_date IS NOT NULL)
SELECT warehouse, max(sale_date) AS last_sale_date,
       datediff('day', max(sale_date), (SELECT max(sale_date) FROM d))::INTEGER AS days_before_end
FROM d GROUP BY warehouse"""

WAREHOUSE_WIND_DOWN_SQL = "WITH " + FLAGGED_LINES_CTE + r""",
m AS (
  SELECT warehouse, date_trunc('month', sale_date)::DATE AS month_start, count(DISTINCT ticket_id) AS tickets
  FROM flagged WHERE usable_for_demand AND sale_date IS NOT NULL GROUP BY 1, 2
)
SELECT warehouse, month_start, tickets,
       min(month_start) OVER (PARTITION BY warehouse) AS first_month,
       max(month_start) OVER (PARTITION BY warehouse) AS last_month,
       count(*) OVER (PARTITION BY warehouse) AS months_active
FROM m"""

_FREQUENCIES_CTE = FLAGGED_LINES_CTE + r""",
tpc AS (
  SELECT client_id, count(DISTINCT ticket_id) AS v FROM flagged WHERE usable_for_demand GROUP BY client_id
),
ppt AS (
  SELECT ticket_id, count(DISTINCT sku) AS v FROM flagged WHERE usable_for_demand GROUP BY ticket_id
)"""

CUSTOMER_BASE_SQL = "WITH " + _FREQUENCIES_CTE + r"""
SELECT (SELECT count(*) FROM tpc) AS clients,
       (SELECT count(*) FROM ppt) AS tickets,
       (SELECT quantile_cont(v::DOUBLE, 0.5) FROM tpc) AS median_tickets_per_client,
       (SELECT quantile_cont(v::DOUBLE, 0.9) FROM tpc) AS p90_tickets_per_client,
       (SELECT count(*) FILTER (WHERE v <= 3) / NULLIF(count(*), 0) FROM tpc) AS share_clients_upto_3,
       (SELECT quantile_cont(v::DOUBLE, 0.5) FROM ppt) AS median_products_per_ticket,
       (SELECT count(*) FILTER (WHERE v = 1) FROM ppt) AS single_product_tickets,
       (SELECT count(*) FILTER (WHERE v = 1) / NULLIF(count(*), 0) FROM ppt) AS single_product_share"""

# Promoted lines fit for a mean discount that carry a recorded discount.
_POPULATION = r"""
pop AS (
  SELECT * FROM flagged
  WHERE is_promo AND NOT is_zero_quantity AND NOT is_missing_money AND NOT is_negative_discount
    AND discount IS NOT NULL
)"""

DISCOUNT_POPULATION_CTE = FLAGGED_LINES_CTE + "," + _POPULATION

DISCOUNT_LEVELS_SQL = "WITH " + DISCOUNT_POPULATION_CTE + r"""
SELECT round_even(discount, 2) AS level, count(*) AS lines,
       count(*) / (SELECT count(*) FROM pop) AS share
FROM pop GROUP BY 1 ORDER BY lines DESC, level LIMIT 12"""

BONUS_GOODS_SQL = "WITH " + DISCOUNT_POPULATION_CTE + r"""
SELECT count(*) AS lines, count(DISTINCT discount) AS distinct_discounts,
       count(*) FILTER (WHERE discount = 1) AS lines_at_100,
       coalesce(sum(qty) FILTER (WHERE discount = 1), 0.0) AS units_at_100,
       count(*) FILTER (WHERE discount = 1 AND net = 0) / NULLIF(count(*) FILTER (WHERE discount = 1), 0)
         AS zero_net_share
FROM pop"""

_CLIENT_MOMENTS_CTE = DISCOUNT_POPULATION_CTE + r""",
cm AS (
  SELECT client_id, count(*) AS n, avg(discount) AS mean, stddev_samp(discount) AS std
  FROM pop GROUP BY client_id
)"""

DISCOUNT_DISPERSION_SQL = "WITH " + _CLIENT_MOMENTS_CTE + r"""
SELECT count(*) AS eligible_clients, quantile_cont(std, 0.5) AS median_within_std,
       stddev_samp(mean) AS between_std, (SELECT stddev_samp(discount) FROM pop) AS pooled_std
FROM cm WHERE n >= 10"""


def _eta_sql(group_col: str, name: str) -> str:
    return f"""
SELECT '{name}' AS grouping, count(*) AS lines, count(DISTINCT {group_col}) AS groups,
       CASE WHEN sum((discount - grand) ^ 2) > 0
            THEN (sum((discount - grand) ^ 2) - sum((discount - gmean) ^ 2)) / sum((discount - grand) ^ 2)
       END AS eta_squared
FROM (
  SELECT discount, {group_col},
         avg(discount) OVER () AS grand,
         avg(discount) OVER (PARTITION BY {group_col}) AS gmean
  FROM el
)"""


VARIANCE_EXPLAINED_SQL = "WITH " + _CLIENT_MOMENTS_CTE + r""",
el AS (SELECT p.* FROM pop p JOIN cm ON cm.client_id = p.client_id AND cm.n >= 10)
""" + _eta_sql("client_id", "client") + "\nUNION ALL\n" + _eta_sql("promo_id", "promotion")

VARIANCE_THRESHOLD_SWEEP_SQL = "WITH " + _CLIENT_MOMENTS_CTE + r""",
th AS (SELECT unnest([5, 10, 20, 50])::INTEGER AS min_lines),
el AS (
  SELECT th.min_lines, p.client_id, p.discount
  FROM th JOIN cm ON cm.n >= th.min_lines JOIN pop p ON p.client_id = cm.client_id
),
dev AS (
  SELECT min_lines, client_id, discount,
         avg(discount) OVER (PARTITION BY min_lines) AS grand,
         avg(discount) OVER (PARTITION BY min_lines, client_id) AS gmean
  FROM el
),
eta AS (
  SELECT min_lines, count(DISTINCT client_id) AS eligible_clients, count(*) AS lines,
         CASE WHEN sum((discount - grand) ^ 2) > 0
              THEN (sum((discount - grand) ^ 2) - sum((discount - gmean) ^ 2)) / sum((discount - grand) ^ 2)
         END AS eta_squared
  FROM dev GROUP BY min_lines
)
SELECT th.min_lines, coalesce(eta.eligible_clients, 0) AS eligible_clients,
       coalesce(eta.lines, 0) AS lines, eta.eta_squared
FROM th LEFT JOIN eta USING (min_lines)"""

WAREHOUSE_WEEKLY_PRICE_CTE = FLAGGED_LINES_CTE + r""",
warehouse_weekly_price AS (
  SELECT sku, date_trunc('week', sale_date)::DATE AS week_start, warehouse,
         coalesce(sum(qty), 0.0) AS units, coalesce(sum(net), 0.0) AS net_amount,
         coalesce(sum(net), 0.0) / NULLIF(coalesce(sum(qty), 0.0), 0) AS price
  FROM flagged WHERE usable_for_price AND sale_date IS NOT NULL
  GROUP BY 1, 2, 3
)"""

WAREHOUSE_WEEKLY_PRICE_SQL = "WITH " + WAREHOUSE_WEEKLY_PRICE_CTE + "\nSELECT * FROM warehouse_weekly_price"

SYNCHRONISED_PRICE_DROP_SQL = "WITH " + WAREHOUSE_WEEKLY_PRICE_CTE + r""",
ch AS (
  SELECT *, price / lag(price) OVER (PARTITION BY sku, warehouse ORDER BY week_start) - 1 AS change
  FROM warehouse_weekly_price
),
wk AS (
  SELECT sku, week_start, count(*) AS active_warehouses,
         count(*) FILTER (WHERE change <= -0.05) AS drops_5,
         count(*) FILTER (WHERE change <= -0.03) AS drops_3
  FROM ch GROUP BY sku, week_start
)
SELECT *, (row_number() OVER (PARTITION BY sku ORDER BY drops_5 DESC, week_start) = 1 AND drops_5 > 0)
         AS is_pick
FROM wk"""

DISTRIBUTION_BINS_SQL = "WITH " + _FREQUENCIES_CTE + "," + _POPULATION + r"""
SELECT 'tickets_per_client' AS histogram, (CASE WHEN v >= 30 THEN 30 ELSE v END)::DOUBLE AS bin_low,
       (CASE WHEN v >= 30 THEN 30 ELSE v END)::DOUBLE + 1 AS bin_high, count(*) AS count
FROM tpc WHERE v BETWEEN 1 AND 31 GROUP BY 2, 3
UNION ALL
SELECT 'products_per_ticket', (CASE WHEN v >= 30 THEN 30 ELSE v END)::DOUBLE,
       (CASE WHEN v >= 30 THEN 30 ELSE v END)::DOUBLE + 1, count(*)
FROM ppt WHERE v BETWEEN 1 AND 31 GROUP BY 2, 3
UNION ALL
SELECT 'discount', floor(discount * 100) / 100, floor(discount * 100) / 100 + 0.01, count(*)
FROM pop GROUP BY 2, 3"""
