"""Reference SQL (DuckDB dialect) for unit economics."""

from demandkit.operators.cleaning_sql import FLAGGED_LINES_CTE

MARGIN_RATES_CTE = r"""
margin_rates AS (
  SELECT sku, round_even(sum(reported_cost) / sum(gross) - 1, 4) AS margin_rate, count(*) AS rows,
         round_even(sum(reported_cost) / sum(gross) - 1, 4) BETWEEN 0.20 AND 0.30 AS in_band
  FROM sell_in_lines WHERE gross > 0 AND reported_cost > 0 GROUP BY sku
)"""

MARGIN_RATES_SQL = "WITH " + MARGIN_RATES_CTE + "\nSELECT * FROM margin_rates"

BREAK_EVEN_DISCOUNT_SQL = "WITH " + MARGIN_RATES_CTE + r"""
SELECT sku, margin_rate, round_even(margin_rate / (1 + margin_rate), 4) AS break_even_discount
FROM margin_rates"""

MEAN_PROMO_DISCOUNT_CTE = FLAGGED_LINES_CTE + r""",
mean_promo_discount AS (
  SELECT sku, count(*) AS rows, sum(qty) AS units,
         sum(coalesce(discount, 0.0) * qty) / NULLIF(sum(qty), 0) AS mean_discount
  FROM flagged
  WHERE is_promo AND NOT is_zero_quantity AND NOT is_missing_money AND NOT is_negative_discount
  GROUP BY sku
)"""

MEAN_PROMO_DISCOUNT_SQL = "WITH " + MEAN_PROMO_DISCOUNT_CTE + "\nSELECT * FROM mean_promo_discount"

NULL_DISCOUNT_SHARE_CTE = r"""
null_discount_share AS (
  SELECT sku, promo_units, null_discount_units,
         round_even(100.0 * null_discount_units / NULLIF(promo_units, 0), 2) AS null_discount_pct
  FROM (
    SELECT sku, coalesce(sum(qty), 0.0) AS promo_units,
           coalesce(sum(qty) FILTER (WHERE discount IS NULL), 0.0) AS null_discount_units
    FROM sell_in_lines WHERE promo_id IS NOT NULL GROUP BY sku
  )
)"""

NULL_DISCOUNT_SHARE_SQL = "WITH " + NULL_DISCOUNT_SHARE_CTE + "\nSELECT * FROM null_discount_share"


def _discount_cushion_sql() -> str:
    from demandkit.operators.panels_sql import WEEKLY_PANEL_CTE

    return "WITH " + WEEKLY_PANEL_CTE + ",\n" + MARGIN_RATES_CTE + ",\n" + NULL_DISCOUNT_SHARE_CTE + r""",
mean_promo_discount AS (
  SELECT sku, sum(coalesce(discount, 0.0) * qty) / NULLIF(sum(qty), 0) AS mean_discount
  FROM flagged
  WHERE is_promo AND NOT is_zero_quantity AND NOT is_missing_money AND NOT is_negative_discount
  GROUP BY sku
),
depth AS (SELECT sku, avg(discount_depth) AS mean_depth FROM weekly_panel WHERE is_complete_week GROUP BY sku),
j AS (
  SELECT r.sku, round_even(r.margin_rate / (1 + r.margin_rate), 4) AS break_even_discount,
         m.mean_discount, n.null_discount_pct, d.mean_depth
  FROM margin_rates r
  LEFT JOIN mean_promo_discount m ON m.sku = r.sku
  LEFT JOIN null_discount_share n ON n.sku = r.sku
  LEFT JOIN depth d ON d.sku = r.sku
)
SELECT *, break_even_discount - mean_discount AS cushion,
       coalesce(break_even_discount - mean_discount < 0, false) AS below_cost,
       coalesce(break_even_discount - mean_discount >= 0 AND break_even_discount - mean_discount < 0.02, false)
         AS close_call
FROM j"""


def _cost_sensitivity_sql() -> str:
    from demandkit.operators.panels_sql import PRICE_PANEL_CTE

    return "WITH " + PRICE_PANEL_CTE + ",\n" + MARGIN_RATES_CTE + r""",
med AS (
  SELECT sku, median(list_price) AS median_list_price, median(price) AS median_price
  FROM price_panel GROUP BY sku
)
SELECT m.sku, r.margin_rate, m.median_list_price, m.median_price,
       m.median_list_price / (1 + r.margin_rate) AS adopted_cost,
       m.median_list_price * (1 + r.margin_rate) AS literal_cost,
       m.median_list_price / (1 + r.margin_rate) < m.median_price AS adopted_below_price,
       m.median_list_price * (1 + r.margin_rate) < m.median_price AS literal_below_price
FROM med m JOIN margin_rates r ON r.sku = m.sku"""


DISCOUNT_CUSHION_SQL = _discount_cushion_sql()
COST_SENSITIVITY_SQL = _cost_sensitivity_sql()
