"""Reference SQL (DuckDB dialect) for reading and flagging the extract.

Each constant is one self-contained query over the views ``sell_in_lines``,
``demand_plan`` and ``price_candidates``; tests run it in DuckDB and compare
with the Spark operator.  The ``*_CTE`` fragments are shared building blocks.
"""

from demandkit.operators.cleaning import RULES, SELECTORS

# Lines with the day-first sale date parsed; other layouts give null.
PARSED_LINES_CTE = r"""
parsed AS (
  SELECT year, month, warehouse, route, client_id, client_name, sku, sku_name,
         CASE WHEN regexp_matches(sale_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
              THEN try_strptime(sale_date, '%d/%m/%Y')::DATE END AS sale_date,
         ticket_id, qty, net, basket, category, brand, promo_id, promo_name, gross,
         subcategory, discount, reported_cost, received_at
  FROM sell_in_lines
)"""

# Parsed lines plus the eight never-null flags.
FLAGGED_LINES_CTE = PARSED_LINES_CTE + r""",
rules AS (
  SELECT *,
         coalesce(qty <= 0, false) AS is_zero_quantity,
         coalesce(net <= 0 AND qty > 0, false) AS is_zero_amount,
         coalesce(gross IS NULL OR reported_cost IS NULL, false) AS is_missing_money,
         coalesce(category IS NULL OR brand IS NULL OR basket IS NULL, false) AS is_incomplete_metadata,
         coalesce(discount < 0, false) AS is_negative_discount,
         coalesce(promo_id IS NOT NULL, false) AS is_promo
  FROM parsed
),
flagged AS (
  SELECT *,
         NOT is_zero_quantity AS usable_for_demand,
         NOT (is_zero_quantity OR is_zero_amount OR is_missing_money OR is_negative_discount)
           AS usable_for_price
  FROM rules
)"""

READ_TRANSACTIONS_SQL = "WITH " + PARSED_LINES_CTE + "\nSELECT * FROM parsed"

FLAG_RECORDS_SQL = "WITH " + FLAGGED_LINES_CTE + "\nSELECT * FROM flagged"

CLEANING_LOG_SQL = "WITH " + FLAGGED_LINES_CTE + r""",
total AS (SELECT count(*) AS n FROM flagged),
long AS (
  SELECT unnest([
    {'rule_name': 'is_zero_quantity', 'hit': is_zero_quantity},
    {'rule_name': 'is_zero_amount', 'hit': is_zero_amount},
    {'rule_name': 'is_missing_money', 'hit': is_missing_money},
    {'rule_name': 'is_incomplete_metadata', 'hit': is_incomplete_metadata},
    {'rule_name': 'is_negative_discount', 'hit': is_negative_discount},
    {'rule_name': 'is_promo', 'hit': is_promo},
    {'rule_name': 'usable_for_demand', 'hit': usable_for_demand},
    {'rule_name': 'usable_for_price', 'hit': usable_for_price}
  ]) AS r, qty
  FROM flagged
),
names AS (
  SELECT * FROM (VALUES {rule_rows}) AS v(rule_name, rule_text, rationale)
),
counts AS (
  SELECT r.rule_name AS rule_name, count(*) FILTER (WHERE r.hit) AS rows,
         coalesce(sum(qty) FILTER (WHERE r.hit), 0.0) AS units
  FROM long GROUP BY 1
)
SELECT n.rule_name, n.rule_text, coalesce(c.rows, 0) AS rows,
       round_even(100.0 * coalesce(c.rows, 0) / NULLIF(t.n, 0), 3) AS rows_pct,
       coalesce(c.units, 0.0) AS units, n.rationale
FROM names n LEFT JOIN counts c ON c.rule_name = n.rule_name CROSS JOIN total t
""".replace("{rule_rows}", ", ".join(
    "(" + ", ".join("'" + v.replace("'", "''") + "'" for v in entry) + ")"
    for entry in [(name, *rule) for name, rule in (RULES | SELECTORS).items()]
))
