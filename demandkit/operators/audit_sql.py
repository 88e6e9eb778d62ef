"""Reference SQL (DuckDB dialect) for the data-quality audit.

Queries that return one row per column or per check are generated from the
same column and check lists the operators use, as UNION ALL of one SELECT
per row over a single aggregate CTE.
"""

from demandkit.operators.audit import ENTITY_COLUMNS, GRAIN_KEYS
from demandkit.operators.cleaning_sql import PARSED_LINES_CTE
from demandkit.operators.economics_sql import MARGIN_RATES_CTE
from demandkit.sources.transactions import COLUMN_NAMES, DOCUMENTED_COLUMNS


def _values(rows) -> str:
    return ", ".join("(" + ", ".join(rows_i) + ")" for rows_i in rows)


# Delivered columns of the parsed extract against the documented list.
SCHEMA_CHECK_SQL = r"""
WITH documented AS (
  SELECT * FROM (VALUES """ + _values([(f"'{c}'", str(i)) for i, c in enumerate(DOCUMENTED_COLUMNS)]) + r""")
    AS v(column_name, pos)
),
delivered AS (
  SELECT column_name,
         CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
              WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date'
              WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp'
              ELSE lower(column_type) END AS data_type
  FROM (DESCRIBE WITH """ + PARSED_LINES_CTE + r""" SELECT * FROM parsed)
)
SELECT coalesce(d.column_name, v.column_name) AS column_name,
       v.column_name IS NOT NULL AS delivered,
       v.data_type,
       CASE WHEN v.column_name IS NULL THEN 'missing'
            WHEN d.column_name IS NULL THEN 'undocumented' END AS note
FROM documented d FULL OUTER JOIN delivered v ON v.column_name = d.column_name
"""

NULL_PROFILE_SQL = "WITH " + PARSED_LINES_CTE + r""",
counts AS (
  SELECT count(*) AS n, """ + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS n_{c}" for c in COLUMN_NAMES) + r"""
  FROM parsed
)
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, n_{c} AS nulls, round_even(100.0 * n_{c} / NULLIF(n, 0), 3) AS null_pct FROM counts"
    for c in COLUMN_NAMES)

CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values FROM sell_in_lines"
    for c in ENTITY_COLUMNS)

GRAIN_CHECK_SQL = "WITH " + PARSED_LINES_CTE + r""",
g AS (SELECT """ + ", ".join(GRAIN_KEYS) + r""", count(*) AS n FROM parsed GROUP BY """ + ", ".join(GRAIN_KEYS) + r""")
SELECT coalesce(sum(n), 0)::BIGINT AS rows,
       coalesce(sum(n) FILTER (WHERE """ + " OR ".join(f"{k} IS NULL" for k in GRAIN_KEYS) + r"""), 0)::BIGINT
         AS rows_with_null_key,
       coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS rows_in_duplicate_groups,
       coalesce(sum(n) FILTER (WHERE n > 1), 0) = 0 AS grain_is_unique
FROM g"""

_VALIDITY = [
    ("qty_zero", "qty = 0"),
    ("qty_negative", "qty < 0"),
    ("net_zero", "net = 0"),
    ("net_negative", "net < 0"),
    ("cost_null", "reported_cost IS NULL"),
    ("cost_nonpositive", "reported_cost <= 0"),
    ("discount_null", "discount IS NULL"),
    ("discount_negative", "discount < 0"),
    ("date_null", "sale_date IS NULL"),
    ("in_promotion", "promo_id IS NOT NULL"),
]

VALIDITY_CHECKS_SQL = "WITH " + PARSED_LINES_CTE + r""",
c AS (
  SELECT count(*) AS n, """ + ",\n         ".join(
    f"count(*) FILTER (WHERE {p}) AS r_{name}, coalesce(sum(qty) FILTER (WHERE {p}), 0.0) AS u_{name}, "
    f"coalesce(sum(net) FILTER (WHERE {p}), 0.0) AS a_{name}"
    for name, p in _VALIDITY) + r"""
  FROM parsed
)
""" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, r_{name} AS rows, round_even(100.0 * r_{name} / NULLIF(n, 0), 3) AS rows_pct, "
    f"u_{name} AS units, a_{name} AS amount FROM c"
    for name, _ in _VALIDITY)

DUPLICATE_ROWS_SQL = r"""
WITH g AS (
  SELECT count(*) AS n FROM sell_in_lines GROUP BY """ + ", ".join(COLUMN_NAMES) + r"""
)
SELECT coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS rows_in_exact_duplicate_groups,
       count(*) FILTER (WHERE n > 1) AS groups
FROM g"""

DATE_EVIDENCE_SQL = "WITH " + PARSED_LINES_CTE + r"""
SELECT count(*) FILTER (WHERE sale_date IS NOT NULL) AS rows_parsed,
       count(*) FILTER (WHERE sale_date IS NULL) AS rows_failed,
       count(*) FILTER (WHERE sale_date IS NOT NULL
                        AND coalesce(year(sale_date) = year AND month(sale_date) = month, false))
         AS rows_agreeing,
       count(*) FILTER (WHERE sale_date IS NOT NULL
                        AND NOT coalesce(year(sale_date) = year AND month(sale_date) = month, false))
         AS rows_disagreeing,
       coalesce(bool_or(day(sale_date) > 12), false) AS days_above_12_present
FROM parsed"""

TIME_COVERAGE_SQL = "WITH " + PARSED_LINES_CTE + r""",
c AS (
  SELECT min(sale_date) AS first_date, max(sale_date) AS last_date,
         count(DISTINCT sale_date) AS distinct_days,
         count(DISTINCT date_trunc('week', sale_date)) AS weeks_observed
  FROM parsed WHERE sale_date IS NOT NULL
)
SELECT first_date, last_date, distinct_days,
       (datediff('day', date_trunc('week', first_date), date_trunc('week', last_date)) // 7 + 1)::BIGINT
         AS weeks_spanned,
       weeks_observed,
       (datediff('day', date_trunc('week', first_date), date_trunc('week', last_date)) // 7 + 1
        - weeks_observed)::BIGINT AS weeks_missing
FROM c"""

_READINGS = [
    ("no_gap", "abs(gross - net) <= 0.01"),
    ("currency", "abs(discount - (gross - net)) <= 0.01"),
    ("fraction", "abs(discount - (gross - net) / NULLIF(gross, 0)) <= 0.001"),
    ("percent", "abs(discount - 100 * ((gross - net) / NULLIF(gross, 0))) <= 0.001"),
]
_SEGMENTS = [
    ("all", "true"),
    ("organic", "promo_id IS NULL"),
    ("promoted", "promo_id IS NOT NULL"),
    ("promoted_gap", "promo_id IS NOT NULL AND gross <> net"),
]

AMOUNT_RECONCILIATION_SQL = r"""
WITH c AS (
  SELECT """ + ",\n         ".join(
    [f"count(*) FILTER (WHERE coalesce({sp}, false)) AS n_{s}" for s, sp in _SEGMENTS]
    + [f"count(*) FILTER (WHERE coalesce(({sp}) AND gross <> 0 AND ({rp}), false)) AS m_{s}_{r}"
       for r, rp in _READINGS for s, sp in _SEGMENTS]) + r"""
  FROM sell_in_lines
)
""" + "\nUNION ALL\n".join(
    f"SELECT '{r}' AS reading, '{s}' AS segment, n_{s} AS rows, "
    f"round_even(100.0 * m_{s}_{r} / NULLIF(n_{s}, 0), 2) AS match_pct FROM c"
    for r, _ in _READINGS for s, _ in _SEGMENTS)

DISCOUNT_PROFILE_SQL = r"""
SELECT count(*) FILTER (WHERE discount IS NULL) AS null_count,
       count(*) FILTER (WHERE discount = 0) AS zero_count,
       count(*) FILTER (WHERE discount < 0) AS negative_count,
       count(*) FILTER (WHERE discount > 0) AS positive_count,
       count(*) FILTER (WHERE discount > 1) AS above_one_count,
       min(discount) AS min_value, max(discount) AS max_value,
       quantile_cont(discount, 0.5) FILTER (WHERE discount <> 0) AS median_nonzero,
       quantile_cont(discount, 0.95) FILTER (WHERE discount <> 0) AS p95_nonzero
FROM sell_in_lines"""

COST_STRUCTURE_SQL = r"""
WITH r AS (
  SELECT sku, reported_cost / gross AS ratio FROM sell_in_lines WHERE gross > 0 AND reported_cost > 0
),
a AS (
  SELECT sku, count(*) AS rows, round_even(avg(ratio), 6) AS ratio_mean,
         stddev_samp(ratio) AS ratio_std, count(DISTINCT ratio) AS ratio_distinct
  FROM r GROUP BY sku
)
SELECT sku, rows, ratio_mean, ratio_std, ratio_distinct,
       round_even(ratio_mean - 1, 4) AS implied_markup,
       round_even(1 - ratio_mean, 4) AS literal_margin
FROM a"""

PRICE_VARIATION_SQL = "WITH " + PARSED_LINES_CTE + r""",
r AS (
  SELECT sku, gross / qty AS unit_list, net / qty AS unit_net, date_trunc('week', sale_date) AS week
  FROM parsed WHERE qty > 0 AND gross > 0
),
a AS (
  SELECT sku, count(*) AS rows,
         count(DISTINCT unit_list) AS distinct_list_prices,
         count(DISTINCT unit_net) AS distinct_net_prices,
         round_even(min(unit_net), 3) AS net_min,
         round_even(quantile_cont(unit_net, 0.5), 3) AS net_median,
         round_even(max(unit_net), 3) AS net_max,
         count(DISTINCT week) AS weeks_observed
  FROM r GROUP BY sku
)
SELECT *, round_even(net_max / NULLIF(net_median, 0), 2) AS max_over_median FROM a"""

FREE_GOODS_CHECK_SQL = "WITH " + MARGIN_RATES_CTE + r""",
free AS (
  SELECT l.*, m.margin_rate,
         l.reported_cost IS NOT NULL AND m.margin_rate IS NOT NULL AS usable
  FROM sell_in_lines l LEFT JOIN margin_rates m ON m.sku = l.sku
  WHERE l.qty > 0 AND l.net <= 0 AND l.gross > 0
),
a AS (
  SELECT count(*) AS rows, coalesce(sum(qty), 0.0) AS units,
         count(*) FILTER (WHERE NOT usable) AS null_cost_rows,
         round_even(sum(net - gross / (1 + margin_rate)) FILTER (WHERE usable), 2) AS adopted_margin,
         round_even(sum(reported_cost - net) FILTER (WHERE usable), 2) AS rejected_margin
  FROM free
)
SELECT *, rows > 0 AS applicable,
       coalesce(rows > 0 AND adopted_margin < 0 AND rejected_margin > 0, false) AS passed
FROM a"""

INCOMPLETE_METADATA_SQL = "WITH " + PARSED_LINES_CTE + r"""
SELECT * FROM parsed
WHERE category IS NULL OR subcategory IS NULL OR brand IS NULL OR basket IS NULL OR sku_name IS NULL"""

BUNDLE_DISCOUNT_RECONCILIATION_SQL = r"""
WITH line AS (
  SELECT ticket_id, promo_id, gross, net, discount * gross AS weighted, discount IS NULL AS unrecorded
  FROM sell_in_lines WHERE promo_id IS NOT NULL AND gross IS NOT NULL
),
bundle AS (
  SELECT count(*) AS n, sum(gross) AS gross, sum(net) AS net, sum(weighted) AS weighted,
         bool_or(unrecorded) AS unrecorded
  FROM line GROUP BY ticket_id, promo_id
),
unit AS (
  SELECT 'line' AS level, gross, net, weighted, unrecorded FROM line
  UNION ALL SELECT 'bundle', gross, net, weighted, unrecorded FROM bundle
  UNION ALL SELECT 'multi_line_bundle', gross, net, weighted, unrecorded FROM bundle WHERE n > 1
),
judged AS (
  SELECT level, coalesce(NOT unrecorded AND gross <> 0
                         AND abs(weighted / gross - (gross - net) / gross) <= 0.001, false) AS ok
  FROM unit WHERE abs(gross - net) >= 0.005
)
SELECT l.level, count(ok) AS units, 100.0 * count(*) FILTER (WHERE ok) / nullif(count(ok), 0) AS match_pct
FROM (VALUES ('line'), ('bundle'), ('multi_line_bundle')) l(level) LEFT JOIN judged USING (level)
GROUP BY l.level
"""
