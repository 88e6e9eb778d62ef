"""Reference SQL (DuckDB dialect) for lines that the extract delivered more than once."""

# Repeats per product and week; of copies, the one received first is the original.
REPEATS_BY_WEEK_SQL = r"""
WITH marked AS (
  SELECT sku, qty, net, sale_date,
         row_number() OVER (
           PARTITION BY year, month, warehouse, route, client_id, client_name, sku, sku_name, sale_date, ticket_id, qty, net,
                        basket, category, subcategory, brand, promo_id, promo_name, gross, discount, reported_cost
           ORDER BY received_at) > 1 AS is_repeat
  FROM sell_in_lines
),
dated AS (
  SELECT *, date_trunc('week', try_strptime(sale_date, '%d/%m/%Y'))::DATE AS week_start
  FROM marked WHERE qty > 0 AND regexp_matches(sale_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
)
SELECT sku, week_start, sum(qty) AS units, count(*) FILTER (WHERE is_repeat) AS repeats,
       coalesce(sum(qty) FILTER (WHERE is_repeat), 0) AS repeated_units,
       coalesce(sum(net) FILTER (WHERE is_repeat), 0) AS repeated_net,
       coalesce(sum(qty) FILTER (WHERE NOT is_repeat), 0) AS units_once
FROM dated WHERE week_start IS NOT NULL GROUP BY sku, week_start"""
