"""Reference SQL (DuckDB dialect) for names spelt in more than one way."""

ENTITY_NAME_VARIANTS_SQL = r"""
WITH named AS (
  SELECT 'warehouse' AS entity_type, lower(trim(regexp_replace(warehouse, '\s+', ' ', 'g'))) AS entity_id,
         warehouse AS name
  FROM sell_in_lines
  UNION ALL SELECT 'client', client_id, client_name FROM sell_in_lines
  UNION ALL SELECT 'product', sku, sku_name FROM sell_in_lines
  UNION ALL SELECT 'promotion', promo_id, promo_name FROM sell_in_lines
),
counts AS (
  SELECT entity_type, entity_id, name, count(*) AS n
  FROM named WHERE entity_id IS NOT NULL AND name IS NOT NULL GROUP BY entity_type, entity_id, name
),
names AS (
  SELECT *, row_number() OVER (PARTITION BY entity_type, entity_id ORDER BY n DESC, name) AS place FROM counts
)
SELECT entity_type, entity_id, count(*) AS spellings, sum(n)::BIGINT AS rows,
       max(name) FILTER (WHERE place = 1) AS canonical_name,
       coalesce(sum(n) FILTER (WHERE place > 1), 0)::BIGINT AS variant_rows,
       count(DISTINCT lower(trim(regexp_replace(name, '\s+', ' ', 'g')))) = 1 AS is_cosmetic
FROM names GROUP BY entity_type, entity_id HAVING count(*) > 1
"""
