"""Reference SQL (DuckDB dialect) for the observed price band."""

from demandkit.operators.panels_sql import PRICE_PANEL_CTE

PRICE_BAND_SQL = "WITH " + PRICE_PANEL_CTE + r"""
SELECT sku, quantile_cont(price, 0.05) AS band_low, quantile_cont(price, 0.95) AS band_high,
       min(price) AS min_price, max(price) AS max_price, count(*) AS weeks
FROM price_panel GROUP BY sku"""
