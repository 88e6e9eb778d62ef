"""Reference SQL (DuckDB dialect) for backtest origins and closed-form forecasts."""

from demandkit.operators.panels_sql import COMPLETE_SERIES_CTE

SERIES_ARRAYS_CTE = COMPLETE_SERIES_CTE + r""",
series_arrays AS (
  SELECT sku, list(units ORDER BY position) AS y, count(*)::INTEGER AS n,
         max(week_start) AS last_week
  FROM complete_series GROUP BY sku
)"""

ROLLING_ORIGINS_SQL = "WITH " + SERIES_ARRAYS_CTE + r""",
candidates AS (
  SELECT sku, n, (n - 12 - i * 3)::INTEGER AS train_length
  FROM series_arrays CROSS JOIN range(0, 5) t(i)
)
SELECT sku,
       (row_number() OVER (PARTITION BY sku ORDER BY train_length) - 1)::INTEGER AS origin_rank,
       train_length, n AS n_weeks
FROM candidates WHERE train_length >= 24"""

BASELINE_FORECASTS_SQL = "WITH " + SERIES_ARRAYS_CTE + r""",
steps AS (
  SELECT a.*, t.h::INTEGER AS h FROM series_arrays a CROSS JOIN range(1, 13) t(h)
),
parts AS (
  SELECT sku, h, last_week + 7 * h AS week_start, n, y,
         y[n] AS naive,
         list_sum(list_slice(y, greatest(n - 3, 1), n)) / least(4, n) AS moving_average,
         CASE WHEN n >= 9 THEN list_sum(list_slice(y, n - 7, n - 4)) / 4 END AS previous
  FROM steps
)
SELECT sku, 'naive' AS model, h, week_start, naive AS forecast FROM parts
UNION ALL
SELECT sku, 'moving_average', h, week_start, moving_average FROM parts
UNION ALL
SELECT sku, 'seasonal_naive', h, week_start,
       CASE WHEN n >= 52 THEN y[n - 52 + ((h - 1) % 52) + 1] ELSE moving_average END FROM parts
UNION ALL
SELECT sku, 'damped_drift', h, week_start,
       CASE WHEN n < 9 THEN moving_average
            ELSE greatest(0.0, moving_average + (moving_average - previous) / 4
                               * (0.85 * (1 - pow(0.85, h)) / (1 - 0.85))) END
FROM parts"""

SERIES_PROFILE_SQL = "WITH " + COMPLETE_SERIES_CTE + r"""
SELECT sku, count(*) AS weeks, median(units) AS median_units,
       stddev_pop(units) / NULLIF(avg(units), 0) AS cv_population,
       median(promo_share) AS median_promo_share
FROM complete_series GROUP BY sku"""
