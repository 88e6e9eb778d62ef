"""Reference SQL (DuckDB dialect) for promotion episodes and uplift."""

from demandkit.operators.economics_sql import MARGIN_RATES_CTE
from demandkit.operators.panels_sql import COMPLETE_SERIES_CTE

PROMO_EPISODES_CTE = COMPLETE_SERIES_CTE + r""",
series_length AS (SELECT sku, count(*) AS n FROM complete_series GROUP BY sku),
promoted AS (
  SELECT *, position - row_number() OVER (PARTITION BY sku ORDER BY position) AS island
  FROM complete_series WHERE coalesce(promo_share > 0.5, false)
),
runs AS (
  SELECT sku, island, min(position)::INTEGER AS start_index, max(position)::INTEGER AS end_index,
         min(week_start) AS start_week, max(week_start) AS end_week, count(*)::INTEGER AS n_weeks,
         sum(units) AS units, round_even(avg(promo_share), 3) AS mean_promo_share,
         round_even(avg(discount_depth), 4) AS mean_discount_depth
  FROM promoted GROUP BY sku, island HAVING count(*) >= 3
),
promo_episodes AS (
  SELECT r.sku, start_index, end_index, start_week, end_week, n_weeks, units, mean_promo_share,
         mean_discount_depth, start_index AS weeks_before, (l.n - 1 - end_index)::INTEGER AS weeks_after
  FROM runs r JOIN series_length l ON l.sku = r.sku
),
usable AS (SELECT * FROM promo_episodes WHERE weeks_before >= 4)"""

PROMO_EPISODES_SQL = "WITH " + PROMO_EPISODES_CTE + "\nSELECT * FROM promo_episodes"

EPISODE_ELIGIBILITY_SQL = "WITH " + PROMO_EPISODES_CTE + r"""
SELECT sku, count(*) AS detected, count(*) FILTER (WHERE weeks_before >= 4) AS usable,
       count(*) FILTER (WHERE weeks_after = 0) AS still_running
FROM promo_episodes GROUP BY sku"""

# Controls: other products quiet (share < 0.2) in a complete week at every
# week of the pre window (up to 6 rows before) and of the episode.
CONTROL_FACTOR_CTE = PROMO_EPISODES_CTE + r""",
win AS (
  SELECT u.sku, u.start_week, s.week_start,
         CASE WHEN s.position < u.start_index THEN 'pre' ELSE 'episode' END AS phase
  FROM usable u JOIN complete_series s
    ON s.sku = u.sku AND s.position BETWEEN greatest(u.start_index - 6, 0) AND u.end_index
),
win_size AS (SELECT sku, start_week, count(*) AS size FROM win GROUP BY sku, start_week),
quiet AS (
  SELECT sku AS control_sku, week_start, units FROM complete_series WHERE coalesce(promo_share < 0.2, false)
),
hits AS (
  SELECT w.sku, w.start_week, w.phase, w.week_start, q.control_sku, q.units
  FROM win w JOIN quiet q ON q.week_start = w.week_start AND q.control_sku <> w.sku
),
ctl AS (
  SELECT h.sku, h.start_week, h.control_sku
  FROM hits h JOIN win_size z ON z.sku = h.sku AND z.start_week = h.start_week
  GROUP BY h.sku, h.start_week, h.control_sku, z.size HAVING count(*) = z.size
),
control_weeks AS (
  SELECT h.sku, h.start_week, h.phase, h.week_start, sum(h.units) AS units
  FROM hits h JOIN ctl c ON c.sku = h.sku AND c.start_week = h.start_week AND c.control_sku = h.control_sku
  GROUP BY 1, 2, 3, 4
),
control_rates AS (
  SELECT sku, start_week, avg(units) FILTER (WHERE phase = 'episode') AS during,
         avg(units) FILTER (WHERE phase = 'pre') AS before
  FROM control_weeks GROUP BY sku, start_week
),
control_lists AS (
  SELECT sku, start_week, count(*) AS controls, list_sort(list(control_sku)) AS control_skus
  FROM ctl GROUP BY sku, start_week
),
control_factor AS (
  SELECT u.sku, u.start_week, coalesce(l.controls, 0) AS controls,
         coalesce(l.control_skus, []::VARCHAR[]) AS control_skus,
         CASE WHEN coalesce(l.controls, 0) > 0 THEN coalesce(r.during / NULLIF(r.before, 0), 1.0)
              ELSE 1.0 END AS factor_raw
  FROM usable u
  LEFT JOIN control_lists l ON l.sku = u.sku AND l.start_week = u.start_week
  LEFT JOIN control_rates r ON r.sku = u.sku AND r.start_week = u.start_week
)"""

CONTROL_FACTOR_SQL = "WITH " + CONTROL_FACTOR_CTE + r"""
SELECT sku, start_week, controls, control_skus, round_even(factor_raw, 3) AS factor FROM control_factor"""

EPISODE_UPLIFT_CTE = CONTROL_FACTOR_CTE + r""",
around AS (
  SELECT u.sku, u.start_week, u.n_weeks, s.units, s.promo_share, s.avg_net_price, s.avg_list_price,
         CASE WHEN s.position < u.start_index THEN 'pre'
              WHEN s.position <= u.end_index THEN 'episode' ELSE 'post' END AS phase
  FROM usable u JOIN complete_series s
    ON s.sku = u.sku AND s.position BETWEEN greatest(u.start_index - 6, 0) AND u.end_index + 6
),
ep_agg AS (
  SELECT sku, start_week, n_weeks,
         count(*) FILTER (WHERE phase = 'pre' AND coalesce(promo_share < 0.2, false)) AS nq,
         quantile_cont(units, 0.5) FILTER (WHERE phase = 'pre' AND coalesce(promo_share < 0.2, false)) AS med_q,
         quantile_cont(units, 0.5) FILTER (WHERE phase = 'pre') AS med_all,
         sum(units) FILTER (WHERE phase = 'episode') AS actual,
         count(*) FILTER (WHERE phase = 'post') AS post_weeks,
         sum(units) FILTER (WHERE phase = 'post') AS post_units,
         avg(avg_net_price) FILTER (WHERE phase = 'episode') AS price,
         avg(avg_list_price) FILTER (WHERE phase = 'episode') AS list
  FROM around GROUP BY sku, start_week, n_weeks
),
ep_base AS (
  SELECT a.*, CASE WHEN nq >= 3 THEN med_q ELSE med_all END AS b, coalesce(c.factor_raw, 1.0) AS f
  FROM ep_agg a LEFT JOIN control_factor c ON c.sku = a.sku AND c.start_week = a.start_week
),
ep_calc AS (
  SELECT *, b * n_weeks AS exp_naive, b * f * n_weeks AS exp_did,
         CASE WHEN post_weeks > 0 THEN post_units - b * f * post_weeks END AS post_delta
  FROM ep_base
),
episode_uplift AS (
  SELECT sku, start_week, n_weeks,
         round_even(b, 1) AS baseline_units, nq >= 3 AS baseline_is_clean,
         round_even(f, 3) AS control_factor, round_even(actual, 1) AS actual_units,
         round_even(exp_naive, 1) AS expected_naive, round_even(exp_did, 1) AS expected_did,
         round_even(actual - exp_naive, 1) AS uplift_naive,
         round_even((actual - exp_naive) * 100 / NULLIF(exp_naive, 0), 1) AS uplift_naive_pct,
         round_even(actual - exp_did, 1) AS uplift_did,
         round_even((actual - exp_did) * 100 / NULLIF(exp_did, 0), 1) AS uplift_did_pct,
         post_weeks::INTEGER AS post_weeks, round_even(post_delta, 1) AS post_delta,
         round_even(actual - exp_did + coalesce(post_delta, 0.0), 1) AS net_uplift,
         coalesce(post_delta < 0, false) AS pulled_forward,
         round_even(price, 2) AS avg_net_price, round_even(list, 2) AS avg_list_price,
         round_even((list - price) * actual, 0) AS discount_given
  FROM ep_calc
)"""

EPISODE_UPLIFT_SQL = "WITH " + EPISODE_UPLIFT_CTE + "\nSELECT * FROM episode_uplift"

# Money is computed in exact decimals from the rounded uplift figures, with the
# unit cost taken at its shortest decimal form, so a quotient such as
# 10.11 / 1.2 = 8.425 rounds half-even to 8.42 whatever its binary noise.
PROMO_ECONOMICS_CTE = EPISODE_UPLIFT_CTE + ",\n" + MARGIN_RATES_CTE + r""",
econ_base AS (
  SELECT e.*, m.margin_rate,
         (e.avg_list_price / (1 + m.margin_rate))::VARCHAR::DECIMAL(24, 12) AS cost,
         e.avg_net_price::DECIMAL(18, 4) - (e.avg_list_price / (1 + m.margin_rate))::VARCHAR::DECIMAL(24, 12)
           AS per_unit,
         (e.avg_net_price::DECIMAL(18, 4) - (e.avg_list_price / (1 + m.margin_rate))::VARCHAR::DECIMAL(24, 12))
           * e.net_uplift::DECIMAL(18, 4) AS inc,
         (e.avg_list_price::DECIMAL(18, 4) - e.avg_net_price::DECIMAL(18, 4)) * e.expected_did::DECIMAL(18, 4)
           AS sub
  FROM episode_uplift e LEFT JOIN margin_rates m ON m.sku = e.sku
),
promo_economics AS (
  SELECT sku, start_week, round_even(cost, 2)::DOUBLE AS unit_cost,
         round_even(per_unit, 2)::DOUBLE AS margin_per_unit,
         net_uplift AS incremental_units,
         round_even(inc, 0)::DOUBLE AS incremental_margin,
         round_even(sub, 0)::DOUBLE AS subsidy,
         round_even(inc - sub, 0)::DOUBLE AS net_margin_effect,
         CASE WHEN baseline_units IS NOT NULL AND margin_rate IS NOT NULL THEN
              CASE WHEN inc > sub THEN 'repeat' ELSE 'do not repeat' END END AS verdict
  FROM econ_base
),
evidence_grade AS (
  SELECT e.sku, e.start_week,
         (e.baseline_is_clean::INTEGER + coalesce(c.controls > 0, false)::INTEGER
          + coalesce(e.post_weeks > 0, false)::INTEGER)::INTEGER AS points
  FROM episode_uplift e LEFT JOIN control_factor c ON c.sku = e.sku AND c.start_week = e.start_week
)"""

PROMO_ECONOMICS_SQL = "WITH " + PROMO_ECONOMICS_CTE + "\nSELECT * FROM promo_economics"

EVIDENCE_GRADE_SQL = "WITH " + PROMO_ECONOMICS_CTE + r"""
SELECT sku, start_week, points,
       CASE points WHEN 3 THEN 'strong' WHEN 2 THEN 'moderate' ELSE 'weak' END AS grade
FROM evidence_grade"""

PROMO_VERDICTS_SQL = "WITH " + PROMO_ECONOMICS_CTE + r""",
j AS (SELECT p.*, g.points FROM promo_economics p JOIN evidence_grade g USING (sku, start_week)),
best AS (
  SELECT 'best_repeat' AS pick, sku, start_week, points, net_margin_effect, verdict FROM j
  WHERE verdict = 'repeat' ORDER BY points DESC, net_margin_effect DESC, sku, start_week LIMIT 1
),
worst AS (
  SELECT 'worst_do_not_repeat' AS pick, sku, start_week, points, net_margin_effect, verdict FROM j
  WHERE verdict = 'do not repeat' ORDER BY net_margin_effect, sku, start_week LIMIT 1
)
SELECT * FROM best UNION ALL SELECT * FROM worst"""

PROMO_CONTRAST_SQL = "WITH " + PROMO_ECONOMICS_CTE + r""",
j AS (
  SELECT p.sku, p.start_week, e.end_week, p.net_margin_effect
  FROM promo_economics p JOIN promo_episodes e ON e.sku = p.sku AND e.start_week = p.start_week
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY start_week, end_week
                               ORDER BY net_margin_effect DESC NULLS LAST, sku) AS w,
         row_number() OVER (PARTITION BY start_week, end_week
                            ORDER BY net_margin_effect ASC NULLS LAST, sku) AS l,
         count(DISTINCT sku) OVER (PARTITION BY start_week, end_week) AS skus
  FROM j
)
SELECT a.start_week, a.end_week, a.skus, a.sku AS winner_sku, a.net_margin_effect AS winner_effect,
       b.sku AS loser_sku, b.net_margin_effect AS loser_effect
FROM r a JOIN r b ON b.start_week = a.start_week AND b.end_week = a.end_week AND b.l = 1
WHERE a.w = 1 AND a.skus >= 2"""

COUNTERFACTUAL_SERIES_SQL = "WITH " + EPISODE_UPLIFT_CTE + r"""
SELECT e.sku, e.start_week AS episode_start, s.week_start, s.units AS actual,
       e.expected_did / e.n_weeks AS expected,
       s.position BETWEEN u.start_index AND u.end_index AS in_episode
FROM episode_uplift e
JOIN usable u ON u.sku = e.sku AND u.start_week = e.start_week
JOIN complete_series s ON s.sku = e.sku AND s.position BETWEEN greatest(u.start_index - 6, 0) AND u.end_index + 6"""

PROMO_UPLIFT_RUN_SQL = "WITH " + PROMO_ECONOMICS_CTE + r"""
SELECT e.sku, e.start_week, e.n_weeks, e.control_factor, e.net_uplift, p.net_margin_effect, p.verdict,
       CASE g.points WHEN 3 THEN 'strong' WHEN 2 THEN 'moderate' ELSE 'weak' END AS grade
FROM episode_uplift e
JOIN promo_economics p ON p.sku = e.sku AND p.start_week = e.start_week
JOIN evidence_grade g ON g.sku = e.sku AND g.start_week = e.start_week"""
