"""Every job that has reference SQL returns the same rows as DuckDB running it.

The jobs run on Spark over the sf0.01 tables and over the odd tables (nulls,
repeated rows, repeated keys); the SQL runs in DuckDB over the same Parquet
files.  Rows are compared as multisets with a small numeric tolerance.
"""

from __future__ import annotations

import pytest

from demandkit.operators import (
    allocation_sql,
    audit_sql,
    cleaning_sql,
    deliveries_sql,
    economics_sql,
    explore_sql,
    forecast_sql,
    naming_sql,
    panels_sql,
    pricing_sql,
    uplift_sql,
)
from demandkit.plans import jobs, stages
from tests import oracle

CASES = {
    "read_transactions": (jobs.read_transactions, cleaning_sql.READ_TRANSACTIONS_SQL),
    "flag_records": (jobs.flag_records, cleaning_sql.FLAG_RECORDS_SQL),
    "cleaning_log": (jobs.cleaning_log, cleaning_sql.CLEANING_LOG_SQL),
    "schema_check": (jobs.schema_check, audit_sql.SCHEMA_CHECK_SQL),
    "null_profile": (jobs.null_profile, audit_sql.NULL_PROFILE_SQL),
    "cardinality": (jobs.cardinality, audit_sql.CARDINALITY_SQL),
    "grain_check": (jobs.grain_check, audit_sql.GRAIN_CHECK_SQL),
    "validity_checks": (jobs.validity_checks, audit_sql.VALIDITY_CHECKS_SQL),
    "duplicate_rows": (jobs.duplicate_rows, audit_sql.DUPLICATE_ROWS_SQL),
    "date_evidence": (jobs.date_evidence, audit_sql.DATE_EVIDENCE_SQL),
    "time_coverage": (jobs.time_coverage, audit_sql.TIME_COVERAGE_SQL),
    "amount_reconciliation": (jobs.amount_reconciliation, audit_sql.AMOUNT_RECONCILIATION_SQL),
    "discount_profile": (jobs.discount_profile, audit_sql.DISCOUNT_PROFILE_SQL),
    "cost_structure": (jobs.cost_structure, audit_sql.COST_STRUCTURE_SQL),
    "price_variation": (jobs.price_variation, audit_sql.PRICE_VARIATION_SQL),
    "free_goods_check": (jobs.free_goods_check, audit_sql.FREE_GOODS_CHECK_SQL),
    "incomplete_metadata": (jobs.incomplete_metadata, audit_sql.INCOMPLETE_METADATA_SQL),
    "bundle_discount_reconciliation": (
        jobs.bundle_discount_reconciliation, audit_sql.BUNDLE_DISCOUNT_RECONCILIATION_SQL),
    "entity_name_variants": (jobs.entity_name_variants, naming_sql.ENTITY_NAME_VARIANTS_SQL),
    "largest_material_pairs": (jobs.largest_material_pairs, explore_sql.LARGEST_MATERIAL_PAIRS_SQL),
    "margin_rates": (jobs.margin_rates, economics_sql.MARGIN_RATES_SQL),
    "break_even_discount": (jobs.break_even_discount, economics_sql.BREAK_EVEN_DISCOUNT_SQL),
    "mean_promo_discount": (jobs.mean_promo_discount, economics_sql.MEAN_PROMO_DISCOUNT_SQL),
    "null_discount_share": (jobs.null_discount_share, economics_sql.NULL_DISCOUNT_SHARE_SQL),
    "discount_cushion": (jobs.discount_cushion, economics_sql.DISCOUNT_CUSHION_SQL),
    "cost_sensitivity": (jobs.cost_sensitivity, economics_sql.COST_SENSITIVITY_SQL),
    "panel_overview": (jobs.panel_overview, explore_sql.PANEL_OVERVIEW_SQL),
    "sku_summary": (jobs.sku_summary, explore_sql.SKU_SUMMARY_SQL),
    "promo_overview": (jobs.promo_overview, explore_sql.PROMO_OVERVIEW_SQL),
    "monthly_seasonality": (jobs.monthly_seasonality, explore_sql.MONTHLY_SEASONALITY_SQL),
    "price_volume_correlation": (jobs.price_volume_correlation, explore_sql.PRICE_VOLUME_CORRELATION_SQL),
    "warehouse_network": (jobs.warehouse_network, explore_sql.WAREHOUSE_NETWORK_SQL),
    "revenue_concentration": (jobs.revenue_concentration, explore_sql.REVENUE_CONCENTRATION_SQL),
    "warehouse_last_sale": (jobs.warehouse_last_sale, explore_sql.WAREHOUSE_LAST_SALE_SQL),
    "warehouse_wind_down": (jobs.warehouse_wind_down, explore_sql.WAREHOUSE_WIND_DOWN_SQL),
    "customer_base": (jobs.customer_base, explore_sql.CUSTOMER_BASE_SQL),
    "discount_levels": (jobs.discount_levels, explore_sql.DISCOUNT_LEVELS_SQL),
    "bonus_goods": (jobs.bonus_goods, explore_sql.BONUS_GOODS_SQL),
    "discount_dispersion": (jobs.discount_dispersion, explore_sql.DISCOUNT_DISPERSION_SQL),
    "variance_explained": (jobs.variance_explained, explore_sql.VARIANCE_EXPLAINED_SQL),
    "variance_threshold_sweep": (jobs.variance_threshold_sweep, explore_sql.VARIANCE_THRESHOLD_SWEEP_SQL),
    "warehouse_weekly_price": (jobs.warehouse_weekly_price, explore_sql.WAREHOUSE_WEEKLY_PRICE_SQL),
    "synchronised_price_drop": (jobs.synchronised_price_drop, explore_sql.SYNCHRONISED_PRICE_DROP_SQL),
    "distribution_bins": (jobs.distribution_bins, explore_sql.DISTRIBUTION_BINS_SQL),
    "weekly_panel": (jobs.weekly_panel, panels_sql.WEEKLY_PANEL_SQL),
    "promo_calendar": (jobs.promo_calendar, panels_sql.PROMO_CALENDAR_SQL),
    "complete_series": (jobs.complete_series, panels_sql.COMPLETE_SERIES_SQL),
    "calendar_series": (jobs.calendar_series, panels_sql.CALENDAR_SERIES_SQL),
    "repeated_delivery_run": (stages.repeated_delivery_run, deliveries_sql.REPEATS_BY_WEEK_SQL),
    "price_panel": (jobs.price_panel, panels_sql.PRICE_PANEL_SQL),
    "promo_week_shares": (jobs.promo_week_shares, panels_sql.PROMO_WEEK_SHARES_SQL),
    "warehouse_shares": (jobs.warehouse_shares, allocation_sql.WAREHOUSE_SHARES_SQL),
    "allocate_forecast": (jobs.allocate_forecast, allocation_sql.ALLOCATE_FORECAST_SQL),
    "allocation_basis": (jobs.allocation_basis, allocation_sql.ALLOCATION_BASIS_SQL),
    "allocation_reconciliation": (jobs.allocation_reconciliation, allocation_sql.ALLOCATION_RECONCILIATION_SQL),
    "excluded_pairs": (jobs.excluded_pairs, allocation_sql.EXCLUDED_PAIRS_SQL),
    "rolling_origins": (jobs.rolling_origins, forecast_sql.ROLLING_ORIGINS_SQL),
    "baseline_forecasts": (jobs.baseline_forecasts, forecast_sql.BASELINE_FORECASTS_SQL),
    "series_profile": (jobs.series_profile, forecast_sql.SERIES_PROFILE_SQL),
    "price_band": (jobs.price_band, pricing_sql.PRICE_BAND_SQL),
    "promo_episodes": (jobs.promo_episodes, uplift_sql.PROMO_EPISODES_SQL),
    "episode_eligibility": (jobs.episode_eligibility, uplift_sql.EPISODE_ELIGIBILITY_SQL),
    "control_factor": (jobs.control_factor, uplift_sql.CONTROL_FACTOR_SQL),
    "episode_uplift": (jobs.episode_uplift, uplift_sql.EPISODE_UPLIFT_SQL),
    "promo_economics": (jobs.promo_economics, uplift_sql.PROMO_ECONOMICS_SQL),
    "evidence_grade": (jobs.evidence_grade, uplift_sql.EVIDENCE_GRADE_SQL),
    "promo_verdicts": (jobs.promo_verdicts, uplift_sql.PROMO_VERDICTS_SQL),
    "promo_contrast": (jobs.promo_contrast, uplift_sql.PROMO_CONTRAST_SQL),
    "counterfactual_series": (jobs.counterfactual_series, uplift_sql.COUNTERFACTUAL_SERIES_SQL),
}


def _check(spark, folder: str, name: str) -> None:
    job, sql = CASES[name]
    got = job(spark, folder).toPandas()
    want = oracle.duck_connection(folder).execute(sql).df()
    problems = oracle.compare(got, want)
    assert not problems, f"{name}: " + " | ".join(problems)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_at_sf001(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    _check(spark, odd_dir, name)
