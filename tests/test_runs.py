"""Stage runs, resumption, and the jobs without reference SQL on odd rows."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from demandkit.plans import jobs, stages, storage
from demandkit.plans.tables import SellInData, table_path
from demandkit.sources import transactions as src
from tests import oracle

NO_SQL_JOBS = [
    "table_fingerprint", "approx_cardinality", "forecast_harmonic_ridge", "forecast_ets",
    "forecast_ensemble", "backtest", "model_leaderboard", "model_selection", "forward_forecast",
    "holdout_forecast", "forecast_totals", "forecast_allocation", "price_elasticity",
    "candidate_price_scoring", "price_response", "recommend_price", "break_even_price",
    "promo_effects", "promo_effect_sensitivity", "promo_effect_robustness",
]


@pytest.mark.parametrize("name", NO_SQL_JOBS)
def test_job_runs_on_odd_rows(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert df.count() > 0
    assert df.schema == getattr(jobs, name)(spark, odd_dir).schema


def test_candidate_scoring_keeps_every_proposal(spark, sf001):
    scored = jobs.candidate_price_scoring(spark, sf001)
    cands = SellInData(spark, sf001).candidates
    assert scored.count() == cands.count()
    bad = scored.filter(~F.col("in_band") & F.col("units").isNotNull()).count()
    assert bad == 0


def test_stage_reuses_completed_tables_and_rebuilds_on_new_input(spark, scratch_dir):
    root = f"{scratch_dir}/stage"
    calls = []

    def build():
        calls.append(1)
        return spark.range(3)

    first = storage.Stage(spark, root, "fp-1")
    assert first.ensure("t", build).count() == 3
    assert first.ensure("t", build).count() == 3
    assert len(calls) == 1
    storage.Stage(spark, root, "fp-2").ensure("t", build)
    assert len(calls) == 2


def test_missing_checkpoint_folder_is_an_error():
    def unset(key):
        raise KeyError(key)

    # Stands in for a session whose cluster names no checkpoint folder.
    session = SimpleNamespace(sparkContext=SimpleNamespace(getConf=lambda: {}), conf=SimpleNamespace(get=unset))
    with pytest.raises(storage.MissingStorageError):
        storage.shared_root(session)


def test_full_refresh_resumes_to_the_same_result(spark, sf0001, scratch_dir):
    whole = stages.forecast_then_allocate(spark, sf0001, out=f"{scratch_dir}/a").toPandas()
    # Simulate a stop after the first stage: only the flagged table and panel exist.
    data = SellInData(spark, sf0001)
    fp = src.layout_fingerprint(spark, table_path(sf0001, "sell_in_lines")).first()["fingerprint"]
    stage = storage.Stage(
        spark, storage.run_root(spark, "forecast_then_allocate", table_path(sf0001, "sell_in_lines"),
                                f"{scratch_dir}/b"), fp)
    stage.ensure("flagged", lambda: data.flagged, partition_by=["year", "month"])
    stage.ensure("weekly_panel", lambda: data.panel)
    resumed = stages.forecast_then_allocate(spark, sf0001, out=f"{scratch_dir}/b").toPandas()
    again = stages.forecast_then_allocate(spark, sf0001, out=f"{scratch_dir}/b").toPandas()
    assert not oracle.compare(resumed, whole)
    assert not oracle.compare(again, whole)
    assert len(whole) > 0
    # The full refresh allocates the same forecast as the stand-alone jobs.
    direct = jobs.forecast_allocation(spark, sf0001).toPandas()
    assert not oracle.compare(whole[list(direct.columns)], direct)


def test_audit_stage_publishes_headline_metrics(spark, sf0001, scratch_dir):
    out = {r["metric"]: r["value"] for r in stages.data_quality_audit(spark, sf0001, out=scratch_dir).collect()}
    assert out["rows"] == spark.read.parquet(table_path(sf0001, "sell_in_lines")).count()
    assert out["columns_missing"] == 1.0
    assert out["free_goods_passed"] == 1.0


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_approx_cardinality_is_within_five_percent(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    exact = {r["column_name"]: r["distinct_values"] for r in jobs.cardinality(spark, folder).collect()}
    approx = {r["column_name"]: r["distinct_values"] for r in jobs.approx_cardinality(spark, folder).collect()}
    assert set(exact) == set(approx)
    for name, n in exact.items():
        assert abs(approx[name] - n) <= 0.05 * n, (name, approx[name], n)


def test_fused_audit_tables_equal_the_standalone_audits(spark, odd_dir):
    from demandkit.operators import audit

    lines = SellInData(spark, odd_dir).lines
    measures, finishes = audit.one_pass_measures(lines)
    one = measures.checkpoint()
    for name, finish in finishes.items():
        got = finish(one).toPandas()
        want = getattr(audit, name)(lines).toPandas()
        assert not oracle.compare(got, want), name


def test_pricing_stage_recommends_what_the_single_jobs_do(spark, sf0001, scratch_dir):
    got = stages.price_recommendation_run(spark, sf0001, out=scratch_dir).select("sku", "recommended_price", "units", "margin")
    want = jobs.recommend_price(spark, sf0001).select(*got.columns)
    assert got.count() > 0 and not oracle.compare(got.toPandas(), want.toPandas())


def test_decision_sheet_repeats_the_single_jobs_and_is_overwritten(spark, sf0001, scratch_dir):
    stages.commercial_decision_run(spark, sf0001, out=scratch_dir)
    got = stages.commercial_decision_run(spark, sf0001, out=scratch_dir)
    assert got.count() == jobs.weekly_panel(spark, sf0001).select("sku").distinct().count()
    for job, theirs, ours in [
        (jobs.forecast_totals, "horizon_units", "forecast_units"),
        (jobs.discount_cushion, "cushion", "cushion"),
        (jobs.recommend_price, "recommended_price", "recommended_price"),
    ]:
        want = job(spark, sf0001).select("sku", F.col(theirs).alias(ours))
        assert not oracle.compare(got.select("sku", ours).dropna().toPandas(), want.dropna().toPandas()), ours


def test_exploration_publishes_what_its_single_jobs_return(spark, sf001, scratch_dir):
    summary = stages.exploration_report(spark, sf001, scratch_dir)
    assert not oracle.compare(summary.toPandas(), jobs.sku_summary(spark, sf001).toPandas())
    root = storage.run_root(spark, "exploration_report", table_path(sf001, "sell_in_lines"), scratch_dir)
    for name in ("warehouse_network", "revenue_concentration", "warehouse_last_sale", "warehouse_wind_down", "customer_base",
                 "discount_levels", "bonus_goods", "discount_dispersion", "variance_explained", "variance_threshold_sweep",
                 "distribution_bins", "panel_overview", "promo_overview", "monthly_seasonality", "synchronised_price_drop"):
        got = spark.read.parquet(f"{root}/{name}").toPandas()
        problems = oracle.compare(got, getattr(jobs, name)(spark, sf001).toPandas())
        assert not problems, f"{name}: " + " | ".join(problems)


def test_forecast_run_exports_the_best_model_of_its_backtest(spark, sf001, scratch_dir):
    forward = stages.demand_forecast_run(spark, sf001, scratch_dir).collect()
    root = storage.run_root(spark, "demand_forecast_run", table_path(sf001, "sell_in_lines"), scratch_dir)
    published = lambda name: spark.read.parquet(f"{root}/{name}")
    # The models without a free choice of fitting method score as in the backtest alone.
    fixed = published("backtest").filter(~F.col("model").isin("ets", "ensemble"))
    assert not oracle.compare(fixed.toPandas(), jobs.backtest(spark, sf001).toPandas())
    score = {}
    for r in published("backtest").collect():
        score.setdefault((r["sku"], r["model"]), []).append(r["wape"])
    best = {}
    for (sku, model), wapes in score.items():
        best[sku] = min(best.get(sku, (9.0, "")), (round(sum(wapes) / len(wapes), 4), model))
    future = {(r["sku"], r["h"], r["model"]): r["forecast"] for r in published("full_history_forecasts").collect()}
    assert len(forward) == 12 * len(best) > 0
    for r in forward:
        assert r["model"] == best[r["sku"]][1]
        assert r["units"] == pytest.approx(max(0.0, future[r["sku"], r["h"], r["model"]]), abs=0.5)
