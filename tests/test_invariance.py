"""Results do not depend on row order or file layout, and products do not affect each other."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from demandkit.plans import jobs
from tests import oracle

JOBS = ["weekly_panel", "price_elasticity", "backtest", "forecast_ets", "control_factor",
        "episode_uplift", "promo_effects", "warehouse_shares", "price_variation", "table_fingerprint"]


@pytest.fixture(scope="module")
def shuffled_copy(spark, data_root, tmp_path_factory):
    """The odd tables rewritten in a random row order across seven files."""
    src = f"{data_root}/odd"
    dst = str(tmp_path_factory.mktemp("shuffled"))
    lines = spark.read.parquet(f"{src}/sell_in_lines.parquet")
    lines.orderBy(F.rand(17)).repartition(7).write.parquet(f"{dst}/sell_in_lines.parquet")
    for name in ("demand_plan", "price_candidates"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{dst}/{name}.parquet")
    return dst


@pytest.mark.parametrize("name", JOBS)
def test_same_rows_whatever_the_layout(spark, odd_dir, shuffled_copy, name):
    a = getattr(jobs, name)(spark, odd_dir).toPandas()
    b = getattr(jobs, name)(spark, shuffled_copy).toPandas()
    problems = oracle.compare(a, b, rel=1e-9, abs_tol=1e-9)
    assert not problems, problems


def test_a_product_fits_the_same_alone(spark, odd_dir, tmp_path):
    lines = spark.read.parquet(f"{odd_dir}/sell_in_lines.parquet")
    sku = lines.groupBy("sku").count().orderBy(F.desc("count"), "sku").first()["sku"]
    alone = str(tmp_path / "alone")
    lines.filter(F.col("sku") == sku).write.parquet(f"{alone}/sell_in_lines.parquet")
    for name in ("price_elasticity", "backtest", "forecast_ets"):
        together = getattr(jobs, name)(spark, odd_dir).filter(F.col("sku") == sku).toPandas()
        single = getattr(jobs, name)(spark, alone).toPandas()
        problems = oracle.compare(together, single, rel=1e-9, abs_tol=1e-9)
        assert not problems, (name, problems)
