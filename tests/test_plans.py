"""Plan checks: Python runs only in grouped or batched Arrow jobs, and windows are partitioned.

Row-at-a-time Python UDFs would leave Spark's generated code for every row,
and a window without a partition key runs in a single task.
"""

from __future__ import annotations

import contextlib
import inspect
import io
import re

import pytest

from demandkit.operators import explore
from demandkit.plans import jobs
from demandkit.plans.tables import SellInData

JOB_NAMES = sorted(
    name for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    and list(inspect.signature(fn).parameters) == ["spark", "folder"]
)

# Ranking distribution centres: their number is fixed and does not grow with the data.
BOUNDED_GLOBAL_WINDOWS = {"revenue_concentration"}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JOB_NAMES)
def test_plan_shape(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan
    if name not in BOUNDED_GLOBAL_WINDOWS:
        for first_arg in re.findall(r"windowspecdefinition\(([^,)]*)", plan):
            assert " ASC" not in first_arg and " DESC" not in first_arg, (name, first_arg)


@pytest.mark.parametrize("name", ["warehouse_network", "warehouse_last_sale", "warehouse_wind_down", "customer_base"])
def test_profile_reads_the_lines_once(spark, sf0001, name):
    assert len(re.findall(r"^\(\d+\) Scan parquet", _plan(getattr(jobs, name)(spark, sf0001)), re.M)) == 1


def test_tickets_are_combined_apart_and_by_short_keys(spark, sf0001):
    # Nearly every line brings a new ticket: wide keys, or other kinds beside them, overflow the memory of a task.
    plan = _plan(explore.sales_reach(SellInData(spark, sf0001).flagged))
    assert "Expand" not in plan
    assert re.findall(r"^Keys \[(\d+)\]", plan, re.M) == ["4"] * 4
    kinds = [set(re.findall(r"kind, (\w+)", line)) for line in plan.splitlines() if "inline" in line and "Arguments" in line]
    assert kinds == [{"month", "visit", "basket"}, {"route", "client", "product", "any_route", "any_client"}]


def test_every_job_is_checked():
    assert len(JOB_NAMES) >= 80


def test_the_window_check_sees_a_global_window(spark, sf0001):
    plan = _plan(jobs.revenue_concentration(spark, sf0001))
    firsts = re.findall(r"windowspecdefinition\(([^,)]*)", plan)
    assert any(" DESC" in f or " ASC" in f for f in firsts)
