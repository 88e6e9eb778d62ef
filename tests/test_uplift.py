"""Promotion shares, episodes, difference-in-differences uplift and promotion effects."""

from __future__ import annotations

import datetime as dt
import random
import re

import numpy as np
import pytest

from demandkit.operators import panels, uplift
from tests.frames import flagged, monday


def _week_lines(week: int, sku: str, parts: dict) -> list[dict]:
    out = []
    for promo, qty in parts.items():
        out.append(dict(sku=sku, sale_date=monday(week), qty=float(qty), net=float(qty),
                        promo_id=promo, ticket_id=f"{sku}-{week}-{promo}"))
    return out


def test_concurrent_promotions_share_the_week(spark):
    rows = (_week_lines(0, "P", {"A": 100}) + _week_lines(1, "P", {"A": 60, "B": 40})
            + _week_lines(2, "P", {None: 80}))
    shares = {(r["week_start"], r["promo_id"]): r["share"]
              for r in panels.promo_week_shares(flagged(spark, rows)).collect()}
    assert shares[(monday(1), "A")] == pytest.approx(0.6)
    assert shares[(monday(1), "B")] == pytest.approx(0.4)
    assert shares[(monday(2), "A")] == 0.0 and shares[(monday(2), "B")] == 0.0
    assert shares[(monday(0), "B")] == 0.0


def test_share_denominator_is_the_whole_week(spark):
    rows = _week_lines(0, "P", {"A": 40, None: 60})
    share = panels.promo_week_shares(flagged(spark, rows)).first()
    assert share["share"] == pytest.approx(0.4)


SERIES_SCHEMA = ("sku string, week_start date, position int, units double, avg_net_price double, "
                 "avg_list_price double, promo_share double, discount_depth double, week_of_year int")


def _series(spark, per_sku: dict):
    rows = []
    for sku, weeks in per_sku.items():
        for i, (units, share) in enumerate(weeks):
            d = monday(i)
            rows.append((sku, d, i, float(units), 8.0 if share > 0.5 else 10.0, 10.0, float(share),
                         0.2 if share > 0.5 else 0.0, d.isocalendar()[1]))
    return spark.createDataFrame(rows, SERIES_SCHEMA)


def _episode_case(spark):
    treated = [(100, 0.0)] * 6 + [(200, 0.8)] * 3 + [(90, 0.0)] * 6
    control = [(50, 0.0)] * 6 + [(55, 0.0)] * 3 + [(50, 0.0)] * 6
    return _series(spark, {"T": treated, "C": control})


def test_episode_uplift_case(spark):
    series = _episode_case(spark)
    episodes = uplift.promo_episodes(series)
    eps = episodes.collect()
    assert len(eps) == 1
    ep = eps[0]
    assert ep["sku"] == "T" and ep["start_index"] == 6 and ep["end_index"] == 8
    assert ep["weeks_before"] == 6 and ep["weeks_after"] == 6
    usable = uplift.usable_episodes(episodes)
    factors = uplift.control_factor(usable, series)
    f = factors.first()
    assert f["controls"] == 1 and list(f["control_skus"]) == ["C"]
    assert f["factor_raw"] == pytest.approx(1.1)
    est = uplift.episode_uplift(usable, series, factors).first()
    assert est["baseline_units"] == 100.0 and est["baseline_is_clean"] is True
    assert est["expected_did"] == pytest.approx(330.0)
    assert est["uplift_did"] == pytest.approx(270.0)
    assert est["post_delta"] == pytest.approx(6 * 90 - 6 * 110)
    assert est["net_uplift"] == pytest.approx(150.0)
    assert est["pulled_forward"] is True
    grade = uplift.evidence_grade(uplift.episode_uplift(usable, series, factors), factors).first()
    assert grade["grade"] == "strong"


def test_thresholds_are_strict(spark):
    # A share of exactly 0.5 is not promoted; exactly 0.2 is not quiet.
    weeks = [(100, 0.0)] * 5 + [(100, 0.5)] * 4 + [(100, 0.0)] * 2
    assert uplift.promo_episodes(_series(spark, {"T": weeks})).count() == 0
    treated = [(100, 0.0)] * 6 + [(200, 0.8)] * 3
    control = [(50, 0.2)] * 9
    series = _series(spark, {"T": treated, "C": control})
    usable = uplift.usable_episodes(uplift.promo_episodes(series))
    f = uplift.control_factor(usable, series).first()
    assert f["controls"] == 0 and f["factor_raw"] == 1.0


def _made_up_history(spark, weeks=90, products=40, seed=3):
    """Invented products over more than 64 weeks, with gaps, promotions and weeks that are neither quiet nor promoted."""
    draw = random.Random(seed)
    rows = []
    for i in range(products):
        share, position = 0.0, 0
        for week in range(weeks):
            if draw.random() < 0.12:
                share = draw.choice([0.0, 0.0, 0.1, 0.2, 0.9]) if i % 4 else 0.0
            if draw.random() > 0.004 * (i % 5):
                rows.append((f"P{i:02}", monday(week), position, float(draw.randint(0, 90)), 9.0, 10.0, share, 0.1, 1))
                position += 1
    return rows, spark.createDataFrame(rows, SERIES_SCHEMA)


@pytest.mark.parametrize("most_windows", [20_000, 1])
def test_controls_equal_a_search_week_by_week(spark, monkeypatch, most_windows):
    monkeypatch.setattr(uplift, "MOST_WINDOWS", most_windows)
    rows, series = _made_up_history(spark)
    episodes = uplift.usable_episodes(uplift.promo_episodes(series))
    found = {(r["sku"], r["start_week"]): r for r in uplift.control_factor(episodes, series).collect()}
    units = {(r[0], r[1]): r[3] for r in rows if r[6] < 0.2}
    by_product = {sku: [r[1] for r in rows if r[0] == sku] for sku in {r[0] for r in rows}}
    with_controls = 0
    for e in episodes.collect():
        own = by_product[e["sku"]]
        before = own[max(e["start_index"] - 6, 0):e["start_index"]]
        during = own[e["start_index"]:e["end_index"] + 1]
        controls = [sku for sku in sorted(by_product) if all((sku, week) in units for week in before + during)]
        rate = lambda weeks: sum(units[sku, week] for sku in controls for week in weeks) / len(weeks)
        got = found.pop((e["sku"], e["start_week"]))
        assert got["control_skus"] == controls and got["controls"] == len(controls)
        assert got["factor_raw"] == pytest.approx(rate(during) / rate(before) if controls else 1.0)
        with_controls += bool(controls)
    assert not found and with_controls > 10


def test_windows_meet_masks_and_not_weeks(spark):
    series = _made_up_history(spark)[1]
    episodes = uplift.usable_episodes(uplift.promo_episodes(series))
    plan = uplift.control_factor(episodes, series)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert any("&" in line for line in joins)
    assert not any(re.search(r"\(week_start#\d+ = ", line) for line in joins)


def test_uplift_uses_the_unrounded_factor(spark):
    # Controls go from 300 to 400 units: a factor of 1.3333..., shown as 1.333.
    treated = [(9000, 0.0)] * 6 + [(20000, 0.8)] * 3
    series = _series(spark, {"T": treated, "C": [(300, 0.0)] * 6 + [(400, 0.0)] * 3})
    usable = uplift.usable_episodes(uplift.promo_episodes(series))
    row = uplift.episode_uplift(usable, series, uplift.control_factor(usable, series)).first()
    assert row["control_factor"] == 1.333 and row["expected_did"] == 36000.0


def test_runs_shorter_than_three_are_not_episodes(spark):
    weeks = [(100, 0.0)] * 5 + [(200, 0.9)] * 2 + [(100, 0.0)] + [(200, 0.9)] * 3
    eps = uplift.promo_episodes(_series(spark, {"T": weeks})).collect()
    assert [(e["start_index"], e["n_weeks"], e["weeks_after"]) for e in eps] == [(8, 3, 0)]


SHARES_SCHEMA = "sku string, week_start date, promo_id string, share double"
PANEL_SCHEMA = "sku string, week_start date, units double, week_index int"


def _effects_frames(spark, units, shares_by_promo, sku="P"):
    panel = [(sku, monday(i), float(u), i) for i, u in enumerate(units)]
    shares = [(sku, monday(i), p, float(s[i])) for p, s in shares_by_promo.items() for i in range(len(units))]
    return spark.createDataFrame(shares, SHARES_SCHEMA), spark.createDataFrame(panel, PANEL_SCHEMA)


def test_planted_overlapping_effects_are_recovered(spark):
    rng = np.random.default_rng(0)
    n = 30
    a = np.where((np.arange(n) >= 5) & (np.arange(n) <= 19), 0.5, 0.0)
    b = np.where((np.arange(n) >= 12) & (np.arange(n) <= 24), 0.3, 0.0)
    units = 500 + rng.normal(0, 5, n) + 200 * a + (50 / 0.3) * b
    shares, panel = _effects_frames(spark, units, {"A": a, "B": b})
    fits = uplift.promo_effect_fits(shares, panel)
    effects = {r["promo_id"]: r for r in uplift.promo_effects(fits).collect()}
    assert effects["A"]["coefficient"] == pytest.approx(200, abs=10)
    assert effects["B"]["coefficient"] == pytest.approx(166.7, abs=10)
    assert effects["A"]["weeks_concurrent"] == 8 and effects["B"]["weeks_concurrent"] == 8
    assert effects["A"]["baseline_is_usable"] is True


def test_p_values_move_with_the_estimator(spark):
    rng = np.random.default_rng(5)
    n = 40
    noise = np.zeros(n)
    for t in range(1, n):
        noise[t] = 0.6 * noise[t - 1] + rng.normal(0, 80)
    a = np.where((np.arange(n) % 10) < 4, 1.0, 0.0)
    units = 1000 + 30 * a + noise
    shares, panel = _effects_frames(spark, units, {"A": a})
    sens = uplift.promo_effect_sensitivity(uplift.promo_effect_fits(shares, panel)).collect()
    ps = [r["p_value"] for r in sens]
    assert len(ps) == 8
    assert all(0 <= p <= 1 for p in ps)
    assert len(set(ps)) > 1


def test_no_eligible_promotion_gives_no_rows(spark):
    a = np.zeros(20)
    a[3] = 1.0
    shares, panel = _effects_frames(spark, np.full(20, 100.0) + np.arange(20), {"A": a})
    assert uplift.promo_effect_fits(shares, panel).count() == 0


def test_identical_promotions_do_not_fail_the_job(spark):
    a = np.where(np.arange(20) % 4 == 0, 1.0, 0.0)
    units = 100 + 20 * a + np.arange(20)
    shares, panel = _effects_frames(spark, units, {"A": a, "B": a})
    rows = uplift.promo_effect_fits(shares, panel).collect()
    assert len(rows) == 2
    # With a pseudo-inverse the effect is split evenly between the twins.
    assert rows[0]["coefficient"] == pytest.approx(rows[1]["coefficient"])
