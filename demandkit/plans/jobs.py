"""One function per published query: ``job(spark, folder) -> DataFrame``.

Each job reads the sell-in tables from ``folder`` (Parquet files named
``sell_in_lines``, ``demand_plan`` and ``price_candidates``), builds the frames
it needs and returns a lazy result.  The functions are thin: the work lives in
``demandkit.operators``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.operators import (
    allocation,
    allocation_check,
    audit,
    cleaning,
    economics,
    explore,
    forecast,
    forecast_checks,
    naming,
    panels,
    planning,
    pricing,
    uplift,
)
from demandkit.sources import transactions as src
from demandkit.plans.storage import cut_lineage
from demandkit.plans.tables import SellInData

# ---------------------------------------------------------------- reading and cleaning


def read_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed extract with the day-first sale date parsed; every row kept."""
    return SellInData(spark, folder).lines


def flag_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with its eight never-null flags."""
    return SellInData(spark, folder).flagged


def cleaning_log(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and units touched by each cleaning rule and selector."""
    return cleaning.cleaning_log(SellInData(spark, folder).flagged)


# ---------------------------------------------------------------- audit


def table_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and an order-independent digest of the raw extract."""
    return src.table_fingerprint(SellInData(spark, folder).raw)


def schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered columns and types against the documented schema."""
    return audit.schema_check(SellInData(spark, folder).delivered)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per column of the parsed extract."""
    return audit.null_profile(SellInData(spark, folder).lines)


def cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct values per entity column."""
    return audit.cardinality(SellInData(spark, folder).raw)


def approx_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct values per entity column."""
    return audit.approx_cardinality(SellInData(spark, folder).raw)


def grain_check(spark: SparkSession, folder: str) -> DataFrame:
    """Uniqueness of day x client x product x ticket x promotion."""
    return audit.grain_check(SellInData(spark, folder).lines)


def validity_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Implausible but well-typed lines and the volume and money they carry."""
    return audit.validity_checks(SellInData(spark, folder).lines)


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in groups of fully identical rows."""
    return audit.duplicate_rows(SellInData(spark, folder).raw)


def date_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Day-first date reading checked against year and month."""
    return audit.date_evidence(SellInData(spark, folder).lines)


def time_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Span and weekly continuity of the extract."""
    return audit.time_coverage(SellInData(spark, folder).lines)


def amount_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Which reading of the discount reconciles gross and net."""
    return audit.amount_reconciliation(SellInData(spark, folder).lines)


def discount_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of the discount column."""
    return audit.discount_profile(SellInData(spark, folder).lines)


def cost_structure(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered cost over list amount per product."""
    return audit.cost_structure(SellInData(spark, folder).lines)


def price_variation(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of realised unit prices per product."""
    return audit.price_variation(SellInData(spark, folder).lines)


def free_goods_check(spark: SparkSession, folder: str) -> DataFrame:
    """Margin-convention gate on free goods."""
    data = SellInData(spark, folder)
    return audit.free_goods_check(data.lines, economics.margin_rates(data.lines))


def incomplete_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose product descriptors are incomplete."""
    return audit.incomplete_metadata(SellInData(spark, folder).lines)


def entity_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Centres, shops, products and promotions spelt in more than one way."""
    return naming.entity_name_variants(SellInData(spark, folder).raw)


def bundle_discount_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """How often recorded discounts agree with the money, per line and per promotion bundle."""
    return audit.bundle_discount_reconciliation(SellInData(spark, folder).raw)


# ---------------------------------------------------------------- unit economics


def margin_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Markup per product recovered from delivered cost."""
    return economics.margin_rates(SellInData(spark, folder).lines)


def break_even_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Deepest discount that still covers true unit cost."""
    return economics.break_even_discount(economics.margin_rates(SellInData(spark, folder).lines))


def mean_promo_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Unit-weighted promotional discount per product."""
    return economics.mean_promo_discount(SellInData(spark, folder).flagged)


def null_discount_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of promoted units with no recorded discount."""
    return economics.null_discount_share(SellInData(spark, folder).lines)


def discount_cushion(spark: SparkSession, folder: str) -> DataFrame:
    """Room between break-even and actual promotional discounts."""
    data = SellInData(spark, folder)
    return economics.discount_cushion(
        economics.margin_rates(data.lines),
        economics.mean_promo_discount(data.flagged),
        economics.null_discount_share(data.lines),
        data.panel,
    )


def cost_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Unit cost under both markup readings against the median price."""
    data = SellInData(spark, folder)
    return economics.cost_sensitivity(data.price, economics.margin_rates(data.lines))


# ---------------------------------------------------------------- exploration


def panel_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Size and shape of the weekly panel."""
    return explore.panel_overview(SellInData(spark, folder).panel)


def sku_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per product level, volatility, price range and promotion intensity."""
    return explore.sku_summary(SellInData(spark, folder).panel)


def promo_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Headline counts of the promotion calendar."""
    return explore.promo_overview(panels.promo_calendar(SellInData(spark, folder).flagged))


def largest_material_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve largest promotions by volume, the candidates for uplift analysis."""
    return explore.largest_material_pairs(panels.promo_calendar(SellInData(spark, folder).flagged))


def monthly_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Median weekly units per product and month."""
    return explore.monthly_seasonality(SellInData(spark, folder).panel)


def price_volume_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Price-volume correlation for the two widest price spreads."""
    data = SellInData(spark, folder)
    return explore.price_volume_correlation(data.panel, explore.sku_summary(data.panel))


def _reach(spark: SparkSession, folder: str, *kinds: str) -> DataFrame:
    return explore.sales_reach(SellInData(spark, folder).flagged, *kinds)


def warehouse_network(spark: SparkSession, folder: str) -> DataFrame:
    """Reach, revenue and leading product per centre."""
    return explore.warehouse_network(_reach(spark, folder, "route", "client", "product"))


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Concentration of revenue across centres."""
    reach = _reach(spark, folder, "route", "client", "product", "any_route", "any_client")
    return explore.revenue_concentration(cut_lineage(reach))


def warehouse_last_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Last sale date per centre."""
    return explore.warehouse_last_sale(_reach(spark, folder, "product"))


def warehouse_wind_down(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly tickets per centre with active range."""
    return explore.warehouse_wind_down(_reach(spark, folder, "month"))


def customer_base(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase frequency and ticket breadth."""
    return explore.customer_base(_reach(spark, folder, "visit", "basket"))


def discount_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent recorded promotional discounts."""
    return explore.discount_levels(explore.discount_population(SellInData(spark, folder).flagged))


def bonus_goods(spark: SparkSession, folder: str) -> DataFrame:
    """Full-discount promotional lines."""
    return explore.bonus_goods(explore.discount_population(SellInData(spark, folder).flagged))


def discount_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    """Within-shop against between-shop discount spread."""
    return explore.discount_dispersion(explore.discount_population(SellInData(spark, folder).flagged))


def variance_explained(spark: SparkSession, folder: str) -> DataFrame:
    """Discount variance explained by shop and by promotion."""
    return explore.variance_explained(explore.discount_population(SellInData(spark, folder).flagged))


def variance_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Shop eta-squared across minimum line counts."""
    return explore.variance_threshold_sweep(explore.discount_population(SellInData(spark, folder).flagged))


def warehouse_weekly_price(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly price per product and centre over the whole history."""
    return explore.warehouse_weekly_price(SellInData(spark, folder).flagged)


def synchronised_price_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks when many centres cut a product's price together."""
    return explore.synchronised_price_drop(
        explore.warehouse_weekly_price(SellInData(spark, folder).flagged)
    )


def distribution_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Histograms of shop frequency, ticket breadth and discount."""
    return explore.distribution_bins(
        _reach(spark, folder, "visit", "basket"), explore.discount_population(SellInData(spark, folder).flagged))


# ---------------------------------------------------------------- panels


def weekly_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Product x week panel of demand-usable lines."""
    return SellInData(spark, folder).panel


def promo_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """One record per promotion x product."""
    return panels.promo_calendar(SellInData(spark, folder).flagged)


def complete_series(spark: SparkSession, folder: str) -> DataFrame:
    """Complete weeks per product with a gap-closing position."""
    return SellInData(spark, folder).series


def calendar_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's complete weeks with the weeks without sales put back as zeros."""
    return panels.calendar_series(SellInData(spark, folder).series)


def price_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly realised price per product from price-usable lines."""
    return SellInData(spark, folder).price_panel


def promo_week_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each promotion's share of its product's weekly demand, long form."""
    return panels.promo_week_shares(SellInData(spark, folder).flagged)


# ---------------------------------------------------------------- allocation


def _shares(data: SellInData, origin=None) -> DataFrame:
    origin = allocation.origin_after_history(data.flagged) if origin is None else origin
    return allocation.warehouse_shares(data.flagged, origin)


def warehouse_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Centre shares of each product's last 52 weeks before the default origin."""
    return _shares(SellInData(spark, folder))


def allocate_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The supplied demand plan split across live centres."""
    data = SellInData(spark, folder)
    return allocation.allocate(data.plan, _shares(data))


def excluded_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Product-centre pairs left out of the allocation because they went silent, with the reason."""
    return allocation.excluded_pairs(_shares(SellInData(spark, folder)))


def allocation_basis(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of live and excluded pairs, planned products and receiving centres."""
    data = SellInData(spark, folder)
    shares = _shares(data)
    allocated = allocation.allocate(data.plan, shares)
    return allocation.allocation_basis(shares, data.plan, allocated)


def allocation_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Planned against allocated totals per product."""
    data = SellInData(spark, folder)
    allocated = allocation.allocate(data.plan, _shares(data))
    return allocation.allocation_reconciliation(data.plan, allocated)


# ---------------------------------------------------------------- forecasting


class _Forecasting:
    """Frames shared by the forecasting jobs of one folder."""

    def __init__(self, data: SellInData):
        self.data = data
        self.arrays = forecast.series_arrays(data.series)
        self.origins = forecast.rolling_origins(self.arrays)

    def full(self, models) -> DataFrame:
        train = forecast.training_sets(self.arrays, None)
        return forecast.dated(forecast.model_forecasts(train, models), train)

    def backtest(self, models=forecast.DETERMINISTIC_MODELS) -> DataFrame:
        train = forecast.training_sets(self.arrays, self.origins, include_full=False)
        return forecast.backtest_metrics(forecast.model_forecasts(train, models), self.arrays)

    def selection(self, models=forecast.DETERMINISTIC_MODELS) -> DataFrame:
        return forecast.model_selection(forecast.model_leaderboard(self.backtest(models)))

    def forward(self, models=forecast.DETERMINISTIC_MODELS) -> DataFrame:
        return forecast.forward_forecast(self.full(models), self.selection(models))


class _PastForecasts(_Forecasting):
    """The backtest's forecasts, made once for jobs that need them besides their scores."""

    def __init__(self, data: SellInData, models=forecast.DETERMINISTIC_MODELS):
        super().__init__(data)
        train = forecast.training_sets(self.arrays, self.origins, include_full=False)
        self.forecasts = cut_lineage(forecast.model_forecasts(train, models))
        self.board = forecast.model_leaderboard(forecast.backtest_metrics(self.forecasts, self.arrays))
        self.chosen = forecast.model_selection(self.board)
        self.misses = forecast.chosen_misses(self.forecasts, self.chosen, self.arrays)


def rolling_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest training lengths per product."""
    return _Forecasting(SellInData(spark, folder)).origins


def baseline_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Naive, moving average, seasonal naive and damped drift, 12 weeks ahead."""
    full = _Forecasting(SellInData(spark, folder)).full(forecast.CLOSED_FORM_MODELS)
    return full.select("sku", "model", F.col("h").cast("int").alias("h"), "week_start", "forecast")


def forecast_harmonic_ridge(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge of log demand on a week-number trend and two annual harmonics."""
    full = _Forecasting(SellInData(spark, folder)).full(("harmonic_ridge",))
    return full.select("sku", F.col("h").cast("int").alias("h"), "week_start", "forecast")


def forecast_ets(spark: SparkSession, folder: str) -> DataFrame:
    """Damped additive-trend exponential smoothing, 12 weeks ahead."""
    full = _Forecasting(SellInData(spark, folder)).full(("ets",))
    return full.select("sku", F.col("h").cast("int").alias("h"), "week_start", "forecast")


def forecast_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-weight mean of moving average, damped drift and ETS."""
    full = _Forecasting(SellInData(spark, folder)).full(("ensemble",))
    return full.select("sku", F.col("h").cast("int").alias("h"), "week_start", "forecast")


def backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every deterministic model at every origin."""
    return _Forecasting(SellInData(spark, folder)).backtest()


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Mean backtest scores per product and model, with skill and rank."""
    return forecast.model_leaderboard(_Forecasting(SellInData(spark, folder)).backtest())


def model_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's lowest-WAPE model."""
    return _Forecasting(SellInData(spark, folder)).selection()


def forward_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve-week forecast from each product's selected model."""
    return _Forecasting(SellInData(spark, folder)).forward()


def holdout_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Last origin's actuals beside the chosen, seasonal naive and average forecasts."""
    fc = _Forecasting(SellInData(spark, folder))
    train = forecast.training_sets(fc.arrays, fc.origins, include_full=False)
    forecasts = forecast.model_forecasts(train, forecast.DETERMINISTIC_MODELS)
    return forecast.holdout_forecast(forecasts, fc.arrays, fc.data.series, fc.origins, fc.selection())


def series_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Length, level, population CV and promotion intensity of each modelled series."""
    return forecast.series_profile(SellInData(spark, folder).series)


def forecast_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Horizon total of the forward forecast per product."""
    return forecast.forecast_totals(_Forecasting(SellInData(spark, folder)).forward())


def forecast_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """A range around every forecast week from the chosen model's past errors."""
    past = _PastForecasts(SellInData(spark, folder))
    forward = forecast.forward_forecast(past.full(forecast.DETERMINISTIC_MODELS), past.chosen)
    return forecast.forecast_intervals(forward, past.misses)


def seasonality_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each product's yearly pattern is strong enough to forecast with."""
    past = _PastForecasts(SellInData(spark, folder))
    return forecast.seasonality_check(past.data.series, past.board, past.misses, past.arrays)


def allocation_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Splitting product forecasts by centre share against forecasting every centre."""
    past = _PastForecasts(SellInData(spark, folder))
    daily = cut_lineage(allocation_check.daily_demand(past.data.flagged))
    return allocation_check.allocation_backtest(daily, past.data.series, past.arrays, past.origins, past.chosen)


def forecast_fallbacks(spark: SparkSession, folder: str) -> DataFrame:
    """Where the smoothing fit failed and the moving average stands in for it, per product and origin."""
    fc = _Forecasting(SellInData(spark, folder))
    train = forecast.training_sets(fc.arrays, fc.origins)
    return forecast.forecast_fallbacks(forecast.fitted_forecasts(train, ("ets",)), fc.arrays)


def ridge_trend_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the ridge model forecasts better with a trend that does not restart each January."""
    past = _PastForecasts(SellInData(spark, folder))
    return forecast_checks.ridge_trend_check(past.board, past.chosen, past.arrays, past.origins)


def promo_plan_value(spark: SparkSession, folder: str) -> DataFrame:
    """Whether knowing the promotion calendar beforehand would make the forecast better."""
    past = _PastForecasts(SellInData(spark, folder))
    return forecast_checks.promo_plan_value(past.board, past.chosen, past.data.series, past.arrays, past.origins)


def as_known_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The backtest's scores beside those of models that see only the lines that had arrived in time."""
    past = _PastForecasts(SellInData(spark, folder))
    received = forecast_checks.receipts(past.data.flagged)
    return forecast_checks.as_known_backtest(past.board, received, past.data.series, past.arrays, past.origins)


def plan_review_run(spark: SparkSession, folder: str) -> DataFrame:
    """The supplied demand plan, week by week, with what is missing, impossible or far from history."""
    past = _PastForecasts(SellInData(spark, folder))
    forward = forecast.forward_forecast(past.full(forecast.DETERMINISTIC_MODELS), past.chosen)
    plan = past.data.plan
    shares = allocation.warehouse_shares(past.data.flagged, plan.select(F.min("week_start")).scalar())
    return planning.review_plan(plan, forecast.forecast_intervals(forward, past.misses), shares)


def forecast_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve-week forecast per product from its selected model, split across live centres.

    The shares use the Monday after the last complete week as origin, the
    same week the forecast starts.
    """
    data = SellInData(spark, folder)
    forward = _Forecasting(data).forward()
    return allocation.allocate(forward, _shares(data), carry=("model", "units"))


# ---------------------------------------------------------------- pricing


class _Pricing:
    """Frames shared by the pricing jobs of one folder."""

    def __init__(self, data: SellInData):
        self.data = data
        self.rates = economics.margin_rates(data.lines)
        self.fits = pricing.price_elasticity(data.price)
        self.band = pricing.price_band(data.price)
        self.basis = pricing.scoring_basis(self.fits, self.band, data.price, self.rates)
        self.grid = pricing.price_response(self.basis)


def price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Log-log price elasticity per product with robust errors."""
    return _Pricing(SellInData(spark, folder)).fits


def price_band(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed range of observed weekly prices per product."""
    return pricing.price_band(SellInData(spark, folder).price)


def candidate_price_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted units, revenue and margin at each proposed price."""
    p = _Pricing(SellInData(spark, folder))
    return pricing.score_candidates(p.data.candidates, p.basis)


def price_response(spark: SparkSession, folder: str) -> DataFrame:
    """Sixty-point price-response grid per product."""
    return _Pricing(SellInData(spark, folder)).grid


def recommend_price(spark: SparkSession, folder: str) -> DataFrame:
    """Recommended price per product by the elasticity rule."""
    p = _Pricing(SellInData(spark, folder))
    return pricing.recommend_price(p.grid, p.fits)


def break_even_price(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest profitable grid price and how often history priced below it."""
    p = _Pricing(SellInData(spark, folder))
    return pricing.break_even_price(p.grid, p.data.price)


# ---------------------------------------------------------------- promotion uplift


class _Uplift:
    """Frames shared by the promotion jobs of one folder."""

    def __init__(self, data: SellInData):
        self.data = data

    @cached_property
    def series(self) -> DataFrame:
        return cut_lineage(self.data.series_full)

    @cached_property
    def episodes(self) -> DataFrame:
        return cut_lineage(uplift.promo_episodes(self.series))

    @cached_property
    def usable(self) -> DataFrame:
        return uplift.usable_episodes(self.episodes)

    @cached_property
    def controls(self) -> DataFrame:
        """Factors with the list of products behind each."""
        return uplift.control_factor(self.usable, self.series)

    @cached_property
    def factors(self) -> DataFrame:
        return cut_lineage(uplift.control_factor(self.usable, self.series, name_controls=False))

    @cached_property
    def uplift(self) -> DataFrame:
        return uplift.episode_uplift(self.usable, self.series, self.factors)

    def economics(self) -> DataFrame:
        return uplift.promo_economics(self.uplift, economics.margin_rates(self.data.lines))

    def grades(self) -> DataFrame:
        return uplift.evidence_grade(self.uplift, self.factors)

    def effect_fits(self) -> DataFrame:
        shares = panels.promo_week_shares(self.data.flagged)
        return uplift.promo_effect_fits(shares, self.data.demand)


def promo_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of three or more promoted complete weeks per product."""
    return _Uplift(SellInData(spark, folder)).episodes


def episode_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """Episodes found, usable and still running per product."""
    return uplift.episode_eligibility(_Uplift(SellInData(spark, folder)).episodes)


def control_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Market-movement factor of each usable episode from quiet controls."""
    f = _Uplift(SellInData(spark, folder)).controls
    return f.select("sku", "start_week", "controls", "control_skus",
                    F.bround("factor_raw", 3).alias("factor"))


def episode_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Naive and difference-in-differences uplift of each usable episode."""
    return _Uplift(SellInData(spark, folder)).uplift


def promo_economics(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental margin against the discount subsidy per episode."""
    return _Uplift(SellInData(spark, folder)).economics()


def evidence_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Strength of the evidence behind each episode estimate."""
    return _Uplift(SellInData(spark, folder)).grades()


def promo_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Best episode to repeat and worst not to."""
    u = _Uplift(SellInData(spark, folder))
    return uplift.promo_verdicts(u.economics(), u.grades())


def promo_contrast(spark: SparkSession, folder: str) -> DataFrame:
    """Winner and loser among products with episodes over the same weeks."""
    u = _Uplift(SellInData(spark, folder))
    return uplift.promo_contrast(u.economics(), u.episodes)


def counterfactual_series(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly actuals beside the expectation around each usable episode."""
    u = _Uplift(SellInData(spark, folder))
    return uplift.counterfactual_series(u.uplift, u.usable, u.series)


def promo_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Per-promotion weekly unit effects from a grouped regression per product."""
    return uplift.promo_effects(_Uplift(SellInData(spark, folder)).effect_fits())


def promo_effect_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Promotion-effect p-values under eight error estimators."""
    return uplift.promo_effect_sensitivity(_Uplift(SellInData(spark, folder)).effect_fits())


def promo_effect_robustness(spark: SparkSession, folder: str) -> DataFrame:
    """Controlled effect against a single-promotion fit."""
    return uplift.promo_effect_robustness(_Uplift(SellInData(spark, folder)).effect_fits())


def promo_effect_fit_status(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each product's promotion effects could be estimated and, if not, why."""
    data = SellInData(spark, folder)
    return uplift.promo_effect_fit_status(panels.promo_week_shares(data.flagged), data.demand)


def promo_cannibalisation(spark: SparkSession, folder: str) -> DataFrame:
    """Whether episodes took their extra volume from other products of the category."""
    u = _Uplift(SellInData(spark, folder))
    return uplift.promo_cannibalisation(u.uplift, u.usable, u.series, uplift.product_categories(u.data.lines))
