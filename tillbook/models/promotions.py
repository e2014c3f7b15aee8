"""Detect discount campaigns in the ticket lines and estimate the uplift of each.

The lines are aggregated once to one row per family, currency and day. All later steps use that
panel, whose size depends on the product range and the calendar but not on the number of sales.

1. A campaign is a run of days on which a family's lines are discounted far more often than usual.
2. Each day's seasonal index is estimated from the universes with no campaign (the control group).
3. A family's expected sales are its local baseline times that index, adjusted by its ratio of
   actual to expected sales on the comparable days.
4. Any shortfall of the other families in its universe counts as diverted sales (cannibalization).

A chain-wide sale has no control group, because it also lifts undiscounted goods such as bags. Its
seasonal index is imputed from nearby non-campaign days, and no sales count as diverted.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.analytics.baskets import get_sales_with_attribute
from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.dates import sale_date
from tillbook.functions.measures import (
    sum_money,
    zero_if_null,
    smoothed_ratio,
    sum_units,
)
from tillbook.operators.joins import union_by_name
from tillbook.operators.lines import deduplicate_lines, filter_not_null
from tillbook.sources import Source, Sources, materialize

# Assumed factor by which a campaign multiplies the odds that a line is discounted.
CAMPAIGN_ODDS = 4.0
# Minimum log-likelihood ratios to detect a campaign, and participation in a chain-wide one.
MIN_EVIDENCE = 7.0
MIN_PARTICIPATION_EVIDENCE = 1.5
MIN_CAMPAIGN_DAYS = 3
# A gap shorter than this does not end a campaign.
MAX_GAP_DAYS = 7
# A family's baseline uses the non-campaign days up to this many days before and after.
BASELINE_WINDOW_DAYS = 56
# A day has no control group once promoted families make up this share of the usual units.
CHAIN_WIDE_SHARE = 0.5
# Smoothing prior for the comparable-day adjustment: a pseudo-count of units sold as expected.
PRIOR_UNITS = 100
# A daily average price this many times the family's median indicates a data entry error.
OUTLIER_PRICE_FACTOR = 50

_SERIES_KEY = ("family_id", "currency_id")


def promotion_uplift(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate incremental units and net sales per family, discount campaign and currency.

    `extra_units` is `units` minus `expected_units` (the seasonal baseline) and `diverted_units`
    (sales lost by related families). The net columns follow the same formula, so `extra_net` is
    negative when the discount cost more than it earned. `net` is the booked total of the sale
    lines. `outlier_net` is the part caused by mistyped prices and is excluded from the uplift.
    `has_control` is false if the seasonal index of any day had to be imputed from other days.
    """
    sources = Sources.open(spark, source)
    panel = materialize(build_daily_family_sales(sources, config))
    panel = panel.join(detect_campaign_days(panel), ["family_id", "sale_date"], "left")
    panel = materialize(_with_diverted_units(_with_expected_units(_with_prices(panel))))

    expected = F.sum("expected") * smoothed_ratio(
        "earlier_units", "earlier_expected", PRIOR_UNITS
    )
    campaigns = (
        _with_comparable_days(panel, sources.calendar)
        .groupBy("family_id", "first_date", "last_date", "currency_id")
        .agg(
            F.try_divide(F.sum("discounted"), F.sum("lines")).alias("discounted_share"),
            F.sum("units").alias("units"),
            expected.alias("expected_units"),
            F.sum("diverted_units").alias("diverted_units"),
            sum_money("net").alias("net"),
            F.sum("outlier_net").alias("outlier_net"),
            (expected * F.max("usual_price")).alias("expected_net"),
            F.sum("diverted_net").alias("diverted_net"),
            F.bool_and("has_control").alias("has_control"),
        )
        .filter(F.isnotnull("discounted_share"))
    )
    actuals = {"units": F.col("units"), "net": F.col("net") - F.col("outlier_net")}
    return campaigns.withColumns(
        {
            f"extra_{name}": actual
            - F.col(f"expected_{name}")
            - F.col(f"diverted_{name}")
            for name, actual in actuals.items()
        }
    )


def build_daily_family_sales(sources: Sources, config: ReportConfig) -> DataFrame:
    """Aggregate sales per family and currency for every trading day from first to last sale."""
    sales = filter_not_null(
        get_sales_with_attribute(sources, config, "family_id"),
        "currency_id",
        "ticket_ts",
    )
    metrics = {
        "lines": F.count("*"),
        "discounted": F.count_if(F.col("discount") > 0),
        "units": F.sum("qty"),
        "net": F.sum("net"),
    }
    daily_sales = materialize(
        deduplicate_lines(
            sales, "sku_id", *_SERIES_KEY, sale_date(), "qty", "net", "discount"
        )
        .groupBy(*_SERIES_KEY, "sale_date")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    day_number = F.row_number().over(Window.orderBy("sale_date"))
    trading_days = (
        daily_sales.select("sale_date").distinct().withColumn("number", day_number)
    )
    date_spine = (
        daily_sales.join(trading_days, "sale_date")
        .groupBy(*_SERIES_KEY)
        .agg(F.explode(F.sequence(F.min("number"), F.max("number"))).alias("number"))
        .join(trading_days, "number")
    )
    universe = F.mode("universe_no", deterministic=True).alias("universe_no")
    return (
        union_by_name([daily_sales, date_spine])
        .groupBy(*_SERIES_KEY, "sale_date")
        .agg(*(sum_units(name).alias(name) for name in metrics))
        .join(sources.sku.groupBy("family_id").agg(universe), "family_id")
    )


def detect_campaign_days(panel: DataFrame) -> DataFrame:
    """Return each family's campaign days, with the campaign's `first_date` and `last_date`.

    The chain total is tested as an additional family with a null id. A small family has too few
    sales to detect a campaign alone, so joining a chain-wide one has a lower evidence threshold.
    """
    keys = ("sale_date", "family_id")
    daily_counts = panel.groupingSets([keys, keys[:1]], *keys).agg(
        F.sum("lines").alias("lines"), F.sum("discounted").alias("discounted")
    )
    # Campaigns inflate the baseline discount rate, so a second pass excludes those detected.
    daily_counts = _mark_campaigns(
        _mark_campaigns(daily_counts.withColumn("in_campaign", F.lit(False)))
    )

    in_campaign = F.col("in_campaign")
    is_chain = F.isnull("family_id")
    chain_run = F.max(F.when(is_chain & in_campaign, F.col("run")))
    family_evidence = F.sum("evidence").over(
        Window.partitionBy("family_id", "chain_run")
    )
    is_participant = F.isnotnull("chain_run") & (
        family_evidence >= MIN_PARTICIPATION_EVIDENCE
    )
    run_window = Window.partitionBy("family_id", "run")
    return (
        daily_counts.withColumn(
            "chain_run", chain_run.over(Window.partitionBy("sale_date"))
        )
        .withColumn("in_campaign", ~is_chain & (in_campaign | is_participant))
        .withColumn("run", _consecutive_run_id(in_campaign))
        .filter(in_campaign)
        .select(
            *keys,
            F.min("sale_date").over(run_window).alias("first_date"),
            F.max("sale_date").over(run_window).alias("last_date"),
        )
    )


def _consecutive_run_id(is_in_run: Column) -> Column:
    """Return an id shared by a family's consecutive days on which the condition holds."""
    return F.count_if(~is_in_run).over(
        Window.partitionBy("family_id").orderBy("sale_date")
    )


def _mark_campaigns(daily_counts: DataFrame) -> DataFrame:
    """Flag campaign days with a two-sided CUSUM test, which gives sharp start and end dates.

    A day is a candidate if both an interval ending on it and an interval starting on it have
    positive evidence. A run of candidates is a campaign if it has the minimum length and evidence.
    """
    family_window = Window.partitionBy("family_id")
    ordered_window = family_window.orderBy("sale_date")
    run_window = Window.partitionBy("family_id", "run")
    baseline_rate = _windowed_ratio(
        family_window, ~F.col("in_campaign"), "discounted", "lines"
    )
    evidence = F.col("discounted") * math.log(CAMPAIGN_ODDS) - F.col("lines") * F.log1p(
        baseline_rate * (CAMPAIGN_ODDS - 1)
    )
    cusum = F.col("so_far")
    prev_cusum = F.col("so_far") - F.col("evidence")
    is_candidate = (
        cusum > F.min(prev_cusum).over(ordered_window.rowsBetween(1 - MAX_GAP_DAYS, 0))
    ) & (
        prev_cusum < F.max(cusum).over(ordered_window.rowsBetween(0, MAX_GAP_DAYS - 1))
    )
    candidate_evidence = F.when(F.col("is_candidate"), F.col("evidence"))
    meets_thresholds = (F.sum(candidate_evidence).over(run_window) >= MIN_EVIDENCE) & (
        F.count(candidate_evidence).over(run_window) >= MIN_CAMPAIGN_DAYS
    )
    return (
        daily_counts.withColumn(
            "evidence", zero_if_null(evidence).cast("decimal(24,6)")
        )
        .withColumn("so_far", F.sum("evidence").over(ordered_window))
        .withColumn("is_candidate", is_candidate)
        .withColumn("run", _consecutive_run_id(F.col("is_candidate")))
        .withColumn("in_campaign", F.col("is_candidate") & meets_thresholds)
    )


def _with_prices(panel: DataFrame) -> DataFrame:
    """Add the non-campaign `usual_price` and each day's `outlier_net` from data entry errors."""
    series_window = Window.partitionBy(*_SERIES_KEY)
    price = F.try_divide(F.col("net").cast("double"), "units")
    median = F.col("median_price")
    excess = F.col("net") - median * F.col("units")
    threshold = OUTLIER_PRICE_FACTOR * median * F.greatest(F.abs("units"), "lines")
    usual_price = _windowed_ratio(
        series_window, F.isnull("first_date"), "plausible_net", "units"
    )
    return (
        panel.withColumn(
            "median_price", F.median(F.when(price > 0, price)).over(series_window)
        )
        .withColumn(
            "outlier_net", F.when(F.abs(excess) > threshold, excess).otherwise(0.0)
        )
        .withColumn("plausible_net", F.col("net") - F.col("outlier_net"))
        .withColumn("usual_price", zero_if_null(usual_price))
    )


def _with_expected_units(panel: DataFrame) -> DataFrame:
    """Add the units `expected` without any campaign and each day's `has_control` flag."""
    series_window = Window.partitionBy(*_SERIES_KEY)
    day_window = Window.partitionBy("sale_date")
    baseline_window = series_window.orderBy(F.unix_date("sale_date")).rangeBetween(
        -BASELINE_WINDOW_DAYS, BASELINE_WINDOW_DAYS
    )
    no_campaign = F.isnull("first_date")
    is_control = F.col("is_calm")
    promoted_units = zero_if_null(
        F.sum(F.when(~no_campaign, F.col("mean_units"))).over(day_window)
    )
    is_chain_wide = promoted_units >= CHAIN_WIDE_SHARE * F.sum("mean_units").over(
        day_window
    )
    in_control_universe = F.bool_and(no_campaign).over(
        Window.partitionBy("sale_date", "universe_no")
    )
    baseline = F.coalesce(
        _windowed_ratio(baseline_window, is_control, "units", "season"),
        _windowed_ratio(series_window, no_campaign, "units", "season"),
        F.lit(0.0),
    )
    return (
        panel.withColumn(
            "mean_units", F.avg(F.when(no_campaign, F.col("units"))).over(series_window)
        )
        .withColumn("is_calm", in_control_universe & ~is_chain_wide)
        .withColumn(
            "season", _windowed_ratio(day_window, is_control, "units", "mean_units")
        )
        .withColumn("has_control", F.isnotnull("season"))
        .withColumn(
            "season",
            F.coalesce("season", F.avg("season").over(baseline_window), F.lit(1.0)),
        )
        .withColumn("expected", F.col("season") * baseline)
    )


def _with_diverted_units(panel: DataFrame) -> DataFrame:
    """Allocate a universe's daily non-campaign shortfall to its campaigns by expected units."""
    universe_window = Window.partitionBy("universe_no", "currency_id", "sale_date")
    no_campaign = F.isnull("first_date")
    lost_units = F.col("expected") - F.col("units")
    weight = F.when(~no_campaign & F.col("has_control"), F.col("expected"))
    share = F.try_divide(weight, F.sum(weight).over(universe_window))
    shortfalls = {
        "diverted_units": lost_units,
        "diverted_net": lost_units * F.col("usual_price"),
    }
    return panel.withColumns(
        {
            name: zero_if_null(
                share * F.sum(F.when(no_campaign, shortfall)).over(universe_window)
            )
            for name, shortfall in shortfalls.items()
        }
    )


def _with_comparable_days(panel: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return campaign days with their comparable day's metrics, if that day had no campaign."""
    comparable = panel.filter(F.isnull("first_date")).select(
        *_SERIES_KEY, "sale_date", "units", "expected"
    )
    comparable = comparable.toDF(
        *_SERIES_KEY, "comparable_date", "earlier_units", "earlier_expected"
    )
    return (
        filter_not_null(panel, "first_date")
        .join(calendar, "sale_date", "left")
        .join(comparable, [*_SERIES_KEY, "comparable_date"], "left")
    )


def _windowed_ratio(
    window: WindowSpec, condition: Column, numerator: str, denominator: str
) -> Column:
    sums = (
        F.sum(F.when(condition, F.col(name))).over(window)
        for name in (numerator, denominator)
    )
    return F.try_divide(*sums)
