"""Forecast store traffic as a second benchmark alongside the comparable day."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.analytics.stores import count_daily_tickets
from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.measures import smoothed_ratio
from tillbook.functions.predicates import is_dated_between
from tillbook.operators.grid import fill_missing_days
from tillbook.operators.joins import join_summary
from tillbook.operators.lines import filter_active_lines
from tillbook.sources import Source, Sources, materialize

# Pseudo-count added to both actual and expected tickets, which shrinks the factors of small
# stores and low-traffic periods toward 1.
PRIOR_TICKETS = 50

# Half-life of the exponential decay weights used to estimate a store's current level.
HALF_LIFE_DAYS = 120

# Lag to the same weekday a year earlier.
YEAR_DAYS = 364


def store_traffic_forecast(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each store's year-to-date daily tickets and a forecast fitted on the prior two years.

    Each store is assumed to follow the chain's like-for-like growth. Three factors are then fitted
    sequentially: weekday, half-month and the store's recent level. More granular factors mostly
    overfit. `baseline` is the previous year's daily mean.
    """
    forecast_start = date(config.run_date.year, 1, 1)
    lines = filter_active_lines(
        Sources.open(spark, source).ticket_line, config, "store_id"
    )
    lines = lines.filter(
        is_dated_between(date(forecast_start.year - 2, 1, 1), config.run_date)
    )
    store_days = materialize(
        _build_store_days(count_daily_tickets(lines), forecast_start, config.run_date)
    )

    day = F.col("sale_date")
    store_window = Window.partitionBy("store_id")
    age_days = F.datediff(F.lit(forecast_start), day)
    (growth,) = store_days.agg(
        smoothed_ratio("known", "year_before", PRIOR_TICKETS)
    ).first()
    trend = F.pow(growth, -age_days / YEAR_DAYS)
    level = F.sum("known").over(store_window) / F.sum(F.when(age_days > 0, trend)).over(
        store_window
    )
    store_days = store_days.withColumn("forecast", level * trend)
    store_days = _apply_factor(store_days, F.weekday(day), F.lit(1))
    store_days = _apply_factor(
        store_days, F.month(day) * 2 + (F.dayofmonth(day) > 15).cast("int"), F.lit(1)
    )
    store_days = _apply_factor(
        store_days, F.col("store_id"), F.pow(0.5, age_days / HALF_LIFE_DAYS)
    )
    return store_days.filter(age_days <= 0).select(
        "store_id", "sale_date", "tickets", "baseline", "forecast"
    )


def _build_store_days(
    daily_tickets: DataFrame, forecast_start: date, end_date: date
) -> DataFrame:
    """Build a gap-filled daily series for stores with history (`known`) before `forecast_start`."""
    day = F.col("sale_date")
    store_window = Window.partitionBy("store_id")
    prior_year_start = date(forecast_start.year - 1, 1, 1)
    prior_year_tickets = F.sum(F.when(day >= prior_year_start, F.col("known"))).over(
        store_window
    )
    return (
        fill_missing_days(daily_tickets, ["store_id"], ["tickets"], until=end_date)
        .withColumn("known", F.when(day < forecast_start, F.col("tickets")))
        .withColumn(
            "year_before", F.lag("known", YEAR_DAYS).over(store_window.orderBy(day))
        )
        .withColumn(
            "baseline", prior_year_tickets / (forecast_start - prior_year_start).days
        )
        .filter(F.isnotnull("baseline"))
    )


def _apply_factor(
    store_days: DataFrame, group_key: Column, weight: Column
) -> DataFrame:
    """Scale the forecast by the weighted, smoothed actual-to-forecast ratio per `group_key`."""
    store_days = materialize(store_days.withColumn("kind", group_key))
    factor = smoothed_ratio(
        weight * F.col("known"), weight * F.col("forecast"), PRIOR_TICKETS
    )
    factors = store_days.groupBy("kind").agg(factor.alias("factor"))
    scaled = F.col("forecast") * F.col("factor")
    return (
        join_summary(store_days, factors, ["kind"])
        .withColumn("forecast", scaled)
        .drop("factor")
    )
