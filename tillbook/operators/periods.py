"""Align each day (N) with its comparable day (N-1), as defined by the calendar."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.config import ReportConfig
from tillbook.functions.dates import day_of, month_start
from tillbook.functions.predicates import is_dated_between, is_year_to_date


def get_report_days(calendar: DataFrame, config: ReportConfig) -> DataFrame:
    """Return the year-to-date calendar rows. Dates are unique, so there are at most 366."""
    return calendar.filter(is_year_to_date(F.col("sale_date"), config))


def is_in_compared_date_ranges(calendar: DataFrame, config: ReportConfig) -> Column:
    """Build a predicate on two date ranges covering the report days and their comparable days.

    Joining to the calendar selects the exact days but requires a full scan. These range filters
    are pushed down, so the scan can skip the rest of the history.
    """
    days = get_report_days(calendar, config)
    comparable_dates = [
        day for (day,) in days.select("comparable_date").dropna().collect()
    ]
    is_current = is_year_to_date(day_of("ticket_ts"), config)
    return (
        is_current | is_dated_between(min(comparable_dates), max(comparable_dates))
        if comparable_dates
        else is_current
    )


def is_in_compared_months(calendar: DataFrame, config: ReportConfig) -> Column:
    """Build a `year` and `month` predicate for months containing a report or comparable day.

    Enables partition pruning on a stored ledger.
    """
    days = build_day_roles(get_report_days(calendar, config))
    months = {month for (month,) in days.select(month_start("day")).dropna().collect()}
    return F.make_date("year", "month", F.lit(1)).isin(sorted(months))


def build_day_roles(days: DataFrame) -> DataFrame:
    """Explode each calendar row into its N and N-1 rows: `sale_date`, `day`, `is_current`."""
    roles = F.array(
        F.struct(F.col("sale_date").alias("day"), F.lit(True).alias("is_current")),
        F.struct(
            F.col("comparable_date").alias("day"), F.lit(False).alias("is_current")
        ),
    )
    return days.select("sale_date", F.inline(roles))


def assign_to_days(df: DataFrame, day_roles: DataFrame) -> DataFrame:
    """Map each row to every `sale_date` for which it is in period N or N-1.

    A single aggregation using `current` and `comparable` can then compute both periods.
    """
    return df.withColumnRenamed("sale_date", "day").join(day_roles, "day").drop("day")


def assign_to_report_days(
    df: DataFrame, calendar: DataFrame, config: ReportConfig
) -> DataFrame:
    """Apply `assign_to_days` to the year to date, broadcasting the day roles (at most 732 rows)."""
    return assign_to_days(
        df, F.broadcast(build_day_roles(get_report_days(calendar, config)))
    )


def current(column: str) -> Column:
    """Return `column` for rows in the current period (N), otherwise null."""
    return F.when(F.col("is_current"), F.col(column))


def comparable(column: str) -> Column:
    """Return `column` for rows in the comparable period (N-1), otherwise null."""
    return F.when(~F.col("is_current"), F.col(column))
