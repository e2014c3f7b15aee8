"""Date and duration expressions.

Till timestamps are timezone-naive local times. They are never converted to instants here, so
results do not depend on the session time zone or on daylight saving time.
"""

from datetime import date, datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ColumnOrName = Column | str


def today(spark: SparkSession) -> date:
    """Fetch the session's current date once, for use as the run date throughout a run."""
    return spark.range(1).select(F.current_date()).first()[0]


def local_timestamp_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal. Plain `F.lit` would apply the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def day_of(timestamp: ColumnOrName) -> Column:
    return F.to_date(timestamp)


def sale_date() -> Column:
    """Return the sale date of a ticket line."""
    return day_of("ticket_ts").alias("sale_date")


def sale_month() -> Column:
    """Return the first day of a ticket line's sale month."""
    return month_start("ticket_ts").alias("sale_month")


def sale_year() -> Column:
    """Return the calendar year of a ticket line's sale date."""
    return F.year("ticket_ts").alias("year")


def date_parts(date_col: ColumnOrName) -> dict[str, Column]:
    """Extract the calendar year, month and ISO week. 2021-01-01 has year 2021 but week 53."""
    return {
        "year": F.year(date_col),
        "month": F.month(date_col),
        "week": F.weekofyear(date_col),
    }


def year_start(timestamp: ColumnOrName) -> Column:
    return F.trunc(day_of(timestamp), "year")


def month_start(timestamp: ColumnOrName) -> Column:
    return F.trunc(day_of(timestamp), "month")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before `timestamp`."""
    return F.trunc(day_of(timestamp), "week")


def hour_start(timestamp: ColumnOrName) -> Column:
    return day_of(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def iso_weekday(timestamp: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(timestamp) + 1


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact duration in fractional seconds, negative if `end` precedes `start`."""
    return (end - start).cast("decimal(20,6)")


def period_number(timestamp: Column, period_seconds: int) -> Column:
    """Return the index of the epoch-aligned tumbling window that contains `timestamp`."""
    epoch_seconds = F.floor(
        seconds_between(local_timestamp_literal(datetime(1970, 1, 1)), timestamp)
    )
    return F.floor(epoch_seconds.cast("bigint") / period_seconds)
