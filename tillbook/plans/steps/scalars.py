"""Standalone jobs that return the report's row-level derived columns, along with their inputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions import dates, formatting
from tillbook.functions.item_rules import item_number
from tillbook.functions.measures import AMOUNTS, MEASURES, cast_measure, zero_if_null
from tillbook.functions.tickets import store_number
from tillbook.sources import LINE_KEY, Source, Sources


def date_year(spark: SparkSession, source: Source) -> DataFrame:
    """Extract each line's calendar year."""
    return _select_date_part(spark, source, "year")


def date_month(spark: SparkSession, source: Source) -> DataFrame:
    """Extract each line's month, from 1 to 12."""
    return _select_date_part(spark, source, "month")


def date_week(spark: SparkSession, source: Source) -> DataFrame:
    """Extract each line's ISO week, which near a year boundary can belong to the adjacent year."""
    return _select_date_part(spark, source, "week")


def cast_date(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each line's sale date from its ticket timestamp."""
    return _select_line_columns(spark, source, "ticket_ts", dates.sale_date())


def date_year_start(spark: SparkSession, source: Source) -> DataFrame:
    """Return the start date of each line's year-to-date period."""
    return _select_line_columns(
        spark, source, "ticket_ts", dates.year_start("ticket_ts").alias("year_start")
    )


def run_clock(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each line's age in days as of the run date. The report excludes negative ages."""
    run_date = F.lit(config.run_date)
    age_days = F.datediff(run_date, dates.day_of("ticket_ts"))
    return _select_line_columns(
        spark, source, run_date.alias("run_date"), age_days.alias("age_days")
    )


def split_store_number(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the store number from each line's ticket ID as a string."""
    return _select_line_columns(spark, source, store_number().alias("store_number"))


def cast_bigint(spark: SparkSession, source: Source) -> DataFrame:
    """Cast each line's item ID to bigint, returning null if it is not numeric."""
    return _select_line_columns(
        spark, source, "item_id", item_number().alias("item_number")
    )


def format_tax_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Format each tax percentage as the six-character string that the ledger groups by."""
    tax_rate = formatting.format_tax_rate(F.col("tax_pct")).alias("tax_rate")
    return Sources.open(spark, source).line_tax.select(*LINE_KEY, "tax_pct", tax_rate)


def format_amount(spark: SparkSession, source: Source) -> DataFrame:
    """Format each line's four booked amounts using the display table's format."""
    formatted_columns = [
        formatting.format_amount(F.col(name)).alias(name) for name in AMOUNTS
    ]
    return _select_line_columns(spark, source, *formatted_columns)


def null_to_zero(spark: SparkSession, source: Source) -> DataFrame:
    """Return each line's five booked measures with nulls replaced by 0."""
    measure_columns = [
        cast_measure(name, zero_if_null(name)).alias(name) for name in MEASURES
    ]
    return _select_line_columns(spark, source, *measure_columns)


def _select_date_part(spark: SparkSession, source: Source, part: str) -> DataFrame:
    return _select_line_columns(
        spark, source, "ticket_ts", dates.date_parts("ticket_ts")[part].alias(part)
    )


def _select_line_columns(
    spark: SparkSession, source: Source, *columns: Column | str
) -> DataFrame:
    return Sources.open(spark, source).ticket_line.select(*LINE_KEY, *columns)
