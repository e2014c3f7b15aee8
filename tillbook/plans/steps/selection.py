"""Standalone jobs for the report's filters and projections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, INSTORE, ReportConfig
from tillbook.functions import predicates
from tillbook.functions.dates import sale_date
from tillbook.functions.measures import MEASURES
from tillbook.operators.periods import get_report_days
from tillbook.plans.lines import get_lines_in_scope
from tillbook.plans.report import PERFORMANCE_TABLE, CashReport
from tillbook.sources import LINE_KEY, Source, Sources


def project_alias(spark: SparkSession, source: Source) -> DataFrame:
    """Select each line's initial values, aliased to the corresponding measure names."""
    initial_columns = [F.col(f"{name}_initial").alias(name) for name in MEASURES]
    return Sources.open(spark, source).ticket_line.select(*LINE_KEY, *initial_columns)


def project_literal(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return offline sales with the channel set to `INSTORE`, regardless of their deliveries."""
    offline_sales = filter_offline_sales(spark, source, config)
    return offline_sales.select(*LINE_KEY, F.lit(INSTORE).alias("channel"))


def filter_all(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return lines that have a known currency and pass the status, date and store filters."""
    lines = get_lines_in_scope(Sources.open(spark, source), config)
    return lines.select(*LINE_KEY, "status", "sale_date", "store_no")


def filter_date_window(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return lines with a ticket timestamp between the start date and the run date, inclusive."""
    lines = Sources.open(spark, source).ticket_line
    return lines.filter(predicates.is_in_report_window(config)).select(
        *LINE_KEY, "ticket_ts"
    )


def filter_not_canceled(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return lines whose status is neither null nor canceled."""
    lines = Sources.open(spark, source).ticket_line
    return lines.filter(predicates.is_not_canceled(config)).select(*LINE_KEY, "status")


def filter_store_allowlist(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return lines from stores on the report's allowlist."""
    sources = Sources.open(spark, source)
    stores = sources.store.filter(predicates.is_reported_store(config))
    return sources.ticket_line.join(stores, "store_id").select(
        *LINE_KEY, "store_id", "store_no"
    )


def filter_offline_sales(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Select sales and returns that were ordered at a regular store's point of sale."""
    sources = Sources.open(spark, source)
    return (
        sources.ticket_line.join(sources.store, "store_id")
        .filter(predicates.is_offline_sale(config))
        .select(*LINE_KEY, "ordered_ts", "line_type", "order_type", "store_type")
    )


def filter_year_to_date(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return lines that fall on the calendar's year-to-date days, with their comparable dates."""
    sources = Sources.open(spark, source)
    report_days = F.broadcast(get_report_days(sources.calendar, config))
    lines = sources.ticket_line.select(*LINE_KEY, sale_date())
    return lines.join(report_days, "sale_date").select(
        *LINE_KEY, "sale_date", "comparable_date"
    )


def filter_nonzero(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    warehouse: str | None = None,
) -> DataFrame:
    """Return performance rows with a nonzero current quantity, including net returns."""
    performance = CashReport(spark, source, config, warehouse).stored(PERFORMANCE_TABLE)
    return performance.filter(predicates.is_nonzero("qty_n"))
