"""Standalone jobs for the report's joins, showing which rows each join drops or fans out."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.measures import MEASURES
from tillbook.plans.lines import (
    PAYMENT_COLUMNS,
    attach_channels,
    attach_payments,
    attach_tax_rates,
    join_store_and_currency,
)
from tillbook.plans.performance import (
    CELL_KEY,
    build_spine,
    join_cells,
    aggregate_by_period,
)
from tillbook.plans.report import LEDGER_TABLE, CashReport
from tillbook.sources import LINE_KEY, Source, Sources


def join_dimensions(spark: SparkSession, source: Source) -> DataFrame:
    """Join lines to the store, currency and SKU dimensions, dropping unmatched lines."""
    sources = Sources.open(spark, source)
    lines = join_store_and_currency(sources.ticket_line, sources).join(
        sources.sku, "sku_id"
    )
    return lines.select(
        *LINE_KEY, "store_no", "store_name", "currency_code", "sku_code"
    )


def join_delivery(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Join each line to its ticket's channels, dropping tickets without a delivery."""
    sources = Sources.open(spark, source)
    return attach_channels(sources.ticket_line, sources, config).select(
        *LINE_KEY, "channel"
    )


def join_tender(spark: SparkSession, source: Source) -> DataFrame:
    """Join each line to its ticket's payment methods, dropping tickets without a known tender."""
    sources = Sources.open(spark, source)
    return attach_payments(sources.ticket_line, sources).select(
        *LINE_KEY, *PAYMENT_COLUMNS
    )


def join_line_tax(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Join each line to its reported tax rates, keeping untaxed lines with a null rate."""
    sources = Sources.open(spark, source)
    lines = attach_tax_rates(sources.ticket_line, sources, config)
    return lines.select(*LINE_KEY, "tax", "tax_rate")


def join_cross(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    warehouse: str | None = None,
) -> DataFrame:
    """Cross join days, stores, channels, payment methods and universes to get every cell key."""
    sources = Sources.open(spark, source)
    ledger = CashReport(spark, sources, config, warehouse).stored(LEDGER_TABLE)
    return build_spine(ledger, sources.calendar, config).select(*CELL_KEY)


def join_current_period(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    warehouse: str | None = None,
) -> DataFrame:
    """Return each cell with the ledger row count and unscaled totals for its sale date."""
    return _join_period(spark, source, config, warehouse, "n")


def join_comparable_period(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    warehouse: str | None = None,
) -> DataFrame:
    """Return each cell with the ledger row count and unscaled totals for its comparable date."""
    return _join_period(spark, source, config, warehouse, "n_1")


def _join_period(
    spark: SparkSession,
    source: Source,
    config: ReportConfig,
    warehouse: str | None,
    suffix: str,
) -> DataFrame:
    sources = Sources.open(spark, source)
    ledger = CashReport(spark, sources, config, warehouse).stored(LEDGER_TABLE)
    spine = build_spine(ledger, sources.calendar, config)
    joined = join_cells(
        spine, aggregate_by_period(ledger, sources.calendar, config), config
    )
    period_columns = [f"{name}_{suffix}" for name in ("rows", *MEASURES)]
    return joined.select(*CELL_KEY, *period_columns).fillna({f"rows_{suffix}": 0})
