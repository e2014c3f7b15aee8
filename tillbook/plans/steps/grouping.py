"""Standalone jobs for the report's deduplication, union, aggregation, sort and limit steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.predicates import is_nonzero
from tillbook.operators.joins import union_by_name
from tillbook.plans.ledger import (
    LEDGER_COLUMNS,
    add_offline_duplicates,
    build_deduplicated_postings,
    sum_postings,
    without_payments,
)
from tillbook.plans.lines import with_derived_keys
from tillbook.plans.performance import (
    CELL_KEY,
    build_performance,
    build_spine,
    explode_channels,
    sort_spine,
    get_observed_stores,
    get_observed_values,
)
from tillbook.plans.report import (
    LEDGER_TABLE,
    PERFORMANCE_TABLE,
    SPINE_TABLE,
    CashReport,
)
from tillbook.sources import Source, Sources


def dedup_rows(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The as-written postings of all sales, in which identical lines of a ticket count once."""
    return _as_ledger_rows(
        build_deduplicated_postings(Sources.open(spark, source), config)
    )


def dedup_hidden_key(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the duplicate postings added for offline sales.

    They are deduplicated per delivery channel but all labeled in-store, so identical rows remain.
    """
    postings = add_offline_duplicates(
        build_deduplicated_postings(Sources.open(spark, source), config)
    )
    return _as_ledger_rows(postings.filter("is_echo"))


def union_positional(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Union all postings with the offline duplicates, which have country and store name swapped."""
    postings = build_deduplicated_postings(Sources.open(spark, source), config)
    return _as_ledger_rows(add_offline_duplicates(postings))


def sum_to_item_grain(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate the postings to the ledger grain, excluding the offline duplicates."""
    return sum_postings(
        build_deduplicated_postings(Sources.open(spark, source), config)
    )


def _as_ledger_rows(postings: DataFrame) -> DataFrame:
    return with_derived_keys(postings).select(*LEDGER_COLUMNS)


def reaggregate(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    warehouse: str | None = None,
) -> DataFrame:
    """Reaggregate the ledger without its payment columns, giving the unformatted display table."""
    return without_payments(
        CashReport(spark, source, config, warehouse).marked_ledger(), config
    )


def distinct_stores(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    warehouse: str | None = None,
) -> DataFrame:
    """Return the ledger's distinct country, store name, store number and currency combinations."""
    return get_observed_stores(
        CashReport(spark, source, config, warehouse).stored(LEDGER_TABLE)
    )


def distinct_values(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    warehouse: str | None = None,
) -> DataFrame:
    """Return the ledger's distinct payment methods and product universes, including null."""
    ledger = CashReport(spark, source, config, warehouse).stored(LEDGER_TABLE)
    return union_by_name(
        get_observed_values(ledger, column).select(
            F.lit(column).alias("axis"), F.col(column).alias("value")
        )
        for column in ("payment_method", "universe_label")
    )


def union_tagged(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    warehouse: str | None = None,
) -> DataFrame:
    """Return each store in the ledger once per channel, including channels with no sales."""
    return explode_channels(distinct_stores(spark, source, config, warehouse))


def sum_zero_filled(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    warehouse: str | None = None,
) -> DataFrame:
    """Compute each cell's ten zero-filled totals without writing the spine or performance table."""
    sources = Sources.open(spark, source)
    ledger = CashReport(spark, sources, config, warehouse).stored(LEDGER_TABLE)
    spine = build_spine(ledger, sources.calendar, config)
    return build_performance(spine, ledger, sources.calendar, config)


def sort_multi_key(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    warehouse: str | None = None,
) -> DataFrame:
    """Sort the spine by date, comparable date, country, store, currency and channel, nulls last."""
    return sort_spine(CashReport(spark, source, config, warehouse).stored(SPINE_TABLE))


def limit_rows(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    warehouse: str | None = None,
) -> DataFrame:
    """Return the preview's rows with all performance columns, not just the payment method."""
    performance = CashReport(spark, source, config, warehouse).stored(PERFORMANCE_TABLE)
    sort_keys = [F.asc_nulls_last(name) for name in ("payment_method", *CELL_KEY)]
    return (
        performance.filter(is_nonzero("qty_n"))
        .orderBy(*sort_keys)
        .limit(config.preview_rows)
    )
