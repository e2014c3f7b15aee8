"""Audits comparing the performance report with its ledger, earlier version and corrected version.

These audits process only cells that have sales. The rest of the grid is zero on both sides.
"""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.dates import month_start
from tillbook.functions.measures import cast_measure, growth, sum_money, sum_units
from tillbook.functions.predicates import any_of, is_nonzero, is_year_to_date
from tillbook.maintenance.incremental import get_sources_before
from tillbook.operators.joins import union_by_name
from tillbook.operators.lines import filter_not_null
from tillbook.operators.periods import is_in_compared_date_ranges, get_report_days
from tillbook.plans.ledger import (
    LEDGER_BY_MONTH,
    build_ledger,
    build_corrected_postings,
)
from tillbook.plans.lines import with_derived_keys
from tillbook.plans.performance import (
    CELL_KEY,
    STORE_IDENTITY,
    get_cell_join_keys,
    get_observed_stores,
    compute_cell_measures,
)
from tillbook.plans.report import LEDGER_TABLE, CashReport
from tillbook.sources import Source, Sources, materialize

_AUDITED_MEASURES = ("qty", "gross")


def performance_reconciliation(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    warehouse: str | None = None,
) -> DataFrame:
    """Reconcile ledger quantity with the as-written report, per store and day.

    The difference has two parts: rows that match no cell because a join key is null, and quantity
    that the report adds through fan-out across periods and across each store's currencies.
    """
    sources, config = Sources.open(spark, source), config.as_written()
    calendar = sources.calendar
    ledger = CashReport(spark, sources, config, warehouse).stored(LEDGER_TABLE)

    days = get_report_days(calendar, config).select(
        "sale_date", F.lit(True).alias("in_calendar")
    )
    is_unmatched = any_of(
        F.isnull(name) for name in (*get_cell_join_keys(config), "in_calendar")
    )
    ledger_rows = (
        ledger.filter(is_year_to_date(F.col("sale_date"), config))
        .join(F.broadcast(days), "sale_date", "left")
        .select(
            "store_number", "sale_date", "qty", is_unmatched.alias("is_unreachable")
        )
    )
    report_cells = _as_written_cells(ledger, calendar, config)

    matched_qty = F.col("ledger_qty") - F.col("unreachable_qty")
    return (
        union_by_name([ledger_rows, report_cells])
        .groupBy("store_number", "sale_date")
        .agg(
            F.count("is_unreachable").alias("ledger_rows"),
            sum_units("qty").alias("ledger_qty"),
            sum_units(F.when(F.col("is_unreachable"), F.col("qty"))).alias(
                "unreachable_qty"
            ),
            sum_units("qty_n").alias("reported_qty"),
        )
        .filter(F.col("ledger_rows") > 0)
        .drop("ledger_rows")
        .withColumn("inflation_qty", F.col("reported_qty") - matched_qty)
        .withColumn("agrees", F.col("reported_qty") == F.col("ledger_qty"))
    )


def performance_restatement(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The cells of the corrected report that rows arriving after the run date have changed."""
    sources, config = Sources.open(spark, source), config.corrected()
    sources = _filter_near_compared_days(sources, config)
    cutoff_ts = datetime.combine(config.run_date + timedelta(days=1), time.min)
    snapshots = {"old": get_sources_before(sources, cutoff_ts), "new": sources}
    cells = union_by_name(
        _corrected_cells(snapshot, config).withColumn("edition", F.lit(version))
        for version, snapshot in snapshots.items()
    )

    metrics = {
        f"{name}_{period}": name
        for period in ("n", "n_1")
        for name in _AUDITED_MEASURES
    }
    totals = [
        cast_measure(
            name, sum_units(F.when(F.col("edition") == version, F.col(metric)))
        ).alias(f"{version}_{metric}")
        for metric, name in metrics.items()
        for version in snapshots
    ]
    has_changed = any_of(
        F.col(f"old_{metric}") != F.col(f"new_{metric}") for metric in metrics
    )
    return cells.groupBy(*CELL_KEY).agg(*totals).filter(has_changed)


def correction_impact(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare each store's monthly gross and growth between the as-written and corrected modes.

    This previews the impact of switching to the corrected report. Both modes are computed from
    the same fact tables. Months with zero gross in both modes and periods are excluded.
    """
    sources = Sources.open(spark, source)
    as_written_config = config.as_written()
    ledger = build_ledger(sources, as_written_config).select(
        "year", "month", *CELL_KEY, *_AUDITED_MEASURES
    )
    ledger = materialize(LEDGER_BY_MONTH.arrange(ledger), LEDGER_BY_MONTH.partition_by)
    cells_by_mode = {
        "as_written": _as_written_cells(ledger, sources.calendar, as_written_config),
        "corrected": _corrected_cells(
            _filter_near_compared_days(sources, config), config.corrected()
        ),
    }
    gross_cols, metrics = ("gross_n", "gross_n_1"), []
    for mode in cells_by_mode:
        current, prior = (
            sum_money(F.when(F.col("mode") == mode, F.col(c))) for c in gross_cols
        )
        mode_metrics = {
            "gross_n": current,
            "gross_n_1": prior,
            "growth": growth(current, prior),
        }
        metrics += [
            metric.alias(f"{mode}_{name}") for name, metric in mode_metrics.items()
        ]
    return (
        union_by_name(
            df.withColumn("mode", F.lit(mode)) for mode, df in cells_by_mode.items()
        )
        .groupBy(
            "store_number",
            "currency_code",
            month_start("sale_date").alias("sale_month"),
        )
        .agg(*metrics)
        .filter(
            any_of(
                is_nonzero(f"{mode}_{c}") for mode in cells_by_mode for c in gross_cols
            )
        )
    )


def _filter_near_compared_days(sources: Sources, config: ReportConfig) -> Sources:
    lines_in_range = sources.ticket_line.filter(
        is_in_compared_date_ranges(sources.calendar, config)
    )
    return sources.with_tables(ticket_line=lines_in_range)


def _as_written_cells(
    ledger: DataFrame, calendar: DataFrame, config: ReportConfig
) -> DataFrame:
    """Compute as-written cells, dropping null join keys and repeating each per store currency."""
    cells = compute_cell_measures(
        filter_not_null(ledger, *get_cell_join_keys(config)),
        calendar,
        config,
        _AUDITED_MEASURES,
    )
    return cells.join(get_observed_stores(ledger), list(STORE_IDENTITY))


def _corrected_cells(sources: Sources, config: ReportConfig) -> DataFrame:
    """Compute corrected cells by summing postings directly, skipping the item-level ledger."""
    columns = (
        "sale_date",
        "country_code",
        "store_name",
        "currency_code",
        "universe_label",
    )
    postings = with_derived_keys(
        build_corrected_postings(sources, config, *columns, *_AUDITED_MEASURES)
    )
    return compute_cell_measures(
        filter_not_null(postings, "channel"),
        sources.calendar,
        config,
        _AUDITED_MEASURES,
    )
