"""Roll the stored report forward from one run date to the next."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.measures import sum_money, sum_units
from tillbook.maintenance.growing import (
    IncrementalLedger,
    build_run_metadata,
    get_last_run_date,
)
from tillbook.maintenance.incremental import get_arrivals_since, get_sources_before
from tillbook.operators.joins import union_by_name
from tillbook.plans.performance import build_performance, build_spine
from tillbook.sources import Source, Sources, Warehouse
from tillbook.sources.scratch import short_lived_scratch

ROLLING_LEDGER = "rolling_ledger"
ROLLING_COMPARISON = "rolling_comparison"
RUN_LOG = "report_runs"

# Covers a year boundary, a quarter end and the next business day.
RUN_DATES = (date(2022, 12, 31), date(2023, 1, 1), date(2023, 3, 31), date(2023, 4, 3))


def roll_forward(warehouse: Warehouse, sources: Sources, config: ReportConfig) -> None:
    """Update the ledger, comparison and run log to `config.run_date`, skipping completed runs.

    A run reads the rows loaded by the end of its run date. Each table records its own run date, so
    a retry after an interruption writes only the stale tables.
    """
    run_log = warehouse.table(config.table_name(RUN_LOG))
    run_log.expect_notes(rules=config.rules_fingerprint())
    completed_runs = run_log.notes.get("finished", [])
    if config.run_date.isoformat() in completed_runs:
        return

    ledger = IncrementalLedger(warehouse, config.table_name(ROLLING_LEDGER), config)
    if ledger.is_behind_the_clock or not ledger.table.exists:
        watermark = (
            _end_of_day(get_last_run_date(ledger.table, config))
            if ledger.table.exists
            else None
        )
        facts = get_sources_before(sources, _end_of_day(config.run_date))
        ledger.merge(get_arrivals_since(facts, watermark), facts)

    ledger_df = ledger.table.publish()
    metadata = build_run_metadata(config)
    comparison = warehouse.table(config.table_name(ROLLING_COMPARISON))
    if comparison.notes != metadata:
        with short_lived_scratch():
            spine = build_spine(ledger_df, sources.calendar, config)
            comparison.replace(
                build_performance(spine, ledger_df, sources.calendar, config),
                **metadata,
            )

    summary = _summarize_run(ledger_df, comparison.publish(), config.run_date)
    run_log.append(
        summary, finished=[*completed_runs, config.run_date.isoformat()], **metadata
    )


def _end_of_day(day: date) -> datetime:
    return datetime.combine(day + timedelta(days=1), time.min)


def _summarize_run(
    ledger: DataFrame, comparison: DataFrame, run_date: date
) -> DataFrame:
    return (
        union_by_name([ledger, comparison])
        .groupBy(F.lit(run_date).alias("run_date"), "store_number", "currency_code")
        .agg(
            F.count_if(F.isnull("qty_n")).alias("ledger_rows"),
            sum_units("qty").alias("ledger_qty"),
            F.count("qty_n").alias("cells"),
            *(sum_units(name).alias(name) for name in ("qty_n", "qty_n_1")),
            *(sum_money(name).alias(name) for name in ("gross_n", "gross_n_1")),
        )
    )


def report_roll_forward(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    warehouse: str | None = None,
    run_dates: Sequence[date] = RUN_DATES,
) -> DataFrame:
    """Roll the stored report forward through `run_dates` and return each run's totals per store.

    Late-arriving rows update earlier days, future-dated lines are included once the run date
    reaches them, and a new year drops the previous year's comparison rows. Run dates need not be
    consecutive. The ledger is merged incrementally rather than rebuilt.
    """
    sources = Sources.open(spark, source)
    tables = Warehouse(spark, warehouse)
    sources.check()
    for run_date in run_dates:
        roll_forward(tables, sources, replace(config, run_date=run_date))
    return tables.table(config.table_name(RUN_LOG)).publish()
