"""Resumable backfill of the ledger history by monthly partition."""

from calendar import monthrange
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.measures import sum_units
from tillbook.functions.predicates import any_of, is_dated_between
from tillbook.maintenance.growing import build_run_metadata, get_last_run_date
from tillbook.operators.joins import union_by_name
from tillbook.plans.ledger import LEDGER_BY_MONTH, build_ledger
from tillbook.sources import Source, Sources, Warehouse

LEDGER_HISTORY = "ledger_history"

Month = tuple[int, int]


class Backfill:
    """Backfills a ledger table partitioned by year and month, tracking the completed months.

    A month is marked complete in the same commit as its rows, so a partially written month is
    invisible to readers and still pending on restart. A later run date makes the month of the
    previous run date pending again.
    """

    def __init__(
        self, warehouse: Warehouse, sources: Sources, config: ReportConfig
    ) -> None:
        self.table = warehouse.table(config.table_name(LEDGER_HISTORY), LEDGER_BY_MONTH)
        self._sources = sources
        self._config = config

    def finished(self) -> set[Month]:
        months = {(year, month) for year, month in self.table.notes.get("finished", [])}
        last_run_date = get_last_run_date(self.table, self._config)
        if last_run_date < self._config.run_date:
            months.discard((last_run_date.year, last_run_date.month))
        return months

    def pending(self) -> list[Month]:
        """Return the unfinished months from the start date to the run date, oldest first."""
        start = self._config.start_date
        end = self._config.run_date
        month_indices = range(
            start.year * 12 + start.month - 1, end.year * 12 + end.month
        )
        return sorted({(i // 12, i % 12 + 1) for i in month_indices} - self.finished())

    def run(self, through: Month | None = None, months_per_step: int = 24) -> None:
        """Backfill the pending months in batches, up to and including `through` if given.

        Deliveries, tenders and taxes have no sale date, so each batch scans them in full. Larger
        batches need fewer scans, while smaller ones lose less work if the job is interrupted.
        """
        months = [
            month for month in self.pending() if through is None or month <= through
        ]
        for start in range(0, len(months), months_per_step):
            self.rebuild(months[start : start + months_per_step])

    def rebuild(self, months: Sequence[Month]) -> None:
        """Overwrite only the partitions for `months`, even if they are already complete."""
        in_months = any_of(
            is_dated_between(date(*month, 1), date(*month, monthrange(*month)[1]))
            for month in months
        )
        sources = self._sources.with_tables(
            ticket_line=self._sources.ticket_line.filter(in_months)
        )
        self.table.replace_partitions(
            build_ledger(sources, self._config),
            months,
            finished=sorted(self.finished() | set(months)),
            **build_run_metadata(self._config),
        )


def summarize_months(ledger: DataFrame) -> DataFrame:
    """Return the row count, distinct ticket count, total quantity and date range per month."""
    by_month = ledger.groupBy("year", "month")
    # Count distinct tickets separately to avoid shuffling partial totals for every ticket.
    ticket_counts = by_month.agg(F.count_distinct("ticket_id").alias("tickets"))
    totals = by_month.agg(
        F.count("*").alias("row_count"),
        sum_units("qty").alias("qty"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
    )
    metric_cols = ("row_count", "tickets", "qty", "first_date", "last_date")
    combined = union_by_name([totals, ticket_counts]).groupBy("year", "month")
    return combined.agg(*(F.max(name).alias(name) for name in metric_cols))


def ledger_backfill(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    warehouse: str | None = None,
) -> DataFrame:
    """Backfill the ledger history into a month-partitioned table and summarize each stored month.

    An initial run completes the first calendar year. A second run resumes using only the progress
    recorded in the table metadata and completes the remaining months.
    """
    sources = Sources.open(spark, source)
    target_warehouse = Warehouse(spark, warehouse)
    Backfill(target_warehouse, sources, config).run(
        through=(config.start_date.year, 12)
    )
    resumed = Backfill(target_warehouse, sources, config)
    resumed.run()
    return summarize_months(resumed.table.publish())
