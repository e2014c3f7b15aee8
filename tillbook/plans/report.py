"""The cash report pipeline: its materialized stages and the jobs that run one or all of them.

sources -> ledger -+-> display
                   +-> spine -+
                   +----------+-> performance -> preview
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.measures import sum_units
from tillbook.operators.joins import union_by_name
from tillbook.plans.ledger import (
    LEDGER_BY_MONTH,
    SPLIT_PAYMENT,
    build_display,
    build_ledger,
)
from tillbook.plans.performance import (
    build_performance,
    build_preview,
    build_spine,
    sort_spine,
)
from tillbook.sources import Source, Sources, StoredTable, Warehouse

LEDGER_TABLE = "ticket_ledger"
DISPLAY_TABLE = "ledger_display"
SPINE_TABLE = "reporting_spine"
PERFORMANCE_TABLE = "comparable_performance"
PREVIEW_TABLE = "active_payment_methods"

# Stages in execution order, each mapped to the quantity column totaled in the run summary.
STAGES = {
    LEDGER_TABLE: "qty",
    DISPLAY_TABLE: "qty",
    SPINE_TABLE: None,
    PERFORMANCE_TABLE: "qty_n",
    PREVIEW_TABLE: None,
}
LAYOUTS = {LEDGER_TABLE: LEDGER_BY_MONTH}


class CashReport:
    """Builds and reads the report's five tables for a given warehouse and config."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        config: ReportConfig = DEFAULT_CONFIG,
        warehouse: str | None = None,
    ) -> None:
        self._sources = Sources.open(spark, source)
        self._config = config
        catalog = Warehouse(spark, warehouse)
        self._tables = {
            stage: catalog.table(config.table_name(stage), LAYOUTS.get(stage))
            for stage in STAGES
        }

    def rebuild(self, stage: str) -> DataFrame:
        """Recompute a stage from its upstream tables and fully overwrite its table."""
        df = self._compute(stage)
        self._tables[stage].replace(df, **self._origin(stage))
        return self._tables[stage].publish()

    def stored(self, stage: str) -> DataFrame:
        """Read a stage's table, rebuilding it first if it is missing or stale."""
        return (
            self._tables[stage].publish()
            if self._is_current(stage)
            else self.rebuild(stage)
        )

    def marked_ledger(self) -> DataFrame:
        """Return the `stored` ledger, including its hidden split-payment flag."""
        self.stored(LEDGER_TABLE)
        return self._tables[LEDGER_TABLE].read(with_hidden=True)

    def run(self) -> DataFrame:
        """Validate all nine sources, rebuild every stage and return a summary of each table."""
        self._sources.check()
        for stage in STAGES:
            self.rebuild(stage)
        return union_by_name(
            _summarize_table(self._tables[stage], qty_column)
            for stage, qty_column in STAGES.items()
        )

    def _compute(self, stage: str) -> DataFrame:
        sources, config = self._sources, self._config
        if stage == LEDGER_TABLE:
            return build_ledger(sources, config, SPLIT_PAYMENT)
        if stage == DISPLAY_TABLE:
            return build_display(self.marked_ledger(), config)
        calendar = sources.calendar
        if stage == SPINE_TABLE:
            return build_spine(self.stored(LEDGER_TABLE), calendar, config)
        if stage == PERFORMANCE_TABLE:
            return build_performance(
                self.stored(SPINE_TABLE), self.stored(LEDGER_TABLE), calendar, config
            )
        return build_preview(self.stored(PERFORMANCE_TABLE), config)

    def _origin(self, stage: str) -> dict[str, str | int]:
        """Return the lineage metadata that a stage's table must match to be up to date."""
        lineage = {"parameters": self._config.fingerprint()}
        return (
            lineage
            if stage == LEDGER_TABLE
            else {**lineage, "ledger": self._tables[LEDGER_TABLE].version}
        )

    def _is_current(self, stage: str) -> bool:
        return self._tables[stage].notes == self._origin(stage)


def _summarize_table(table: StoredTable, qty_column: str | None) -> DataFrame:
    return table.read().select(
        F.lit(table.name).alias("result_name"),
        F.count("*").alias("row_count"),
        (sum_units(qty_column) if qty_column else F.lit(None).cast("bigint")).alias(
            "qty_total"
        ),
    )


def cash_report_run(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    warehouse: str | None = None,
) -> DataFrame:
    """Rebuild all report tables and return each table's row count and total quantity.

    An invalid source fails the run before anything is written. A later failure leaves no table
    partially written, so the job is safe to rerun.
    """
    return CashReport(spark, source, config, warehouse).run()


def ticket_ledger(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    warehouse: str | None = None,
) -> DataFrame:
    """Write the reported stores' sales per ticket, item, channel, payment method and tax rate."""
    return CashReport(spark, source, config, warehouse).rebuild(LEDGER_TABLE)


def ledger_display(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    warehouse: str | None = None,
) -> DataFrame:
    """Write the ledger without its payment columns and with amounts formatted as padded strings."""
    return CashReport(spark, source, config, warehouse).rebuild(DISPLAY_TABLE)


def reporting_spine(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    warehouse: str | None = None,
) -> DataFrame:
    """Write the cross join of year-to-date days, stores, channels, payment methods and universes."""
    return sort_spine(CashReport(spark, source, config, warehouse).rebuild(SPINE_TABLE))


def comparable_performance(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    warehouse: str | None = None,
) -> DataFrame:
    """Write each cell's quantity and amounts for its current and comparable dates."""
    return CashReport(spark, source, config, warehouse).rebuild(PERFORMANCE_TABLE)


def active_payment_methods(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    warehouse: str | None = None,
) -> DataFrame:
    """Write the preview: the payment method of the first cells with a nonzero current quantity."""
    return CashReport(spark, source, config, warehouse).rebuild(PREVIEW_TABLE)


def ticket_ledger_corrected(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    warehouse: str | None = None,
) -> DataFrame:
    """Store the ledger with identical lines all counted and offline sales counted once."""
    return ticket_ledger(spark, source, config.corrected(), warehouse)


def ledger_display_corrected(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    warehouse: str | None = None,
) -> DataFrame:
    """Write the corrected display table, which counts each split-payment ticket once."""
    return ledger_display(spark, source, config.corrected(), warehouse)


def reporting_spine_corrected(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    warehouse: str | None = None,
) -> DataFrame:
    """Write the spine of the corrected ledger, in which store name and country are not swapped."""
    return CashReport(spark, source, config.corrected(), warehouse).rebuild(SPINE_TABLE)


def comparable_performance_corrected(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    warehouse: str | None = None,
) -> DataFrame:
    """Write the corrected comparison, aggregated per period and currency with a null-safe join."""
    return comparable_performance(spark, source, config.corrected(), warehouse)


def active_payment_methods_corrected(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    warehouse: str | None = None,
) -> DataFrame:
    """Write the corrected preview, which can include cells with a null payment method."""
    return active_payment_methods(spark, source, config.corrected(), warehouse)
