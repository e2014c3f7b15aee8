"""Standalone jobs for source scans, staging tables and named subqueries."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.plans.lines import (
    resolved_lines,
    scoped_lines,
    ticket_channels,
    ticket_payments,
)
from tillbook.sources import Source, Sources, Warehouse


def scan_fact(
    spark: SparkSession, source: Source, table: str = "ticket_line"
) -> DataFrame:
    """Read one of the four fact tables and validate it against its declared schema."""
    return Sources.open(spark, source).table(table)


def scan_dimension(
    spark: SparkSession, source: Source, table: str = "sku"
) -> DataFrame:
    """Read one of the five dimension tables and validate it against its declared schema."""
    return Sources.open(spark, source).table(table)


def stage_materialize(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    warehouse: str | None = None,
) -> DataFrame:
    """Write the in-scope lines to the `scoped_lines` table and read it back by name."""
    table = Warehouse(spark, warehouse).table("scoped_lines")
    table.replace(scoped_lines(spark, source, config))
    table.publish()
    return spark.table(table.name)


def stage_replace(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    warehouse: str | None = None,
    must_exist: bool = False,
) -> DataFrame:
    """Rebuild and overwrite the `resolved_lines` table.

    With `must_exist`, a missing table raises an error to catch runs against the wrong warehouse.
    """
    table = Warehouse(spark, warehouse).table("resolved_lines")
    if must_exist and not table.exists:
        raise FileNotFoundError(f"there is no table {table.name} to replace")
    table.replace(resolved_lines(spark, source, config))
    return table.publish()


def named_subquery(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each ticket's ledger fan-out using CTEs over the channel and payment steps."""
    return spark.sql(
        """
        WITH handed_over AS (SELECT ticket_id, count(*) AS channels FROM {channels} GROUP BY 1),
             paid AS (SELECT ticket_id, count(*) AS payments FROM {payments} GROUP BY 1)
        SELECT ticket_id, channels, payments, channels * payments AS postings
        FROM handed_over JOIN paid USING (ticket_id)
        """,
        channels=ticket_channels(spark, source, config),
        payments=ticket_payments(spark, source),
    )
