"""Apply a retention policy to the fact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.dates import day_of
from tillbook.operators.joins import union_by_name
from tillbook.sources import FACTS, Source, Sources, Warehouse, materialize


def find_expired_tickets(
    lines: DataFrame, config: ReportConfig, years: int
) -> DataFrame:
    """Return the tickets whose latest dated line is more than `years` years before the run date."""
    cutoff_date = F.add_months(F.lit(config.run_date), -12 * years)
    last_sale = lines.groupBy("ticket_id").agg(F.max("ticket_ts").alias("last_ts"))
    return last_sale.filter(day_of("last_ts") < cutoff_date).select("ticket_id")


def fact_retention(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    warehouse: str | None = None,
    years: int = 2,
) -> DataFrame:
    """Split each fact table into retained rows and an archive of expired tickets, and count both.

    A ticket's rows are archived together across all four fact tables, so a ledger is never built
    from a partial ticket. Undated tickets are retained. The source tables are not modified.
    """
    sources = Sources.open(spark, source)
    tables = Warehouse(spark, warehouse)
    sources.check(*FACTS)
    expired = materialize(find_expired_tickets(sources.ticket_line, config, years))
    expired = expired.withColumn("expired", F.lit(True))

    counts = []
    for name in FACTS:
        fact = sources.table(name)
        retained, archived = tables.split(
            fact.join(expired, "ticket_id", "left"),
            F.isnull("expired"),
            f"{name}_kept",
            f"{name}_archive",
            columns=fact.columns,
        )
        counts.append(_count_written_rows(name, retained.publish(), archived.publish()))
    return union_by_name(counts)


def _count_written_rows(
    table_name: str, retained: DataFrame, archived: DataFrame
) -> DataFrame:
    return union_by_name(
        [retained.select(F.lit(True).alias("kept")), archived.select("ticket_id")]
    ).select(
        F.lit(table_name).alias("table_name"),
        F.count("kept").alias("kept_rows"),
        F.count("ticket_id").alias("archived_rows"),
        F.count_distinct("ticket_id").alias("archived_tickets"),
    )
