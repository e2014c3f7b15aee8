"""Streaming ingestion of ticket lines with deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import day_of, sale_month
from tillbook.sources import LINE_KEY, Layout, Source, Sources, StoredTable, Warehouse
from tillbook.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    run_stream,
)

# Spark supports Parquet data skipping on date columns, but not on TIMESTAMP_NTZ columns.
MONTHLY_LINES_LAYOUT = Layout(partition_by=("sale_month",), sort_by=("load_date",))


def with_ingest_columns(lines_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the columns required by `append_new_lines`, plus `extra_cols`."""
    return lines_df.select(*LINE_KEY, "ticket_ts", "loaded_ts", *extra_cols)


def append_new_lines(
    table: StoredTable, lines_df: DataFrame, batch: MicroBatch
) -> DataFrame:
    """Append lines not already in a `MONTHLY_LINES_LAYOUT` table and return them.

    Duplicates are exact copies, so they share a sale month and load timestamp. Each batch is
    deduplicated only against stored lines in its own sale months and load date range. This is
    cheap when files arrive in order, stays correct when they do not, and avoids unbounded state.
    """
    if batch.is_new_to(table):
        lines_df = lines_df.select(
            "*", sale_month(), day_of("loaded_ts").alias("load_date")
        )
        if table.exists:
            existing_keys_df = _read_duplicate_candidates(table, lines_df).select(
                *LINE_KEY
            )
            lines_df = lines_df.join(existing_keys_df, list(LINE_KEY), "left_anti")
        table.append(lines_df.distinct(), **batch.notes)
    return table.read_last_write()


def _read_duplicate_candidates(table: StoredTable, lines_df: DataFrame) -> DataFrame:
    month = F.struct("sale_month")
    load_date = F.col("load_date")
    months, min_date, max_date = lines_df.agg(
        F.collect_set(month), F.min(load_date), F.max(load_date)
    ).first()
    return table.read(months).filter(load_date.between(min_date, max_date))


def stream_line_ingest(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest deduplicated ticket lines by sale month, flagging those loaded after the sale date."""
    lines_df = Sources.open(spark, source).stream("ticket_line", trigger.max_files)
    target_warehouse = Warehouse(spark, warehouse)
    landing_table = target_warehouse.table("landed_lines", MONTHLY_LINES_LAYOUT)

    def process_batch(batch: MicroBatch) -> None:
        append_new_lines(landing_table, batch.rows, batch)

    lines_df = lines_df.withColumn("is_late", day_of("loaded_ts") > day_of("ticket_ts"))
    return run_stream(
        lines_df, process_batch, landing_table, target_warehouse, trigger
    ).select(*LINE_KEY, "store_id", "gross", "loaded_ts", "sale_month", "is_late")
