"""Streaming totals. Each batch's previously unseen lines are aggregated and added to the stored totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.dates import hour_start, sale_date, seconds_between
from tillbook.functions.measures import sum_money, sum_units
from tillbook.functions.predicates import is_return
from tillbook.maintenance.growing import build_run_metadata, get_last_run_date
from tillbook.operators.history import WEEKLY_LAYOUT, WEEK_COLUMN, with_week_partition
from tillbook.operators.lines import filter_active_lines
from tillbook.operators.periods import (
    assign_to_report_days,
    comparable,
    current,
    build_day_roles,
    get_report_days,
)
from tillbook.sources import Source, Sources, StoredTable, Warehouse
from tillbook.streaming.ingest import (
    MONTHLY_LINES_LAYOUT,
    append_new_lines,
    with_ingest_columns,
)
from tillbook.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    run_stream,
)


def add_to_totals(
    table: StoredTable, sums: DataFrame, keys: Sequence[str], batch: MicroBatch
) -> None:
    """Add a batch's `sums` to the running totals in a `WEEKLY_LAYOUT` table.

    The first column in `keys` must be the date or timestamp that determines the week partition.
    Only the affected partitions are read and overwritten.
    """
    if not batch.is_new_to(table):
        return
    sum_exprs = [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in sums.dtypes
        if name not in keys
    ]
    sums, weeks = with_week_partition(sums, keys[0]), []
    if table.exists:
        weeks = table.partitions_of(sums)
        merged = (
            sums.unionByName(table.read(weeks))
            .groupBy(*keys, WEEK_COLUMN)
            .agg(*sum_exprs)
        )
        sums = merged.select(sums.columns)
    table.replace_partitions(sums, weeks, **batch.notes)


def stream_comparable_performance(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    warehouse: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each store's daily sales for the year to date alongside its comparable-day sales.

    Daily totals are stored for all dates, so the stream can resume with a later run date.
    """
    sources = Sources.open(spark, source)
    tables = Warehouse(spark, warehouse)
    calendar = sources.calendar
    run_metadata = build_run_metadata(config)
    seen_lines = tables.table("live_comparison_lines", MONTHLY_LINES_LAYOUT)
    daily, comparison = (
        tables.table(name, WEEKLY_LAYOUT) for name in ("live_days", "live_comparison")
    )
    series_keys = ("store_id", "currency_id")

    def build_comparison(days: DataFrame) -> DataFrame:
        daily_totals = daily.read(
            daily.partitions_of(with_week_partition(build_day_roles(days), "day"))
        )
        comparison_df = (
            assign_to_report_days(daily_totals, days, config)
            .groupBy(*series_keys, "sale_date")
            .agg(
                sum_units(current("qty")).alias("qty_n"),
                sum_units(comparable("qty")).alias("qty_n_1"),
                sum_money(current("gross")).alias("gross_n"),
                sum_money(comparable("gross")).alias("gross_n_1"),
            )
        )
        return with_week_partition(comparison_df, "sale_date")

    def process_batch(batch: MicroBatch) -> None:
        new_lines = append_new_lines(seen_lines, batch.rows, batch).select(
            "*", sale_date()
        )
        sum_exprs = sum_units("qty").alias("qty"), sum_money("gross").alias("gross")
        keys = ("sale_date", *series_keys)
        add_to_totals(daily, new_lines.groupBy(*keys).agg(*sum_exprs), keys, batch)
        if batch.is_new_to(comparison):
            changed = with_week_partition(
                assign_to_report_days(new_lines, calendar, config), "sale_date"
            )
            weeks = comparison.partitions_of(changed)
            days = with_week_partition(get_report_days(calendar, config), "sale_date")
            days = days.filter(
                F.col(WEEK_COLUMN).cast("string").isin([week for (week,) in weeks])
            )
            comparison.replace_partitions(
                build_comparison(days), weeks, **run_metadata, **batch.notes
            )

    if get_last_run_date(comparison, config) < config.run_date:
        comparison.replace(
            build_comparison(get_report_days(calendar, config)), **run_metadata
        )
    lines = filter_active_lines(
        sources.stream("ticket_line", pace.max_files), config, "ticket_ts"
    )
    lines = with_ingest_columns(lines, *series_keys, "qty", "gross")
    return run_stream(
        lines, process_batch, comparison, tables, pace, config.canceled_status
    )


def stream_hourly_sales(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    warehouse: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    late_hours: int = 24,
) -> DataFrame:
    """Maintain hourly sales per store and universe, excluding lines more than `late_hours` late.

    Lateness is a line's load time minus its sale time. Unlike a watermark, this does not
    depend on batch boundaries, and the excluded lines are retained in `set_aside_lines`.
    """
    sources = Sources.open(spark, source)
    tables = Warehouse(spark, warehouse)
    sku = sources.sku
    seen_lines = tables.table("hourly_sales_lines", MONTHLY_LINES_LAYOUT)
    late_lines = tables.table("set_aside_lines", MONTHLY_LINES_LAYOUT)
    totals = tables.table("hourly_sales", WEEKLY_LAYOUT)
    keys = ("hour_start", "store_id", "currency_id", "universe_label")
    delay_seconds = seconds_between(F.col("ticket_ts"), F.col("loaded_ts"))
    is_on_time = (delay_seconds <= late_hours * 3600).eqNullSafe(True)

    def process_batch(batch: MicroBatch) -> None:
        append_new_lines(late_lines, batch.rows.filter(~is_on_time), batch)
        on_time_lines = with_ingest_columns(
            batch.rows.filter(is_on_time),
            "store_id",
            "currency_id",
            "sku_id",
            "qty",
            "gross",
        )
        sums = (
            append_new_lines(seen_lines, on_time_lines, batch)
            .join(sku, "sku_id", "left")
            .withColumn("hour_start", hour_start("ticket_ts"))
            .groupBy(*keys)
            .agg(
                F.count("*").alias("lines"),
                sum_units("qty").alias("qty"),
                sum_money("gross").alias("gross"),
            )
        )
        add_to_totals(totals, sums, keys, batch)

    lines = filter_active_lines(sources.stream("ticket_line", pace.max_files), config)
    hourly_sales = run_stream(
        lines, process_batch, totals, tables, pace, config.canceled_status, late_hours
    )
    late_lines.publish()
    return hourly_sales


def stream_return_bursts(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    warehouse: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    min_returns: int = 3,
) -> DataFrame:
    """Maintain alerts for one-hour sliding windows where a store has at least `min_returns` return lines."""
    sources = Sources.open(spark, source)
    tables = Warehouse(spark, warehouse)
    seen_lines = tables.table("return_burst_lines", MONTHLY_LINES_LAYOUT)
    windows, alerts = (
        tables.table(name, WEEKLY_LAYOUT)
        for name in ("return_windows", "return_bursts")
    )
    keys = ("window_start", "window_end", "store_id")

    def process_batch(batch: MicroBatch) -> None:
        sums = (
            append_new_lines(seen_lines, batch.rows, batch)
            .groupBy("store_id", F.window("ticket_ts", "60 minutes", "15 minutes"))
            .agg(
                F.count("*").alias("return_lines"),
                sum_units(F.abs("qty")).alias("units"),
            )
            .select("store_id", "window.*", "return_lines", "units")
            .withColumnsRenamed({"start": "window_start", "end": "window_end"})
        )
        add_to_totals(windows, sums, keys, batch)
        if batch.is_new_to(alerts):
            # Counts never decrease, so overwriting a week partition preserves its existing alerts.
            bursts = windows.read_last_write().filter(
                F.col("return_lines") >= min_returns
            )
            alerts.replace_partitions(
                bursts, alerts.partitions_of(bursts), **batch.notes
            )

    lines = sources.stream("ticket_line", pace.max_files)
    returns = filter_active_lines(lines, config, "store_id", "ticket_ts").filter(
        is_return()
    )
    returns = with_ingest_columns(returns, "store_id", "qty")
    return run_stream(
        returns,
        process_batch,
        alerts,
        tables,
        pace,
        config.canceled_status,
        min_returns,
    )
