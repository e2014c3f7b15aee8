"""Sessionization of each cashier's ticket lines by inactivity gap.

Spark's `session_window` emits a session only after the watermark closes it, and ends a session at
exactly the gap. This job includes open sessions and lets arbitrarily late lines merge two sessions.

Timestamps are bucketed into slots the length of the gap. Lines in one slot always share a session,
so sessions are built from slots: a few dozen per cashier per day, regardless of line volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.dates import day_of, month_start, period_number, seconds_between
from tillbook.operators.history import (
    WEEKLY_LAYOUT,
    WEEK_COLUMN,
    build_week_filter,
    replace_rows_by_key,
    get_week_starts,
    with_week_partition,
)
from tillbook.operators.joins import union_by_name
from tillbook.operators.lines import filter_not_null
from tillbook.sources import Source, Sources, StoredTable, Warehouse, materialize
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

CASHIER_KEY = ("store_id", "cashier_id")

_SECONDS_PER_DAY = 24 * 3600


def stream_cashier_sessions(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    warehouse: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
    idle_minutes: int = 30,
) -> DataFrame:
    """Maintain a table of cashier sessions, separated by gaps longer than `idle_minutes`.

    Each micro-batch computes only the sessions that its lines start, extend or merge, and rewrites
    the weekly partitions in which those sessions begin.
    """
    sources = Sources.open(spark, source)
    target_warehouse = Warehouse(spark, warehouse)
    lines_table = target_warehouse.table("cashier_session_lines", MONTHLY_LINES_LAYOUT)
    sessions_table = target_warehouse.table("cashier_sessions", WEEKLY_LAYOUT)

    def process_batch(batch: MicroBatch) -> None:
        append_new_lines(lines_table, batch.rows, batch)
        if batch.is_new_to(sessions_table):
            _update_sessions(sessions_table, lines_table, idle_minutes * 60, batch)

    lines_df = filter_not_null(
        sources.stream("ticket_line", trigger.max_files), *CASHIER_KEY, "ticket_ts"
    )
    lines_df = lines_df.withColumn(
        "is_canceled", F.col("status") == config.canceled_status
    )
    lines_df = with_ingest_columns(lines_df, *CASHIER_KEY, "is_canceled")
    return run_stream(
        lines_df,
        process_batch,
        sessions_table,
        target_warehouse,
        trigger,
        config.canceled_status,
        idle_minutes,
    )


def _update_sessions(
    sessions_table: StoredTable,
    lines_table: StoredTable,
    gap_seconds: int,
    batch: MicroBatch,
) -> None:
    """Merge the lines last appended to `lines_table` into the stored sessions.

    The commit metadata tracks the longest session in days, which bounds the lookback for
    sessions that a new line can affect.
    """
    new_lines_df = lines_table.read_last_write()
    longest_days = sessions_table.notes.get("longest_days", 0)
    spans_df = _aggregate_slot_spans(new_lines_df, gap_seconds)
    if sessions_table.exists:
        margin_days = gap_seconds // _SECONDS_PER_DAY + 1
        weeks = sessions_table.partitions_of(
            with_week_partition(
                _explode_span_days(spans_df, longest_days + margin_days, margin_days),
                "day",
            )
        )
        existing_df = _filter_sessions_within_gap(
            sessions_table.read(weeks), spans_df, gap_seconds
        )
        changed_df = materialize(
            _filter_updated_session_spans(
                _sessionize_spans(union_by_name([spans_df, existing_df]), gap_seconds)
            )
        )
        days_df = _explode_span_days(changed_df).withColumn(
            "sale_month", month_start("day")
        )
        lines_df = lines_table.read(lines_table.partitions_of(days_df))
        lines_df = lines_df.filter(
            build_week_filter("ticket_ts", get_week_starts(days_df, "day"))
        )
    else:
        changed_df = _sessionize_spans(spans_df, gap_seconds)
        lines_df = new_lines_df

    sessions_df = materialize(
        with_week_partition(
            _aggregate_sessions(changed_df, lines_df, gap_seconds), "first_ts"
        )
    )
    (batch_longest_days,) = sessions_df.agg(
        F.max(F.datediff(day_of("last_ts"), day_of("first_ts")))
    ).first()
    key_cols = [*CASHIER_KEY, "first_ts"]
    notes = {"longest_days": max(longest_days, batch_longest_days or 0), **batch.notes}
    replace_rows_by_key(
        sessions_table,
        with_week_partition(changed_df, "first_ts").select(*key_cols, WEEK_COLUMN),
        key_cols,
        sessions_df,
        **notes
    )


def _explode_span_days(
    spans_df: DataFrame, days_before: int = 0, days_after: int = 0
) -> DataFrame:
    """Explode each span into one row per `day`, padded by `days_before` and `days_after`."""
    start_date = F.date_sub(day_of("first_ts"), days_before)
    end_date = F.date_add(day_of("last_ts"), days_after)
    return spans_df.select(F.explode(F.sequence(start_date, end_date)).alias("day"))


def _aggregate_slot_spans(lines_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Return the first and last ticket timestamp per cashier and slot."""
    return lines_df.groupBy(
        *CASHIER_KEY, period_number(F.col("ticket_ts"), gap_seconds).alias("slot")
    ).agg(
        F.min("ticket_ts").alias("first_ts"),
        F.max("ticket_ts").alias("last_ts"),
        F.lit(True).alias("is_new"),
    )


def _filter_sessions_within_gap(
    sessions_df: DataFrame, spans_df: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return sessions within `gap_seconds` of the overall time range of their cashier's spans."""
    bounds_df = spans_df.groupBy(*CASHIER_KEY).agg(
        F.min("first_ts").alias("from_ts"), F.max("last_ts").alias("until_ts")
    )
    return (
        sessions_df.join(bounds_df, list(CASHIER_KEY))
        .filter(seconds_between(F.col("last_ts"), F.col("from_ts")) <= gap_seconds)
        .filter(seconds_between(F.col("until_ts"), F.col("first_ts")) <= gap_seconds)
        .select(*CASHIER_KEY, "first_ts", "last_ts")
    )


def _sessionize_spans(spans_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Add `session_ts`, the start time of each span's session. Spans may overlap."""
    cashier_window = Window.partitionBy(*CASHIER_KEY).orderBy("first_ts")
    prev_end_ts = F.max("last_ts").over(
        cashier_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = seconds_between(prev_end_ts, F.col("first_ts")) <= gap_seconds
    return spans_df.withColumn(
        "session_ts", F.when(is_same_session, None).otherwise(F.col("first_ts"))
    ).withColumn("session_ts", F.max("session_ts").over(cashier_window))


def _filter_updated_session_spans(spans_df: DataFrame) -> DataFrame:
    """Return all spans of sessions that contain at least one new span."""
    is_changed = F.bool_or("is_new").over(
        Window.partitionBy(*CASHIER_KEY, "session_ts")
    )
    return spans_df.withColumn("is_changed", is_changed).filter("is_changed")


def _aggregate_sessions(
    spans_df: DataFrame, lines_df: DataFrame, gap_seconds: int
) -> DataFrame:
    """Recompute session metrics from the lines, since distinct ticket counts are not additive."""
    first_slot, last_slot = (
        period_number(F.col(ts_col), gap_seconds) for ts_col in ("first_ts", "last_ts")
    )
    slots_df = spans_df.select(
        *CASHIER_KEY,
        "session_ts",
        F.explode(F.sequence(first_slot, last_slot)).alias("slot")
    )
    return (
        lines_df.withColumn("slot", period_number(F.col("ticket_ts"), gap_seconds))
        .join(slots_df.distinct(), [*CASHIER_KEY, "slot"])
        .groupBy(*CASHIER_KEY, F.col("session_ts").alias("first_ts"))
        .agg(
            F.max("ticket_ts").alias("last_ts"),
            F.count_distinct("ticket_id").alias("tickets"),
            F.count("*").alias("lines"),
            F.count_if("is_canceled").alias("canceled_lines"),
        )
    )
