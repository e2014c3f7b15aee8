"""Build ticket-level tables from fact streams whose rows arrive at different times."""

from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.dates import seconds_between, week_start
from tillbook.maintenance.growing import IncrementalLedger
from tillbook.operators.history import (
    WEEKLY_LAYOUT,
    WEEK_COLUMN,
    replace_rows_by_key,
    with_week_partition,
)
from tillbook.operators.joins import union_by_name
from tillbook.plans.ledger import LEDGER_SOURCES
from tillbook.sources import FACTS, Layout, Source, Sources, Warehouse, materialize
from tillbook.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    run_stream,
)

# Each input file holds rows of one fact table that arrived together, so repartitioning gains little.
FACTS_BY_ARRIVAL_LAYOUT = Layout(partition_by=(WEEK_COLUMN, "fact"), gather=False)


def stream_ticket_ledger(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    warehouse: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the corrected ledger from the line, delivery, tender and tax streams.

    A stream-stream join cannot retract rows, but a late tax row must remove the null rate emitted
    earlier. Each batch is therefore stored, and the affected tickets are recomputed from all their
    rows using the same code as the batch ledger. The stream can resume with a later run date.
    """
    sources = Sources.open(spark, source)
    tables = Warehouse(spark, warehouse)
    sources.check(*LEDGER_SOURCES)
    config = config.corrected()
    facts_table = tables.table("live_ledger_facts", FACTS_BY_ARRIVAL_LAYOUT)
    ledger = IncrementalLedger(tables, "live_ledger", config)

    def split_by_fact(df: DataFrame) -> Sources:
        return sources.with_tables(
            **{name: df.filter(F.col("fact") == name) for name in FACTS}
        )

    def read_facts_for_weeks(weeks: list[date]) -> Sources:
        return split_by_fact(facts_table.read([week] for week in weeks))

    def merge_into_ledger(new_facts: DataFrame, **metadata: Any) -> None:
        ledger.merge(
            new_facts,
            split_by_fact(facts_table.read()),
            read_facts_for_weeks,
            **metadata,
        )

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(facts_table):
            facts_table.append(
                with_week_partition(batch.rows, "loaded_ts"), **batch.notes
            )
        if batch.is_new_to(ledger.table):
            merge_into_ledger(facts_table.read_last_write(), **batch.notes)

    if ledger.is_behind_the_clock:
        merge_into_ledger(facts_table.read(partitions=[]))
    facts_stream = union_by_name(
        sources.stream(name, pace.max_files).withColumn("fact", F.lit(name))
        for name in FACTS
    )
    return run_stream(
        facts_stream,
        process_batch,
        ledger.table,
        tables,
        pace,
        config.rules_fingerprint(),
    )


def stream_ticket_settlement(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    max_seconds_apart: int = 3600,
) -> DataFrame:
    """Maintain each ticket's settlement state: `settled`, `delayed`, `unpaid` or `no_lines`.

    A ticket is settled if its first line and first tender arrived within `max_seconds_apart` of
    each other. The two streams are aggregated rather than joined, so the streaming state per
    ticket is just two timestamps and the weeks in which its rows arrived. Each ticket is stored
    in the partition for the earliest of those weeks.
    """
    sources = Sources.open(spark, source)
    tables = Warehouse(spark, warehouse)
    settlement = tables.table("ticket_settlement", WEEKLY_LAYOUT)
    first_ts_columns = {"ticket_line": "first_line_ts", "tender": "first_tender_ts"}
    arrivals = union_by_name(
        sources.stream(fact, pace.max_files).select(
            "ticket_id", F.col("loaded_ts").alias(name)
        )
        for fact, name in first_ts_columns.items()
    )
    line_ts = F.col("first_line_ts")
    tender_ts = F.col("first_tender_ts")
    state = (
        F.when(tender_ts.isNull(), "unpaid")
        .when(line_ts.isNull(), "no_lines")
        .when(
            F.abs(seconds_between(line_ts, tender_ts)) <= max_seconds_apart, "settled"
        )
        .otherwise("delayed")
    )
    arrival_ts = F.least(*first_ts_columns.values())
    tickets = arrivals.groupBy("ticket_id").agg(
        *(F.min(name).alias(name) for name in first_ts_columns.values()),
        F.collect_set(week_start(arrival_ts)).alias("weeks"),
    )

    def process_batch(batch: MicroBatch) -> None:
        # Evaluating a batch commits its state, so evaluate it exactly once, even on replay.
        batch_df = materialize(batch.rows)
        if batch.is_new_to(settlement):
            ticket_weeks = batch_df.select(
                "ticket_id", F.explode("weeks").alias(WEEK_COLUMN)
            )
            updates = with_week_partition(batch_df.drop("weeks"), arrival_ts)
            replace_rows_by_key(
                settlement, ticket_weeks, ["ticket_id"], updates, **batch.notes
            )

    ticket_states = tickets.withColumn("state", state)
    return run_stream(
        ticket_states, process_batch, settlement, tables, pace, max_seconds_apart
    )
