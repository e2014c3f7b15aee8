"""Merge incremental loads into a stored ledger."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.dates import local_timestamp_literal
from tillbook.maintenance.growing import IncrementalLedger
from tillbook.operators.joins import join_summary, union_by_name
from tillbook.plans.ledger import LEDGER_SOURCES, build_ledger
from tillbook.sources import FACTS, Source, Sources, Warehouse

MERGED_LEDGER = "merged_ledger"

# Boundary timestamps between consecutive loads.
LOAD_CUTOFFS = (datetime(2023, 3, 1), datetime(2023, 4, 1))


@dataclass(frozen=True)
class LoadWindow:
    """The half-open `loaded_ts` interval [start, end) of a load. None means unbounded."""

    number: int
    start: datetime | None
    end: datetime | None


def build_load_windows(cutoffs: Sequence[datetime]) -> list[LoadWindow]:
    """Return the load windows before, between and after the cutoffs, numbered from 1."""
    if any(earlier >= later for earlier, later in pairwise(cutoffs)):
        raise ValueError("load cutoffs must be in ascending order")
    intervals = pairwise([None, *cutoffs, None])
    return [
        LoadWindow(number, start, end)
        for number, (start, end) in enumerate(intervals, start=1)
    ]


def get_sources_before(sources: Sources, cutoff: datetime | None) -> Sources:
    """Filter the fact tables to rows loaded before `cutoff`. None keeps all rows."""
    if cutoff is None:
        return sources
    return sources.map_facts(
        lambda fact: fact.filter(F.col("loaded_ts") < local_timestamp_literal(cutoff))
    )


def get_arrivals_since(sources: Sources, watermark: datetime | None) -> DataFrame:
    """Return `ticket_id` and `loaded_ts` of facts loaded at or after `watermark` (all if None)."""
    arrivals = union_by_name(
        sources.table(name).select("ticket_id", "loaded_ts") for name in FACTS
    )
    return (
        arrivals
        if watermark is None
        else arrivals.filter(F.col("loaded_ts") >= local_timestamp_literal(watermark))
    )


def merge_load(
    warehouse: Warehouse, sources: Sources, load: LoadWindow, config: ReportConfig
) -> None:
    """Merge `load` into the ledger, skipping it if it is already complete.

    An open-ended load can still receive rows, so it is merged again on every call.
    """

    def build_ledger_with_last_load(facts: Sources, config: ReportConfig) -> DataFrame:
        ledger_df = build_ledger(facts, config, by_ticket=bool(cutoffs))
        if not cutoffs:
            return ledger_df.withColumn("last_load", F.lit(1))
        load_starts = F.lit(cutoffs).cast("array<timestamp_ntz>")
        last_load = (
            F.size(F.filter(load_starts, lambda start: start <= F.col("last_ts"))) + 1
        )
        arrivals_by_ticket = get_arrivals_since(facts, None).groupBy("ticket_id")
        latest_arrivals = arrivals_by_ticket.agg(F.max("loaded_ts").alias("last_ts"))
        return join_summary(ledger_df, latest_arrivals, ["ticket_id"]).select(
            *ledger_df.columns, last_load.alias("last_load")
        )

    ledger = IncrementalLedger(
        warehouse, config.table_name(MERGED_LEDGER), config, build_ledger_with_last_load
    )
    cutoffs = ledger.table.notes.get("cutoffs", [])
    if load.number <= len(cutoffs):
        return
    if load.number > len(cutoffs) + 1:
        raise ValueError(
            f"load {len(cutoffs) + 1} must be complete before load {load.number}"
        )
    if cutoffs and str(load.start) != cutoffs[-1]:
        raise ValueError(
            f"load {load.number} must start at {cutoffs[-1]}, where the last ended"
        )

    snapshot = get_sources_before(sources, load.end)
    ledger.merge(
        get_arrivals_since(snapshot, load.start),
        snapshot,
        last_load=load.number,
        cutoffs=[*cutoffs, str(load.end)] if load.end else cutoffs,
    )


def ledger_incremental_merge(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    warehouse: str | None = None,
    cutoffs: Sequence[datetime] = LOAD_CUTOFFS,
) -> DataFrame:
    """Merge pending loads into the stored ledger and return it with each row's last load number.

    A late-arriving tender can add a ticket and a late-arriving tax row can replace a null rate,
    so a merge inserts, updates and deletes. An interrupted run resumes from the unfinished load.

    Each scheduled run passes the previous cutoffs plus a new one, and may advance the run date.
    """
    sources = Sources.open(spark, source)
    tables = Warehouse(spark, warehouse)
    sources.check(*LEDGER_SOURCES)
    for load in build_load_windows(cutoffs):
        merge_load(tables, sources, load, config)
    return tables.table(config.table_name(MERGED_LEDGER)).publish()
