"""A ledger table that is updated incrementally for new rows and later run dates.

A ledger row depends only on the fact rows of its own ticket. It is therefore enough to recompute
tickets with new rows or lines entering the report window, and rewrite their sale week partitions.

Their earlier rows are found without a full history scan. Each till numbers its tickets in
ascending order, so a small index of min and max ticket numbers per till and load week determines
which weeks to read. IDs in any other format only widen those ranges.
"""

from collections.abc import Callable
from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.config import ReportConfig
from tillbook.functions.dates import date_parts, sale_date
from tillbook.functions.predicates import is_dated_between, is_in_report_window
from tillbook.operators.history import (
    WEEK_COLUMN,
    build_week_filter,
    replace_rows_by_key,
    get_week_starts,
    with_week_partition,
)
from tillbook.operators.joins import union_by_name
from tillbook.plans.ledger import build_ledger
from tillbook.sources import Layout, Sources, StoredTable, Warehouse, materialize
from tillbook.sources.scratch import short_lived_scratch

LEDGER_BY_WEEK = Layout(partition_by=("year", "month", "week"))


def build_run_metadata(config: ReportConfig) -> dict[str, str]:
    """Return the rules fingerprint and run date to store as an incremental table's metadata."""
    return {
        "rules": config.rules_fingerprint(),
        "run_date": config.run_date.isoformat(),
    }


def get_last_run_date(table: StoredTable, config: ReportConfig) -> date:
    """Return the table's last run date. Raise if `config` has other rules or an earlier date."""
    table.expect_notes(rules=config.rules_fingerprint())
    last_run_date = (
        date.fromisoformat(table.notes["run_date"]) if table.exists else config.run_date
    )
    if last_run_date > config.run_date:
        raise ValueError(f"table {table.name} is already at run date {last_run_date}")
    return last_run_date


class IncrementalLedger:
    """Maintains table `name` so that it matches a full `build` over all merged facts."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        config: ReportConfig,
        build: Callable[[Sources, ReportConfig], DataFrame] = build_ledger,
    ) -> None:
        self.table = warehouse.table(name, LEDGER_BY_WEEK)
        self._ranges = warehouse.table(f"{name}_ticket_ranges")
        self._config = config
        self._build = build
        get_last_run_date(self.table, config)

    @property
    def is_behind_the_clock(self) -> bool:
        return get_last_run_date(self.table, self._config) < self._config.run_date

    def merge(
        self,
        arrivals: DataFrame,
        facts: Sources,
        read_weeks: Callable[[list[date]], Sources] | None = None,
        **notes: Any,
    ) -> None:
        """Merge the new rows of `facts`, identified by `ticket_id` and `loaded_ts` in `arrivals`.

        `read_weeks` reads the facts for the given load weeks, and defaults to filtering on
        `loaded_ts`. The merge is idempotent.
        """
        config = self._config
        notes = {**build_run_metadata(self._config), **notes}
        if not self.table.exists:
            self._record_ranges(arrivals)
            self.table.replace_in_bulk(self._build(facts, config), **notes)
            return

        with short_lived_scratch():
            arrivals = materialize(arrivals.select("ticket_id", "loaded_ts"))
            self._record_ranges(arrivals)
            tickets = materialize(self._touched_tickets(arrivals, facts))
            weeks = self._arrival_weeks(tickets)
            week_filter = build_week_filter("loaded_ts", weeks)
            pruned_facts = (
                read_weeks(weeks)
                if read_weeks
                else facts.map_facts(lambda fact: fact.filter(week_filter))
            )
            affected_facts = pruned_facts.map_facts(
                lambda fact: fact.join(tickets, "ticket_id", "left_semi")
            )
            lines = materialize(affected_facts.ticket_line)
            affected_keys = lines.filter(is_in_report_window(config)).select(
                "ticket_id", sale_date()
            )
            affected_keys = affected_keys.withColumns(date_parts("sale_date"))
            updates = self._build(affected_facts.with_tables(ticket_line=lines), config)
            replace_rows_by_key(
                self.table, affected_keys, ["ticket_id"], updates, **notes
            )

    def _touched_tickets(self, arrivals: DataFrame, facts: Sources) -> DataFrame:
        ticket_ids = arrivals.select("ticket_id")
        if self.is_behind_the_clock:
            next_day = get_last_run_date(self.table, self._config) + timedelta(days=1)
            due_lines = facts.ticket_line.filter(
                is_dated_between(next_day, self._config.run_date)
            )
            ticket_ids = ticket_ids.union(due_lines.select("ticket_id"))
        return ticket_ids.distinct()

    def _record_ranges(self, arrivals: DataFrame) -> None:
        parsed = _split_ticket_id(with_week_partition(arrivals, "loaded_ts"))
        ranges = [
            parsed.select(
                "till",
                WEEK_COLUMN,
                *(F.col("place").alias(bound) for bound in ("low", "high")),
            )
        ]
        if self._ranges.exists:
            ranges.append(self._ranges.read())
        bounds = F.min("low").alias("low"), F.max("high").alias("high")
        self._ranges.replace(
            union_by_name(ranges).groupBy("till", WEEK_COLUMN).agg(*bounds)
        )

    def _arrival_weeks(self, tickets: DataFrame) -> list[date]:
        ranges = _split_ticket_id(tickets).join(self._ranges.read(), "till")
        return get_week_starts(
            ranges.filter(F.col("place").between(F.col("low"), F.col("high"))),
            WEEK_COLUMN,
        )


def _split_ticket_id(df: DataFrame) -> DataFrame:
    """Split `ticket_id` into a prefix (`till`) and a trailing sequence number (`place`)."""
    # This runs on every fact row, so avoid a slow end-anchored regex. A bigint holds 18 digits.
    prefix_length = F.length(F.rtrim("ticket_id", F.lit("0123456789")))
    df = df.withColumn("cut", F.greatest(prefix_length, F.length("ticket_id") - 18))
    sequence_no = F.substr("ticket_id", F.col("cut") + 1).try_cast("bigint")
    parts = {
        "till": F.left("ticket_id", "cut"),
        "place": F.coalesce(sequence_no, F.lit(0)),
    }
    return df.withColumns(parts).drop("cut")
