"""Tests that streaming jobs match their reference SQL regardless of batching or restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from tests.awkward import generate_edge_case_tables
from tests.builders import (
    NOON,
    delivery,
    line,
    make_default_dimensions,
    tax,
    tender,
    values,
    write_sources,
    write_table,
)
from tests.duck import assert_matches, statements
from tests.stops import stopped_before
from tests.work import counted_work
from tillbook import ReportConfig, Warehouse
from tillbook.catalog import find_jobs
from tillbook.plans.lines_sql import ACTIVE_LINES
from tillbook.session import STREAM_SETTINGS
from tillbook.sources import FACTS
from tillbook.streaming.ingest import stream_line_ingest
from tillbook.streaming.runner import TriggerConfig
from tillbook.streaming.sessions import stream_cashier_sessions
from tillbook.streaming.tags import stream_tag_state
from tillbook.streaming.tickets import stream_ticket_ledger
from tillbook.streaming.totals import stream_hourly_sales, stream_return_bursts

# Maps each streaming job to the last table it writes.
RESULT_TABLES = {
    "stream_line_ingest": "landed_lines",
    "stream_comparable_performance": "live_comparison",
    "stream_hourly_sales": "hourly_sales",
    "stream_return_bursts": "return_bursts",
    "stream_cashier_sessions": "cashier_sessions",
    "stream_tag_state": "tag_states",
    "stream_ticket_settlement": "ticket_settlement",
    "stream_ticket_ledger": "live_ledger",
}


class IncrementalSource:
    """A file source whose fact tables receive new files one batch at a time."""

    def __init__(self, folder, dimensions) -> None:
        self.folder = folder
        self._deliveries = 0
        for name, rows in dimensions.items():
            if name not in FACTS:
                write_table(folder / f"{name}.parquet", name, rows)

    def deliver(self, **facts) -> None:
        self._deliveries += 1
        for name in FACTS:
            path = self.folder / f"{name}.parquet" / f"{self._deliveries}.parquet"
            # Streams skip hidden files, so write to one and rename it to prevent partial reads.
            temp_path = path.with_name(f".{path.name}")
            write_table(temp_path, name, facts.get(name, []))
            temp_path.rename(path)


def test_every_stream_is_covered():
    assert {name for name in find_jobs() if name.startswith("stream_")} == set(
        RESULT_TABLES
    )


@pytest.mark.parametrize("name", RESULT_TABLES)
def test_stream_handles_out_of_order_batches_duplicates_and_restart(
    spark, tmp_path, name
):
    job = find_jobs()[name]
    rows_by_table = generate_edge_case_tables()
    source = IncrementalSource(tmp_path / "feed", rows_by_table)
    warehouse = str(tmp_path / "warehouse")
    for batch_id in range(3):
        source.deliver(
            **{
                fact: rows_by_table[fact][batch_id::3]
                + random.Random(batch_id).sample(rows_by_table[fact], 50)
                for fact in FACTS
            }
        )

    with stopped_before(RESULT_TABLES[name], version=2):
        job(spark, source.folder, warehouse=warehouse, pace=TriggerConfig(max_files=1))
    result_df = job(
        spark, source.folder, warehouse=warehouse, pace=TriggerConfig(max_files=1)
    )

    assert Warehouse(spark, warehouse).table(RESULT_TABLES[name]).notes["batch"] == 2
    assert assert_matches(result_df, statements()[name], source.folder) > 0


def test_late_lines_are_quarantined_once_with_all_columns(spark, awkward, tmp_path):
    stream_hourly_sales(spark, awkward, warehouse=str(tmp_path))
    late_lines_sql = f"""
    SELECT * EXCLUDE (sold_on), loaded_ts::DATE AS load_date FROM {ACTIVE_LINES}
    WHERE ticket_ts IS NULL OR loaded_ts > ticket_ts + INTERVAL 24 HOUR
    """
    assert assert_matches(
        Warehouse(spark, tmp_path).table("set_aside_lines").read(),
        late_lines_sql,
        awkward,
    )


def test_ingest_preserves_columns_and_partitions_by_month(spark, awkward, tmp_path):
    stream_line_ingest(spark, awkward, warehouse=str(tmp_path))
    landed_df = spark.table("landed_lines").drop("sale_month", "load_date", "is_late")
    assert_matches(landed_df, "SELECT DISTINCT * FROM ticket_line", awkward)
    assert list(tmp_path.glob("landed_lines/rows/*/sale_month=2023-03-01/*.parquet"))


def test_ledger_updates_when_ticket_facts_arrive_out_of_order(spark, tmp_path):
    source = IncrementalSource(tmp_path / "feed", generate_edge_case_tables())
    warehouse = str(tmp_path / "warehouse")

    def ingest_and_get_rates(**facts):
        source.deliver(**facts)
        return values(
            stream_ticket_ledger(spark, source.folder, warehouse=warehouse), "tax_rate"
        )

    assert ingest_and_get_rates(tender=[tender("t")], delivery=[delivery("t")]) == []
    assert ingest_and_get_rates(ticket_line=[line("t")]) == [(None,)]
    assert ingest_and_get_rates(
        line_tax=[tax("t", loaded_ts=NOON + timedelta(days=400))]
    ) == [(" 20.00",)]


def test_late_line_merges_two_sessions(spark, tmp_path):
    source = IncrementalSource(tmp_path / "feed", {})
    warehouse = str(tmp_path / "warehouse")

    def ingest_and_get_sessions(*minute_offsets):
        timestamps = {
            offset: NOON + timedelta(minutes=offset) for offset in minute_offsets
        }
        source.deliver(
            ticket_line=[line("t", n, ticket_ts=ts) for n, ts in timestamps.items()]
        )
        sessions_df = stream_cashier_sessions(spark, source.folder, warehouse=warehouse)
        return values(sessions_df, "lines", "tickets")

    assert ingest_and_get_sessions(0, 60, 200) == [(1, 1), (1, 1), (1, 1)]
    assert ingest_and_get_sessions(30, 60) == [(1, 1), (3, 1)]
    two_week_offsets = range(230, 20_000, 30)
    assert ingest_and_get_sessions(*two_week_offsets) == [
        (3, 1),
        (len(two_week_offsets) + 1, 1),
    ]
    assert ingest_and_get_sessions(20_000) == [(3, 1), (len(two_week_offsets) + 2, 1)]


def test_running_stream_ingests_new_files(spark, tmp_path):
    source = IncrementalSource(tmp_path / "feed", generate_edge_case_tables())
    warehouse = Warehouse(spark, tmp_path / "live")
    line_types = ["sale", "sale", "return", "sale", "return"]
    lines_newest_first = [
        line(
            str(age),
            rfid="tag",
            line_type=line_type,
            ticket_ts=NOON - timedelta(days=20 * age),
        )
        for age, line_type in enumerate(line_types)
    ]
    source.deliver(ticket_line=lines_newest_first[:1])
    options = {
        "warehouse": warehouse.folder.location,
        "pace": TriggerConfig("1 second", max_files=1),
    }

    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(stream_tag_state, spark, source.folder, **options)
        try:
            for batch_count in range(1, len(line_types) + 1):
                deadline = time.monotonic() + 120
                while (
                    warehouse.table("tag_states").notes.get("batch") != batch_count - 1
                ):
                    assert not stream_future.done() and time.monotonic() < deadline
                    time.sleep(0.2)
                if batch_count < len(line_types):
                    source.deliver(ticket_line=lines_newest_first[: batch_count + 1])
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()

    assert values(stream_future.result(), "state", "times_sold", "conflicts") == [
        ("sold", 3, 1)
    ]
    assert all(spark.conf.get(key, None) is None for key in STREAM_SETTINGS)


def make_daily_returns(start_days_ago: int, end_days_ago: int) -> dict[str, list]:
    """Build six RFID-tagged returns per day, with increasing ticket numbers.

    Both bounds are inclusive and given in days before `NOON`.
    """
    facts = {name: [] for name in FACTS}
    for days_ago in range(start_days_ago, end_days_ago - 1, -1):
        for index in range(6):
            ticket_id = f"7-440-1-{10_000 - 6 * days_ago + index}"
            event_ts = NOON - timedelta(days=days_ago)
            timestamps = {"ticket_ts": event_ts, "loaded_ts": event_ts}
            facts["ticket_line"].append(
                line(ticket_id, rfid=ticket_id, line_type="return", **timestamps)
            )
            facts["delivery"].append(delivery(ticket_id, loaded_ts=event_ts))
            facts["tender"].append(tender(ticket_id, loaded_ts=event_ts))
            facts["line_tax"].append(tax(ticket_id, loaded_ts=event_ts))
    return facts


@pytest.mark.parametrize("name", RESULT_TABLES)
def test_daily_batch_reads_do_not_scale_with_history(spark, tmp_path, name):
    def count_daily_rows_read(history_days: int) -> int:
        base_dir = tmp_path / str(history_days)
        source = IncrementalSource(base_dir / "feed", make_default_dimensions())
        source.deliver(**make_daily_returns(history_days, 1))
        find_jobs()[name](spark, source.folder, warehouse=str(base_dir / "tables"))
        source.deliver(**make_daily_returns(0, 0))
        with counted_work(spark) as metrics:
            find_jobs()[name](spark, source.folder, warehouse=str(base_dir / "tables"))
        return metrics.rows_read

    assert 0 < count_daily_rows_read(200) <= 1.5 * count_daily_rows_read(20)


@pytest.mark.parametrize(
    "name", ["stream_comparable_performance", "stream_ticket_ledger"]
)
def test_report_stream_resumes_with_later_run_date(spark, awkward, tmp_path, name):
    job = find_jobs()[name]
    initial_count = job(
        spark, awkward, ReportConfig(run_date=date(2022, 12, 20)), str(tmp_path)
    ).count()
    resumed_df = job(spark, awkward, warehouse=str(tmp_path))
    assert assert_matches(resumed_df, statements()[name], awkward) != initial_count


def test_resuming_stream_with_different_parameters_raises(spark, tmp_path):
    source_dir = write_sources(tmp_path / "source")
    warehouse = str(tmp_path / "warehouse")
    stream_return_bursts(spark, source_dir, warehouse=warehouse)
    with pytest.raises(ValueError, match="other parameters"):
        stream_return_bursts(
            spark, source_dir, ReportConfig(canceled_status="void"), warehouse
        )
    with pytest.raises(ValueError, match="other parameters"):
        stream_return_bursts(spark, source_dir, warehouse=warehouse, min_returns=5)
