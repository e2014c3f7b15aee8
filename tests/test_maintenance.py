"""Test the maintenance jobs' warehouse output, including failure recovery and idempotency."""

import csv
import gzip
import json
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import delivery, line, tax, tender, values, write_sources
from tests.duck import assert_matches
from tests.stops import stopped_before
from tillbook import ReportConfig, Sources, Warehouse
from tillbook.config import DEFAULT_CONFIG
from tillbook.maintenance import maintenance_sql
from tillbook.maintenance.backfill import LEDGER_HISTORY, Backfill, ledger_backfill
from tillbook.maintenance.incremental import (
    LOAD_CUTOFFS,
    MERGED_LEDGER,
    ledger_incremental_merge,
    build_load_windows,
    merge_load,
)
from tillbook.maintenance.load import (
    ACCEPTED_TABLE,
    QUARANTINE_TABLE,
    load_ticket_lines,
)
from tillbook.maintenance.receipts import nest_receipts, receipt_archive
from tillbook.maintenance.retention import fact_retention
from tillbook.maintenance.rolling import (
    ROLLING_COMPARISON,
    ROLLING_LEDGER,
    RUN_DATES,
    report_roll_forward,
)
from tillbook.plans.journal import check_balance, sales_journal
from tillbook.plans.ledger_sql import TICKET_LEDGER
from tillbook.plans.lines_sql import with_run_date
from tillbook.plans.performance_sql import COMPARABLE_PERFORMANCE
from tillbook.sources import FACTS, SchemaError

FEBRUARY, MARCH, APRIL = (datetime(2023, month, 1) for month in (2, 3, 4))


@pytest.fixture(scope="module")
def late_rows(tmp_path_factory):
    """Write three tickets in load 1, with a late-arriving tender in load 2 and tax in load 3."""
    tickets = ("early", "paid late", "taxed late")
    return write_sources(
        tmp_path_factory.mktemp("late"),
        ticket_line=[line(ticket, loaded_ts=FEBRUARY) for ticket in tickets],
        delivery=[delivery(ticket, loaded_ts=FEBRUARY) for ticket in tickets],
        tender=[
            tender(t, loaded_ts=MARCH if t == "paid late" else FEBRUARY)
            for t in tickets
        ],
        line_tax=[tax("taxed late", loaded_ts=APRIL)],
    )


def test_merge_load_upserts_only_affected_tickets(spark, late_rows, tmp_path):
    sources = Sources.from_folder(spark, late_rows)
    warehouse = Warehouse(spark, tmp_path)
    first, second, third = build_load_windows(LOAD_CUTOFFS)

    def run_merge(load):
        merge_load(warehouse, sources, load, DEFAULT_CONFIG)
        return values(
            warehouse.table(MERGED_LEDGER).read(), "ticket_id", "tax_rate", "last_load"
        )

    assert run_merge(first) == [("early", None, 1), ("taxed late", None, 1)]
    with pytest.raises(ValueError, match="load 2 must be complete"):
        run_merge(third)
    with pytest.raises(ValueError, match="load 2 must start at 2023-03-01"):
        run_merge(replace(second, start=datetime(2023, 3, 2)))
    with_tender = [("early", None, 1), ("paid late", None, 2), ("taxed late", None, 1)]
    assert run_merge(second) == run_merge(second) == run_merge(first) == with_tender
    with_tax = [*with_tender[:2], ("taxed late", " 20.00", 3)]
    assert run_merge(third) == run_merge(third) == with_tax


def test_incremental_merge_rewrites_only_affected_weeks(spark, sample):
    merged = ledger_incremental_merge(spark, sample, cutoffs=[MARCH])
    rewritten = merged.filter(~F.input_file_name().contains("write=0000000001"))
    assert 0 < rewritten.count() < merged.count() / 5


def test_interrupted_merge_resumes_from_incomplete_load(spark, late_rows, tmp_path):
    with stopped_before(MERGED_LEDGER, version=2):
        ledger_incremental_merge(spark, late_rows, warehouse=str(tmp_path))
    assert Warehouse(spark, tmp_path).table(MERGED_LEDGER).notes["last_load"] == 1

    merged = ledger_incremental_merge(spark, late_rows, warehouse=str(tmp_path))

    assert Warehouse(spark, tmp_path).table(MERGED_LEDGER).version == 3
    assert_matches(merged, maintenance_sql.LEDGER_INCREMENTAL_MERGE, late_rows)
    with pytest.raises(ValueError, match="other rules"):
        ledger_incremental_merge(
            spark, late_rows, ReportConfig(stores=(1,)), str(tmp_path)
        )


def test_backfill_resumes_and_rebuilds_single_month_partitions(
    spark, awkward, empty, tmp_path
):
    def make_backfill(source_dir=awkward):
        return Backfill(
            Warehouse(spark, tmp_path), Sources.open(spark, source_dir), DEFAULT_CONFIG
        )

    def list_files():
        return set(make_backfill().table.read().inputFiles())

    with stopped_before(LEDGER_HISTORY, version=2):
        make_backfill().run(months_per_step=12)
    assert make_backfill().pending()[0] == (2022, 1)
    first_year_files = list_files()

    make_backfill().run()
    assert make_backfill().pending() == [] and first_year_files < list_files()

    all_files = list_files()
    make_backfill().rebuild([(2022, 3)])
    changed_files = all_files ^ list_files()
    assert changed_files and all(
        "/year=2022/month=3/" in path for path in changed_files
    )
    assert_matches(make_backfill().table.read(), TICKET_LEDGER, awkward)

    make_backfill(empty).rebuild([(2022, 3)])
    assert list_files() == all_files - changed_files


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (ledger_incremental_merge, maintenance_sql.LEDGER_INCREMENTAL_MERGE),
        (ledger_backfill, maintenance_sql.LEDGER_BACKFILL),
    ],
    ids=["merge", "backfill"],
)
def test_advancing_run_date_matches_full_rebuild(
    spark, sample, tmp_path, job, statement
):
    earlier, later = (
        ReportConfig(run_date=day) for day in (date(2023, 2, 10), date(2023, 4, 5))
    )
    job(spark, sample, earlier, str(tmp_path))

    result = job(spark, sample, replace(later, preview_rows=5), str(tmp_path))

    assert assert_matches(result, with_run_date(later.run_date, statement), sample)
    with pytest.raises(ValueError, match="already at run date 2023-04-05"):
        job(spark, sample, earlier, str(tmp_path))


def test_roll_forward_resumes_after_interruption_and_is_idempotent(
    spark, sample, tmp_path
):
    with stopped_before(ROLLING_COMPARISON, version=3):
        report_roll_forward(spark, sample, warehouse=str(tmp_path))
    report_roll_forward(spark, sample, warehouse=str(tmp_path))
    files_before = set(tmp_path.rglob("*"))

    log = report_roll_forward(
        spark, sample, warehouse=str(tmp_path), run_dates=RUN_DATES[-1:]
    )

    assert set(tmp_path.rglob("*")) == files_before
    assert_matches(log, maintenance_sql.REPORT_ROLL_FORWARD, sample)
    sql_by_table = {
        ROLLING_LEDGER: TICKET_LEDGER,
        ROLLING_COMPARISON: COMPARABLE_PERFORMANCE,
    }
    for name, sql in sql_by_table.items():
        assert_matches(
            spark.table(name),
            maintenance_sql.with_load_cutoff(RUN_DATES[-1], sql),
            sample,
        )


def test_receipt_archive_is_complete_and_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        tickets = values(receipt_archive(spark, awkward, str(tmp_path)), "ticket_id")
    files = tmp_path.glob("receipt_archive/**/*.json.gz")
    jsonl = b"".join(gzip.decompress(path.read_bytes()) for path in files)
    assert (
        sorted((json.loads(record)["ticket_id"],) for record in jsonl.splitlines())
        == tickets
    )

    nested = nest_receipts(Sources.open(spark, awkward))
    receipts = Warehouse(spark, tmp_path).export("copy", nested, "json")
    taxes = F.concat(F.flatten("lines.taxes"), "loose_taxes")
    lines = receipts.select("ticket_id", F.inline("lines")).drop("taxes")
    assert_matches(lines, "SELECT DISTINCT * FROM ticket_line", awkward)
    for name, column in {
        "line_tax": taxes,
        "tender": "tenders",
        "delivery": "deliveries",
    }.items():
        assert_matches(
            receipts.select("ticket_id", F.inline(column)), f"FROM {name}", awkward
        )


def test_journal_posts_split_payment_once_and_validates_balance(spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        ticket_line=[line("split"), line("split"), line("unpaid", gross=13)],
        tender=[tender("split", 1), tender("split", 2)],
        line_tax=[tax("split"), tax("split", tax_name="ECO", tax_pct=1)],
    )
    journal = sales_journal(spark, source_dir)
    assert values(journal, "account", "detail", "debit", "credit") == [
        ("clearing", "DIFFERENCE", 0, 1),
        ("revenue", "Hiking", 0, 20),
        ("takings", "NONE", 13, 0),
        ("takings", "SEVERAL", 12, 0),
        ("tax", " 20.00", 0, 2),
        ("tax", None, 0, 2),
    ]
    with pytest.raises(ArithmeticError, match="does not balance"):
        check_balance(journal.filter("account <> 'clearing'"))


def test_load_ticket_lines_is_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        load_ticket_lines(spark, awkward, str(tmp_path))
    accepted, quarantined = (
        Warehouse(spark, tmp_path).table(n).read()
        for n in (ACCEPTED_TABLE, QUARANTINE_TABLE)
    )
    stored = accepted.union(quarantined).drop("reasons", "copies")
    assert_matches(stored, "SELECT DISTINCT * FROM ticket_line", awkward)
    assert (
        accepted.filter("reasons <> ''").isEmpty()
        and quarantined.filter("reasons = ''").isEmpty()
    )


def test_load_rejects_invalid_schema_without_writing(spark, awkward, tmp_path):
    sources = Sources.from_folder(spark, awkward)
    invalid_sources = sources.with_tables(ticket_line=sources.ticket_line.drop("rfid"))
    with pytest.raises(SchemaError, match="rfid is missing"):
        load_ticket_lines(spark, invalid_sources, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_interrupted_retention_resumes_without_data_loss_or_duplicates(
    spark, awkward, tmp_path
):
    with stopped_before("delivery_archive", version=1):
        fact_retention(spark, awkward, warehouse=str(tmp_path))
    fact_retention(spark, awkward, warehouse=str(tmp_path))

    for name in FACTS:
        retained, archived = (
            spark.table(f"{name}_{suffix}") for suffix in ("kept", "archive")
        )
        assert_matches(retained.union(archived), f"FROM {name}", awkward)
        assert retained.join(spark.table("ticket_line_archive"), "ticket_id").isEmpty()
