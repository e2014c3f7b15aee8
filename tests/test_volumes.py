"""Tests for shuffle volume, output size and task size. All sales data is synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    CASH,
    NOON,
    delivery,
    line,
    make_rows,
    tax,
    tender,
    values,
    write_sources,
)
from tests.duck import assert_matches, statements
from tests.work import counted_work
from tillbook import ReportConfig, Sources, Warehouse
from tillbook.catalog import find_jobs
from tillbook.maintenance.growing import _split_ticket_id
from tillbook.maintenance.receipts import receipt_archive
from tillbook.plans.ledger import build_ledger
from tillbook.sources import FACTS

TICKETS, LINES = 20, 1000


@pytest.fixture(scope="module")
def sales(tmp_path_factory):
    """Write tickets of 50 distinct lines, one of them taxed. The first has a split payment."""
    ticket_ids = [f"7-440-1-{number}" for number in range(TICKETS)]
    return write_sources(
        tmp_path_factory.mktemp("sales"),
        ticket_line=[
            line(ticket_ids[n % TICKETS], n // TICKETS, rfid=str(n))
            for n in range(LINES)
        ],
        delivery=[delivery(ticket_id) for ticket_id in ticket_ids],
        tender=[*map(tender, ticket_ids), tender(ticket_ids[0], CASH)],
        line_tax=[tax(ticket_id) for ticket_id in ticket_ids],
        # Use a single day to keep the reporting spine small relative to the line count.
        calendar=make_rows("calendar", (NOON.date(), NOON.date().replace(year=2022))),
    )


def rows_shuffled(spark, job_name: str, sales, warehouse) -> int:
    """Run a job, check it against its reference SQL, and return the number of rows shuffled."""
    with counted_work(spark) as metrics:
        result_df = find_jobs()[job_name](spark, sales, warehouse=str(warehouse))
        assert assert_matches(result_df, statements()[job_name], sales)
    return metrics.rows_shuffled


@pytest.mark.parametrize(
    ("name", "ledger"),
    [
        ("ledger_display", "ticket_ledger"),
        ("reaggregate", "ticket_ledger"),
        ("ledger_display_corrected", "ticket_ledger_corrected"),
    ],
)
def test_reaggregation_shuffles_only_split_payments(
    spark, sales, tmp_path, name, ledger
):
    find_jobs()[ledger](spark, sales, warehouse=str(tmp_path))
    assert 0 < rows_shuffled(spark, name, sales, tmp_path) <= 2 * LINES / TICKETS


@pytest.mark.parametrize(
    "name",
    [
        "cash_report_run",
        "ledger_backfill",
        "ticket_ledger",
        "ticket_ledger_corrected",
        "distinct_stores",
        "distinct_values",
        "union_tagged",
        "join_cross",
    ],
)
def test_month_partitioned_ledger_shuffles_lines_once(spark, sales, tmp_path, name):
    assert LINES <= rows_shuffled(spark, name, sales, tmp_path) < 1.5 * LINES


def test_tax_rates_join_only_to_matching_line(spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        ticket_line=[
            line("t", line_no, rfid=str(line_no)) for line_no in (1, 1, 2, None)
        ],
        delivery=[delivery("t")],
        tender=[tender("t")],
        line_tax=[
            tax("t"),
            tax("t"),
            tax("t", tax_pct=None),
            tax("t", 3),
            tax("t", None),
        ],
    )
    ledger_df = build_ledger(Sources.open(spark, source_dir), ReportConfig())
    assert values(ledger_df, "rfid", "tax_rate", "qty") == [
        ("1", " 20.00", 1),
        ("1", None, 1),
        ("2", None, 1),
        ("None", None, 1),
    ]


def test_receipt_archive_is_compressed_by_default(spark, sales, tmp_path):
    def write_archive(name: str, **options: str) -> tuple[list[tuple], int]:
        receipts = values(
            receipt_archive(spark, sales, str(tmp_path / name), **options)
        )
        return receipts, sum(
            path.stat().st_size for path in (tmp_path / name).rglob("part-*")
        )

    (receipts, size), (raw_receipts, raw_size) = write_archive("usual"), write_archive(
        "plain", compression="none"
    )
    assert receipts == raw_receipts and 0 < size < raw_size / 5


def test_tables_use_zstd_unless_codec_is_configured(spark, tmp_path, set_conf):
    def write_and_get_codecs() -> set[str]:
        table = Warehouse(spark, tmp_path).table("numbers")
        table.replace(spark.range(3))
        return {uri.split(".")[-2] for uri in table.read().inputFiles()}

    assert write_and_get_codecs() == {"zstd"}
    set_conf({"spark.sql.parquet.compression.codec": "snappy"})
    assert write_and_get_codecs() == {"snappy"}


@pytest.mark.parametrize("name", ["ledger_incremental_merge", "stream_ticket_ledger"])
def test_week_partitioned_ledger_has_bounded_shuffle_volume(
    spark, sales, tmp_path, set_conf, name
):
    # Broadcast only the small dimension tables, as would happen at scale.
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    base_sources = Sources.from_folder(spark, sales)
    sources = Sources(
        lambda table: (
            base_sources.table(table)
            if table in FACTS
            else F.broadcast(base_sources.table(table))
        ),
        lambda table, options: base_sources.stream(
            table, int(options["maxFilesPerTrigger"])
        ),
    )
    single_load_kwargs = {"cutoffs": []} if name == "ledger_incremental_merge" else {}
    with counted_work(spark) as metrics:
        ledger_df = find_jobs()[name](
            spark, sources, warehouse=str(tmp_path), **single_load_kwargs
        )
    assert ledger_df.count() == LINES + LINES / TICKETS
    # The second repartitioning, by week, goes through Parquet files, so shuffle metrics exclude it.
    assert LINES <= metrics.rows_shuffled < 1.25 * LINES


@pytest.mark.parametrize("name", ["resolved_lines", "stage_replace", "sales_rollup"])
def test_job_limits_partition_size_in_default_session(spark, sales, name):
    new_session = spark.newSession()
    assert assert_matches(
        find_jobs()[name](new_session, sales), statements()[name], sales
    )
    for setting in ("files.maxPartitionBytes", "adaptive.advisoryPartitionSizeInBytes"):
        assert new_session.conf.get(f"spark.sql.{setting}") == "32m"


def test_ticket_ids_are_split_without_regex(spark):
    expected = [
        ("", "", 0),
        ("007", "", 7),
        ("7-440-1-012", "7-440-1-", 12),
        ("x1 ", "x1 ", 0),
        ("é" + "9" * 20, "é99", 10**18 - 1),
    ]
    result_df = _split_ticket_id(
        spark.createDataFrame([row[:1] for row in expected], "ticket_id string")
    )
    assert values(result_df) == expected
    assert "regexp" not in result_df._jdf.queryExecution().analyzed().toString()
