"""Test the command-line interface."""

import pytest

from tests.builders import delivery, line, tender, values, write_sources
from tillbook import Warehouse
from tillbook.catalog import find_jobs
from tillbook.cli import main


@pytest.fixture
def source(tmp_path) -> str:
    facts = {
        "ticket_line": [line("t")],
        "delivery": [delivery("t")],
        "tender": [tender("t")],
    }
    return str(write_sources(tmp_path / "source", **facts))


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        text.split(maxsplit=1) for text in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == find_jobs().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_run_forwards_options_to_job(spark, source, tmp_path, capsys):
    warehouse = str(tmp_path / "warehouse")
    output = str(tmp_path / "output")
    command = ["run", "ticket_ledger", "--source", source, "--warehouse", warehouse]

    main([*command, "--mode", "corrected", "--run-date", "today", "--output", output])
    assert values(spark.read.parquet(output), "ticket_id") == [("t",)]

    main([*command, "--mode", "corrected", "--stores", "441", "580"])
    assert Warehouse(spark, warehouse).table("ticket_ledger_corrected").read().isEmpty()

    capsys.readouterr()
    main(["unused", warehouse])
    superseded_path, _empty_write_path = capsys.readouterr().out.splitlines()
    assert superseded_path.startswith(
        f"{warehouse}/ticket_ledger_corrected/rows/write=0000000001"
    )


@pytest.mark.usefixtures("spark")
def test_rejects_option_unsupported_by_job(source, capsys):
    with pytest.raises(SystemExit):
        main(["run", "ticket_payments", "--source", source, "--every", "1 minute"])
    assert "takes no pace" in capsys.readouterr().err


def test_job_that_writes_tables_requires_warehouse(source, capsys):
    with pytest.raises(SystemExit):
        main(["run", "ticket_ledger", "--source", source])
    assert "needs --warehouse" in capsys.readouterr().err


def test_each_run_rolls_report_forward_to_its_run_date(spark, source, tmp_path):
    command = [
        "run",
        "report_roll_forward",
        "--source",
        source,
        "--warehouse",
        str(tmp_path / "w"),
    ]
    for run_date in ("2023-02-28", "2023-03-01"):
        main([*command, "--run-date", run_date])
    assert [str(row.run_date) for row in spark.table("report_runs").collect()] == [
        "2023-03-01"
    ]
