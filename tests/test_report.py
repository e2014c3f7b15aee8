"""Tests for both modes' counting rules on hand-computed cases, and for end-to-end report runs."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    CASH,
    CHF,
    DEBIT,
    delivery,
    line,
    sku,
    tax,
    tender,
    values,
    write_sources,
)
from tests.stops import stopped_before
from tillbook import Mode, ReportConfig, Sources, Warehouse
from tillbook.plans import report
from tillbook.plans.performance import SPINE_ORDER
from tillbook.plans.report import (
    DISPLAY_TABLE,
    LEDGER_TABLE,
    PERFORMANCE_TABLE,
    SPINE_TABLE,
    STAGES,
    CashReport,
)
from tillbook.plans.steps.staging import stage_replace
from tillbook.sources import SchemaError

CONFIG = ReportConfig(run_date=date(2023, 3, 1))
COMPARABLE_NOON = datetime(2022, 3, 2, 12)
PLACEHOLDER, GIFT_CARD, UNCLASSIFIED = 2, 3, 4
SKUS = [
    sku(1),
    sku(PLACEHOLDER, sku_code=0),
    sku(GIFT_CARD, family_id=3398),
    sku(UNCLASSIFIED, universe_label=None),
]
OFFLINE = {"order_type": "offline"}
RETURN = {"line_type": "return", "qty": -1, "tax": -2, "net": -10, "gross": -12}


def ticket(
    ticket_id, lines=({},), codes=(0,), tenders=(DEBIT,), taxes=({},)
) -> dict[str, list]:
    """Build a ticket's fact rows. Defaults to one line, in-store delivery, tender and tax row."""
    line_numbers = range(1, len(lines) + 1)
    return {
        "ticket_line": [
            line(ticket_id, line_no, **overrides)
            for line_no, overrides in zip(line_numbers, lines)
        ],
        "delivery": [delivery(ticket_id, code) for code in codes],
        "tender": [tender(ticket_id, tender_type) for tender_type in tenders],
        "line_tax": [
            tax(ticket_id, line_no, **overrides)
            for line_no in line_numbers
            for overrides in taxes
        ],
    }


def write_tickets(source_dir, *tickets):
    facts = {
        name: [row for ticket_facts in tickets for row in ticket_facts[name]]
        for name in tickets[0]
    }
    return write_sources(source_dir, sku=SKUS, **facts)


# Case name -> (ticket kwargs, as-written gross, corrected gross), with one gross per ledger row.
# A default line has a gross of 12.
LEDGER_CASES = {
    "plain": ({}, [12], [12]),
    "offline": ({"lines": [OFFLINE]}, [12, 12], [12]),
    "offline in two channels": (
        {"lines": [OFFLINE], "codes": [0, 1]},
        [12, 12, 24],
        [12],
    ),
    "identical lines": ({"lines": [{}, {}]}, [12], [24]),
    "lines apart by tag": (
        {"lines": [{"rfid": "a"}, {"rfid": "b"}]},
        [12, 12],
        [12, 12],
    ),
    "split payment": ({"tenders": [DEBIT, CASH]}, [12, 12], [12, 12]),
    "one channel twice": ({"codes": [0, 2]}, [12], [12]),
    "two channels": ({"codes": [0, 1]}, [12, 12], [12, 12]),
    "unmapped delivery": ({"codes": [11]}, [12], [12]),
    "no delivery": ({"lines": [OFFLINE], "codes": []}, [], []),
    "no tender": ({"tenders": []}, [], []),
    "unknown tender": ({"tenders": [99]}, [], []),
    "untaxed": ({"taxes": []}, [12], [12]),
    "levy only": ({"taxes": [{"tax_name": "ECO"}, {"tax_name": None}]}, [12], [12]),
    "two rates": (
        {"taxes": [{}, {"tax_pct": "5.5"}, {"tax_pct": "20.004"}]},
        [12, 12],
        [12, 12],
    ),
    "service": ({"lines": [{"item_id": "4000000004"}]}, [15], [15]),
    "placeholder": ({"lines": [{"sku_id": PLACEHOLDER}]}, [15], [15]),
    "exempt item": (
        {"lines": [{"sku_id": PLACEHOLDER, "item_id": "1000000001"}]},
        [12],
        [12],
    ),
    "no item id": ({"lines": [{"sku_id": PLACEHOLDER, "item_id": None}]}, [12], [12]),
    "gift cards": (
        {"lines": [{"sku_id": GIFT_CARD, "qty": 3, "item_id": "4000000004"}]},
        [9],
        [9],
    ),
    "canceled": ({"lines": [{"status": "canceled"}, {"status": None}]}, [], []),
    "late on the run date": (
        {"lines": [{"ticket_ts": datetime(2023, 3, 1, 23)}]},
        [12],
        [12],
    ),
    "after the run date": ({"lines": [{"ticket_ts": datetime(2023, 3, 2)}]}, [], []),
    "before the start": (
        {"lines": [{"ticket_ts": datetime(2020, 12, 31, 23)}]},
        [],
        [],
    ),
    "sold and returned": ({"lines": [{}, RETURN]}, [0], [0]),
}


@pytest.fixture(scope="module", params=list(Mode))
def config(request) -> ReportConfig:
    return ReportConfig(run_date=CONFIG.run_date, mode=request.param)


@pytest.fixture(scope="module")
def cases(spark, config, tmp_path_factory):
    """Return a lookup of ledger or display rows by case name, which is also the ticket ID."""
    tickets = [
        ticket(name, **ticket_kwargs)
        for name, (ticket_kwargs, *_) in LEDGER_CASES.items()
    ]
    cash_report = CashReport(
        spark, write_tickets(tmp_path_factory.mktemp("cases"), *tickets), config
    )
    rows_by_stage = {
        stage: cash_report.stored(stage).collect()
        for stage in (LEDGER_TABLE, DISPLAY_TABLE)
    }
    return lambda name, stage=LEDGER_TABLE: [
        row for row in rows_by_stage[stage] if row.ticket_id == name
    ]


@pytest.mark.parametrize("name", LEDGER_CASES)
def test_ledger_gross_matches_expected(cases, config, name):
    _, as_written, corrected = LEDGER_CASES[name]
    expected = corrected if config.is_corrected else as_written
    assert sorted(row.gross for row in cases(name)) == expected


def test_only_offline_duplicate_swaps_country_and_store_name(cases, config):
    locations = {(row.country_code, row.store_name) for row in cases("offline")}
    assert locations == {("FR", "Lyon")} | (
        set() if config.is_corrected else {("Lyon", "FR")}
    )


def test_keys_for_service_levy_and_unmapped_delivery_lines(cases):
    [service], [levy_only], [unmapped] = map(
        cases, ("service", "levy only", "unmapped delivery")
    )
    assert (service.item_code, service.model_label) == (
        4000000004,
        "Livraison a domicile",
    )
    assert (service.store_number, service.tax_rate) == ("", " 20.00")
    assert levy_only.tax_rate is None and unmapped.channel is None


def test_split_payment_is_displayed_as_one_row(cases, config):
    [row] = cases("split payment", DISPLAY_TABLE)
    assert row.gross == ("12.000" if config.is_corrected else "24.000").rjust(16)


def get_nonzero_cells(spark, source_dir, config, *columns):
    performance_df = CashReport(spark, source_dir, config).stored(PERFORMANCE_TABLE)
    return values(performance_df.filter("gross_n <> 0 OR gross_n_1 <> 0"), *columns)


def test_period_join_fans_out_only_in_as_written_mode(spark, tmp_path, config):
    current_tickets = [
        ticket(f"7-440-{gross}", [{"gross": gross}]) for gross in (12, 24)
    ]
    prior_tickets = [
        ticket(f"7-440-{gross}", [{"gross": gross, "ticket_ts": COMPARABLE_NOON}])
        for gross in (1, 2, 3)
    ]
    source_dir = write_tickets(tmp_path, *current_tickets, *prior_tickets)
    expected = (36, 6) if config.is_corrected else (108, 12)
    assert get_nonzero_cells(spark, source_dir, config, "gross_n", "gross_n_1") == [
        expected
    ]


def test_only_as_written_mode_mixes_currencies_and_drops_null_keys(
    spark, tmp_path, config
):
    lines = [
        {},
        {"currency_id": CHF, "gross": 30},
        {"sku_id": UNCLASSIFIED, "gross": 5},
    ]
    source_dir = write_tickets(
        tmp_path, ticket("7-440-1", lines), ticket("7-440-2", codes=[11])
    )
    corrected = [("CHF", "Hiking", 30), ("EUR", "Hiking", 12), ("EUR", None, 5)]
    as_written = [("CHF", "Hiking", 42), ("EUR", "Hiking", 42)]
    actual = get_nonzero_cells(
        spark, source_dir, config, "currency_code", "universe_label", "gross_n"
    )
    assert actual == (corrected if config.is_corrected else as_written)


def test_spine_is_sorted_with_nulls_last(spark, awkward):
    keys = report.reporting_spine(spark, awkward).select(*SPINE_ORDER).collect()
    assert keys == sorted(
        keys, key=lambda row: [(value is None, value) for value in row]
    )


def test_rerun_is_idempotent_after_interrupted_or_completed_run(spark, tmp_path):
    source_dir = write_tickets(tmp_path / "source", ticket("7-440-1", [OFFLINE]))
    warehouse = str(tmp_path / "warehouse")
    with stopped_before(SPINE_TABLE, version=1):
        report.cash_report_run(spark, source_dir, CONFIG, warehouse)
    assert not Warehouse(spark, warehouse).table(SPINE_TABLE).exists

    for _ in range(2):
        assert values(report.cash_report_run(spark, source_dir, CONFIG, warehouse)) == [
            ("active_payment_methods", 2, None),
            ("comparable_performance", 240, 2),
            ("ledger_display", 2, 2),
            ("reporting_spine", 240, None),
            ("ticket_ledger", 2, 2),
        ]
        assert [spark.table(stage).count() for stage in STAGES] == [2, 2, 240, 240, 2]


def test_invalid_source_schema_fails_before_any_write(spark, empty, tmp_path):
    sources = Sources.from_folder(spark, empty)
    calendar_df = sources.calendar.select(F.col("sale_date").cast("string"))
    with pytest.raises(
        SchemaError, match="sale_date is string.*comparable_date is missing"
    ):
        report.cash_report_run(
            spark, sources.with_tables(calendar=calendar_df), CONFIG, str(tmp_path)
        )
    assert not list(tmp_path.iterdir())


def test_stage_reuses_stored_ledger_only_when_config_matches(spark, tmp_path):
    one_ticket_dir = write_tickets(tmp_path / "one", ticket("7-440-1"))
    two_tickets_dir = write_tickets(
        tmp_path / "two", ticket("7-440-1"), ticket("7-0440-2")
    )
    warehouse = str(tmp_path / "warehouse")

    report.ticket_ledger(spark, one_ticket_dir, CONFIG, warehouse)
    assert (
        report.reporting_spine(spark, two_tickets_dir, CONFIG, warehouse).count() == 120
    )

    report.ticket_ledger(spark, two_tickets_dir, CONFIG, warehouse)
    assert (
        report.comparable_performance(spark, two_tickets_dir, CONFIG, warehouse).count()
        == 240
    )

    other_store_config = ReportConfig(stores=(441,))
    assert (
        report.ledger_display(
            spark, two_tickets_dir, other_store_config, warehouse
        ).count()
        == 0
    )


def test_stage_replace_with_must_exist_requires_existing_table(spark, empty, tmp_path):
    with pytest.raises(FileNotFoundError):
        stage_replace(spark, empty, warehouse=str(tmp_path), must_exist=True)
    stage_replace(spark, empty, warehouse=str(tmp_path))
    stage_replace(spark, empty, warehouse=str(tmp_path), must_exist=True)
