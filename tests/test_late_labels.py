"""Test that a large SKU dimension defers the ledger's label join. All sales are synthetic."""

from itertools import product
from random import Random

import pytest

from tests.builders import (
    NOON,
    delivery,
    line,
    make_rows,
    sku,
    tender,
    values,
    write_sources,
)
from tests.duck import assert_matches, statements
from tests.work import counted_work
from tillbook import ReportConfig, Sources
from tillbook.catalog import find_jobs
from tillbook.config import SERVICE_ITEMS, Mode, ServiceItem
from tillbook.operators import joins
from tillbook.plans import ledger

TICKETS, LABEL_BYTES = 200, 20_000

LEDGER_JOBS = [
    "ledger_backfill",
    "ticket_ledger_corrected",
    "distinct_stores",
    "union_tagged",
    "distinct_values",
    "join_cross",
]


@pytest.fixture(scope="module")
def long_label(tmp_path_factory):
    """Write sources with a random label long enough to show up in shuffle metrics.

    Long item IDs inflate the size of the ticket lines.
    """
    tickets = [f"t{i}" for i in range(TICKETS)]
    rng = Random(1)
    return write_sources(
        tmp_path_factory.mktemp("sales"),
        ticket_line=[
            line(ticket, item_id=rng.randbytes(4000).hex()) for ticket in tickets
        ],
        delivery=[*map(delivery, tickets)],
        tender=[*map(tender, tickets)],
        sku=[sku(1, model_label=rng.randbytes(LABEL_BYTES).hex())],
        calendar=make_rows("calendar", (NOON.date(), NOON.date().replace(year=2022))),
    )


@pytest.fixture
def many_articles(monkeypatch) -> None:
    monkeypatch.setattr(ledger, "is_large_dimension", lambda *_: True)


@pytest.mark.parametrize("name", LEDGER_JOBS)
def test_labels_are_not_shuffled_with_lines(
    spark, long_label, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with counted_work(spark) as metrics:
        result = find_jobs()[name](spark, long_label, warehouse=str(tmp_path))
        assert assert_matches(result, statements()[name], long_label)
    assert 0 < metrics.bytes_shuffled < TICKETS * LABEL_BYTES / 4


@pytest.mark.parametrize("name", ["ticket_ledger", "ticket_ledger_corrected"])
def test_deferred_label_join_matches_reference_sql(
    spark, tables, tmp_path, many_articles, name
):
    result = find_jobs()[name](spark, tables, warehouse=str(tmp_path))
    assert_matches(result, statements()[name], tables)


@pytest.mark.parametrize("mode", Mode)
def test_items_with_identical_labels_aggregate_to_one_row(
    spark, tmp_path, many_articles, mode
):
    service = SERVICE_ITEMS[0]
    service_attrs = {"sku_code": int(service.item_id), "model_label": service.label}
    skus = [
        sku(1),
        sku(2),
        sku(2) | {"sku_id": 3},
        sku(4, sku_code=0),
        sku(5, family_id=3398),
        sku(6),
        sku(6),
        sku(7),
        sku(7, ean="other"),
        dict.fromkeys(sku(8)) | {"sku_id": 8},
        sku(1) | {"sku_id": None, "ean": None},
        sku(11, **service_attrs) | {"sku_id": 9},
        sku(11),
        sku(11, sku_code=5, model_label="Peg") | {"sku_id": 12},
    ]
    sales = [
        *product([*range(1, 13), None], ["100", "100", "1000000001", None]),
        *product([11, 12, 13], [service.item_id, "wrap", "bow"]),
    ]
    source_dir = write_sources(
        tmp_path,
        ticket_line=[
            line("t", n, sku_id=s, item_id=item) for n, (s, item) in enumerate(sales)
        ],
        delivery=[delivery("t")],
        tender=[tender("t")],
        sku=skus,
    )
    non_numeric_items = (ServiceItem(item, item, "Gift") for item in ("wrap", "bow"))
    config = ReportConfig(mode=mode, service_items=(service, *non_numeric_items))
    args = Sources.open(spark, source_dir), config, ledger.SPLIT_PAYMENT
    late_join = ledger.build_ledger(*args)
    early_join = ledger.build_ledger(*args, by_ticket=True)
    assert (
        late_join.dtypes == early_join.dtypes
        and values(late_join) == values(early_join) != []
    )
