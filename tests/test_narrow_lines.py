"""Test that lines are projected to what the item rules need before the SKU join.

All sales are synthetic.
"""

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
from tillbook.functions.measures import MEASURES
from tillbook.plans import lines

LINES, ID_BYTES = 100, 4000

LEDGER_JOBS = [
    "ledger_backfill",
    "ticket_ledger",
    "ticket_ledger_corrected",
    "distinct_stores",
    "distinct_values",
    "union_tagged",
    "join_cross",
]


@pytest.fixture(scope="module")
def long_item_ids(tmp_path_factory):
    """Write sources with random item IDs long enough to dominate the metrics if shuffled."""
    ids = [Random(seed).randbytes(ID_BYTES).hex() for seed in range(LINES)]
    return write_sources(
        tmp_path_factory.mktemp("sales"),
        ticket_line=[
            line("t", n, item_id=item, rfid=str(n)) for n, item in enumerate(ids)
        ],
        delivery=[delivery("t")],
        tender=[tender("t")],
        calendar=make_rows("calendar", (NOON.date(), NOON.date().replace(year=2022))),
    )


@pytest.mark.parametrize("name", LEDGER_JOBS)
def test_regular_item_ids_are_not_shuffled(spark, long_item_ids, tmp_path, name):
    base_sources = Sources.from_folder(spark, long_item_ids)
    sources = base_sources.with_tables(sku=base_sources.sku.hint("merge"))
    with counted_work(spark) as metrics:
        result = find_jobs()[name](spark, sources, warehouse=str(tmp_path))
        assert assert_matches(result, statements()[name], long_item_ids)
    assert 0 < metrics.bytes_shuffled < LINES * ID_BYTES / 4


@pytest.mark.parametrize("exempt", [("1000000001",), ("", "*", "4000000004*"), ()])
def test_item_rules_match_for_projected_and_full_lines(spark, tmp_path, exempt):
    base = {column: 5 for name in MEASURES for column in (name, f"{name}_initial")}
    null_initials = {f"{name}_initial": None for name in MEASURES}
    amounts = [
        {},
        base,
        base | {"net": None},
        base | {"net_initial": None},
        base | null_initials,
    ]
    item_ids = ["100", "4000000004", "4000000004*", "1000000001", "*", "", None]
    cases = enumerate(product([*amounts, dict.fromkeys(base)], item_ids, (1, 2, 3)))
    source_dir = write_sources(
        tmp_path,
        ticket_line=[
            line("t", n, item_id=i, sku_id=s, **fields) for n, (fields, i, s) in cases
        ],
        sku=[sku(1), sku(2, sku_code=0), sku(3, family_id=3398)],
    )
    sources = Sources.open(spark, source_dir)
    args = sources.ticket_line, sources.sku, ReportConfig(exempt_items=exempt)
    columns = "line_no", *lines.ITEM_COLUMNS, *MEASURES
    projected = lines.resolve_items(*args)
    full = lines.apply_item_rules(*args)
    assert values(projected, *columns) == values(full, *columns) != []
