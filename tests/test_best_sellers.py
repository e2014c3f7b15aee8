"""Test that joins and writes spread skewed SKUs across many tasks. All sales data is synthetic."""

import pytest
from pyspark.sql import functions as F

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
from tillbook.catalog import find_jobs
from tillbook.operators import joins
from tillbook.plans import ledger

TICKET_COUNT = 400

LEDGER_BY_JOB = {
    "ticket_ledger_corrected": "ticket_ledger_corrected",
    "distinct_stores": "ticket_ledger",
    "union_tagged": "ticket_ledger",
    "distinct_values": "ticket_ledger",
    "join_cross": "ticket_ledger",
}


@pytest.fixture(autouse=True)
def small_parts(monkeypatch, set_conf, many_partitions) -> None:
    monkeypatch.setattr(joins, "ROWS_PER_PART", 30)
    set_conf({"spark.sql.shuffle.partitions": "16"})


@pytest.fixture(scope="module")
def best_sellers(tmp_path_factory):
    """Write tickets that all share the same regular SKU, placeholder SKU and sale date."""
    tickets = [f"7-440-1-{number}" for number in range(TICKET_COUNT)]
    return write_sources(
        tmp_path_factory.mktemp("sales"),
        ticket_line=[line(ticket, n, sku_id=n) for ticket in tickets for n in (1, 2)],
        delivery=[*map(delivery, tickets)],
        tender=[*map(tender, tickets)],
        sku=[sku(1), sku(2, sku_code=0)],
        calendar=make_rows("calendar", (NOON.date(), NOON.date().replace(year=2022))),
    )


@pytest.mark.parametrize("name", LEDGER_BY_JOB)
def test_skewed_sku_is_spread_across_write_tasks(
    spark, best_sellers, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(ledger, "is_large_dimension", lambda *_: True)
    result = find_jobs()[name](spark, best_sellers, warehouse=str(tmp_path))
    assert assert_matches(result, statements()[name], best_sellers)

    ledger_df = spark.table(LEDGER_BY_JOB[name]).select(
        "item_code", F.input_file_name().alias("file")
    )
    rows_per_file = ledger_df.groupBy("item_code", "file").count()
    shares = values(
        rows_per_file.groupBy("item_code").agg(F.max("count") / F.sum("count"))
    )
    assert len(shares) == 2 and max(share for _, share in shares) < 1 / 3


@pytest.mark.parametrize("counted", ["true", "key = 2", "false"])
def test_salted_join_matches_left_join_regardless_of_counted_keys(spark, counted):
    facts = spark.range(0, 1000, numPartitions=8).selectExpr(
        "if(id < 900, nullif(id % 4, 0), id) AS key", "id"
    )
    labels = [
        (1, "once"),
        (2, "twice"),
        (2, "again"),
        (950, "rare"),
        (5, "unused"),
        (None, "null"),
    ]
    dimension = spark.createDataFrame(labels, "key bigint, label string")
    actual = joins.salted_lookup_join(facts, dimension, "key", facts.filter(counted))
    expected = facts.join(dimension, "key", "left")
    assert actual.dtypes == expected.dtypes and values(actual) == values(expected)
