"""Test that sketch-based estimates stay within tolerance of the exact results."""

from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.builders import line, values, write_sources
from tests.duck import fetch
from tillbook import Sources
from tillbook.estimates import sketches, sketches_sql


@pytest.fixture(scope="module", params=["large_sample", "awkward", "empty"])
def tables(request):
    """Use the large sample instead of the small one to force sketches into estimation mode."""
    return request.getfixturevalue(request.param)


def assert_estimates_close(actual: list[tuple], exact: list[tuple]) -> None:
    """Assert that keys match and the last column is within 5% or an absolute error of 2."""
    estimates = {row[:-1]: row[-1] for row in actual}
    assert len(actual) == len(exact)
    assert estimates == {
        row[:-1]: pytest.approx(row[-1], rel=0.05, abs=2) for row in exact
    }


def test_ticket_counts(spark, tables):
    actual = values(sketches.approx_ticket_counts(spark, tables))
    assert_estimates_close(actual, fetch(tables, sketches_sql.EXACT_TICKET_COUNTS))


def test_source_profile(spark, tables):
    actual = values(sketches.approx_source_profile(spark, tables))
    assert_estimates_close(actual, fetch(tables, sketches_sql.EXACT_SOURCE_PROFILE))


def test_basket_quantiles(spark, tables):
    exact = {
        row[:2]: row[2] for row in fetch(tables, sketches_sql.SORTED_BASKET_VALUES)
    }
    actual = values(sketches.approx_basket_quantiles(spark, tables))

    assert [row[:3] for row in actual] == [
        (*group, percentile)
        for group in sorted(exact)
        for percentile in (25, 50, 75, 90, 99)
    ]
    for currency, year, percentile, count, value in actual:
        sorted_values = exact[currency, year]
        ranks = [
            rank for rank, other in enumerate(sorted_values, start=1) if other == value
        ]
        assert count == len(sorted_values)
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= 0.001 * count + 1
        )


def test_basket_quantiles_preserve_precision_for_large_amounts(spark, tmp_path):
    amounts = [
        Decimal("1234567890123456.00") + Decimal(cents) / 100 for cents in range(1, 101)
    ]
    source_dir = write_sources(
        tmp_path, ticket_line=[line(str(a), gross=a) for a in amounts]
    )
    actual = values(
        sketches.approx_basket_quantiles(spark, source_dir), "pct", "basket_value"
    )
    assert actual == [(pct, amounts[pct - 1]) for pct in sketches.BASKET_PERCENTILES]


def test_assortment_overlap(spark, tables):
    skus = {
        store: set(ids) for store, ids in fetch(tables, sketches_sql.STORE_ASSORTMENTS)
    }
    assert values(sketches.approx_assortment_overlap(spark, tables)) == [
        (a, b, pytest.approx(len(skus[a] & skus[b]) / len(skus[a] | skus[b]), abs=0.03))
        for a, b in combinations(sorted(skus), 2)
    ]


def test_assortment_overlap_beyond_sketch_capacity(spark, tmp_path):
    sources = Sources.from_folder(
        spark, write_sources(tmp_path, ticket_line=[line("1")])
    )
    first_sku = F.lit([0, 0, 100_000, 900_000])[F.col("store_id").cast("int")]
    lines = sources.ticket_line.withColumn(
        "store_id", F.explode(F.lit([0, 1, 2, 3]).cast("array<bigint>"))
    ).withColumn(
        "sku_id", F.explode(F.sequence(first_sku.cast("bigint"), first_sku + 199_999))
    )

    overlaps = sketches.approx_assortment_overlap(
        spark, Sources.from_frames(ticket_line=lines)
    )

    assert values(overlaps.filter("store_a = 0"), "store_b", "overlap") == [
        (1, 1.0),
        (2, pytest.approx(1 / 3, abs=0.03)),
        (3, 0.0),
    ]
