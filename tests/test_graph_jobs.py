"""Test the graph and basket jobs against brute-force reference implementations."""

import math

import pytest

from tests import brute_force
from tests.builders import values
from tests.duck import fetch
from tillbook.analytics.baskets import (
    frequent_family_sets,
    model_affinity,
    model_copurchase_rank,
)
from tillbook.analytics.products import sku_identity_groups
from tillbook.analytics.returns import exchange_chains
from tillbook.plans.lines_sql import ACTIVE_LINES, SALE_LINES


def build_baskets(tables, attribute: str) -> list[set]:
    from_clause = (
        f"FROM {SALE_LINES} JOIN sku USING (sku_id) WHERE {attribute} IS NOT NULL"
    )
    memberships = fetch(tables, f"SELECT ticket_id, {attribute} {from_clause}")
    return list(brute_force.group_by_key(memberships).values())


def assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected)
    for left, right in zip(actual, sorted(expected)):
        approx_row = [
            pytest.approx(x, rel=1e-9) if isinstance(x, float) else x for x in right
        ]
        assert list(left) == approx_row


def test_model_affinity(spark, tables):
    baskets = build_baskets(tables, "model_no")
    baskets_by_model = brute_force.group_by_key(
        (m, i) for i, b in enumerate(baskets) for m in b
    )
    expected = []
    for (a, b), n_ab in brute_force.count_pairs(baskets).items():
        n_a = len(baskets_by_model[a])
        n_b = len(baskets_by_model[b])
        lift = n_ab * len(baskets) / (n_a * n_b)
        if n_ab >= 3:
            expected.append((a, b, n_ab, n_a, n_b, n_ab / n_a, n_ab / n_b, lift))
    assert_close(values(model_affinity(spark, tables)), expected)


def test_model_copurchase_rank(spark, tables):
    expected = brute_force.pagerank(build_baskets(tables, "model_no"))
    assert_close(values(model_copurchase_rank(spark, tables)), expected)


def test_frequent_family_sets(spark, tables):
    baskets = build_baskets(tables, "family_id")
    itemsets = brute_force.find_frequent_itemsets(
        baskets, max(5, math.ceil(len(baskets) / 200))
    )
    expected = [
        (",".join(map(str, families)), len(families), count, count / len(baskets))
        for families, count in itemsets.items()
    ]
    assert_close(values(frequent_family_sets(spark, tables)), expected)


def test_exchange_chains(spark, tables):
    edges = fetch(
        tables, f"SELECT rfid, ticket_id FROM {ACTIVE_LINES} WHERE rfid <> ''"
    )
    rfid_groups = [
        ids for ids in brute_force.group_by_key(edges).values() if len(ids) > 1
    ]
    expected = []
    for chain in brute_force.merge_overlapping(rfid_groups):
        tag_count = sum(ids <= chain for ids in rfid_groups)
        expected += [(ticket, min(chain), len(chain), tag_count) for ticket in chain]
    assert values(exchange_chains(spark, tables)) == sorted(expected)


def test_sku_identity_groups(spark, tables):
    edges = fetch(
        tables,
        """
        SELECT 'self ' || sku_id, sku_id FROM sku
        UNION ALL SELECT 'code ' || sku_code, sku_id FROM sku WHERE sku_code <> 0
        UNION ALL SELECT 'ean ' || trim(ean, ' '), sku_id FROM sku WHERE trim(ean, ' ') <> ''
        """,
    )
    qty_by_sku = dict(
        fetch(tables, f"SELECT sku_id, sum(qty) FROM {ACTIVE_LINES} GROUP BY ALL")
    )
    expected = [
        (
            sku_id,
            min(group),
            len(group),
            sum(qty_by_sku.get(member) or 0 for member in group),
        )
        for group in brute_force.merge_overlapping(
            brute_force.group_by_key(edges).values()
        )
        for sku_id in group
    ]
    assert values(sku_identity_groups(spark, tables)) == sorted(expected)
