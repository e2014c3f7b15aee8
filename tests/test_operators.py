"""Test the shared operators against brute-force reference implementations on skewed data."""

import random
from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import values
from tests.work import counted_work
from tillbook.operators import baskets, history
from tillbook.operators.components import find_connected_components, build_star_edges
from tillbook.operators.grid import cross_join_axes
from tillbook.operators.ordered import (
    last_non_null,
    with_running_aggregates,
    total,
    values_at_ranks,
)
from tillbook.operators.pagerank import basket_pagerank
from tillbook.sources.scratch import shared_folder


@pytest.mark.usefixtures("many_partitions")
def test_running_aggregates_span_partitions(spark):
    rng = random.Random(1)
    groups = ["hot"] * 12 + [None] * 4 + list("abcxyz")
    rows = [
        (
            rng.choice(groups),
            step,
            rng.choice([1, 5, None]),
            step if step % 397 == 0 else None,
        )
        for step in range(2000)
    ]
    expected, sums, last_marks = [], {}, {}
    for group, step, amount, mark in reversed(rows):
        expected.append((step, sums.get(group, 0), last_marks.get(group)))
        sums[group] = sums.get(group, 0) + (amount or 0)
        last_marks[group] = last_marks.get(group) if mark is None else mark

    result = with_running_aggregates(
        spark.createDataFrame(rows, "key string, step long, amount long, mark long"),
        ["key"],
        [F.desc("step")],
        earlier=total(F.col("amount")),
        last_mark=last_non_null(F.col("mark")),
    )

    assert values(result, "step", "earlier", "last_mark") == expected[::-1]


@pytest.mark.usefixtures("many_partitions")
def test_values_at_ranks_are_exact(spark):
    rows = [("hot", value, 1 + value % 4) for value in range(-300, 300)]
    rows += [(None, 7, 1000), (None, 8, 1), ("one", 3, 1)]
    ranks = {"lowest": lambda size: F.lit(1), "middle": lambda size: F.ceil(size / 2)}
    histogram = spark.createDataFrame(rows, "key string, value long, times long")

    result = values_at_ranks(histogram, ["key"], "value", "times", ranks)

    for key, minimum, median in values(result):
        ordered = [
            value for group, value, count in rows if group == key for _ in range(count)
        ]
        assert (minimum, median) == (ordered[0], ordered[(len(ordered) - 1) // 2])
    assert result.count() == 3


def test_cross_join_axes_returns_cartesian_product(spark):
    stores = [1, 2, None]
    labels = [None, "", 'a "b"\n', "été 🏕"]
    days = [
        (date(2023, 1, day), None if day == 2 else date(2022, 1, day))
        for day in range(1, 6)
    ]
    grid = cross_join_axes(
        spark.createDataFrame([(store,) for store in stores], "store long"),
        spark.createDataFrame(days, "day date, earlier date"),
        spark.createDataFrame([(label,) for label in labels], "label string"),
    )
    expected = {
        (store, *day, label) for store, day, label in product(stores, days, labels)
    }
    actual = values(grid)
    assert len(actual) == len(expected) and set(actual) == expected


def test_cross_join_axes_uses_default_parallelism(spark):
    grid = cross_join_axes(
        spark.range(0, 500, 1, 1), spark.range(0, 90, 1, 1).toDF("day")
    )
    partition_sizes = grid.groupBy(F.spark_partition_id()).count()
    assert partition_sizes.count() == spark.sparkContext.defaultParallelism


def test_cross_join_axes_with_empty_axis_is_empty(spark):
    assert cross_join_axes(spark.range(3), spark.range(0).toDF("other")).isEmpty()


def test_connected_components_handle_long_paths_and_large_stars(spark):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(3000)]
    edges += [(-1, -node) for node in range(2, 2000)]
    edges += [
        (rng.randrange(5000, 6000), rng.randrange(6000, 6500)) for _ in range(600)
    ]

    labels = find_connected_components(spark.createDataFrame(edges, "a long, b long"))

    actual = brute_force.group_by_key(values(labels, "label", "node"))
    assert set(map(frozenset, actual.values())) == brute_force.merge_overlapping(
        map(set, edges)
    )


def test_hot_key_produces_star_edges_instead_of_all_pairs(spark):
    nodes = spark.range(1000).select("id", F.least("id", F.lit(5)).alias("tag"))
    edges = build_star_edges(nodes.union(nodes), "id", "tag")
    assert values(edges, "id", "hub") == [(node, 5) for node in range(6, 1000)]


@pytest.fixture(scope="module")
def shopping(spark):
    """Build many small baskets, three large overlapping ones and an isolated 3-item component."""
    rng = random.Random(3)
    itemsets = [
        set(rng.sample(range(-40, 40), rng.randrange(1, 7))) for _ in range(600)
    ]
    itemsets += [set(range(-20, 900)), set(range(0, 700, 2)), set(range(0, 1000, 3))]
    itemsets += [{2**40, 2**41}, {2**41, 2**42}, {2**50}]
    rows = [
        (str(basket_id), item)
        for basket_id, basket in enumerate(itemsets)
        for item in basket
    ]
    sales = spark.createDataFrame(rows + rows[:50], "ticket string, model long")
    return itemsets, baskets.build_memberships(sales, "ticket", "model")


@pytest.mark.parametrize("min_together", [1, 2, 3, 5])
def test_frequent_pairs_are_exact(shopping, min_together):
    itemsets, memberships = shopping
    counts = brute_force.count_pairs(itemsets)
    expected = sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_together
    )
    assert values(baskets.find_frequent_pairs(memberships, min_together)) == expected


def test_neighbours_and_pagerank_are_exact(shopping):
    itemsets, memberships = shopping
    scores = basket_pagerank(memberships, task_items=340)
    ranked = baskets.count_neighbours(memberships).join(scores, "item", "full")
    actual = values(ranked)
    expected = brute_force.pagerank(itemsets)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-9
    )


def test_large_basket_is_not_exploded_into_all_pairs(spark):
    large = spark.range(200_000).select(
        F.lit(-1).alias("ticket"), F.col("id").alias("model")
    )
    small = spark.range(4).select(F.floor(F.col("id") / 2), F.col("id") % 2)
    memberships = baskets.build_memberships(large.union(small), "ticket", "model")

    assert values(baskets.find_frequent_pairs(memberships, 3)) == [(0, 1, 3)]
    assert values(
        baskets.count_neighbours(memberships).groupBy("neighbours").count()
    ) == [(199_999, 200_000)]


def test_count_neighbours_shuffle_is_linear_for_large_baskets_with_sparse_ids(spark):
    def count_shuffled_rows(stride: int) -> int:
        sales = spark.range(40_000).selectExpr(
            "id % 2 AS ticket", f"id div 2 * {stride} AS model"
        )
        memberships = baskets.build_memberships(sales, "ticket", "model")
        with counted_work(spark) as metrics:
            assert set(values(baskets.count_neighbours(memberships), "neighbours")) == {
                (19_999,)
            }
        return metrics.rows_shuffled

    assert count_shuffled_rows(1_000_003) <= 1.1 * count_shuffled_rows(1) < 10 * 40_000


def test_pagerank_shuffles_memberships_once_across_iterations(spark):
    sales = spark.range(60_000).selectExpr(
        "id div 3 AS ticket", "int(sqrt(pmod(hash(id), 400)))"
    )
    memberships = baskets.build_memberships(
        sales.toDF("ticket", "model"), "ticket", "model"
    )
    with counted_work(spark) as metrics:
        basket_pagerank(memberships, tolerance=1e-5)
    assert metrics.rows_shuffled < 1.2 * memberships.count()


def test_pagerank_does_not_reshuffle_small_baskets_with_auto_broadcast_disabled(
    spark, set_conf
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sales = spark.range(60_000).selectExpr(
        "id div 3 AS ticket", "int(sqrt(pmod(hash(id), 400)))"
    )
    memberships = baskets.build_memberships(
        sales.toDF("ticket", "model"), "ticket", "model"
    )
    with counted_work(spark) as metrics:
        basket_pagerank(memberships, tolerance=1e-5)
    assert metrics.rows_shuffled < 1.2 * memberships.count()


def test_pagerank_retains_only_final_iteration_scratch_table(spark, shopping):
    before = set(shared_folder(spark).children("tillbook-scratch"))
    basket_pagerank(shopping[1], tolerance=1e-2)
    assert len(set(shared_folder(spark).children("tillbook-scratch")) - before) == 1


def test_week_filter_covers_all_requested_weeks_and_skips_long_gaps(spark):
    start = date(2021, 1, 4)
    weeks = [
        start + timedelta(weeks=offset) for offset in [*range(0, 120, 3), 200, 201]
    ]
    days = spark.range(1500).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("day")
    )

    covered = {
        day for (day,) in days.filter(history.build_week_filter("day", weeks)).collect()
    }

    assert {
        week + timedelta(days=offset) for week in weeks for offset in range(7)
    } <= covered
    assert start + timedelta(weeks=160) not in covered
    assert days.filter(history.build_week_filter("day", [])).isEmpty()
