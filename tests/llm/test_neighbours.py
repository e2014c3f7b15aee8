"""Test vantage-point tree search against brute-force k-nearest neighbours."""

import numpy as np
import pytest

from tests.builders import values
from tests.llm.prose import add_conflicting_columns
from tests.work import counted_work
from tillbook.llm.jobs import nearest_embeddings, read_table
from tillbook.llm.neighbours import VantageForest

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(points: np.ndarray, query_stride: int, k: int = 10) -> list[tuple]:
    rows = []
    for query_id in range(0, len(points), query_stride):
        distances = np.sqrt(np.square(points - points[query_id]).sum(axis=1))
        neighbours = [i for i in distances.argsort(kind="stable") if i != query_id][:k]
        rows += [
            (query_id, rank, i, distances[i])
            for rank, i in enumerate(neighbours, start=1)
        ]
    return rows


def recall(actual: list[tuple], exact: list[tuple]) -> float:
    return len({row[::2] for row in actual} & {row[::2] for row in exact}) / len(exact)


@pytest.fixture(scope="module")
def cloud(spark):
    """Return a forest, queries and exact neighbours for points far from the origin.

    The points are low-dimensional so that pruning is effective. A third of them are identical.
    """
    points = np.random.default_rng(1).normal(size=(6000, 5)) + 1e4
    points[1::3] = points[1]
    vectors = spark.createDataFrame(list(enumerate(points.tolist())), VECTORS_SCHEMA)
    forest = VantageForest.build(vectors, shard_values=10_000, leaf_size=8)
    return forest, vectors.filter("vec_id % 50 = 0"), brute_force_knn(points, 50)


def test_relaxation_one_is_exact_and_breaks_ties_by_lowest_id(cloud):
    forest, queries, exact = cloud
    assert values(forest.search(queries, relaxation=1, block_values=200)) == exact


def test_relaxation_lowers_recall_but_respects_distance_bound(cloud):
    forest, queries, exact = cloud
    relaxed = values(forest.search(queries, relaxation=8))
    assert (
        recall(relaxed, exact) < recall(values(forest.search(queries)), exact) >= 0.97
    )
    assert all(
        actual[3] <= 8 * expected[3]
        for actual, expected in zip(relaxed, exact, strict=True)
    )


def test_grouping_trees_reduces_shuffle_without_changing_results(spark):
    points = np.random.default_rng(2).normal(
        size=(200 * spark.sparkContext.defaultParallelism, 4)
    )
    vectors = spark.createDataFrame(list(enumerate(points.tolist())), VECTORS_SCHEMA)
    forest = VantageForest.build(vectors, shard_values=100, leaf_size=4)
    queries = vectors.filter("vec_id % 4 = 0")

    with counted_work(spark) as ungrouped_metrics:
        expected = values(forest.search(queries, k=1, grove_trees=1))
    with counted_work(spark) as grouped_metrics:
        assert values(forest.search(queries, k=1)) == expected
    assert grouped_metrics.rows_shuffled < ungrouped_metrics.rows_shuffled / 2


def test_recall_on_sample_embeddings(spark, large_sample):
    rows = values(read_table(spark, large_sample, "embeddings"), "vec_id", "embedding")
    exact = brute_force_knn(np.array([vector for _, vector in rows]), 100)
    assert recall(values(nearest_embeddings(spark, large_sample)), exact) >= 0.99


def test_ignores_invalid_vectors(spark):
    valid_rows = [
        (1, [0.0, 1.0]),
        (2, [3.0, 5.0]),
        (2, [3.0, 5.0]),
        (3, [-1.0]),
        (4, [1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
        [-np.inf, 1.0],
    ]
    rows = [
        *valid_rows,
        (5, [1.0] * 5000),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    vectors = add_conflicting_columns(
        spark.createDataFrame(rows, VECTORS_SCHEMA), "id vector shard score"
    )
    actual = values(VantageForest.build(vectors).search(vectors))
    assert actual == [(1, 1, 2, 5.0), (2, 1, 1, 5.0), (3, 1, 4, 2.0), (4, 1, 3, 2.0)]


def test_handles_empty_queries_or_index(spark, cloud):
    forest, queries, _ = cloud
    empty_df = spark.createDataFrame([], VECTORS_SCHEMA)
    assert forest.search(empty_df).isEmpty()
    assert VantageForest.build(empty_df).search(queries).isEmpty()
