"""PageRank over the item co-occurrence graph, with edges weighted by the number of shared baskets.

The contribution an item receives from its neighbours is the sum of its basket totals minus its own
share, so the cost is linear in the number of memberships. Small baskets are expanded into edges,
which are partitioned by item once and never reshuffled, regardless of the item count. Larger
baskets are never expanded. They are also partitioned once, and avoid further shuffles as long as
Spark can broadcast the items.

Given edge weights W, their row sums D and damping factor d, the scores are D y, where y solves
(D - d W) y = (1 - d) / N. The matrix is symmetric positive definite, so the conjugate gradient
method applies and needs far fewer iterations than power iteration. The Chronopoulos and Gear (1989)
variant takes one matrix-vector product and one aggregation per iteration. All vectors are stored in
a table with one row per item.
"""

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.measures import sum_units
from tillbook.operators.baskets import SMALL_BASKET_SIZE
from tillbook.operators.joins import join_summary, union_by_name
from tillbook.sources.scratch import write_scratch_table

# Each partition emits a partial sum per item on every iteration, so use as few partitions as task
# capacity allows. Memberships must be sorted, whereas edges are only streamed.
MEMBERSHIPS_PER_TASK = 2_000_000
EDGES_PER_TASK = 20_000_000


def basket_pagerank(
    members: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_iterations: int = 200,
    task_items: int = 10_000,
) -> DataFrame:
    """Return `item`, `strength` (weighted degree) and `score` for every item with a neighbour.

    Converges when each item's residual is within `tolerance` times its score. Baskets with more
    than `task_items` items are summed by partial aggregation instead of in a single task.
    """
    linked_members = members.filter(F.col("size") > 1)
    is_small = F.col("size") <= min(SMALL_BASKET_SIZE, task_items)
    is_large = F.col("size") > task_items
    is_medium = ~is_small & ~is_large
    max_edges, medium_member_count = linked_members.agg(
        sum_units(F.when(is_small, F.col("size"))), F.count_if(is_medium)
    ).first()
    cores = members.sparkSession.sparkContext.defaultParallelism

    edges = _count_cooccurrences(linked_members.filter(is_small)).repartition(
        max(cores, max_edges // EDGES_PER_TASK), "item"
    )
    large_members = linked_members.filter(is_large).select("basket", "item")
    medium_members = (
        linked_members.filter(is_medium)
        .select("basket", "item")
        .repartition(max(cores, medium_member_count // MEMBERSHIPS_PER_TASK), "basket")
        .sortWithinPartitions("basket")
    )

    def compute_basket_totals(y: DataFrame) -> DataFrame:
        window_total = F.sum("y").over(Window.partitionBy("basket")).alias("total")
        large_sums = (
            large_members.join(y, "item")
            .groupBy("basket")
            .agg(F.sum("y").alias("total"))
        )
        large_totals = join_summary(large_members, large_sums, ["basket"]).select(
            "item", "total"
        )
        small_totals = edges.join(y.hint("shuffle_hash"), "item").select(
            F.col("partner").alias("item"),
            (F.col("together") * F.col("y")).alias("total"),
        )
        return union_by_name(
            [
                small_totals,
                medium_members.join(y, "item").select("item", window_total),
                large_totals,
            ]
        )

    try:
        # Persisting keeps the lineage, so lost partitions are rebuilt from the stored memberships.
        for df in (edges, medium_members):
            df.persist(StorageLevel.DISK_ONLY).count()
        return _solve_pagerank(
            linked_members, compute_basket_totals, damping, tolerance, max_iterations
        )
    finally:
        edges.unpersist()
        medium_members.unpersist()


def _count_cooccurrences(members: DataFrame) -> DataFrame:
    """Count the baskets with both `item` and `partner` as `together`, including self-pairs."""
    baskets = members.groupBy("basket").agg(F.collect_list("item").alias("items"))
    pairs = (
        baskets.select(F.explode("items").alias("low"), "items")
        .select("low", F.explode("items").alias("high"))
        .filter(F.col("low") <= F.col("high"))
        .groupBy("low", "high")
        .agg(F.count("*").alias("together"))
    )
    partner = F.when(F.col("item") == F.col("low"), F.col("high")).otherwise(
        F.col("low")
    )
    symmetric_pairs = pairs.withColumn(
        "item", F.explode(F.array_distinct(F.array("low", "high")))
    )
    return symmetric_pairs.select("item", partner.alias("partner"), "together")


def _solve_pagerank(
    members: DataFrame,
    compute_basket_totals: Callable[[DataFrame], DataFrame],
    damping: float,
    tolerance: float,
    max_iterations: int,
) -> DataFrame:
    """Solve for the PageRank scores with the preconditioned conjugate gradient method.

    `compute_basket_totals` maps a `y` per item to each membership's `item` and basket `total`.
    """
    checkpoint = write_scratch_table(
        members.groupBy("item").agg(
            F.sum(F.col("size") - 1).alias("strength"), F.count("*").alias("baskets")
        )
    )
    items = checkpoint.rows
    item_count, total_strength = items.agg(F.count("*"), F.sum("strength")).first()
    if item_count == 0:
        return items.select("item", "strength", F.lit(0.0).alias("score"))

    strength = F.col("strength")
    score = F.col("score")
    residual = F.col("residual")
    preconditioned_residual = residual / strength
    # Scores proportional to strength solve the undamped problem and make a good initial estimate.
    initial_score = strength / total_strength
    state = items.withColumns(
        {
            "score": initial_score,
            "residual": (1 - damping) * (1 / item_count - initial_score),
            "direction": F.lit(0.0),
            "direction_effect": F.lit(0.0),
        }
    )
    metrics = (
        F.max(F.abs(residual) / F.greatest(score, F.lit((1 - damping) / item_count))),
        F.sum(residual * preconditioned_residual),
        F.sum(F.col("effect") * preconditioned_residual),
    )

    alpha, previous_rho = 1.0, float("inf")
    for _ in range(max_iterations):
        state = state.withColumn("y", preconditioned_residual)
        state = _with_matrix_product(
            state, compute_basket_totals(state.select("item", "y")), damping
        )
        previous_checkpoint = checkpoint
        checkpoint = write_scratch_table(state)
        previous_checkpoint.remove()
        state = checkpoint.rows
        error, rho, curvature = state.agg(*metrics).first()
        if error <= tolerance:
            return state.select("item", "strength", "score")
        beta = rho / previous_rho
        alpha = rho / (curvature - beta * rho / alpha)
        previous_rho = rho
        direction = preconditioned_residual + beta * F.col("direction")
        direction_product = F.col("effect") + beta * F.col("direction_effect")
        state = state.withColumns(
            {
                "score": score + alpha * direction * strength,
                "residual": residual - alpha * direction_product,
                "direction": direction,
                "direction_effect": direction_product,
            }
        )
    raise RuntimeError(f"PageRank did not reach {tolerance} in {max_iterations} passes")


def _with_matrix_product(
    state: DataFrame, totals: DataFrame, damping: float
) -> DataFrame:
    """Set the `effect` column to the matrix-vector product (D - d W) y."""
    neighbour_sum = F.col("total") - F.col("baskets") * F.col("y")
    return (
        state.join(totals.groupBy("item").agg(F.sum("total").alias("total")), "item")
        .withColumn("effect", F.col("strength") * F.col("y") - damping * neighbour_sum)
        .drop("total", "y")
    )
