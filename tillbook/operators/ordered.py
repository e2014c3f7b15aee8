"""Running aggregates and exact ranks over groups of any size.

A window function sorts each group in one task. Here the rows are range-partitioned into similar
sizes, regardless of group boundaries. The window runs within each partition, and a group's
aggregate at the end of one partition is then carried over to the next.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.measures import zero_if_null
from tillbook.operators.joins import join_null_safe
from tillbook.sources import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding rows, with a function to merge consecutive partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    extend: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Define a running sum over the preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda earlier, later: zero_if_null(earlier) + zero_if_null(later)
    )


def last_non_null(value: Column) -> RunningAggregate:
    """Define an aggregate for the last non-null value in the preceding rows, or null if none."""
    return RunningAggregate(
        value,
        lambda column: F.last(column, ignorenulls=True),
        lambda earlier, later: F.coalesce(later, earlier),
    )


def with_running_aggregates(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column per named aggregate, computed over the preceding rows in each row's group.

    `order_by` must be unique within each group.
    """
    local_window = Window.partitionBy("_slice", *group).orderBy(*order_by)
    preceding_window = local_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_aggs = {name: agg.aggregate(agg.value) for name, agg in aggregates.items()}
    state = F.struct(
        *(expr.over(cumulative_window).alias(name) for name, expr in local_aggs.items())
    )
    is_last_row = F.lead(F.lit(True), default=False).over(local_window) == F.lit(False)

    # Range boundaries are sampled, so materialize to give both consumers the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*group, *order_by)
        .withColumn("_slice", F.spark_partition_id())
        .select(
            "*",
            *(
                expr.over(preceding_window).alias(name)
                for name, expr in local_aggs.items()
            ),
            F.when(is_last_row, state).alias("_reached"),
        )
    )
    carryover = F.broadcast(
        _compute_partition_carryover(partitioned, group, aggregates)
    )
    merged_aggs = {
        name: agg.extend(F.col(f"_carried.{name}"), F.col(name))
        for name, agg in aggregates.items()
    }
    return (
        join_null_safe(partitioned, carryover, ["_slice", *group], "left")
        .withColumns(merged_aggs)
        .drop("_slice", "_reached", "_carried")
    )


def _compute_partition_carryover(
    partitioned: DataFrame,
    group: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute each group's aggregates over the preceding partitions.

    Only a partition's first and last group can cross its boundaries, so the result has at most two
    rows per shuffle partition, regardless of data size.
    """
    group_key = F.struct(*group)
    end_state = F.struct(*group, "_reached")
    boundary_groups = F.array_distinct(
        F.array(F.min_by(end_state, group_key), F.max_by(end_state, group_key))
    )
    preceding_window = Window.partitionBy(*group).orderBy("_slice")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover_cols = [
        agg.aggregate(F.col(f"_reached.{name}")).over(preceding_window).alias(name)
        for name, agg in aggregates.items()
    ]
    return (
        partitioned.filter(F.isnotnull("_reached"))
        .groupBy("_slice")
        .agg(boundary_groups.alias("_outer"))
        .select("_slice", F.inline("_outer"))
        .select("_slice", *group, F.struct(*carryover_cols).alias("_carried"))
    )


def values_at_ranks(
    histogram: DataFrame,
    group: Sequence[str],
    value: str,
    count: str,
    ranks: Mapping[str, Callable[[Column], Column]],
    totals: Sequence[Column] = (),
) -> DataFrame:
    """Compute exact order statistics per group, without collecting a group's values in one task.

    `histogram` has one row per group and `value`, with its frequency in `count`. Each entry of
    `ranks` maps the group size to a 1-based rank, and yields the value at that rank.
    `totals` are additional aggregates of the histogram to compute in the same pass.
    """
    cumulative = with_running_aggregates(
        histogram, group, [value], _below=total(F.col(count))
    )
    sizes = cumulative.groupBy(*group).agg(F.sum(count).alias("_size"))
    first_rank = F.col("_below") + 1
    last_rank = F.col("_below") + F.col(count)
    order_stats = [
        F.max(
            F.when(rank_fn(F.col("_size")).between(first_rank, last_rank), F.col(value))
        ).alias(name)
        for name, rank_fn in ranks.items()
    ]
    return (
        join_null_safe(cumulative, sizes, group)
        .groupBy(*group)
        .agg(*totals, *order_stats)
    )
