"""Read and update only the weekly partitions of a history table that new rows affect."""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame

from tillbook.functions.dates import ColumnOrName, day_of, week_start
from tillbook.functions.predicates import any_of
from tillbook.operators.joins import join_summary
from tillbook.sources import Layout, StoredTable

# Maximum date ranges in a week filter. Beyond this, ranges are merged across the shortest gaps.
MAX_RANGES = 16

WEEK_COLUMN = "week_start"
WEEKLY_LAYOUT = Layout(partition_by=(WEEK_COLUMN,))


def with_week_partition(df: DataFrame, time_col: ColumnOrName) -> DataFrame:
    """Add the partition column of a `WEEKLY_LAYOUT` table, derived from `time_col`."""
    return df.withColumn(WEEK_COLUMN, week_start(time_col))


def get_week_starts(df: DataFrame, time_col: ColumnOrName) -> list[date]:
    """Return the distinct week start dates (Mondays) in `df`, in ascending order."""
    return sorted(
        week for (week,) in df.select(week_start(time_col)).distinct().collect()
    )


def build_week_filter(time_col: str, weeks: Iterable[date]) -> Column:
    """Build a date range predicate that covers at least `weeks` and allows file skipping."""
    week_starts = sorted(weeks)
    one_week = timedelta(weeks=1)
    gaps = [
        pair
        for pair in zip(week_starts, week_starts[1:])
        if pair[1] - pair[0] > one_week
    ]
    gaps = sorted(sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1])
    range_starts = [*week_starts[:1], *(gap_end for _, gap_end in gaps)]
    range_ends = [*(gap_start for gap_start, _ in gaps), *week_starts[-1:]]
    return any_of(
        day_of(time_col).between(start, min(end, date.max - one_week) + one_week)
        for start, end in zip(range_starts, range_ends, strict=True)
    )


def replace_rows_by_key(
    table: StoredTable,
    key_partitions: DataFrame,
    key: Sequence[str],
    updates: DataFrame,
    **notes: Any
) -> None:
    """Replace the stored rows of the affected keys with `updates`, combining upsert and delete.

    `key_partitions` lists each affected `key` with every partition that may contain it. Only those
    partitions are read and rewritten.
    """
    if not table.exists:
        table.replace(updates, **notes)
        return
    partitions = table.partitions_of(key_partitions)
    unchanged = join_summary(
        table.read(partitions), key_partitions.select(*key).distinct(), key, "left_anti"
    )
    table.replace_partitions(updates.unionByName(unchanged), partitions, **notes)
