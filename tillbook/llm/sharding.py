"""Partition ordered rows into contiguous shards, minimizing the size of the largest shard.

Spark sorts the rows and computes each group's byte range. A binary search then finds the minimum
capacity at which greedy packing fits in the given number of shards. A greedy pass checks one group
boundary per shard, so the search fetches from Spark only the boundaries that are still unresolved.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.bisection import count_below
from tillbook.operators.ordered import with_running_aggregates, total
from tillbook.sources.scratch import materialize, short_lived_scratch

RECORD_HEADER_BYTES = 8


def record_size(text: Column | str) -> Column:
    """Return a document's size in a shard: its UTF-8 byte length (0 if null) plus the header."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_HEADER_BYTES


def text_group_key(text: Column | str) -> Column:
    """Return a hash key grouping equal texts, including nulls. Sorting by it shuffles the corpus."""
    return F.unhex(F.sha2(text, 256))


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: str,
    group: str,
    order: str,
    probes: int = 20_000,
) -> DataFrame:
    """Assign each row a `shard` and a consecutive `slot` within that shard, both zero-based.

    Rows are sorted by the `group` and `order` columns, nulls first, and groups are never split.
    The largest shard's total `size` is the exact minimum for that ordering. Within that limit the
    shards are balanced, whereas greedy packing would leave the last ones small or empty.
    `probes` limits the groups fetched per search step, in addition to one per shard.

    Sizes that are null or below 1 count as 1. Null group keys form one group. Tied rows, such as
    duplicates, get adjacent slots. With fewer groups than shards, the trailing shards are empty.
    Empty input returns an empty DataFrame. Existing `shard` and `slot` columns are replaced, and
    all other columns pass through.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    records = materialize(
        df.select(
            F.struct(*_columns_except(df, "shard", "slot")).alias("row"),
            F.greatest(F.col(size).cast("long"), F.lit(1)).alias("size"),
            F.col(group).alias("group"),
            F.col(order).alias("order"),
            F.lit(0).alias("all"),
        )
    )
    offsets_df = with_running_aggregates(
        records,
        ["all"],
        ["group", "order"],
        offset=total(F.col("size")),
        rank=total(F.lit(1)),
    )
    with short_lived_scratch():
        boundaries = _GroupBoundaries(offsets_df, probes)
        shard_starts = boundaries.even_cuts(
            boundaries.smallest_capacity(num_shards), num_shards
        )

    shard = _count_below(shard_starts, F.col("offset") + 1) - 1
    first_ranks = _long_array_literal(
        [boundaries.rows_before[start] for start in shard_starts]
    )
    slot = F.col("rank") - F.get(first_ranks, "shard")
    return offsets_df.withColumn("shard", shard).select(
        "row.*", "shard", slot.alias("slot")
    )


def write_shards(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Write rows with `shard` and `slot` columns as Parquet under `<path>/shard=<n>/`.

    Each file holds a sorted range of consecutive slots, so many tasks can write one large shard.
    Returns a manifest read back from the files: `shard`, `file`, `first_slot`, `rows` and `bytes`.
    Empty shards have no directory, and empty input writes no files. Fails if `path` already exists.
    """
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        path, partitionBy="shard"
    )
    written_df = df.sparkSession.read.schema(df.select("slot", "shard").schema).parquet(
        path
    )
    return written_df.groupBy("shard", F.col("_metadata.file_path").alias("file")).agg(
        F.min("slot").alias("first_slot"),
        F.count("*").alias("rows"),
        F.max("_metadata.file_size").alias("bytes"),
    )


def _columns_except(df: DataFrame, *excluded: str) -> list[Column]:
    escaped_names = (
        name.replace("`", "``") for name in df.columns if name.lower() not in excluded
    )
    return [F.col(f"`{name}`") for name in escaped_names]


def _long_array_literal(values: Sequence[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")


def _count_below(sorted_values: Sequence[int], value: Column) -> Column:
    return count_below(_long_array_literal(sorted_values), len(sorted_values), value)


class _GroupBoundaries:
    """A driver-side cache of group boundary byte offsets, fetched on demand during the search."""

    def __init__(self, offsets_df: DataFrame, probes: int) -> None:
        self._probes = probes
        self._groups = materialize(
            offsets_df.groupBy("group")
            .agg(F.min("offset"), F.sum("size"), F.min("rank"), F.count("*"))
            .drop("group")
            .toDF("start", "size", "rank", "rows")
        )
        totals = self._groups.agg(F.sum("size"), F.max("size"), F.sum("rows")).first()
        self._end, self._largest, row_count = (value or 0 for value in totals)
        self.rows_before = {0: 0, self._end: row_count}
        self._known_groups: set[int] = set()
        self._offsets: list[int] = []
        self._fetch([(0, self._end)])

    def smallest_capacity(self, num_shards: int) -> int:
        avg_size = -(-self._end // num_shards)
        capacities = range(max(avg_size, self._largest), avg_size + self._largest + 1)
        return capacities[
            bisect_left(capacities, True, key=lambda c: self._fits(c, num_shards))
        ]

    def even_cuts(self, capacity: int, num_shards: int) -> list[int]:
        """Return shard start offsets that balance sizes as far as a feasible `capacity` allows."""
        offsets = self._offsets
        last_idx = len(self._offsets) - 1
        min_start_indices = [last_idx]
        for _ in range(num_shards - 1):
            min_start_indices.append(
                bisect_left(offsets, offsets[min_start_indices[-1]] - capacity)
            )

        shard_starts = [0]
        for remaining_shards in range(num_shards - 1, 0, -1):
            start = shard_starts[-1]
            target = start + (self._end - start) // (remaining_shards + 1)
            ceil_idx = bisect_left(offsets, target)
            nearest_idx = min(
                ceil_idx, max(ceil_idx - 1, 0), key=lambda i: abs(offsets[i] - target)
            )
            max_idx = min(
                bisect_right(offsets, start + capacity) - 1, last_idx - remaining_shards
            )
            min_idx = max(
                min_start_indices[remaining_shards],
                min(bisect_right(offsets, start), last_idx),
            )
            shard_starts.append(offsets[max(min_idx, min(nearest_idx, max_idx))])
        return shard_starts

    def _fits(self, capacity: int, num_shards: int) -> bool:
        """Check whether greedy packing fits all groups into `num_shards` shards of `capacity`.

        The lower bound on the packed bytes uses known boundaries only, and the upper bound is
        optimistic. More boundaries are fetched until the bounds determine the result.
        """
        while True:
            lower_bound = upper_bound = 0
            unresolved_ranges = []
            for _ in range(num_shards):
                prev_upper_bound = upper_bound
                limit = min(upper_bound + capacity, self._end)
                upper_bound = (
                    self._before(limit)
                    if self._before(limit) in self._known_groups
                    else limit
                )
                lower_bound = self._before(lower_bound + capacity)
                if max(lower_bound, prev_upper_bound) < upper_bound:
                    unresolved_ranges.append(
                        (max(lower_bound, prev_upper_bound), upper_bound)
                    )
            if lower_bound == self._end or upper_bound < self._end:
                return lower_bound == self._end
            self._fetch(unresolved_ranges)

    def _before(self, offset: int) -> int:
        return self._offsets[bisect_right(self._offsets, offset) - 1]

    def _fetch(self, ranges: list[tuple[int, int]]) -> None:
        """Fetch groups at evenly spaced offsets, stepping back from the end of each sorted range."""
        lows, highs = zip(*ranges)
        stride = (sum(highs) - sum(lows)) // self._probes + 1
        start, size = F.col("start"), F.col("size")
        low, high = (
            F.get(_long_array_literal(bounds), _count_below(highs, start))
            for bounds in (lows, highs)
        )
        contains_probe = (start + size > low) & (
            F.pmod(high - start, F.lit(stride)) < size
        )
        for offset, length, rank, row_count in self._groups.filter(
            contains_probe
        ).collect():
            self._known_groups.add(offset)
            self.rows_before |= {offset: rank, offset + length: rank + row_count}
        self._offsets = sorted(self.rows_before)
