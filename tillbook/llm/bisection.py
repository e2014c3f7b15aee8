"""Binary search over a sorted array, to avoid a linear scan of the shards for every row."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_below(sorted_array: Column, max_length: int, value: Column) -> Column:
    """Count the elements less than `value` in an ascending array of at most `max_length` items."""
    steps = F.lit([1 << bit for bit in reversed(range(max_length.bit_length()))])

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) < value, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)
