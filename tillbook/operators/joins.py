"""Join and union helpers that reduce boilerplate or handle data skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.sources.files import get_input_size_bytes
from tillbook.sources.scratch import materialize

# Spark's default broadcast join threshold.
BROADCAST_BYTES = 10 * 2**20
# Approximate ratio of a row's size in a hash table to its size on disk.
DECOMPRESSION_FACTOR = 10

# A key with more than this share of the fact rows is salted into buckets of about this many rows.
HOT_KEY_SHARE = 0.001
ROWS_PER_PART = 100_000


def is_large_dimension(dimension: DataFrame, facts: DataFrame) -> bool:
    """Check if `dimension`, decompressed, is too large to broadcast but no larger than `facts`."""
    return (
        BROADCAST_BYTES
        < DECOMPRESSION_FACTOR * get_input_size_bytes(dimension)
        <= get_input_size_bytes(facts)
    )


def with_hash_join_hint(dimension: DataFrame, facts: DataFrame) -> DataFrame:
    """Hint a hash join if the stored `dimension` is too big to broadcast but no bigger than `facts`.

    A sort-merge join sorts the facts, so one task holds all rows of a hot key. A shuffle hash join
    streams them against the task's dimension partition, whose keys are unique and evenly spread.
    """
    use_hash_join = (
        BROADCAST_BYTES < get_input_size_bytes(dimension) <= get_input_size_bytes(facts)
    )
    return dimension.hint("shuffle_hash") if use_hash_join else dimension


def salted_lookup_join(
    df: DataFrame, dimension: DataFrame, key: str, facts: DataFrame
) -> DataFrame:
    """Left-join `dimension` with a shuffle hash join, salting hot and null values of `key`.

    Adaptive execution detects skew by compressed size, so it misses millions of near-identical
    rows. Instead, keys are counted in `facts`, the source of `df`, and each dimension row is
    replicated once per salt of its key. A task assigns the same salt to all its rows of a key, so
    they compress as well as before.
    """
    salt_counts = F.broadcast(_get_hot_key_salt_counts(facts, key))
    num_salts = F.coalesce("_parts", F.lit(1))
    partition_id = F.spark_partition_id()
    salt = F.when(F.isnull(key), partition_id).otherwise(partition_id % num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    left = df.join(salt_counts, key, "left").withColumn("_part", salt).drop("_parts")
    right = (
        dimension.join(salt_counts, key, "left")
        .withColumn("_part", all_salts)
        .drop("_parts")
    )
    return left.join(right.hint("shuffle_hash"), [key, "_part"], "left").drop("_part")


def _get_hot_key_salt_counts(facts: DataFrame, key: str) -> DataFrame:
    """Return salt counts (`_parts`) for up to `1 / HOT_KEY_SHARE` keys, including all hot keys."""
    keys = facts.select(key).filter(F.isnotnull(key))
    candidates = (
        keys.freqItems([key], HOT_KEY_SHARE).toDF(key).select(F.explode(key).alias(key))
    )
    num_salts = F.ceil(F.count("*") / ROWS_PER_PART).cast("int").alias("_parts")
    # Materialize because the false positives vary between runs and both join sides must agree.
    return materialize(
        keys.join(F.broadcast(candidates), key, "left_semi").groupBy(key).agg(num_salts)
    )


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate on the same keys, allowing Spark's skew join optimization.

    Adaptive execution splits a skewed join partition only if both sides come directly from a
    shuffle. An aggregate is already partitioned by its keys, so it would be joined in place and
    all rows of a hot key would go to one task. Rewriting each key as an equivalent expression
    forces another shuffle of the summary, which is the small side.
    """
    rekeyed = summary.withColumns({key: F.greatest(key, key) for key in keys})
    return df.join(rekeyed, list(keys), how)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [F.equal_null(key, right_key) for key, right_key in right_keys.items()]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Unioning several fact tables and grouping once replaces a chain of outer joins. It takes a
    single shuffle, and partial aggregation reduces hot keys before that shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
