"""Exact item co-occurrence, computed without enumerating the pairs in large baskets.

A basket of n items has n(n-1)/2 pairs, so one very large ticket would dominate the cost. Both
operators exclude each item's largest baskets when searching for co-occurring items, and account
for those baskets with key lookups afterwards.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.measures import zero_if_null
from tillbook.operators.joins import join_summary, union_by_name
from tillbook.operators.ordered import with_running_aggregates, total
from tillbook.sources import materialize

# Approximate number of a basket's items that share one salted join key.
ITEMS_PER_SALT_BUCKET = 256
# Up to this basket size, it is cheaper to enumerate the pairs directly.
SMALL_BASKET_SIZE = 16


def build_memberships(df: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Materialize the basket operators' input: distinct `basket` and `item`, with basket `size`."""
    memberships = materialize(
        df.select(basket_col, item_col).toDF("basket", "item").distinct()
    )
    sizes = memberships.groupBy("basket").agg(F.count("*").alias("size"))
    return materialize(join_summary(memberships, sizes, ["basket"]))


def find_frequent_pairs(memberships: DataFrame, min_support: int) -> DataFrame:
    """Return pairs `item_a` < `item_b` whose basket count, `together`, is at least `min_support`.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006): order all baskets by size
    and exclude each item's `min_support - 1` largest (its suffix). The smallest basket that a
    frequent pair shares is in both items' prefixes, so the pair is still found. Pairs that share
    only a few very large baskets are never generated.
    """
    sort_key = F.struct("size", "basket")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(sort_key.desc()))
    multi_item = memberships.filter(F.col("size") > 1)
    largest = materialize(
        multi_item.withColumn("place", rank).filter(F.col("place") <= min_support)
    )
    suffixes = largest.filter(F.col("place") < min_support).select("item", "basket")
    prefix_limits = largest.filter(F.col("place") == min_support).select(
        "item", sort_key.alias("limit")
    )

    # In each pair, `item` is the one with the lower limit. Every shared basket is therefore
    # either in both prefixes or in the suffix of `item`.
    prefixes = multi_item.join(prefix_limits, "item").filter(sort_key <= F.col("limit"))
    partners = prefixes.withColumnsRenamed(
        {"item": "partner", "limit": "partner_limit"}
    )
    candidates = (
        _salted_basket_join(prefixes, partners)
        .filter(
            _item_sort_key("limit", "item") < _item_sort_key("partner_limit", "partner")
        )
        .groupBy("item", "partner")
        .agg(F.count("*").alias("found"))
    )
    partner_lookup = multi_item.select(
        "basket", F.col("item").alias("partner"), F.lit(True).alias("present")
    )
    return (
        candidates.join(suffixes, "item", "left")
        .join(partner_lookup, ["basket", "partner"], "left")
        .groupBy("item", "partner", "found")
        .agg((F.col("found") + F.count("present")).alias("together"))
        .filter(F.col("together") >= min_support)
        .select(
            F.least("item", "partner").alias("item_a"),
            F.greatest("item", "partner").alias("item_b"),
            "together",
        )
    )


def count_neighbours(memberships: DataFrame) -> DataFrame:
    """Count the distinct `neighbours` sharing a basket with each `item`, omitting items with none.

    An item's largest basket (`home`) is counted by its size alone. Its other baskets contribute
    only their set difference with `home`, computed once per basket and home. The differences are
    unioned as bitmaps of 64 items per word. Items get dense indices, ordered by home, so the cost
    does not depend on their ids. Items in a small basket rarely share a home, so their pairs are
    enumerated directly and the home basket is subtracted at the end.
    """
    multi_item = memberships.filter(F.col("size") > 1)
    largest = multi_item.groupBy("item").agg(
        F.max(F.struct("size", "basket")).alias("largest")
    )
    home_baskets = largest.select("item", "largest.*").toDF("item", "home_size", "home")
    home_baskets = home_baskets.withColumn("all", F.lit(0))
    home_baskets = materialize(
        with_running_aggregates(
            home_baskets, ["all"], ["home", "item"], number=total(F.lit(1))
        )
    )
    indexed = materialize(
        multi_item.join(home_baskets.select("item", "home", "number"), "item")
    )
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod("number", 64).cast("int")
    )
    word_index = F.shiftright("number", 6).alias("word")
    bitmaps = materialize(
        indexed.groupBy("basket", "size", word_index).agg(
            F.bit_or(bit_mask).alias("bits")
        )
    )

    is_large = F.col("size") > SMALL_BASKET_SIZE
    is_non_home = F.col("basket") != F.col("home")
    non_home_bits = F.col("bits").bitwiseAND(F.bitwise_not(zero_if_null("home_bits")))

    def subtract_home_basket(df: DataFrame, basket_bitmaps: DataFrame) -> DataFrame:
        home_bitmaps = basket_bitmaps.select("basket", "word", "bits").toDF(
            "home", "word", "home_bits"
        )
        joined = df.join(home_bitmaps, ["home", "word"], "left")
        return joined.withColumn("bits", non_home_bits).filter(F.col("bits") != 0)

    non_home_items = indexed.filter(is_large & is_non_home)
    large_bitmaps = bitmaps.filter(is_large)
    basket_home_pairs = non_home_items.select(
        "basket", "size", F.col("home").alias("item")
    ).distinct()
    pair_bitmaps = _salted_basket_join(
        basket_home_pairs, large_bitmaps
    ).withColumnRenamed("item", "home")
    differences = materialize(
        subtract_home_basket(pair_bitmaps, large_bitmaps).select(
            "basket", "size", "home", "word", "bits"
        )
    )
    large_basket_bits = _salted_basket_join(non_home_items, differences, "home").select(
        "item", "home", "word", "bits"
    )
    small_basket_bits = (
        indexed.filter(~is_large)
        .groupBy("basket")
        .agg(
            F.collect_list(
                F.struct("item", "home", F.col("number").alias("own"))
            ).alias("all")
        )
        .select("basket", F.inline("all"), F.col("all.own").alias("numbers"))
        .filter(is_non_home)
        .select(
            "item",
            "home",
            F.explode(F.array_remove("numbers", F.col("own"))).alias("number"),
        )
        .select("item", "home", word_index, bit_mask.alias("bits"))
    )
    grouped_bits = subtract_home_basket(
        union_by_name([large_basket_bits, small_basket_bits]), bitmaps
    ).groupBy("item", "home", "word")
    counts = [
        home_baskets.select("item", (F.col("home_size") - 1).alias("neighbours")),
        grouped_bits.agg(F.bit_count(F.bit_or("bits")).alias("neighbours")),
    ]
    return (
        union_by_name(counts)
        .groupBy("item")
        .agg(F.sum("neighbours").alias("neighbours"))
    )


def _item_sort_key(limit_col: str, item_col: str) -> Column:
    return F.struct(F.col(limit_col).alias("limit"), F.col(item_col).alias("item"))


def _salted_basket_join(
    left: DataFrame, right: DataFrame, *extra_keys: str
) -> DataFrame:
    """Join on `basket` and `extra_keys`, salting large baskets to spread them across tasks.

    The cost is in the join's output, which adaptive execution cannot predict from the small
    input. A fixed partition count stops it from coalescing the salted partitions.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.ceil(F.col("size") / ITEMS_PER_SALT_BUCKET)
    salted = left.withColumn("lane", F.pmod(F.xxhash64("item"), num_salts))
    replicated = right.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("size")
    join_keys = ["basket", "lane", *extra_keys]
    return salted.repartition(num_partitions, *join_keys).join(
        replicated.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
