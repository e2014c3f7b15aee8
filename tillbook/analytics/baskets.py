"""Market basket analytics. A basket consists of the sale lines of one ticket."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.dates import sale_month
from tillbook.functions.measures import sum_money, sum_units, integer_divide
from tillbook.operators.baskets import (
    find_frequent_pairs,
    build_memberships,
    count_neighbours,
)
from tillbook.operators.joins import join_summary
from tillbook.operators.lines import (
    deduplicate_lines,
    filter_sale_lines,
    filter_not_null,
)
from tillbook.operators.ordered import values_at_ranks
from tillbook.operators.pagerank import basket_pagerank
from tillbook.sources import Source, Sources, materialize


def get_sales_with_attribute(
    sources: Sources, config: ReportConfig, attribute: str
) -> DataFrame:
    """Return sale lines inner-joined to the SKUs with a non-null `attribute`."""
    lines = filter_sale_lines(sources.ticket_line, config)
    return lines.join(filter_not_null(sources.sku, attribute), "sku_id")


def basket_kpis(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute monthly basket counts, units, and mean, exact median and max value per store."""
    lines = filter_sale_lines(
        Sources.open(spark, source).ticket_line, config, "ticket_ts"
    )
    group_cols = ("store_id", "currency_id", "sale_month")
    baskets = (
        deduplicate_lines(
            lines, "store_id", "currency_id", sale_month(), "qty", "gross"
        )
        .groupBy(*group_cols, "ticket_id")
        .agg(
            F.count("*").alias("lines"),
            sum_units("qty").alias("units"),
            sum_money("gross").alias("value"),
        )
    )
    histogram = baskets.groupBy(*group_cols, "value").agg(
        F.count("*").alias("baskets"),
        F.count_if(F.col("lines") == 1).alias("single_line_baskets"),
        F.sum("units").alias("units"),
    )
    stats = values_at_ranks(
        histogram,
        group_cols,
        value="value",
        count="baskets",
        ranks={
            "lower_middle": lambda size: integer_divide(size + 1, F.lit(2)),
            "upper_middle": lambda size: integer_divide(size, F.lit(2)) + 1,
            "max_value": lambda size: size,
        },
        totals=[
            *(
                F.sum(name).alias(name)
                for name in ("baskets", "single_line_baskets", "units")
            ),
            F.sum(F.col("value") * F.col("baskets")).cast("double").alias("all_value"),
        ],
    )
    return stats.select(
        *group_cols,
        "baskets",
        "single_line_baskets",
        (F.col("units") / F.col("baskets")).alias("units_per_basket"),
        (F.col("all_value") / F.col("baskets")).alias("mean_value"),
        ((F.col("lower_middle") + F.col("upper_middle")).cast("double") / 2).alias(
            "median_value"
        ),
        "max_value",
    )


def model_affinity(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    min_pair_count: int = 3,
) -> DataFrame:
    """Find co-purchased model pairs, with confidence in both directions and lift."""
    sales = get_sales_with_attribute(Sources.open(spark, source), config, "model_no")
    memberships = build_memberships(sales, "ticket_id", "model_no")
    total_baskets = memberships.select("basket").distinct().count()
    item_counts = memberships.groupBy("item").count()

    pairs = find_frequent_pairs(memberships, min_pair_count).toDF(
        "model_a", "model_b", "together"
    )
    for side in ("a", "b"):
        counts = item_counts.toDF(f"model_{side}", f"baskets_{side}")
        pairs = join_summary(pairs, counts, [f"model_{side}"])
    pair_count = F.col("together")
    baskets_a = F.col("baskets_a")
    baskets_b = F.col("baskets_b")
    return pairs.select(
        "model_a",
        "model_b",
        pair_count,
        baskets_a,
        baskets_b,
        (pair_count / baskets_a).alias("confidence_a"),
        (pair_count / baskets_b).alias("confidence_b"),
        (pair_count / baskets_a / baskets_b * total_baskets).alias("lift"),
    )


def model_copurchase_rank(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each model's weighted PageRank in the co-purchase graph to find anchor products."""
    sales = get_sales_with_attribute(Sources.open(spark, source), config, "model_no")
    memberships = build_memberships(sales, "ticket_id", "model_no")
    ranked = count_neighbours(memberships).join(basket_pagerank(memberships), "item")
    return ranked.withColumnRenamed("item", "model_no")


def frequent_family_sets(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    support_denominator: int = 200,
    min_baskets: int = 5,
) -> DataFrame:
    """Find frequent itemsets of product families, of any size, using FP-growth.

    An itemset must appear in at least `min_baskets` baskets and have a support of at least
    1 / `support_denominator`. Infrequent families are filtered out before collecting each
    basket's items, which bounds the array size even for the largest ticket.
    """
    sales = get_sales_with_attribute(Sources.open(spark, source), config, "family_id")
    memberships = materialize(sales.select("ticket_id", "family_id").distinct())
    total_baskets = memberships.select("ticket_id").distinct().count()
    min_count = max(min_baskets, -(-total_baskets // support_denominator))

    frequent_families = (
        memberships.groupBy("family_id").count().filter(F.col("count") >= min_count)
    )
    baskets = materialize(
        join_summary(memberships, frequent_families, ["family_id"], "left_semi")
        .groupBy("ticket_id")
        .agg(F.collect_list("family_id").alias("items"))
        .select("items")
    )
    # FP-growth uses ceil(support * basket count), so subtracting 0.5 gives exactly `min_count`.
    min_support = (min_count - 0.5) / max(baskets.count(), min_count)
    itemsets = FPGrowth(minSupport=min_support).fit(baskets).freqItemsets
    return itemsets.select(
        F.concat_ws(",", F.sort_array("items").cast("array<string>")).alias("families"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("baskets"),
        (F.col("freq") / total_baskets).alias("support"),
    )
