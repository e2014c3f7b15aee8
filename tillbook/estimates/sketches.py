"""Counts, quantiles and overlaps from sketches whose size is independent of data volume."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.dates import sale_month, sale_year
from tillbook.functions.measures import sum_money
from tillbook.operators.grid import cross_join_axes
from tillbook.operators.joins import join_summary, union_by_name
from tillbook.operators.lines import (
    deduplicate_lines,
    filter_active_lines,
    filter_sale_lines,
)
from tillbook.operators.ordered import values_at_ranks
from tillbook.sources import FACTS, Source, Sources, materialize

# Sketches have 2 ** 13 entries, for a standard error of about one percent.
SKETCH_BITS = 13

BASKET_PERCENTILES = (25, 50, 75, 90, 99)


def _hll_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch. Pre-hashing supports any type and keeps '' from being skipped."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), SKETCH_BITS
    )


def approx_ticket_counts(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate distinct ticket counts over a cube of store, month and universe.

    Distinct counts are not additive, but sketches are mergeable. The lines are scanned once at the
    finest grain, and those sketches are merged for the seven coarser grouping sets.
    """
    sources = Sources.open(spark, source)
    dimensions = {
        "by_store": "store_id",
        "by_month": "sale_month",
        "by_universe": "universe_label",
    }
    base_sketches = (
        filter_active_lines(sources.ticket_line, config, "ticket_ts")
        .join(sources.sku, "sku_id")
        .groupBy("store_id", sale_month(), "universe_label")
        .agg(_hll_sketch("ticket_id").alias("sketch"))
    )
    return (
        base_sketches.cube(*dimensions.values())
        .agg(
            *(
                (F.grouping(column) == 0).alias(flag)
                for flag, column in dimensions.items()
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("tickets"),
        )
        .select(*dimensions, *dimensions.values(), "tickets")
    )


def approx_basket_quantiles(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the quartiles and upper percentiles of basket value per currency and year.

    Results are exact nearest-rank percentiles. Spark's quantile sketch rounds amounts to doubles,
    and aggregating the basket values into a histogram costs only slightly more.
    """
    lines = Sources.open(spark, source).ticket_line
    lines = filter_sale_lines(lines, config, "currency_id", "ticket_ts", "gross")
    group_cols = ("currency_id", "year")
    histogram = materialize(
        deduplicate_lines(lines, "currency_id", sale_year(), "gross")
        .groupBy(*group_cols, "ticket_id")
        .agg(sum_money("gross").alias("value"))
        .groupBy(*group_cols, "value")
        .count()
    )
    ranks = {
        f"p{pct}": lambda n, pct=pct: F.ceil(n * pct / 100)
        for pct in BASKET_PERCENTILES
    }
    basket_count = F.sum("count").alias("baskets")
    quantiles = values_at_ranks(
        histogram, group_cols, "value", "count", ranks, [basket_count]
    )
    percentile_map = F.map_from_arrays(F.lit(list(BASKET_PERCENTILES)), F.array(*ranks))
    return quantiles.select(
        "*", F.explode(percentile_map).alias("pct", "basket_value")
    ).select("currency_id", "year", "pct", "baskets", "basket_value")


def approx_best_sellers(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    min_share_denominator: int = 100,
) -> DataFrame:
    """Find the SKUs that make up at least one percent (by default) of a store's sale lines.

    The counts are exact. Deduplicating the lines already requires a shuffle, and counting after
    it is cheaper than a frequency sketch plus a second pass.
    """
    lines = filter_sale_lines(
        Sources.open(spark, source).ticket_line, config, "store_id", "sku_id"
    )
    sku_counts = materialize(
        deduplicate_lines(lines, "store_id", "sku_id")
        .groupBy("store_id", "sku_id")
        .agg(F.count("*").alias("lines"))
    )
    store_totals = sku_counts.groupBy("store_id").agg(
        F.sum("lines").alias("store_lines")
    )
    return join_summary(sku_counts, store_totals, ["store_id"]).filter(
        F.col("lines") * min_share_denominator >= F.col("store_lines")
    )


def approx_assortment_overlap(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate the Jaccard similarity of the SKUs sold by each pair of stores.

    Each store's assortment is aggregated into one theta sketch. Only the sketches are compared,
    so the cost per pair is constant regardless of the number of SKUs or lines.
    """
    lines = filter_sale_lines(
        Sources.open(spark, source).ticket_line, config, "store_id", "sku_id"
    )
    sketches = materialize(
        lines.groupBy("store_id").agg(
            F.theta_sketch_agg("sku_id", SKETCH_BITS).alias("sketch")
        )
    )
    stores = sketches.select("store_id")
    pairs = cross_join_axes(stores.toDF("store_a"), stores.toDF("store_b"))
    union = F.theta_union("sketch_a", "sketch_b", SKETCH_BITS)
    # Restrict the intersection to the union's sample so that the ratio never exceeds 1.
    intersection = F.theta_intersection(
        F.theta_intersection("sketch_a", "sketch_b"), union
    )
    return (
        pairs.filter(F.col("store_a") < F.col("store_b"))
        .join(sketches.toDF("store_a", "sketch_a"), "store_a")
        .join(sketches.toDF("store_b", "sketch_b"), "store_b")
        .select(
            "store_a",
            "store_b",
            (
                F.theta_sketch_estimate(intersection) / F.theta_sketch_estimate(union)
            ).alias("overlap"),
        )
    )


def approx_source_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute row, null and approximate distinct counts per column, in one scan per fact table."""
    sources = Sources.open(spark, source)
    return union_by_name(_profile_table(name, sources.table(name)) for name in FACTS)


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(column)).alias("null_count"),
            F.hll_sketch_estimate(_hll_sketch(column)).alias("distinct_values"),
        )
        for column in df.columns
    ]
    profile = df.agg(F.array(*column_stats).alias("columns"))
    return profile.select(F.lit(table_name).alias("table_name"), F.inline("columns"))
