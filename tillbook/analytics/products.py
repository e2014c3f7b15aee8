"""Product sales and pricing analytics."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.dates import sale_date, sale_month, sale_year
from tillbook.functions.measures import (
    cast_money,
    sum_money,
    zero_if_null,
    sum_units,
    integer_divide,
)
from tillbook.operators.components import find_connected_components, build_star_edges
from tillbook.operators.joins import join_summary, union_by_name
from tillbook.operators.lines import (
    deduplicate_lines,
    filter_active_lines,
    filter_sale_lines,
    filter_not_null,
)
from tillbook.operators.ordered import with_running_aggregates, total
from tillbook.sources import Source, Sources

# A SKU gets the first class whose threshold exceeds the revenue percentage of higher-ranked SKUs.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def top_models(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    top_n: int = 10,
) -> DataFrame:
    """Return the `top_n` models by net after returns, per year, store, currency and universe.

    Spark also applies the limit before the window's shuffle, so large stores stay cheap to rank.
    """
    sources = Sources.open(spark, source)
    group_cols = ("year", "store_id", "currency_id", "universe_label")
    lines = filter_active_lines(sources.ticket_line, config, "ticket_ts").withColumn(
        "year", sale_year()
    )
    lines = lines.join(filter_not_null(sources.sku, "model_no"), "sku_id")
    rank_window = Window.partitionBy(*group_cols).orderBy(F.desc("net"), "model_no")
    return (
        deduplicate_lines(lines, "sku_id", *group_cols, "model_no", "qty", "net")
        .groupBy(*group_cols, "model_no")
        .agg(sum_units("qty").alias("qty"), sum_money("net").alias("net"))
        .select(
            *group_cols,
            F.row_number().over(rank_window).alias("place"),
            "model_no",
            "qty",
            "net",
        )
        .filter(F.col("place") <= top_n)
    )


def abc_classes(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Classify SKUs with a positive net as A, B or C by cumulative revenue share per currency."""
    lines = filter_active_lines(
        Sources.open(spark, source).ticket_line, config, "sku_id", "currency_id"
    )
    net = F.col("net")
    preceding_net = F.col("better_net")
    sku_totals = (
        deduplicate_lines(lines, "currency_id", "sku_id", "net")
        .groupBy("currency_id", "sku_id")
        .agg(sum_money(net).alias("net"))
        .filter(net > 0)
    )
    ranked = with_running_aggregates(
        sku_totals,
        ["currency_id"],
        [net.desc(), "sku_id"],
        better_skus=total(F.lit(1)),
        better_net=total(net),
    )
    currency_totals = ranked.groupBy("currency_id").agg(F.sum(net).alias("all_net"))
    class_exprs = [
        F.when(preceding_net * 100 < F.col("all_net") * pct, name)
        for name, pct in ABC_THRESHOLDS.items()
    ]
    return join_summary(ranked, currency_totals, ["currency_id"]).select(
        "currency_id",
        "sku_id",
        "net",
        (F.col("better_skus") + 1).alias("place"),
        cast_money(preceding_net + net).alias("cumulative_net"),
        F.coalesce(*class_exprs, F.lit("C")).alias("abc_class"),
    )


def discount_depth(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Group monthly sales per universe into 10% discount bands, from 0 (none) to 100 (free)."""
    sources = Sources.open(spark, source)
    gross = F.col("gross")
    discount = F.col("discount")
    full_price = gross + discount
    # Use ceiling division in whole cents so that a discount of exactly 10% stays in band 10.
    band_index = integer_divide(
        discount * 10 + full_price - Decimal("0.01"), full_price
    )
    lines = (
        filter_sale_lines(sources.ticket_line, config, "ticket_ts")
        .withColumn("discount", zero_if_null(discount))
        .filter((gross >= 0) & (discount >= 0) & (full_price > 0))
        .join(sources.sku, "sku_id")
        .withColumns(
            {"sale_month": sale_month(), "band": (band_index * 10).cast("int")}
        )
    )
    group_cols = ("sale_month", "currency_id", "universe_label", "band")
    return (
        deduplicate_lines(lines, "sku_id", *group_cols, "qty", "gross", "discount")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("lines"),
            sum_units("qty").alias("qty"),
            sum_money(gross).alias("gross"),
            sum_money(discount).alias("discount"),
        )
    )


def price_history(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Reconstruct regular price validity periods per SKU and currency from sale lines.

    The daily price is the mode of that day's unit prices, so a data entry error does not start a
    new period. Window partitions hold at most one row per day, regardless of sales volume.
    """
    key_cols = ("sku_id", "currency_id")
    lines = Sources.open(spark, source).ticket_line
    lines = filter_sale_lines(lines, config, *key_cols, "ticket_ts", "unit_price")
    daily_prices = (
        deduplicate_lines(lines, *key_cols, sale_date(), "unit_price")
        .groupBy(*key_cols, "sale_date", "unit_price")
        .count()
        .groupBy(*key_cols, "sale_date")
        .agg(F.max(F.struct("count", "unit_price"))["unit_price"].alias("unit_price"))
    )
    date_window = Window.partitionBy(*key_cols).orderBy("sale_date")
    period_starts = daily_prices.withColumns(
        {
            "previous_price": F.lag("unit_price").over(date_window),
            "day_no": F.row_number().over(date_window),
            "all_days": F.count("*").over(Window.partitionBy(*key_cols)),
        }
    ).filter(~F.equal_null("unit_price", "previous_price"))
    next_start = F.coalesce(F.lead("day_no").over(date_window), F.col("all_days") + 1)
    return period_starts.select(
        *key_cols,
        F.col("sale_date").alias("valid_from"),
        F.lead("sale_date").over(date_window).alias("valid_to"),
        "unit_price",
        "previous_price",
        (next_start - F.col("day_no")).alias("selling_days"),
    )


def sku_identity_groups(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Merge relisted SKUs that share a SKU code or a barcode into one product.

    Matching is transitive across any number of relistings, so sales stay comparable across years.
    Each product is identified by its lowest SKU id.
    """
    sources = Sources.open(spark, source)
    sku = sources.sku.withColumn("ean", F.trim("ean"))
    edges = union_by_name(
        build_star_edges(sku.filter(F.col(key) != placeholder), "sku_id", key).select(
            "sku_id", "hub"
        )
        for key, placeholder in (("sku_code", config.placeholder_sku), ("ean", ""))
    )
    labels = find_connected_components(edges).toDF("sku_id", "label")
    members = sku.join(labels, "sku_id", "left")
    members = members.select("sku_id", F.coalesce("label", "sku_id").alias("label"))

    lines = deduplicate_lines(
        filter_active_lines(sources.ticket_line, config, "sku_id"), "sku_id", "qty"
    )
    qty_by_sku = lines.groupBy("sku_id").agg(F.sum("qty").alias("qty"))
    products = (
        members.join(qty_by_sku, "sku_id", "left")
        .groupBy("label")
        .agg(
            F.min("sku_id").alias("product_id"),
            F.count("*").alias("product_skus"),
            sum_units("qty").alias("product_qty"),
        )
    )
    return join_summary(members, products, ["label"]).drop("label")
