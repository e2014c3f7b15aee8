"""Audits for source values that are valid but silently distort the report."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.dates import sale_date
from tillbook.functions.measures import cast_money, sum_units
from tillbook.functions.predicates import is_year_to_date, true_condition_names
from tillbook.operators.joins import join_null_safe
from tillbook.operators.lines import (
    deduplicate_lines,
    filter_active_lines,
    filter_not_null,
)
from tillbook.operators.ordered import values_at_ranks
from tillbook.operators.periods import get_report_days
from tillbook.sources import LINE_KEY, Source, Sources, materialize

# ID and label columns for each product level in the ledger.
LABEL_COLUMNS_BY_LEVEL = {
    "universe": ("universe_no", "universe_label"),
    "family": ("family_id", "family_label"),
}

# Ranks of a band's bounds and median among n prices. The top rank is never used when n > 1.
_PRICE_BAND_RANKS = {
    "usual_low": lambda n: F.floor((n - 1) / 20) + 1,
    "usual_price": lambda n: F.floor((n - 1) / 2) + 1,
    "usual_high": lambda n: F.floor((n - 1) * 19 / 20) + 1,
}


def mistyped_prices(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    factor: int = 10,
    min_article_lines: int = 3,
    min_family_lines: int = 40,
) -> DataFrame:
    """Find outlier lines priced at least `factor` times above or below their baseline.

    A single mistyped digit can exceed a store's monthly turnover, so every line with a positive
    price is checked against the first available baseline, named in the `yardstick` column:

    - `article`: its most frequent price, if that occurs on at least `min_article_lines` lines.
      Gift cards and placeholders have no fixed price, so they have no article baseline.
    - `family`: the middle 90% of its family's prices, given at least `min_family_lines` lines.
    - `currency`: the middle 90% of all prices.

    Baselines are computed per currency, with null as its own group. `usual_price` is the median
    of the band.
    """
    sources = Sources.open(spark, source)
    price = F.col("unit_price")
    baseline = F.col("usual")
    has_variable_price = (F.col("family_id") == config.unit_price_family) | (
        F.col("sku_code") == config.placeholder_sku
    )
    article_id = (
        F.when(has_variable_price, None).otherwise(F.col("sku_id")).alias("article_id")
    )
    lines = filter_active_lines(sources.ticket_line, config).filter(price > 0)
    lines = lines.join(sources.sku, "sku_id", "left").select("*", article_id)
    price_key = ("currency_id", "family_id", "article_id", "unit_price")
    price_counts = materialize(
        deduplicate_lines(lines, *price_key).groupBy(*price_key).count()
    )

    modal_price = -F.max(F.struct("count", (-price).alias("negated")))["negated"]
    by_article = (
        filter_not_null(price_counts, "article_id")
        .filter(F.col("count") >= min_article_lines)
        .groupBy("currency_id", "article_id")
        .agg(*(modal_price.alias(name) for name in _PRICE_BAND_RANKS))
    )
    by_family = _price_bands(
        filter_not_null(price_counts, "family_id"), "currency_id", "family_id"
    )
    baselines = {
        "article": (by_article, ["article_id"]),
        "family": (by_family.filter(F.col("lines") >= min_family_lines), ["family_id"]),
        "currency": (_price_bands(price_counts, "currency_id"), []),
    }
    for name, (bands, join_key) in baselines.items():
        band = F.struct(F.lit(name).alias("yardstick"), *_PRICE_BAND_RANKS).alias(name)
        join_key = ["currency_id", *join_key]
        price_counts = join_null_safe(
            price_counts, bands.select(*join_key, band), join_key, "left"
        )

    # Check distinct prices first, so only the few outliers need to be joined back to the lines.
    outlier_prices = price_counts.select(
        *price_key, F.coalesce(*baselines).alias("usual")
    ).filter(
        (price >= baseline["usual_high"] * factor)
        | (price * factor <= baseline["usual_low"])
    )
    excess = cast_money(F.col("qty") * (price - baseline["usual_price"])).alias(
        "excess_gross"
    )
    outliers = join_null_safe(lines, materialize(outlier_prices), price_key)
    return outliers.select(
        *LINE_KEY, "sku_id", "currency_id", price, "usual.*", excess
    ).distinct()


def _price_bands(price_counts: DataFrame, *keys: str) -> DataFrame:
    histogram = price_counts.groupBy(*keys, "unit_price").agg(
        F.sum("count").alias("count")
    )
    line_count = F.sum("count").alias("lines")
    return values_at_ranks(
        histogram, keys, "unit_price", "count", _PRICE_BAND_RANKS, [line_count]
    )


def inconsistent_tickets(spark: SparkSession, source: Source) -> DataFrame:
    """Find tickets whose lines differ in store, currency, date or status, treating null as a value.

    The report reads all four from each line, so it splits such a ticket across several cells or
    includes only part of it.
    """
    header_cols = ("store_id", "currency_id", "sale_date", "status")
    lines = Sources.open(spark, source).ticket_line.select("*", sale_date())
    return (
        deduplicate_lines(lines, *header_cols)
        .groupBy("ticket_id")
        .agg(
            F.count("*").alias("lines"),
            true_condition_names(
                {name: _has_multiple_values(name) for name in header_cols}
            ).alias("differs_in"),
        )
        .filter(F.col("differs_in") != "")
    )


def _has_multiple_values(column: str) -> Column:
    return (F.min(column) != F.max(column)) | F.count(column).between(
        1, F.count("*") - 1
    )


def label_variants(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find universe and family labels that differ from the most common one for their ID.

    Labels are ranked by SKU count. The report groups by label, so each variant, including a null
    label, moves its sales out of the expected cell.
    """
    sources = Sources.open(spark, source)
    lines = deduplicate_lines(
        filter_active_lines(sources.ticket_line, config, "sku_id"), "sku_id"
    )
    level_structs = [
        F.struct(
            F.lit(level).alias("level"),
            F.col(number).alias("number"),
            F.col(label).alias("label"),
        )
        for level, (number, label) in LABEL_COLUMNS_BY_LEVEL.items()
    ]
    sku_labels = sources.sku.join(
        lines.groupBy("sku_id").count(), "sku_id", "left"
    ).select(F.inline(F.array(*level_structs)), "count")
    frequency_window = Window.partitionBy("level", "number").orderBy(
        F.isnull("label"), F.desc("skus"), "label"
    )
    return (
        filter_not_null(sku_labels, "number")
        .groupBy("level", "number", "label")
        .agg(F.count("*").alias("skus"), sum_units("count").alias("lines"))
        .withColumn("usual_label", F.first("label").over(frequency_window))
        .filter(~F.equal_null("label", "usual_label"))
    )


def calendar_exceptions(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find year-to-date trading days with a missing or irregular comparable date."""
    sources = Sources.open(spark, source)
    day = F.col("sale_date")
    comparable_day = F.col("comparable_date")
    trading_days = (
        filter_active_lines(sources.ticket_line, config)
        .groupBy(sale_date())
        .agg(F.count_distinct("ticket_id").alias("tickets"))
        .filter(is_year_to_date(day, config))
    )
    days = get_report_days(sources.calendar, config)
    days = days.withColumn(
        "sharing", F.count(comparable_day).over(Window.partitionBy(comparable_day))
    )
    checks = {
        "not_in_calendar": F.isnull("sharing"),
        "no_comparable_day": F.col("sharing") == 0,
        "shared_comparable_day": F.col("sharing") > 1,
        "other_weekday": F.weekday(day) != F.weekday(comparable_day),
        "not_earlier": comparable_day >= day,
    }
    return (
        trading_days.join(days, "sale_date", "left")
        .select(
            day,
            comparable_day,
            "tickets",
            true_condition_names(checks).alias("findings"),
        )
        .filter(F.col("findings") != "")
    )
