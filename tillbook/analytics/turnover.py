"""Turnover by hierarchy, payment method, channel and tax rate."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, INSTORE, OUTSTORE, ReportConfig
from tillbook.functions import item_rules
from tillbook.functions.dates import sale_month, sale_year
from tillbook.functions.measures import cast_measure, cast_money, sum_money, sum_units
from tillbook.functions.predicates import any_of, is_reported_tax
from tillbook.functions.tickets import channel
from tillbook.operators.grid import explode_values
from tillbook.operators.joins import join_summary
from tillbook.operators.lines import deduplicate_lines, filter_active_lines
from tillbook.session import estimate_partition_count
from tillbook.sources import LINE_KEY, Source, Sources
from tillbook.sources.files import get_input_size_bytes

# Grouping columns for each level of the store and product hierarchies.
PLACE_LEVELS = {
    "all": (),
    "country": ("country_code",),
    "store": ("country_code", "store_id"),
}
PRODUCT_LEVELS = {
    "all": (),
    "universe": ("universe_label",),
    "family": ("universe_label", "family_id"),
}


def sales_rollup(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Roll up yearly tickets, quantity and turnover over the store and product hierarchies.

    Grouping sets would shuffle each line nine times to count distinct tickets. Instead, one row
    per ticket is flagged in each group. The flag counts are additive, so all nine levels can be
    derived from the totals per store and family.
    """
    sources = Sources.open(spark, source)
    place_cols = PLACE_LEVELS["store"]
    product_cols = PRODUCT_LEVELS["family"]
    grain = ("year", "currency_id", *place_cols, *product_cols)
    measures = ("qty", "net", "gross")
    totals = [cast_measure(name, sum_units(name)).alias(name) for name in measures]
    lines = (
        filter_active_lines(sources.ticket_line, config, "ticket_ts")
        .join(sources.store, "store_id", "left")
        .join(sources.sku, "sku_id", "left")
        .withColumn("year", sale_year())
    )
    flags = _first_row_flags()
    base_totals = (
        deduplicate_lines(lines, "sku_id", *grain, *measures)
        # Pre-aggregate to limit window input to one row per ticket, store and family.
        .groupBy("ticket_id", *grain)
        .agg(*totals)
        .transform(_repartition_by_ticket, get_input_size_bytes(sources.ticket_line))
        .withColumns(flags)
        .groupBy(*grain)
        .agg(*totals, *(F.count_if(name).alias(name) for name in flags))
    )
    expanded = _expand_grouping_levels(base_totals, "place_level", PLACE_LEVELS)
    expanded = _expand_grouping_levels(expanded, "product_level", PRODUCT_LEVELS)
    level = F.concat_ws("_", "place_level", "product_level")
    ticket_count = F.coalesce(*(F.when(level == name, F.col(name)) for name in flags))
    group_cols = (
        "year",
        "currency_id",
        "place_level",
        *place_cols,
        "product_level",
        *product_cols,
    )
    return expanded.groupBy(*group_cols).agg(
        F.sum(ticket_count).alias("tickets"), *totals
    )


def _repartition_by_ticket(rows: DataFrame, source_bytes: int) -> DataFrame:
    """Repartition by ticket, scaling the partition count with the input size when it is known.

    The first-row flags sort each partition three times, so Spark must not coalesce the partitions
    to its default target size.
    """
    if not source_bytes:
        return rows.repartition("ticket_id")
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(estimate_partition_count(source_bytes), cores), "ticket_id"
    )


def _first_row_flags() -> dict[str, Column]:
    """Return one column per pair of levels that flags each ticket's first row in each group."""
    product_cols, flags = PRODUCT_LEVELS["family"], {}
    for place_level, place_cols in PLACE_LEVELS.items():
        window = Window.partitionBy("ticket_id", "year", "currency_id", *place_cols)
        previous = F.lag(F.struct(*product_cols)).over(window.orderBy(*product_cols))
        for product_level, level_cols in PRODUCT_LEVELS.items():
            is_new_group = any_of(
                ~previous[name].eqNullSafe(F.col(name)) for name in level_cols
            )
            flags[f"{place_level}_{product_level}"] = previous.isNull() | is_new_group
    return flags


def _expand_grouping_levels(
    rows: DataFrame, level_col: str, levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Explode each row to one row per level, nulling the columns that level does not group by."""
    masked_cols = {
        column: F.when(
            F.col(level_col).isin(
                [level for level, cols in levels.items() if column in cols]
            ),
            F.col(column),
        )
        for column in max(levels.values(), key=len)
    }
    return explode_values(rows, level_col, list(levels)).withColumns(masked_cols)


def payment_mix(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate monthly tickets and gross per store and payment method combination.

    A split payment is its own combination, such as `CASH+DEBIT`, to avoid double counting turnover.
    """
    sources = Sources.open(spark, source)
    method = F.coalesce("payment_method", F.lit("UNKNOWN"))
    ticket_methods = (
        sources.tender.join(sources.tender_type, "tender_type_id").groupBy("ticket_id")
        # The size of the set is bounded by the number of tender types.
        .agg(F.array_join(F.sort_array(F.collect_set(method)), "+").alias("methods"))
    )
    lines = filter_active_lines(sources.ticket_line, config, "ticket_ts")
    lines = join_summary(lines, ticket_methods, ["ticket_id"], "left").fillna(
        {"methods": "NONE"}
    )

    store_month_cols = ("store_id", "currency_id", "sale_month")
    total_tickets = F.sum("tickets").over(Window.partitionBy(*store_month_cols))
    return (
        deduplicate_lines(
            lines, "store_id", "currency_id", sale_month(), "methods", "gross"
        )
        .groupBy(*store_month_cols, "methods")
        .agg(
            F.count_distinct("ticket_id").alias("tickets"),
            sum_money("gross").alias("gross"),
        )
        .withColumn("ticket_share", F.col("tickets") / total_tickets)
    )


def channel_flags(delivery: DataFrame, config: ReportConfig) -> DataFrame:
    """Flag whether each ticket in `delivery` has any `in_store` and any `out_of_store` delivery."""
    return delivery.groupBy("ticket_id").agg(
        F.bool_or(channel(config).eqNullSafe(INSTORE)).alias("in_store"),
        F.bool_or(channel(config).eqNullSafe(OUTSTORE)).alias("out_of_store"),
    )


def channel_mix(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count monthly tickets per store as in store, out of store, both, unmapped or no delivery."""
    sources = Sources.open(spark, source)
    lines = filter_active_lines(sources.ticket_line, config, "ticket_ts")
    tickets = lines.select("ticket_id", "store_id", sale_month()).distinct()
    in_store = F.col("in_store")
    out_of_store = F.col("out_of_store")
    categories = {
        "instore": in_store & ~out_of_store,
        "outstore": out_of_store & ~in_store,
        "both_channels": in_store & out_of_store,
        "unmapped": ~in_store & ~out_of_store,
        "no_delivery": in_store.isNull(),
    }
    counts = [
        F.count_if(condition).alias(name) for name, condition in categories.items()
    ]
    outstore_count = F.col("outstore") + F.col("both_channels")
    return (
        tickets.join(channel_flags(sources.delivery, config), "ticket_id", "left")
        .groupBy("store_id", "sale_month")
        .agg(F.count("*").alias("tickets"), *counts)
        .withColumn("outstore_share", outstore_count / F.col("tickets"))
    )


def tax_summary(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Sum monthly taxable base and tax per country, currency and rate, counting each line once.

    The sources do not break down a line's tax by rate, so lines with multiple rates get their own
    category, as do lines without a rate.
    """
    sources = Sources.open(spark, source)
    rates = (
        sources.line_tax.filter(is_reported_tax(config))
        .groupBy(*LINE_KEY)
        .agg(F.min("tax_pct").alias("lowest"), F.max("tax_pct").alias("highest"))
    )
    lines = filter_active_lines(sources.ticket_line, config, "ticket_ts")
    lines = join_summary(
        lines.join(sources.store, "store_id", "left"), rates, LINE_KEY, "left"
    )
    is_single = F.col("lowest") == F.col("highest")
    lines = lines.withColumns(
        {
            "sale_month": sale_month(),
            "rate_case": F.when(is_single, "single")
            .when(~is_single, "several")
            .otherwise("none"),
            "tax_pct": F.when(is_single, F.col("lowest")),
        }
    )
    group_cols = ("country_code", "currency_id", "sale_month", "rate_case", "tax_pct")
    amount_cols = ("net", "tax", "gross")
    return (
        deduplicate_lines(lines, *group_cols, *amount_cols)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("lines"),
            *(sum_money(name).alias(name) for name in amount_cols),
        )
    )


def item_rule_impact(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare reported gross with booked gross per store, month and item rule."""
    sources = Sources.open(spark, source)
    lines = deduplicate_lines(
        filter_active_lines(sources.ticket_line, config, "ticket_ts").join(
            sources.sku, "sku_id"
        ),
        "sku_id",
        "store_id",
        "currency_id",
        sale_month(),
        item_rules.item_rule(config).alias("item_rule"),
        "gross",
        item_rules.reported_measures(config)["gross"].alias("reported"),
    )
    return (
        lines.groupBy("store_id", "currency_id", "sale_month", "item_rule")
        .agg(
            F.count("*").alias("lines"),
            sum_money("gross").alias("booked_gross"),
            sum_money("reported").alias("reported_gross"),
        )
        .withColumn(
            "difference", cast_money(F.col("reported_gross") - F.col("booked_gross"))
        )
    )
