"""Standalone jobs that return each business rule's result per row, along with its inputs."""

from pyspark.sql import Column, DataFrame, SparkSession

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions import item_rules
from tillbook.functions.tickets import channel
from tillbook.sources import LINE_KEY, Source, Sources


def classify_channel(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Map each delivery row to a channel, or to null if its delivery code is unmapped."""
    delivery = Sources.open(spark, source).delivery
    return delivery.select(
        "ticket_id", "delivery_code", channel(config).alias("channel")
    )


def uses_initial_values(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Flag the lines that are reported with their initial values instead of the booked values."""
    uses_initial = item_rules.uses_initial_values(config).eqNullSafe(True)
    return _select_line_columns(spark, source, uses_initial.alias("uses_initial"))


def resolve_item_code(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each line's reported code: the item ID for services, otherwise the SKU code."""
    return _select_line_columns(
        spark, source, item_rules.item_code(config).alias("item_code")
    )


def resolve_item_label(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each line's reported label: a fixed label for services, otherwise the model label."""
    return _select_line_columns(
        spark, source, item_rules.item_label(config).alias("model_label")
    )


def resolve_quantity(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each line's booked, initial and reported quantity."""
    return _select_reported_measure(spark, source, config, "qty")


def resolve_tax(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each line's booked, initial and reported tax."""
    return _select_reported_measure(spark, source, config, "tax")


def resolve_net(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each line's booked, initial and reported net amount (excluding tax)."""
    return _select_reported_measure(spark, source, config, "net")


def resolve_gross(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each line's booked, initial and reported gross amount (including tax).

    Also returns `unit_price`, which is the face value for gift cards.
    """
    return _select_reported_measure(
        spark, source, config, "gross", "family_id", "unit_price"
    )


def resolve_discount(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each line's booked, initial and reported discount."""
    return _select_reported_measure(spark, source, config, "discount")


def _select_reported_measure(
    spark: SparkSession,
    source: Source,
    config: ReportConfig,
    measure: str,
    *input_columns: str,
) -> DataFrame:
    reported_column = item_rules.reported_measures(config)[measure].alias(
        f"reported_{measure}"
    )
    return _select_line_columns(
        spark, source, *input_columns, measure, f"{measure}_initial", reported_column
    )


def _select_line_columns(
    spark: SparkSession, source: Source, *columns: Column | str
) -> DataFrame:
    sources = Sources.open(spark, source)
    lines = sources.ticket_line.join(sources.sku, "sku_id")
    return lines.select(*LINE_KEY, "item_id", "sku_code", *columns)
