"""The five components of the ledger: scope, item rules, tax rates, channels and payments.

Deliveries, tenders and taxes are deduplicated before they are joined to the lines. This limits
join fan-out: a ticket with hundreds of delivery rows multiplies its lines by at most three.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions import item_rules, predicates
from tillbook.functions.dates import date_parts, sale_date
from tillbook.functions.formatting import format_tax_rate
from tillbook.functions.measures import MEASURES
from tillbook.functions.tickets import channel, store_number
from tillbook.operators.joins import with_hash_join_hint, salted_lookup_join
from tillbook.operators.lines import deduplicate_lines, filter_not_null
from tillbook.operators.packing import pack_columns, unpack_columns
from tillbook.sources import LINE_KEY, Source, Sources, materialize

SALE_COLUMNS = (
    "sale_date",
    "cashier_id",
    "country_code",
    "store_name",
    "currency_code",
    "rfid",
)
ITEM_COLUMNS = (
    "item_code",
    "ean",
    "model_no",
    "model_label",
    "family_id",
    "family_label",
    "universe_no",
    "universe_label",
)
# Compact form of `ITEM_COLUMNS`: either a SKU id to look them up by, or a struct of their values.
ITEM_REFERENCE = ("sku_id", "item")
PAYMENT_COLUMNS = ("tender_group", "payment_method")


def join_store_and_currency(lines: DataFrame, sources: Sources) -> DataFrame:
    """Join the store and currency dimensions, dropping lines that are unmatched in either."""
    return lines.join(sources.store, "store_id").join(sources.currency, "currency_id")


def get_lines_in_scope(sources: Sources, config: ReportConfig) -> DataFrame:
    """Filter `ticket_line` to the report scope and add `sale_date` and `is_offline`."""
    scope_filters = [
        predicates.is_not_canceled(config),
        predicates.is_in_report_window(config),
        predicates.is_reported_store(config),
    ]
    return (
        join_store_and_currency(sources.ticket_line, sources)
        .filter(predicates.all_of(scope_filters))
        .withColumns(
            {"sale_date": sale_date(), "is_offline": predicates.is_offline_sale(config)}
        )
    )


def apply_item_rules(
    lines: DataFrame, sku: DataFrame, config: ReportConfig
) -> DataFrame:
    """Add `ITEM_COLUMNS` and replace the booked measures with the reported ones."""
    return _with_item_rule_columns(lines.join(sku, "sku_id"), config)


def resolve_items(
    lines: DataFrame, sku: DataFrame, config: ReportConfig, how: str = "inner"
) -> DataFrame:
    """Apply the item rules like `apply_item_rules`, but drop `item_id` and the initial measures.

    If the SKU dimension is too large to broadcast, every line is shuffled. To reduce shuffle size,
    a line keeps its initial measures only if they differ from the booked ones, and its item id
    only if a rule references it.
    """
    initial_columns = {f"{name}_initial": name for name in MEASURES}
    initial_measures = F.struct(
        *(F.col(initial).alias(name) for initial, name in initial_columns.items())
    )
    compact = lines.withColumns(
        {
            "item_id": item_rules.item_class(config),
            "rung_up": F.when(
                ~initial_measures.eqNullSafe(F.struct(*MEASURES)), initial_measures
            ),
        }
    )
    restored_columns = {
        initial: F.when(F.isnull("rung_up"), F.col(name)).otherwise(
            F.col("rung_up")[name]
        )
        for initial, name in initial_columns.items()
    }
    joined = (
        compact.drop(*initial_columns)
        .join(sku, "sku_id", how)
        .withColumns(restored_columns)
    )
    return _with_item_rule_columns(joined, config).drop(
        "item_id", "rung_up", *initial_columns
    )


def resolve_item_references(
    lines: DataFrame, sku: DataFrame, config: ReportConfig
) -> DataFrame:
    """Apply `resolve_items`, returning the compact `ITEM_REFERENCE` instead of `ITEM_COLUMNS`.

    Two lines have equal references if and only if their item columns are equal, so they can be
    compared and aggregated before `expand_item_references`. Lines with unknown SKUs are kept until
    that step.
    """
    special_skus = materialize(_find_special_articles(lines, sku, config))
    resolved = resolve_items(
        filter_not_null(lines, "sku_id"), special_skus, config, "left"
    )
    reference_columns = {
        "sku_id": F.when(F.isnull("is_special"), F.col("sku_id")),
        "item": F.when(F.col("is_special"), F.struct(*ITEM_COLUMNS)),
    }
    return resolved.withColumns(reference_columns).drop("is_special", *ITEM_COLUMNS)


def _find_special_articles(
    lines: DataFrame, sku: DataFrame, config: ReportConfig
) -> DataFrame:
    """Return SKUs that are affected by an item rule or do not map one-to-one to an item."""
    service_counts = (
        lines.filter(item_rules.is_service(config)).groupBy("sku_id").count()
    )
    attribute_columns = [name for name in sku.columns if name != "sku_id"]
    conditions = [
        F.isnotnull("service_lines"),
        F.col("sku_code") == config.placeholder_sku,
        item_rules.is_priced_per_unit(config),
        F.col("model_label").isin([item.label for item in config.service_items]),
        F.count("*").over(Window.partitionBy("sku_id")) > 1,
        F.count("*").over(Window.partitionBy(*attribute_columns)) > 1,
    ]
    return (
        sku.join(
            service_counts.withColumnRenamed("count", "service_lines"), "sku_id", "left"
        )
        .withColumn("is_special", predicates.any_of(conditions))
        .filter("is_special")
        .drop("service_lines")
    )


def expand_item_references(df: DataFrame, sources: Sources) -> DataFrame:
    """Replace `ITEM_REFERENCE` with `ITEM_COLUMNS`, dropping rows with an unknown SKU."""
    sku_lookup = sources.sku.withColumnRenamed("sku_code", "item_code")
    sku_lookup = sku_lookup.select("sku_id", F.struct(*ITEM_COLUMNS).alias("article"))
    payload_schema = df.drop(*ITEM_REFERENCE).schema
    packed = df.select(*ITEM_REFERENCE, pack_columns(payload_schema).alias("others"))
    # Salt the join: a task with all rows of a hot SKU would spill when sorting them by month.
    joined = salted_lookup_join(packed, sku_lookup, "sku_id", sources.ticket_line)
    item = F.coalesce("item", "article")
    enriched = joined.filter(item.isNotNull()).withColumns(
        {n: item[n] for n in ITEM_COLUMNS}
    )
    return unpack_columns(
        enriched.drop(*ITEM_REFERENCE, "article"), "others", payload_schema
    )


def _with_item_rule_columns(joined: DataFrame, config: ReportConfig) -> DataFrame:
    return joined.withColumns(
        {
            "item_code": item_rules.item_code(config),
            "model_label": item_rules.item_label(config),
            **item_rules.reported_measures(config),
        }
    )


def with_derived_keys(df: DataFrame) -> DataFrame:
    """Add the columns derived from the sale date and ticket id. Call after the last shuffle."""
    return df.withColumns({**date_parts("sale_date"), "store_number": store_number()})


def channels_by_ticket(delivery: DataFrame, config: ReportConfig) -> DataFrame:
    """Count delivery rows per ticket and channel, including the null channel."""
    by_channel = delivery.groupBy("ticket_id", channel(config).alias("channel"))
    return by_channel.agg(F.count("*").alias("delivery_rows"))


def payments_by_ticket(tender: DataFrame, tender_type: DataFrame) -> DataFrame:
    """Count tender rows per ticket, tender group and payment method."""
    by_payment = tender.join(tender_type, "tender_type_id").groupBy(
        "ticket_id", *PAYMENT_COLUMNS
    )
    return by_payment.agg(F.count("*").alias("tender_rows"))


def get_reported_rates(line_tax: DataFrame, config: ReportConfig) -> DataFrame:
    """Return the line key and formatted rate of every tax row included in the report."""
    rate = format_tax_rate(F.col("tax_pct")).alias("tax_rate")
    return line_tax.filter(predicates.is_reported_tax(config)).select(*LINE_KEY, rate)


def rates_by_line(line_tax: DataFrame, config: ReportConfig) -> DataFrame:
    """Return each taxed line's rates, deduplicated by their formatted value."""
    return get_reported_rates(line_tax, config).distinct()


def attach_channels(
    lines: DataFrame, sources: Sources, config: ReportConfig
) -> DataFrame:
    """Return one row per line and ticket channel, dropping tickets without a delivery."""
    channels = channels_by_ticket(sources.delivery, config).drop("delivery_rows")
    return lines.join(channels, "ticket_id")


def attach_payments(lines: DataFrame, sources: Sources) -> DataFrame:
    """Return one row per line and payment type, dropping tickets without a known tender."""
    payments = payments_by_ticket(sources.tender, sources.tender_type).drop(
        "tender_rows"
    )
    return lines.join(payments, "ticket_id")


def attach_tax_rates(
    lines: DataFrame, sources: Sources, config: ReportConfig
) -> DataFrame:
    """Return one row per line and tax rate, keeping untaxed lines with a null rate."""
    return lines.join(rates_by_line(sources.line_tax, config), list(LINE_KEY), "left")


def build_reported_lines(sources: Sources, config: ReportConfig) -> DataFrame:
    """Return one row per in-scope line and tax rate, with the item rules applied.

    Duplicate source rows are preserved. The rates are joined first to keep the SKU labels out of
    that shuffle.
    """
    lines_with_rates = attach_tax_rates(
        get_lines_in_scope(sources, config), sources, config
    )
    return apply_item_rules(lines_with_rates, sources.sku, config)


def scoped_lines(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each in-scope line with its store, currency, date parts and offline flag."""
    lines = get_lines_in_scope(Sources.open(spark, source), config)
    return with_derived_keys(
        deduplicate_lines(lines, *SALE_COLUMNS, "is_offline")
    ).select(
        *LINE_KEY,
        "year",
        "month",
        "week",
        "sale_date",
        "cashier_id",
        "country_code",
        "store_name",
        "store_number",
        "currency_code",
        "rfid",
        "is_offline",
    )


def resolved_lines(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Apply the item rules to the code, label and measures of each line with a known SKU."""
    sources = Sources.open(spark, source)
    booked_columns = (
        *MEASURES,
        *(f"{name}_initial" for name in MEASURES),
        "unit_price",
    )
    # Deduplicate first: after the join, one task would hold all of a hot SKU's lines and labels.
    lines = deduplicate_lines(sources.ticket_line, "sku_id", "item_id", *booked_columns)
    sku = with_hash_join_hint(sources.sku, sources.ticket_line)
    return apply_item_rules(lines, sku, config).select(
        *LINE_KEY, *ITEM_COLUMNS, *MEASURES
    )


def line_tax_rates(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each line's distinct formatted tax rates, or one null if no reported tax applies."""
    sources = Sources.open(spark, source)
    return deduplicate_lines(
        attach_tax_rates(sources.ticket_line, sources, config), "tax_rate"
    )


def ticket_channels(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the sales channels through which each ticket was fulfilled."""
    return channels_by_ticket(Sources.open(spark, source).delivery, config)


def ticket_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Return the payment methods and tender groups used for each ticket."""
    sources = Sources.open(spark, source)
    return payments_by_ticket(sources.tender, sources.tender_type)
