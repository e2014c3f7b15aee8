"""The ledger: quantity and amounts per ticket, item, channel, payment and tax rate.

The lines are shuffled once by ticket, and that partitioning is reused for channels, payments,
taxes, deduplication and the final aggregation. If a ticket is too large for one task, adaptive
query execution splits the skewed partition and adds the required shuffles.

A small SKU dimension is broadcast-joined to the lines up front. A large one needs its own shuffle,
which runs last so that neither shuffle of the lines carries SKU codes and labels; both use packed
rows. In that case the earlier steps receive `ITEM_REFERENCE` as `items`, the item key columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, INSTORE, ReportConfig
from tillbook.functions.formatting import format_amount
from tillbook.functions.measures import AMOUNTS, MEASURES, cast_measure
from tillbook.functions.tickets import store_number
from tillbook.operators.joins import is_large_dimension, union_by_name
from tillbook.operators.lines import deduplicate_lines, filter_not_null
from tillbook.operators.packing import pack_columns, unpack_columns
from tillbook.plans.lines import (
    ITEM_COLUMNS,
    ITEM_REFERENCE,
    PAYMENT_COLUMNS,
    SALE_COLUMNS,
    attach_channels,
    attach_payments,
    expand_item_references,
    get_lines_in_scope,
    resolve_item_references,
    get_reported_rates,
    resolve_items,
    with_derived_keys,
)
from tillbook.sources import FACTS, LINE_KEY, Layout, Source, Sources

LEDGER_SOURCES = (*FACTS, "sku", "store", "currency", "tender_type")

# Flags the rows of tickets with more than one payment type.
SPLIT_PAYMENT = "is_split_payment"
LEDGER_BY_MONTH = Layout(
    partition_by=("year", "month"), gather=False, hidden=(SPLIT_PAYMENT,)
)

LEDGER_COLUMNS = (
    "year",
    "month",
    "week",
    "ticket_id",
    "cashier_id",
    "country_code",
    "store_name",
    "store_number",
    "sale_date",
    "channel",
    "item_code",
    "qty",
    "ean",
    "model_no",
    "model_label",
    "family_id",
    "family_label",
    "universe_no",
    "universe_label",
    "rfid",
    "currency_code",
    "payment_method",
    "tender_group",
    "tax",
    "net",
    "gross",
    "discount",
    "tax_rate",
)
DISPLAY_COLUMNS = tuple(name for name in LEDGER_COLUMNS if name not in PAYMENT_COLUMNS)

# A line is posted in full once for each combination of these columns.
POSTING_COLUMNS = ("channel", *PAYMENT_COLUMNS, "tax_rate")


def build_ledger(
    sources: Sources, config: ReportConfig, *marks: str, by_ticket: bool = False
) -> DataFrame:
    """Build the ledger using the counting rules of `config.mode`.

    `marks` may add the `SPLIT_PAYMENT` flag column. `by_ticket` keeps the output partitioned by
    ticket, for a downstream join on that key.
    """
    sources.check(*LEDGER_SOURCES)
    defer_sku_join = not by_ticket and is_large_dimension(
        sources.sku, sources.ticket_line
    )
    items = ITEM_REFERENCE if defer_sku_join else ITEM_COLUMNS
    if config.is_corrected:
        columns = (*SALE_COLUMNS, *items, *MEASURES, *marks)
        postings = build_corrected_postings(sources, config, *columns, items=items)
    else:
        postings = add_offline_duplicates(
            build_deduplicated_postings(sources, config, *marks, items=items)
        )
    return sum_postings(postings, *marks, sources=sources if defer_sku_join else None)


def _item_grain(items: Sequence[str]) -> tuple[str, ...]:
    return ("ticket_id", *SALE_COLUMNS, *items, *POSTING_COLUMNS)


def build_line_combinations(
    sources: Sources, config: ReportConfig, items: Sequence[str] = ITEM_COLUMNS
) -> DataFrame:
    """Return one row per reported line, ticket channel, ticket payment and line tax rate.

    Joining the taxes would add a shuffle by line key. Instead, the tax rows are unioned with the
    lines, and a window collects their rates once the rows are co-located.
    """
    sources.check(*LEDGER_SOURCES)
    in_scope = get_lines_in_scope(sources, config)
    value_columns = (*MEASURES, "is_offline")
    if items != ITEM_REFERENCE:
        lines = resolve_items(in_scope, sources.sku, config)
        return _expand_line_combinations(
            lines, (*SALE_COLUMNS, *items, *value_columns), sources, config
        )
    lines = resolve_item_references(in_scope, sources.sku, config)
    sale_schema = lines.select(*SALE_COLUMNS, "sku_id", *value_columns).schema
    packed = _expand_line_combinations(
        lines.withColumn("sale", pack_columns(sale_schema)),
        ("sale", "item"),
        sources,
        config,
    )
    return unpack_columns(packed, "sale", sale_schema)


def _expand_line_combinations(
    lines: DataFrame, columns: Sequence[str], sources: Sources, config: ReportConfig
) -> DataFrame:
    line_struct = F.struct(*columns).alias("line")
    taxes = filter_not_null(get_reported_rates(sources.line_tax, config), "line_no")
    # A broadcast join would avoid this shuffle by ticket, but each later grouping would need one.
    combined = union_by_name([lines.select(*LINE_KEY, line_struct), taxes]).hint(
        "merge"
    )
    combined = _deduplicate_by_sort(
        attach_payments(attach_channels(combined, sources, config), sources)
    )

    line_window = Window.partitionBy(*LINE_KEY)
    # collect_set drops nulls, so use a struct to keep the null rate of a tax with no percentage.
    rates = F.collect_set(F.when(F.isnull("line"), F.struct("tax_rate"))).over(
        line_window
    )
    payments = F.collect_set(F.struct(*PAYMENT_COLUMNS)).over(line_window)
    return (
        combined.withColumns({"rates": rates, SPLIT_PAYMENT: F.size(payments) > 1})
        .filter(F.isnotnull("line"))
        .select(
            *LINE_KEY,
            "line.*",
            "channel",
            *PAYMENT_COLUMNS,
            F.inline_outer("rates"),
            SPLIT_PAYMENT,
        )
    )


def _deduplicate_by_sort(df: DataFrame) -> DataFrame:
    """Deduplicate by sorting, which needs no hash table and lets a line window reuse the order."""
    row_number = F.row_number().over(Window.partitionBy(*df.columns).orderBy(*LINE_KEY))
    return df.withColumn("copy", row_number).filter(F.col("copy") == 1).drop("copy")


def build_deduplicated_postings(
    sources: Sources,
    config: ReportConfig,
    *marks: str,
    items: Sequence[str] = ITEM_COLUMNS
) -> DataFrame:
    """The as-written postings, in which identical lines of a ticket count once.

    `is_offline` tells whether any of the lines behind a posting was an offline sale.
    """
    combinations = build_line_combinations(sources, config, items)
    return combinations.groupBy(*_item_grain(items), *MEASURES, *marks).agg(
        F.bool_or("is_offline").alias("is_offline")
    )


def add_offline_duplicates(postings: DataFrame) -> DataFrame:
    """Duplicate each offline posting per the as-written rules, flagging the copy with `is_echo`.

    The duplicate always has the in-store channel, and its country code and store name are swapped.
    """
    duplicate_flags = F.when(F.col("is_offline"), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    is_duplicate = F.col("is_echo")
    country = F.col("country_code")
    store_name = F.col("store_name")
    return postings.withColumn("is_echo", F.explode(duplicate_flags)).withColumns(
        {
            "channel": F.when(is_duplicate, INSTORE).otherwise(F.col("channel")),
            "country_code": F.when(is_duplicate, store_name).otherwise(country),
            "store_name": F.when(is_duplicate, country).otherwise(store_name),
        }
    )


def build_corrected_postings(
    sources: Sources,
    config: ReportConfig,
    *columns: str,
    items: Sequence[str] = ITEM_COLUMNS
) -> DataFrame:
    """Build the corrected postings: every line counts, and offline sales count only as in-store.

    Returns the line key, `POSTING_COLUMNS` and the requested line `columns`.
    """
    channel = F.when(F.col("is_offline"), INSTORE).otherwise(F.col("channel"))
    combinations = build_line_combinations(sources, config, items).withColumn(
        "channel", channel
    )
    return deduplicate_lines(combinations, *POSTING_COLUMNS, *columns)


def sum_postings(
    postings: DataFrame, *marks: str, sources: Sources | None = None
) -> DataFrame:
    """Aggregate postings into ledger rows. A measure that is null for a whole group stays null.

    Pass `sources` for the SKU lookup if the postings contain an `ITEM_REFERENCE`.
    """
    items = ITEM_COLUMNS if sources is None else ITEM_REFERENCE
    totals = [cast_measure(name, F.sum(name)).alias(name) for name in MEASURES]
    aggregated = postings.groupBy(*_item_grain(items), *marks).agg(*totals)
    enriched = (
        aggregated if sources is None else expand_item_references(aggregated, sources)
    )
    return with_derived_keys(enriched).select(*LEDGER_COLUMNS, *marks)


def without_payments(ledger: DataFrame, config: ReportConfig) -> DataFrame:
    """Return the ledger without its payment columns.

    A ticket with two payment types appears in the ledger twice. The as-written rules sum the
    copies, while the corrected rules deduplicate them. If the ledger has the `SPLIT_PAYMENT` flag,
    only the flagged rows are shuffled.
    """
    if SPLIT_PAYMENT not in ledger.columns:
        return _merge_payments(ledger, config)
    single_payment_rows = ledger.filter(~F.col(SPLIT_PAYMENT)).select(*DISPLAY_COLUMNS)
    return single_payment_rows.union(
        _merge_payments(ledger.filter(SPLIT_PAYMENT), config)
    )


def _merge_payments(ledger: DataFrame, config: ReportConfig) -> DataFrame:
    if config.is_corrected:
        return ledger.select(*DISPLAY_COLUMNS).distinct()
    keys = [name for name in DISPLAY_COLUMNS if name not in MEASURES]
    totals = [F.sum(name).alias(name) for name in MEASURES]
    return ledger.groupBy(*keys).agg(*totals).select(*DISPLAY_COLUMNS)


def build_display(ledger: DataFrame, config: ReportConfig) -> DataFrame:
    """Format the ledger for display: drop payment columns and render amounts as aligned strings."""
    formatted_amounts = {name: format_amount(F.col(name)) for name in AMOUNTS}
    return without_payments(ledger, config).withColumns(formatted_amounts)


def allocated_ledger(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Allocate each line evenly across its channels, payments and tax rates.

    The ledger repeats a line in full for each combination, so summing across them overstates
    sales. Here the allocated rows sum to the original line. Shares are equal because the sources
    have no amount per tender or delivery. The window size is bounded by the number of channel,
    tender type and formatted rate combinations.
    """
    measures = ("qty", "net", "gross")
    postings = build_corrected_postings(
        Sources.open(spark, source),
        config,
        "sale_date",
        "currency_code",
        "item_code",
        *measures,
    )
    share = 1 / F.count("*").over(Window.partitionBy(*LINE_KEY))
    return postings.withColumn("share", share).select(
        *LINE_KEY,
        *POSTING_COLUMNS,
        "sale_date",
        store_number().alias("store_number"),
        "currency_code",
        "item_code",
        "share",
        *(
            (F.col(name).cast("double") * F.col("share")).alias(name)
            for name in measures
        ),
    )
