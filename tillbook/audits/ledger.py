"""Audits for turnover that the ledger drops or overcounts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions import predicates
from tillbook.functions.measures import MEASURES, cast_money, sum_money, sum_units
from tillbook.operators.joins import join_summary, union_by_name
from tillbook.operators.lines import deduplicate_lines
from tillbook.plans.lines import (
    ITEM_COLUMNS,
    SALE_COLUMNS,
    channels_by_ticket,
    payments_by_ticket,
    build_reported_lines,
    with_derived_keys,
)
from tillbook.sources import LINE_KEY, Source, Sources

# The as-written ledger deduplicates a ticket's lines on these columns.
_LINE_CONTENT_COLUMNS = (*SALE_COLUMNS, *ITEM_COLUMNS, *MEASURES, "tax_rate")


def ledger_drop_funnel(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Classify each line by the first check that excludes it from the ledger, or as `kept`.

    Returns the number of lines and their booked gross per store, currency and outcome.
    """
    sources = Sources.open(spark, source)
    known_tenders = sources.tender.join(
        sources.tender_type, "tender_type_id", "left_semi"
    )
    matches = union_by_name(
        [
            _add_match_flag(sources.delivery, "delivery"),
            _add_match_flag(known_tenders, "payment"),
        ]
    )
    ticket_flags = matches.groupBy("ticket_id").agg(
        F.bool_or("has_delivery").alias("has_delivery"),
        F.bool_or("has_payment").alias("has_payment"),
    )
    lines = (
        sources.ticket_line.join(sources.store, "store_id", "left")
        .join(_add_match_flag(sources.currency, "currency"), "currency_id", "left")
        .join(_add_match_flag(sources.sku, "sku"), "sku_id", "left")
    )
    lines = join_summary(lines, ticket_flags, ["ticket_id"], "left")

    checks = {
        "status": predicates.is_not_canceled(config),
        "date": predicates.is_in_report_window(config),
        "store": predicates.is_reported_store(config),
        **{
            name: F.col(f"has_{name}")
            for name in ("currency", "sku", "delivery", "payment")
        },
    }
    failures = [
        F.when(~passed.eqNullSafe(True), name) for name, passed in checks.items()
    ]
    outcome = F.coalesce(*failures, F.lit("kept")).alias("outcome")
    return (
        deduplicate_lines(lines, "store_id", "currency_id", outcome, "gross")
        .groupBy("store_id", "currency_id", "outcome")
        .agg(F.count("*").alias("lines"), sum_money("gross").alias("gross"))
    )


def _add_match_flag(df: DataFrame, name: str) -> DataFrame:
    return df.withColumn(f"has_{name}", F.lit(True))


def ledger_overcount_bridge(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Reconcile gross counted once per line to the as-written ledger's gross, by cause.

    Per month, store and currency, the steps add the fan-out from tax rates, payments and channels
    (giving the corrected ledger), and finally the offline duplicates minus the collapsed lines.
    Each step is computed as a weight on the line, so neither ledger has to be built.
    """
    sources = Sources.open(spark, source)
    channels_and_payments = union_by_name(
        [
            channels_by_ticket(sources.delivery, config),
            payments_by_ticket(sources.tender, sources.tender_type),
        ]
    )
    num_channels = F.col("channels")
    num_payments = F.col("payments")
    tickets = (
        channels_and_payments.groupBy("ticket_id")
        .agg(
            F.count("delivery_rows").alias("channels"),
            F.count("tender_rows").alias("payments"),
        )
        .filter((num_channels > 0) & (num_payments > 0))
    )
    lines = join_summary(build_reported_lines(sources, config), tickets, ["ticket_id"])
    rate_no = F.row_number().over(Window.partitionBy(*LINE_KEY).orderBy("tax_rate"))
    line_groups = (
        deduplicate_lines(
            lines, *_LINE_CONTENT_COLUMNS, "is_offline", "channels", "payments"
        )
        .withColumn("rate_no", rate_no)
        .groupBy("ticket_id", *_LINE_CONTENT_COLUMNS, "channels", "payments")
        .agg(
            F.count("*").alias("rated"),
            F.count_if(F.col("rate_no") == 1).alias("lines"),
            F.count_if("is_offline").alias("offline"),
        )
    )

    num_rows = F.col("rated")
    num_offline = F.col("offline")
    weights = {
        "gross_once": F.col("lines"),
        "gross_by_rate": num_rows,
        "gross_by_payment": num_rows * num_payments,
        "gross_corrected": (num_offline + (num_rows - num_offline) * num_channels)
        * num_payments,
        "gross_as_written": F.when(num_offline > 0, 2).otherwise(1)
        * num_channels
        * num_payments,
    }
    totals = [
        sum_money(F.col("gross") * weight).alias(name)
        for name, weight in weights.items()
    ]
    return (
        with_derived_keys(line_groups)
        .groupBy("year", "month", "store_number", "currency_code")
        .agg(*totals)
        .withColumn(
            "overcount", cast_money(F.col("gross_as_written") - F.col("gross_once"))
        )
    )


def collapsed_lines_audit(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find the ticket lines the as-written ledger deduplicates, and the quantity and gross lost."""
    lines = build_reported_lines(Sources.open(spark, source), config)
    num_duplicates = F.col("lines") - 1
    return (
        deduplicate_lines(lines, *_LINE_CONTENT_COLUMNS)
        .groupBy("ticket_id", *_LINE_CONTENT_COLUMNS)
        .agg(F.min("line_no").alias("first_line_no"), F.count("*").alias("lines"))
        .filter(num_duplicates > 0)
        .select(
            "ticket_id",
            "first_line_no",
            "tax_rate",
            "item_code",
            "lines",
            (F.col("qty") * num_duplicates).alias("lost_qty"),
            cast_money(F.col("gross") * num_duplicates).alias("lost_gross"),
        )
    )


def ticket_fanout_audit(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find tickets that fan out in a naive join of the four fact tables, and by what factor.

    The join cardinality is computed from row counts. If it overflows a 64-bit integer,
    `combined_rows` is null but `fanout` is still populated.
    """
    sources = Sources.open(spark, source)
    taxes = sources.line_tax.filter(predicates.is_reported_tax(config))
    num_line_rows = F.count("has_line")
    num_tax_rows = F.greatest(F.count("has_tax"), F.lit(1))
    lines = (
        union_by_name(
            [
                _add_match_flag(sources.ticket_line, "line"),
                _add_match_flag(taxes, "tax"),
            ]
        )
        .groupBy(*LINE_KEY)
        .agg((num_line_rows * num_tax_rows).alias("taxed_rows"))
        .filter(F.col("taxed_rows") > 0)
    )
    facts = union_by_name(
        [
            lines,
            _add_match_flag(sources.delivery, "delivery"),
            _add_match_flag(sources.tender, "tender"),
        ]
    )
    tickets = facts.groupBy("ticket_id").agg(
        F.count("taxed_rows").alias("lines"),
        sum_units("taxed_rows").alias("taxed_rows"),
        F.count("has_delivery").alias("delivery_rows"),
        F.count("has_tender").alias("tender_rows"),
    )
    combined_rows = F.try_multiply(
        F.try_multiply("taxed_rows", "delivery_rows"), "tender_rows"
    )
    join_size = (
        F.col("taxed_rows").cast("double")
        * F.col("delivery_rows")
        * F.col("tender_rows")
    )
    metrics = {
        "combined_rows": combined_rows,
        "fanout": F.try_divide(join_size, "lines"),
    }
    return tickets.filter(join_size > F.col("lines")).withColumns(metrics)
