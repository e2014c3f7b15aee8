"""The daily accounting journal, which counts every line exactly once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.measures import cast_money, sum_money
from tillbook.functions.tickets import store_number
from tillbook.operators.lines import deduplicate_lines
from tillbook.plans.lines import (
    apply_item_rules,
    get_lines_in_scope,
    get_reported_rates,
)
from tillbook.sources import LINE_KEY, Source, Sources, Warehouse, materialize

JOURNAL_TABLE = "sales_journal"
STORE_DAY_KEY = ("store_number", "currency_code", "sale_date")


def build_journal(sources: Sources, config: ReportConfig) -> DataFrame:
    """Return the non-zero `debit` or `credit` per store, currency, day, `account` and `detail`."""
    rates = (
        get_reported_rates(sources.line_tax, config)
        .groupBy(*LINE_KEY)
        .agg(_single_value_or_several("tax_rate"))
    )
    tenders = sources.tender.join(sources.tender_type, "tender_type_id")
    methods = tenders.groupBy("ticket_id").agg(
        _single_value_or_several("payment_method"), F.lit(True).alias("paid")
    )
    lines = get_lines_in_scope(sources, config).join(rates, list(LINE_KEY), "left")
    lines = apply_item_rules(lines, sources.sku, config).join(
        methods, "ticket_id", "left"
    )

    gross = F.col("gross")
    net = F.col("net")
    tax = F.col("tax")
    is_gift_card = F.col("family_id") == config.unit_price_family
    postings = {
        "takings": (
            F.when(F.col("paid"), F.col("payment_method")).otherwise("NONE"),
            gross,
        ),
        "revenue": (F.col("universe_label"), -net),
        "tax": (F.col("tax_rate"), -tax),
        "clearing": (
            F.when(is_gift_card, "GIFT_CARD").otherwise("DIFFERENCE"),
            net + tax - gross,
        ),
    }
    details = {f"{account}_detail": detail for account, (detail, _) in postings.items()}
    amounts = ("gross", "net", "tax")
    lines = lines.withColumns({**details, "store_number": store_number()})
    # Aggregate before posting, so that only the totals are exploded into four entries.
    totals = (
        deduplicate_lines(lines, *STORE_DAY_KEY, *details, *amounts)
        .groupBy(*STORE_DAY_KEY, *details)
        .agg(*(sum_money(name).alias(name) for name in amounts))
    )
    entries = [
        F.struct(
            F.lit(account).alias("account"),
            F.col(f"{account}_detail").alias("detail"),
            cast_money(amount).alias("amount"),
        )
        for account, (_, amount) in postings.items()
    ]
    balance = F.sum("amount")
    sides = {"debit": balance, "credit": -balance}
    return (
        totals.select(*STORE_DAY_KEY, F.inline(F.array(*entries)))
        .groupBy(*STORE_DAY_KEY, "account", "detail")
        .agg(
            *(
                cast_money(F.greatest(side, F.lit(0))).alias(name)
                for name, side in sides.items()
            )
        )
        .filter(F.col("debit") != F.col("credit"))
    )


def _single_value_or_several(column: str) -> Column:
    """Return the group's only distinct value (possibly null), or `SEVERAL` if values differ."""
    is_partly_null = F.count(column).between(1, F.count("*") - 1)
    has_multiple_values = (F.min(column) != F.max(column)) | is_partly_null
    return F.when(has_multiple_values, "SEVERAL").otherwise(F.min(column)).alias(column)


def check_balance(journal: DataFrame) -> None:
    """Raise `ArithmeticError` unless debits equal credits for every store, currency and day."""
    daily_balances = journal.groupBy(*STORE_DAY_KEY).agg(
        (F.sum("debit") - F.sum("credit")).alias("difference")
    )
    if unbalanced := daily_balances.filter(F.col("difference") != 0).first():
        raise ArithmeticError(f"the journal does not balance: {unbalanced.asDict()}")


def sales_journal(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    warehouse: str | None = None,
) -> DataFrame:
    """Write the daily journal: takings by method against revenue by universe and tax by rate.

    Includes unpaid and undelivered lines. Any difference between gross and net plus tax, such as
    gift card value, is posted to a clearing account. An unbalanced journal is not written.
    """
    journal = materialize(build_journal(Sources.open(spark, source), config))
    check_balance(journal)
    table = Warehouse(spark, warehouse).table(JOURNAL_TABLE)
    table.replace(journal)
    return table.publish()
