"""Data quality checks for consistency within and across the source tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.dates import day_of, sale_date
from tillbook.functions.measures import cast_money, sum_units
from tillbook.functions.predicates import any_of, is_reported_tax
from tillbook.functions.tickets import store_number
from tillbook.operators.joins import join_summary, union_by_name
from tillbook.operators.lines import deduplicate_lines, filter_active_lines
from tillbook.sources import LINE_KEY, Source, Sources
from tillbook.sources.schemas import SCHEMAS

# Foreign keys the report relies on, as join key -> [(child table, parent table)].
FOREIGN_KEYS = {
    ("sku_id",): [("ticket_line", "sku")],
    ("store_id",): [("ticket_line", "store")],
    ("currency_id",): [("ticket_line", "currency")],
    ("sale_date",): [("ticket_line", "calendar")],
    ("ticket_id",): [
        ("ticket_line", "delivery"),
        ("ticket_line", "tender"),
        ("delivery", "ticket_line"),
        ("tender", "ticket_line"),
    ],
    LINE_KEY: [("line_tax", "ticket_line")],
    ("tender_type_id",): [("tender", "tender_type")],
}


def store_number_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find stores where the store number in the ticket id does not match the store table.

    The report filters on the store table's number but displays the one from the ticket id, so
    each mismatched number appears as an extra store.
    """
    sources = Sources.open(spark, source)
    return (
        sources.ticket_line.join(sources.store, "store_id")
        .withColumn("store_number", store_number())
        .filter(~F.equal_null("store_number", F.col("store_no").cast("string")))
        .groupBy("store_id", "store_number", "store_no")
        .agg(
            F.count_distinct("ticket_id").alias("tickets"),
            F.min(day_of("ticket_ts")).alias("first_date"),
            F.max(day_of("ticket_ts")).alias("last_date"),
        )
    )


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows with a null or orphaned key for each foreign key relationship."""
    sources = Sources.open(spark, source)
    tables = {name: sources.table(name) for name in SCHEMAS}
    tables["ticket_line"] = sources.ticket_line.select("*", sale_date())
    return union_by_name(
        _check_foreign_keys(tables, key, pairs) for key, pairs in FOREIGN_KEYS.items()
    )


def _check_foreign_keys(
    tables: Mapping[str, DataFrame],
    key_cols: Sequence[str],
    table_pairs: Sequence[tuple[str, str]],
) -> DataFrame:
    """Check all (child, parent) pairs on a join key using one aggregation of row counts per key."""
    names = sorted({name for pair in table_pairs for name in pair})
    keys = union_by_name(
        tables[name].select(*key_cols, F.lit(True).alias(name)) for name in names
    )
    rows_per_key = keys.groupBy(*key_cols).agg(
        *(F.count(name).alias(name) for name in names)
    )
    has_null_key = any_of(F.isnull(name) for name in key_cols)

    def build_metrics(child: str, parent: str) -> Column:
        child_rows = F.col(child)
        is_orphan = ~has_null_key & (child_rows > 0) & (F.col(parent) == 0)
        return F.struct(
            F.lit(child).alias("child_table"),
            F.lit(parent).alias("parent_table"),
            sum_units(child_rows).alias("child_rows"),
            sum_units(F.when(has_null_key, child_rows)).alias("null_rows"),
            sum_units(F.when(is_orphan, child_rows)).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )

    metrics = rows_per_key.agg(
        F.array(*(build_metrics(*pair) for pair in table_pairs)).alias("findings")
    )
    return metrics.select(F.inline("findings"))


def line_amount_audit(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find lines whose amounts do not reconcile with each other, the unit price or the tax rates.

    `sum` checks that gross = net + tax, and `price` that gross = qty * unit_price - discount.
    `rate` checks that the tax matches the line's tax rates to within one cent. A check is skipped
    if any of its inputs is null.
    """
    sources = Sources.open(spark, source)
    tax_rates = (
        sources.line_tax.filter(is_reported_tax(config))
        .groupBy(*LINE_KEY)
        .agg(F.sum_distinct("tax_pct").alias("total_pct"))
    )
    lines = join_summary(
        filter_active_lines(sources.ticket_line, config), tax_rates, LINE_KEY, "left"
    )

    net = F.col("net")
    tax = F.col("tax")
    gross = F.col("gross")
    checks = F.array(
        _amount_check_struct("sum", gross, net + tax),
        _amount_check_struct(
            "price", gross, F.col("qty") * F.col("unit_price") - F.col("discount")
        ),
        _amount_check_struct(
            "rate", tax, F.round(net * F.col("total_pct")) / 100, allowed_cents=1
        ),
    )
    difference = cast_money(F.col("actual") - F.col("expected"))
    failed_checks = lines.select(*LINE_KEY, F.inline(checks)).filter(
        F.abs(difference) * 100 > F.col("allowed_cents")
    )
    return deduplicate_lines(
        failed_checks,
        "check_name",
        "actual",
        "expected",
        difference.alias("difference"),
    )


def _amount_check_struct(
    name: str, actual: Column, expected: Column, allowed_cents: int = 0
) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        cast_money(actual).alias("actual"),
        cast_money(expected).alias("expected"),
        F.lit(allowed_cents).alias("allowed_cents"),
    )
