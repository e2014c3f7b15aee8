"""Archive each ticket as a nested JSON receipt."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.measures import cast_money, zero_if_null
from tillbook.operators.joins import union_by_name
from tillbook.sources import FACTS, LINE_KEY, Source, Sources, Warehouse

ARCHIVE_TABLE = "receipt_archive"


def nest_receipts(sources: Sources) -> DataFrame:
    """Nest `lines` (with `taxes`), `loose_taxes`, `tenders` and `deliveries` per `ticket_id`.

    `loose_taxes` holds tax rows with no matching line. Only lines are deduplicated. The facts are
    unioned and shuffled once, avoiding join fan-out. Each receipt must fit in one task's memory.
    """
    sources.check(*FACTS)

    def pack_as_struct(name: str) -> DataFrame:
        fact = sources.table(name)
        key_columns = [column for column in LINE_KEY if column in fact.columns]
        return fact.select(
            *key_columns, F.struct(*fact.drop("ticket_id").columns).alias(name)
        )

    def merge_arrays(array_column: Column | str) -> Column:
        return F.sort_array(F.flatten(F.collect_list(array_column)))

    by_line = (
        union_by_name(map(pack_as_struct, FACTS))
        .repartition("ticket_id")
        .groupBy(*LINE_KEY)
        .agg(
            F.any_value("ticket_line", True).alias("line"),
            *(
                F.collect_list(name).alias(name)
                for name in ("line_tax", "tender", "delivery")
            ),
        )
    )
    line = F.col("line").withField("taxes", F.sort_array("line_tax"))
    return by_line.groupBy("ticket_id").agg(
        F.sort_array(F.collect_list(line)).alias("lines"),
        merge_arrays(F.when(F.isnull("line"), F.col("line_tax"))).alias("loose_taxes"),
        merge_arrays("tender").alias("tenders"),
        merge_arrays("delivery").alias("deliveries"),
    )


def summarize_receipts(receipts: DataFrame) -> DataFrame:
    """Return each receipt's entry counts, total gross, first sale time and last load time."""
    entry_arrays = {
        "lines": F.col("lines"),
        "line_taxes": F.flatten("lines.taxes"),
        **{name: F.col(name) for name in ("loose_taxes", "tenders", "deliveries")},
    }
    gross = F.aggregate(
        "lines.gross",
        cast_money(F.lit(0)),
        lambda total, amount: cast_money(total + zero_if_null(amount)),
    )
    load_timestamps = F.concat(
        *(entries["loaded_ts"] for entries in entry_arrays.values())
    )
    return receipts.select(
        "ticket_id",
        *(
            F.size(entries).cast("bigint").alias(name)
            for name, entries in entry_arrays.items()
        ),
        gross.alias("gross"),
        F.array_min("lines.ticket_ts").alias("first_ticket_ts"),
        F.array_max(load_timestamps).alias("last_loaded_ts"),
    )


def receipt_archive(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Archive each ticket as a JSON document, then read back and summarize the receipts.

    Tickets of any status or date are included, even those without lines. Every source column
    round-trips unchanged. Any previous archive in the `receipt_archive` directory is replaced.

    JSON repeats every field name in every entry, so the files are compressed unless `compression`
    is "none".
    """
    receipts = nest_receipts(Sources.open(spark, source))
    archive = Warehouse(spark, warehouse).export(
        ARCHIVE_TABLE, receipts, "json", compression=compression
    )
    return summarize_receipts(archive)
