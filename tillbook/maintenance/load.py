"""Load raw ticket lines and quarantine the invalid ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.predicates import true_condition_names
from tillbook.functions.tickets import has_store_number
from tillbook.operators.joins import union_by_name
from tillbook.sources import LINE_KEY, Source, Sources, Warehouse

ACCEPTED_TABLE = "accepted_lines"
QUARANTINE_TABLE = "quarantined_lines"

_LOOKUPS = ("sku", "store", "currency")


def validate_lines(sources: Sources) -> DataFrame:
    """Deduplicate lines, adding quarantine `reasons` (empty if valid) and a `copies` count."""
    lines = sources.ticket_line
    columns = lines.columns
    failure_conditions = {
        "no_time": F.isnull("ticket_ts"),
        "no_status": F.isnull("status"),
        "no_store_number": ~has_store_number(),
    }
    for name in _LOOKUPS:
        lookup = sources.table(name).select(
            f"{name}_id", F.lit(True).alias(f"known_{name}")
        )
        lines = lines.join(lookup, f"{name}_id", "left")
        failure_conditions[f"unknown_{name}"] = F.isnull(f"known_{name}")
    reasons = true_condition_names(failure_conditions).alias("reasons")
    return lines.groupBy(*columns, reasons).agg(F.count("*").alias("copies"))


def load_ticket_lines(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Write each distinct line to the accepted or quarantine table and return validation results.

    A missing source column or a type mismatch fails the load before anything is written.
    """
    validated = validate_lines(Sources.open(spark, source))
    is_valid = F.col("reasons") == ""
    tables = Warehouse(spark, warehouse).split(
        validated, is_valid, ACCEPTED_TABLE, QUARANTINE_TABLE
    )
    stored = union_by_name(table.publish() for table in tables)
    return stored.select(*LINE_KEY, is_valid.alias("accepted"), "reasons", "copies")
