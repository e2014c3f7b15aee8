"""Deterministic ticket sampling that an auditor can reproduce without Spark."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.operators.joins import join_null_safe
from tillbook.sources import Source, Sources, materialize


def audit_ticket_sample(
    spark: SparkSession, source: Source, per_stratum: int = 5
) -> DataFrame:
    """Sample tickets stratified by store and month, taking the ids with the lowest SHA-256 hashes.

    Tickets of any status are eligible, and take their store and month from their first line. The
    weight is the inverse of the stratum's sampling rate, so weights sum to the total ticket count.
    """
    stratum_cols = ("store_id", "sale_month")
    tickets = materialize(
        Sources.open(spark, source)
        .ticket_line.groupBy("ticket_id")
        .agg(
            F.min_by("store_id", "line_no").alias("store_id"),
            month_start(F.min_by("ticket_ts", "line_no")).alias("sale_month"),
            F.count_distinct("line_no").alias("lines"),
        )
    )
    hash_window = Window.partitionBy(*stratum_cols).orderBy(F.sha2("ticket_id", 256))
    ranked = tickets.withColumn("draw_no", F.row_number().over(hash_window))
    sizes = tickets.groupBy(*stratum_cols).agg(F.count("*").alias("stratum_tickets"))
    weight = F.col("stratum_tickets") / F.least("stratum_tickets", F.lit(per_stratum))
    return join_null_safe(
        ranked.filter(F.col("draw_no") <= per_stratum), sizes, stratum_cols
    ).select(
        "ticket_id",
        *stratum_cols,
        "draw_no",
        "lines",
        "stratum_tickets",
        weight.alias("weight")
    )
