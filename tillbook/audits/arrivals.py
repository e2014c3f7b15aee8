"""Audits for late-arriving and missing tickets."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import day_of, sale_month, seconds_between
from tillbook.functions.measures import integer_divide
from tillbook.functions.tickets import has_serial, serial, till
from tillbook.operators.joins import union_by_name
from tillbook.operators.lines import filter_not_null
from tillbook.operators.ordered import (
    last_non_null,
    with_running_aggregates,
    values_at_ranks,
)
from tillbook.sources import Source, Sources


def ticket_sequence_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps in each till's serial numbers, which can indicate missing tickets."""
    lines = Sources.open(spark, source).ticket_line.filter(has_serial())
    serials = lines.select(till().alias("till"), serial().alias("serial")).distinct()
    current = F.col("serial")
    previous = F.col("previous")
    return (
        with_running_aggregates(
            serials, ["till"], ["serial"], previous=last_non_null(current)
        )
        .filter(current > previous + 1)
        .select(
            "till",
            (previous + 1).alias("first_missing"),
            (current - 1).alias("last_missing"),
            (current - previous - 1).alias("missing"),
        )
    )


def ticket_completion_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the latency from a sale to the load of its ticket's last row, per store and month.

    This indicates how long to wait before a day's report is complete. A ticket's store and
    timestamp come from its first line. The median and the 95th percentile are exact.
    """
    sources = Sources.open(spark, source)
    other_facts = [
        sources.table(name).select("ticket_id", "loaded_ts")
        for name in ("delivery", "tender", "line_tax")
    ]
    tickets = (
        union_by_name([sources.ticket_line, *other_facts])
        .groupBy("ticket_id")
        .agg(
            F.min_by("store_id", "line_no").alias("store_id"),
            F.min_by("ticket_ts", "line_no").alias("ticket_ts"),
            F.max("loaded_ts").alias("complete_ts"),
        )
    )
    delay = F.floor(seconds_between(F.col("ticket_ts"), F.col("complete_ts"))).cast(
        "bigint"
    )
    delay_histogram = (
        filter_not_null(tickets, "ticket_ts")
        .groupBy("store_id", sale_month(), delay.alias("seconds"))
        .agg(
            F.count("*").alias("tickets"),
            F.count_if(day_of("complete_ts") > day_of("ticket_ts")).alias(
                "late_tickets"
            ),
        )
    )
    return values_at_ranks(
        delay_histogram,
        group=["store_id", "sale_month"],
        value="seconds",
        count="tickets",
        ranks={
            "median_seconds": _percentile_rank(50),
            "p95_seconds": _percentile_rank(95),
            "max_seconds": _percentile_rank(100),
        },
        totals=[F.sum(name).alias(name) for name in ("tickets", "late_tickets")],
    )


def _percentile_rank(percentile: int) -> Callable[[Column], Column]:
    return lambda row_count: integer_divide(row_count * percentile + 99, F.lit(100))
