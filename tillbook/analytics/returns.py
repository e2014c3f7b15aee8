"""Item-level tracking of sales and returns by RFID tag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.dates import day_of
from tillbook.functions.predicates import is_return, is_sale, is_tagged
from tillbook.operators.components import find_connected_components, build_star_edges
from tillbook.operators.joins import join_summary
from tillbook.operators.lines import (
    TAG_HISTORY_ORDER,
    deduplicate_lines,
    filter_active_lines,
    filter_tag_movements,
)
from tillbook.operators.ordered import last_non_null, with_running_aggregates
from tillbook.sources import LINE_KEY, Source, Sources, materialize


def return_matching(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Match each return of a tagged item to its most recent prior sale.

    The outcome is `matched`, `no_sale`, or `repeat` if the item was already returned. Most items
    are never returned, so only the lines of tags with a return are sorted.
    """
    movements = filter_tag_movements(Sources.open(spark, source).ticket_line, config)
    returned_tags = movements.filter(is_return()).select("rfid").distinct()
    movements = join_summary(movements, returned_tags, ["rfid"], "left_semi")
    history = with_running_aggregates(
        deduplicate_lines(movements, "rfid", "ticket_ts", "line_type", "store_id"),
        ["rfid"],
        TAG_HISTORY_ORDER,
        sale=last_non_null(
            F.when(is_sale(), F.struct(*LINE_KEY, "ticket_ts", "store_id"))
        ),
        follows_sale=last_non_null(is_sale()),
    )
    outcome = (
        F.when(F.isnull("sale"), "no_sale")
        .when(F.col("follows_sale"), "matched")
        .otherwise("repeat")
    )
    return history.filter(is_return()).select(
        *LINE_KEY,
        "rfid",
        F.col("sale.ticket_id").alias("sale_ticket_id"),
        F.col("sale.line_no").alias("sale_line_no"),
        F.datediff(day_of("ticket_ts"), day_of("sale.ticket_ts")).alias("days_held"),
        (F.col("store_id") != F.col("sale.store_id")).alias("other_store"),
        outcome.alias("outcome"),
    )


def exchange_chains(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Group tickets connected by shared RFID tags into chains to detect serial exchanges.

    Each chain is identified by its lowest ticket id. Tickets that share no tag are excluded.
    """
    tagged_lines = filter_active_lines(
        Sources.open(spark, source).ticket_line, config
    ).filter(is_tagged())
    edges = materialize(build_star_edges(tagged_lines, "ticket_id", "rfid"))
    members = find_connected_components(edges.select("ticket_id", "hub")).toDF(
        "ticket_id", "label"
    )
    # Each shared tag has exactly one hub, so counting tags per hub avoids double counting.
    edges_by_hub = edges.groupBy(F.col("hub").alias("ticket_id"))
    chains = (
        members.join(
            edges_by_hub.agg(F.count_distinct("rfid").alias("tags")),
            "ticket_id",
            "left",
        )
        .groupBy("label")
        .agg(
            F.min("ticket_id").alias("chain_id"),
            F.count("*").alias("chain_tickets"),
            F.sum("tags").alias("chain_tags"),
        )
    )
    return join_summary(members, chains, ["label"]).drop("label")
