"""Predict the probability that a sold item is returned."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.dates import day_of, period_number, seconds_between
from tillbook.functions.measures import zero_if_null
from tillbook.functions.predicates import is_online, is_return, is_sale
from tillbook.models.classifier import Classifier
from tillbook.operators.grid import explode_values
from tillbook.operators.joins import join_summary
from tillbook.operators.lines import deduplicate_lines, filter_tag_movements
from tillbook.sources import LINE_KEY, Source, Sources


def mark_returned(
    sales: DataFrame, returns: DataFrame, return_window: timedelta
) -> DataFrame:
    """Add `returned`: whether the tag was returned strictly after the sale, within `return_window`.

    Timestamps are bucketed into periods of that length. A qualifying return exists if and only if
    the tag's last return in the sale's period or its first in the next period qualifies. Each sale
    therefore joins to at most one summary row, however often its tag was used.
    """
    window_seconds = int(return_window.total_seconds())
    sale_ts = F.col("ticket_ts")
    is_next_period = F.col("ahead") == 1
    period = period_number(sale_ts, window_seconds)
    return_summary = (
        explode_values(returns, "ahead", (0, 1))
        .groupBy("rfid", (period - F.col("ahead")).alias("period"))
        .agg(
            F.max(F.when(~is_next_period, F.col("ticket_ts"))).alias("last_return"),
            F.min(F.when(is_next_period, F.col("ticket_ts"))).alias("next_return"),
        )
    )
    is_returned = (F.col("last_return") > sale_ts) | (
        seconds_between(sale_ts, F.col("next_return")) <= window_seconds
    )
    joined = join_summary(
        sales.withColumn("period", period), return_summary, ["rfid", "period"], "left"
    )
    return joined.select(*sales.columns, is_returned.eqNullSafe(True).alias("returned"))


def return_propensity(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    score_from: date = date(2022, 10, 1),
    days: int = 30,
) -> DataFrame:
    """Score each tagged sale's probability of a return within `days`, with the actual outcome.

    The features are product family, order channel and discount depth. The model is trained only
    on sales whose return window had closed by `score_from`, and scores sales from that date on.
    """
    sources = Sources.open(spark, source)
    return_window = timedelta(days=days)
    movements = filter_tag_movements(sources.ticket_line, config)

    def build_labeled_sales(lines: DataFrame) -> DataFrame:
        labeled = mark_returned(
            lines.filter(is_sale()), lines.filter(is_return()), return_window
        )
        return deduplicate_lines(
            labeled.join(sources.sku, "sku_id", "left"),
            *(
                "sku_id",
                "ticket_ts",
                "family_id",
                "order_type",
                "gross",
                "discount",
                "returned",
            ),
        )

    day = day_of("ticket_ts")
    discount = zero_if_null("discount")
    features = {
        "family": F.col("family_id"),
        "online": is_online(),
        "depth": F.round(F.try_divide(discount, F.col("gross") + discount), 1),
    }
    train_df = build_labeled_sales(movements.filter(day < score_from)).filter(
        day < score_from - return_window
    )
    classifier = Classifier.fit(train_df, features, F.col("returned"))
    scored = classifier.score(
        build_labeled_sales(movements.filter(day >= score_from)), "probability"
    )
    return scored.select(*LINE_KEY, "returned", "probability")
