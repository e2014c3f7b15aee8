"""Store analytics: rankings, trading gaps, daily anomalies, hourly traffic and cashier exceptions.

Window functions here run over aggregates, with one row per store and day, week, hour or cashier.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.dates import iso_weekday, sale_date, week_start
from tillbook.functions.measures import sum_money, zero_if_null
from tillbook.functions.predicates import is_in_report_window, is_return
from tillbook.operators.grid import fill_missing_days, explode_values
from tillbook.operators.lines import (
    deduplicate_lines,
    filter_active_lines,
    filter_not_null,
)
from tillbook.sources import Source, Sources


def count_daily_tickets(lines: DataFrame) -> DataFrame:
    """Count distinct `tickets` per `store_id` and `sale_date`, omitting days without lines."""
    grouped = lines.groupBy("store_id", sale_date())
    return grouped.agg(F.count_distinct("ticket_id").alias("tickets"))


def weekly_store_ranking(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rank stores by net within each currency and ISO week, including the previous week's rank."""
    lines = Sources.open(spark, source).ticket_line
    lines = filter_active_lines(lines, config, "store_id", "currency_id", "ticket_ts")
    key_cols = ("currency_id", "week_start", "store_id")
    weekly_totals = (
        deduplicate_lines(
            lines.withColumn("week_start", week_start("ticket_ts")), *key_cols, "net"
        )
        .groupBy(*key_cols)
        .agg(sum_money("net").alias("net"))
    )
    rank_window = Window.partitionBy("currency_id", "week_start").orderBy(F.desc("net"))
    store_window = Window.partitionBy("currency_id", "store_id").orderBy("week_start")
    has_previous_week = F.lag("week_start").over(store_window) == F.date_sub(
        "week_start", 7
    )
    return weekly_totals.select(
        *key_cols,
        # An ISO week belongs to the year of its Thursday.
        F.year(F.date_add("week_start", 3)).alias("iso_year"),
        F.weekofyear("week_start").alias("iso_week"),
        "net",
        F.rank().over(rank_window).alias("store_rank"),
    ).withColumn(
        "previous_rank",
        F.when(has_previous_week, F.lag("store_rank").over(store_window)),
    )


def store_trading_gaps(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    min_days: int = 3,
) -> DataFrame:
    """Find each store's gaps of at least `min_days` days without sales in the report window.

    Gaps can indicate openings, refits or data feed outages, which all distort period comparisons.
    """
    lines = filter_active_lines(
        Sources.open(spark, source).ticket_line, config, "store_id"
    )
    days = (
        lines.filter(is_in_report_window(config))
        .select("store_id", sale_date())
        .distinct()
    )
    date_window = Window.partitionBy("store_id").orderBy("sale_date")
    day = F.col("sale_date")
    previous_day = F.col("previous")
    days = days.withColumns(
        {
            "previous": F.lag(day).over(date_window),
            "next": F.lead(day).over(date_window),
        }
    )
    gaps = F.array(
        F.when(
            previous_day.isNotNull(), _gap_struct(previous_day, day, "between")
        ).otherwise(
            _gap_struct(
                F.lit(config.start_date - timedelta(days=1)), day, "before_first_sale"
            )
        ),
        F.when(
            F.isnull("next"),
            _gap_struct(day, F.lit(config.run_date + timedelta(days=1)), "ongoing"),
        ),
    )
    return days.select("store_id", F.inline(gaps)).filter(
        F.col("idle_days") >= min_days
    )


def _gap_struct(start_exclusive: Column, end_exclusive: Column, kind: str) -> Column:
    return F.struct(
        F.date_add(start_exclusive, 1).alias("first_date"),
        F.date_sub(end_exclusive, 1).alias("last_date"),
        (F.datediff(end_exclusive, start_exclusive) - 1).alias("idle_days"),
        F.lit(kind).alias("kind"),
    )


def unusual_store_days(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    lookback_weeks: int = 8,
    threshold: float = 5.0,
) -> DataFrame:
    """Detect outliers in daily store ticket counts against the same weekday in previous weeks.

    The score is the deviation from those days' median, divided by their median absolute deviation
    (floored at one ticket). Days without sales count as 0, so sudden closures are detected too.
    """
    lines = filter_active_lines(
        Sources.open(spark, source).ticket_line, config, "store_id"
    )
    daily_tickets = count_daily_tickets(lines.filter(is_in_report_window(config)))
    date_window = Window.partitionBy("store_id").orderBy("sale_date")
    filled_days = fill_missing_days(
        daily_tickets, ["store_id"], ["tickets"], until=config.run_date
    )
    history = F.array(
        *(
            F.lag("tickets", 7 * week).over(date_window)
            for week in range(lookback_weeks, 0, -1)
        )
    )
    baseline = F.col("usual")
    return (
        filled_days.withColumn("history", history)
        .filter(F.col("history")[0].isNotNull())
        .withColumn("usual", _median(F.col("history"), lookback_weeks))
        .withColumn(
            "spread",
            _median(
                F.transform("history", lambda n: F.abs(n - baseline)), lookback_weeks
            ),
        )
        .withColumn(
            "score", (F.col("tickets") - baseline) / F.greatest("spread", F.lit(1))
        )
        .filter(F.abs("score") > threshold)
        .drop("history")
    )


def _median(values: Column, size: int) -> Column:
    sorted_values = F.sort_array(values)
    return (sorted_values[(size - 1) // 2] + sorted_values[size // 2]) / 2


def hourly_traffic(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count each store's checkout visits for all 168 hours of the week, for staff planning."""
    lines = filter_active_lines(
        Sources.open(spark, source).ticket_line, config, "store_id", "ticket_ts"
    )
    visits = (
        lines.filter(F.col("order_type") == config.offline_order_type)
        .groupBy("store_id", "ticket_id")
        .agg(F.min("ticket_ts").alias("visit_ts"))
    )
    profiles = (
        visits.groupBy(
            "store_id",
            _hour_of_week(iso_weekday("visit_ts"), F.hour("visit_ts")).alias("slot"),
        )
        .count()
        .groupBy("store_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "count"))).alias(
                "by_slot"
            ),
            F.sum("count").alias("visits"),
            F.max("count").alias("peak"),
        )
    )
    week_grid = explode_values(profiles, "iso_weekday", range(1, 8))
    week_grid = explode_values(week_grid, "hour_of_day", range(24))
    tickets = zero_if_null(
        F.col("by_slot")[_hour_of_week(F.col("iso_weekday"), F.col("hour_of_day"))]
    )
    return week_grid.select(
        "store_id",
        "iso_weekday",
        "hour_of_day",
        tickets.alias("tickets"),
        (tickets / F.col("visits")).alias("share"),
        (tickets == F.col("peak")).alias("is_peak"),
    )


def _hour_of_week(weekday: Column, hour: Column) -> Column:
    return weekday * 24 + hour


def cashier_exceptions(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    min_tickets: int = 20,
    peer_factor: int = 2,
) -> DataFrame:
    """Count each cashier's tickets with cancellations, returns and discounts, across all statuses.

    A cashier with at least `min_tickets` tickets is flagged if their cancellation rate exceeds
    `peer_factor` times that of the store's other cashiers.
    """
    lines = filter_not_null(
        Sources.open(spark, source).ticket_line, "store_id", "cashier_id"
    )
    conditions = {
        "canceled_tickets": F.col("status") == config.canceled_status,
        "return_tickets": is_return(),
        "discounted_tickets": F.col("discount") > 0,
    }
    cashiers = (
        lines.groupBy("store_id", "cashier_id", "ticket_id")
        .agg(
            *(
                F.bool_or(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        .groupBy("store_id", "cashier_id")
        .agg(
            F.count("*").alias("tickets"),
            *(F.count_if(name).alias(name) for name in conditions),
        )
    )
    store_window = Window.partitionBy("store_id")
    tickets = F.col("tickets")
    canceled = F.col("canceled_tickets")
    peer_tickets = F.sum(tickets).over(store_window) - tickets
    peer_canceled = F.sum(canceled).over(store_window) - canceled
    # Cross-multiply so that rounding errors cannot flag a rate exactly at the threshold.
    exceeds_peers = (
        canceled.cast("decimal(19,0)") * peer_tickets
        > peer_canceled.cast("decimal(19,0)") * tickets * peer_factor
    )
    return cashiers.withColumns(
        {
            "cancel_rate": canceled / tickets,
            "peer_cancel_rate": F.try_divide(peer_canceled, peer_tickets),
            "flagged": (tickets >= min_tickets) & exceeds_peers,
        }
    )
