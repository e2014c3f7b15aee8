"""Period-over-period revenue comparisons based on the calendar's comparable dates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.dates import month_start, sale_date
from tillbook.functions.measures import (
    cast_money,
    divide_to_cents,
    growth,
    sum_money,
    sum_units,
)
from tillbook.functions.predicates import is_year_to_date
from tillbook.operators.grid import cross_join_axes
from tillbook.operators.history import build_week_filter, get_week_starts
from tillbook.operators.joins import union_by_name
from tillbook.operators.lines import (
    deduplicate_lines,
    filter_active_lines,
    filter_sale_lines,
)
from tillbook.operators.periods import (
    assign_to_days,
    assign_to_report_days,
    comparable,
    current,
    build_day_roles,
    is_in_compared_date_ranges,
    get_report_days,
)
from tillbook.sources import Source, Sources, materialize


def daily_totals(lines: DataFrame) -> DataFrame:
    """Deduplicate lines and sum `qty` and `net` per store, currency and `sale_date`."""
    return (
        deduplicate_lines(lines, "store_id", "currency_id", sale_date(), "qty", "net")
        .groupBy("store_id", "currency_id", "sale_date")
        .agg(sum_units("qty").alias("qty"), sum_money("net").alias("net"))
    )


def like_for_like_growth(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute monthly growth per store, using only day pairs where it traded on both days.

    Openings and closures therefore reduce the pair count instead of showing as growth or decline.
    """
    sources = Sources.open(spark, source)
    lines = filter_active_lines(
        sources.ticket_line, config, "store_id", "currency_id", "ticket_ts"
    )
    current_net = F.col("net_n")
    prior_net = F.col("net_n_1")
    day_pairs = (
        assign_to_days(daily_totals(lines), build_day_roles(sources.calendar))
        .groupBy("store_id", "currency_id", "sale_date")
        .agg(
            F.sum(current("net")).alias("net_n"),
            F.sum(comparable("net")).alias("net_n_1"),
        )
        .filter(current_net.isNotNull() & prior_net.isNotNull())
    )
    return (
        day_pairs.groupBy(
            "store_id", "currency_id", month_start("sale_date").alias("sale_month")
        )
        .agg(
            F.count("*").alias("day_pairs"),
            sum_money(current_net).alias("net_n"),
            sum_money(prior_net).alias("net_n_1"),
        )
        .withColumn("growth", growth(current_net, prior_net))
    )


def year_to_date_running(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute daily, month-to-date and year-to-date net for the current and comparable periods.

    Every store, currency and universe combination with any sales history gets a row for each
    report day, including days without sales.
    """
    sources = Sources.open(spark, source)
    series_cols = ("store_id", "currency_id", "universe_label")
    lines = filter_active_lines(sources.ticket_line, config)
    sold_skus = (
        lines.select("store_id", "currency_id", "sku_id")
        .distinct()
        .join(sources.sku, "sku_id")
    )
    days = get_report_days(sources.calendar, config).select("sale_date")
    date_spine = cross_join_axes(sold_skus.select(*series_cols).distinct(), days)

    period_lines = lines.filter(is_in_compared_date_ranges(sources.calendar, config))
    period_lines = deduplicate_lines(
        period_lines.join(sources.sku, "sku_id"),
        "sku_id",
        *series_cols,
        sale_date(),
        "net",
    )
    daily = (
        union_by_name(
            [date_spine, assign_to_report_days(period_lines, sources.calendar, config)]
        )
        .groupBy(*series_cols, "sale_date")
        .agg(
            sum_money(current("net")).alias("net_n"),
            sum_money(comparable("net")).alias("net_n_1"),
        )
    )
    windows = {
        "mtd": Window.partitionBy(*series_cols, F.month("sale_date")).orderBy(
            "sale_date"
        ),
        "ytd": Window.partitionBy(*series_cols).orderBy("sale_date"),
    }
    return daily.withColumns(
        {
            f"{prefix}_{period}": cast_money(F.sum(f"net_{period}").over(window))
            for prefix, window in windows.items()
            for period in ("n", "n_1")
        }
    )


def price_volume_bridge(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Split each family's year-to-date change in net into volume, price, new and lost SKU effects.

    A SKU's volume effect is its change in units at the prior period's average price, and its
    price effect is the remainder of its change in net. The prior net plus the four effects
    equals the current net exactly.
    """
    sources = Sources.open(spark, source)
    lines = filter_sale_lines(sources.ticket_line, config, "net").filter(
        (F.col("qty") > 0) & is_in_compared_date_ranges(sources.calendar, config)
    )
    prior_days = get_report_days(sources.calendar, config).select(
        F.col("comparable_date").alias("sale_date"), F.lit(True).alias("is_earlier")
    )
    period_filters = {
        "n": is_year_to_date(F.col("sale_date"), config),
        "n_1": F.col("is_earlier"),
    }
    agg_exprs = [
        F.sum(F.when(condition, F.col(name))).alias(f"{name}_{period}")
        for name in ("qty", "net")
        for period, condition in period_filters.items()
    ]
    sku_totals = (
        deduplicate_lines(lines, "currency_id", "sku_id", sale_date(), "qty", "net")
        .join(F.broadcast(prior_days.distinct()), "sale_date", "left")
        .filter(period_filters["n"] | period_filters["n_1"])
        .groupBy("currency_id", "sku_id")
        .agg(*agg_exprs)
    )

    current_net = F.col("net_n")
    prior_net = F.col("net_n_1")
    volume_effect = divide_to_cents(
        (F.col("qty_n") - F.col("qty_n_1")) * prior_net, F.col("qty_n_1")
    )
    bridge_exprs = {
        "net_n_1": prior_net,
        "volume_effect": volume_effect,
        "price_effect": current_net - prior_net - volume_effect,
        "new_effect": F.when(prior_net.isNull(), current_net),
        "lost_effect": F.when(current_net.isNull(), -prior_net),
        "net_n": current_net,
    }
    return (
        sku_totals.join(sources.sku, "sku_id")
        .groupBy("currency_id", "family_id")
        .agg(*(sum_money(expr).alias(name) for name, expr in bridge_exprs.items()))
    )


def build_comparable_chains(calendar: DataFrame, config: ReportConfig) -> DataFrame:
    """Map each year-to-date `sale_date` to every `compared_date` reachable in `steps_back` steps.

    Uses pointer jumping, doubling the jump length on each iteration. Only links to an earlier
    date are followed, which guarantees termination.
    """
    chains = get_report_days(calendar, config).select(
        "sale_date",
        F.lit(0).alias("steps_back"),
        F.col("sale_date").alias("compared_date"),
    )
    jumps = calendar.filter(F.col("comparable_date") < F.col("sale_date"))
    jumps = jumps.toDF("compared_date", "target")
    jump_length = 1
    while not jumps.isEmpty():
        extended = chains.join(jumps, "compared_date").select(
            "sale_date", F.col("steps_back") + jump_length, "target"
        )
        chains = materialize(chains.union(extended))
        doubled = jumps.join(jumps.toDF("target", "next"), "target").select(
            "compared_date", "next"
        )
        jumps = materialize(doubled.toDF("compared_date", "target"))
        jump_length = jump_length * 2
    return chains


def multi_year_comparables(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return daily store totals for the year to date, N-1, N-2 and all earlier trading periods."""
    sources = Sources.open(spark, source)
    chains = build_comparable_chains(sources.calendar, config)
    week_filter = build_week_filter(
        "ticket_ts", get_week_starts(chains, "compared_date")
    )
    daily = daily_totals(
        filter_active_lines(sources.ticket_line, config).filter(week_filter)
    )
    return (
        daily.withColumnRenamed("sale_date", "compared_date")
        .join(chains, "compared_date")
        .select(
            "sale_date",
            "steps_back",
            "store_id",
            "currency_id",
            "compared_date",
            "qty",
            "net",
        )
    )
