"""Build the year-to-date spine and compare each cell (spine row) with its comparable date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.config import INSTORE, OUTSTORE, ReportConfig
from tillbook.functions.dates import date_parts
from tillbook.functions.measures import MEASURES, cast_measure, zero_if_null
from tillbook.functions.predicates import is_nonzero
from tillbook.operators.grid import cross_join_axes, explode_values
from tillbook.operators.joins import join_null_safe
from tillbook.operators.periods import (
    assign_to_report_days,
    comparable,
    current,
    is_in_compared_months,
    get_report_days,
)
from tillbook.sources import materialize

STORE_IDENTITY = ("country_code", "store_name", "store_number")
STORE_COLUMNS = (*STORE_IDENTITY, "currency_code")

SPINE_COLUMNS = (
    "year",
    "month",
    "week",
    *STORE_COLUMNS,
    "channel",
    "universe_label",
    "payment_method",
    "sale_date",
    "comparable_date",
)
SPINE_ORDER = (
    "sale_date",
    "comparable_date",
    "country_code",
    "store_number",
    "store_name",
    "currency_code",
    "channel",
)
CELL_KEY = (
    "country_code",
    "currency_code",
    "store_name",
    "store_number",
    "channel",
    "sale_date",
    "payment_method",
    "universe_label",
)


def get_observed_stores(ledger: DataFrame) -> DataFrame:
    """Return the distinct store and currency combinations in the ledger."""
    return ledger.select(*STORE_COLUMNS).distinct()


def get_observed_values(ledger: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a ledger column, including null."""
    return ledger.select(column).distinct()


def explode_channels(stores: DataFrame) -> DataFrame:
    return explode_values(stores, "channel", (INSTORE, OUTSTORE))


def build_spine(
    ledger: DataFrame, calendar: DataFrame, config: ReportConfig
) -> DataFrame:
    """Build one row per year-to-date day, store, channel, payment method and product universe.

    Stores, payment methods and universes come from a single scan of the full ledger history.
    """
    dimension_values = materialize(
        ledger.select(*STORE_COLUMNS, "payment_method", "universe_label").distinct()
    )
    spine = cross_join_axes(
        explode_channels(get_observed_stores(dimension_values)),
        get_observed_values(dimension_values, "payment_method"),
        get_observed_values(dimension_values, "universe_label"),
        get_report_days(calendar, config).withColumns(date_parts("sale_date")),
    )
    return spine.select(*SPINE_COLUMNS)


def sort_spine(spine: DataFrame) -> DataFrame:
    """Sort the spine for display. No downstream stage depends on this order."""
    return spine.orderBy(*(F.asc_nulls_last(name) for name in SPINE_ORDER))


def get_cell_join_keys(config: ReportConfig) -> list[str]:
    """Return the join keys between ledger and spine. The as-written rules omit the currency."""
    return [name for name in CELL_KEY if config.is_corrected or name != "currency_code"]


def aggregate_by_period(
    ledger: DataFrame,
    calendar: DataFrame,
    config: ReportConfig,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Count ledger rows and sum their measures, grouped by `get_cell_join_keys`.

    Columns are named `<name>_n` for the current period and `<name>_n_1` for the comparable period.
    """
    agg_exprs = []
    for suffix, period in (("n", current), ("n_1", comparable)):
        agg_exprs.append(F.count(period("sale_date")).alias(f"rows_{suffix}"))
        agg_exprs += [
            F.sum(period(name)).alias(f"{name}_{suffix}") for name in measures
        ]
    ledger = ledger.filter(is_in_compared_months(calendar, config))
    return (
        assign_to_report_days(ledger, calendar, config)
        .groupBy(*get_cell_join_keys(config))
        .agg(*agg_exprs)
    )


def compute_cell_measures(
    ledger: DataFrame,
    calendar: DataFrame,
    config: ReportConfig,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Compute each cell's reported measures from the `aggregate_by_period` totals.

    The as-written rules join every current row of a cell to every comparable row before summing.
    Scaling each period by the other's row count reproduces that fan-out without running the join.
    """
    period_totals = aggregate_by_period(ledger, calendar, config, measures)
    if config.is_corrected:
        return period_totals
    return period_totals.withColumns(
        {
            f"{name}_{suffix}": F.col(f"{name}_{suffix}")
            * F.greatest(f"rows_{other_suffix}", F.lit(1))
            for name in measures
            for suffix, other_suffix in (("n", "n_1"), ("n_1", "n"))
        }
    )


def join_cells(
    spine: DataFrame, cell_measures: DataFrame, config: ReportConfig
) -> DataFrame:
    """Left join cell measures to the spine. Under the as-written rules, null keys never match."""
    if config.is_corrected:
        return join_null_safe(spine, cell_measures, get_cell_join_keys(config), "left")
    return spine.join(cell_measures, get_cell_join_keys(config), "left")


def build_performance(
    spine: DataFrame, ledger: DataFrame, calendar: DataFrame, config: ReportConfig
) -> DataFrame:
    """Return every cell with its five measures for both periods, using 0 where nothing sold."""
    measure_columns = [
        cast_measure(name, zero_if_null(f"{name}_{suffix}")).alias(f"{name}_{suffix}")
        for name in MEASURES
        for suffix in ("n", "n_1")
    ]
    joined = join_cells(spine, compute_cell_measures(ledger, calendar, config), config)
    return joined.select("year", "month", "week", *CELL_KEY, *measure_columns)


def build_preview(performance: DataFrame, config: ReportConfig) -> DataFrame:
    """Return the payment method of the first cells with a nonzero current quantity.

    Rows are sorted before the limit so that the result is deterministic.
    """
    active_methods = performance.filter(is_nonzero("qty_n")).select("payment_method")
    return active_methods.orderBy(F.asc_nulls_last("payment_method")).limit(
        config.preview_rows
    )
