"""Filter predicates for ticket lines, taxes and dates. Null inputs never match."""

import operator
from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.config import ReportConfig
from tillbook.functions.dates import day_of, year_start


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. The result is true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. The result is false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or an empty string if none are."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def is_known_and_not_in(column: str, values: Iterable[str]) -> Column:
    """Build a `NOT IN` predicate that rejects nulls even when `values` is empty."""
    return F.col(column).isNotNull() & ~F.col(column).isin(list(values))


def is_not_canceled(config: ReportConfig) -> Column:
    """Match lines whose status is neither null nor canceled."""
    return F.col("status") != config.canceled_status


def is_sale() -> Column:
    return F.col("line_type") == "sale"


def is_return() -> Column:
    return F.col("line_type") == "return"


def is_online() -> Column:
    return F.col("order_type") == "online"


def is_tagged() -> Column:
    """Match lines with a scanned (non-empty) RFID tag."""
    return F.col("rfid") != ""


def is_dated_between(start_date: date, end_date: date) -> Column:
    """Match lines in an inclusive date range. Pushed down to the scan as a timestamp range."""
    return day_of("ticket_ts").between(start_date, end_date)


def is_in_report_window(config: ReportConfig) -> Column:
    """Match lines dated from the start date through the run date, inclusive."""
    return is_dated_between(config.start_date, config.run_date)


def is_reported_store(config: ReportConfig) -> Column:
    return F.col("store_no").isin(list(config.stores))


def is_offline_sale(config: ReportConfig) -> Column:
    """Match sales and returns ordered at the till of a regular store. Never evaluates to null."""
    conditions = [
        F.col("ordered_ts").isNotNull(),
        F.col("line_type").isin(list(config.offline_line_types)),
        F.col("order_type") == config.offline_order_type,
        F.col("store_type") == config.offline_store_type,
    ]
    return F.coalesce(all_of(conditions), F.lit(False))


def is_reported_tax(config: ReportConfig) -> Column:
    """Match taxes whose name is non-null and not in `config.excluded_taxes`."""
    return is_known_and_not_in("tax_name", config.excluded_taxes)


def is_year_to_date(date_col: Column, config: ReportConfig) -> Column:
    """Match dates from 1 January of the run date's year through the run date."""
    run_date = F.lit(config.run_date)
    return date_col.between(year_start(run_date), run_date)


def is_nonzero(measure: str) -> Column:
    """Match nonzero values, which includes net returns but not sales fully offset by returns."""
    return F.col(measure) != 0
