"""Ticket line filters and deduplication that most jobs begin with."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.config import ReportConfig
from tillbook.functions.predicates import (
    all_of,
    is_not_canceled,
    is_return,
    is_sale,
    is_tagged,
)
from tillbook.sources import LINE_KEY

# Sort order for lines with the same RFID tag.
TAG_HISTORY_ORDER = ("ticket_ts", *LINE_KEY)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in `columns`. Unlike `dropna`, this is pushed down to the scan."""
    return df.filter(all_of(F.isnotnull(column) for column in columns))


def filter_active_lines(
    lines: DataFrame, config: ReportConfig, *required_cols: str
) -> DataFrame:
    """Return lines that are not canceled and have no nulls in `required_cols`."""
    return filter_not_null(lines.filter(is_not_canceled(config)), *required_cols)


def filter_sale_lines(
    lines: DataFrame, config: ReportConfig, *required_cols: str
) -> DataFrame:
    """Return the sale lines from `filter_active_lines`, excluding returns and deposits."""
    return filter_active_lines(lines, config, *required_cols).filter(is_sale())


def filter_tag_movements(lines: DataFrame, config: ReportConfig) -> DataFrame:
    """Return the active, timestamped sales and returns of RFID-tagged items."""
    return filter_active_lines(lines, config, "ticket_ts").filter(
        is_tagged() & (is_sale() | is_return())
    )


def deduplicate_lines(lines: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the line key and `columns`, and remove duplicate lines.

    Source feeds contain exact duplicates, so a distinct over the needed columns removes them: no
    other columns are shuffled, and duplicates collapse before the shuffle. After a shuffle join
    whose key is among the columns, no further shuffle is needed.
    """
    return lines.select(*LINE_KEY, *columns).distinct()
