"""Dense grids, for reports that show a row even where nothing was sold."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def explode_values(df: DataFrame, output_col: str, values: Sequence) -> DataFrame:
    """Repeat every row once per literal in `values`, adding the literal as `output_col`."""
    return df.withColumn(output_col, F.explode(F.lit(list(values))))


def fill_missing_days(
    df: DataFrame,
    series_cols: Sequence[str],
    metric_cols: Sequence[str],
    until: date | None = None,
) -> DataFrame:
    """Fill in each series' missing days after its first `sale_date`, with 0 in `metric_cols`.

    A series ends on `until` if given, otherwise on its own last day. Each row generates the missing
    days that follow it, so no calendar join is needed and the rows stay partitioned by series.
    """
    next_day = F.lead("sale_date").over(
        Window.partitionBy(*series_cols).orderBy("sale_date")
    )
    last_day = F.coalesce(F.date_sub(next_day, 1), F.lit(until), F.col("sale_date"))
    return (
        df.withColumn("_idle", F.datediff(last_day, "sale_date"))
        .withColumn("_idle", F.explode(F.sequence(F.lit(0), "_idle")))
        .withColumn("sale_date", F.date_add("sale_date", "_idle"))
        .withColumns(
            {c: F.when(F.col("_idle") == 0, F.col(c)).otherwise(0) for c in metric_cols}
        )
        .drop("_idle")
    )


def cross_join_axes(df: DataFrame, *axes: DataFrame) -> DataFrame:
    """Return the Cartesian product of `df` and all `axes`.

    Use this only for results that are inherently a product of distinct values, never on fact
    tables. The grid is repartitioned across all cores before each cross join. The final product
    is never shuffled, so the largest axis should come last.
    """
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    for axis in axes:
        df = df.repartition(num_partitions).crossJoin(axis)
    return df
