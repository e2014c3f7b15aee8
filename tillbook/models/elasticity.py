"""Estimate price elasticity from line quantities and discounts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.analytics.baskets import get_sales_with_attribute
from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.measures import zero_if_null
from tillbook.operators.lines import deduplicate_lines
from tillbook.sources import Source, Sources

# Minimum log price range for a meaningful slope, and the tolerance for floating-point noise.
_MIN_SPREAD = 1e-6
_ZERO_TOLERANCE = 1e-9


def discount_elasticity(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    min_lines: int = 30,
) -> DataFrame:
    """Fit an OLS regression per family of log quantity on the log fraction of full price paid.

    An elasticity of -0.5 means a 1% discount is associated with 0.5% more units. The fraction is
    unitless, so currencies are pooled. Families with too few lines or one discount level get nulls.
    """
    gross = F.col("gross")
    discount = zero_if_null("discount")
    sales = get_sales_with_attribute(Sources.open(spark, source), config, "family_id")
    sales = sales.filter((F.col("qty") > 0) & (gross > 0) & (discount >= 0))
    log_qty = F.log("qty")
    log_price = F.log(gross.cast("double") / (gross + discount))
    can_fit = (F.count("*") >= min_lines) & (
        F.max(log_price) - F.min(log_price) >= _MIN_SPREAD
    )
    return (
        deduplicate_lines(sales, "sku_id", "family_id", "qty", "gross", "discount")
        .groupBy("family_id")
        .agg(
            F.count("*").alias("lines"),
            F.when(can_fit, _snap_to_zero(F.regr_slope(log_qty, log_price))).alias(
                "elasticity"
            ),
            F.when(can_fit, _snap_to_zero(F.regr_intercept(log_qty, log_price))).alias(
                "intercept"
            ),
        )
    )


def _snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) < _ZERO_TOLERANCE, 0.0).otherwise(value)
