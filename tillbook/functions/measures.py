"""Aggregations and exact arithmetic for quantities and monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNTS = ("tax", "net", "gross", "discount")
MEASURES = ("qty", *AMOUNTS)


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def cast_money(amount: Column) -> Column:
    """Cast to the decimal type shared by all monetary totals."""
    return amount.cast("decimal(38,2)")


def cast_measure(name: str, total: Column) -> Column:
    """Cast a measure's total to the money type if it is an amount. Quantities are unchanged."""
    return cast_money(total) if name in AMOUNTS else total


def sum_units(units: Column | str) -> Column:
    """Sum a count or quantity, returning 0 for empty or all-null input."""
    return zero_if_null(F.sum(units))


def sum_money(amount: Column | str) -> Column:
    """Sum a monetary amount, returning 0 for empty or all-null input."""
    return cast_money(zero_if_null(F.sum(amount)))


def growth(current: Column, previous: Column) -> Column:
    """Return the relative change, which is null unless `previous` is positive."""
    return F.when(previous > 0, (current - previous).cast("double") / previous)


def smoothed_ratio(
    observed: Column | str, expected: Column | str, prior: float
) -> Column:
    """Return the ratio of two sums over rows where both are non-null, adding `prior` to each."""
    pair = F.when(
        F.isnotnull(observed) & F.isnotnull(expected), F.array(observed, expected)
    )
    return (sum_units(pair[0]) + prior) / (sum_units(pair[1]) + prior)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", dividend, divisor)


def divide_to_cents(amount: Column, divisor: Column) -> Column:
    """Divide an amount by a positive integer, rounding half a cent away from zero.

    Avoids double rounding: decimal division first rounds to six places, which can move a value
    onto the half-cent boundary.
    """
    cents = integer_divide(F.abs(amount) * 200 + divisor, divisor.cast("bigint") * 2)
    return cast_money(
        F.when(amount < 0, -cents).otherwise(cents).cast("decimal(20,0)") / 100
    )
