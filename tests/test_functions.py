"""Example-based and property-based tests for the column expressions."""

from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook import ReportConfig
from tillbook.functions import dates, predicates, tickets
from tillbook.functions.formatting import format_amount, format_tax_rate
from tillbook.functions.measures import divide_to_cents


def evaluate(spark, *expressions: Column, **columns: Column) -> list:
    return list(spark.range(1).withColumns(columns).select(*expressions).first())


def decimal_literal(value: str | None) -> Column:
    return F.lit(value).cast("decimal(24,4)")


@pytest.mark.parametrize(
    ("percentage", "text"),
    [
        ("0", "  0.00"),
        ("20", " 20.00"),
        ("-5.5", " -5.50"),
        ("5.555", "  5.56"),
        ("5.565", "  5.57"),
        ("-0.004", "  0.00"),
        ("-99.994", "-99.99"),
        ("99.995", " ##.##"),
        ("-100", "-##.##"),
        (None, None),
    ],
)
def test_format_tax_rate(spark, percentage, text):
    assert evaluate(spark, format_tax_rate(decimal_literal(percentage))) == [text]


@pytest.mark.parametrize(
    ("amount", "text"),
    [
        ("0.5", "0.500"),
        ("-0.0004", "0.000"),
        ("0.0025", "0.003"),
        ("-123.4", "-123.400"),
        ("1234.5", "1 234.500"),
        ("-1234567.8915", "-1 234 567.892"),
        ("-999999999.999", "-999 999 999.999"),
        ("999999999.9995", " ### ### ###.###"),
        ("-1000000000", "-### ### ###.###"),
        (None, None),
    ],
)
def test_format_amount(spark, amount, text):
    assert evaluate(spark, format_amount(decimal_literal(amount))) == [
        text and text.rjust(16)
    ]


@settings(max_examples=20, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**17), 10**17), st.integers(1, 10**12)), max_size=8
    )
)
def test_divide_to_cents_matches_exact_half_up_rounding(spark, cases):
    just_below_half_a_cent = (49_999_999, 100_000_000)
    cases = [*cases, (1, 2), (-1, 2), just_below_half_a_cent]
    results = evaluate(
        spark,
        *(
            divide_to_cents(
                F.lit(Decimal(cents) / 100).cast("decimal(38,2)"), F.lit(divisor)
            )
            for cents, divisor in cases
        ),
    )
    for (cents, divisor), result in zip(cases, results):
        rounded = int(Fraction(abs(cents), divisor) + Fraction(1, 2))
        assert result * 100 == (rounded if cents >= 0 else -rounded)


@pytest.mark.parametrize(
    ("ticket_id", "store_number", "is_number", "has_serial"),
    [
        ("7-0440-1-007", "0440", True, True),
        ("7/440/1/7", "", False, False),
        ("7-440\n", "440\n", False, False),
        ("7-４４０-５", "４４０", False, False),
        ("7-1-" + "9" * 19, "1", True, False),
    ],
)
def test_parses_ticket_id_fields(spark, ticket_id, store_number, is_number, has_serial):
    fields = tickets.store_number(), tickets.has_store_number(), tickets.has_serial()
    actual = evaluate(spark, *fields, ticket_id=F.lit(ticket_id))
    assert actual == [store_number, is_number, has_serial]


def test_date_parts_use_calendar_year_and_iso_week(spark):
    assert evaluate(spark, *dates.date_parts(F.lit(date(2021, 1, 1))).values()) == [
        2021,
        1,
        53,
    ]


def test_local_timestamps_ignore_daylight_saving(spark):
    before, in_dst_gap, after = (
        dates.local_timestamp_literal(datetime(2023, 3, 26, h, 30)) for h in (1, 2, 3)
    )
    actual = evaluate(
        spark,
        dates.hour_start(in_dst_gap).cast("string"),
        dates.seconds_between(before, after),
    )
    assert actual == ["2023-03-26 02:00:00", 7200]


def test_periods_have_equal_length_before_and_after_epoch(spark):
    timestamps = datetime(1969, 12, 31, 23, 59, 59, 999999), datetime(
        1970, 1, 1, 0, 0, 59
    )
    actual = evaluate(
        spark,
        *(
            dates.period_number(dates.local_timestamp_literal(ts), 60)
            for ts in timestamps
        ),
    )
    assert actual == [-1, 0]


def test_null_tax_name_is_not_reported_even_without_exclusions(spark):
    is_reported = predicates.is_reported_tax(ReportConfig(excluded_taxes=()))
    assert evaluate(spark, is_reported, tax_name=F.lit(None).cast("string")) == [False]
    assert evaluate(spark, is_reported, tax_name=F.lit("ECO")) == [True]


def test_report_config_rejects_conflicting_parameters():
    with pytest.raises(ValueError, match="after run date"):
        ReportConfig(start_date=date(2024, 1, 1))
    with pytest.raises(ValueError, match="both channels"):
        ReportConfig(instore_codes=(0, 1))
