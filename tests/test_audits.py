"""Test the data quality audits against hand-computed results. All sales data is synthetic."""

from datetime import date, datetime, timedelta

from tests.builders import (
    CHF,
    NOON,
    delivery,
    line,
    make_rows,
    sku,
    tender,
    values,
    write_sources,
)
from tests.duck import fetch
from tillbook.audits.distortions import (
    calendar_exceptions,
    inconsistent_tickets,
    label_variants,
    mistyped_prices,
)
from tillbook.audits.performance import correction_impact
from tillbook.plans.lines_sql import ACTIVE_LINES


def test_every_priced_line_has_a_reference_price(spark, tmp_path):
    common_sku = 1
    rare_sku = 2
    placeholder_sku = 3
    unknown_sku = 99
    skus = [
        sku(common_sku),
        sku(rare_sku),
        sku(placeholder_sku, sku_code=0, family_id=None),
    ]
    lines = [line("usual", line_no, unit_price=50) for line_no in range(200)]
    lines += [
        line("no currency", line_no, unit_price=7, currency_id=None)
        for line_no in range(2)
    ]
    lines += [
        line("nearly", unit_price=499),
        line("unpriced", unit_price=0),
        line("only franc", unit_price=9000, currency_id=CHF),
        *[line("a", unit_price=500)] * 2,
        line("b", unit_price=5, sku_id=rare_sku),
        *(
            line("c", line_no, unit_price=10**9, sku_id=placeholder_sku)
            for line_no in range(3)
        ),
        line("d", unit_price=600, sku_id=unknown_sku),
        line("e", unit_price=70, sku_id=None, currency_id=None),
    ]
    result = mistyped_prices(
        spark, write_sources(tmp_path, ticket_line=lines, sku=skus)
    )
    assert values(result, "ticket_id", "yardstick", "usual_price", "excess_gross") == [
        ("a", "article", 50, 450),
        ("b", "family", 50, -45),
        *[("c", "currency", 50, 10**9 - 50)] * 3,
        ("d", "currency", 50, 550),
        ("e", "currency", 7, 63),
    ]


def test_reports_all_sample_prices_above_one_billion(spark, large_sample):
    query = f"SELECT ticket_id, line_no FROM {ACTIVE_LINES} WHERE unit_price > 1e9"
    outliers = fetch(large_sample, query)
    reported = values(mistyped_prices(spark, large_sample), "ticket_id", "line_no")
    assert outliers and set(outliers) <= set(reported) and len(reported) < 200


def test_inconsistent_tickets_lists_conflicting_columns(spark, tmp_path):
    lines = [line(ticket) for ticket in ("even", "even", "moved", "unknown")]
    lines += [
        line("even", 2, ticket_ts=NOON + timedelta(hours=1)),
        line("moved", 2, currency_id=CHF, ticket_ts=NOON + timedelta(days=1)),
        line("unknown", 2, store_id=None, status=None),
    ]
    assert values(
        inconsistent_tickets(spark, write_sources(tmp_path, ticket_line=lines))
    ) == [
        ("moved", 2, "currency_id,sale_date"),
        ("unknown", 2, "store_id,status"),
    ]


def test_label_variants_counts_affected_lines(spark, tmp_path):
    skus = [sku(1), sku(2), sku(3, universe_label="HIKING"), sku(4, family_label=None)]
    lines = [line("t", line_no, sku_id=3) for line_no in (1, 1, 2)]
    assert values(
        label_variants(spark, write_sources(tmp_path, ticket_line=lines, sku=skus))
    ) == [
        ("family", 1, None, 1, 0, "Tents"),
        ("universe", 1, "HIKING", 1, 2, "Hiking"),
    ]


def test_calendar_exceptions_reports_each_exception_type(spark, tmp_path):
    comparable_dates = {
        1: date(2022, 3, 2),
        2: None,
        3: date(2022, 3, 4),
        4: date(2022, 3, 4),
    }
    comparable_dates[5] = date(2023, 3, 12)
    folder = write_sources(
        tmp_path,
        calendar=make_rows(
            "calendar",
            *(
                (date(2023, 3, day), comparable)
                for day, comparable in comparable_dates.items()
            ),
        ),
        ticket_line=[
            line(str(day), ticket_ts=datetime(2023, 3, day)) for day in range(1, 7)
        ],
    )
    actual = values(calendar_exceptions(spark, folder), "sale_date", "findings")
    assert [(sale_date.day, findings) for sale_date, findings in actual] == [
        (2, "no_comparable_day"),
        (3, "shared_comparable_day"),
        (4, "shared_comparable_day,other_weekday"),
        (5, "not_earlier"),
        (6, "not_in_calendar"),
    ]


def test_correction_impact_is_unaffected_by_late_arriving_rows(spark, tmp_path):
    """Only the two identical lines of store 441 are counted differently."""
    late_ticket = "7-440-1-1"
    duplicate_line_ticket = "7-441-1-1"
    folder = write_sources(
        tmp_path,
        ticket_line=[
            line(late_ticket),
            line(duplicate_line_ticket, 1),
            line(duplicate_line_ticket, 2),
        ],
        delivery=[delivery(late_ticket), delivery(duplicate_line_ticket)],
        tender=[
            tender(late_ticket, loaded_ts=datetime(2023, 4, 9)),
            tender(duplicate_line_ticket),
        ],
    )
    result = correction_impact(spark, folder)
    assert values(
        result, "store_number", "as_written_gross_n", "corrected_gross_n"
    ) == [
        ("440", 12, 12),
        ("441", 12, 24),
    ]
