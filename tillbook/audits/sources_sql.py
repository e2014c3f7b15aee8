"""DuckDB reference queries for the source audits, using the default config."""

from tillbook.plans.lines_sql import ACTIVE_LINES

STORE_NUMBER_MISMATCHES = """
SELECT store_id, split_part(ticket_id, '-', 2) AS store_number, store_no,
       count(DISTINCT ticket_id) AS tickets,
       min(ticket_ts)::DATE AS first_date, max(ticket_ts)::DATE AS last_date
FROM ticket_line JOIN store USING (store_id)
WHERE store_no IS NULL OR store_number <> store_no::VARCHAR GROUP BY ALL
"""


def _foreign_key_check_sql(
    child: str, parent: str, key: str, parent_key: str | None = None
) -> str:
    return f"""
    SELECT '{child}' AS child_table, '{parent}' AS parent_table, count(*) AS child_rows,
           count(*) - count(wanted) AS null_rows, count(wanted) - count(found) AS orphan_rows,
           count(DISTINCT wanted) - count(DISTINCT found) AS orphan_keys
    FROM (SELECT {key} AS wanted FROM {child})
    LEFT JOIN (SELECT DISTINCT {parent_key or key} AS found FROM {parent}) ON wanted = found
    """


ORPHAN_REFERENCES = " UNION ALL ".join(
    [
        _foreign_key_check_sql("ticket_line", "sku", "sku_id"),
        _foreign_key_check_sql("ticket_line", "store", "store_id"),
        _foreign_key_check_sql("ticket_line", "currency", "currency_id"),
        _foreign_key_check_sql(
            "ticket_line", "calendar", "ticket_ts::DATE", "sale_date"
        ),
        _foreign_key_check_sql("ticket_line", "delivery", "ticket_id"),
        _foreign_key_check_sql("ticket_line", "tender", "ticket_id"),
        _foreign_key_check_sql("delivery", "ticket_line", "ticket_id"),
        _foreign_key_check_sql("tender", "ticket_line", "ticket_id"),
        _foreign_key_check_sql(
            "line_tax", "ticket_line", "line_no || ' ' || ticket_id"
        ),
        _foreign_key_check_sql("tender", "tender_type", "tender_type_id"),
    ]
)

LINE_AMOUNT_AUDIT = f"""
WITH lines AS (
    FROM {ACTIVE_LINES}
    LEFT JOIN (SELECT ticket_id, line_no, sum(DISTINCT tax_pct) AS total_pct
               FROM line_tax WHERE tax_name <> 'ECO' GROUP BY ALL) USING (ticket_id, line_no)),
checks (ticket_id, line_no, check_name, actual, expected) AS (
    SELECT ticket_id, line_no, 'sum', gross::DECIMAL(38, 2), net::DECIMAL(38, 2) + tax FROM lines
    UNION ALL
    SELECT ticket_id, line_no, 'price', gross, qty * unit_price - discount FROM lines
    UNION ALL
    SELECT ticket_id, line_no, 'rate', tax, round(net * total_pct * 0.01, 2) FROM lines)
SELECT *, actual - expected AS difference FROM checks
WHERE abs(difference) > if(check_name = 'rate', 0.01, 0)
"""
