"""Reference DuckDB SQL for the daily journal, using the default parameters."""

from tillbook.plans.lines_sql import (
    LINE_TAX_RATES,
    RESOLVED_LINES,
    SCOPED_LINES,
    TICKET_PAYMENTS,
)

SALES_JOURNAL = f"""
WITH methods AS (
    SELECT ticket_id, true AS paid,
           if(count(DISTINCT [payment_method]) > 1, 'SEVERAL', min(payment_method)) AS method
    FROM ({TICKET_PAYMENTS}) GROUP BY ticket_id),
rates AS (
    SELECT ticket_id, line_no, if(count(*) > 1, 'SEVERAL', min(tax_rate)) AS rate
    FROM ({LINE_TAX_RATES}) GROUP BY ALL),
lines AS (
    SELECT * REPLACE (coalesce(gross, 0) AS gross, coalesce(net, 0) AS net, coalesce(tax, 0) AS tax)
    FROM ({SCOPED_LINES}) JOIN ({RESOLVED_LINES}) USING (ticket_id, line_no)
    JOIN rates USING (ticket_id, line_no) LEFT JOIN methods USING (ticket_id)),
postings AS (
    SELECT store_number, currency_code, sale_date,
           unnest(['takings', 'revenue', 'tax', 'clearing']) AS account,
           unnest([if(paid, method, 'NONE'), universe_label, rate,
                   if(family_id = 3398, 'GIFT_CARD', 'DIFFERENCE')]) AS detail,
           unnest([gross, -net, -tax, net::DECIMAL(28, 2) + tax - gross]) AS amount
    FROM lines)
SELECT * EXCLUDE (amount), greatest(sum(amount), 0)::DECIMAL(38, 2) AS debit,
       greatest(-sum(amount), 0)::DECIMAL(38, 2) AS credit
FROM postings GROUP BY ALL HAVING sum(amount) <> 0
"""
