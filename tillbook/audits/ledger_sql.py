"""The ledger audits in plain DuckDB SQL, using the default parameters."""

from tillbook.config import REPORTED_STORES
from tillbook.plans.ledger_sql import TICKET_LEDGER, TICKET_LEDGER_CORRECTED
from tillbook.plans.lines_sql import (
    ALL_LINES,
    LINE_TAX_RATES,
    RESOLVED_LINES,
    SCOPED_LINES,
    TICKET_PAYMENTS,
    money,
)

LEDGER_DROP_FUNNEL = f"""
SELECT store_id, currency_id,
       CASE WHEN (status <> 'canceled') IS NOT TRUE THEN 'status'
            WHEN (ticket_ts::DATE BETWEEN '2021-01-01' AND '2023-03-31') IS NOT TRUE THEN 'date'
            WHEN (store_no IN {REPORTED_STORES}) IS NOT TRUE THEN 'store'
            WHEN (currency_id IN (SELECT currency_id FROM currency)) IS NOT TRUE THEN 'currency'
            WHEN (sku_id IN (SELECT sku_id FROM sku)) IS NOT TRUE THEN 'sku'
            WHEN ticket_id NOT IN (SELECT ticket_id FROM delivery) THEN 'delivery'
            WHEN ticket_id NOT IN (SELECT ticket_id FROM ({TICKET_PAYMENTS})) THEN 'payment'
            ELSE 'kept' END AS outcome,
       count(*) AS lines, {money("gross")} AS gross
FROM {ALL_LINES} LEFT JOIN store USING (store_id) GROUP BY 1, 2, 3
"""

_BRIDGE_STEPS = {
    "gross_once": "reached",
    "gross_by_rate": "rated",
    "gross_by_payment": f"rated JOIN ({TICKET_PAYMENTS}) USING (ticket_id)",
    "gross_corrected": f"({TICKET_LEDGER_CORRECTED})",
    "gross_as_written": f"({TICKET_LEDGER})",
}
_BRIDGE_ROWS = " UNION ALL BY NAME ".join(
    f"SELECT year, month, store_number, currency_code, gross AS {step} FROM {relation}"
    for step, relation in _BRIDGE_STEPS.items()
)
_BRIDGE_TOTALS = ", ".join(f"{money(step)} AS {step}" for step in _BRIDGE_STEPS)

LEDGER_OVERCOUNT_BRIDGE = f"""
WITH reached AS (
    FROM ({SCOPED_LINES}) JOIN ({RESOLVED_LINES}) USING (ticket_id, line_no)
    SEMI JOIN delivery USING (ticket_id) SEMI JOIN ({TICKET_PAYMENTS}) USING (ticket_id)),
rated AS (FROM reached JOIN ({LINE_TAX_RATES}) USING (ticket_id, line_no))
SELECT *, gross_as_written - gross_once AS overcount
FROM (SELECT year, month, store_number, currency_code, {_BRIDGE_TOTALS}
      FROM ({_BRIDGE_ROWS}) GROUP BY ALL)
"""

COLLAPSED_LINES_AUDIT = f"""
SELECT ticket_id, first_line_no, tax_rate, item_code, lines, qty * (lines - 1) AS lost_qty,
       (gross * (lines - 1))::DECIMAL(38, 2) AS lost_gross
FROM (SELECT * EXCLUDE (line_no, is_offline), min(line_no) AS first_line_no, count(*) AS lines
      FROM ({SCOPED_LINES})
      JOIN ({RESOLVED_LINES}) USING (ticket_id, line_no)
      JOIN ({LINE_TAX_RATES}) USING (ticket_id, line_no)
      GROUP BY ALL)
WHERE lines > 1
"""

TICKET_FANOUT_AUDIT = """
SELECT *, taxed_rows * delivery_rows * tender_rows AS combined_rows, combined_rows / lines AS fanout
FROM (SELECT ticket_id, count(DISTINCT line_no) AS lines, count(*) AS taxed_rows
      FROM ticket_line LEFT JOIN (FROM line_tax WHERE tax_name <> 'ECO') USING (ticket_id, line_no)
      GROUP BY ALL)
JOIN (SELECT ticket_id, count(*) AS delivery_rows FROM delivery GROUP BY ALL) USING (ticket_id)
JOIN (SELECT ticket_id, count(*) AS tender_rows FROM tender GROUP BY ALL) USING (ticket_id)
WHERE combined_rows > lines
"""
