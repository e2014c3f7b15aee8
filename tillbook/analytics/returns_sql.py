"""DuckDB SQL equivalent of return matching, using the default parameters."""

from tillbook.plans.lines_sql import ACTIVE_LINES

TAG_HISTORIES = f"""(
    SELECT *, row_number() OVER (PARTITION BY rfid ORDER BY ticket_ts, ticket_id, line_no) AS step
    FROM {ACTIVE_LINES}
    WHERE ticket_ts IS NOT NULL AND rfid <> '' AND line_type IN ('sale', 'return')
)"""

RETURN_MATCHING = f"""
WITH history AS {TAG_HISTORIES}
SELECT back.ticket_id, back.line_no, back.rfid,
       sale.ticket_id AS sale_ticket_id, sale.line_no AS sale_line_no,
       (back.sold_on - sale.sold_on)::INT AS days_held,
       back.store_id <> sale.store_id AS other_store,
       CASE WHEN sale.step IS NULL THEN 'no_sale'
            WHEN back.step - sale.step > 1 THEN 'repeat' ELSE 'matched' END AS outcome
FROM (FROM history WHERE line_type = 'return') AS back
ASOF LEFT JOIN (FROM history WHERE line_type = 'sale') AS sale
    ON back.rfid = sale.rfid AND back.step > sale.step
"""
