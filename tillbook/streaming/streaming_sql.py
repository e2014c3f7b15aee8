"""DuckDB SQL for the expected contents of each streaming table after all input is processed."""

from tillbook.analytics.returns_sql import TAG_HISTORIES
from tillbook.plans.ledger_sql import TICKET_LEDGER_CORRECTED
from tillbook.plans.lines_sql import ALL_LINES, ACTIVE_LINES, REPORT_DAYS, money, units

STREAM_TICKET_LEDGER = TICKET_LEDGER_CORRECTED

STREAM_LINE_INGEST = f"""
SELECT ticket_id, line_no, store_id, gross, loaded_ts,
       date_trunc('month', ticket_ts)::DATE AS sale_month,
       loaded_ts::DATE > ticket_ts::DATE AS is_late
FROM {ALL_LINES}
"""

STREAM_COMPARABLE_PERFORMANCE = f"""
SELECT store_id, currency_id, sale_date,
       {units("if(is_current, qty, 0)")} AS qty_n, {units("if(is_current, 0, qty)")} AS qty_n_1,
       {money("if(is_current, gross, 0)")} AS gross_n,
       {money("if(is_current, 0, gross)")} AS gross_n_1
FROM (SELECT *, true AS is_current FROM {ACTIVE_LINES} JOIN {REPORT_DAYS} ON sold_on = sale_date
      UNION ALL
      SELECT *, false FROM {ACTIVE_LINES} JOIN {REPORT_DAYS} ON sold_on = comparable_date)
GROUP BY ALL
"""

STREAM_HOURLY_SALES = f"""
SELECT date_trunc('hour', ticket_ts) AS hour_start, store_id, currency_id, universe_label,
       count(*) AS lines, {units("qty")} AS qty, {money("gross")} AS gross
FROM {ACTIVE_LINES} LEFT JOIN sku USING (sku_id)
WHERE loaded_ts <= ticket_ts + INTERVAL 24 HOUR GROUP BY ALL
"""

STREAM_RETURN_BURSTS = f"""
SELECT store_id, window_start, window_start + INTERVAL 60 MINUTE AS window_end,
       count(*) AS return_lines, {units("abs(qty)")} AS units
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, ticket_ts) - to_minutes(unnest([0, 15, 30, 45]))
                    AS window_start
      FROM {ACTIVE_LINES}
      WHERE line_type = 'return' AND store_id IS NOT NULL AND ticket_ts IS NOT NULL)
GROUP BY ALL HAVING return_lines >= 3
"""

STREAM_TICKET_SETTLEMENT = """
SELECT *, CASE WHEN first_tender_ts IS NULL THEN 'unpaid'
               WHEN first_line_ts IS NULL THEN 'no_lines'
               WHEN abs(epoch_us(first_line_ts) - epoch_us(first_tender_ts)) <= 3600e6
               THEN 'settled' ELSE 'delayed' END AS state
FROM (SELECT ticket_id, min(loaded_ts) AS first_line_ts FROM ticket_line GROUP BY ALL)
FULL JOIN (SELECT ticket_id, min(loaded_ts) AS first_tender_ts FROM tender GROUP BY ALL)
USING (ticket_id)
"""

STREAM_CASHIER_SESSIONS = f"""
WITH marked AS (
    SELECT *, ticket_ts > lag(ticket_ts) OVER (PARTITION BY store_id, cashier_id ORDER BY ticket_ts)
                          + INTERVAL 30 MINUTE AS follows_break
    FROM {ALL_LINES}
    WHERE store_id IS NOT NULL AND cashier_id IS NOT NULL AND ticket_ts IS NOT NULL)
SELECT store_id, cashier_id, min(ticket_ts) AS first_ts, max(ticket_ts) AS last_ts,
       count(DISTINCT ticket_id) AS tickets, count(*) AS lines,
       count(*) FILTER (status = 'canceled') AS canceled_lines
FROM (SELECT *, count(*) FILTER (follows_break)
                    OVER (PARTITION BY store_id, cashier_id ORDER BY ticket_ts) AS breaks
      FROM marked)
GROUP BY store_id, cashier_id, breaks
"""

STREAM_TAG_STATE = f"""
SELECT rfid, if(last(line_type ORDER BY step) = 'sale', 'sold', 'returned') AS state,
       last(ticket_ts ORDER BY step) AS last_ts, last(store_id ORDER BY step) AS last_store_id,
       count(*) FILTER (line_type = 'sale') AS times_sold,
       count(*) FILTER (line_type = 'return') AS times_returned,
       count(*) FILTER (line_type = type_before) AS conflicts
FROM (SELECT *, lag(line_type) OVER (PARTITION BY rfid ORDER BY step) AS type_before
      FROM {TAG_HISTORIES})
GROUP BY ALL
"""
