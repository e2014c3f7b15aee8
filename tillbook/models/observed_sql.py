"""DuckDB reference queries for the observed (non-predicted) values in the ML jobs."""

from tillbook.plans.lines_sql import ACTIVE_LINES, SALE_LINES, TICKET_CHANNELS

STORE_TRAFFIC = f"""
WITH traded AS (
    SELECT store_id, sold_on AS sale_date, count(DISTINCT ticket_id) AS tickets
    FROM {ACTIVE_LINES} WHERE store_id IS NOT NULL GROUP BY ALL),
stores AS (
    SELECT store_id, sum(if(year(sale_date) = 2022, tickets, 0)) / 365 AS baseline
    FROM traded WHERE year(sale_date) IN (2021, 2022) GROUP BY ALL)
SELECT store_id, sale_date, coalesce(tickets, 0) AS tickets, baseline
FROM (SELECT *, DATE '2023-01-01' + unnest(range(90))::INT AS sale_date FROM stores)
LEFT JOIN traded USING (store_id, sale_date)
"""

RETURNED_SALES = f"""
WITH tagged AS (FROM {ACTIVE_LINES} WHERE rfid <> '')
SELECT ticket_id, line_no, EXISTS (
           FROM tagged AS back
           WHERE back.line_type = 'return' AND back.rfid = sale.rfid
             AND back.ticket_ts > sale.ticket_ts
             AND back.ticket_ts <= sale.ticket_ts + INTERVAL 30 DAY) AS returned
FROM tagged AS sale WHERE line_type = 'sale' AND sold_on >= '2022-10-01'
"""

KNOWN_CHANNELS = f"""
SELECT ticket_id, known_channel
FROM (SELECT ticket_id, min(sold_on) AS first_date FROM {ACTIVE_LINES} GROUP BY ALL)
LEFT JOIN (SELECT ticket_id, min(channel) AS known_channel FROM ({TICKET_CHANNELS})
           GROUP BY ALL HAVING count(channel) = 1) USING (ticket_id)
WHERE known_channel IS NULL OR first_date IS NULL OR first_date >= '2022-10-01'
"""

TICKET_PROFILES = f"""
SELECT ticket_id, ln(count(*)) AS log_lines,
       count(*) FILTER (line_type = 'return') / count(*) AS return_share,
       count(*) FILTER (discount <> 0) / count(*) AS discount_share,
       count(*) FILTER (rfid <> '') / count(*) AS tagged_share,
       count(*) FILTER (order_type = 'online') / count(*) AS online_share
FROM {ACTIVE_LINES} GROUP BY ALL
"""

DATED_BASKETS = f"""
SELECT list(DISTINCT model_no) AS models, min(sold_on) < '2023-01-01' AS is_past
FROM {SALE_LINES} JOIN sku USING (sku_id)
WHERE ticket_ts IS NOT NULL AND model_no IS NOT NULL GROUP BY ticket_id
"""
