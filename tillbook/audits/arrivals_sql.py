"""The ticket arrival audits in plain DuckDB SQL."""

from tillbook.maintenance.maintenance_sql import ARRIVALS

TICKET_SEQUENCE_GAPS = """
WITH fields AS (SELECT DISTINCT string_split(ticket_id, '-') AS parts FROM ticket_line),
serials AS (
    SELECT DISTINCT array_to_string(parts[:-2], '-') AS till, parts[-1]::BIGINT AS serial
    FROM fields WHERE len(parts) > 1 AND regexp_full_match(parts[-1], '[0-9]{1,18}'))
SELECT till, lag(serial) OVER (PARTITION BY till ORDER BY serial) + 1 AS first_missing,
       serial - 1 AS last_missing, serial - first_missing AS missing
FROM serials QUALIFY missing > 0
"""

TICKET_COMPLETION_DELAY = f"""
WITH tickets AS (
    SELECT *, floor((epoch_us(complete_ts) - epoch_us(ticket_ts)) / 1e6)::BIGINT AS delay
    FROM (SELECT DISTINCT ON (ticket_id) ticket_id, store_id, ticket_ts
          FROM ticket_line ORDER BY line_no)
    JOIN (SELECT ticket_id, max(loaded_ts) AS complete_ts FROM ({ARRIVALS}) GROUP BY ALL)
    USING (ticket_id)
    WHERE ticket_ts IS NOT NULL)
SELECT store_id, date_trunc('month', ticket_ts)::DATE AS sale_month, count(*) AS tickets,
       count(*) FILTER (complete_ts::DATE > ticket_ts::DATE) AS late_tickets,
       list(delay ORDER BY delay)[ceil(count(*) / 2)::BIGINT] AS median_seconds,
       list(delay ORDER BY delay)[ceil(count(*) * 95 / 100)::BIGINT] AS p95_seconds,
       max(delay) AS max_seconds
FROM tickets GROUP BY 1, 2
"""
