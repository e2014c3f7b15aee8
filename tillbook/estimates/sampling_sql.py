"""DuckDB reference query for the audit sample."""

AUDIT_TICKET_SAMPLE = """
WITH tickets AS (
    SELECT DISTINCT ON (ticket_id)
           ticket_id, store_id, date_trunc('month', ticket_ts)::DATE AS sale_month,
           count(DISTINCT line_no) OVER (PARTITION BY ticket_id) AS lines
    FROM ticket_line ORDER BY line_no)
SELECT ticket_id, store_id, sale_month,
       row_number() OVER (stratum ORDER BY sha256(ticket_id))::INT AS draw_no, lines,
       count(*) OVER stratum AS stratum_tickets,
       stratum_tickets / least(stratum_tickets, 5) AS weight
FROM tickets WINDOW stratum AS (PARTITION BY store_id, sale_month) QUALIFY draw_no <= 5
"""
