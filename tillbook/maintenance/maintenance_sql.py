"""DuckDB reference queries for the maintenance jobs, using the default parameters."""

from datetime import date

from tillbook.maintenance.rolling import RUN_DATES
from tillbook.plans.ledger_sql import LEDGER_DISPLAY, TICKET_LEDGER
from tillbook.plans.lines_sql import ALL_LINES, money, with_run_date, units
from tillbook.plans.performance_sql import COMPARABLE_PERFORMANCE
from tillbook.sources import FACTS

ARRIVALS = " UNION ALL ".join(
    f"SELECT ticket_id, loaded_ts FROM {name}" for name in FACTS
)

LOAD_TICKET_LINES = """
SELECT ticket_id, line_no, reasons = '' AS accepted, reasons, count(*) AS copies
FROM (
    SELECT ticket_id, line_no, concat_ws(',',
        if(ticket_ts IS NULL, 'no_time', NULL),
        if(status IS NULL, 'no_status', NULL),
        if(regexp_full_match(split_part(ticket_id, '-', 2), '[0-9]+'), NULL, 'no_store_number'),
        if(sku_id IN (SELECT sku_id FROM sku), NULL, 'unknown_sku'),
        if(store_id IN (SELECT store_id FROM store), NULL, 'unknown_store'),
        if(currency_id IN (SELECT currency_id FROM currency), NULL, 'unknown_currency')) AS reasons
    FROM ticket_line)
GROUP BY ALL
"""

LEDGER_INCREMENTAL_MERGE = f"""
FROM ({TICKET_LEDGER})
JOIN (SELECT ticket_id,
             max(1 + (loaded_ts >= '2023-03-01')::INT + (loaded_ts >= '2023-04-01')::INT)
                 AS last_load
      FROM ({ARRIVALS}) GROUP BY ALL) USING (ticket_id)
"""

LEDGER_BACKFILL = f"""
SELECT year, month, count(*) AS row_count, count(DISTINCT ticket_id) AS tickets,
       coalesce(sum(qty), 0)::BIGINT AS qty,
       min(sale_date) AS first_date, max(sale_date) AS last_date
FROM ({TICKET_LEDGER}) GROUP BY ALL
"""

DISPLAY_EXPORT = LEDGER_DISPLAY

FACT_RETENTION = """
WITH expired AS (
    SELECT ticket_id, ticket_id AS archived FROM ticket_line
    GROUP BY ALL HAVING max(ticket_ts) < '2021-03-31')
""" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, count(*) - count(archived) AS kept_rows,
           count(archived) AS archived_rows, count(DISTINCT archived) AS archived_tickets
    FROM {name} LEFT JOIN expired USING (ticket_id)
    """ for name in FACTS
)

RECEIPT_ARCHIVE = f"""
SELECT ticket_id, count(*) FILTER (kind = 'line') AS lines,
       count(*) FILTER (kind = 'line tax') AS line_taxes,
       count(*) FILTER (kind = 'loose tax') AS loose_taxes,
       count(*) FILTER (kind = 'tender') AS tenders,
       count(*) FILTER (kind = 'delivery') AS deliveries,
       {money("gross")} AS gross, min(ticket_ts) AS first_ticket_ts,
       max(loaded_ts) AS last_loaded_ts
FROM (SELECT *, 'line' AS kind FROM {ALL_LINES}
      UNION ALL BY NAME SELECT *, 'tender' AS kind FROM tender
      UNION ALL BY NAME SELECT *, 'delivery' AS kind FROM delivery
      UNION ALL BY NAME SELECT *, 'line tax' AS kind
          FROM line_tax SEMI JOIN ticket_line USING (ticket_id, line_no)
      UNION ALL BY NAME SELECT *, 'loose tax' AS kind
          FROM line_tax ANTI JOIN ticket_line USING (ticket_id, line_no))
GROUP BY ticket_id
"""


def with_load_cutoff(run_date: date, query: str) -> str:
    """Rewrite `query` to use `run_date` and read only the fact rows loaded on or before it."""
    fact_ctes = (
        f"{name} AS (FROM main.{name} WHERE loaded_ts::DATE <= '{run_date}')"
        for name in FACTS
    )
    return f"WITH {', '.join(fact_ctes)} FROM ({with_run_date(run_date, query)})"


REPORT_ROLL_FORWARD = " UNION ALL ".join(f"""
    SELECT DATE '{run_date}' AS run_date, store_number, currency_code, count(ticket_id) AS ledger_rows,
           {units("qty")} AS ledger_qty, count(*) - count(ticket_id) AS cells,
           {units("qty_n")} AS qty_n, {units("qty_n_1")} AS qty_n_1,
           {money("gross_n")} AS gross_n, {money("gross_n_1")} AS gross_n_1
    FROM (({with_load_cutoff(run_date, TICKET_LEDGER)})
          UNION ALL BY NAME ({with_load_cutoff(run_date, COMPARABLE_PERFORMANCE)}))
    GROUP BY store_number, currency_code
    """ for run_date in RUN_DATES)
