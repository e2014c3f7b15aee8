"""Reference DuckDB SQL for the jobs in `lines`, using the default parameters.

Like every `_sql` module, this defines the expected output of its jobs as directly as possible,
without regard to scalability. The tests compare each job with its reference query.
"""

import re
from datetime import date

from tillbook.config import (
    INSTORE_CODES,
    OUTSTORE_CODES,
    REPORTED_STORES,
    SERVICE_ITEMS,
)


def money(amount: str) -> str:
    """Return SQL that sums an amount, defaulting to 0 for empty or all-null input."""
    return f"coalesce(sum({amount}), 0)::DECIMAL(38, 2)"


def units(quantity: str) -> str:
    """Return SQL that sums a count or quantity, defaulting to 0 for empty or all-null input."""
    return f"coalesce(sum({quantity}), 0)::BIGINT"


def with_run_date(run_date: date, query: str) -> str:
    """Replace the default run date and year start in `query` with those of `run_date`."""
    replacements = {
        "'2023-03-31'": run_date,
        "'2023-01-01'": run_date.replace(month=1, day=1),
    }
    return re.sub(
        "|".join(replacements), lambda match: f"'{replacements[match[0]]}'", query
    )


ALL_LINES = "(SELECT DISTINCT * FROM ticket_line)"

ACTIVE_LINES = """(
    SELECT DISTINCT *, ticket_ts::DATE AS sold_on,
           date_trunc('month', ticket_ts)::DATE AS sale_month
    FROM ticket_line WHERE status <> 'canceled'
)"""

SALE_LINES = f"(FROM {ACTIVE_LINES} WHERE line_type = 'sale')"

REPORT_DAYS = "(FROM calendar WHERE sale_date BETWEEN '2023-01-01' AND '2023-03-31')"

SERVICES = (
    "(FROM (VALUES {}) AS services (item_id, service_name, service_label))".format(
        ", ".join(str((item.item_id, item.name, item.label)) for item in SERVICE_ITEMS)
    )
)

IS_OFFLINE = """coalesce(
    ordered_ts IS NOT NULL AND line_type IN ('sale', 'return')
    AND order_type = 'offline' AND store_type = 7, false)"""

CHANNEL = f"""
    if(delivery_code IN {INSTORE_CODES}, 'INSTORE',
       if(delivery_code IN {OUTSTORE_CODES}, 'OUTSTORE', NULL))"""

TAX_RATE = """
    CASE WHEN round(tax_pct, 2) >= 100 THEN ' ##.##'
         WHEN round(tax_pct, 2) <= -100 THEN '-##.##'
         ELSE lpad(round(tax_pct, 2)::DECIMAL(9, 2)::VARCHAR, 6, ' ') END"""

LINES_WITH_RULES = f"""(
    SELECT *, coalesce(service_name IS NOT NULL OR (sku_code = 0 AND item_id <> '1000000001'),
                       false) AS uses_initial
    FROM {ALL_LINES} JOIN sku USING (sku_id) LEFT JOIN {SERVICES} USING (item_id)
)"""

SCOPED_LINES = f"""
SELECT ticket_id, line_no, year(sold_on)::INT AS year, month(sold_on)::INT AS month,
       week(sold_on)::INT AS week, sold_on AS sale_date, cashier_id, country_code, store_name,
       split_part(ticket_id, '-', 2) AS store_number, currency_code, rfid,
       {IS_OFFLINE} AS is_offline
FROM {ACTIVE_LINES} JOIN store USING (store_id) JOIN currency USING (currency_id)
WHERE sold_on BETWEEN '2021-01-01' AND '2023-03-31' AND store_no IN {REPORTED_STORES}
"""

RESOLVED_LINES = f"""
SELECT ticket_id, line_no,
       if(service_name IS NULL, sku_code, try_cast(item_id AS BIGINT)) AS item_code,
       ean, model_no, coalesce(service_label, model_label) AS model_label,
       family_id, family_label, universe_no, universe_label,
       if(uses_initial, qty_initial, qty) AS qty,
       if(uses_initial, tax_initial, tax) AS tax,
       if(uses_initial, net_initial, net) AS net,
       if(family_id = 3398, unit_price, if(uses_initial, gross_initial, gross)) AS gross,
       if(uses_initial, discount_initial, discount) AS discount
FROM {LINES_WITH_RULES}
"""

LINE_TAX_RATES = f"""
SELECT DISTINCT ticket_id, line_no, {TAX_RATE} AS tax_rate
FROM ticket_line LEFT JOIN (FROM line_tax WHERE tax_name <> 'ECO') USING (ticket_id, line_no)
"""

TICKET_CHANNELS = f"""
SELECT ticket_id, {CHANNEL} AS channel, count(*) AS delivery_rows FROM delivery GROUP BY ALL
"""

TICKET_PAYMENTS = """
SELECT ticket_id, tender_group, payment_method, count(*) AS tender_rows
FROM tender JOIN tender_type USING (tender_type_id) GROUP BY ALL
"""
