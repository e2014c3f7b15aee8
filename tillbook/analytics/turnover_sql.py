"""The turnover analytics in plain DuckDB SQL, using the default parameters."""

from tillbook.plans.lines_sql import (
    ACTIVE_LINES,
    SERVICES,
    TICKET_CHANNELS,
    money,
    units,
)

_DATED_LINES = f"(FROM {ACTIVE_LINES} WHERE ticket_ts IS NOT NULL)"

SALES_ROLLUP = f"""
SELECT year, currency_id,
       CASE grouping(country_code, store_id)
            WHEN 0 THEN 'store' WHEN 1 THEN 'country' ELSE 'all' END AS place_level,
       country_code, store_id,
       CASE grouping(universe_label, family_id)
            WHEN 0 THEN 'family' WHEN 1 THEN 'universe' ELSE 'all' END AS product_level,
       universe_label, family_id, count(DISTINCT ticket_id) AS tickets,
       {units("qty")} AS qty, {money("net")} AS net, {money("gross")} AS gross
FROM (SELECT *, year(ticket_ts)::INT AS year
      FROM {_DATED_LINES} LEFT JOIN store USING (store_id) LEFT JOIN sku USING (sku_id))
GROUP BY year, currency_id, ROLLUP (country_code, store_id), ROLLUP (universe_label, family_id)
"""

PAYMENT_MIX = f"""
WITH paid AS (
    SELECT ticket_id,
           array_to_string(list_sort(list(DISTINCT coalesce(payment_method, 'UNKNOWN'))), '+')
               AS paid_with
    FROM tender JOIN tender_type USING (tender_type_id) GROUP BY ALL)
SELECT *, tickets / sum(tickets) OVER (PARTITION BY store_id, currency_id, sale_month)
              AS ticket_share
FROM (SELECT store_id, currency_id, sale_month, coalesce(paid_with, 'NONE') AS methods,
             count(DISTINCT ticket_id) AS tickets, {money("gross")} AS gross
      FROM {_DATED_LINES} LEFT JOIN paid USING (ticket_id) GROUP BY ALL)
"""

CHANNEL_MIX = f"""
WITH handed_over AS (
    SELECT ticket_id, coalesce(string_agg(channel, '+' ORDER BY channel), '') AS channels
    FROM ({TICKET_CHANNELS}) GROUP BY ALL)
SELECT store_id, sale_month, count(*) AS tickets,
       count(*) FILTER (channels = 'INSTORE') AS instore,
       count(*) FILTER (channels = 'OUTSTORE') AS outstore,
       count(*) FILTER (channels = 'INSTORE+OUTSTORE') AS both_channels,
       count(*) FILTER (channels = '') AS unmapped,
       count(*) FILTER (channels IS NULL) AS no_delivery,
       (outstore + both_channels) / tickets AS outstore_share
FROM (SELECT DISTINCT store_id, sale_month, ticket_id FROM {_DATED_LINES})
LEFT JOIN handed_over USING (ticket_id) GROUP BY 1, 2
"""

TAX_SUMMARY = f"""
WITH taxed AS (
    SELECT ticket_id, line_no, list(DISTINCT tax_pct) AS rates
    FROM line_tax WHERE tax_name <> 'ECO' AND tax_pct IS NOT NULL GROUP BY ALL)
SELECT country_code, currency_id, sale_month,
       if(rates IS NULL, 'none', if(len(rates) = 1, 'single', 'several')) AS rate_case,
       if(len(rates) = 1, rates[1], NULL) AS tax_pct, count(*) AS lines,
       {money("net")} AS net, {money("tax")} AS tax, {money("gross")} AS gross
FROM {_DATED_LINES} LEFT JOIN store USING (store_id) LEFT JOIN taxed USING (ticket_id, line_no)
GROUP BY ALL
"""

ITEM_RULE_IMPACT = f"""
WITH ruled AS (
    SELECT *, CASE WHEN family_id = 3398 THEN 'unit_price'
                   WHEN service_name IS NOT NULL THEN service_name
                   WHEN sku_code = 0 AND item_id <> '1000000001' THEN 'placeholder'
                   ELSE 'regular' END AS item_rule,
           CASE item_rule WHEN 'unit_price' THEN unit_price WHEN 'regular' THEN gross
                ELSE gross_initial END AS reported
    FROM {_DATED_LINES} JOIN sku USING (sku_id) LEFT JOIN {SERVICES} USING (item_id))
SELECT store_id, currency_id, sale_month, item_rule, count(*) AS lines,
       {money("gross")} AS booked_gross, {money("reported")} AS reported_gross,
       reported_gross - booked_gross AS difference
FROM ruled GROUP BY 1, 2, 3, 4
"""
