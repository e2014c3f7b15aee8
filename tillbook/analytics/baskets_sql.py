"""DuckDB SQL equivalent of the basket KPIs, using the default parameters."""

from tillbook.plans.lines_sql import SALE_LINES, money, units

BASKET_KPIS = f"""
SELECT store_id, currency_id, sale_month, count(*) AS baskets,
       count(*) FILTER (lines = 1) AS single_line_baskets, avg(qty) AS units_per_basket,
       avg(gross)::DOUBLE AS mean_value, median(gross::DECIMAL(38, 3))::DOUBLE AS median_value,
       max(gross) AS max_value
FROM (SELECT store_id, currency_id, sale_month, ticket_id, count(*) AS lines,
             {units("qty")} AS qty, {money("gross")} AS gross
      FROM {SALE_LINES} WHERE ticket_ts IS NOT NULL GROUP BY ALL)
GROUP BY ALL
"""
