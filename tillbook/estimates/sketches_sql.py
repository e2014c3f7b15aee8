"""DuckDB reference queries for the exact values that the sketches estimate."""

from tillbook.plans.lines_sql import ACTIVE_LINES, SALE_LINES
from tillbook.sources.schemas import FACTS, SCHEMAS

EXACT_TICKET_COUNTS = f"""
SELECT grouping(store_id) = 0 AS by_store, grouping(sale_month) = 0 AS by_month,
       grouping(universe_label) = 0 AS by_universe, store_id, sale_month, universe_label,
       count(DISTINCT ticket_id) AS tickets
FROM {ACTIVE_LINES} JOIN sku USING (sku_id) WHERE ticket_ts IS NOT NULL
GROUP BY CUBE (store_id, sale_month, universe_label) HAVING tickets > 0
"""

SORTED_BASKET_VALUES = f"""
SELECT currency_id, year, list(gross ORDER BY gross) AS basket_values
FROM (SELECT currency_id, year(ticket_ts) AS year, ticket_id, sum(gross) AS gross FROM {SALE_LINES}
      WHERE currency_id IS NOT NULL AND ticket_ts IS NOT NULL AND gross IS NOT NULL GROUP BY ALL)
GROUP BY ALL
"""

APPROX_BEST_SELLERS = f"""
SELECT store_id, sku_id, count(*) AS lines,
       sum(count(*)) OVER (PARTITION BY store_id)::BIGINT AS store_lines
FROM {SALE_LINES} WHERE store_id IS NOT NULL AND sku_id IS NOT NULL
GROUP BY 1, 2 QUALIFY lines * 100 >= store_lines
"""

STORE_ASSORTMENTS = f"""
SELECT store_id, list(DISTINCT sku_id) AS sku_ids
FROM {SALE_LINES} WHERE store_id IS NOT NULL AND sku_id IS NOT NULL GROUP BY ALL
"""

EXACT_SOURCE_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_values
    FROM {table}
    """ for table in FACTS for column in SCHEMAS[table].names)
