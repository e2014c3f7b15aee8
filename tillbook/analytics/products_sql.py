"""DuckDB SQL equivalents of the product analytics, using the default parameters."""

from tillbook.plans.lines_sql import ACTIVE_LINES, SALE_LINES, money, units

TOP_MODELS = f"""
SELECT year, store_id, currency_id, universe_label,
       row_number() OVER (PARTITION BY year, store_id, currency_id, universe_label
                          ORDER BY net DESC, model_no)::INT AS place,
       model_no, qty, net
FROM (SELECT year(ticket_ts)::INT AS year, store_id, currency_id, universe_label, model_no,
             {units("qty")} AS qty, {money("net")} AS net
      FROM {ACTIVE_LINES} JOIN sku USING (sku_id)
      WHERE ticket_ts IS NOT NULL AND model_no IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10
"""

ABC_CLASSES = f"""
WITH articles AS (
    SELECT currency_id, sku_id, {money("net")} AS net FROM {ACTIVE_LINES}
    WHERE currency_id IS NOT NULL AND sku_id IS NOT NULL GROUP BY ALL)
SELECT * EXCLUDE (all_net),
       CASE WHEN cumulative_net - net < 0.80 * all_net THEN 'A'
            WHEN cumulative_net - net < 0.95 * all_net THEN 'B' ELSE 'C' END AS abc_class
FROM (SELECT *, row_number() OVER best_first AS place, sum(net) OVER best_first AS cumulative_net,
             sum(net) OVER (PARTITION BY currency_id) AS all_net
      FROM articles WHERE net > 0
      WINDOW best_first AS (PARTITION BY currency_id ORDER BY net DESC, sku_id))
"""

DISCOUNT_DEPTH = f"""
SELECT sale_month, currency_id, universe_label,
       [top FOR top IN range(0, 101, 10) IF 100 * discount <= top * (gross + discount)][1]::INT
           AS band,
       count(*) AS lines, {units("qty")} AS qty,
       {money("gross")} AS gross, {money("discount")} AS discount
FROM (SELECT * REPLACE (coalesce(discount, 0)::DECIMAL(28, 2) AS discount) FROM {SALE_LINES})
JOIN sku USING (sku_id)
WHERE ticket_ts IS NOT NULL AND gross >= 0 AND discount >= 0 AND gross + discount > 0
GROUP BY 1, 2, 3, 4
"""

PRICE_HISTORY = f"""
WITH days AS (
    SELECT DISTINCT ON (sku_id, currency_id, sold_on) *
    FROM (SELECT sku_id, currency_id, sold_on, unit_price, count(*) AS lines FROM {SALE_LINES}
          WHERE sku_id IS NOT NULL AND currency_id IS NOT NULL
            AND sold_on IS NOT NULL AND unit_price IS NOT NULL GROUP BY ALL)
    ORDER BY lines DESC, unit_price DESC),
periods AS (
    SELECT sku_id, currency_id, unit_price, run, min(sold_on) AS valid_from,
           count(*) AS selling_days
    FROM (SELECT *, row_number() OVER (PARTITION BY sku_id, currency_id ORDER BY sold_on)
                    - row_number() OVER (PARTITION BY sku_id, currency_id, unit_price
                                         ORDER BY sold_on) AS run
          FROM days)
    GROUP BY ALL)
SELECT sku_id, currency_id, valid_from, lead(valid_from) OVER in_order AS valid_to, unit_price,
       lag(unit_price) OVER in_order AS previous_price, selling_days
FROM periods WINDOW in_order AS (PARTITION BY sku_id, currency_id ORDER BY valid_from)
"""
