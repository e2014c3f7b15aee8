"""DuckDB SQL equivalents of the growth analytics, using the default parameters."""

from tillbook.plans.lines_sql import ACTIVE_LINES, REPORT_DAYS, SALE_LINES, money, units

_DAILY_TOTALS = f"""(
    SELECT store_id, currency_id, sold_on, {units("qty")} AS qty, {money("net")} AS net
    FROM {ACTIVE_LINES} GROUP BY ALL
)"""

LIKE_FOR_LIKE_GROWTH = f"""
WITH daily AS {_DAILY_TOTALS}
SELECT present.store_id, present.currency_id, date_trunc('month', sale_date)::DATE AS sale_month,
       count(*) AS day_pairs, {money("present.net")} AS net_n, {money("past.net")} AS net_n_1,
       if(net_n_1 > 0, (net_n - net_n_1)::DOUBLE / net_n_1, NULL) AS growth
FROM calendar
JOIN daily AS present ON present.sold_on = sale_date
JOIN daily AS past ON past.sold_on = comparable_date
    AND past.store_id = present.store_id AND past.currency_id = present.currency_id
GROUP BY 1, 2, 3
"""


def _series_net_sql(date_col: str) -> str:
    return f"""(
    SELECT {money("net")} FROM sold
    WHERE sold.sold_on = days.{date_col}
      AND sold.store_id IS NOT DISTINCT FROM days.store_id
      AND sold.currency_id IS NOT DISTINCT FROM days.currency_id
      AND sold.universe_label IS NOT DISTINCT FROM days.universe_label)"""


YEAR_TO_DATE_RUNNING = f"""
WITH sold AS (FROM {ACTIVE_LINES} JOIN sku USING (sku_id)),
days AS (
    FROM (SELECT *, unnest((SELECT list(sale_date) FROM {REPORT_DAYS})) AS sale_date
          FROM (SELECT DISTINCT store_id, currency_id, universe_label FROM sold))
    JOIN calendar USING (sale_date))
SELECT *, sum(net_n) OVER this_month AS mtd_n, sum(net_n_1) OVER this_month AS mtd_n_1,
       sum(net_n) OVER this_year AS ytd_n, sum(net_n_1) OVER this_year AS ytd_n_1
FROM (SELECT * EXCLUDE (comparable_date),
             {_series_net_sql("sale_date")} AS net_n, {_series_net_sql("comparable_date")} AS net_n_1
      FROM days)
WINDOW this_year AS (PARTITION BY store_id, currency_id, universe_label ORDER BY sale_date),
       this_month AS (PARTITION BY store_id, currency_id, universe_label, month(sale_date)
                      ORDER BY sale_date)
"""

PRICE_VOLUME_BRIDGE = f"""
WITH sold AS (
    SELECT *, sold_on BETWEEN '2023-01-01' AND '2023-03-31' AS is_current,
           sold_on IN (SELECT comparable_date FROM {REPORT_DAYS}) AS is_earlier
    FROM {SALE_LINES} JOIN sku USING (sku_id) WHERE qty > 0 AND net IS NOT NULL),
articles AS (
    SELECT currency_id, family_id, sku_id,
           sum(qty) FILTER (is_current) AS q1, sum(net) FILTER (is_current) AS v1,
           sum(qty) FILTER (is_earlier) AS q0, sum(net) FILTER (is_earlier) AS v0
    FROM sold WHERE is_current OR is_earlier GROUP BY ALL),
effects AS (
    SELECT *, (q1 - q0) * (v0 * 100)::HUGEINT AS cents,
           (cents // q0 + if(2 * abs(cents % q0) >= q0, sign(cents), 0))::DECIMAL(30, 0) * 0.01
               AS volume
    FROM articles)
SELECT currency_id, family_id, {money("v0")} AS net_n_1, {money("volume")} AS volume_effect,
       {money("v1 - v0 - volume")} AS price_effect,
       {money("if(v0 IS NULL, v1, 0)")} AS new_effect,
       {money("if(v1 IS NULL, -v0, 0)")} AS lost_effect, {money("v1")} AS net_n
FROM effects GROUP BY ALL
"""

MULTI_YEAR_COMPARABLES = f"""
WITH RECURSIVE walk AS (
    SELECT sale_date, 0 AS steps_back, sale_date AS compared_date FROM {REPORT_DAYS}
    UNION ALL
    SELECT walk.sale_date, steps_back + 1, comparable_date
    FROM walk JOIN calendar ON calendar.sale_date = compared_date
    WHERE comparable_date < compared_date)
SELECT sale_date, steps_back, store_id, currency_id, compared_date, qty, net
FROM walk JOIN {_DAILY_TOTALS} ON sold_on = compared_date
"""
