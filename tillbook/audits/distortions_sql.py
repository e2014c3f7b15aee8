"""The distortion audits in plain DuckDB SQL, using the default parameters."""

from tillbook.plans.lines_sql import ACTIVE_LINES, REPORT_DAYS

_PRICE_BAND = """[prices[(len(prices) - 1) * twentieths // 20 + 1] FOR twentieths IN [1, 10, 19]]"""

MISTYPED_PRICES = f"""
WITH priced AS (
    SELECT *, [currency_id] AS currency,
           if(family_id = 3398 OR sku_code = 0, NULL, sku_id) AS article
    FROM {ACTIVE_LINES} LEFT JOIN sku USING (sku_id) WHERE unit_price > 0),
articles AS (
    SELECT DISTINCT ON (article, currency) article, currency,
           [unit_price, unit_price, unit_price] AS of_article
    FROM (SELECT article, currency, unit_price, count(*) AS lines FROM priced GROUP BY ALL)
    WHERE lines >= 3 ORDER BY lines DESC, unit_price),
families AS (
    SELECT family_id, currency, {_PRICE_BAND} AS of_family
    FROM (SELECT family_id, currency, list_sort(list(unit_price)) AS prices
          FROM priced GROUP BY ALL)
    WHERE len(prices) >= 40),
currencies AS (
    SELECT currency, {_PRICE_BAND} AS of_currency
    FROM (SELECT currency, list_sort(list(unit_price)) AS prices FROM priced GROUP BY ALL)),
judged AS (
    SELECT *, coalesce(of_article, of_family, of_currency) AS band
    FROM priced LEFT JOIN articles USING (article, currency)
    LEFT JOIN families USING (family_id, currency) JOIN currencies USING (currency))
SELECT ticket_id, line_no, sku_id, currency_id, unit_price,
       if(of_article IS NULL, if(of_family IS NULL, 'currency', 'family'), 'article') AS yardstick,
       band[1] AS usual_low, band[2] AS usual_price, band[3] AS usual_high,
       (qty * (unit_price - usual_price))::DECIMAL(38, 2) AS excess_gross
FROM judged WHERE unit_price >= 10 * usual_high OR 10 * unit_price <= usual_low
"""

INCONSISTENT_TICKETS = """
SELECT ticket_id, count(DISTINCT line_no) AS lines, concat_ws(',',
           if(count(DISTINCT [store_id]) > 1, 'store_id', NULL),
           if(count(DISTINCT [currency_id]) > 1, 'currency_id', NULL),
           if(count(DISTINCT [ticket_ts::DATE]) > 1, 'sale_date', NULL),
           if(count(DISTINCT [status]) > 1, 'status', NULL)) AS differs_in
FROM ticket_line GROUP BY ticket_id HAVING differs_in <> ''
"""

LABEL_VARIANTS = f"""
WITH labelled (sku_id, level, number, label) AS (
    SELECT sku_id, 'universe', universe_no, universe_label FROM sku
    UNION ALL SELECT sku_id, 'family', family_id, family_label FROM sku),
labels AS (
    SELECT level, number, label, count(DISTINCT sku_id) AS skus, count(ticket_id) AS lines
    FROM labelled LEFT JOIN {ACTIVE_LINES} USING (sku_id) GROUP BY ALL)
FROM labels
JOIN (SELECT DISTINCT ON (level, number) level, number, label AS usual_label
      FROM labels WHERE label IS NOT NULL ORDER BY skus DESC, label) USING (level, number)
WHERE label IS DISTINCT FROM usual_label
"""

CALENDAR_EXCEPTIONS = f"""
SELECT sold_on AS sale_date, comparable_date, tickets, concat_ws(',',
           if(calendar.sale_date IS NULL, 'not_in_calendar',
              if(comparable_date IS NULL, 'no_comparable_day', NULL)),
           if(comparable_date IN (SELECT comparable_date FROM {REPORT_DAYS}
                                  GROUP BY ALL HAVING count(*) > 1),
              'shared_comparable_day', NULL),
           if((sold_on - comparable_date) % 7 <> 0, 'other_weekday', NULL),
           if(comparable_date >= sold_on, 'not_earlier', NULL)) AS findings
FROM (SELECT sold_on, count(DISTINCT ticket_id) AS tickets FROM {ACTIVE_LINES}
      WHERE sold_on BETWEEN '2023-01-01' AND '2023-03-31' GROUP BY ALL)
LEFT JOIN calendar ON calendar.sale_date = sold_on
WHERE findings <> ''
"""
