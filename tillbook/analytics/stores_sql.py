"""DuckDB SQL equivalents of the store analytics, using the default parameters."""

from tillbook.plans.lines_sql import ACTIVE_LINES, money

_EVERY_STORE_DAY = f"""(
    WITH traded AS (
        SELECT store_id, sold_on AS sale_date, count(DISTINCT ticket_id) AS tickets
        FROM {ACTIVE_LINES}
        WHERE store_id IS NOT NULL AND sold_on BETWEEN '2021-01-01' AND '2023-03-31' GROUP BY ALL)
    SELECT store_id, sale_date, first_sale, coalesce(tickets, 0) AS tickets
    FROM (SELECT *, unnest(generate_series(DATE '2021-01-01', DATE '2023-03-31', INTERVAL 1 DAY)
                          )::DATE AS sale_date
          FROM (SELECT store_id, min(sale_date) AS first_sale FROM traded GROUP BY ALL))
    LEFT JOIN traded USING (store_id, sale_date)
)"""

WEEKLY_STORE_RANKING = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY currency_id, week_start ORDER BY net DESC)::INT
                  AS store_rank
    FROM (SELECT currency_id, date_trunc('week', sold_on)::DATE AS week_start, store_id,
                 isoyear(sold_on)::INT AS iso_year, week(sold_on)::INT AS iso_week,
                 {money("net")} AS net
          FROM {ACTIVE_LINES}
          WHERE store_id IS NOT NULL AND currency_id IS NOT NULL AND sold_on IS NOT NULL
          GROUP BY ALL))
FROM ranked
LEFT JOIN (SELECT currency_id, week_start + 7 AS week_start, store_id, store_rank AS previous_rank
           FROM ranked) USING (currency_id, week_start, store_id)
"""

STORE_TRADING_GAPS = f"""
SELECT store_id, min(sale_date) AS first_date, max(sale_date) AS last_date,
       count(*)::INT AS idle_days,
       CASE WHEN first_date = '2021-01-01' THEN 'before_first_sale'
            WHEN last_date = '2023-03-31' THEN 'ongoing' ELSE 'between' END AS kind
FROM (SELECT *, sum(tickets) OVER (PARTITION BY store_id ORDER BY sale_date) AS sold_so_far
      FROM {_EVERY_STORE_DAY})
WHERE tickets = 0 GROUP BY store_id, sold_so_far HAVING idle_days >= 3
"""

UNUSUAL_STORE_DAYS = f"""
WITH days AS {_EVERY_STORE_DAY},
tested AS (
    SELECT *, sale_date - 7 * unnest([1, 2, 3, 4, 5, 6, 7, 8]) AS earlier_date
    FROM days WHERE sale_date >= first_sale + 56)
SELECT tested.store_id, tested.sale_date, tested.tickets, median(days.tickets::DOUBLE) AS usual,
       mad(days.tickets::DOUBLE) AS spread, (tested.tickets - usual) / greatest(spread, 1) AS score
FROM tested JOIN days ON days.store_id = tested.store_id AND days.sale_date = earlier_date
GROUP BY 1, 2, 3 HAVING abs(score) > 5
"""

HOURLY_TRAFFIC = f"""
WITH visits AS (
    SELECT store_id, ticket_id, isodow(min(ticket_ts))::INT AS iso_weekday,
           hour(min(ticket_ts))::INT AS hour_of_day
    FROM {ACTIVE_LINES}
    WHERE order_type = 'offline' AND store_id IS NOT NULL AND ticket_ts IS NOT NULL GROUP BY 1, 2),
slots AS (
    SELECT store_id, (slot // 24 + 1)::INT AS iso_weekday, (slot % 24)::INT AS hour_of_day
    FROM (SELECT store_id, unnest(range(168)) AS slot FROM (SELECT DISTINCT store_id FROM visits)))
SELECT *, tickets / sum(tickets) OVER (PARTITION BY store_id) AS share,
       tickets = max(tickets) OVER (PARTITION BY store_id) AS is_peak
FROM (SELECT store_id, iso_weekday, hour_of_day, count(ticket_id) AS tickets
      FROM slots LEFT JOIN visits USING (store_id, iso_weekday, hour_of_day) GROUP BY ALL)
"""

CASHIER_EXCEPTIONS = """
WITH cashiers AS (
    SELECT store_id, cashier_id, count(DISTINCT ticket_id) AS tickets,
           count(DISTINCT ticket_id) FILTER (status = 'canceled') AS canceled_tickets,
           count(DISTINCT ticket_id) FILTER (line_type = 'return') AS return_tickets,
           count(DISTINCT ticket_id) FILTER (discount > 0) AS discounted_tickets
    FROM ticket_line WHERE store_id IS NOT NULL AND cashier_id IS NOT NULL GROUP BY ALL)
SELECT * EXCLUDE (peer_tickets, peer_canceled), canceled_tickets / tickets AS cancel_rate,
       peer_canceled / nullif(peer_tickets, 0) AS peer_cancel_rate,
       tickets >= 20 AND canceled_tickets * peer_tickets > 2 * peer_canceled * tickets AS flagged
FROM (SELECT *, sum(tickets) OVER (PARTITION BY store_id) - tickets AS peer_tickets,
             sum(canceled_tickets) OVER (PARTITION BY store_id) - canceled_tickets AS peer_canceled
      FROM cashiers)
"""
