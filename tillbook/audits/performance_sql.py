"""The performance report audits in plain DuckDB SQL, using the default parameters."""

from tillbook.plans.ledger_sql import TICKET_LEDGER
from tillbook.plans.lines_sql import money, units
from tillbook.plans.performance_sql import (
    CELL_KEY_LIST,
    COMPARABLE_PERFORMANCE,
    COMPARABLE_PERFORMANCE_CORRECTED,
)
from tillbook.sources import FACTS

PERFORMANCE_RECONCILIATION = f"""
WITH marked AS (
    SELECT *, store_name || country_code || channel || payment_method || universe_label IS NULL
              OR sale_date NOT IN (SELECT sale_date FROM calendar) AS is_unreachable
    FROM ({TICKET_LEDGER}) WHERE sale_date >= '2023-01-01'),
booked AS (
    SELECT store_number, sale_date, {units("qty")} AS ledger_qty,
           {units("if(is_unreachable, qty, 0)")} AS unreachable_qty
    FROM marked GROUP BY ALL),
compared AS (
    SELECT booked.*, {units("qty_n")} AS reported_qty
    FROM booked LEFT JOIN ({COMPARABLE_PERFORMANCE}) USING (store_number, sale_date) GROUP BY ALL)
SELECT *, reported_qty - ledger_qty + unreachable_qty AS inflation_qty,
       reported_qty = ledger_qty AS agrees
FROM compared
"""

_FACTS_AS_OF_RUN_DATE = ", ".join(
    f"{name} AS (FROM main.{name} WHERE loaded_ts < '2023-04-01')" for name in FACTS
)
_MEASURE_AGGREGATORS = {
    "qty_n": units,
    "gross_n": money,
    "qty_n_1": units,
    "gross_n_1": money,
}
_OLD_AND_NEW_TOTALS = ", ".join(
    aggregate(f"if(edition = '{version}', {metric}, 0)") + f" AS {version}_{metric}"
    for metric, aggregate in _MEASURE_AGGREGATORS.items()
    for version in ("old", "new")
)

PERFORMANCE_RESTATEMENT = f"""
SELECT {CELL_KEY_LIST}, {_OLD_AND_NEW_TOTALS}
FROM ((WITH {_FACTS_AS_OF_RUN_DATE} SELECT *, 'old' AS edition FROM ({COMPARABLE_PERFORMANCE_CORRECTED}))
      UNION ALL SELECT *, 'new' FROM ({COMPARABLE_PERFORMANCE_CORRECTED}))
GROUP BY {CELL_KEY_LIST}
HAVING {" OR ".join(f"old_{metric} <> new_{metric}" for metric in _MEASURE_AGGREGATORS)}
"""


def _monthly_gross_sql(mode: str, performance_query: str) -> str:
    return f"""(
    SELECT store_number, [currency_code] AS currency,
           date_trunc('month', sale_date)::DATE AS sale_month,
           sum(gross_n) AS {mode}_gross_n, sum(gross_n_1) AS {mode}_gross_n_1,
           if(sum(gross_n_1) > 0, sum(gross_n - gross_n_1)::DOUBLE / sum(gross_n_1), NULL)
               AS {mode}_growth
    FROM ({performance_query}) GROUP BY ALL)"""


CORRECTION_IMPACT = f"""
SELECT store_number, currency[1] AS currency_code, * EXCLUDE (store_number, currency)
FROM {_monthly_gross_sql("as_written", COMPARABLE_PERFORMANCE)}
JOIN {_monthly_gross_sql("corrected", COMPARABLE_PERFORMANCE_CORRECTED)}
USING (store_number, currency, sale_month)
WHERE as_written_gross_n <> 0 OR as_written_gross_n_1 <> 0
   OR corrected_gross_n <> 0 OR corrected_gross_n_1 <> 0
"""
