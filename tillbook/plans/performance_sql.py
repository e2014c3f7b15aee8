"""The grid and the comparison in plain DuckDB SQL, under the default parameters."""

from tillbook.functions.measures import MEASURES
from tillbook.plans.ledger_sql import (
    LEDGER_DISPLAY,
    TICKET_LEDGER,
    TICKET_LEDGER_CORRECTED,
    measure_type,
)
from tillbook.plans.lines_sql import REPORT_DAYS
from tillbook.plans.performance import CELL_KEY, SPINE_COLUMNS, SPINE_ORDER

CELL_KEY_LIST = ", ".join(CELL_KEY)
_CELL_COLUMNS = ", ".join(
    f"cell.{name}" for name in ("year", "month", "week", *CELL_KEY)
)


def build_spine_sql(ledger: str) -> str:
    return f"""
    WITH seen AS MATERIALIZED ({ledger}),
    stores AS (SELECT DISTINCT country_code, store_name, store_number, currency_code FROM seen),
    channels AS (SELECT *, unnest(['INSTORE', 'OUTSTORE']) AS channel FROM stores),
    methods AS (
        SELECT *, unnest((SELECT list(DISTINCT payment_method) FROM seen)) AS payment_method
        FROM channels),
    universes AS (
        SELECT *, unnest((SELECT list(DISTINCT universe_label) FROM seen)) AS universe_label
        FROM methods),
    dated AS (
        SELECT *, unnest((SELECT list(sale_date) FROM {REPORT_DAYS})) AS sale_date FROM universes)
    SELECT {", ".join(SPINE_COLUMNS)}
    FROM (SELECT *, year(sale_date)::INT AS year, month(sale_date)::INT AS month,
                 week(sale_date)::INT AS week
          FROM dated JOIN calendar USING (sale_date))
    """


def _cell_join_condition(alias: str, equals: str, ignored: tuple[str, ...]) -> str:
    columns = [name for name in CELL_KEY if name not in ("sale_date", *ignored)]
    return " AND ".join(f"{alias}.{name} {equals} cell.{name}" for name in columns)


def as_written_join_condition(alias: str) -> str:
    """A ledger row fits `cell` in all but date and currency, with null equal to nothing."""
    return _cell_join_condition(alias, "=", ("currency_code",))


def _period_sums_sql(current: str, comparable: str) -> str:
    return ", ".join(
        f"coalesce(sum({value.format(name)}), 0)::{measure_type(name)} AS {name}_{suffix}"
        for name in MEASURES
        for suffix, value in (("n", current), ("n_1", comparable))
    )


def _build_preview_sql(performance: str) -> str:
    return f"SELECT payment_method FROM ({performance}) WHERE qty_n <> 0 ORDER BY ALL LIMIT 1000"


REPORTING_SPINE = f"{build_spine_sql(TICKET_LEDGER)} ORDER BY {', '.join(SPINE_ORDER)}"

REPORTING_SPINE_CORRECTED = build_spine_sql(TICKET_LEDGER_CORRECTED)

# Forms the pairs of current and comparable rows that the job only counts.
COMPARABLE_PERFORMANCE = f"""
WITH ledger AS MATERIALIZED ({TICKET_LEDGER})
SELECT {_CELL_COLUMNS}, {_period_sums_sql("present.{}", "past.{}")}
FROM ({build_spine_sql("FROM ledger")}) AS cell
LEFT JOIN ledger AS present
    ON present.sale_date = cell.sale_date AND {as_written_join_condition("present")}
LEFT JOIN ledger AS past
    ON past.sale_date = cell.comparable_date AND {as_written_join_condition("past")}
GROUP BY ALL
"""

COMPARABLE_PERFORMANCE_CORRECTED = f"""
WITH ledger AS MATERIALIZED ({TICKET_LEDGER_CORRECTED})
SELECT {_CELL_COLUMNS},
       {_period_sums_sql("if(is_current, ledger.{}, NULL)", "if(is_current, NULL, ledger.{})")}
FROM (SELECT *, unnest([sale_date, comparable_date]) AS shown, unnest([true, false]) AS is_current
      FROM ({build_spine_sql("FROM ledger")})) AS cell
LEFT JOIN ledger
    ON ledger.sale_date = cell.shown AND {_cell_join_condition("ledger", "IS NOT DISTINCT FROM", ())}
GROUP BY ALL
"""

ACTIVE_PAYMENT_METHODS = _build_preview_sql(COMPARABLE_PERFORMANCE)

ACTIVE_PAYMENT_METHODS_CORRECTED = _build_preview_sql(COMPARABLE_PERFORMANCE_CORRECTED)

CASH_REPORT_RUN = f"""
SELECT 'ticket_ledger' AS result_name, count(*) AS row_count,
       coalesce(sum(qty), 0)::BIGINT AS qty_total FROM ({TICKET_LEDGER})
UNION ALL SELECT 'ledger_display', count(*), coalesce(sum(qty), 0)::BIGINT FROM ({LEDGER_DISPLAY})
UNION ALL SELECT 'reporting_spine', count(*), NULL FROM ({REPORTING_SPINE})
UNION ALL SELECT 'comparable_performance', count(*), coalesce(sum(qty_n), 0)::BIGINT
          FROM ({COMPARABLE_PERFORMANCE})
UNION ALL SELECT 'active_payment_methods', count(*), NULL FROM ({ACTIVE_PAYMENT_METHODS})
"""
