"""DuckDB SQL for the report's individual steps, using the default config."""

from tillbook.config import REPORTED_STORES
from tillbook.functions.measures import MEASURES
from tillbook.plans import ledger_sql, performance_sql
from tillbook.plans.ledger import LEDGER_COLUMNS
from tillbook.plans.ledger_sql import TICKET_LEDGER, measure_type
from tillbook.plans.lines_sql import (
    CHANNEL,
    IS_OFFLINE,
    LINE_TAX_RATES,
    LINES_WITH_RULES,
    REPORT_DAYS,
    RESOLVED_LINES,
    SCOPED_LINES,
    TAX_RATE,
    TICKET_CHANNELS,
    TICKET_PAYMENTS,
)
from tillbook.plans.performance import CELL_KEY
from tillbook.plans.performance_sql import (
    CELL_KEY_LIST,
    COMPARABLE_PERFORMANCE,
    REPORTING_SPINE,
)


def _select_lines_sql(columns: str, clauses: str = "") -> str:
    return f"SELECT ticket_id, line_no, {columns} FROM ticket_line {clauses}"


def _item_rule_sql(output_expr: str, rules_query: str, input_columns: str = "") -> str:
    return _select_lines_sql(
        f"item_id, sku_code, {input_columns} ruled.* EXCLUDE (ticket_id, line_no)",
        f"""JOIN sku USING (sku_id)
        JOIN (SELECT ticket_id, line_no, {output_expr} FROM ({rules_query})) AS ruled
        USING (ticket_id, line_no)""",
    )


def _reported_measure_sql(measure: str, input_columns: str = "") -> str:
    input_columns = f"{input_columns} {measure}, {measure}_initial,"
    return _item_rule_sql(
        f"{measure} AS reported_{measure}", RESOLVED_LINES, input_columns
    )


def _join_period_sql(suffix: str, date_column: str) -> str:
    sum_exprs = ", ".join(
        f"sum({name})::{measure_type(name)} AS {name}_{suffix}" for name in MEASURES
    )
    return f"""
    SELECT {", ".join(f"cell.{name}" for name in CELL_KEY)},
           count(ticket_id) AS rows_{suffix}, {sum_exprs}
    FROM ({REPORTING_SPINE}) AS cell
    LEFT JOIN ({TICKET_LEDGER}) AS sold
        ON sold.sale_date = cell.{date_column} AND {performance_sql.as_written_join_condition("sold")}
    GROUP BY ALL
    """


SCAN_FACT = "FROM ticket_line"
SCAN_DIMENSION = "FROM sku"
MATERIALIZE_STAGING_TABLE = SCOPED_LINES
REPLACE_STAGING_TABLE = RESOLVED_LINES
NAMED_SUBQUERY = f"""
SELECT ticket_id, count(DISTINCT [channel]) AS channels,
       count(DISTINCT [tender_group, payment_method]) AS payments, count(*) AS postings
FROM ({TICKET_CHANNELS}) JOIN ({TICKET_PAYMENTS}) USING (ticket_id) GROUP BY ALL
"""

PROJECT_ALIAS = _select_lines_sql(
    ", ".join(f"{name}_initial AS {name}" for name in MEASURES)
)
PROJECT_LITERAL = _select_lines_sql(
    "'INSTORE' AS channel", f"JOIN store USING (store_id) WHERE {IS_OFFLINE}"
)
FILTER_ALL = _select_lines_sql(
    "status, sale_date, store_no",
    f"JOIN store USING (store_id) JOIN ({SCOPED_LINES}) USING (ticket_id, line_no)",
)
FILTER_DATE_WINDOW = _select_lines_sql(
    "ticket_ts", "WHERE ticket_ts >= '2021-01-01' AND ticket_ts < '2023-04-01'"
)
FILTER_NOT_CANCELED = _select_lines_sql("status", "WHERE status <> 'canceled'")
FILTER_STORE_ALLOWLIST = _select_lines_sql(
    "store_id, store_no",
    f"JOIN store USING (store_id) WHERE store_no IN {REPORTED_STORES}",
)
FILTER_OFFLINE_SALES = _select_lines_sql(
    "ordered_ts, line_type, order_type, store_type",
    f"JOIN store USING (store_id) WHERE {IS_OFFLINE}",
)
FILTER_YEAR_TO_DATE = _select_lines_sql(
    "sale_date, comparable_date", f"JOIN {REPORT_DAYS} ON sale_date = ticket_ts::DATE"
)
FILTER_NONZERO = f"FROM ({COMPARABLE_PERFORMANCE}) WHERE qty_n <> 0"

CLASSIFY_CHANNEL = (
    f"SELECT ticket_id, delivery_code, {CHANNEL} AS channel FROM delivery"
)
USES_INITIAL_VALUES = _item_rule_sql("uses_initial", LINES_WITH_RULES)
RESOLVE_ITEM_CODE = _item_rule_sql("item_code", RESOLVED_LINES)
RESOLVE_ITEM_LABEL = _item_rule_sql("model_label", RESOLVED_LINES)
RESOLVE_QUANTITY = _reported_measure_sql("qty")
RESOLVE_TAX = _reported_measure_sql("tax")
RESOLVE_NET = _reported_measure_sql("net")
RESOLVE_GROSS = _reported_measure_sql("gross", "family_id, unit_price,")
RESOLVE_DISCOUNT = _reported_measure_sql("discount")

JOIN_DIMENSIONS = _select_lines_sql(
    "store_no, store_name, currency_code, sku_code",
    "JOIN store USING (store_id) JOIN currency USING (currency_id) JOIN sku USING (sku_id)",
)
JOIN_DELIVERY = _select_lines_sql(
    "channel", f"JOIN ({TICKET_CHANNELS}) USING (ticket_id)"
)
JOIN_TENDER = _select_lines_sql(
    "tender_group, payment_method", f"JOIN ({TICKET_PAYMENTS}) USING (ticket_id)"
)
JOIN_LINE_TAX = _select_lines_sql(
    "tax, tax_rate", f"JOIN ({LINE_TAX_RATES}) USING (ticket_id, line_no)"
)
JOIN_CROSS = f"SELECT {CELL_KEY_LIST} FROM ({REPORTING_SPINE})"
JOIN_CURRENT_PERIOD = _join_period_sql("n", "sale_date")
JOIN_COMPARABLE_PERIOD = _join_period_sql("n_1", "comparable_date")

DEDUP_ROWS = ledger_sql.DEDUPLICATED_POSTINGS
DEDUP_HIDDEN_KEY = ledger_sql.OFFLINE_DUPLICATES
UNION_POSITIONAL = ledger_sql.AS_WRITTEN_POSTINGS
SUM_TO_ITEM_GRAIN = f"SELECT {ledger_sql.build_sum_select_list(LEDGER_COLUMNS)} FROM ({DEDUP_ROWS}) GROUP BY ALL"
REAGGREGATE = ledger_sql.LEDGER_WITHOUT_PAYMENTS
DISTINCT_STORES = f"""
SELECT DISTINCT country_code, store_name, store_number, currency_code FROM ({TICKET_LEDGER})
"""
DISTINCT_VALUES = f"""
SELECT 'payment_method' AS axis, payment_method AS value FROM ({TICKET_LEDGER})
UNION SELECT 'universe_label', universe_label FROM ({TICKET_LEDGER})
"""
UNION_TAGGED = (
    f"SELECT *, unnest(['INSTORE', 'OUTSTORE']) AS channel FROM ({DISTINCT_STORES})"
)
SUM_ZERO_FILLED = COMPARABLE_PERFORMANCE
SORT_MULTI_KEY = REPORTING_SPINE
LIMIT_ROWS = f"{FILTER_NONZERO} ORDER BY payment_method, {CELL_KEY_LIST} LIMIT 1000"

DATE_YEAR = _select_lines_sql("ticket_ts, year(ticket_ts)::INT AS year")
DATE_MONTH = _select_lines_sql("ticket_ts, month(ticket_ts)::INT AS month")
DATE_WEEK = _select_lines_sql("ticket_ts, week(ticket_ts)::INT AS week")
CAST_DATE = _select_lines_sql("ticket_ts, ticket_ts::DATE AS sale_date")
DATE_YEAR_START = _select_lines_sql(
    "ticket_ts, make_date(year(ticket_ts), 1, 1) AS year_start"
)
RUN_CLOCK = _select_lines_sql(
    "DATE '2023-03-31' AS run_date, (run_date - ticket_ts::DATE)::INT AS age_days"
)
SPLIT_STORE_NUMBER = _select_lines_sql(
    "coalesce(string_split(ticket_id, '-')[2], '') AS store_number"
)
CAST_BIGINT = _select_lines_sql("item_id, try_cast(item_id AS BIGINT) AS item_number")
FORMAT_TAX_RATE = (
    f"SELECT ticket_id, line_no, tax_pct, {TAX_RATE} AS tax_rate FROM line_tax"
)
FORMAT_AMOUNT = _select_lines_sql(ledger_sql.FORMATTED_AMOUNTS)
NULL_TO_ZERO = _select_lines_sql(
    ", ".join(
        f"coalesce({name}, 0)::{measure_type(name)} AS {name}" for name in MEASURES
    )
)
