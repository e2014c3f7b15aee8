"""Reference DuckDB SQL for the ledger and its display table, using the default parameters."""

from tillbook.functions.measures import AMOUNTS, MEASURES
from tillbook.plans.ledger import DISPLAY_COLUMNS, LEDGER_COLUMNS
from tillbook.plans.lines_sql import (
    LINE_TAX_RATES,
    RESOLVED_LINES,
    SCOPED_LINES,
    TICKET_CHANNELS,
    TICKET_PAYMENTS,
)


def measure_type(name: str) -> str:
    return "DECIMAL(38, 2)" if name in AMOUNTS else "BIGINT"


def build_sum_select_list(columns: tuple[str, ...]) -> str:
    """Build a select list that sums the measures in `columns` and passes the others through."""
    return ", ".join(
        f"sum({name})::{measure_type(name)} AS {name}" if name in MEASURES else name
        for name in columns
    )


def format_amount_sql(name: str) -> str:
    return f"""
    CASE WHEN {name} >= 1e9 THEN ' ### ### ###.###'
         WHEN {name} <= -1e9 THEN '-### ### ###.###'
         ELSE lpad(if({name} < 0, '-', '')
                   || replace(format('{{:,}}', trunc(abs({name}))::BIGINT), ',', ' ')
                   || right({name}::DECIMAL(28, 3)::VARCHAR, 4), 16, ' ') END"""


LEDGER_SELECT_LIST = ", ".join(LEDGER_COLUMNS)
FORMATTED_AMOUNTS = ", ".join(
    f"{format_amount_sql(name)} AS {name}" for name in AMOUNTS
)

LINE_COMBINATIONS = f"""(
    FROM ({SCOPED_LINES})
    JOIN ({RESOLVED_LINES}) USING (ticket_id, line_no)
    JOIN ({LINE_TAX_RATES}) USING (ticket_id, line_no)
    JOIN ({TICKET_CHANNELS}) USING (ticket_id)
    JOIN ({TICKET_PAYMENTS}) USING (ticket_id)
)"""

DEDUPLICATED_POSTINGS = f"SELECT DISTINCT {LEDGER_SELECT_LIST} FROM {LINE_COMBINATIONS}"

OFFLINE_DUPLICATES = f"""
SELECT * REPLACE ('INSTORE' AS channel, store_name AS country_code, country_code AS store_name)
FROM ({DEDUPLICATED_POSTINGS} WHERE is_offline)
"""

AS_WRITTEN_POSTINGS = f"({DEDUPLICATED_POSTINGS}) UNION ALL ({OFFLINE_DUPLICATES})"

CORRECTED_POSTINGS = f"""
SELECT DISTINCT line_no, {LEDGER_SELECT_LIST}
FROM (SELECT * REPLACE (if(is_offline, 'INSTORE', channel) AS channel) FROM {LINE_COMBINATIONS})
"""

TICKET_LEDGER = f"SELECT {build_sum_select_list(LEDGER_COLUMNS)} FROM ({AS_WRITTEN_POSTINGS}) GROUP BY ALL"

TICKET_LEDGER_CORRECTED = f"""
SELECT {build_sum_select_list(LEDGER_COLUMNS)} FROM ({CORRECTED_POSTINGS}) GROUP BY ALL
"""

LEDGER_WITHOUT_PAYMENTS = f"SELECT {build_sum_select_list(DISPLAY_COLUMNS)} FROM ({TICKET_LEDGER}) GROUP BY ALL"

LEDGER_DISPLAY = (
    f"SELECT * REPLACE ({FORMATTED_AMOUNTS}) FROM ({LEDGER_WITHOUT_PAYMENTS})"
)

LEDGER_DISPLAY_CORRECTED = f"""
SELECT * REPLACE ({FORMATTED_AMOUNTS})
FROM (SELECT DISTINCT * EXCLUDE (payment_method, tender_group) FROM ({TICKET_LEDGER_CORRECTED}))
"""

ALLOCATED_LEDGER = f"""
SELECT ticket_id, line_no, channel, tender_group, payment_method, tax_rate, sale_date,
       store_number, currency_code, item_code, share,
       qty * share AS qty, net * share AS net, gross * share AS gross
FROM (SELECT *, 1 / count(*) OVER (PARTITION BY ticket_id, line_no) AS share
      FROM ({CORRECTED_POSTINGS}))
"""
