"""Source row builders with defaults, so that tests specify only the relevant fields.

All store, product and sales data is synthetic.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook.sources.schemas import SCHEMAS

Row = dict[str, Any]

NOON = datetime(2023, 3, 1, 12)
DEBIT, CASH = 1, 2
EUR, CHF = 1, 2


def line(ticket_id: str, line_no: int = 1, **overrides: Any) -> Row:
    """Build a ticket line. Defaults to one unit sold online at noon, for 10 net and 12 gross."""
    return {
        "ticket_id": ticket_id,
        "line_no": line_no,
        "ticket_ts": NOON,
        "cashier_id": 1,
        "status": "finished",
        "ordered_ts": NOON,
        "line_type": "sale",
        "order_type": "online",
        "item_id": "100",
        "sku_id": 1,
        "store_id": 1,
        "currency_id": EUR,
        "rfid": None,
        "qty": 1,
        "qty_initial": 2,
        "tax": 2,
        "tax_initial": 3,
        "net": 10,
        "net_initial": 12,
        "gross": 12,
        "gross_initial": 15,
        "discount": 0,
        "discount_initial": 1,
        "unit_price": 9,
        "loaded_ts": NOON,
        **overrides,
    }


def delivery(ticket_id: str, code: int | None = 0, loaded_ts: datetime = NOON) -> Row:
    return {"ticket_id": ticket_id, "delivery_code": code, "loaded_ts": loaded_ts}


def tender(
    ticket_id: str, type_id: int | None = DEBIT, loaded_ts: datetime = NOON
) -> Row:
    return {"ticket_id": ticket_id, "tender_type_id": type_id, "loaded_ts": loaded_ts}


def tax(ticket_id: str, line_no: int | None = 1, **overrides: Any) -> Row:
    key = {"ticket_id": ticket_id, "line_no": line_no}
    return {**key, "tax_name": "VAT", "tax_pct": 20, "loaded_ts": NOON, **overrides}


def sku(sku_id: int, **overrides: Any) -> Row:
    return {
        "sku_id": sku_id,
        "sku_code": 100 * sku_id,
        "ean": f"0{sku_id}",
        "model_no": sku_id,
        "model_label": "Tent",
        "family_id": 1,
        "family_label": "Tents",
        "universe_no": 1,
        "universe_label": "Hiking",
        **overrides,
    }


def make_rows(table: str, *values: tuple) -> list[Row]:
    """Build rows for `table` from tuples in schema column order."""
    return [dict(zip(SCHEMAS[table].names, row, strict=True)) for row in values]


def make_default_calendar() -> list[Row]:
    days = (date(2021, 1, 1) + timedelta(days=offset) for offset in range(3 * 365))
    return make_rows("calendar", *((day, day - timedelta(days=364)) for day in days))


def write_table(path: Path, table: str, rows: list[Row]) -> None:
    """Write one Parquet file. Decimal columns accept integers or strings."""
    schema = to_arrow_schema(SCHEMAS[table])
    decimal_cols = [
        column.name for column in schema if pa.types.is_decimal(column.type)
    ]
    converted_rows = [
        {
            **row,
            **{
                name: Decimal(row[name])
                for name in decimal_cols
                if row[name] is not None
            },
        }
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(converted_rows, schema), path)


def make_default_dimensions() -> dict[str, list[Row]]:
    return {
        "sku": [sku(1)],
        "store": make_rows("store", (1, 440, 7, "Lyon", "FR")),
        "currency": make_rows("currency", (EUR, "EUR"), (CHF, "CHF")),
        "tender_type": make_rows(
            "tender_type", (DEBIT, "CARD", "DEBIT"), (CASH, "CASH", "CASH")
        ),
        "calendar": make_default_calendar(),
    }


def write_sources(data_dir: Path, **tables: list[Row]) -> Path:
    """Write all nine source tables. Omitted facts are empty; omitted dimensions use defaults."""
    tables = make_default_dimensions() | tables
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return data_dir


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    rows = [tuple(row) for row in df.select(*(columns or ["*"])).collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
