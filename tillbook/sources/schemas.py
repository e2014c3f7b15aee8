"""Expected schemas for the four fact tables and five dimension tables.

Beyond column types, the jobs make only these assumptions: `ticket_id` and `loaded_ts` are never
null, nor is `line_no` in `ticket_line`. Rows of `ticket_line` with the same `ticket_id` and
`line_no` are exact duplicates. The first column of each dimension is its primary key.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

FACTS = ("ticket_line", "delivery", "tender", "line_tax")
LINE_KEY = ("ticket_id", "line_no")

_STRING = StringType()
_LONG = LongType()
_MONEY = DecimalType(18, 2)
_TIMESTAMP = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a required source column is missing or has an incompatible type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "ticket_line": _build_schema(
        ticket_id=_STRING,
        line_no=_LONG,
        ticket_ts=_TIMESTAMP,
        cashier_id=_LONG,
        status=_STRING,
        ordered_ts=_TIMESTAMP,
        line_type=_STRING,
        order_type=_STRING,
        item_id=_STRING,
        sku_id=_LONG,
        store_id=_LONG,
        currency_id=_LONG,
        rfid=_STRING,
        qty=_LONG,
        qty_initial=_LONG,
        tax=_MONEY,
        tax_initial=_MONEY,
        net=_MONEY,
        net_initial=_MONEY,
        gross=_MONEY,
        gross_initial=_MONEY,
        discount=_MONEY,
        discount_initial=_MONEY,
        unit_price=_MONEY,
        loaded_ts=_TIMESTAMP,
    ),
    "delivery": _build_schema(
        ticket_id=_STRING, delivery_code=_LONG, loaded_ts=_TIMESTAMP
    ),
    "tender": _build_schema(
        ticket_id=_STRING, tender_type_id=_LONG, loaded_ts=_TIMESTAMP
    ),
    "line_tax": _build_schema(
        ticket_id=_STRING,
        line_no=_LONG,
        tax_name=_STRING,
        tax_pct=DecimalType(7, 3),
        loaded_ts=_TIMESTAMP,
    ),
    "sku": _build_schema(
        sku_id=_LONG,
        sku_code=_LONG,
        ean=_STRING,
        model_no=_LONG,
        model_label=_STRING,
        family_id=_LONG,
        family_label=_STRING,
        universe_no=_LONG,
        universe_label=_STRING,
    ),
    "store": _build_schema(
        store_id=_LONG,
        store_no=_LONG,
        store_type=_LONG,
        store_name=_STRING,
        country_code=_STRING,
    ),
    "currency": _build_schema(currency_id=_LONG, currency_code=_STRING),
    "tender_type": _build_schema(
        tender_type_id=_LONG, tender_group=_STRING, payment_method=_STRING
    ),
    "calendar": _build_schema(sale_date=DateType(), comparable_date=DateType()),
}


def enforce_schema(table_name: str, df: DataFrame) -> DataFrame:
    """Conform `df` to the table's expected schema, or raise `SchemaError` listing all mismatches.

    Extra columns are dropped and narrower decimals are widened. No other types are cast, since
    an implicit cast would hide a broken upstream feed.
    """
    expected_schema = SCHEMAS[table_name]
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = [
        error
        for field in expected_schema
        if (error := _get_schema_error(field, actual_types.get(field.name)))
    ]
    if errors:
        raise SchemaError(f"source {table_name}: {'; '.join(errors)}")
    return df.to(expected_schema)


def _get_schema_error(field: StructField, actual: DataType | None) -> str | None:
    expected = field.dataType
    if actual is None:
        return f"column {field.name} is missing"
    if actual == expected or _can_widen_decimal(actual, expected):
        return None
    return (
        f"column {field.name} is {actual.simpleString()}, not {expected.simpleString()}"
    )


def _can_widen_decimal(actual: DataType, expected: DataType) -> bool:
    return (
        isinstance(actual, DecimalType)
        and isinstance(expected, DecimalType)
        and actual.scale <= expected.scale
        and actual.precision - actual.scale <= expected.precision - expected.scale
    )
