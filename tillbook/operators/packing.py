"""Pack many short columns into one string to reduce shuffle size.

A shuffle uses at least eight bytes per column, however short its value. Packing supports strings,
integers, decimals, dates and booleans. It is lossless, so equal packed strings mean equal values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_SEPARATOR = ";"
# Represents null on its own, and prefixes the hex encoding of a string that needs escaping.
_ESCAPE = "~"


def pack_columns(schema: StructType) -> Column:
    """Encode the columns in `schema` as one delimited string, which is never null."""
    return F.concat_ws(_SEPARATOR, *map(_encode_field, schema))


def unpack_columns(df: DataFrame, packed_col: str, schema: StructType) -> DataFrame:
    """Replace `packed_col` with the decoded columns described by `schema`."""
    encoded_cols = {
        column.name: F.element_at(packed_col, i)
        for i, column in enumerate(schema, start=1)
    }
    split_df = (
        df.withColumn(packed_col, F.split(packed_col, _SEPARATOR))
        .withColumns(encoded_cols)
        .drop(packed_col)
    )
    # Splitting and decoding in one step generates a method too large for the JVM to compile.
    return split_df.withColumns(
        {column.name: _decode_field(column) for column in schema}
    )


def _encode_field(column: StructField) -> Column:
    encoded = F.col(column.name).cast("string")
    if isinstance(column.dataType, StringType):
        needs_escaping = (
            encoded.contains(_SEPARATOR)
            | encoded.startswith(_ESCAPE)
            | ~F.is_valid_utf8(encoded)
        )
        encoded = F.when(
            needs_escaping, F.concat(F.lit(_ESCAPE), F.hex(encoded))
        ).otherwise(encoded)
    return F.coalesce(encoded, F.lit(_ESCAPE))


def _decode_field(column: StructField) -> Column:
    value = encoded = F.col(column.name)
    if isinstance(column.dataType, StringType):
        unescaped = F.unhex(F.substr(encoded, F.lit(2))).cast("string")
        value = F.when(encoded.startswith(_ESCAPE), unescaped).otherwise(encoded)
    return F.when(encoded != _ESCAPE, value.cast(column.dataType))
