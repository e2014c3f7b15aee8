"""Round-trip tests for column packing. The malformed strings are synthetic test data."""

from datetime import date
from decimal import Decimal
from itertools import cycle, product

from pyspark.sql import functions as F

from tests.builders import values
from tillbook.operators.packing import pack_columns, unpack_columns

TEXTS = [
    None,
    b"",
    b" a ",
    "é😀".encode(),
    b"~",
    b";",
    b"~3B",
    b"a;b~",
    b"\xff",
    b"\xe2",
]
FIGURES = [
    (None, None, None, None),
    (-(2**63), Decimal("-0.01"), date(1900, 1, 1), False),
    (2**63 - 1, Decimal("9" * 36 + ".99"), date.max, True),
]


def test_pack_unpack_round_trip_is_lossless(spark):
    cases = [
        (a, *scalars, z)
        for (a, z), scalars in zip(product(TEXTS, TEXTS), cycle(FIGURES))
    ]
    schema = "a binary, number bigint, amount decimal(38,2), day date, flag boolean, z binary"
    input_df = spark.createDataFrame(cases, schema)
    df = input_df.withColumns({name: F.col(name).cast("string") for name in "az"})

    unpacked_df = unpack_columns(
        df.select(pack_columns(df.schema).alias("all")).distinct(), "all", df.schema
    )
    assert unpacked_df.dtypes == df.dtypes
    binary_df = unpacked_df.withColumns(
        {name: F.col(name).cast("binary") for name in "az"}
    )
    assert values(binary_df) == values(input_df)
