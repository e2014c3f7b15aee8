"""Running a small numpy helper on every text, over Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tillbook.session import apply_job_settings

# The JVM and Python each hold a few batches outside the heap, and texts fill any default batch.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
# Only so many rows of a batch are Python objects at any time.
_ROWS_PER_BATCH = 256


def to_utf8_bytes(text: Column | str) -> Column:
    """The bytes of a text, and none for null. Malformed UTF-8 cannot fail a task in this form."""
    return F.coalesce(text, F.lit("")).cast("binary")


def flat_map(
    rows: DataFrame, function: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """The rows that `function` yields for the values of each row. Cells may be numpy arrays."""
    apply_job_settings(rows.sparkSession, _SMALL_ARROW_BATCH_CONF)
    fields = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                given = zip(*batch.slice(start, _ROWS_PER_BATCH).to_pydict().values())
                if made := [row for values in given for row in function(*values)]:
                    columns = map(pa.array, zip(*made), fields.types)
                    yield pa.record_batch(list(columns), schema=fields)

    run.__name__ = function.__name__
    return rows.mapInArrow(run, schema)


def map_text(
    text: Column | str, function: Callable[[str], object], result: str
) -> Column:
    """The value of `function`, of the SQL type `result`, for each text. Null counts as empty."""
    result_type = to_arrow_type(DataType.fromDDL(result))

    def run(texts: pa.Array) -> pa.Array:
        values = [function(data.as_py().decode(errors="replace")) for data in texts]
        return pa.array(values, result_type)

    run.__name__ = function.__name__
    return F.arrow_udf(run, result)(to_utf8_bytes(text))
