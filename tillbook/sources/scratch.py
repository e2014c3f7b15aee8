"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import reduce, wraps
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.session import with_defaults
from tillbook.sources.files import Folder

# Upstream shuffle files are no longer needed once a result is materialized.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}

# Sorting this many wide rows takes about 250 MB per task.
ROWS_PER_TASK = 500_000

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_cleanup", default=None
)


def shared_folder(spark: SparkSession) -> Folder:
    """The folder named by `spark.checkpoint.dir`, which every executor can read and write.

    Only a session that runs on a single machine may do without the setting.
    """
    sc = spark.sparkContext
    location = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if location is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
        location = sc.getCheckpointDir()
    return Folder(spark, location)


class ScratchTable(NamedTuple):
    """A materialized DataFrame and a callback to delete its files when no longer needed."""

    rows: DataFrame
    remove: Callable[[], None]


def write_scratch_table(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> ScratchTable:
    """Write `df` as Parquet to a new temporary folder under the shared folder."""
    spark = df.sparkSession
    folder = shared_folder(spark).make_temporary("tillbook-scratch")
    if stack := _cleanup_stack.get():
        stack.callback(folder.remove)
    with with_defaults(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(folder.location, mode="append", partitionBy=list(partition_by))
    return ScratchTable(
        spark.read.schema(df.schema).parquet(folder.location), folder.remove
    )


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` to scratch storage and read it back, so that it is computed only once.

    This truncates lineage like `checkpoint()`. Using Parquet also enables column pruning and
    gives the planner accurate size statistics for choosing join strategies.
    """
    return write_scratch_table(df, partition_by).rows


def repartition_via_files(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repartition `df` through Parquet files so that each task holds one value of `columns`.

    Suitable for up to a few hundred distinct values. A shuffle would also work, but wide rows
    take less than a third of the space as Parquet.
    """
    with with_defaults(df.sparkSession, _COMPRESSION_SETTINGS):
        materialized_df = materialize(df, columns).select(*df.columns)
    partition_dfs = []
    for *values, row_count in materialized_df.groupBy(*columns).count().collect():
        partition_df = materialized_df
        for column, value in zip(columns, values, strict=True):
            partition_df = partition_df.filter(F.col(column).eqNullSafe(value))
        # Never coalesce to 1: Spark runs a union of single-partition inputs as a single task.
        partition_dfs.append(partition_df.coalesce(row_count // ROWS_PER_TASK + 2))
    return reduce(DataFrame.unionByName, partition_dfs or [materialized_df])


def keeps_only_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate `build` to materialize its result and delete its intermediate scratch tables."""

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_stack = _cleanup_stack.get()
        with short_lived_scratch():
            result_df = build(*args, **kwargs)
            _cleanup_stack.set(outer_stack)
            return materialize(result_df)

    return wrapper


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete scratch tables written in this block when it exits, instead of at application exit."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield
