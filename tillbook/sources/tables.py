"""Access to the source tables that the jobs read."""

import os
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import apply_job_settings, tune_shuffle_partitions
from tillbook.sources.files import get_input_size_bytes
from tillbook.sources.schemas import FACTS, SCHEMAS, enforce_schema

Reader = Callable[[str], DataFrame]
StreamReader = Callable[[str, Mapping[str, str]], DataFrame]


def _make_source_property(name: str) -> property:
    return property(
        lambda sources: sources.table(name), doc=f"The checked `{name}` table."
    )


def _with_shuffle_tuning(read: Reader) -> Reader:
    """Wrap `read` to tune shuffle partitions to the size of `ticket_line`, the largest source."""

    def read_and_tune(name: str) -> DataFrame:
        df = read(name)
        if name == "ticket_line":
            tune_shuffle_partitions(df.sparkSession, get_input_size_bytes(df))
        return df

    return read_and_tune


class Sources:
    """The nine source tables, each loaded lazily and validated against its schema."""

    ticket_line = _make_source_property("ticket_line")
    delivery = _make_source_property("delivery")
    tender = _make_source_property("tender")
    line_tax = _make_source_property("line_tax")
    sku = _make_source_property("sku")
    store = _make_source_property("store")
    currency = _make_source_property("currency")
    tender_type = _make_source_property("tender_type")
    calendar = _make_source_property("calendar")

    def __init__(self, read: Reader, read_stream: StreamReader | None = None) -> None:
        self._read = read
        self._read_stream = read_stream
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, source: "Source") -> "Sources":
        """Apply the job settings to the session and resolve `source` to a `Sources` instance."""
        apply_job_settings(spark)
        return source if isinstance(source, Sources) else cls.from_folder(spark, source)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str | os.PathLike) -> Self:
        """Read sources from `<folder>/<table>.parquet`, each a file or a folder of files."""
        root = os.fspath(folder).rstrip("/")

        def read(name: str) -> DataFrame:
            return spark.read.parquet(f"{root}/{name}.parquet")

        def read_stream(name: str, options: Mapping[str, str]) -> DataFrame:
            # The streaming file source accepts a single file only through a glob pattern.
            pattern = root + "/{" + name + ".parquet}"
            return (
                spark.readStream.schema(SCHEMAS[name])
                .options(**options)
                .parquet(pattern)
            )

        return cls(_with_shuffle_tuning(read), read_stream)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Self:
        """Read sources from `<database>.<table>` in the session catalog."""
        return cls(
            _with_shuffle_tuning(lambda name: spark.table(f"{database}.{name}")),
            lambda name, options: spark.readStream.options(**options).table(
                f"{database}.{name}"
            ),
        )

    @classmethod
    def from_frames(cls, **dfs: DataFrame) -> Self:
        """Create sources from DataFrames. Only the tables that the job reads are required."""
        return cls(_with_shuffle_tuning(dfs.__getitem__))

    def table(self, name: str) -> DataFrame:
        """Return a source table with its schema enforced."""
        if name not in self._opened:
            self._opened[name] = enforce_schema(name, self._read(name))
        return self._opened[name]

    def check(self, *names: str) -> None:
        """Eagerly validate the named sources (default: all), raising `SchemaError` on mismatch."""
        # Opening a table is I/O-bound: it lists the files and reads a Parquet footer.
        with ThreadPoolExecutor() as pool:
            list(pool.map(self.table, names or SCHEMAS))

    def stream(self, name: str, max_files: int) -> DataFrame:
        """Stream a source's existing and new files, at most `max_files` per micro-batch."""
        if self._read_stream is None:
            raise ValueError(
                "only sources in a folder or a catalog can be read as streams"
            )
        self.check(name)
        return enforce_schema(
            name, self._read_stream(name, {"maxFilesPerTrigger": str(max_files)})
        )

    def with_tables(self, **overrides: DataFrame) -> "Sources":
        """Return new sources with the given tables overridden."""
        return Sources(
            lambda name: overrides[name] if name in overrides else self.table(name)
        )

    def map_facts(self, transform: Callable[[DataFrame], DataFrame]) -> "Sources":
        """Return new sources with `transform` applied to each fact table."""
        return self.with_tables(**{name: transform(self.table(name)) for name in FACTS})


Source = str | os.PathLike | Sources
