"""Versioned result tables with atomic commits.

Spark's overwrite mode deletes the old data before writing the new, so a failure in between loses
both. Here each write goes to a new folder of plain Parquet and is committed only when a small
manifest listing the table's folders is renamed into place:

    <warehouse>/<table>/rows/write=<id>/...     data files for one write
    <warehouse>/<table>/versions/<n>.json       active folders and commit metadata (`notes`)

Jobs record their progress in the commit metadata, so progress and data stay consistent. Each table
supports one writer at a time. Earlier versions remain readable until their owner deletes them.
"""

import json
import os
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.sources import formats
from tillbook.sources.files import Folder, TemporaryFolder
from tillbook.sources.scratch import (
    repartition_via_files,
    shared_folder,
    short_lived_scratch,
)

_SUPERSEDED_EXPORTS = "_superseded"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Values of a table's leading partition columns: numbers, dates or strings that need no escaping.
Partition = Sequence[Any]


@dataclass(frozen=True)
class Layout:
    """The partitioning and sort order of a table's files.

    With `gather=False`, each task writes a file to every partition it has rows for. This avoids
    a full shuffle and works well for wide rows in a few dozen partitions.

    The `hidden` columns are stored but excluded from reads by default.
    """

    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    gather: bool = True
    hidden: Sequence[str] = ()

    def arrange(self, df: DataFrame) -> DataFrame:
        if self.partition_by and self.gather:
            # Rebalance so that small partitions get one file and large ones are split across tasks.
            df = df.hint("rebalance", *self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        return df


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    schema: dict[str, Any] = field(default_factory=dict)
    layout: dict[str, Any] = field(default_factory=dict)
    kept_folders: Sequence[str] = ()
    new_folders: Sequence[str] = ()
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def folders(self) -> list[str]:
        return [*self.kept_folders, *self.new_folders]


class Warehouse:
    """A folder of named tables. `location` defaults to a new path under the shared folder."""

    def __init__(
        self, spark: SparkSession, location: str | os.PathLike | None = None
    ) -> None:
        if location is None:
            location = shared_folder(spark) / f"tillbook-warehouse/{uuid4().hex}"
        self.spark = spark
        self.folder = Folder(spark, os.fspath(location))

    def table(self, name: str, layout: Layout | None = None) -> "StoredTable":
        """Return a handle to a table, which may not exist yet. Defaults to its stored layout."""
        return StoredTable(self, name, layout)

    def unused_folders(self) -> list[str]:
        """List folders from superseded or uncommitted writes, which the owner may delete."""
        tables = [
            self.table(name) for name in self.folder.children("") if name.isidentifier()
        ]
        exports = self.folder.children(_SUPERSEDED_EXPORTS)
        return [
            *(folder for table in tables for folder in table.unused_folders()),
            *(self.folder / f"{_SUPERSEDED_EXPORTS}/{name}" for name in exports),
        ]

    def split(
        self,
        df: DataFrame,
        condition: Column,
        true_table: str,
        false_table: str,
        columns: Sequence[str] = ("*",),
    ) -> tuple["StoredTable", "StoredTable"]:
        """Split `df` on `condition` and overwrite two tables, computing `df` only once."""
        destination = (
            F.when(condition, true_table).otherwise(false_table).alias("destination")
        )
        staging = self.folder.make_temporary("_staging")
        df.select(*columns, destination).write.parquet(
            staging.location, mode="append", partitionBy="destination"
        )
        tables = self.table(true_table), self.table(false_table)
        for table in tables:
            table.adopt(
                staging, f"destination={table.name}", df.select(*columns).schema
            )
        return tables

    def export(
        self,
        name: str,
        df: DataFrame,
        file_format: str,
        layout: Layout = Layout(),
        compression: str = "none",
    ) -> DataFrame:
        """Export `df` to `<warehouse>/<name>` for external consumers and read it back.

        Files are staged in full, then renamed into place. Any previous export is archived.
        """
        staging = self.folder.make_temporary("_staging")
        layout.arrange(df).write.save(
            f"{staging.location}/{name}",
            format=file_format,
            partitionBy=list(layout.partition_by),
            compression=compression,
            **formats.get_write_options(file_format),
        )
        if self.folder.exists(name):
            self.folder.rename(name, f"{_SUPERSEDED_EXPORTS}/{name}-{uuid4().hex}")
        self.folder.rename(f"{staging.name}/{name}", name)
        options = formats.get_read_options(file_format)
        return self.spark.read.load(
            self.folder / name, file_format, df.schema, **options
        )


class StoredTable:
    """A versioned warehouse table. Write methods store their `**notes` as commit metadata."""

    def __init__(self, warehouse: Warehouse, name: str, layout: Layout | None) -> None:
        if not name.isidentifier():
            raise ValueError(f"{name!r} cannot be a table name")
        self.name = name
        self._spark = warehouse.spark
        self._folder = warehouse.folder
        self._current = self._latest_version()
        self._layout = layout or Layout(**self._current.layout)

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._current.number

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def notes(self) -> dict[str, Any]:
        """The metadata committed with the table's data."""
        return self._current.notes

    def expect_notes(self, **notes: Any) -> None:
        """Raise `ValueError` if the table exists and its commit metadata does not match `notes`."""
        if self.exists and any(
            self.notes.get(key) != value for key, value in notes.items()
        ):
            raise ValueError(
                f"table {self.name} was built with other {' or '.join(notes)}"
            )

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct values of this table's partition columns in `df`."""
        partition_cols = (
            F.col(name).cast("string") for name in self._layout.partition_by
        )
        return df.select(*partition_cols).distinct().collect()

    def read(
        self, partitions: Iterable[Partition] | None = None, with_hidden: bool = False
    ) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        if not self.exists:
            raise FileNotFoundError(f"no table {self.name} in {self._folder.location}")
        folders = (
            self._current.folders if partitions is None else self._within(partitions)
        )
        return self._scan(folders, with_hidden)

    def read_last_write(self) -> DataFrame:
        """Read the rows written by the latest commit."""
        return self._scan(self._current.new_folders)

    def publish(self) -> DataFrame:
        """Read the table and register it as a temporary view of the same name."""
        df = self.read()
        df.createOrReplaceTempView(self.name)
        return df

    def replace(self, df: DataFrame, **notes: Any) -> None:
        """Create or overwrite the table with `df`."""
        self._commit([], self._write(df), df.schema, notes)

    def replace_in_bulk(self, df: DataFrame, **notes: Any) -> None:
        """Like `replace`, but for large backfills into nested partitions, without a shuffle.

        Rows are first staged by the outer partition columns, so each task writes to only a few
        partitions and the file count stays low.
        """
        with short_lived_scratch():
            repartitioned_df = repartition_via_files(df, self._layout.partition_by[:-1])
            new_folders = self._write(
                repartitioned_df, replace(self._layout, gather=False)
            )
        self._commit([], new_folders, df.schema, notes)

    def adopt(
        self, staging: TemporaryFolder, subfolder: str, schema: StructType
    ) -> None:
        """Overwrite the table with a staged subfolder, or empty it if the subfolder is missing."""
        new_folders = []
        if self._folder.exists(f"{staging.name}/{subfolder}"):
            new_folders = [self._new_write()]
            self._folder.rename(
                f"{staging.name}/{subfolder}", f"{self.name}/rows/{new_folders[0]}"
            )
        self._commit([], new_folders, schema, {})

    def append(self, df: DataFrame, **notes: Any) -> None:
        """Append `df` to the table."""
        self.replace_partitions(df, [], **notes)

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[Partition], **notes: Any
    ) -> None:
        """Overwrite the given partitions with `df`, leaving files in other partitions untouched."""
        replaced_folders = set(self._within(partitions))
        kept_folders = [
            folder for folder in self._current.folders if folder not in replaced_folders
        ]
        self._commit(kept_folders, self._write(df), df.schema, notes)

    def unused_folders(self) -> list[str]:
        """List write folders that the current version does not reference."""
        active_writes = {folder.partition("/")[0] for folder in self._current.folders}
        unused_writes = set(self._folder.children(f"{self.name}/rows")) - active_writes
        return [
            self._folder / f"{self.name}/rows/{folder}"
            for folder in sorted(unused_writes)
        ]

    def _latest_version(self) -> _TableVersion:
        manifests = self._folder.children(f"{self.name}/versions")
        if not manifests:
            return _TableVersion()
        return _TableVersion(
            **json.loads(
                self._folder.read_text(f"{self.name}/versions/{manifests[-1]}")
            )
        )

    def _new_write(self) -> str:
        """Return a folder name that sorts by version and does not collide with failed attempts."""
        return f"write={self.version + 1:010d}-{uuid4().hex[:8]}"

    def _write(self, df: DataFrame, layout: Layout | None = None) -> list[str]:
        """Write `df` and return the partition folders created."""
        base_path = f"{self.name}/rows"
        write_folder = self._new_write()
        columns = self._layout.partition_by
        codec = self._spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        writer = (layout or self._layout).arrange(df).write.option("compression", codec)
        writer.parquet(
            self._folder / f"{base_path}/{write_folder}", partitionBy=list(columns)
        )
        return self._folder.find(
            base_path, "/".join([write_folder, *(f"{name}=*" for name in columns)])
        )

    def _commit(
        self,
        kept_folders: list[str],
        new_folders: list[str],
        schema: StructType,
        notes: dict[str, Any],
    ) -> None:
        version = _TableVersion(
            number=self.version + 1,
            schema=schema.toNullable().jsonValue(),
            layout=asdict(self._layout),
            kept_folders=kept_folders,
            new_folders=new_folders,
            notes={**self.notes, **notes},
        )
        temp_path = f"{self.name}/versions/_{uuid4().hex}"
        self._folder.write_text(temp_path, json.dumps(asdict(version)))
        self._folder.rename(
            temp_path, f"{self.name}/versions/{version.number:010d}.json"
        )
        self._current = version

    def _within(self, partitions: Iterable[Partition]) -> list[str]:
        prefixes = tuple(
            "".join(
                f"{column}={_NULL_PARTITION if value is None else value}/"
                for column, value in zip(self._layout.partition_by, values)
            )
            for values in partitions
        )
        folders = self._current.folders
        return [
            name
            for name in folders
            if f"{name.partition('/')[2]}/".startswith(prefixes)
        ]

    def _scan(self, folders: Sequence[str], with_hidden: bool = False) -> DataFrame:
        stored_schema = StructType.fromJson(self._current.schema)
        excluded_cols = () if with_hidden else self._layout.hidden
        schema = StructType(
            [column for column in stored_schema if column.name not in excluded_cols]
        )
        if not folders:
            return self._spark.range(0).select(
                *(
                    F.lit(None).cast(column.dataType).alias(column.name)
                    for column in schema
                )
            )
        base_path = self._folder / f"{self.name}/rows"
        reader = self._spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).to(
            schema
        )
