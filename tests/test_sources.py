"""Tests for source schema validation and atomic table writes."""

from itertools import product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.builders import values
from tests.stops import stopped_before
from tillbook import Sources, Warehouse
from tillbook.operators.history import replace_rows_by_key
from tillbook.plans.lines import ticket_channels
from tillbook.session import apply_job_settings
from tillbook.sources import Layout, SchemaError, materialize
from tillbook.sources.scratch import (
    keeps_only_result,
    shared_folder,
    short_lived_scratch,
)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path)


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), "key long, value string")


def test_extra_columns_are_dropped_and_narrow_decimals_widened(spark, empty):
    expected_df = Sources.from_folder(spark, empty).line_tax
    modified_df = expected_df.withColumns(
        {"TAX_PCT": F.lit(1).cast("decimal(4,2)"), "extra": F.lit(1)}
    )
    assert (
        Sources.from_frames(line_tax=modified_df).line_tax.dtypes == expected_df.dtypes
    )


@pytest.mark.parametrize("kind", ["double", "string", "decimal(7,4)", "decimal(9,3)"])
def test_type_requiring_lossy_cast_is_rejected(spark, empty, kind):
    modified_df = Sources.from_folder(spark, empty).line_tax.withColumn(
        "tax_pct", F.lit(1).cast(kind)
    )
    with pytest.raises(SchemaError, match="line_tax: column tax_pct"):
        Sources.from_frames(line_tax=modified_df).check("line_tax")


def test_sources_load_from_catalog(spark, awkward):
    spark.sql("CREATE DATABASE tills")
    spark.catalog.createTable("tills.delivery", str(awkward / "delivery.parquet"))
    channels_df = ticket_channels(spark, Sources.from_catalog(spark, "tills"))
    assert values(channels_df) == values(ticket_channels(spark, awkward))


def test_job_settings_do_not_override_explicit_config(spark, set_conf):
    set_conf({"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"})
    apply_job_settings(spark)
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "false"


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    shared_dir = shared_folder(spark).location.removeprefix("file:")
    assert files and all(shared_dir in uri for uri in files)


def test_short_lived_scratch_removes_only_its_own_files(spark):
    [file_before] = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    with short_lived_scratch():
        [file_inside] = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    [file_after] = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    files_exist = [
        Path(urlparse(uri).path).exists()
        for uri in (file_before, file_inside, file_after)
    ]
    assert files_exist == [True, False, True]


def test_result_is_readable_after_intermediate_files_are_deleted(spark):
    intermediate_files = []

    @keeps_only_result
    def duplicate_rows(df):
        intermediate_df = materialize(df)
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.union(intermediate_df)

    assert duplicate_rows(spark.range(3)).count() == 6
    assert intermediate_files and not any(
        Path(urlparse(uri).path).exists() for uri in intermediate_files
    )


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table("absent").read()


def test_interrupted_replace_preserves_previous_version(warehouse, rows):
    warehouse.table("t").replace(rows((1, "old")), edition=1)
    with stopped_before("t", version=2):
        warehouse.table("t").replace(rows((2, "lost")), edition=2)

    table = warehouse.table("t")
    previous_df = table.read()
    assert (table.notes, len(table.unused_folders())) == ({"edition": 1}, 1)

    table.replace(rows((3, "new")))
    assert values(warehouse.table("t").read()) == [(3, "new")]
    assert values(previous_df) == [(1, "old")]


def test_second_writer_fails_on_commit_conflict(warehouse, rows):
    first_writer = warehouse.table("t")
    second_writer = warehouse.table("t")
    first_writer.append(rows((1, "a")))
    with pytest.raises(FileExistsError):
        second_writer.append(rows((2, "b")))
    assert values(warehouse.table("t").read()) == [(1, "a")]


def test_upsert_and_delete_rewrite_only_affected_partitions(warehouse, rows):
    def make_df(*pairs):
        return rows(*pairs).withColumn("tens", F.floor(F.col("key") / 10))

    table = warehouse.table("t", Layout(partition_by=("tens",)))
    table.replace(make_df(*zip([1, 11, 11, 12, 20, 100, None], "abbcdef")))
    original_files = set(table.read().inputFiles())

    replace_rows_by_key(
        table,
        make_df((11, ""), (20, ""), (30, "")),
        ["key"],
        make_df((11, "g"), (30, "h")),
    )

    updated_table = warehouse.table("t")
    assert "".join(value for _, value, _ in values(updated_table.read())) == "agchef"
    assert len(original_files & set(updated_table.read().inputFiles())) == 3
    assert values(updated_table.read([(1,), (None,)]), "key") == [(11,), (12,), (None,)]


def test_split_creates_both_tables_when_one_is_empty(warehouse, rows):
    large, small = warehouse.split(
        rows((1, "a"), (None, "b")), F.col("key") > 5, "large", "small"
    )
    assert values(small.read()) == [(1, "a"), (None, "b")]
    assert (values(large.read()), large.read().columns) == ([], ["key", "value"])


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_export_round_trips_special_characters(spark, warehouse, file_format):
    special_chars = '",\\\r\n\t\x00\ufeff #a🏕'
    texts = [
        None,
        *(
            "".join(chars)
            for n in range(5)
            for chars in product(special_chars, repeat=n)
        ),
    ]
    expected = [(index, text, text) for index, text in enumerate(texts)]
    input_df = spark.createDataFrame(expected, "number long, inner string, last string")
    assert values(warehouse.export("t", input_df, file_format)) == expected
