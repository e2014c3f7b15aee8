"""Test bulk writes of historical data across many partitions."""

from tests.builders import values
from tests.work import counted_work
from tillbook import Warehouse
from tillbook.sources import Layout, scratch
from tillbook.sources.files import Folder


def history(spark, num_rows: int):
    """Build eight partitions, each covering every week of three months. One month is null."""
    columns = "id", "int(nullif(id % 3, 0)) AS month", "int(id % 12) AS week"
    return spark.range(0, num_rows, numPartitions=8).selectExpr(*columns)


def test_bulk_write_produces_few_files_without_shuffling_rows(
    spark, tmp_path, monkeypatch
):
    table = Warehouse(spark, tmp_path).table(
        "history", Layout(partition_by=("month", "week"))
    )
    shared_dir = Folder(spark, str(tmp_path / "shared"))
    monkeypatch.setattr(scratch, "shared_folder", lambda _: shared_dir)
    with counted_work(spark) as metrics:
        table.replace_in_bulk(history(spark, 1200), load=1)

    assert values(table.read()) == values(history(spark, 1200)) and table.notes == {
        "load": 1
    }
    assert metrics.rows_shuffled <= 8 * 3 and len(table.read().inputFiles()) <= 2 * 12
    assert (
        shared_dir.exists("tillbook-scratch")
        and shared_dir.children("tillbook-scratch") == []
    )

    table.replace_in_bulk(history(spark, 0))
    assert table.read().isEmpty() and table.read().columns == ["id", "month", "week"]


def test_large_group_is_split_across_dedicated_partitions(spark, monkeypatch, set_conf):
    set_conf({"spark.sql.files.minPartitionNum": "8"})
    monkeypatch.setattr(scratch, "ROWS_PER_TASK", 100)
    repartitioned_df = scratch.repartition_via_files(history(spark, 1200), ["month"])
    assignments = set(
        values(repartitioned_df.selectExpr("spark_partition_id()", "month"))
    )
    assert (
        len(assignments)
        == len({partition_id for partition_id, _ in assignments})
        >= 1200 / 100
    )
