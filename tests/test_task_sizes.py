"""Tests that task size stays bounded as the input grows. All sales data is synthetic."""

import pytest

from tests.builders import line, sku, write_sources
from tests.duck import assert_matches, statements
from tests.test_plans import get_executed_plan
from tillbook import Sources, session
from tillbook.analytics.turnover import sales_rollup
from tillbook.operators import joins
from tillbook.plans.lines import resolved_lines
from tillbook.plans.steps.staging import stage_replace

INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture(scope="module")
def sales(tmp_path_factory):
    """Write skewed sales data in which half of the lines share one SKU."""
    return write_sources(
        tmp_path_factory.mktemp("sales") / "till data",
        ticket_line=[
            line(f"t{n // 4}", n, sku_id=n % 20 * (n % 2)) for n in range(400)
        ],
        sku=[sku(sku_id) for sku_id in range(19)],
    )


@pytest.fixture
def wanted(spark, sales, monkeypatch) -> int:
    """Lower the partition size to simulate a large input; return the expected partition count."""
    input_bytes = (sales / "ticket_line.parquet").stat().st_size
    bytes_per_partition = input_bytes // (spark.sparkContext.defaultParallelism + 16)
    monkeypatch.setattr(session, "BYTES_PER_PARTITION", bytes_per_partition)
    return input_bytes // bytes_per_partition + 1


def test_shuffle_partitions_scale_with_input_size(spark, sales, wanted):
    new_session = spark.newSession()
    assert assert_matches(
        stage_replace(new_session, sales), statements()["stage_replace"], sales
    )
    assert f", {wanted}), ENSURE_REQUIREMENTS" in get_executed_plan(
        resolved_lines(new_session, sales)
    )

    session.tune_shuffle_partitions(new_session, 999 * session.BYTES_PER_PARTITION)
    session.tune_shuffle_partitions(new_session, 0)
    assert new_session.conf.get(INITIAL_PARTITIONS) == "1000"


@pytest.mark.parametrize(
    ("key", "chosen", "initial"),
    [(INITIAL_PARTITIONS, "3", "3"), ("spark.sql.shuffle.partitions", "5000", None)],
)
def test_explicit_partition_config_is_not_overridden(
    spark, sales, wanted, key, chosen, initial
):
    new_session = spark.newSession()
    new_session.conf.set(key, chosen)
    Sources.open(new_session, sales).check()
    assert new_session.conf.get(INITIAL_PARTITIONS, None) == initial


def test_large_sku_dimension_uses_shuffled_hash_join(
    spark, sales, set_conf, monkeypatch
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    lines_df = resolved_lines(spark, sales)
    assert assert_matches(lines_df, statements()["resolved_lines"], sales)
    assert "ShuffledHashJoin" in get_executed_plan(
        lines_df
    ) and "Sort" not in get_executed_plan(lines_df)


def test_rollup_repartition_scales_with_input_size(spark, sales, wanted):
    rollup_df = sales_rollup(spark.newSession(), sales)
    assert assert_matches(rollup_df, statements()["sales_rollup"], sales)
    assert f", {wanted}), REPARTITION_BY_NUM" in get_executed_plan(rollup_df)
