"""Parity tests: every job with a reference SQL statement must return exactly the same rows."""

import inspect
import threading
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.duck import assert_matches, statements
from tillbook.catalog import find_jobs

JOBS = {name: job for name, job in find_jobs().items() if name in statements()}

# Physical plans of the tables and intermediate results written by the job on this thread.
write_state = threading.local()


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().sparkPlan().toString()


def writer_that_records(rows: DataFrame) -> DataFrameWriter:
    getattr(write_state, "plans", []).append(get_physical_plan(rows))
    return DataFrameWriter(rows)


def compare(spark, name: str, tables: Path, warehouse: Path) -> int:
    """Run a job, validate its output and all its physical plans, and return the row count."""
    job, write_state.plans = JOBS[name], []
    accepts_warehouse = "warehouse" in inspect.signature(job).parameters
    result_df = job(
        spark, tables, **({"warehouse": str(warehouse)} if accepts_warehouse else {})
    )
    row_count = assert_matches(result_df, statements()[name], tables)
    for plan in (*write_state.plans, get_physical_plan(result_df)):
        # Only `cross_join_axes` may cross join, and it always repartitions across all cores first.
        cross_join_count = plan.count("CartesianProduct") + plan.count("NestedLoop")
        assert "Python" not in plan and cross_join_count == plan.count(
            "RoundRobinPartitioning"
        )
    return row_count


@pytest.fixture(scope="module")
def comparisons(
    request, spark, tables, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    """Submit the selected comparisons, running packages concurrently as small jobs mostly wait.

    Jobs within a package run sequentially and share a warehouse, so they reuse stored stages.
    """
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.path == request.path
    }
    package_by_job = {
        name: JOBS[name].__module__.rpartition(".")[0]
        for name in JOBS
        if name in selected_jobs
    }
    thread_pools = {
        package: ThreadPoolExecutor(max_workers=1)
        for package in set(package_by_job.values())
    }
    warehouse_root = tmp_path_factory.mktemp("warehouses")
    with patch.object(type(spark.range(0)), "write", property(writer_that_records)):
        yield {
            name: thread_pools[package].submit(
                compare, spark, name, tables, warehouse_root / package
            )
            for name, package in package_by_job.items()
        }
        for pool in thread_pools.values():
            pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(comparisons, tables, empty, name):
    assert comparisons[name].result() > 0 or tables == empty
