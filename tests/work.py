"""Collect Spark input and shuffle metrics for scalability tests."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class WorkMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0


@contextmanager
def counted_work(spark: SparkSession) -> Iterator[WorkMetrics]:
    """Yield metrics summed over all stages run in the block. They are populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()

    def iter_stages_newest_first() -> Iterator:
        jvm_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            jvm_context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    metrics = WorkMetrics()
    baseline_stage_id = next(
        (stage.stageId() for stage in iter_stages_newest_first()), -1
    )
    yield metrics
    for stage in iter_stages_newest_first():
        if stage.stageId() <= baseline_stage_id:
            break
        metrics.rows_read += stage.inputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
        metrics.bytes_shuffled += stage.shuffleWriteBytes()
