"""Exactly-once streaming writes to stored tables.

Spark replays a micro-batch with the same batch ID if the job stopped before completing it.
Each table commits its latest batch ID atomically with that batch's rows. A job can therefore
fail between any two table writes, and on restart writes only the tables that are behind.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from tillbook.operators.history import WEEK_COLUMN
from tillbook.session import STREAM_SETTINGS, with_defaults
from tillbook.sources import StoredTable, Warehouse
from tillbook.sources.scratch import short_lived_scratch


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and per-batch file limit for a streaming query.

    Without an `interval`, the job processes all available files and exits, which suits scheduled
    runs. With one, such as `"5 minutes"`, it runs until stopped.
    """

    interval: str | None = None
    max_files: int = 10_000


AVAILABLE_NOW = TriggerConfig()


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch and the metadata to commit with them."""

    rows: DataFrame
    number: int
    parameters: str

    @property
    def notes(self) -> dict[str, Any]:
        return {"batch": self.number, "parameters": self.parameters}

    def is_new_to(self, table: StoredTable) -> bool:
        """Return whether this batch has yet to be committed to `table`.

        Raises `ValueError` unless the table is at this batch or the previous one.
        """
        table.expect_notes(parameters=self.parameters)
        last_batch_id = table.notes.get("batch", -1)
        if last_batch_id not in (self.number - 1, self.number):
            raise ValueError(
                f"table {table.name} is at batch {last_batch_id}, its stream at {self.number}"
            )
        return last_batch_id < self.number


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    target_table: StoredTable,
    warehouse: Warehouse,
    trigger: TriggerConfig,
    *job_params: str | int,
) -> DataFrame:
    """Run `process_batch` on each micro-batch and return the contents of `target_table`.

    The query resumes from its checkpoint. `job_params` are the values that affect the output,
    and must not change between runs.
    """
    serialized_params = repr(job_params)
    target_table.expect_notes(parameters=serialized_params)

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch():
            process_batch(MicroBatch(batch_df, batch_id, serialized_params))

    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .option("checkpointLocation", warehouse.folder / f"{target_table.name}/stream")
        .queryName(warehouse.folder / target_table.name)
        .trigger(**trigger_options)
    )
    with with_defaults(warehouse.spark, STREAM_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return target_table.publish().drop(WEEK_COLUMN)
