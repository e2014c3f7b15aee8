"""Track the current state (sold or returned) of each RFID-tagged item."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.dates import month_start, sale_month
from tillbook.functions.predicates import is_return, is_sale
from tillbook.operators.history import replace_rows_by_key
from tillbook.operators.joins import union_by_name
from tillbook.operators.lines import TAG_HISTORY_ORDER, filter_tag_movements
from tillbook.operators.ordered import last_non_null, with_running_aggregates
from tillbook.sources import Layout, Source, Sources, Warehouse, materialize
from tillbook.streaming.ingest import (
    MONTHLY_LINES_LAYOUT,
    append_new_lines,
    with_ingest_columns,
)
from tillbook.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    run_stream,
)

MONTHLY_STATES_LAYOUT = Layout(partition_by=("last_month",))


def tag_states(movements: DataFrame) -> DataFrame:
    """Compute each tag's state from its sales and returns, which must be complete and deduplicated."""
    history = with_running_aggregates(
        movements, ["rfid"], TAG_HISTORY_ORDER, was_sold=last_non_null(is_sale())
    )
    latest = F.max(F.struct(*TAG_HISTORY_ORDER, "store_id", is_sale().alias("is_sold")))
    return history.groupBy("rfid").agg(
        F.when(latest["is_sold"], "sold").otherwise("returned").alias("state"),
        latest["ticket_ts"].alias("last_ts"),
        latest["store_id"].alias("last_store_id"),
        F.count_if(is_sale()).alias("times_sold"),
        F.count_if(is_return()).alias("times_returned"),
        F.count_if(is_sale() == F.col("was_sold")).alias("conflicts"),
    )


def stream_tag_state(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    warehouse: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each tag's state and count its conflicts (two consecutive sales or returns).

    A late-arriving line can fall anywhere in a tag's history and create or resolve a conflict, so
    each affected tag is recomputed from all its lines. The streaming state tracks the months in
    which each tag had movements. Only those partitions are read, and only those are overwritten
    in the `tag_states` table.
    """
    sources = Sources.open(spark, source)
    tables = Warehouse(spark, warehouse)
    seen_lines = tables.table("tag_lines", MONTHLY_LINES_LAYOUT)
    states = tables.table("tag_states", MONTHLY_STATES_LAYOUT)

    def process_batch(batch: MicroBatch) -> None:
        # Evaluating a batch commits its state, so evaluate it exactly once, even on replay.
        batch_df = materialize(batch.rows)
        append_new_lines(
            seen_lines, batch_df.filter(F.isnull("months")).drop("months"), batch
        )
        if batch.is_new_to(states):
            tags = batch_df.filter(F.isnotnull("months"))
            tag_months = tags.select("rfid", F.explode("months").alias("last_month"))
            history = seen_lines.read(states.partitions_of(tag_months)).join(
                tags, "rfid", "left_semi"
            )
            updates = tag_states(history).withColumn(
                "last_month", month_start("last_ts")
            )
            replace_rows_by_key(states, tag_months, ["rfid"], updates, **batch.notes)

    movements = filter_tag_movements(
        sources.stream("ticket_line", pace.max_files), config
    )
    movements = with_ingest_columns(movements, "rfid", "line_type", "store_id")
    months_by_tag = movements.groupBy("rfid").agg(
        F.collect_set(sale_month()).alias("months")
    )
    stream = union_by_name([movements, months_by_tag])
    return run_stream(
        stream, process_batch, states, tables, pace, config.canceled_status
    ).drop("last_month")
