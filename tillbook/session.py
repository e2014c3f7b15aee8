"""Spark settings that the jobs' query plans are tuned for."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These sizes are in compressed bytes, and POS rows expand 10x or more in a sort or hash table.
# With Spark's defaults, an aggregation task exceeds 1 GB and spills to disk.
PARTITION_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
}

# On-disk bytes of ticket lines per shuffle partition. Shuffle data can be up to 4x this size.
BYTES_PER_PARTITION = 4 * 2**20

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Distinguishes an initial partition count set by this library from a deployment override.
_TUNED_PARTITIONS_KEY = "spark.tillbook.fittedPartitions"

JOB_SETTINGS = {
    **PARTITION_SIZE_SETTINGS,
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lower the skew thresholds: rows with a hot key compress well and fan out after the join.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}

# Keep streaming state on executor disk instead of the JVM heap. These settings are applied only
# while this library starts one of its own streaming queries.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_job_settings(
    spark: SparkSession, settings: Mapping[str, str] = JOB_SETTINGS
) -> None:
    """Apply `settings` without overriding values that are already configured."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def estimate_partition_count(size: int) -> int:
    """Estimate the partition count needed to aggregate `size` on-disk bytes of ticket lines."""
    return size // BYTES_PER_PARTITION + 1


def tune_shuffle_partitions(spark: SparkSession, size: int) -> None:
    """Raise the initial shuffle partition count to at least `estimate_partition_count(size)`.

    AQE coalesces small partitions but does not split uniformly large ones, so with a fixed count
    task size grows with the input. An initial count set by the deployment is not overridden.
    """
    initial_count = spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
    if initial_count not in (None, spark.conf.get(_TUNED_PARTITIONS_KEY, None)):
        return
    default_count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_count = max(estimate_partition_count(size), default_count)
    if target_count > int(initial_count or default_count):
        for key in (_INITIAL_PARTITIONS_KEY, _TUNED_PARTITIONS_KEY):
            spark.conf.set(key, str(target_count))


@contextmanager
def with_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def build_session(
    app_name: str = "tillbook",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession for the jobs. `master` defaults to the `spark-submit` value."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            # Recording the Python call site of every column triples the time to build a plan.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # One report run generates several hundred classes, but the default cache holds 100.
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(settings or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_job_settings(spark)
    return spark
