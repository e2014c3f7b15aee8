"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size word blocks.

Each source's documents are put in seeded random order and repeated per epoch, forming a stream that
is split into blocks. The mix is a fixed number of blocks, allocated one at a time to the source
with the highest quotient. Each shard is a contiguous range of these allocations, so its integer
quotas stay close to the weights and rounding errors do not accumulate.

Window functions here run over one row per source, or a few per source and shard, never over
documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.measures import zero_if_null
from tillbook.llm.bisection import count_below
from tillbook.llm.words import word_count
from tillbook.operators.joins import join_null_safe
from tillbook.operators.ordered import with_running_aggregates, total
from tillbook.sources import materialize


@dataclass(frozen=True)
class MixPlan:
    """Settings for a mix of `volume` times the corpus size, using words up to `max_epochs` times."""

    volume: float = 1.5
    max_epochs: int = 2
    block_words: int = 32
    shards: int = 24
    seed: int = 0

    def __post_init__(self) -> None:
        if self.volume < 0 or min(self.max_epochs, self.block_words, self.shards) < 1:
            raise ValueError(
                "volume must not be negative, and the counts must be positive"
            )


def cyclic_weights(documents_df: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, in code point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.lit([float(value) for value in cycle]), source_index % len(cycle))
    return documents_df.select("source").distinct().withColumn("weight", weight)


def mix_sources(
    documents_df: DataFrame, weights_df: DataFrame, plan: MixPlan = MixPlan()
) -> DataFrame:
    """Sample documents by source weight and assign their word ranges to shards.

    Returns `doc_id`, `source`, `size`, `source_size`, `target`, `taken` and `pieces` per document.
    Sizes are in words. The volume is split across sources by their `weight` in `weights_df`. Each
    `target` is capped at `max_epochs` times the source size, and the excess is redistributed by
    weight. `taken` counts the document's words in the mix, including repeats. `pieces` lists their
    `epoch`, `shard` and word range from `start` to `end`. The last blocks of an exhausted source
    may be partial. The result is deterministic for a given seed, regardless of partitioning.

    A null text has size 0 and contributes nothing. A null source is treated as a regular source.
    Sources without a positive weight get no allocation. Tied quotients go to the first source in
    code point order. Rows with null or duplicate ids are all counted. Other columns are ignored,
    and empty input produces empty output.
    """
    doc_sizes_df = materialize(
        documents_df.select("doc_id", "source", word_count("text").alias("size"))
    )
    targets_df = materialize(_compute_targets(doc_sizes_df, weights_df, plan))
    quotas_df = apportion_blocks(targets_df, plan.block_words, plan.shards)
    shard_ends = F.sort_array(F.collect_list(F.col("blocks_so_far") * plan.block_words))
    shard_ends_df = quotas_df.groupBy("source").agg(shard_ends.alias("shard_ends"))
    sources_df = materialize(
        join_null_safe(targets_df, shard_ends_df, ["source"], "left")
    )

    with_sort_key_df = doc_sizes_df.withColumn(
        "draw", F.xxhash64(F.lit(plan.seed), "doc_id")
    )
    offsets_df = with_running_aggregates(
        with_sort_key_df,
        ["source"],
        ["draw", "doc_id", "size"],
        offset=total(F.col("size")),
    )
    assigned_df = join_null_safe(offsets_df, sources_df, ["source"]).withColumn(
        "pieces", _shard_overlaps(plan)
    )
    sampled_words = F.aggregate(
        "pieces",
        F.lit(0).cast("long"),
        lambda acc, piece: acc + piece["end"] - piece["start"],
    )
    return assigned_df.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "pieces",
    )


def apportion_blocks(
    targets_df: DataFrame, block_words: int, num_shards: int
) -> DataFrame:
    """Return the `blocks` quota and cumulative `blocks_so_far` per `source` and `shard`.

    Only sources with a positive `target` are included. A source with n blocks has the quotient
    target / (2n + 1) for the next. Given s sources, one with share p receives between
    p(h - s/2) - 1/2 and p(h + s/2) + 1/2 of the first h blocks. Only the quotients in that range
    are ranked, so the cost is independent of the number of blocks.
    """
    global_window = Window.partitionBy()
    shard_window = Window.partitionBy("shard")
    shares_df = targets_df.filter(F.col("target") > 0).select(
        "source",
        "target",
        (F.col("target") / F.sum("target").over(global_window)).alias("share"),
        (F.count("*").over(global_window) / 2).alias("slack"),
        F.round(F.round(F.sum("target").over(global_window)) / block_words)
        .cast("long")
        .alias("all"),
    )
    share, slack = F.col("share"), F.col("slack")
    cumulative_blocks = F.expr(f"`all` * (shard + 1) div {num_shards}")
    candidates_df = (
        shares_df.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
        )
        .withColumn(
            "safe",
            F.greatest(F.floor(share * (cumulative_blocks - slack) - 0.5), F.lit(0)),
        )
        .withColumn("open", cumulative_blocks - F.sum("safe").over(shard_window))
        .withColumn(
            "held",
            F.explode(
                F.sequence("safe", F.ceil(share * (cumulative_blocks + slack) + 0.5))
            ),
        )
    )
    quotient = F.col("target") / (2 * F.col("held") + 1)
    rank = F.row_number().over(
        shard_window.orderBy(quotient.desc(), F.asc_nulls_last("source"))
    )
    previous_total = F.lag("blocks_so_far", default=0).over(
        Window.partitionBy("source").orderBy("shard")
    )
    return (
        candidates_df.withColumn("won", rank <= F.col("open"))
        .groupBy("source", "shard")
        .agg((F.min("safe") + F.count_if("won")).alias("blocks_so_far"))
        .withColumn("blocks", F.col("blocks_so_far") - previous_total)
    )


def _compute_targets(
    doc_sizes_df: DataFrame, weights_df: DataFrame, plan: MixPlan
) -> DataFrame:
    """Compute each source's `source_size` and water-filling `target`: min(cap, level * weight).

    Sources reach their caps in order of cap / weight. Assuming that all earlier sources are capped
    gives a candidate level for each source, and the true level is the maximum of these.
    """
    source_sizes_df = doc_sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    source_weights_df = weights_df.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    weight = F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    cap = F.when(weight > 0, F.col("source_size") * plan.max_epochs).otherwise(0)
    global_window = Window.partitionBy()
    fill_window = Window.orderBy(F.try_divide(cap, weight), "source")
    volume = F.sum("source_size").over(global_window) * float(plan.volume)
    capped_volume = zero_if_null(
        F.sum(cap).over(fill_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    reverse_window = Window.orderBy(F.try_divide(cap, weight).desc(), F.desc("source"))
    level = F.try_divide(volume - capped_volume, F.sum(weight).over(reverse_window))
    target = F.least(
        cap.cast("double"), zero_if_null(F.max("level").over(global_window)) * weight
    )
    return (
        join_null_safe(source_sizes_df, source_weights_df, ["source"], "left")
        .withColumn("level", level)
        .select("source", "source_size", target.alias("target"))
    )


def _shard_overlaps(plan: MixPlan) -> Column:
    """Intersect a document's word range in its source's stream with each shard's block range."""
    shard_ends = F.col("shard_ends")
    size = F.col("size")

    def get_epoch_overlaps(epoch: Column) -> Column:
        doc_start = F.col("offset") + epoch * F.col("source_size")
        first_shard, last_shard = (
            count_below(shard_ends, plan.shards, doc_start + num_words)
            for num_words in (1, size)
        )
        return F.transform(
            F.sequence(first_shard, last_shard),
            lambda shard: F.struct(
                epoch.alias("epoch"),
                shard.alias("shard"),
                F.greatest(F.get(shard_ends, shard - 1) - doc_start, F.lit(0)).alias(
                    "start"
                ),
                F.least(zero_if_null(F.get(shard_ends, shard) - doc_start), size).alias(
                    "end"
                ),
            ),
        )

    overlaps = F.flatten(
        F.transform(F.lit(list(range(plan.max_epochs))), get_epoch_overlaps)
    )
    return F.filter(overlaps, lambda piece: piece["start"] < piece["end"])
