"""Build training shards: language ID, deduplication, decontamination, source mixing and sharding.

Each stage takes the session, the previous stage's output, and the source table directory. All but
the last preserve the input columns, including extra ones. Every stage drops rows with a null
`doc_id`, treats rows with the same `doc_id` as duplicates, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.decontamination import mark_leaks
from tillbook.llm.jobs import NUM_SHARDS, SOURCE_WEIGHT_CYCLE, read_table
from tillbook.llm.language import (
    TextModel,
    extract_document_evidence,
    identify_languages,
)
from tillbook.llm.mixing import cyclic_weights, mix_sources
from tillbook.llm.near_duplicates import find_near_duplicates
from tillbook.llm.sharding import assign_shards, record_size, text_group_key
from tillbook.sources.scratch import keeps_only_result, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or do not confidently match a known language.

    The known languages are the labels present in the `documents` table.
    """
    model = TextModel.train(read_table(spark, sf_dir, "documents"))
    predictions = identify_languages(extract_document_evidence(docs), "doc_id", model)
    rejected_ids = materialize(predictions.filter(~F.col("accepted")).select("doc_id"))
    return _pack_rows(docs).join(rejected_ids, "doc_id", "left_anti").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Blank texts are kept."""
    dedup_status = find_near_duplicates(docs).groupBy("doc_id")
    dedup_status = dedup_status.agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected = materialize(dedup_status.filter(~F.col("kept") | (F.col("rows") > 1)))
    unaffected = _pack_rows(docs).join(affected, "doc_id", "left_anti")
    duplicates = _pack_rows(docs).join(
        materialize(affected.filter("kept")), "doc_id", "left_semi"
    )
    return unaffected.union(duplicates.dropDuplicates(["doc_id"])).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table. Null texts are kept."""
    texts = _pack_rows(docs).select("row", "row.text")
    marked = mark_leaks(texts, read_table(spark, sf_dir, "benchmark"))
    return marked.filter(~F.col("contaminated")).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights, returning zero, one or two copies of each document.

    In each source, the document cut off by the last block is rounded to whole copies. A null
    source is treated like any other, and texts without words are never sampled.
    """
    docs = docs.filter(F.isnotnull("doc_id"))
    mix = mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))
    num_copies = F.coalesce(F.round(F.try_divide("taken", "size")), F.lit(0)).cast(
        "int"
    )
    sampled_ids = mix.select(
        F.explode(F.array_repeat("doc_id", num_copies)).alias("doc_id")
    )
    return _join_documents(sampled_ids, docs).select("row.*")


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the `shard` and `slot` columns. Identical texts go to the same shard."""
    docs = docs.filter(F.isnotnull("doc_id")).drop("shard", "slot")
    records = docs.select(
        "doc_id",
        record_size("text").alias("size"),
        text_group_key("text").alias("group"),
    )
    assignments = assign_shards(
        records, NUM_SHARDS, size="size", group="group", order="doc_id"
    )
    return _join_documents(assignments, docs).select("row.*", "shard", "slot")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = keeps_only_result(stage)(spark, docs, sf_dir)
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select non-null `doc_id`s, with all columns in a `row` struct to avoid name collisions."""
    return docs.filter(F.isnotnull("doc_id")).select(
        "doc_id", F.struct("*").alias("row")
    )


def _join_documents(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join `df` to the documents on `doc_id`, deduplicating them first to avoid fan-out."""
    return df.join(_pack_rows(docs).dropDuplicates(["doc_id"]), "doc_id")
