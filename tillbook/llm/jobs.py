"""Jobs that run the corpus operators with production parameters on a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.chat import (
    TEXT,
    content_part,
    digest_conversations,
    format_conversations,
)
from tillbook.llm.decontamination import mark_leaks
from tillbook.llm.language import (
    TextModel,
    extract_document_evidence,
    identify_languages,
    extract_page_evidence,
)
from tillbook.llm.mixing import cyclic_weights, mix_sources
from tillbook.llm.near_duplicates import find_near_duplicates
from tillbook.llm.neighbours import VantageForest
from tillbook.llm.repeats import remove_repeated_passages
from tillbook.llm.secret_scan import SecretForest, get_common_words, scan_secrets
from tillbook.llm.sharding import assign_shards, record_size, text_group_key
from tillbook.llm.urls import (
    ALLOW,
    BLOCK,
    SPAM_WORDS,
    host_word_rule,
    classify_urls,
    site_rule,
)

NUM_SHARDS = 24
SOURCE_WEIGHT_CYCLE = (3, 1, 2)
QUERY_ID_INTERVAL = 100

# Crawl policy: allow or block by domain (including subdomains) and path prefix.
SITE_POLICY = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations with plain `text` turns and compute their round-trip digests."""
    messages = conversations.withColumn(
        "parts", F.array(content_part(TEXT, text=F.col("text")))
    )
    return digest_conversations(format_conversations(messages))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest other `embeddings` for each id divisible by `QUERY_ID_INTERVAL`."""
    embeddings = read_table(spark, folder, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_ID_INTERVAL == 0)
    return VantageForest.build(embeddings).search(queries, k=10)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Build a manifest of `NUM_SHARDS` shards balanced by byte size, co-locating identical texts.

    A null text is treated as empty, so its checksum is 0.
    """
    records = read_table(spark, folder, "documents").select(
        "doc_id",
        record_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        text_group_key("text").alias("group"),
    )
    return assign_shards(
        records, NUM_SHARDS, size="size", group="group", order="doc_id"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of all `documents` and `pages`. Each row has a `doc_id` or `page_id`.

    The documents' `lang` labels are used only to train the text model, not as prediction features.
    """
    documents = read_table(spark, folder, "documents")
    model = TextModel.train(documents)
    pages = extract_page_evidence(read_table(spark, folder, "pages"))
    return identify_languages(
        extract_document_evidence(documents), "doc_id", model
    ).unionByName(identify_languages(pages, "page_id", model), allowMissingColumns=True)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify `pages` as allowed or blocked by URL.

    The longest matching `rule` in `SITE_POLICY` takes precedence. If none matches, a page is
    blocked when its host contains a `spam_word`.
    """
    sites = sorted(SITE_POLICY, key=len, reverse=True)
    rules = [site_rule(SITE_POLICY[site], site) for site in sites]
    rules += [host_word_rule(BLOCK, word) for word in SPAM_WORDS]
    is_site_rule = F.col("rule").isin(sites)
    return classify_urls(read_table(spark, folder, "pages"), rules).select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("spam_word"),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Return all `documents`, removing passages of 50 or more words seen in an earlier document."""
    return remove_repeated_passages(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each row of `documents` contributes to a weighted source mix."""
    documents = read_table(spark, folder, "documents")
    mix = mix_sources(documents, cyclic_weights(documents, SOURCE_WEIGHT_CYCLE))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag `documents` that contain `benchmark` passages and report the matching spans."""
    tables = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    n_leaks = F.size("leaks").cast("long").alias("n_leaks")
    return mark_leaks(*tables).select("doc_id", "contaminated", n_leaks, "leaks")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of `documents` that share 85% of their three-word shingles."""
    documents = read_table(spark, folder, "documents")
    return find_near_duplicates(documents, shingle_words=3, similarity=0.85)


def document_secrets(documents: DataFrame, labelled_findings: DataFrame) -> DataFrame:
    """Scan all documents for secrets, using `source` as the file path."""
    forest = SecretForest.train(labelled_findings, get_common_words(documents))
    return scan_secrets(documents.withColumn("path", F.col("source")), forest)
