"""Near-duplicate detection with one-permutation MinHash, LSH and star-graph candidate pairs."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.minhash import SKETCH_SCHEMA, Banding, MinHasher
from tillbook.llm.similarity import similar_classes
from tillbook.llm.tasks import flat_map, to_utf8_bytes
from tillbook.llm.words import Shingler, hash_words


def find_near_duplicates(
    documents_df: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    recall: float = 0.9999,
    max_bins: int = 256,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each document.

    Two documents match if their sets of `shingle_words`-word shingles, after ASCII lowercasing,
    have a Jaccard similarity of at least `similarity`. Candidates are verified on the full sets of
    64-bit shingle hashes. The LSH bands are tuned so that a pair at the threshold shares a bucket
    with probability `recall`. Each connected component is identified by its smallest `doc_id`,
    which is the document that is kept.

    A text shorter than `shingle_words` words forms one shingle. Null and blank texts have no
    shingles and never match. Texts are never truncated. Rows with a null `doc_id` are dropped.
    Rows with the same `doc_id` are assumed to be duplicates, and each produces an output row.
    Other columns are ignored, and empty input produces empty output.
    """
    shingler = Shingler(shingle_words)
    hasher = MinHasher(Banding.tuned(similarity, recall, max_bins))
    texts_df = documents_df.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("data")
    )
    texts_df = texts_df.filter(F.isnotnull("doc_id"))

    def sketch_document(doc_id: int, data: bytes) -> Iterator[tuple]:
        yield doc_id, *hasher.sketch(shingler.distinct(hash_words(data)))

    def shingle_document(node: int, data: bytes) -> Iterator[tuple]:
        yield node, shingler.distinct(hash_words(data))

    def read_shingles(candidates_df: DataFrame) -> DataFrame:
        candidate_texts_df = (
            candidates_df.select("doc_id", "node")
            .join(texts_df, "doc_id")
            .distinct()
            .drop("doc_id")
        )
        return flat_map(
            candidate_texts_df, shingle_document, "node long, shingles array<long>"
        )

    sketches_df = flat_map(texts_df, sketch_document, f"doc_id long, {SKETCH_SCHEMA}")
    return similar_classes(sketches_df, read_shingles, similarity).select(
        "doc_id",
        "n_shingles",
        F.col("first_doc").alias("component_id"),
        (F.col("doc_id") == F.col("first_doc")).alias("kept"),
    )
