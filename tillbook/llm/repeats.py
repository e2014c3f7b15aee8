"""Deduplicate passages across documents using paragraph-level MinHash LSH.

Paragraphs that share a band are verified by exact Jaccard similarity and clustered into connected
components. The minimum length applies to a whole repeated passage, however many lines it spans.
Paragraph similarity misses passages embedded in otherwise different paragraphs, so every sliding
window of `min_words` words is also compared. Windows are bucketed by a single MinHash and must
match word for word.
"""

from collections.abc import Iterator
from itertools import accumulate, groupby, pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillbook.llm.minhash import SKETCH_SCHEMA, Banding, MinHasher
from tillbook.llm.similarity import similar_classes
from tillbook.llm.tasks import flat_map, to_utf8_bytes
from tillbook.llm.words import Shingler, find_true_runs, hash_words, word_ranges
from tillbook.operators.joins import join_summary
from tillbook.sources.scratch import (
    ScratchTable,
    keeps_only_result,
    materialize,
    write_scratch_table,
)

_RESULT_SCHEMA = (
    "doc_id long, text string, shared_words long, removed_words long, "
    "removed_spans array<struct<start: long, end: long>>"
)
_RUN_FIELDS = ("minhash", "content", "start", "end")
_RUNS_SCHEMA = "doc_id long, minhash array<long>, content array<long>, start array<int>, end array<int>"
_DOCUMENT_SKETCHES_SCHEMA = (
    f"{_RUNS_SCHEMA}, paragraphs array<struct<start int, end int, {SKETCH_SCHEMA}>>"
)


def remove_repeated_passages(
    documents_df: DataFrame,
    min_words: int = 50,
    shingle_words: int = 5,
    similarity: float = 0.8,
    recall: float = 0.999,
    max_bins: int = 64,
) -> DataFrame:
    """Return `doc_id` and `text`, removing passages that occur in a document with a smaller id.

    Each line is treated as a paragraph. Consecutive lines shorter than `min_words` words, delimited
    by longer or blank lines, also form a paragraph if they total at least `min_words`. A paragraph
    is a duplicate if its connected component, under the Jaccard `similarity` of
    `shingle_words`-word shingles, includes an earlier document. The LSH bands are tuned for
    `recall` at that threshold. Any `min_words` consecutive words that occur in an earlier document
    are also a duplicate. Matching ignores ASCII case and differences in whitespace.

    Adjacent duplicates are removed if they total at least `min_words` words, even if they match
    different earlier documents. An isolated short duplicate line, such as boilerplate, is kept.

    `removed_spans` holds zero-based, end-exclusive code point ranges in the original text, and
    `removed_words` counts their words. `shared_words` also counts passages that are kept because
    they first occur in this document. Passages repeated only within one document are kept.

    Null, empty and short texts are returned unchanged, and texts are never truncated. Rows with a
    null `doc_id` are dropped. Rows with the same `doc_id` are assumed to be duplicates, and each
    gets the same result. Other columns are ignored, and empty input produces empty output.
    """
    valid_df = documents_df.select(F.col("doc_id").cast("long"), "text").filter(
        F.isnotnull("doc_id")
    )
    texts_df = valid_df.select("doc_id", to_utf8_bytes("text").alias("data"))
    shingler = Shingler(shingle_words)
    hasher = MinHasher(Banding.tuned(similarity, recall, max_bins))
    sketches = write_scratch_table(
        _compute_sketches(texts_df, min_words, shingler, hasher)
    )
    window_spans_df = _find_repeated_windows(texts_df, sketches.rows, min_words)
    spans_df = _merge_shared_spans(
        _find_similar_paragraphs(texts_df, sketches, shingler, similarity)
    ).union(window_spans_df)
    with_spans_df = valid_df.join(
        _collect_by_document(spans_df, "start", "end", "later"), "doc_id", "left"
    )
    text_bytes = F.col("text").cast("binary")

    def remove_spans(*row) -> Iterator[tuple]:
        return _remove_repeated_spans(*row, min_words)

    return flat_map(
        with_spans_df.select("doc_id", text_bytes, "start", "end", "later"),
        remove_spans,
        _RESULT_SCHEMA,
    )


def _merge_shared_spans(occurrences_df: DataFrame) -> DataFrame:
    """Return word ranges shared by documents, flagging those after the first document as `later`."""
    is_later = (F.col("doc_id") > F.col("first_doc")).alias("later")
    return occurrences_df.filter(_is_in_multiple_documents()).select(
        "doc_id", "start", "end", is_later
    )


def _is_in_multiple_documents() -> Column:
    return F.col("first_doc") != F.col("last_doc")


def _collect_by_document(df: DataFrame, *columns: str) -> DataFrame:
    """Collect columns into parallel arrays per document, so a join shuffles each text only once."""
    collected_df = df.groupBy("doc_id").agg(
        F.collect_set(F.struct(*columns)).alias("all")
    )
    return materialize(
        collected_df.select("doc_id", *(f"all.{name}" for name in columns))
    )


def _compute_sketches(
    texts: DataFrame, min_words: int, shingler: Shingler, hasher: MinHasher
) -> DataFrame:
    """Compute each text's MinHash runs and paragraph sketches in a single pass over its words."""
    window_shingler = Shingler(min_words // 3 + 1)

    def sketch_document(doc_id: int, data: bytes) -> Iterator[tuple]:
        lines = [hash_words(line) for line in data.splitlines()]
        if ranges := _paragraph_ranges([len(line) for line in lines], min_words):
            word_hashes = np.concatenate(lines)
            paragraphs = [
                (start, end, *hasher.sketch(shingler.distinct(word_hashes[start:end])))
                for start, end in ranges
            ]
            yield doc_id, *_compute_minhash_runs(
                word_hashes, min_words, window_shingler
            ), paragraphs

    return flat_map(texts, sketch_document, _DOCUMENT_SKETCHES_SCHEMA)


def _paragraph_ranges(
    line_word_counts: list[int], min_words: int
) -> list[tuple[int, int]]:
    """Return word ranges of non-empty lines and of short-line blocks of at least `min_words` words.

    A single edit can push a short line below the similarity threshold while its block still
    matches. Blank lines may separate blocks or just be line spacing, so blocks are built both ways.
    """
    all_lines = list(pairwise(accumulate(line_word_counts, initial=0)))
    non_empty_lines = [(start, end) for start, end in all_lines if start < end]
    ranges = set(non_empty_lines)
    for lines in (all_lines, non_empty_lines):
        for is_short, (*block,) in groupby(
            lines, lambda line: 0 < line[1] - line[0] < min_words
        ):
            start, end = block[0][0], block[-1][1]
            if is_short and end - start >= min_words:
                ranges.add((start, end))
    return sorted(ranges)


def _find_similar_paragraphs(
    texts: DataFrame, sketches: ScratchTable, shingler: Shingler, similarity: float
) -> DataFrame:
    """Return each paragraph's word range and the first and last document of its component.

    `sketches` is deleted once its buckets are materialized, to free space for shuffling the texts.
    """

    def shingle_paragraphs(
        data: bytes, *paragraph_columns: list[int]
    ) -> Iterator[tuple]:
        word_hashes = hash_words(data)
        for node, start, end in zip(*paragraph_columns):
            yield node, shingler.distinct(word_hashes[start:end])

    def read_shingles(candidates_df: DataFrame) -> DataFrame:
        sketches.remove()
        candidate_texts_df = texts.join(
            _collect_by_document(candidates_df, "node", "start", "end"), "doc_id"
        )
        candidate_texts_df = candidate_texts_df.distinct().drop("doc_id")
        return flat_map(
            candidate_texts_df, shingle_paragraphs, "node long, shingles array<long>"
        )

    paragraphs_df = sketches.rows.select("doc_id", F.inline("paragraphs"))
    return similar_classes(paragraphs_df, read_shingles, similarity)


@keeps_only_result
def _find_repeated_windows(
    texts: DataFrame, sketches: DataFrame, width: int
) -> DataFrame:
    """Return the spans of all `width`-word sliding windows that occur in multiple documents.

    Adjacent windows usually have the same MinHash, so they are shuffled as a single run. Identical
    runs match all their windows at once. Individual windows are compared only where different runs
    share a MinHash, which happens at the boundaries of a shared passage.
    """
    runs_df = _explode_runs(sketches)
    content_differs = (F.min("content") != F.max("content")).alias("differ")
    buckets_df = (
        runs_df.groupBy("minhash")
        .agg(content_differs, *_doc_id_bounds())
        .filter(_is_in_multiple_documents())
    )
    buckets_df = materialize(buckets_df.select("minhash", "differ"))
    colliding_runs_df = materialize(
        _with_doc_id_bounds(materialize(runs_df.join(buckets_df, "minhash")))
    )

    boundary_runs_df = colliding_runs_df.filter(
        F.col("differ") & (F.col("doc_id") == F.col("first_doc"))
    )
    windows_df = materialize(_expand_runs_to_windows(texts, boundary_runs_df, width))
    return _merge_shared_spans(colliding_runs_df).union(
        _merge_shared_spans(_with_doc_id_bounds(windows_df))
    )


def _doc_id_bounds() -> tuple[Column, Column]:
    return F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")


def _with_doc_id_bounds(runs_df: DataFrame) -> DataFrame:
    join_keys = ["minhash", "content"]
    return join_summary(
        runs_df, runs_df.groupBy(join_keys).agg(*_doc_id_bounds()), join_keys
    )


def _explode_runs(runs_df: DataFrame) -> DataFrame:
    return runs_df.select("doc_id", F.inline(F.arrays_zip(*_RUN_FIELDS)))


def _compute_minhash_runs(
    word_hashes: np.ndarray, width: int, shingler: Shingler
) -> tuple:
    """Return the `_RUN_FIELDS` arrays for maximal runs of windows with the same MinHash."""
    if len(word_hashes) < width:
        return [], [], [], []
    minhashes = sliding_window_view(
        shingler.in_order(word_hashes), len(word_hashes) - width + 1
    ).min(axis=0)
    changes = np.flatnonzero(minhashes[1:] != minhashes[:-1]).tolist()
    starts = [0, *(change + 1 for change in changes)]
    ends = [*(change + width for change in changes), len(word_hashes)]
    content_hashes = [
        xxh3_64_intdigest(word_hashes[start:end].tobytes()) >> 1
        for start, end in zip(starts, ends)
    ]
    return minhashes[starts], content_hashes, starts, ends


def _expand_runs_to_windows(
    texts: DataFrame, runs_df: DataFrame, width: int
) -> DataFrame:
    """Expand each run into one row per sliding window."""
    shingler = Shingler(width)

    def generate_windows(
        doc_id: int, data: bytes, *run_columns: list[int]
    ) -> Iterator[tuple]:
        word_hashes = hash_words(data)
        for minhash, start, end in zip(*run_columns):
            content_hashes = shingler.in_order(word_hashes[start:end])
            starts = np.arange(start, start + len(content_hashes), dtype=np.int32)
            yield doc_id, np.full(
                len(content_hashes), minhash
            ), content_hashes, starts, starts + width

    with_runs_df = texts.join(
        _collect_by_document(runs_df, "minhash", "start", "end"), "doc_id"
    )
    return _explode_runs(flat_map(with_runs_df, generate_windows, _RUNS_SCHEMA))


def _remove_repeated_spans(
    doc_id: int,
    data: bytes | None,
    starts: list | None,
    ends: list | None,
    later_flags: list | None,
    min_words: int,
) -> Iterator[tuple]:
    text = None if data is None else data.decode(errors="replace")
    if not (text and starts):
        yield doc_id, text, 0, 0, []
        return
    word_offsets = word_ranges(text)
    shared_mask, removed_mask = np.zeros((2, len(word_offsets)), bool)
    for start, end, is_later in zip(starts, ends, later_flags):
        (removed_mask if is_later else shared_mask)[start:end] = True
    shared_mask |= removed_mask
    for mask in (shared_mask, removed_mask):
        for start, end in find_true_runs(mask):
            mask[start:end] = end - start >= min_words
    removed_spans = [
        (word_offsets.item(start, 0), word_offsets.item(end - 1, 1))
        for start, end in find_true_runs(removed_mask)
    ]
    boundaries = [0, *(offset for span in removed_spans for offset in span), len(text)]
    deduplicated_text = "".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    yield doc_id, deduplicated_text, np.count_nonzero(shared_mask), np.count_nonzero(
        removed_mask
    ), removed_spans
