"""Cluster near-duplicate texts by MinHash bucket, without enumerating all pairs in a bucket.

1. Deduplicate texts with identical shingle sets.
2. Build a star graph per bucket, comparing each member's full shingle set with that of the hub.
3. A star misses edges between members that are not connected to the hub. Where a bucket's members
   remain in different clusters, find the remaining edges with an exact prefix filter.

Steps 1 and 2 are linear in the number of texts. Step 3 considers only cross-cluster pairs whose
rarest shared shingles allow a match, and emits only those that also pass a parity bitmap filter.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.components import connected_components
from tillbook.operators.joins import join_summary
from tillbook.sources.scratch import keeps_only_result, materialize

_PARITY_WORDS = [f"word_{i}" for i in range(8)]
# A (shingle, cluster, set size) group with more members than this is matched as a single unit.
_LARGE_GROUP_THRESHOLD = 16


@keeps_only_result
def similar_classes(
    sketches: DataFrame,
    read_shingles: Callable[[DataFrame], DataFrame],
    similarity: float,
) -> DataFrame:
    """Add `first_doc` and `last_doc`, the minimum and maximum `doc_id` in each text's cluster.

    A cluster is a connected component of pairs with a Jaccard similarity of at least `similarity`.
    `sketches` has `doc_id`, the `SKETCH_SCHEMA` columns and any columns that locate the text within
    its document. `read_shingles` receives the rows that share a bucket, each with a `node` ID, and
    returns `node` and the full set as `shingles`. An empty set forms a singleton cluster.
    """
    threshold = Fraction(similarity).limit_denominator(10_000)
    texts = materialize(sketches.withColumn("node", F.monotonically_increasing_id()))
    distinct_sketches = materialize(
        texts.filter(F.isnotnull("fingerprint"))
        .groupBy("fingerprint", "buckets")
        .agg(F.min("node").alias("node"), *_doc_id_bounds("doc_id", "doc_id"))
    )
    texts = texts.drop("buckets")

    members = _get_bucket_members(distinct_sketches)
    star_edges = materialize(_build_star_edges(members))
    sets = materialize(read_shingles(texts.join(members, "node", "left_semi")))
    labels = connected_components(
        _confirmed(star_edges.select("node", "hub"), sets, threshold)
    )

    unresolved = materialize(_find_unresolved_spokes(star_edges, labels))
    if not unresolved.isEmpty():
        candidates = _find_prefix_candidates(sets.join(unresolved, "node"), threshold)
        labels = connected_components(
            labels.union(_confirmed(candidates, sets, threshold))
        )

    labelled = materialize(_with_label(distinct_sketches.drop("buckets"), labels))
    cluster_bounds = labelled.groupBy("label").agg(
        *_doc_id_bounds("first_doc", "last_doc")
    )
    clusters = join_summary(
        labelled.select("fingerprint", "label"), cluster_bounds, ["label"]
    )
    return (
        texts.join(clusters, "fingerprint", "left")
        .withColumns(
            {name: F.coalesce(name, "doc_id") for name in ("first_doc", "last_doc")}
        )
        .drop("fingerprint", "node", "label")
    )


def _doc_id_bounds(min_col: str, max_col: str) -> tuple[Column, Column]:
    return F.min(min_col).alias("first_doc"), F.max(max_col).alias("last_doc")


def _with_label(df: DataFrame, labels: DataFrame) -> DataFrame:
    return df.join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )


def _get_bucket_members(distinct_sketches: DataFrame) -> DataFrame:
    """Return `bucket`, `node` and the node's total `collisions` for buckets with multiple texts."""
    entries = distinct_sketches.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        entries.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    collisions = F.sum(F.col("count") - 1).over(Window.partitionBy("node"))
    return materialize(
        entries.join(shared_buckets, "bucket").select(
            "bucket", "node", collisions.alias("collisions")
        )
    )


def _build_star_edges(members: DataFrame) -> DataFrame:
    """Connect each member to its bucket's `hub`, the text with the most collisions.

    Among edited copies of a text, the hub is the original, which is similar to more of the
    copies than any single copy is.
    """
    hub = F.max(F.struct("collisions", "node"))["node"]
    hubs = members.groupBy("bucket").agg(hub.alias("hub"))
    edges = join_summary(members.drop("collisions"), hubs, ["bucket"])
    return edges.filter(F.col("node") != F.col("hub"))


def _meets_similarity_threshold(
    overlap: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    """Check whether the Jaccard similarity is at least `threshold`, using exact arithmetic."""
    overlap = overlap.cast("long")
    return (
        overlap * threshold.denominator
        >= (size - overlap + other_size) * threshold.numerator
    )


def _confirmed(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Filter the two-column `candidates` to pairs whose full shingle sets meet `threshold`."""
    overlap = F.size(F.array_intersect("a_set", "b_set"))
    return (
        candidates.toDF("a", "b")
        .distinct()
        .join(sets.toDF("a", "a_set"), "a")
        .join(sets.toDF("b", "b_set"), "b")
        .filter(
            _meets_similarity_threshold(
                overlap, F.size("a_set"), F.size("b_set"), threshold
            )
        )
        .select("a", "b")
    )


def _find_unresolved_spokes(star_edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `node` and `label` for a bucket's non-hub members if they span multiple clusters."""
    labelled = materialize(_with_label(star_edges.drop("hub"), labels))
    mixed_buckets = (
        labelled.groupBy("bucket").agg(_has_multiple_labels()).filter("several")
    )
    return (
        join_summary(labelled, mixed_buckets, ["bucket"])
        .select("node", "label")
        .distinct()
    )


def _has_multiple_labels() -> Column:
    return (F.min("label") != F.max("label")).alias("several")


def _find_prefix_candidates(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Find all cross-cluster candidate pairs by prefix filtering (Xiao et al., WWW 2008).

    Shingles are ordered by ascending frequency. Starting at the first one that two sets share, each
    set has `rest` shingles remaining, which bounds their overlap. The bounds are applied as join
    conditions, so a pair that fails one is never written or shuffled.
    """
    size = F.col("size")
    other_size = F.col("other_size")
    remaining = F.col("rest")
    prefixes = _build_prefixes(sets, threshold)
    group_keys = ["shingle", "other_label", "other_size"]
    index_prefixes = prefixes.filter(
        _meets_similarity_threshold(remaining, size, size, threshold)
    )
    index_prefixes = index_prefixes.toDF(
        *group_keys, "other", "other_rest", "other_parity"
    )
    is_candidate = (
        (F.col("label") != F.col("other_label"))
        & (other_size <= size)
        & _meets_similarity_threshold(
            F.least(remaining, "other_rest"), size, other_size, threshold
        )
    )

    # Match large groups by cluster and size first, to avoid joining their members to each other.
    groups = index_prefixes.groupBy(*group_keys).agg(F.max("other_rest"), F.count("*"))
    groups = groups.toDF(*group_keys, "other_rest", "members")
    large_groups = materialize(
        groups.filter(F.col("members") > _LARGE_GROUP_THRESHOLD).drop("members")
    )
    large_group_matches = (
        prefixes.join(large_groups, "shingle").filter(is_candidate).drop("other_rest")
    )
    return (
        prefixes.join(
            index_prefixes.join(large_groups, group_keys, "left_anti"), "shingle"
        )
        .unionByName(large_group_matches.join(index_prefixes, group_keys))
        .filter(
            is_candidate
            & _meets_similarity_threshold(
                _overlap_upper_bound(), size, other_size, threshold
            )
        )
        .select(F.least("node", "other"), F.greatest("node", "other"))
    )


def _build_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build each set's prefix from its rarest shingles.

    Any similar set in another cluster must contain at least one prefix shingle. Shingles found in
    only one cluster are dropped, as they cannot contribute to cross-cluster overlap. Every other
    shingle counts towards `rest` and flips one bit of the set's `parity` bitmap.
    """
    sets_with_size = sets.withColumn("size", F.size("shingles"))
    entries = sets_with_size.select(
        "node", "label", "size", F.explode("shingles").alias("shingle")
    )
    shingle_stats = entries.groupBy("shingle").agg(
        F.count("*").alias("frequency"), _has_multiple_labels()
    )

    node_window = Window.partitionBy("node")
    word_idx = F.pmod(F.shiftright("shingle", 6), F.lit(len(_PARITY_WORDS)))
    bit_mask = F.expr("shiftleft(1L, int(shingle & 63))")
    parity = [
        F.bit_xor(F.when(word_idx == i, bit_mask).otherwise(0))
        .over(node_window)
        .alias(name)
        for i, name in enumerate(_PARITY_WORDS)
    ]
    return materialize(
        join_summary(entries, shingle_stats.filter("several"), ["shingle"])
        .select(
            "shingle",
            "label",
            "size",
            "node",
            F.row_number()
            .over(node_window.orderBy(F.desc("frequency"), "shingle"))
            .alias("rest"),
            F.struct(F.count("*").over(node_window).alias("flips"), *parity).alias(
                "parity"
            ),
        )
        .filter(
            _meets_similarity_threshold(
                F.col("rest"), F.col("size"), F.col("rest"), threshold
            )
        )
    )


def _overlap_upper_bound() -> Column:
    """Compute an upper bound on overlap (Sandes, Teodoro and Melo, Information Systems 88, 2020).

    Each bit that differs between `parity` and `other_parity` implies a shingle unique to one set.
    """
    left = F.col("parity")
    right = F.col("other_parity")
    hamming_distance = sum(
        F.bit_count(left[name].bitwiseXOR(right[name])) for name in _PARITY_WORDS
    )
    return F.shiftright(left["flips"] + right["flips"] - hamming_distance, 1)
