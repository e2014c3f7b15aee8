"""Detect credentials in text with a high-recall regex followed by a random forest classifier.

Most long or assigned tokens are checksums, identifiers, placeholders or plain long words. The
classifier is trained on labelled findings to distinguish them from secrets. It is fitted with
MLlib and then compiled to a SQL expression, so that the scan uses built-in functions only.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillbook.sources.scratch import materialize, shared_folder

# A candidate is a value of 8 or more characters after `=` or `:`, or any token of 16 or more
# characters from the alphabets commonly used to encode keys.
_ASSIGNMENT_PATTERN = r"""[=:][ \t]{0,3}["']?"""
_VALUE_CHAR_CLASS = r"""[!#-&*+\-./0-9=?-Z^_a-z~]"""
_KEY_CHAR_CLASS = r"[A-Za-z0-9+/_\-]"
CANDIDATE_PATTERN = (
    rf"{_ASSIGNMENT_PATTERN}(?!//){_VALUE_CHAR_CLASS}{{8,}}+"
    rf"|(?<!{_KEY_CHAR_CLASS}){_KEY_CHAR_CLASS}{{16,}}+(?:\.{_KEY_CHAR_CLASS}{{16,}}+){{0,4}}={{0,2}}(?![^\s\p{{Punct}}])"
)
CONTEXT_CHARS = 40
MIN_WORD, MAX_WORD = 4, 10

# Keyword patterns used as features, matched against a candidate's value, context or path.
CREDENTIAL_WORDS = "api|auth|bearer|credential|key|pass|pwd|secret|token"
DIGEST_WORDS = (
    "checksum|commit|digest|etag|hash|md5|request|revision|sha|trace|uuid|version"
)
PLACEHOLDER_WORDS = "changeme|dummy|example|fake|placeholder|redacted|sample|xxxx|your"
SETTINGS_PATHS = (
    r"\.env|\.ini|\.properties|\.tf|\.ya?ml|config|credential|deploy|secret|settings"
)
SAMPLE_PATHS = r"\.lock|\.md|docs?/|example|fixture|readme|sample|test|vendor"


def get_common_words(documents: DataFrame, vocab_size: int = 5_000) -> list[str]:
    """Return the `vocab_size` most frequent words in the corpus, breaking ties alphabetically."""
    pattern = rf"(?<![A-Za-z])[A-Za-z]{{{MIN_WORD},{MAX_WORD}}}+(?![A-Za-z])"
    words = documents.select(
        F.explode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("w")
    )
    word_counts = materialize(
        words.groupBy(F.lower("w").alias("word")).agg(F.count("*").alias("uses"))
    )
    # Apply a frequency cutoff first, or every partition would send its own top words to one node.
    more_frequent_count = F.sum("count").over(Window.orderBy(F.desc("uses"))) - F.col(
        "count"
    )
    histogram = (
        word_counts.groupBy("uses").count().withColumn("ahead", more_frequent_count)
    )
    (cutoff,) = histogram.filter(F.col("ahead") < vocab_size).agg(F.min("uses")).first()
    common_words = word_counts.filter(F.col("uses") >= cutoff)
    return [
        row.word
        for row in common_words.orderBy(F.desc("uses"), "word").take(vocab_size)
    ]


def find_candidates(documents: DataFrame) -> DataFrame:
    """Extract one row per candidate secret from `text`.

    Returns `doc_id`, `path`, `start`, `value` and the context columns `before` and `after`.
    `start` is a zero-based code point offset. Context is truncated at neighbouring candidates.
    Add an `is_secret` label column to these rows to train a `SecretForest`.
    """
    extracted = documents.select(
        "doc_id",
        "path",
        "text",
        F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0).alias("match"),
    )
    gaps = F.when(F.size("match") > 0, F.split("text", CANDIDATE_PATTERN))
    matches = (
        extracted.withColumns({"gap": gaps, "version": F.xxhash64("text")})
        .withColumn("next", F.slice("gap", 2, F.greatest(F.size("gap"), F.lit(0))))
        .select(
            "*",
            F.posexplode_outer(F.arrays_zip("gap", "match", "next")).alias(
                "number", "at"
            ),
        )
        .filter(F.isnotnull("at.match"))
    )
    assignment = F.regexp_extract("at.match", f"^{_ASSIGNMENT_PATTERN}", 0)
    candidates = matches.select(
        "doc_id",
        "path",
        "version",
        "number",
        (F.length("at.gap") + F.length("at.match")).alias("advance"),
        F.substr("at.match", F.length(assignment) + 1).alias("value"),
        F.right(F.concat("at.gap", assignment), F.lit(CONTEXT_CHARS)).alias("before"),
        F.left("at.next", F.lit(CONTEXT_CHARS)).alias("after"),
    ).distinct()
    end = F.sum("advance").over(
        Window.partitionBy("doc_id", "path", "version").orderBy("number")
    )
    start = (end - F.length("value")).alias("start")
    return candidates.select("doc_id", "path", start, "value", "before", "after")


@dataclass(frozen=True)
class SecretForest:
    """A random forest stored as a word dictionary and one SQL probability expression per tree."""

    dictionary: tuple[str, ...]
    trees: tuple[str, ...]

    @classmethod
    def train(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str],
        sample_size: int = 20_000,
        num_trees: int = 24,
        max_depth: int = 7,
        seed: int = 0,
    ) -> "SecretForest":
        """Train on `value`, `path`, `before` and `after`, with `is_secret` as the label.

        Uses a deterministic sample of about `sample_size` distinct findings, ignoring those with
        a null value or label. With no training examples, the model flags every candidate.
        """
        columns = ["value", "path", "before", "after", "is_secret"]
        valid_findings = findings.select(columns).dropna(subset=["value", "is_secret"])
        hash_bucket = F.pmod(
            F.xxhash64(F.lit(seed), *columns), F.lit(max(valid_findings.count(), 1))
        )
        sample = valid_findings.filter(hash_bucket < sample_size).distinct()
        features = _build_features(dictionary)
        examples = materialize(
            sample.select(
                F.array(*features.values()).alias("features"),
                F.col("is_secret").cast("double").alias("label"),
            )
        )
        labels = [row.label for row in examples.select("label").distinct().collect()]
        if len(labels) < 2:
            return cls(tuple(dictionary), (f"{max(labels, default=1.0)}D",))

        classifier = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, seed=seed
        )
        model = classifier.fit(
            examples.withColumn("features", array_to_vector("features"))
        )
        spark = findings.sparkSession
        temp_dir = shared_folder(spark).make_temporary("tillbook-scratch")
        model.save(f"{temp_dir.location}/forest")
        node_rows = spark.read.parquet(f"{temp_dir.location}/forest/data").collect()
        temp_dir.remove()
        nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}
        tree_exprs = (
            _tree_to_sql(nodes, tree_id, 0, list(features))
            for tree_id in range(num_trees)
        )
        return cls(tuple(dictionary), tuple(tree_exprs))

    def score(self, candidates: DataFrame) -> DataFrame:
        """Add `score`, the probability that a candidate is a secret, averaged over all trees."""
        features = [
            value.alias(name)
            for name, value in _build_features(self.dictionary).items()
        ]
        featurized = candidates.drop("score").select(
            F.struct("*").alias("candidate"), *features
        )
        tree_scores = F.array(*map(F.expr, self.trees))
        score = F.aggregate(tree_scores, F.lit(0.0), lambda acc, x: acc + x) / len(
            self.trees
        )
        return featurized.select("candidate.*", score.alias("score"))


def scan_secrets(
    documents: DataFrame, forest: SecretForest, min_score: float = 0.5
) -> DataFrame:
    """Scan `text` for secrets and return those scoring at least `min_score`.

    Returns `doc_id`, `path`, `start` (zero-based), `length`, `preview` and `score`. Ranges are in
    code points. The preview shows only the first two characters, so the result is safe to share.
    Null and empty texts have no findings, and long texts are never truncated. IDs and paths may
    be null. Findings from duplicate rows are deduplicated. Other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    scored = forest.score(find_candidates(documents)).select(
        "doc_id",
        "path",
        "start",
        F.length("value").cast("long").alias("length"),
        F.concat(F.left("value", F.lit(2)), F.lit("...")).alias("preview"),
        "score",
    )
    # Materialize first, or the filter would recompute each feature at every node that tests it.
    return materialize(scored).filter(F.col("score") >= min_score)


def _build_features(dictionary: Sequence[str]) -> dict[str, Column]:
    value = F.col("value")
    length = F.greatest(F.length("value"), F.lit(1))
    alphabet = ascii_lowercase + ascii_uppercase + digits
    char_classes = F.translate(value, alphabet, "a" * 26 + "A" * 26 + "0" * 10)

    def match_ratio(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / length

    def contains_pattern(column: str, pattern: str) -> Column:
        return F.coalesce(F.col(column).rlike(f"(?i){pattern}"), F.lit(False))

    proximity_pattern = r"\w{0,12}\W{0,6}(\w{1,4}\W{1,4})?$"
    features = {
        "length": length,
        "class_transitions": match_ratio(char_classes, r"(.)(?=.)(?!\1)"),
        "repeat_transitions": match_ratio(value, r"(.)(?=\1)"),
        "digit_share": match_ratio(value, "[0-9]"),
        "upper_share": match_ratio(value, "[A-Z]"),
        "hex_share": match_ratio(value, "[0-9A-Fa-f]"),
        "symbol_share": match_ratio(value, "[^0-9A-Za-z]"),
        "dictionary_coverage": _count_dictionary_chars(dictionary) / length,
        "placeholder_inside": contains_pattern("value", PLACEHOLDER_WORDS),
        "settings_path": contains_pattern("path", SETTINGS_PATHS),
        "sample_path": contains_pattern("path", SAMPLE_PATHS),
        "assigned": contains_pattern("before", f"{_ASSIGNMENT_PATTERN}$"),
        "credential_before": contains_pattern(
            "before", f"({CREDENTIAL_WORDS}){proximity_pattern}"
        ),
        "digest_before": contains_pattern(
            "before", f"({DIGEST_WORDS}){proximity_pattern}"
        ),
        "placeholder_after": contains_pattern("after", PLACEHOLDER_WORDS),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _count_dictionary_chars(dictionary: Sequence[str]) -> Column:
    """Count the characters of `value` covered by any dictionary word, ignoring case."""
    is_valid_word = re.compile(f"[a-z]{{{MIN_WORD},{MAX_WORD}}}").fullmatch
    words = ", ".join(
        f"'{word}'" for word in map(str.lower, dictionary) if is_valid_word(word)
    )
    if not words:
        return F.lit(0)
    longest_match_lengths = F.expr(f"""transform(
            regexp_extract_all(lower(value), '(?=([a-z]{{0,{MAX_WORD}}})).', 1),
            ahead -> if(length(ahead) < {MIN_WORD}, 0, array_max(transform(
                sequence({MIN_WORD}, length(ahead)),
                n -> if(left(ahead, n) IN ({words}), n, 0)))))""")

    def make_state(remaining: Column, covered: Column) -> Column:
        return F.struct(remaining.alias("left"), covered.alias("covered"))

    def update_state(acc: Column, match_length: Column) -> Column:
        remaining = F.greatest(acc["left"] - 1, match_length)
        return make_state(remaining, acc["covered"] + (remaining > 0).cast("int"))

    return F.aggregate(
        longest_match_lengths, make_state(F.lit(0), F.lit(0)), update_state
    )["covered"]


def _tree_to_sql(
    nodes: Mapping[tuple[int, int], Row],
    tree_id: int,
    node_id: int,
    feature_names: list[str],
) -> str:
    node = nodes[tree_id, node_id]
    if node.leftChild < 0:
        return f"{node.impurityStats[1] / max(sum(node.impurityStats), 1)}D"
    left, right = (
        _tree_to_sql(nodes, tree_id, child_id, feature_names)
        for child_id in (node.leftChild, node.rightChild)
    )
    threshold = node.split.leftCategoriesOrThreshold[0]
    return f"if(`{feature_names[node.split.featureIndex]}` <= {threshold}D, {left}, {right})"
