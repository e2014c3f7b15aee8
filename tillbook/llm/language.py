"""Language identification that combines text with page-level and site-level signals.

    posterior  ~  P(text | language) * P(declared | language) * P(suffix | language) * host prior

The text likelihood is naive Bayes over byte trigrams. The host prior is estimated from the other
texts on the same host, with hierarchical smoothing from host to domain to corpus. The text
likelihood dominates for long texts, while the other signals resolve short or ambiguous ones.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.tasks import flat_map, map_text, to_utf8_bytes
from tillbook.llm.urls import url_host
from tillbook.operators.joins import join_summary
from tillbook.sources import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Country-code TLDs under which most sites are written in one language.
DOMAIN_SUFFIXES = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr", "mc", "sn"),
    "it": ("it", "sm"),
    "nl": ("nl",),
    "pt": ("br", "pt"),
}

_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
# Probability mass reserved in each language for proper names, loanwords and noise.
_NOISE = 0.05
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


def _trigram_features(text: str) -> np.ndarray:
    """Return the hashed feature index of the trigram centred on each byte of each word."""
    data = f" {text.lower()} ".encode().translate(_LETTERS_ONLY_TABLE)
    codes = np.frombuffer(data, np.uint8).astype(np.uint32)
    trigrams = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]).compress(
        codes[1:-1] != 32
    )
    return (trigrams * np.uint32(0x9E3779B1)) >> (32 - _FEATURE_BITS)


def language_code(tag: Column | str) -> Column:
    """Extract the lowercase language code from a tag such as `en-GB`; null if missing or `und`."""
    code = F.regexp_extract(F.lower(tag), r"^\s*([a-z]+)", 1)
    return F.when(~code.isin("", UNDETERMINED), code)


@dataclass(frozen=True)
class TextModel:
    """Trigram log-likelihoods per language. The first, `und`, represents all unknown languages."""

    languages: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def train(
        cls, labelled_df: DataFrame, texts_per_language: int = 2_000
    ) -> "TextModel":
        """Fit the model on a deterministic sample of about `texts_per_language` texts per language.

        Rows with a missing `lang` or `text` are ignored, and duplicate texts count once.
        """
        training_df = labelled_df.select(language_code("lang").alias("lang"), "text")
        label_counts = dict(
            training_df.dropna(subset="lang")
            .groupBy("lang")
            .count()
            .take(MAX_LANGUAGES + 1)
        )
        if len(label_counts) > MAX_LANGUAGES:
            raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
        count_map = F.map_from_arrays(
            F.lit([UNDETERMINED, *label_counts]), F.lit([1, *label_counts.values()])
        )
        is_sampled = (
            F.pmod(F.xxhash64("text"), F.try_element_at(count_map, "lang"))
            < texts_per_language
        )
        sample_df = (
            training_df.filter(is_sampled)
            .select("lang", to_utf8_bytes("text"))
            .distinct()
        )

        def count_trigrams(language: str, data: bytes) -> Iterator[tuple]:
            features = _trigram_features(data.decode(errors="replace")).astype(np.int64)
            yield language, *np.unique(features, return_counts=True)

        trigram_counts = (
            flat_map(
                sample_df,
                count_trigrams,
                "lang string, feature array<long>, n array<long>",
            )
            .select("lang", F.inline(F.arrays_zip("feature", "n")))
            .groupBy("lang", "feature")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        labels = trigram_counts["lang"].to_numpy(zero_copy_only=False)
        languages, language_indices = np.unique(labels, return_inverse=True)
        count_matrix = np.zeros((_NUM_FEATURES, len(languages) + 1))
        count_matrix[:, 0] = 1
        count_matrix[trigram_counts["feature"].to_numpy(), language_indices + 1] = (
            trigram_counts["n"].to_numpy()
        )
        odds = (1 - _NOISE) * _NUM_FEATURES * count_matrix / count_matrix.sum(
            axis=0
        ) + _NOISE
        # Each byte appears in three trigrams, so divide by 3 to count its evidence once.
        return cls((UNDETERMINED, *languages), (np.log(odds) / 3).astype(np.float32))

    def log_likelihoods(self, text: str) -> np.ndarray | None:
        """Return one log-likelihood per language, or None if the text has no letters."""
        features = _trigram_features(text)
        if not len(features):
            return None
        scores = np.zeros(len(self.languages))
        for start in range(0, len(features), _NUM_FEATURES):
            batch_weights = self.weights.take(
                features[start : start + _NUM_FEATURES], axis=0
            )
            scores += np.ones(len(batch_weights), np.float32) @ batch_weights
        return scores


@dataclass(frozen=True)
class FusionConfig:
    """Evidence weights and acceptance criteria for language identification.

    `declared_odds` and `suffix_odds` are the likelihood ratios for a matching declared language and
    domain suffix. A host or domain needs `smoothing` texts to weigh as much as its parent level.
    `wanted` lists the languages to accept and defaults to all languages known to the model.
    """

    declared_odds: float = 20.0
    suffix_odds: float = 5.0
    smoothing: float = 10.0
    min_confidence: float = 0.5
    wanted: Sequence[str] | None = None
    suffixes: Mapping[str, Sequence[str]] = field(default_factory=DOMAIN_SUFFIXES.copy)


def extract_page_evidence(pages_df: DataFrame) -> DataFrame:
    """Extract visible `text`, `declared` language and `host` per `page_id` from `html` and `url`."""
    markup_pattern = (
        r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
    )
    html_lang_pattern = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]+)"""
    meta_lang_pattern = (
        r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([\w-]+)"""
    )
    tags = [
        F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
        for pattern in (html_lang_pattern, meta_lang_pattern)
    ]
    return pages_df.select(
        "page_id",
        F.regexp_replace("html", markup_pattern, " ").alias("text"),
        F.coalesce(*tags).alias("declared"),
        F.regexp_replace(url_host("url"), r"^.*@|\.?(:\d*)?$", "").alias("host"),
    )


def extract_document_evidence(documents_df: DataFrame) -> DataFrame:
    """Build evidence for plain documents, with a null `declared` and `source` as the `host`."""
    null_string = F.lit(None).cast("string")
    return documents_df.select(
        "doc_id", "text", null_string.alias("declared"), F.col("source").alias("host")
    )


def identify_languages(
    evidence_df: DataFrame,
    key: str,
    model: TextModel,
    config: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Return each row's `key`, `language`, `confidence` (the posterior) and `accepted` flag.

    `evidence_df` must have `text`, `declared` and `host`. Texts that match no known language are
    labelled `und`. Null texts and texts without letters are `und` with confidence 0. Neither case
    is accepted. A null or unknown declared language is ignored. Rows without a host are grouped as
    one host. Ties go to the first language in the model. Texts are never truncated. Keys may be
    null or duplicated, other columns are ignored, and empty input produces empty output.
    """
    languages = model.languages
    host = F.coalesce(F.lower("host"), F.lit(""))
    scored_df = materialize(
        evidence_df.select(
            F.col(key).alias("key"),
            host.alias("host"),
            language_code("declared").alias("declared"),
            map_text("text", model.log_likelihoods, "array<double>").alias("of_text"),
        )
        .withColumn("logs", _evidence_log_likelihoods(languages, config))
        .withColumn("top", F.array_max("logs"))
        .withColumn(
            "odds", F.transform("logs", lambda value: F.exp(value - F.col("top")))
        )
        .select("key", "host", _normalize("odds").alias("vote"))
    )

    with_votes_df = scored_df.join(
        materialize(_votes(scored_df, len(languages))), "host", "left"
    )
    prior = F.array_repeat(F.lit(1 / len(languages)), len(languages))
    for level in ("corpus", "domain", "host"):
        prior = _smoothed_shares(prior, level, config.smoothing)
    posterior_df = with_votes_df.withColumn(
        "odds", F.zip_with(prior, "vote", lambda p, v: p * v)
    )

    best_index = F.array_position("odds", F.array_max("odds")).cast("int") - 1
    language = F.coalesce(
        F.get(F.lit(list(languages)), best_index), F.lit(UNDETERMINED)
    )
    confidence = F.coalesce(
        F.round(F.array_max("odds") / _array_sum("odds"), 6), F.lit(0.0)
    )
    allowed_languages = languages[1:] if config.wanted is None else config.wanted
    return posterior_df.select(
        F.col("key").alias(key),
        language.alias("language"),
        confidence.alias("confidence"),
        (
            language.isin(*allowed_languages) & (confidence >= config.min_confidence)
        ).alias("accepted"),
    )


def _evidence_log_likelihoods(languages: Sequence[str], config: FusionConfig) -> Column:
    """Sum the log-likelihoods of a row's text, declared language and domain suffix."""
    suffix = F.regexp_extract("host", r"\.([a-z]+)$", 1)

    def log_odds_if(condition: Column, odds: float) -> Column:
        return F.when(condition, math.log(odds)).otherwise(0.0)

    metadata_log_odds = [
        log_odds_if(F.col("declared") == language, config.declared_odds)
        + log_odds_if(
            suffix.isin(*config.suffixes.get(language, ())), config.suffix_odds
        )
        for language in languages
    ]
    return F.zip_with("of_text", F.array(*metadata_log_odds), lambda x, y: x + y)


def _array_sum(column: str) -> Column:
    return F.aggregate(column, F.lit(0.0), lambda acc, x: acc + x)


def _normalize(column: str) -> Column:
    return F.zip_with(
        column,
        F.array_repeat(_array_sum(column), F.size(column)),
        lambda x, total: x / total,
    )


def _votes(scored_df: DataFrame, num_languages: int) -> DataFrame:
    """Return text counts and summed votes at host, domain and corpus level, one row per host."""

    def sum_votes(
        level: str, text_count: Column, votes_col: str
    ) -> tuple[Column, Column]:
        sums = [F.sum(F.col(votes_col)[i]) for i in range(num_languages)]
        return F.sum(text_count).alias(f"{level}_texts"), F.array(*sums).alias(
            f"{level}_votes"
        )

    # The domain is the last two labels, or three under a second-level suffix such as co.uk.
    has_second_level_suffix = F.col("host").rlike(
        r"\.(ac|co|com|edu|gov|net|org)\.[a-z]{2}$"
    )
    domain = F.when(has_second_level_suffix, F.substring_index("host", ".", -3))
    votes_df = scored_df.filter(F.isnotnull("vote"))
    hosts_df = materialize(
        votes_df.groupBy("host")
        .agg(*sum_votes("host", F.lit(1), "vote"))
        .withColumn("domain", domain.otherwise(F.substring_index("host", ".", -2)))
    )
    domains_df = hosts_df.groupBy("domain").agg(
        *sum_votes("domain", F.col("host_texts"), "host_votes")
    )
    corpus_texts, corpus_votes = hosts_df.agg(
        *sum_votes("corpus", F.col("host_texts"), "host_votes")
    ).first()
    return join_summary(hosts_df, domains_df, ["domain"]).withColumns(
        {
            "corpus_texts": F.lit(corpus_texts or 0),
            "corpus_votes": F.lit([vote or 0.0 for vote in corpus_votes]),
        }
    )


def _smoothed_shares(parent_prior: Column, level: str, smoothing: float) -> Column:
    """Return a level's leave-one-out language distribution, smoothed towards `parent_prior`."""
    other_votes = F.zip_with(
        f"{level}_votes", "vote", lambda votes, own_vote: votes - own_vote
    )
    total_weight = F.col(f"{level}_texts") - 1 + smoothing
    return F.zip_with(
        other_votes,
        parent_prior,
        lambda votes, prior: (votes + smoothing * prior) / total_weight,
    )
