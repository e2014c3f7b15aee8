"""Helpers for generating synthetic test text from random syllables."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing ly wh sh".split(),
    "de": "sch en ung ver ge ein keit ach ü ä ber lich pf tz ß".split(),
    "fr": "eau eux oi é è que ment elle ier ç aux ai tre ou le".split(),
}


def words(rng: random.Random, count: int, language: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, num_words: int, language: str = "en") -> str:
    return " ".join(words(rng, num_words, language))


def apply_word_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply `num_edits` random word substitutions, insertions or deletions."""
    edited = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(edited))
        num_removed, num_added = rng.choice([(1, 1), (1, 1), (0, 1), (1, 0)])
        edited[pos : pos + num_removed] = words(rng, num_added)
    return " ".join(edited)


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame, using each text's list index as its `doc_id`."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def add_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add dummy columns whose names collide with an operator's own columns."""
    return df.withColumns(dict.fromkeys(names.split(), F.lit("unrelated")))
