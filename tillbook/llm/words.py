"""Word tokenization and shingling. Words are delimited by ASCII whitespace."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def hash_words(data: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word in UTF-8 text, after lowercasing A-Z."""
    words = data.lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def word_ranges(text: str) -> np.ndarray:
    """Return one row of [start, end) code point offsets per word."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return find_true_runs(
        (code_points != 0x20) & ((code_points < 0x09) | (code_points > 0x0D))
    )


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return one row of [start, end) indices per run of consecutive true values."""
    padded = np.concatenate(([False], mask, [False]))
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)


def generate_odd_numbers(seed: str, count: int) -> np.ndarray:
    """Generate pseudo-random odd 64-bit integers, deterministic across machines and runs."""
    return np.array(
        [xxh3_64_intdigest(f"{seed} {n}".encode()) | 1 for n in range(count)], "u8"
    )


class Shingler:
    """Computes 64-bit hashes for shingles of `width` consecutive words."""

    def __init__(self, width: int) -> None:
        if width < 1:
            raise ValueError("a shingle needs at least one word")
        self._weights = generate_odd_numbers("shingle", width)

    def in_order(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return shingle hashes in text order. Non-empty input shorter than `width` yields one."""
        if not len(word_hashes):
            return np.empty(0, np.int64)
        sums = np.correlate(word_hashes, self._weights[: len(word_hashes)])
        return ((sums ^ (sums >> 32)) * self._weights[0]).view(np.int64)

    def distinct(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the distinct shingle hashes in ascending order."""
        shingles = np.sort(self.in_order(word_hashes))
        return np.concatenate(
            (shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
        )
