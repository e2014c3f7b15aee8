"""Allow or block URLs using glob rules, all matched in a single pass over each URL.

The rules are compiled into one Shift-And automaton (Baeza-Yates and Gonnet, CACM 35, 1992), whose
state spans as many 64-bit words as needed. A bit is set while the characters read so far match
a glob up to that position, and a wildcard is a self-loop that lets its bit stay set.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.tasks import to_utf8_bytes

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, drug and adult sites.
SPAM_WORDS = (
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)

# Target number of 64-bit automaton state words processed per batch.
_STATE_WORDS = 1 << 16


@dataclass(frozen=True)
class UrlRule:
    """A verdict for URLs whose canonical form (host plus path) fully matches one of the globs.

    `?` matches one character and `*` any number of characters, excluding slashes. `**` also
    matches slashes. A backslash escapes the next character.
    """

    name: str
    verdict: str
    globs: tuple[str, ...]


def site_rule(verdict: str, site: str) -> UrlRule:
    """Build a rule for a host, its subdomains and an optional path prefix (`example.org/news/`)."""
    host, slash, path = re.sub(r"[*?\\]", r"\\\g<0>", site).partition("/")
    path_globs = [f"/{path}**"] if slash else ["", "/**"]
    host = host.encode().lower().decode()
    return UrlRule(
        site,
        verdict,
        tuple(prefix + host + suffix for prefix in ("", "*.") for suffix in path_globs),
    )


def host_word_rule(verdict: str, word: str) -> UrlRule:
    """Build a rule for hosts containing `word` delimited by dots, hyphens or the host's ends."""
    host_globs = [
        prefix + word + suffix
        for prefix in ("", "*.", "*-")
        for suffix in ("", ".*", "-*")
    ]
    return UrlRule(
        word, verdict, tuple(host + path for host in host_globs for path in ("", "/**"))
    )


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first `://` to `/`, `?` or `#`, with A-Z lowercased.

    Returns an empty string if there is no host.
    """
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), F.lit(""))


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, the first matching `rule`, and its `verdict`.

    If no rule matches, `rule` is null and the verdict is `default`. A null URL, or one without
    `://`, has an empty host and path. Long URLs are never truncated. Rows are classified
    independently, without a shuffle. Existing columns with the four output names are replaced,
    and all other columns pass through.
    """
    automaton = GlobAutomaton([glob for rule in rules for glob in rule.globs])
    outcomes = [(rule.name, rule.verdict) for rule in rules for _ in rule.globs]
    names, verdicts = zip(*outcomes, (None, default))

    @F.arrow_udf("struct<rule: string, verdict: string>")
    def match_first_rule(urls: pa.Array) -> pa.Array:
        texts = [data.decode(errors="replace") for data in urls.to_pylist()]
        match_indices = automaton.first_matches(texts)
        fields = [
            pa.array(values, pa.string()).take(match_indices)
            for values in (names, verdicts)
        ]
        return pa.StructArray.from_arrays(fields, ["rule", "verdict"])

    return (
        pages.withColumns({"host": url_host("url"), "path": url_path("url")})
        .withColumn("rule", match_first_rule(to_utf8_bytes(F.concat("host", "path"))))
        .withColumns({"rule": F.col("rule.rule"), "verdict": F.col("rule.verdict")})
    )


class GlobAutomaton:
    """A bit-parallel matcher for multiple globs, each with a start bit and a bit per character."""

    def __init__(self, globs: Sequence[str]) -> None:
        # Masks have one row per character used in the globs, plus a final row for all others.
        alphabet = sorted({"/", *"".join(globs)})
        self._alphabet = np.array([ord(char) for char in alphabet], np.uint32)
        char_to_row = {char: row for row, char in enumerate(alphabet)}
        non_slash_rows = np.arange(len(alphabet) + 1) != char_to_row["/"]

        shape = len(alphabet) + 1, sum(len(glob) + 1 for glob in globs) // 64 + 1
        self._enter, self._stay = np.zeros((2, *shape), np.uint64)
        self._start, self._accept = np.zeros((2, shape[1]), np.uint64)
        bit, last_bits = 0, []
        for glob in globs:
            _set_bit(self._start, ..., bit)
            for token in re.findall(r"\*\*+|\\.|.", glob, re.DOTALL):
                if token[0] == "*":
                    _set_bit(self._stay, non_slash_rows if token == "*" else ..., bit)
                else:
                    bit += 1
                    _set_bit(
                        self._enter,
                        non_slash_rows if token == "?" else char_to_row[token[-1]],
                        bit,
                    )
            _set_bit(self._accept, ..., bit)
            last_bits.append(bit)
            bit += 1
        self._last_bits = np.array(last_bits, np.int64)

    def first_matches(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of each text's first fully matching glob, or the glob count if none."""
        match_indices = np.empty(len(texts), np.int64)
        indices_by_length = np.argsort([len(text) for text in texts])
        batch_size = _STATE_WORDS // len(self._start) + 1
        for start in range(0, len(texts), batch_size):
            batch_indices = indices_by_length[start : start + batch_size]
            match_indices[batch_indices] = self._first_accepted(
                self._run([texts[i] for i in batch_indices])
            )
        return match_indices

    def _run(self, texts: Sequence[str]) -> np.ndarray:
        """Return the final state for each text. `texts` must be sorted by ascending length."""
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        in_alphabet = np.isin(code_points, self._alphabet)
        symbols = np.where(
            in_alphabet, self._alphabet.searchsorted(code_points), len(self._alphabet)
        )
        lengths = np.array([len(text) for text in texts])
        starts = lengths.cumsum() - lengths
        states = np.tile(self._start, (len(texts), 1))
        for position in range(lengths[-1]):
            num_finished = lengths.searchsorted(position, "right")
            state = states[num_finished:]
            current_symbols = symbols[starts[num_finished:] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state[:] = (shifted & self._enter[current_symbols]) | (
                state & self._stay[current_symbols]
            )
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = (states & self._accept).astype("<u8")
        bits = np.unpackbits(accepted.view(np.uint8), axis=1, bitorder="little")
        glob_indices = self._last_bits.searchsorted(bits.argmax(axis=1))
        return np.where(accepted.any(axis=1), glob_indices, len(self._last_bits))


def _set_bit(masks: np.ndarray, rows: object, bit: int) -> None:
    masks[rows, bit // 64] |= np.uint64(1 << bit % 64)
