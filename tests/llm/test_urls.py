"""Test the glob automaton against regular expressions. The URLs are synthetic."""

import random
import re

import duckdb

from tests.builders import values
from tests.llm.prose import add_conflicting_columns
from tillbook.llm.jobs import read_table, url_verdicts
from tillbook.llm.jobs_sql import URL_VERDICTS
from tillbook.llm.urls import (
    ALLOW,
    BLOCK,
    GlobAutomaton,
    UrlRule,
    classify_urls,
    site_rule,
)

PAGES_SCHEMA = "page_id long, url string"


def glob_to_regex(glob: str) -> str:
    wildcards = {"*": "[^/]*", "?": "[^/]"}
    tokens = re.findall(r"\*\*+|\\.|.", glob)
    return "".join(
        ".*" if token.startswith("**") else wildcards.get(token) or re.escape(token[-1])
        for token in tokens
    )


def test_globs_match_regex_across_machine_word_boundaries():
    rng = random.Random(1)
    tokens = [*"aabb/.é🏕" * 2, "*", "**", "?", r"\*"]
    globs = ["".join(rng.choices(tokens, k=rng.randint(3, 7))) for _ in range(300)]
    globs += ["", "ab" * 100 + "*z"]
    texts = [
        "".join(rng.choices("aabb/.é🏕*z", k=rng.randrange(12))) for _ in range(4000)
    ]
    texts += ["ab" * 100 + "z", "ab" * 99 + "z"]
    patterns = [re.compile(glob_to_regex(glob)) for glob in globs]
    expected = [
        next(
            (i for i, pattern in enumerate(patterns) if pattern.fullmatch(text)),
            len(globs),
        )
        for text in texts
    ]
    assert GlobAutomaton(globs).first_matches(texts).tolist() == expected
    assert len(set(expected)) > 50


def test_crawl_policy_classifies_sample_and_edge_case_urls(spark, sample, tmp_path):
    expected = {
        "HTTP://Sub.Example.ORG/es/1?x=/#y": ("example.org/es/", BLOCK),
        "http://example.org/ES/": ("org/", ALLOW),
        "http://example.org/en/12": ("example.org/en/1", BLOCK),
        "http://myexample.org/en/12": ("org/", ALLOW),
        "http://org/": ("org/", ALLOW),
        "http://example.org?/es/": (None, ALLOW),
        "http://a.net/b.com/de/": (None, ALLOW),
        "a://b.com/de/://c.org/\n": ("com/de/", BLOCK),
        "http://É.com:80/de/": (None, ALLOW),
        "http://free-bets.example.com/fr/": ("com/fr/", ALLOW),
        "http://free-bets.example.com": (None, BLOCK),
        "http://alphabets.example.com/casino": (None, ALLOW),
        "http://" + "a." * 5_000 + "com/de/" + "b" * 10_000: ("com/de/", BLOCK),
        **dict.fromkeys(["example.org/es/", "", None], (None, ALLOW)),
    }
    edge_cases = spark.createDataFrame(
        list(enumerate(expected, -len(expected))), PAGES_SCHEMA
    )
    pages = edge_cases.union(
        read_table(spark, sample, "pages").select("page_id", "url")
    )
    add_conflicting_columns(pages, "host path rule verdict").write.parquet(
        str(tmp_path / "pages.parquet")
    )

    actual = values(url_verdicts(spark, tmp_path))

    assert [row[3:5] for row in actual[: len(expected)]] == list(expected.values())
    with duckdb.connect() as connection:
        connection.register("pages", pages.toArrow())
        assert actual == sorted(connection.sql(URL_VERDICTS).fetchall())


def test_first_matching_rule_applies_and_site_rules_escape_wildcards(spark):
    urls = [
        "x://a.org/*",
        "x://a.org/*",
        "x://a.org/b.exe",
        "x://w.b.org",
        "x://b.org.net/",
    ]
    rules = [site_rule(ALLOW, "A.org/*"), UrlRule("programs", BLOCK, ("**.exe",))]
    rules += [site_rule(ALLOW, "a.org"), site_rule(BLOCK, "b.org")]
    result = classify_urls(
        spark.createDataFrame(list(enumerate(urls)), PAGES_SCHEMA), rules
    )
    assert [row.rule for row in result.collect()] == [
        *["A.org/*"] * 2,
        "programs",
        "b.org",
        None,
    ]


def test_handles_empty_pages_or_rules(spark):
    assert classify_urls(
        spark.createDataFrame([], PAGES_SCHEMA), [site_rule(BLOCK, "org/")]
    ).isEmpty()
    result = classify_urls(
        spark.createDataFrame([(None, "x://a")], PAGES_SCHEMA), [], default=BLOCK
    )
    assert values(result, "host", "rule", "verdict") == [("a", None, BLOCK)]
