"""Test that the q-gram filter keeps every match found by a full alignment."""

import random
import re
import tracemalloc

from tests.builders import values
from tests.llm import plain
from tests.llm.prose import make_documents_df, generate_text, add_conflicting_columns
from tillbook.llm import decontamination
from tillbook.llm.decontamination import MatchRules, mark_leaks
from tillbook.llm.jobs import benchmark_leaks, read_table


def make_benchmark_df(spark, texts: list):
    return make_documents_df(spark, texts).withColumnRenamed("doc_id", "item_id")


def add_typos(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply `num_edits` random character deletions, substitutions or insertions."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


def word_ngrams(text: str, n: int) -> list[str]:
    words = text.split()
    return [" ".join(words[pos : pos + n]) for pos in range(len(words) - n + 1)]


def match_edit_distances(item: str, text: str, rules: MatchRules) -> list[int]:
    ngrams = word_ngrams(item, rules.match_words)
    distances = [
        0 for ngram in ngrams if len(ngram) >= rules.min_chars and ngram in text
    ]
    min_len = min(len(item), rules.match_chars)
    for start in range(len(item) - min_len + 1):
        edits = plain.prefix_edit_distances(
            item[start : start + rules.passage_chars], text
        )
        distances += [
            edits[n]
            for n in range(min_len, len(edits))
            if edits[n] <= rules.edit_budget(n)
        ]
    return distances


def test_matches_agree_with_full_alignment(spark):
    rng, rules = random.Random(1), MatchRules()
    items = [generate_text(rng, num_words) for num_words in (6, 9, 14, 30)]
    texts = [
        " ".join(
            f"{generate_text(rng, n % 3)} {add_typos(rng, item, edits)} {generate_text(rng, n % 2)}".split()
        )
        for item in items
        for n, edits in enumerate([*range(0, len(item) // 6, len(item) // 80 + 1)] * 2)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            if edits := match_edit_distances(item, text, rules):
                expected.append((doc_id, item_id, min(edits)))

    marked = mark_leaks(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, items),
        block_chars=100,
    )

    actual = values(
        marked.selectExpr("doc_id", "inline(leaks)"), "doc_id", "item_id", "edits"
    )
    assert actual == expected and len(texts) / 3 < len(expected) < len(texts)


def test_detects_excerpts_at_any_item_offset(spark):
    rng = random.Random(5)
    item = f"{generate_text(rng, 40)} {' '.join(word[:4] for word in generate_text(rng, 20).split())}"
    windows = [item[pos : pos + 80] for pos in range(len(item) - 79)]
    excerpts = [
        *windows,
        *word_ngrams(item, 13),
        *word_ngrams(item, 16),
        *word_ngrams(item, 20),
    ]
    # Corrupt excerpts with the maximum number of edits allowed for 80 and 120 characters.
    excerpts += [re.sub("(.{10}).", r"\1x", window, count=6) for window in windows]
    excerpts += [
        f"{item[pos : pos + 55]}{'x' * 9}{item[pos + 64 : pos + 120]}"
        for pos in range(100)
    ]
    too_short = word_ngrams(item, 6)
    texts = [
        f"{generate_text(rng, 9, 'de')} {excerpt} {generate_text(rng, 9, 'de')}"
        for excerpt in excerpts + too_short
    ]

    marked = mark_leaks(
        make_documents_df(spark, texts), make_benchmark_df(spark, [item])
    )

    assert values(marked.filter("contaminated"), "doc_id") == [
        (n,) for n in range(len(excerpts))
    ]


def test_batched_matching_finds_all_excerpts(monkeypatch):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 1)
    rng = random.Random(6)
    items = [(item_id, generate_text(rng, 100)) for item_id in range(12)]
    index = decontamination._PassageIndex(
        items, MatchRules(), decontamination._alphabet()
    )
    for pos in range(0, 560, 7):
        leaks = index.leaks(
            "".join(f" 0 {item[pos : pos + 80]} 0 " for _, item in items)
        )
        assert sorted((leak[0], leak[3]) for leak in leaks) == [
            (n, 0) for n in range(12)
        ]


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    rng = random.Random(2)
    item = generate_text(rng, 15, "fr")
    long_item = generate_text(rng, 3000)
    filler = generate_text(rng, 50_000, "de")
    boundary_offset = (1 << 15) - 40
    texts = [
        f"🏕 {item}",
        item.upper().replace(" ", "!!\n "),
        f"{filler[:boundary_offset]} {item} {filler}",
        f"{filler} {item}",
        f"{generate_text(rng, 20)} {long_item[7_013:7_200]} {generate_text(rng, 20)}",
        "a" * 50_000,
        *(None, "", "???", "yes", filler, item[:40]),
    ]
    benchmark = make_benchmark_df(
        spark, [item, long_item, "a" * 500, None, "", "yes", "." * 99]
    )
    documents = add_conflicting_columns(
        make_documents_df(spark, texts), "leaks contaminated item_id"
    )

    marked = mark_leaks(
        documents.union(documents),
        add_conflicting_columns(benchmark.union(benchmark), "all"),
    )

    rows = sorted(marked.collect())[::2]
    leaked_ids = [[leak.item_id for leak in row.leaks] for row in rows]
    assert leaked_ids == [[0], [0], [0], [0], [1], [2], *[[]] * 6]
    assert [row.contaminated for row in rows] == list(map(bool, leaked_ids))
    assert all(row.item_id == "unrelated" for row in rows)
    for row in (rows[0], rows[2], rows[3]):
        marked_text = row.text[row.leaks[0].start : row.leaks[0].end]
        assert item in marked_text and len(marked_text) <= len(item) + 20


def test_memory_is_bounded_when_text_repeats_common_item_prefix():
    rng = random.Random(4)
    prefix = "which of the following is "
    items = [(item_id, prefix + generate_text(rng, 15)) for item_id in range(2000)]
    index = decontamination._PassageIndex(
        items, MatchRules(), decontamination._alphabet()
    )
    text = f"{prefix * 300}{items[3][1]} {prefix * 300}{items[1999][1]}"

    tracemalloc.start()
    leaks = index.leaks(text)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert sorted(item_id for item_id, *_ in leaks) == [3, 1999]
    assert peak_bytes < 50e6


def test_empty_tables(spark):
    texts = [generate_text(random.Random(3), 30)]
    assert mark_leaks(
        make_documents_df(spark, []), make_benchmark_df(spark, texts)
    ).isEmpty()
    marked = mark_leaks(make_documents_df(spark, texts), make_benchmark_df(spark, []))
    assert values(marked, "contaminated", "leaks") == [(False, [])]


def test_flags_all_verbatim_leaks_in_sample_with_few_extra_matches(spark, sample):
    items = [text for _, text in values(read_table(spark, sample, "benchmark"))]
    documents = values(read_table(spark, sample, "documents"), "doc_id", "text")
    verbatim = {
        (doc_id,) for doc_id, text in documents if any(item in text for item in items)
    }
    flagged = set(
        values(benchmark_leaks(spark, sample).filter("contaminated"), "doc_id")
    )
    assert verbatim and verbatim <= flagged and len(flagged) <= 1.5 * len(verbatim)
