"""Test passage deduplication against a brute-force comparison of paragraphs and sliding windows."""

import random
import re

from tests.builders import values
from tests.llm import plain
from tests.llm.prose import (
    make_documents_df,
    generate_text,
    apply_word_edits,
    add_conflicting_columns,
)
from tillbook.llm.jobs import documents_without_repeats, read_table
from tillbook.llm.repeats import remove_repeated_passages


def paragraph_positions(text: str | None) -> set[range]:
    spans = set()
    for split_on_blank in (True, False):
        start = block_start = 0
        for line in map(plain.words_of, re.split("\r\n|[\r\n]", text or "")):
            spans.add(range(start, start + len(line)))
            if len(line) >= 50 or (split_on_blank and not line):
                if start - block_start >= 50:
                    spans.add(range(block_start, start))
                block_start = start + len(line)
            start += len(line)
        if start - block_start >= 50:
            spans.add(range(block_start, start))
    return spans - {range(0)}


def removed_positions(texts: list) -> list[set[int]]:
    duplicates_by_doc, first_doc_by_window, paragraphs = [set() for _ in texts], {}, []
    for doc_id, text in enumerate(texts):
        words = plain.words_of(text)
        for i in range(len(words) - 49):
            if (
                first_doc_by_window.setdefault(" ".join(words[i : i + 50]), doc_id)
                < doc_id
            ):
                duplicates_by_doc[doc_id].update(range(i, i + 50))
        paragraphs += [
            (doc_id, span, words[span.start : span.stop])
            for span in paragraph_positions(text)
        ]
    shingle_sets = [
        plain.shingle_set(paragraph_words, 5) for _, _, paragraph_words in paragraphs
    ]
    for (doc_id, span, _), first_index in zip(
        paragraphs, plain.label_components(shingle_sets, "0.8")
    ):
        if paragraphs[first_index][0] < doc_id:
            duplicates_by_doc[doc_id].update(span)
    return [
        {
            i + n
            for i in positions
            if positions.issuperset(range(i, i + 50))
            for n in range(50)
        }
        for positions in duplicates_by_doc
    ]


def assert_cleaned(result, texts: list) -> list:
    rows = sorted(result.collect())
    for row, text, removed in zip(rows, texts, removed_positions(texts), strict=True):
        expected_words = [
            word for i, word in enumerate(plain.words_of(text)) if i not in removed
        ]
        assert (plain.words_of(row.text), row.removed_words) == (
            expected_words,
            len(removed),
        )
        for start, end in reversed(row.removed_spans):
            text = text[:start] + text[end:]
        assert row.text == text
    return rows


def test_removes_near_duplicate_paragraphs_and_exact_duplicate_passages(spark):
    rng = random.Random(1)
    paragraph = generate_text(rng, 90, "de")
    passage = generate_text(rng, 50, "fr")
    too_short = generate_text(rng, 49)
    edited = paragraph.replace(" ".join(paragraph.split()[44:46]), "anders")
    texts = [
        f"{generate_text(rng, 5)}\n{paragraph}\n{generate_text(rng, 70)} {passage} {generate_text(rng, 80)}",
        f"{edited}\r\n{generate_text(rng, 60)}",
        f"🏕 {generate_text(rng, 300)} {passage.replace(' ', chr(10), 9)} {generate_text(rng, 3)}",
        f"{generate_text(rng, 30)} {too_short} {generate_text(rng, 30)}",
        f"{generate_text(rng, 31)} {too_short} {generate_text(rng, 29)}",
        "\n".join([generate_text(rng, 60)] * 2),
    ]
    shared_words = generate_text(rng, 400).split()
    for _ in range(60):
        start = rng.randrange(340)
        excerpt = " ".join(shared_words[start : start + rng.randint(40, 90)])
        texts.append(
            f"{generate_text(rng, rng.randrange(60))} {excerpt} {generate_text(rng, rng.randrange(60))}"
        )
    texts += [apply_word_edits(rng, texts[0], rng.randrange(4)) for _ in range(30)]
    texts += [
        None,
        "",
        " \n",
        "word " * 500,
        "WORD " * 60,
        f"{generate_text(rng, 40_000)} {passage}",
    ]
    documents = add_conflicting_columns(
        make_documents_df(spark, texts), "start end later data node"
    )

    rows = assert_cleaned(remove_repeated_passages(documents), texts)

    counts = [(row.shared_words, row.removed_words) for row in rows[:6]]
    assert counts == [
        (len(texts[0].split()), 0),
        (89, 89),
        (50, 50),
        (0, 0),
        (0, 0),
        (0, 0),
    ]


def test_removes_near_duplicate_passages_spanning_short_lines(spark):
    rng = random.Random(3)
    passage, block, wrapped, too_short = (
        [generate_text(rng, count) for count in counts]
        for counts in ([22, 26, 2], [25, 48, 2, 21], [10] * 8, [22, 25, 2])
    )

    def replace_word(lines: list[str], line_index: int, word_index: int) -> list[str]:
        words = lines[line_index].split()
        words[word_index] = "anders"
        return [*lines[:line_index], " ".join(words), *lines[line_index + 1 :]]

    documents = [
        [generate_text(rng, 30), *passage, generate_text(rng, 30)],
        [generate_text(rng, 30), *replace_word(passage, 1, -1), generate_text(rng, 30)],
        block,
        ["\n\n".join(replace_word(block, 1, 20))],
        [generate_text(rng, 30), "", *wrapped, "", generate_text(rng, 30)],
        [
            generate_text(rng, 30),
            "",
            *replace_word(wrapped, 3, 5),
            "",
            generate_text(rng, 30),
        ],
        too_short,
        [generate_text(rng, 30), *too_short, generate_text(rng, 30)],
        [
            passage[0],
            generate_text(rng, 30),
            block[1],
            generate_text(rng, 30),
            passage[1],
        ],
        [generate_text(rng, 30), f"anders {too_short[0]}", *too_short[1:]],
    ]
    texts = ["\n".join(lines) for lines in documents]

    rows = assert_cleaned(
        remove_repeated_passages(make_documents_df(spark, texts)), texts
    )

    assert [row.removed_words for row in rows] == [0, 50, 0, 96, 0, 80, 0, 0, 0, 50]
    assert [row.shared_words for row in rows] == [50, 50, 96, 96, 80, 80, 0, 0, 0, 50]


def test_sample_corpus_matches_brute_force(spark, sample):
    folder = sample.with_name("sf0.001")
    texts = [
        text
        for _, text in values(read_table(spark, folder, "documents"), "doc_id", "text")
    ]
    rows = assert_cleaned(documents_without_repeats(spark, folder), texts)
    assert any(row.removed_words for row in rows)


def test_treats_duplicate_rows_as_one_document_and_drops_null_ids(spark):
    text = generate_text(random.Random(2), 60)
    rows = [(None, text), (1, text), (1, text), (2, text), (2, text)]
    result = remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    assert values(result, "doc_id", "text") == [(1, text), (1, text), (2, ""), (2, "")]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()
