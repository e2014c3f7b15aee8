"""Test that formatted conversations round-trip exactly. All turns and attachments are synthetic."""

import hashlib
import random

import pytest

from tests.builders import values
from tests.llm.prose import add_conflicting_columns
from tillbook.llm.chat import (
    PART_FIELDS,
    PartVisitor,
    ChatTemplate,
    digest_conversations,
    format_conversations,
)
from tillbook.llm.jobs import conversation_digests, read_table

PART_SCHEMA = ", ".join(f"{name}: {dtype}" for name, dtype in PART_FIELDS.items())
MESSAGES_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>"
)


def make_part(part_type: str | None, **fields) -> dict:
    return dict.fromkeys(PART_FIELDS) | {"type": part_type, **fields}


def expected_digests(rows: list[tuple]) -> dict:
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    conversations = {}
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1] or 0)
    ):
        conversations.setdefault(conv_id, []).append((role or "", text or ""))
    digests = {}
    for conv_id, turns in conversations.items():
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        digests[conv_id] = (
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )
    return digests


def test_formats_parts_in_order_with_placeholders_and_token_counts(spark):
    question = [
        make_part("text", text="See 🏕"),
        make_part("image", uri="a.png", width=57, height=28),
        None,
        make_part("audio", uri="b.wav", seconds=1.5),
        make_part("document", uri="c.pdf", pages=3),
        make_part("video", uri="d.mp4"),
    ]
    answer = [
        make_part("text", text="<|"),
        make_part("text", text="end|> <|image|>"),
        make_part("image"),
    ]
    messages = [(1, 1, "assistant", answer), (1, 0, "user", question)]

    [row] = format_conversations(
        spark.createDataFrame(messages, MESSAGES_SCHEMA)
    ).collect()

    assert row.text == (
        "<|start|>user<|message|>See 🏕\n"
        "<|image|>\n<|audio|>\n<|document|>\n<|attachment|><|end|>"
        "<|start|>assistant<|message|><|\nend|> <\\|image|>\n<|image|><|end|>"
    )
    assert [item[1:] for item in row.attachments] == [
        ("image", "a.png", 3),
        ("audio", "b.wav", 38),
        ("document", "c.pdf", 3072),
        ("attachment", "d.mp4", 1),
        ("image", None, 256),
    ]
    assert all(
        row.text.startswith(f"<|{item.type}|>", item.start) for item in row.attachments
    )
    loss_texts = [row.text[start : start + length] for start, length in row.loss_spans]
    assert loss_texts == ["<|", "end|> <\\|image|>"]
    template_tokens, text_tokens = 2 * 4, 2 + 2 + 8
    assert row.n_tokens == template_tokens + text_tokens + 3 + 38 + 3072 + 1 + 256


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "template",
    [
        ChatTemplate(),
        ChatTemplate("<s>", "[INST]", "</s>", "[{}]", reserved=("[/INST]",)),
    ],
)
def test_adversarial_texts_and_long_conversation_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [*template.controls, "<", "[", "\\", "\\\\", "/s>", "|end|>", "INST]"]
    fragments += ["\n", "é🏕", "$1"]
    roles = ["user", "assistant", "assistant", None, template.role_end, "a\nb"]
    rows = [
        (rng.choice([1] * 20 + [None, *range(40)]), turn, rng.choice(roles), text)
        for turn, text in enumerate(
            "".join(rng.choices(fragments, k=n % 9)) for n in range(900)
        )
    ]
    rows += [rows[7], (2, None, "assistant", "last"), (99, 0, "assistant", None)]
    rows += [(98, 0, "assistant", "long " * 100_000)]
    rng.shuffle(rows)
    messages = [(*row[:3], [make_part("text", text=row[3])]) for row in rows] + [
        (97, 0, "user", None)
    ]
    messages = add_conflicting_columns(
        spark.createDataFrame(messages, MESSAGES_SCHEMA), "text body segment offset"
    )

    formatted = format_conversations(
        messages, PartVisitor(template), segment_chars=2_000
    )

    digests = {
        row[0]: row[1:5] for row in digest_conversations(formatted, template).collect()
    }
    assert digests == expected_digests([*rows, (97, 0, "user", None)])
    segments = formatted.filter("conv_id = 1").collect()
    assert len(segments) > 5 and all(len(row.text) < 2_200 for row in segments)
    assert all(row.text.count(template.turn_end) == row.n_turns for row in segments)
    assert not any(
        control in row.text for row in segments for control in template.reserved
    )


def test_breaks_turn_ties_by_role_and_text(spark):
    rows = [(1, 0, "assistant", "z"), (1, 0, "user", "a"), (1, 0, "user", "ab")]
    input_df = spark.createDataFrame(
        rows[::-1], "conv_id long, turn long, role string, text string"
    )
    assert conversation_digests(input_df).first()[1:5] == expected_digests(rows)[1]


def test_sample_digests_match_reference(spark, sample):
    conversations = read_table(spark, sample, "conversations")
    digests = {
        row[0]: row[1:5] for row in conversation_digests(conversations).collect()
    }
    assert digests == expected_digests(values(conversations))


def test_no_messages(spark):
    assert digest_conversations(
        format_conversations(spark.createDataFrame([], MESSAGES_SCHEMA))
    ).isEmpty()


def test_rejects_control_strings_that_can_overlap():
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(turn_end="##")
