"""Format conversations of typed content parts as training text, using only built-in functions.

A visitor renders each part as text or a placeholder and estimates its expanded token count. The
template adds turn markers and escapes any control strings that appear in the content.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.measures import zero_if_null
from tillbook.operators.joins import join_null_safe
from tillbook.operators.ordered import with_running_aggregates, total
from tillbook.sources import materialize

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
TEXT, OTHER = "text", "attachment"
MEDIA_TYPES = ("image", "audio", "document")

# Join parts with a newline so that adjacent parts cannot combine into a control string.
_PART_SEPARATOR = "\n"
_MARKERS_PER_TURN = 3


def content_part(part_type: str, **values: Column) -> Column:
    """Build a content part struct of the given type. Omitted `PART_FIELDS` are null."""
    values = {"type": F.lit(part_type), **values}
    fields = [
        values.get(name, F.lit(None)).cast(t).alias(name)
        for name, t in PART_FIELDS.items()
    ]
    return F.struct(*fields)


def rough_token_count(text: Column) -> Column:
    """Count pre-tokens: runs of letters, groups of up to three digits and other symbols."""
    return F.regexp_count(text, F.lit(r"\p{L}+|\p{N}{1,3}|\S"))


def _empty_if_null(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: `turn_start`, the role, `role_end`, the content parts and `turn_end`.

    `reserved` lists additional tokenizer control strings. A control string in a text or role is
    escaped by inserting a backslash after its first character. If it already has backslashes
    there, one more is added, so escaping is reversible and all other text is unchanged.
    """

    turn_start: str = "<|start|>"
    role_end: str = "<|message|>"
    turn_end: str = "<|end|>"
    placeholder: str = "<|{}|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        forbidden = {control[:1] for control in self.controls} | {"\\", _PART_SEPARATOR}
        if any(
            len(c) < 2 or c[0] == "\\" or forbidden & set(c[1:]) for c in self.controls
        ):
            raise ValueError(
                "control strings must open with a character that none holds later"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        placeholders = map(self.placeholder.format, (*MEDIA_TYPES, OTHER))
        return (
            self.turn_start,
            self.role_end,
            self.turn_end,
            *placeholders,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._openers(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._openers() + r"\\", "$1")

    def read_turns(self, formatted_text: Column) -> Column:
        """Parse a formatted conversation into the original `role` and `text` of each turn."""

        def parse_turn(turn: Column) -> Column:
            role = F.substring_index(turn, self.role_end, 1)
            role = F.substr(role, F.lit(len(self.turn_start) + 1))
            text = F.substring_index(turn, self.role_end, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted_text, re.escape(self.turn_end)), ""),
            parse_turn,
        )

    def _openers(self) -> str:
        """Build a regex matching the first character of any control string, escaped or not."""
        suffixes: dict[str, list[str]] = {}
        for control in self.controls:
            suffixes.setdefault(re.escape(control[0]), []).append(
                re.escape(control[1:])
            )
        patterns = (
            rf"{first}(?=\\*+(?:{'|'.join(rest)}))" for first, rest in suffixes.items()
        )
        return f"({'|'.join(patterns)})"


@dataclass(frozen=True)
class PartVisitor:
    """Render each content part as text or a placeholder and estimate its token count.

    Images cost one token per patch, and a missing dimension defaults to `default_side`. Audio is
    counted per second and documents per page, and a missing length defaults to one. A part of
    unknown or null type becomes a generic one-token placeholder.
    """

    template: ChatTemplate = ChatTemplate()
    count_tokens: Callable[[Column], Column] = rough_token_count
    patch_pixels: int = 28
    default_side: int = 448
    tokens_per_second: float = 25.0
    tokens_per_page: int = 1024

    def visit(self, part: Column) -> Column:
        """Return a struct of the part's `type`, `uri`, `tokens` and rendered `text`."""
        return (
            F.when(part["type"] == TEXT, self.visit_text(part))
            .when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self._attachment(OTHER, part, F.lit(1)))
        )

    def visit_text(self, part: Column) -> Column:
        text = _empty_if_null(part["text"])
        return self._piece(
            TEXT, F.lit(None), self.count_tokens(text), self.template.escape(text)
        )

    def visit_image(self, part: Column) -> Column:
        def count_patches(side: Column) -> Column:
            return F.ceil(
                F.when(side > 0, side).otherwise(self.default_side) / self.patch_pixels
            )

        return self._attachment(
            "image", part, count_patches(part["width"]) * count_patches(part["height"])
        )

    def visit_audio(self, part: Column) -> Column:
        has_valid_duration = part["seconds"].between(0, 1e9)
        seconds = F.when(has_valid_duration, part["seconds"]).otherwise(1)
        return self._attachment("audio", part, F.ceil(seconds * self.tokens_per_second))

    def visit_document(self, part: Column) -> Column:
        pages = F.greatest(part["pages"].cast("long"), F.lit(1))
        return self._attachment("document", part, pages * self.tokens_per_page)

    def _attachment(self, part_type: str, part: Column, tokens: Column) -> Column:
        placeholder = F.lit(self.template.placeholder.format(part_type))
        return self._piece(
            part_type, part["uri"], F.greatest(tokens, F.lit(1)), placeholder
        )

    @staticmethod
    def _piece(part_type: str, uri: Column, tokens: Column, text: Column) -> Column:
        return F.struct(
            F.lit(part_type).alias("type"),
            uri.cast("string").alias("uri"),
            tokens.cast("long").alias("tokens"),
            text.alias("text"),
        )


def format_conversations(
    messages: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    segment_chars: int = 131_072,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `parts` (an array of `content_part`).

    Returns `conv_id`, `segment`, `is_split`, the formatted `text`, `n_turns`, the expanded
    `n_tokens`, `loss_spans` and `attachments`. Loss spans cover the text parts of trained roles,
    as a zero-based `start` and a `length` in code points. Each attachment has the `start` of its
    placeholder, plus its `type`, `uri` and `tokens`. Each conversation produces one row, unless it
    exceeds `segment_chars`. In that case it is split at turn boundaries into rows of about that
    size, ordered by `segment`, so that no task has to hold all of it in memory. A single turn is
    never split or truncated.

    Turns are ordered by `turn`, nulls last, with ties broken by role and content. Duplicate rows
    are kept. A null role, text or parts array is treated as empty, and null parts are skipped.
    Rows with a null id form one conversation. Other columns are ignored, and empty input produces
    empty output.
    """
    template = visitor.template
    marker_chars = len(template.turn_start + template.role_end + template.turn_end)
    normalized = messages.select(
        "conv_id", "turn", _empty_if_null("role").alias("role"), "parts"
    )
    text_chars = _array_sum(
        F.transform("parts", lambda part: zero_if_null(F.length(part["text"])) + 1)
    )
    sizes = normalized.groupBy("conv_id").agg(
        F.sum(zero_if_null(text_chars) + marker_chars).alias("chars")
    )
    oversized_ids = materialize(
        sizes.filter(F.col("chars") > segment_chars).select("conv_id")
    )

    order_by = [F.asc_nulls_last("turn"), "role", "body", "pieces"]
    turn_chars = (
        F.length(template.escape(F.col("role"))) + F.length("body") + marker_chars
    )
    unsplit_turns, split_turns = (
        _render_parts(
            join_null_safe(normalized, oversized_ids, ["conv_id"], how), visitor
        )
        for how in ("left_anti", "left_semi")
    )
    split_turns = with_running_aggregates(
        split_turns, ["conv_id"], order_by, before=total(turn_chars)
    )
    turns = (
        unsplit_turns.unionByName(split_turns, allowMissingColumns=True)
        .withColumn("segment", zero_if_null(F.floor(F.col("before") / segment_chars)))
        .withColumn("is_split", F.isnotnull("before"))
    )

    window = Window.partitionBy("conv_id", "segment").orderBy(*order_by)
    offset = zero_if_null(
        F.sum(turn_chars).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    return (
        turns.withColumn("offset", offset)
        .groupBy("conv_id", "segment", "is_split")
        .agg(
            F.sort_array(F.collect_list(_format_turn_with_spans(visitor))).alias(
                "turns"
            )
        )
        .select(
            "conv_id",
            "segment",
            "is_split",
            F.array_join("turns.text", "").alias("text"),
            F.size("turns").cast("long").alias("n_turns"),
            _array_sum(F.col("turns.tokens")).alias("n_tokens"),
            F.flatten("turns.loss_spans").alias("loss_spans"),
            F.flatten("turns.attachments").alias("attachments"),
        )
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _render_parts(messages: DataFrame, visitor: PartVisitor) -> DataFrame:
    """Replace `parts` with the rendered `body` and `pieces`, which gives each part's span in it."""
    parts = F.array_compact(F.coalesce("parts", F.array()))
    lengths = F.transform("visited.text", lambda text: F.length(text).cast("long"))

    def add_span(piece: Column, index: Column) -> Column:
        start = _array_sum(F.slice("lengths", 1, index)) + index * len(_PART_SEPARATOR)
        return (
            piece.dropFields("text")
            .withField("start", start)
            .withField("length", F.get("lengths", index))
        )

    return (
        messages.withColumn(
            "visited", F.transform(parts, lambda part: visitor.visit(part))
        )
        .withColumn("lengths", lengths)
        .select(
            "conv_id",
            "turn",
            "role",
            F.array_join("visited.text", _PART_SEPARATOR).alias("body"),
            F.transform("visited", add_span).alias("pieces"),
        )
    )


def _format_turn_with_spans(visitor: PartVisitor) -> Column:
    """Wrap a turn in its markers and compute its spans relative to the start of its segment."""
    template = visitor.template
    role = template.escape(F.col("role"))
    header = F.concat(F.lit(template.turn_start), role, F.lit(template.role_end))

    def select_spans(predicate: Callable[[Column], Column], *fields: str) -> Column:
        def to_span(piece: Column) -> Column:
            start = F.col("offset") + F.length(header) + piece["start"]
            return F.struct(
                start.alias("start"), *(piece[name].alias(name) for name in fields)
            )

        return F.transform(F.filter("pieces", predicate), to_span)

    is_trained_role = F.col("role").isin(*template.trained_roles)
    tokens = (
        _MARKERS_PER_TURN
        + visitor.count_tokens(role)
        + _array_sum(F.col("pieces.tokens"))
    )
    return F.struct(
        "offset",
        F.concat(header, "body", F.lit(template.turn_end)).alias("text"),
        tokens.alias("tokens"),
        select_spans(
            lambda piece: is_trained_role & (piece["type"] == TEXT), "length"
        ).alias("loss_spans"),
        select_spans(
            lambda piece: piece["type"] != TEXT, "type", "uri", "tokens"
        ).alias("attachments"),
    )


def digest_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse and hash formatted conversations to verify the round trip and the loss spans.

    Returns one row per `conv_id` with `n_turns`, `turns_sha256` (over each turn's role, newline,
    text and newline), `loss_chars` and `loss_sha256` (over the unescaped text in the loss spans),
    `formatted_chars`, `n_tokens` and `n_attachments`. Partial SHA-256 hashes cannot be merged, so
    the segments of a split conversation are collected into one task here. Unsplit conversations
    are hashed before the shuffle.
    """

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    def extract_loss_text(span: Column) -> Column:
        return template.unescape(F.substr("text", span["start"] + 1, span["length"]))

    def hash_column(name: str) -> Column:
        is_split = F.col("is_split")
        segments = F.sort_array(
            F.collect_list(F.when(is_split, F.struct("segment", name)))
        )
        split_hash = F.sha2(F.array_join(segments[name], ""), 256)
        unsplit_hash = F.max(F.when(~is_split, F.sha2(name, 256)))
        return F.coalesce(unsplit_hash, split_hash).alias(f"{name}_sha256")

    parsed = formatted.withColumns(
        {
            "read": template.read_turns(F.col("text")),
            "loss": F.array_join(F.transform("loss_spans", extract_loss_text), ""),
        }
    ).withColumn("turns", F.array_join(F.transform("read", serialize_turn), ""))
    return parsed.groupBy("conv_id").agg(
        F.sum(F.size("read")).alias("n_turns"),
        hash_column("turns"),
        F.sum(F.length("loss")).alias("loss_chars"),
        hash_column("loss"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.size("attachments")).alias("n_attachments"),
    )
