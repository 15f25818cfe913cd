"""Render normalized chat turns as a single training text with a loss mask, using only built-in Spark functions."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse.llm.chat_layouts import ASSISTANT, bind_once, turn


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is `opener`, role, `separator`, text and `closer`. Each of these markers starts with a control string.

    Inside a role or text, a backslash is put after the first character of every control string, and every
    backslash is doubled. So no content can pose as a marker or reach a tokenizer as a special token.
    """

    opener: str = "<|"
    separator: str = "|>\n"
    closer: str = "</s>\n"
    controls: tuple[str, ...] = (
        "<|",
        "|>",
        "<s>",
        "</s>",
        "<unk>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two or more characters and no backslash."
            )
        if not all(
            marker.startswith(self.controls)
            for marker in (self.opener, self.separator, self.closer)
        ):
            raise ValueError("Each marker must start with a control string.")

    def escape(self, text: Column) -> Column:
        control_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return F.regexp_replace(text, "|".join([r"\\", *control_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of turns."""

        def parse_turn(segment: Column) -> Column:
            parts = F.split(
                F.substr(segment, F.lit(len(self.opener) + 1)),
                re.escape(self.separator),
                2,
            )
            return turn(self.unescape(F.get(parts, 0)), self.unescape(F.get(parts, 1)))

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.closer)), ""), parse_turn
        )

    def masked_texts(self, formatted: Column, loss_mask: Column) -> Column:
        """Return the unescaped text covered by each span of a loss mask.

        Spans are sliced from a fixed-width encoding, so seeking to an offset does not scan from the start.
        Each slice includes the preceding character, so a leading U+FEFF is not mistaken for a byte order mark.
        """

        def extract_span(utf32: Column, span: Column) -> Column:
            span_bytes = F.substring(
                utf32, 4 * span["start"] - 3, 4 * (span["end"] - span["start"] + 1)
            )
            return self.unescape(F.substr(F.decode(span_bytes, "UTF-32"), F.lit(2)))

        return bind_once(
            F.encode(formatted, "UTF-32"),
            lambda utf32: F.transform(
                loss_mask, lambda span: extract_span(utf32, span)
            ),
        )


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    learn_closer: bool = False,
) -> DataFrame:
    """Render `turns` into `formatted` and `loss_mask` columns, preserving all rows and other columns.

    The mask has one span per assistant turn, with `start` and exclusive `end` offsets in code points. A span
    covers the escaped text, plus the closer if `learn_closer` is set. Null roles and texts are treated as
    empty strings. An empty `turns` array produces empty text, and a null one produces nulls. Existing
    `formatted` and `loss_mask` columns are overwritten. Runs in near-linear time in the conversation length
    and requires no shuffle.
    """

    def render_turn(chat_turn: Column) -> Column:
        role, text = (
            template.escape(F.coalesce(chat_turn[name], F.lit("")))
            for name in ("role", "text")
        )
        head = F.concat(F.lit(template.opener), role, F.lit(template.separator))
        body = F.concat(text, F.lit(template.closer))
        return F.struct(
            head.alias("head"),
            body.alias("body"),
            (chat_turn["role"] == ASSISTANT).alias("is_learned"),
        )

    def build_mask_span(segment: Column, turn_end: Column) -> Column:
        span_end = turn_end if learn_closer else turn_end - len(template.closer)
        return F.when(
            segment["is_learned"],
            F.struct(
                (turn_end - F.length(segment["body"])).alias("start"),
                span_end.alias("end"),
            ),
        )

    def build_text_and_mask(segments: Column) -> Column:
        texts = F.transform(
            segments, lambda segment: F.concat(segment["head"], segment["body"])
        )
        spans = F.zip_with(
            segments,
            _prefix_sums(F.transform(texts, lambda text: F.length(text))),
            build_mask_span,
        )
        return F.struct(
            F.array_join(texts, "").alias("text"), F.array_compact(spans).alias("mask")
        )

    rendered = conversations.withColumn(
        "formatted", bind_once(F.transform("turns", render_turn), build_text_and_mask)
    )
    return rendered.withColumn("loss_mask", F.col("formatted.mask")).withColumn(
        "formatted", F.col("formatted.text")
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a stride-doubling scan, since appending would copy the array once per element."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            sums,
            lambda total, index: total
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")),
        values,
        scan_step,
    )
