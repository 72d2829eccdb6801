"""Render conversations as training text with round-trip validation. Uses no Python UDFs.

    conversation = begin, turn*
    turn         = open_role, content, close_role, content, end
    content      = any text without a control string

Each turn is rendered, parsed with this grammar and compared with its source. If they differ,
progressively stricter escaping is applied. This leaves most text unchanged while preventing
content from injecting a turn. The assembled conversation is then round-trip validated again.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    floor,
    format_string,
    lit,
    make_valid_utf8,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from starmart.llm.corpus import text_or_empty

TURNS_PER_PART = 128


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings. One is escaped by writing its first character as in HTML, ``&#60;``."""

    begin: str = "<s>"
    open_role: str = "[INST]"
    close_role: str = "[/INST]"
    end: str = "</s>"

    def __post_init__(self) -> None:
        if not all(astuple(self)) or set(self._initials) & set("&#;0123456789"):
            raise ValueError(
                "a control string must not be empty or begin like an escape"
            )

    def render(self, role: Column, text: Column) -> Column:
        """Render a turn from an already escaped role and text."""
        return concat(
            lit(self.open_role), role, lit(self.close_role), text, lit(self.end)
        )

    def parse(self, rendered: Column) -> Column:
        """Extract the unescaped ``role`` and ``text`` of each well-formed turn, in order."""
        content_pattern = f"((?:(?!{self._any_control}).)*+)"
        delimiters = map(re.escape, (self.open_role, self.close_role, self.end))
        turn_pattern = lit("(?s)" + content_pattern.join(delimiters))
        return zip_with(
            regexp_extract_all(rendered, turn_pattern, 1),
            regexp_extract_all(rendered, turn_pattern, 2),
            lambda role, text: _turn_struct(self.unescape(role), self.unescape(text)),
        )

    def unescape(self, content: Column) -> Column:
        for character in [*self._initials, "&"]:
            content = replace(content, lit(_html_entity(character)), lit(character))
        return content

    def escape_controls(self, content: Column) -> Column:
        for character in self._initials:
            pattern = f"(?={self._any_control}){re.escape(character)}"
            content = regexp_replace(content, pattern, _html_entity(character))
        return content

    def escape_all(self, content: Column) -> Column:
        """Escape whatever could begin an escape or a control string. This always parses back."""
        for character in ["&", *self._initials]:
            content = replace(content, lit(character), lit(_html_entity(character)))
        return content

    @property
    def _initials(self) -> list[str]:
        return sorted({control[0] for control in astuple(self)})

    @property
    def _any_control(self) -> str:
        return "|".join(map(re.escape, astuple(self)))


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``part``, the ``formatted`` text and its ``loss_spans``: the ``start`` and
    ``end`` code point offsets of each message from ``trained_roles``. Conversations are split into
    parts of ``turns_per_part`` turn numbers to distribute very long ones across tasks. Each part is
    a well-formed conversation, and the job fails if any part does not round-trip.

    A null role or text is treated as an empty string. Turns with a null number go into a final part
    whose ``part`` is null. Ties on turn number are broken by role and text, and duplicate rows are
    kept as separate turns. Rows with a null ``conv_id`` form one conversation. Empty input produces
    empty output.
    """
    escaped_df = turns_df.select(
        "conv_id",
        "turn",
        floor(col("turn") / turns_per_part).alias("part"),
        _turn_struct(
            *(make_valid_utf8(text_or_empty(name)) for name in ("role", "text"))
        ).alias("source"),
    ).withColumn("escaped", _escaped_if_needed(col("source"), template))

    content = coalesce("escaped", "source")
    turn_window = Window.partitionBy("conv_id", "part").orderBy("turn", "source")
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    end = F.sum(F.length("rendered")).over(cumulative_window) + (
        len(template.begin) - len(template.end)
    )
    span = struct((end - F.length(content["text"])).alias("start"), end.alias("end"))
    indexed_turn = struct(
        row_number().over(turn_window),
        "source",
        "rendered",
        when(col("source.role").isin(list(trained_roles)), span).alias("span"),
    )
    parts_df = (
        escaped_df.withColumn(
            "rendered", template.render(content["role"], content["text"])
        )
        .withColumn("placed", indexed_turn)
        .groupBy("conv_id", "part")
        .agg(sort_array(collect_list("placed")).alias("turns"))
        .withColumn("formatted", concat_ws("", lit(template.begin), "turns.rendered"))
    )
    round_trips = template.parse(col("formatted")) == col("turns.source")
    parse_error = raise_error(
        format_string("conversation %s does not parse back", "conv_id")
    )
    return parts_df.select(
        "conv_id",
        "part",
        when(round_trips, col("formatted")).otherwise(parse_error).alias("formatted"),
        array_compact("turns.span").alias("loss_spans"),
    )


def extract_loss_span_texts(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text covered by each loss mask span."""

    def extract_span_text(span: Column) -> Column:
        start = span["start"] + 1
        length = span["end"] - span["start"]
        return template.unescape(
            substring(formatted, start.cast("int"), length.cast("int"))
        )

    return transform(loss_spans, extract_span_text)


def _escaped_if_needed(source: Column, template: ChatTemplate) -> Column:
    """Return the minimally escaped turn that round-trips, or null if no escaping is needed."""

    def round_trips(content: Column) -> Column:
        return template.parse(
            template.render(content["role"], content["text"])
        ) == array(source)

    def add_fallback(case_expr: Column, escape) -> Column:
        content = _turn_struct(escape(source["role"]), escape(source["text"]))
        return case_expr.when(round_trips(content), content)

    unescaped_case = when(round_trips(source), None)
    return reduce(
        add_fallback, (template.escape_controls, template.escape_all), unescaped_case
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _html_entity(character: str) -> str:
    return f"&#{ord(character)};"
