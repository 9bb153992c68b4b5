"""Render conversations as training text with a loss mask, and parse that text back into turns."""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from fieldgrant.llm.expressions import let, prefix_scan
from fieldgrant.operators.reshape import alias_columns


class TurnDelimiters(NamedTuple):
    """The control strings that enclose a turn. The opening delimiter may be empty."""

    opening: str
    closing: str


DEFAULT_DELIMITERS = {
    "system": TurnDelimiters("[SYSTEM]", "[/SYSTEM]"),
    "user": TurnDelimiters("[INST]", "[/INST]"),
    "assistant": TurnDelimiters("", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format defined by its control strings.

    Control strings in message text are escaped by inserting a backslash after their first
    character, even if they already have backslashes there. This prevents turn injection, leaves
    all other text unchanged, and is reversible.

    Attributes:
        start: The conversation prefix; may be empty.
        roles: Delimiters for each known role. The closing delimiter identifies the role.
        other: Delimiters for any other role, whose name follows the opening delimiter.
        name_end: The terminator for that role name.
        trained: The roles whose text contributes to the training loss.
    """

    start: str = "<s>"
    roles: Mapping[str, TurnDelimiters] = field(default_factory=DEFAULT_DELIMITERS.copy)
    other: TurnDelimiters = TurnDelimiters("[TURN]", "[/TURN]")
    name_end: str = "[SAYS]"
    trained: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        terminators = [*self._closings, self.name_end]
        if not all(terminators) or len(set(terminators)) < len(terminators):
            raise ValueError("the closings and the end of a name must all differ")
        first_chars = {control[0] for control in self.controls}
        for control in self.controls:
            is_nested = any(
                control != other and control in other for other in self.controls
            )
            if (
                len(control) < 2
                or "\\" in control
                or first_chars & set(control[1:])
                or is_nested
            ):
                raise ValueError(
                    f"{control!r} could be confused with text or another control"
                )

    @property
    def controls(self) -> list[str]:
        """All distinct, non-empty control strings, sorted."""
        delimiters = (
            delim for pair in (*self.roles.values(), self.other) for delim in pair
        )
        return sorted({self.start, self.name_end, *delimiters} - {""})

    @property
    def _closings(self) -> list[str]:
        return [delims.closing for delims in (*self.roles.values(), self.other)]

    def _leads(self, quantifier: str) -> str:
        """Build a regex that matches the first character of a control string.

        `quantifier` sets how many backslashes may follow that character.
        """
        head, tail = _build_control_patterns(self.controls, between=rf"\\{quantifier}")
        return f"{head}(?={tail})"

    def escaped(self, text: Column) -> Column:
        """Escape every control string in the text."""
        return regexp_replace(text, self._leads("*+"), r"$0\\")

    def unescaped(self, text: Column) -> Column:
        """Reverse the escaping applied by `escaped`."""
        return regexp_replace(text, rf"({self._leads('++')})\\", "$1")

    def render(self, turns: Column, context_turns: Column | int = 0) -> Column:
        """Render an array of non-null `role` and `text` as a struct of `text` and `loss_spans`.

        Each trained turn gets a span from the `start` to the `end` of its escaped text. Spans use
        UTF-8 byte offsets, so they can be sliced without scanning the preceding text. The first
        `context_turns` turns get no span, regardless of role.
        """

        def render_segments(segments: Column) -> Column:
            rendered = transform(
                segments, lambda s: concat(s["opening"], s["body"], s["closing"])
            )

            def build_loss_span(segment: Column, end_offset: Column) -> Column:
                end = (
                    len(self.start.encode())
                    + end_offset
                    - octet_length(segment["closing"])
                )
                bounds = alias_columns(
                    start=end - octet_length(segment["body"]), end=end
                )
                return when(segment["is_trained"], struct(*bounds))

            def build_result(texts: Column) -> Column:
                end_offsets = prefix_scan(transform(texts, octet_length), add)
                spans = array_compact(zip_with(segments, end_offsets, build_loss_span))
                text = concat(lit(self.start), array_join(texts, ""))
                return struct(*alias_columns(text=text, loss_spans=spans))

            return let(rendered, build_result)

        delimited_turns = transform(
            turns, lambda turn, i: self._marked(turn, i < context_turns)
        )
        return let(delimited_turns, render_segments)

    def _marked(self, turn: Column, is_context: Column) -> Column:
        role = turn["role"]

        def select_delimiter(
            getter: Callable[[TurnDelimiters], str], default: Column
        ) -> Column:
            cases = (
                when(role == name, getter(delims))
                for name, delims in self.roles.items()
            )
            return coalesce(*cases, default)

        role_header = concat(
            lit(self.other.opening), self.escaped(role), lit(self.name_end)
        )
        return struct(
            *alias_columns(
                opening=select_delimiter(lambda delims: delims.opening, role_header),
                body=self.escaped(turn["text"]),
                closing=select_delimiter(
                    lambda delims: delims.closing, lit(self.other.closing)
                ),
                is_trained=role.isin(*self.trained) & ~is_context,
            )
        )

    def parse(self, text: Column) -> Column:
        """Parse rendered text into an array of `role` and `text` structs."""

        def strip_delimiters(turn: Column, delims: TurnDelimiters) -> Column:
            length = F.length(turn) - len(delims.opening) - len(delims.closing)
            return substring(turn, len(delims.opening) + 1, length)

        def parse_turn(turn: Column) -> Column:
            cases = (
                when(
                    turn.endswith(delims.closing),
                    array(lit(name), strip_delimiters(turn, delims)),
                )
                for name, delims in self.roles.items()
            )
            return coalesce(
                *cases,
                split(strip_delimiters(turn, self.other), re.escape(self.name_end)),
            )

        def unescape_turn(parts: Column) -> Column:
            return struct(
                *alias_columns(
                    role=self.unescaped(parts[0]), text=self.unescaped(parts[1])
                )
            )

        head, tail = _build_control_patterns(self._closings)
        turn_pattern = f"(?s).*?{head}(?:{tail})"
        body = substr(text, lit(len(self.start) + 1))
        turns = regexp_extract_all(body, lit(turn_pattern), 0)
        return transform(transform(turns, parse_turn), unescape_turn)

    def trained_texts(self, text: Column, loss_spans: Column) -> Column:
        """Extract the original, unescaped text of each loss span from rendered text."""

        def extract_span(data: Column, span: Column) -> Column:
            span_bytes = substring(data, span["start"] + 1, span["end"] - span["start"])
            return self.unescaped(span_bytes.cast("string"))

        text_bytes = text.cast("binary")
        return let(
            text_bytes,
            lambda data: transform(loss_spans, lambda span: extract_span(data, span)),
        )


def _build_control_patterns(
    controls: Sequence[str], between: str = ""
) -> tuple[str, str]:
    """Build regexes for the first character of any control string and for its remainder.

    Splitting the pattern means ordinary characters need one check, not one per control string.
    """
    first_chars = re.escape("".join(sorted({control[0] for control in controls})))
    tails = (
        f"(?<={re.escape(control[0])}){between}{re.escape(control[1:])}"
        for control in controls
    )
    return f"[{first_chars}]", "|".join(tails)
