"""Render canonical turns as training text with a loss mask, and parse that text back into turns.

Control strings inside a text are escaped by inserting a backslash after their first character. If
there are already backslashes in that position, one more is added. This prevents marker injection
without altering anything else, and removing one backslash restores the original text exactly.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    arrays_zip,
    col,
    concat,
    element_at,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
)

from shelfline.llm.chat_layouts import DEFAULT_LAYOUTS, Layout, parse_canonical_turns
from shelfline.operators.counting import materialize_and_count
from shelfline.operators.layout import broadcast_if_within
from shelfline.operators.sequences import scan_groups
from shelfline.operators.skew import find_hot_keys


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template with a ``start`` marker and opening and closing markers for each role.

    Roles without their own markers are rendered by name, using the three markers in ``other``:
    before the name, between the name and the text, and after the text. The loss mask covers the
    texts of ``trained_role``.
    """

    start: str
    markers: Mapping[str, tuple[str, str]]
    other: tuple[str, str, str]
    trained_role: str = "assistant"

    def __post_init__(self):
        controls = self._controls()
        closers = self._closers()
        reserved_chars = {"\\", *(control[0] for control in controls)}
        if any(
            len(control) < 2 or reserved_chars & set(control[1:])
            for control in controls
        ):
            raise ValueError(
                "no marker may hold a backslash, or a marker's first character inside"
            )
        if not all(closers) or len(set(closers)) < len(closers):
            raise ValueError("every role needs a closing marker of its own")

    def escape(self, text: Column) -> Column:
        """Escape every control string in the text."""
        return regexp_replace(text, f"({self._control_starts('*')})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return regexp_replace(text, rf"({self._control_starts('+')})\\", "$1")

    def pieces(self, turns: Column) -> Column:
        """Render each turn as a struct of ``head``, escaped ``body``, ``tail`` and a ``trained`` flag."""

        def render_turn(turn: Column) -> Column:
            prefix, separator, tail = map(lit, self.other)
            head = concat(prefix, self.escape(turn["role"]), separator)
            for role, (opener, closer) in self.markers.items():
                head = when(turn["role"] == role, opener).otherwise(head)
                tail = when(turn["role"] == role, closer).otherwise(tail)
            is_trained = (turn["role"] == self.trained_role).alias("trained")
            body = self.escape(turn["text"]).alias("body")
            return struct(head.alias("head"), body, tail.alias("tail"), is_trained)

        return transform(turns, render_turn)

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted text, or one part of a split text, back into turns."""
        prefix, separator, _ = map(re.escape, self.other)
        openers = _alternation_pattern(opener for opener, _ in self.markers.values())
        closers = _alternation_pattern(self._closers())
        # Match runs of plain text possessively; a lazy match would try every closer at each character.
        body_pattern = (
            f"(?:[^{_escaped_first_chars(self._closers())}]++|(?!{closers}).)*+"
        )
        turn_pattern = (
            f"(?s)(?:{prefix}(.*?){separator}|{openers})({body_pattern})({closers})"
        )
        start_length = when(
            formatted.startswith(self.start), len(self.start)
        ).otherwise(0)
        turns_text = substr(formatted, start_length + 1)
        groups = (
            regexp_extract_all(turns_text, lit(turn_pattern), group)
            for group in (1, 2, 3)
        )
        matches = arrays_zip(*groups).cast(
            "array<struct<name string, body string, tail string>>"
        )

        def to_turn(match: Column) -> Column:
            role = self.unescape(match["name"])
            for role_name, (_, closer) in self.markers.items():
                role = when(match["tail"] == closer, role_name).otherwise(role)
            return struct(
                role.alias("role"), self.unescape(match["body"]).alias("text")
            )

        return transform(matches, to_turn)

    def masked_texts(
        self, formatted: Column, spans: Column, offset: Column | int = 0
    ) -> Column:
        """Extract the unescaped text of each loss span, where ``formatted`` starts at ``offset``."""

        def extract_span(span: Column) -> Column:
            start_pos = span["start"] - offset + 1
            length = span["end"] - span["start"]
            return self.unescape(
                formatted.substr(start_pos.cast("int"), length.cast("int"))
            )

        return transform(spans, extract_span)

    def _closers(self) -> list[str]:
        return [*(closer for _, closer in self.markers.values()), self.other[2]]

    def _controls(self) -> list[str]:
        return sorted({self.start, *self.other, *sum(self.markers.values(), ())} - {""})

    def _control_starts(self, backslash_quantifier: str) -> str:
        suffix_pattern = "|".join(
            rf"(?<={re.escape(control[0])})\\{backslash_quantifier}+{re.escape(control[1:])}"
            for control in self._controls()
        )
        return f"[{_escaped_first_chars(self._controls())}](?={suffix_pattern})"


INSTRUCT_TEMPLATE = ChatTemplate(
    start="<s>",
    markers={
        "system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("", "</s>"),
    },
    other=("[ROLE]", "[/ROLE]", "[/TURN]"),
)


def format_chats(
    records: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    layouts: Sequence[Layout] = DEFAULT_LAYOUTS,
    train_on_closer: bool = False,
    opens: Column | bool = True,
) -> DataFrame:
    """Add ``formatted`` and ``loss_spans`` columns to the output of :func:`parse_canonical_turns`.

    Each trained turn gets one span, in zero-based code points with an exclusive end. With
    ``train_on_closer``, the span includes the closing marker. Role order is preserved as is, and an
    empty text produces an empty span. Both columns are null for records without a layout. The
    template's start marker is only prepended where ``opens`` is true, meaning that the record
    begins a conversation.
    """
    start_marker = when(lit(opens), template.start).otherwise("")

    def append_span(spans: Column, segment: Column) -> Column:
        start = element_at(spans, -1)["next"] + F.length(segment["head"])
        body_end = start + F.length(segment["body"])
        turn_end = body_end + F.length(segment["tail"])
        span = _span_struct(
            start,
            turn_end if train_on_closer else body_end,
            turn_end,
            segment["trained"],
        )
        return array_append(spans, span)

    # The formatted column holds the per-turn segments until the final step overwrites it.
    segments = col("formatted")
    turn_texts = transform(segments, lambda s: concat(s["head"], s["body"], s["tail"]))
    initial_span = _span_struct(lit(0), lit(0), F.length(start_marker), lit(False))
    trained_spans = F.filter(
        aggregate(segments, array(initial_span), append_span), lambda s: s["trained"]
    )
    output_columns = {
        "formatted": concat(start_marker, array_join(turn_texts, "")),
        "loss_spans": transform(
            trained_spans, lambda span: span.dropFields("next", "trained")
        ),
    }
    parsed_df = parse_canonical_turns(records, layouts)
    return parsed_df.withColumn("formatted", template.pieces(col("turns"))).withColumns(
        output_columns
    )


def format_conversations(records: DataFrame, **options) -> DataFrame:
    """Format conversations of any length from ``build_records_from_turns`` as training text.

    Returns conv_id, is_whole, offset, formatted and loss_spans. Split conversations stay in parts,
    so no task has to hold the full text. Concatenating the parts in ``offset`` order gives exactly
    the text of an unsplit record, and their spans are relative to the start of that full text.
    ``options`` are passed to :func:`format_chats`.
    """
    output_columns = ("conv_id", "is_whole", "offset", "formatted", "loss_spans")
    whole_df = format_chats(records.filter("is_whole"), **options).withColumn(
        "offset", lit(0)
    )

    split_df = format_chats(
        records.filter("NOT is_whole"), opens=col("is_first"), **options
    )
    part_exprs = ("(conv_id, part) AS place", "length(formatted) AS size")
    sized_df = split_df.selectExpr(
        "conv_id", "is_whole", "formatted", "loss_spans", *part_exprs
    )
    parts, num_parts = materialize_and_count(sized_df, as_table=True)
    sizes = parts.select("conv_id", "place", "size")
    hot_keys = find_hot_keys(parts, ["conv_id"], num_parts)
    end_offsets = scan_groups(
        sizes, ["conv_id"], ["place"], running={"end": col("size")}, hot=hot_keys
    )
    offsets = end_offsets.selectExpr("place", "end - zeroifnull(size) AS offset")
    shifted_spans = (
        "transform(loss_spans, s -> (s.start + offset AS start, s.end + offset AS end))"
    )
    parts_with_offsets = parts.join(broadcast_if_within(offsets, num_parts), "place")
    return whole_df.select(*output_columns).union(
        parts_with_offsets.selectExpr(*output_columns[:-1], shifted_spans)
    )


def _span_struct(
    start: Column, end: Column, next_start: Column, is_trained: Column
) -> Column:
    return struct(start, end, next_start, is_trained).cast(
        "struct<start long, end long, next long, trained boolean>"
    )


def _escaped_first_chars(markers: Iterable[str]) -> str:
    return "".join(sorted({re.escape(marker[0]) for marker in markers}))


def _alternation_pattern(markers: Iterable[str]) -> str:
    return "|".join(map(re.escape, sorted(markers, key=len, reverse=True)))
