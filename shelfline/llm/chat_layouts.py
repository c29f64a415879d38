"""Normalize chat records from various JSON layouts into canonical turns via schema fingerprints.

A layout declares the field paths that hold roles and texts. A record's fingerprint is the hash of
all its nested paths, and each layout is registered under the fingerprints of its own paths. A
record with extra fields, such as metadata, falls back to the layout with the most matching paths.
"""

import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    create_map,
    exists,
    expr,
    floor,
    lit,
    nullif,
    regexp_replace,
    row_number,
    schema_of_variant,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from shelfline.operators.counting import materialize_and_count
from shelfline.operators.layout import BROADCAST_ROWS, broadcast_if_within
from shelfline.operators.skew import find_hot_keys, salted_join

_FINGERPRINT_DIGITS = 16

# Matches the leaf types in Spark's schema string for a JSON value; they are not part of a path.
_VALUE_TYPE_PATTERN = r"(: |(?<=ARRAY<))[A-Z]+(\(\d+,\d+\))?(?=[,>])"


@dataclass(frozen=True)
class Turn:
    """A single turn with a fixed role and the text at ``path``.

    Any text at ``extra`` is appended after a blank line. An ``optional`` turn is skipped if its
    field is missing, null or empty.
    """

    role: str
    path: str
    extra: str | None = None
    optional: bool = False

    def paths(self) -> dict[str, bool]:
        """Return a mapping from each field path to whether it is required."""
        return {self.path: not self.optional} | (
            {self.extra: False} if self.extra else {}
        )

    def turns(self, record: Column) -> Column:
        """Return the turn as a single-element array, or an empty array if it is skipped."""
        text = _extract_text(record, self.path)
        if self.extra:
            text = concat_ws(
                "\n\n", text, nullif(_extract_text(record, self.extra), lit(""))
            )
        turn_array = array(_turn_struct(lit(self.role), text))
        return (
            F.filter(turn_array, lambda turn: turn["text"] != "")
            if self.optional
            else turn_array
        )


@dataclass(frozen=True)
class Messages:
    """One turn per item of the array at ``path``; ``roles`` maps speaker names to canonical roles."""

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> dict[str, bool]:
        """Return a mapping from each field path to whether it is required."""
        return {f"{self.path}[].{self.role}": True, f"{self.path}[].{self.text}": True}

    def turns(self, record: Column) -> Column:
        """Return the turns in array order."""

        def to_turn(message: Column) -> Column:
            role = speaker = _extract_text(message, self.role)
            for speaker_name, canonical_role in self.roles.items():
                role = when(speaker == speaker_name, canonical_role).otherwise(role)
            return _turn_struct(role, _extract_text(message, self.text))

        return transform(_extract_array(record, self.path), to_turn)


@dataclass(frozen=True)
class Layout:
    """A named record layout whose ``parts`` produce the turns in order."""

    name: str
    parts: Sequence[Turn | Messages]

    def paths(self) -> dict[str, bool]:
        """Return a mapping from every field path in the layout to whether it is required."""
        return {
            path: is_required
            for part in self.parts
            for path, is_required in part.paths().items()
        }

    def fingerprints(self) -> Iterator[str]:
        """Yield one fingerprint for each subset of the optional paths."""
        required = [path for path, is_required in self.paths().items() if is_required]
        optional = self.paths().keys() - required
        for size in range(len(optional) + 1):
            yield from (
                fingerprint_of([*required, *subset])
                for subset in combinations(optional, size)
            )


_SYSTEM_TURN = Turn("system", "system", optional=True)
_SPEAKER_ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}

DEFAULT_LAYOUTS = (
    Layout("messages", [_SYSTEM_TURN, Messages("messages", "role", "content")]),
    Layout(
        "speakers",
        [_SYSTEM_TURN, Messages("conversations", "from", "value", _SPEAKER_ROLES)],
    ),
    Layout(
        "thread", [Messages("thread.posts", "author.role", "body.text", _SPEAKER_ROLES)]
    ),
    Layout(
        "instruction",
        [
            _SYSTEM_TURN,
            Turn("user", "instruction", "input"),
            Turn("assistant", "output"),
        ],
    ),
    Layout(
        "instruction with context",
        [
            _SYSTEM_TURN,
            Turn("user", "instruction", "context"),
            Turn("assistant", "response"),
        ],
    ),
    Layout(
        "completion",
        [_SYSTEM_TURN, Turn("user", "prompt"), Turn("assistant", "completion")],
    ),
    Layout(
        "response",
        [_SYSTEM_TURN, Turn("user", "prompt"), Turn("assistant", "response")],
    ),
    Layout(
        "question",
        [
            _SYSTEM_TURN,
            Turn("user", "question", "context"),
            Turn("assistant", "answer"),
        ],
    ),
)


def fingerprint_of(paths: Iterable[str]) -> str:
    """Return the schema fingerprint of a record with exactly these paths."""
    return hashlib.sha256(_schema_signature(list(paths)).encode()).hexdigest()[
        :_FINGERPRINT_DIGITS
    ]


def parse_canonical_turns(
    records: DataFrame, layouts: Sequence[Layout] = DEFAULT_LAYOUTS
) -> DataFrame:
    """Parse the JSON in ``record`` and add ``turns``, ``fingerprint`` and ``layout`` columns.

    No rows are dropped or shuffled. If several layouts match equally well, the first is used.
    Records that contain only an empty list or match no layout get a null layout and null turns;
    count them by fingerprint to see which layouts to add. Null or malformed records also get a null
    fingerprint. Null roles and texts become empty strings, and non-string values are serialized as
    JSON.
    """
    layout_by_fingerprint: dict[str, str] = {}
    for layout in layouts:
        for fingerprint in layout.fingerprints():
            if (
                layout_by_fingerprint.setdefault(fingerprint, layout.name)
                != layout.name
            ):
                raise ValueError(
                    f"{layout_by_fingerprint[fingerprint]} and {layout.name} have the same paths"
                )

    # The turns column holds the parsed record until the final step overwrites it.
    record = col("turns")
    signature = regexp_replace(schema_of_variant(record), _VALUE_TYPE_PATTERN, "")
    layout_map = create_map(
        *(lit(item) for entry in layout_by_fingerprint.items() for item in entry)
    )
    layout_name = coalesce(
        try_element_at(layout_map, col("fingerprint")), _detect_layout(record, layouts)
    )
    turns_per_layout = [
        when(
            col("layout") == layout.name,
            concat(*(p.turns(record) for p in layout.parts)),
        )
        for layout in layouts
    ]
    return (
        records.withColumn("turns", try_parse_json("record"))
        .withColumn("fingerprint", sha2(signature, 256).substr(1, _FINGERPRINT_DIGITS))
        .withColumn("layout", layout_name)
        .withColumn("turns", coalesce(*turns_per_layout))
    )


def build_records_from_turns(df: DataFrame, turns_per_record: int = 256) -> DataFrame:
    """Aggregate turn rows (conv_id, turn, role, text) into JSON ``record``s in the messages layout.

    Turn numbers are only used for ordering: nulls sort last, and ties are broken by role, then
    text. Duplicate rows are kept, and all null ids form one conversation. Null roles and texts
    become empty strings.

    A conversation with at most ``turns_per_record`` turns becomes one record flagged ``is_whole``.
    Longer ones are split into several records to spread them across tasks. ``part`` gives their
    order, and ``is_first`` flags the first.
    """
    turns = df.selectExpr(
        "struct(conv_id) AS talk",
        f"coalesce(turn, {(1 << 63) - 1}) AS turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS content",
    ).withColumn("block", expr(f"turn div {turns_per_record}"))
    conv_stats = turns.groupBy("talk").agg(
        count("*").alias("size"), F.min("block").alias("first")
    )
    long_convs, num_long = materialize_and_count(
        conv_stats.filter(f"size > {turns_per_record}"), as_table=True
    )
    long_convs = broadcast_if_within(long_convs, num_long)
    hot_keys = {} if num_long <= BROADCAST_ROWS else find_hot_keys(turns, ["talk"])

    sorted_turns = sort_array(collect_list(struct("turn", "role", "content")))
    messages = transform(sorted_turns, lambda message: message.dropFields("turn"))
    record = to_json(struct(messages.alias("messages"))).alias("record")
    whole_records = (
        salted_join(turns, long_convs, ["talk"], "left_anti", hot_keys)
        .groupBy("talk")
        .agg(record)
    )

    block_window = Window.partitionBy("talk", "block").orderBy(
        "turn", "role", "content"
    )
    chunk_index = floor((row_number().over(block_window) - 1) / turns_per_record)
    chunked_turns = salted_join(turns, long_convs, ["talk"], hot=hot_keys).withColumn(
        "piece", chunk_index
    )
    split_records = chunked_turns.groupBy("talk", "block", "piece", "first").agg(record)
    return whole_records.selectExpr(
        "talk.conv_id",
        "(0L block, 0L piece) AS part",
        "true is_whole",
        "true is_first",
        "record",
    ).union(
        split_records.selectExpr(
            "talk.conv_id",
            "(block, piece)",
            "false",
            "block = first AND piece = 0",
            "record",
        )
    )


def _schema_signature(paths: Sequence[str]) -> str:
    """Build Spark's schema string for these paths, omitting leaf types (``_VALUE_TYPE_PATTERN``)."""
    children: dict[str, list[str]] = {}
    for head, _, rest in (path.partition(".") for path in paths):
        children.setdefault(head, []).extend(filter(None, [rest]))
    fields = []
    for name, head in sorted((head.removesuffix("[]"), head) for head in children):
        schema = (
            _schema_signature(children[head])
            if name == head
            else f"ARRAY<{_schema_signature(children[head])}>"
        )
        fields.append(f"{name}: {schema}" if children[head] else name)
    return f"OBJECT<{', '.join(fields)}>"


def _detect_layout(record: Column, layouts: Sequence[Layout]) -> Column:
    """Return the name of the layout with the most matching paths and no missing required path."""

    def score_layout(index: int, layout: Layout) -> Column:
        is_present = {
            path: _has_field(record, path).eqNullSafe(True) for path in layout.paths()
        }
        required_checks = (
            is_present[path]
            for path, is_required in layout.paths().items()
            if is_required
        )
        num_matches = sum(has_path.cast("int") for has_path in is_present.values())
        score = struct(num_matches, lit(-index), lit(layout.name))
        return when(
            reduce(and_, required_checks),
            score.cast("struct<n int, place int, name string>"),
        )

    return array_max(array(*(score_layout(*entry) for entry in enumerate(layouts))))[
        "name"
    ]


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _extract_text(variant: Column, path: str) -> Column:
    return coalesce(try_variant_get(variant, f"$.{path}", "string"), lit(""))


def _extract_array(variant: Column, path: str) -> Column:
    return try_variant_get(variant, f"$.{path}", "array<variant>")


def _has_field(variant: Column, path: str) -> Column:
    """Check whether the field exists, even if null. Inside an array, any element may contain it."""
    head, array_separator, rest = path.partition("[].")
    if array_separator:
        return exists(
            _extract_array(variant, head), lambda item: _has_field(item, rest)
        )
    return try_variant_get(variant, f"$.{path}", "variant").isNotNull()
