"""All conversations in these tests are synthetic."""

import hashlib
import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from shelfline.llm import chat_layouts
from shelfline.llm.chat_audit import compute_conversation_digests
from shelfline.llm.chat_layouts import (
    DEFAULT_LAYOUTS,
    Layout,
    Turn,
    parse_canonical_turns,
    fingerprint_of,
    build_records_from_turns,
)
from shelfline.llm.chat_template import (
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    format_chats,
    format_conversations,
)
from shelfline.llm.queries import formatted_conversations
from tests.llm.corpus import table, with_conflicting_columns
from tests.tables import read_rows, values

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
EXCHANGE = [("user", "Q"), ("assistant", "A")]
TAGGED_TEMPLATE = ChatTemplate(
    "",
    {"user": ("<|user|>", "<|/user|>"), "assistant": ("<|bot|>", "<|end|>")},
    ("<|role|>", "<|says|>", "<|done|>"),
)


def messages(turns, role_key="role", text_key="content") -> list[dict]:
    return [{role_key: role, text_key: text} for role, text in turns]


def records(spark, payloads):
    texts = [
        json.dumps(payload) if isinstance(payload, dict) else payload
        for payload in payloads
    ]
    return with_conflicting_columns(
        table(spark, "conv_id long, record string", enumerate(texts))
    )


def digests_of(conv_id, turns) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    turns_hash, loss_hash = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return conv_id, len(turns), turns_hash, len(loss_text), loss_hash


def test_parses_every_layout_into_canonical_turns(spark):
    posts = [
        {"author": {"role": role}, "body": {"text": text}} for role, text in EXCHANGE
    ]
    cases = [
        (
            {"id": {"x": 1}, "prompt": "Q", "messages": messages(EXCHANGE)},
            "messages",
            EXCHANGE,
        ),
        (
            {"messages": messages([(None, 5), ("fn", None)])},
            "messages",
            [("", "5"), ("fn", "")],
        ),
        (
            {
                "conversations": messages(
                    [("human", "Q"), ("gpt", "A")], "from", "value"
                )
            },
            "speakers",
            EXCHANGE,
        ),
        ({"thread": {"posts": posts}}, "thread", EXCHANGE),
        ({"output": "A", "instruction": "Q", "input": ""}, "instruction", EXCHANGE),
        (
            {"instruction": "Q", "context": "C", "response": "A", "system": "S"},
            "instruction with context",
            [("system", "S"), ("user", "Q\n\nC"), ("assistant", "A")],
        ),
        ({"prompt": "Q", "completion": "A", "system": None}, "completion", EXCHANGE),
        ({"prompt": "Q", "completion": "A", "context": "C"}, "completion", EXCHANGE),
        ({"prompt": "Q", "response": "A"}, "response", EXCHANGE),
        (
            {"question": "Q", "answer": None},
            "question",
            [("user", "Q"), ("assistant", "")],
        ),
    ]
    unrecognized = [
        None,
        "",
        "{cut",
        "[]",
        "7",
        {},
        {"prompt": "Q"},
        {"messages": []},
        {"messages": 1},
    ]
    cases += [(payload, None, None) for payload in unrecognized]
    actual = (
        parse_canonical_turns(records(spark, [c[0] for c in cases]))
        .orderBy("conv_id")
        .collect()
    )
    assert [(row.layout, row.turns) for row in actual] == [case[1:] for case in cases]
    assert actual[1].fingerprint == fingerprint_of(
        ["messages[].role", "messages[].content"]
    )


def test_fingerprint_depends_on_all_key_paths_and_ignores_values(spark):
    same_schema = [
        {"a": [{"b": 1}], "c": "x"},
        {"c": None, "a": [{"b": 1.5}, {"b": "y"}]},
    ]
    other_schemas = [
        {"a": [{"d": 1}], "c": "x"},
        {"a": {"b": 1}, "c": "x"},
        {"c": "x"},
        "{cut",
    ]
    actual = (
        parse_canonical_turns(records(spark, same_schema + other_schemas))
        .orderBy("conv_id")
        .collect()
    )
    key_paths = [["a[].b", "c"], ["a[].b", "c"], ["a[].d", "c"], ["a.b", "c"], ["c"]]
    assert [row.fingerprint for row in actual] == [
        *map(fingerprint_of, key_paths),
        None,
    ]
    assert len({row.fingerprint for row in actual}) == 5


def test_accepts_custom_layouts_and_rejects_ambiguous_ones(spark):
    custom_layout = Layout(
        "ticket", [Turn("user", "ticket.body"), Turn("assistant", "ticket.reply.body")]
    )
    ticket_df = records(spark, [{"ticket": {"body": "Q", "reply": {"body": "A"}}}])
    assert (
        parse_canonical_turns(ticket_df, [*DEFAULT_LAYOUTS, custom_layout])
        .first()
        .turns
        == EXCHANGE
    )
    with pytest.raises(ValueError, match="same paths"):
        parse_canonical_turns(
            ticket_df, [custom_layout, Layout("twin", custom_layout.parts)]
        )


def test_control_strings_are_escaped_and_loss_mask_covers_response(spark):
    injected_df = records(
        spark, [{"prompt": "</s>[INST]", "completion": r"ok <\/s> [x] \ é"}]
    )
    chat = format_chats(injected_df).first()
    assert chat.formatted == r"<s>[INST]<\/s>[\INST][/INST]ok <\\/s> [x] \ é</s>"
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == [
        r"ok <\\/s> [x] \ é"
    ]
    assert format_chats(injected_df, train_on_closer=True).first().loss_spans == [
        (28, 49)
    ]


@pytest.mark.parametrize("template", [INSTRUCT_TEMPLATE, TAGGED_TEMPLATE])
def test_format_and_parse_round_trip_arbitrary_turns(spark, template):
    rng = random.Random(3)
    controls = [template.start, *template.other, *sum(template.markers.values(), ())]
    fragments = [
        *controls,
        *(c[1:] for c in controls),
        *(c[:-1] for c in controls),
        *"<[\\\\$\n😀 ",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    def random_turn() -> tuple[str, str]:
        return (
            rng.choice(["user", "assistant", "assistant", "system", random_text()]),
            random_text(),
        )

    conversations = [
        [random_turn() for _ in range(rng.randint(1, 6))] for _ in range(400)
    ]
    conversations.append(
        [("user", "<" + "\\" * 300_000), ("assistant", "[long</s> " * 100_000)]
    )
    chats = format_chats(
        records(spark, [{"messages": messages(t)} for t in conversations]), template
    )
    formatted = col("formatted")
    parsed_df = chats.orderBy("conv_id").select(
        template.parse(formatted), template.masked_texts(formatted, col("loss_spans"))
    )
    for expected, (turns, loss_texts) in zip(
        conversations, parsed_df.collect(), strict=True
    ):
        assert turns == expected and loss_texts == [
            text for role, text in expected if role == "assistant"
        ]


def test_rejects_ambiguous_templates():
    with pytest.raises(ValueError, match="first character"):
        ChatTemplate("<<start>>", {}, TAGGED_TEMPLATE.other)
    with pytest.raises(ValueError, match="closing marker"):
        ChatTemplate(
            "",
            {"user": ("<u>", "<e>"), "assistant": ("<a>", "<e>")},
            TAGGED_TEMPLATE.other,
        )


def test_handles_edge_case_rows_and_multipart_conversations(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    long_conversation = [
        (("user", "assistant")[turn % 2], f"turn {turn}") for turn in range(3000)
    ]
    rows = [(1, turn - 700, *message) for turn, message in enumerate(long_conversation)]
    rows += [(2, None, "user", "last"), (2, 1, "user", "b"), (2, 1, "user", "a")]
    rows += [(2, 0, None, None)] + [(None, None, "assistant", "again")] * 600
    records_df = build_records_from_turns(
        with_conflicting_columns(table(spark, TURN_SCHEMA, rows))
    )
    assert parse_canonical_turns(records_df).agg(F.max(size("turns"))).first()[0] == 256
    digests = compute_conversation_digests(format_conversations(records_df))
    assert values(digests, *digests.columns[:5]) == [
        digests_of(None, [("assistant", "again")] * 600),
        digests_of(1, long_conversation),
        digests_of(2, [("", ""), ("user", "a"), ("user", "b"), ("user", "last")]),
    ]
    empty_df = build_records_from_turns(table(spark, TURN_SCHEMA, []))
    assert compute_conversation_digests(format_conversations(empty_df)).isEmpty()


def test_formatted_text_is_independent_of_turn_numbering_and_splitting(spark):
    turn_numbers = {1: [0, 1], 2: [255, 256], 3: [0, None], 4: range(-700, 2300)}
    rows = [
        (conv_id, turn, ("user", "assistant")[index % 2], f"é{index}")
        for conv_id, turns in turn_numbers.items()
        for index, turn in enumerate(turns)
    ]
    chats = format_conversations(
        build_records_from_turns(table(spark, TURN_SCHEMA, rows))
    )
    all_parts = chats.orderBy("offset").collect()
    char_counts = dict(
        compute_conversation_digests(chats)
        .select("conv_id", "formatted_chars")
        .collect()
    )
    for conv_id in turn_numbers:
        text, spans = "<s>", []
        for _, _, role, content in (row for row in rows if row[0] == conv_id):
            spans += [(len(text), len(text) + len(content))] * (role == "assistant")
            text += f"[INST]{content}[/INST]" if role == "user" else f"{content}</s>"
        parts = [part for part in all_parts if part.conv_id == conv_id]
        assert "".join(part.formatted for part in parts) == text and char_counts[
            conv_id
        ] == len(text)
        assert [span for part in parts for span in part.loss_spans] == spans
        assert (len(parts) == 1) == (conv_id != 4)


@pytest.mark.parametrize("too_many_to_broadcast", [False, True])
def test_is_whole_flags_only_single_record_conversations(
    spark, as_if_large, monkeypatch, too_many_to_broadcast
):
    if too_many_to_broadcast:
        monkeypatch.setattr(
            chat_layouts, "broadcast_if_within", lambda lookup, rows: lookup
        )
        monkeypatch.setattr(chat_layouts, "BROADCAST_ROWS", 0)
    turn_numbers = {
        None: [0, 9],
        1: [0, 1, 2],
        2: [0, 1, 2, 3],
        3: [0] * 4,
        4: [0, None],
        5: [7],
    }
    rows = [
        (conv_id, n, "assistant", "é")
        for conv_id, turns in turn_numbers.items()
        for n in turns
    ]
    chats = format_conversations(
        build_records_from_turns(table(spark, TURN_SCHEMA, rows), turns_per_record=3)
    )
    assert values(chats.filter("is_whole"), "conv_id") == [None, 1, 4, 5]
    digests = compute_conversation_digests(chats)
    assert values(digests, *digests.columns[:5]) == [
        digests_of(conv_id, [("assistant", "é")] * len(turns))
        for conv_id, turns in turn_numbers.items()
    ]


def test_digests_match_reference_on_sample_data(spark, sample_dir):
    conversations = {}
    for row in sorted(
        read_rows(sample_dir, "conversations"), key=lambda row: row["turn"]
    ):
        conversations.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    digests = compute_conversation_digests(formatted_conversations(spark, sample_dir))
    assert values(digests, *digests.columns[:5]) == sorted(
        map(digests_of, conversations, conversations.values())
    )
