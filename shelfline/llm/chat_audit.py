"""Compute digests of formatted conversations to verify that formatting is lossless."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, length, lit, transform
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfline.llm.chat_template import INSTRUCT_TEMPLATE, ChatTemplate

_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, "
    "loss_chars long, loss_sha256 string, formatted_chars long"
)


def compute_conversation_digests(
    chats_df: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Compute digests per ``conv_id`` using only each part's ``formatted`` text and ``loss_spans``.

    One digest covers the role and text of every parsed turn, each followed by a newline. The other
    covers the unescaped text under the loss mask. Conversations flagged ``is_whole`` are hashed
    without a shuffle. SHA-256 is sequential, so the parts of a split conversation are streamed in
    order through a single task. Unformatted records are treated as empty.
    """
    formatted = coalesce("formatted", lit(""))
    serialized_turns = transform(
        template.parse(formatted),
        lambda turn: concat_ws("\n", turn["role"], turn["text"], lit("")),
    )
    masked_texts = template.masked_texts(formatted, col("loss_spans"), col("offset"))
    loss_text = concat_ws("", masked_texts)
    parsed_columns = [
        serialized_turns.alias("turns"),
        loss_text.alias("trained"),
        length(formatted).alias("size"),
    ]

    whole_df = chats_df.where("is_whole").select("conv_id", *parsed_columns)
    parts_df = chats_df.where("NOT is_whole").select(
        "conv_id", "offset", "formatted", "loss_spans"
    )
    sorted_parts_df = parts_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "offset"
    )
    return _digest_whole_conversations(whole_df).unionByName(
        _digest_split_conversations(sorted_parts_df.select("conv_id", *parsed_columns))
    )


def _digest_whole_conversations(conversations_df: DataFrame) -> DataFrame:
    return conversations_df.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        "sha2(array_join(turns, ''), 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "bigint(size) AS formatted_chars",
    )


def _digest_split_conversations(sorted_parts_df: DataFrame) -> DataFrame:
    schema = StructType.fromDDL(_DIGEST_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        digests = (
            _digest_conversation(*conversation)
            for conversation in groupby(parts, itemgetter("conv_id"))
        )
        while rows := list(islice(digests, 10_000)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return sorted_parts_df.mapInArrow(digest_partition, schema)


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        turns_hash.update("".join(part["turns"]).encode())
        loss_hash.update(part["trained"].encode())
        totals["n_turns"] += len(part["turns"])
        totals["loss_chars"] += len(part["trained"])
        totals["formatted_chars"] += part["size"]
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
