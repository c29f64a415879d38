"""Build per-language term vocabularies as finite-state transducers and count term usage with them.

A term is a run of ASCII letters and non-ASCII characters, with A to Z lowercased. Its key consists
of the language, a separator byte that never occurs in UTF-8, and the term. Ordinals follow the byte
order of the keys, so each language has a contiguous range of ordinals, sorted by term.

The sorted keys are split into shards of bounded size, and tasks build one transducer per shard. The
shards are broadcast if they are small enough. Otherwise the term counts are shuffled to the shards.
"""

from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    decode,
    encode,
    expr,
    isnull,
    length,
    lit,
    make_valid_utf8,
    pmod,
    split,
)

from shelfline.llm.batches import iter_text_slices
from shelfline.llm.byte_words import LETTER_BYTE_TABLE, count_words, split_words
from shelfline.llm.prefix_sums import with_prefix_sums
from shelfline.llm.transducer import ABSENT, Transducer, build_transducer
from shelfline.operators.counting import observe_counts
from shelfline.sources.scratch import materialize

SHARD_BYTES = 2 << 20
BROADCAST_BYTES = 32 << 20

_SEPARATOR = b"\xff"
_COUNTS_SCHEMA = "lang string, source string, ordinal long, uses long"
_KEY_COUNTS_SCHEMA = "lang string, source string, key binary, uses long"

# One shard's key range may hold most of the corpus's rare terms, so replicate shards to limit skew.
_SHARD_REPLICAS = 16


class Vocabulary(NamedTuple):
    """The materialized ``terms`` and ``shards`` tables, and the ``size`` of the shards in bytes.

    ``terms`` has the columns lang, term and ordinal. ``shards`` has one transducer per row, with
    its ``first_key`` and that key's ordinal as ``base``.
    """

    terms: DataFrame
    shards: DataFrame
    size: int


def select_audit_columns(docs: DataFrame) -> DataFrame:
    """Select ``lang``, ``source`` and ``text``, replacing null with "" and invalid UTF-8 with U+FFFD."""
    names = ("lang", "source", "text")
    return docs.select(*(coalesce(make_valid_utf8(n), lit("")).alias(n) for n in names))


def build_vocabulary(
    docs: DataFrame, min_documents: int, shard_bytes: int = SHARD_BYTES
) -> Vocabulary:
    """Build a vocabulary of the terms that occur in at least ``min_documents`` rows of a language."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in _iter_key_counts(batches, once_per_text=True):
            yield counts.select(["key", "uses"])

    def build_shard(shard: pa.Table) -> pa.Table:
        keys = sorted(shard["key"].to_pylist())
        base = pc.min(shard["ordinal"]).as_py()
        serialized = build_transducer(keys).to_bytes()
        return pa.table(
            {"base": [base], "first_key": keys[:1], "transducer": [serialized]}
        )

    by_language = select_audit_columns(docs).withColumn("source", lit(""))
    counts = by_language.mapInArrow(count_documents, "key binary, uses long")
    frequent_df = (
        counts.groupBy("key")
        .agg(F.sum("uses").alias("n"))
        .filter(f"n >= {min_documents}")
    )
    keys = materialize(frequent_df.select("key"), as_table=True)
    numbered_df = with_prefix_sums(keys, ["key"], ordinal=lit(1), offset=length("key"))
    numbered_df = materialize(numbered_df, as_table=True)

    transducers_df = numbered_df.groupBy(
        expr(f"offset div {shard_bytes}")
    ).applyInArrow(build_shard, "base long, first_key binary, transducer binary")
    sized_df = transducers_df.withColumn(
        "size", length("transducer") + length("first_key")
    )
    shards, observation = observe_counts(sized_df, sum_of="size")
    shards = materialize(shards.drop("size"), as_table=True)
    key_parts = split(decode("key", "ISO-8859-1"), _SEPARATOR.decode("latin-1"))
    lang, term = (encode(key_parts[i], "ISO-8859-1").cast("string") for i in (0, 1))
    terms = numbered_df.select(lang.alias("lang"), term.alias("term"), "ordinal")
    return Vocabulary(terms, shards, observation.get["size"])


def count_ordinals(
    docs: DataFrame, vocabulary: Vocabulary, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Count vocabulary terms as ``uses`` per ``lang``, ``source`` and ``ordinal``, omitting zeros."""
    count_fn = (
        _count_with_broadcast
        if vocabulary.size <= broadcast_bytes
        else _count_with_shuffle
    )
    partial_counts = count_fn(select_audit_columns(docs), vocabulary.shards)
    return partial_counts.groupBy("lang", "source", "ordinal").agg(
        F.sum("uses").alias("uses")
    )


def _count_with_broadcast(docs: DataFrame, shards: DataFrame) -> DataFrame:
    shard_table = shards.toArrow()
    route_keys = _build_shard_router(shard_table)
    serialized = dict(
        zip(shard_table["base"].to_pylist(), shard_table["transducer"].to_pylist())
    )
    broadcast = docs.sparkSession.sparkContext.broadcast(serialized)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_transducer = cache(
            lambda base: Transducer.from_bytes(broadcast.value[base])
        )
        for counts in _iter_key_counts(batches):
            bases = route_keys(counts["key"])
            for base in np.unique(bases[bases != ABSENT]):
                yield _map_keys_to_ordinals(
                    counts.filter(bases == base), load_transducer(base), base
                )

    return docs.mapInArrow(count_partition, _COUNTS_SCHEMA)


def _count_with_shuffle(docs: DataFrame, shards: DataFrame) -> DataFrame:
    """Co-partition key counts with their shards, sorted so that each transducer precedes its keys."""
    route_keys = _build_shard_router(shards.select("base", "first_key").toArrow())

    def count_and_route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in _iter_key_counts(batches):
            bases = route_keys(counts["key"])
            yield counts.append_column("base", pa.array(bases)).filter(bases != ABSENT)

    def lookup_ordinals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = None
        for batch in batches:
            bases, starts, sizes = np.unique(
                batch["base"], return_index=True, return_counts=True
            )
            for base, start, size in zip(bases, starts, sizes):
                rows = batch.slice(start, size)
                if serialized := rows["transducer"][0].as_py():
                    transducer = Transducer.from_bytes(serialized)
                    rows = rows[1:]
                yield _map_keys_to_ordinals(
                    rows.filter(rows["key"].is_valid()), transducer, base
                )

    keys = docs.mapInArrow(count_and_route, f"{_KEY_COUNTS_SCHEMA}, base long")
    salted_keys = keys.withColumn(
        "copy", pmod(F.hash("key", "source"), lit(_SHARD_REPLICAS))
    )
    replica_sql = f"explode(sequence(0, {_SHARD_REPLICAS - 1})) AS copy"
    replicas = shards.selectExpr("base", "transducer", replica_sql)
    combined_df = salted_keys.unionByName(
        replicas, allowMissingColumns=True
    ).repartition("base", "copy")
    sorted_df = combined_df.sortWithinPartitions("base", isnull("transducer"))
    return sorted_df.mapInArrow(lookup_ordinals, _COUNTS_SCHEMA)


def _build_shard_router(shards: pa.Table) -> Callable[[pa.Array], np.ndarray]:
    """Return a function mapping each key to its candidate shard's base by binary search on first keys."""
    sorted_shards = shards.sort_by("base")
    bases = sorted_shards["base"].to_numpy()
    first_keys = sorted_shards["first_key"].combine_chunks()

    def route_keys(keys: pa.Array) -> np.ndarray:
        if not len(bases):
            return np.full(len(keys), ABSENT)
        low = np.zeros(len(keys), np.int64)
        high = np.full(len(keys), len(bases))
        for _ in range((len(bases) - 1).bit_length()):
            middle = (low + high) // 2
            is_before = np.asarray(pc.less(keys, first_keys.take(middle)))
            low = np.where(is_before, low, middle)
            high = np.where(is_before, middle, high)
        return bases[low]

    return route_keys


def _map_keys_to_ordinals(
    counts: pa.RecordBatch, transducer: Transducer, base: int
) -> pa.RecordBatch:
    ordinals = transducer.ordinals(counts["key"])
    columns = [counts["lang"], counts["source"], ordinals + base, counts["uses"]]
    rows = pa.record_batch(columns, ["lang", "source", "ordinal", "uses"])
    return rows.filter(ordinals != ABSENT)


def _iter_key_counts(
    batches: Iterator[pa.RecordBatch], once_per_text: bool = False
) -> Iterator[pa.RecordBatch]:
    """Yield a batch of ``_KEY_COUNTS_SCHEMA`` rows for each slice of texts.

    Sorting each input batch first reduces the number of keys repeated across slices.
    """
    for batch in batches:
        remaining = batch.sort_by([("lang", "ascending"), ("source", "ascending")])
        for texts in iter_text_slices(remaining["text"]):
            rows = remaining[: len(texts)]
            remaining = remaining[len(texts) :]
            row_idx, terms, counts = _count_terms_by_group(rows, texts, once_per_text)
            if not len(terms):
                continue
            lang = rows["lang"].take(row_idx)
            term = terms.cast(pa.binary())
            key = pc.binary_join_element_wise(lang.cast(pa.binary()), term, _SEPARATOR)
            columns = [lang, rows["source"].take(row_idx), key, counts]
            yield pa.record_batch(columns, ["lang", "source", "key", "uses"])


def _count_terms_by_group(
    rows: pa.RecordBatch, texts: pa.Array, once_per_text: bool
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Count terms per (lang, source) group in a sorted slice.

    Returns parallel arrays of the group's first row index, the term and its count. A slice with a
    single text can be arbitrarily large, so it is counted in chunks.
    """
    if len(texts) == 1:
        terms, counts = count_words(texts, LETTER_BYTE_TABLE)
        return (
            np.zeros_like(counts),
            terms,
            np.ones_like(counts) if once_per_text else counts,
        )
    text_idx, term_idx, terms = split_words(texts, LETTER_BYTE_TABLE)
    num_terms = max(len(terms), 1)
    if once_per_text:
        composite_keys, _ = np.unique(
            text_idx * num_terms + term_idx, return_counts=True
        )
        text_idx, term_idx = np.divmod(composite_keys, num_terms)
    changes = [
        pc.not_equal(rows[name][1:], rows[name][:-1]) for name in ("lang", "source")
    ]
    is_group_start = np.r_[True, np.any(changes, axis=0)]
    group_start = np.flatnonzero(is_group_start)[np.cumsum(is_group_start) - 1]
    composite_keys, counts = np.unique(
        group_start[text_idx] * num_terms + term_idx, return_counts=True
    )
    row_idx, term_idx = np.divmod(composite_keys, num_terms)
    return row_idx, terms.take(term_idx), counts
