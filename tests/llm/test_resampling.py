"""Importance resampling matches a reference implementation for any head vocabulary."""

import hashlib
import random
import re
import zlib
from collections import Counter
from math import floor, log

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from shelfline.llm.checksums import extend_crc32
from shelfline.llm.head_vocabulary import HeadVocabulary, fit_head_vocabulary
from shelfline.llm.queries import importance_draw
from shelfline.llm.resampling import (
    ImportanceModel,
    sample_documents,
    fit_importance_model,
    resample,
)
from tests.expected import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import read_rows

TEXTS = st.lists(
    st.text("abAB1 _é😀\0\n", max_size=12) | st.just("long" * 20), min_size=1
)


def reference_features(text: str | None) -> list[bytes]:
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    return words + [b" ".join(bigram) for bigram in zip(words, words[1:])]


def reference_buckets(text: str | None) -> list[int]:
    return [zlib.crc32(feature) % 10_000 for feature in reference_features(text)]


def reference_sample(docs: list[tuple], targets: list[str | None]) -> list[tuple]:
    source_counts = Counter(
        bucket for _, text in docs for bucket in reference_buckets(text)
    )
    target_counts = Counter(
        bucket for text in targets for bucket in reference_buckets(text)
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = [
        floor(
            1000
            * log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in range(10_000)
    ]
    rows = []
    for doc_id, text in docs:
        buckets = reference_buckets(text)
        weight = sum(log_ratios[bucket] for bucket in buckets) // max(len(buckets), 1)
        seeded_id = f"7:{'' if doc_id is None else doc_id}"
        id_hash = int(hashlib.sha256(seeded_id.encode()).hexdigest()[:8], 16)
        score = weight + floor(-1000 * log(-log((id_hash + 0.5) / 2**32)))
        rows.append([doc_id, len(buckets), weight, score, None])
    eligible = [row for row in rows if row[1] >= 39]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(eligible[: len(eligible) // 4], 1):
        row[4] = rank
    return rows


@pytest.fixture(scope="module")
def corpus() -> tuple[list[tuple], list[str | None]]:
    """Synthetic documents from two vocabularies, and target texts that share that of ids 100-114."""
    rng = random.Random(1)
    docs = [
        (n, generate_text(rng, "ka Lo mi é", rng.randint(15, 60))) for n in range(60)
    ]
    docs += [(100 + n, generate_text(rng, "zu 7 ri", 40)) for n in range(15)]
    docs += [
        *enumerate(EDGE_CASE_TEXTS, 200),
        (None, docs[0][1]),
        (-3, "ka lo " * 500_000),
    ]
    docs += [docs[60]] * 3
    return docs, [None, "", *(generate_text(rng, "zu 7 ri", 200) for _ in range(20))]


@settings(deadline=None)
@given(st.lists(st.tuples(st.binary(max_size=9), st.binary(max_size=60))))
def test_extend_crc32_resumes_from_any_state(parts):
    states = np.array([zlib.crc32(prefix) for prefix, _ in parts], np.uint32)
    suffixes = pa.array([suffix for _, suffix in parts], pa.binary())
    extended = extend_crc32(states, suffixes, np.arange(len(parts)))
    assert extended.tolist() == [
        zlib.crc32(prefix + suffix) for prefix, suffix in parts
    ]


@settings(deadline=None)
@given(TEXTS, st.randoms())
def test_buckets_are_independent_of_head_vocabulary(texts, rng):
    features = sorted(
        {feature for text in texts for feature in reference_features(text)}
    )
    head = HeadVocabulary.of(
        rng.sample(features, rng.randint(0, len(features))), 10_000
    )
    actual = head.features(pa.array(["passed over", *texts])[1:])
    for index, text in enumerate(texts):
        assert sorted(actual.bucket[actual.text == index]) == sorted(
            reference_buckets(text)
        )


def test_head_vocabulary_contains_most_frequent_features(spark):
    docs = documents(
        spark, [(n, f"To be or not to be, rare{n} {'x' * 40}") for n in range(30)]
    )
    head = fit_head_vocabulary(docs, 10_000, size=3)
    assert head.words.to_pylist() == [b"be", b"to"]
    assert head.pair_buckets.tolist() == [zlib.crc32(b"to be") % 10_000]


def test_sampling_matches_reference_on_edge_cases(spark, corpus, as_if_large):
    rows, targets = corpus
    docs = with_conflicting_columns(documents(spark, rows))
    model = fit_importance_model(docs, documents(spark, enumerate(targets)))
    assert_same_rows(
        sample_documents(docs, model).collect(), reference_sample(rows, targets)
    )


def test_resample_preserves_columns_and_favours_target_distribution(spark, corpus):
    rows, targets = corpus
    docs = with_conflicting_columns(documents(spark, rows[:75]))
    sampled_df = resample(docs, documents(spark, enumerate(targets)))
    assert sampled_df.columns == docs.columns
    ids = [row.doc_id for row in sampled_df.collect()]
    assert sorted(ids) == [
        row[0] for row in reference_sample(rows[:75], targets) if row[4]
    ]
    assert sum(doc_id >= 100 for doc_id in ids) > len(ids) / 2


@pytest.mark.parametrize("known", [0, 40])
def test_loaded_model_supports_incremental_update_and_new_target(
    spark, corpus, out_dir, known
):
    rows, targets = corpus[0][:75], corpus[1]
    initial_df = documents(spark, rows[:known])
    saved = fit_importance_model(initial_df, initial_df)
    saved.save(spark, out_dir)
    loaded = ImportanceModel.load(spark, out_dir)
    assert (
        loaded.head.words == saved.head.words and loaded.head.pairs == saved.head.pairs
    )

    updated = loaded.extended_by(documents(spark, rows[known:]))
    sampled_df = resample(
        documents(spark, rows), updated.aimed_at(documents(spark, enumerate(targets)))
    )
    expected = [row[0] for row in reference_sample(rows, targets) if row[4]]
    assert sorted(row.doc_id for row in sampled_df.collect()) == expected


def test_heavily_duplicated_row_is_ranked_across_partitions(spark, as_if_large):
    docs = spark.range(4000).selectExpr("5L AS doc_id", "repeat('a ', 20) AS text")
    sampled_df = sample_documents(docs, fit_importance_model(docs, docs))
    assert sorted(row["rank"] for row in sampled_df.dropna().collect()) == list(
        range(1, 1001)
    )
    assert sampled_df.select(spark_partition_id()).distinct().count() > 4


def test_handles_empty_source_or_target(spark, corpus):
    rows = corpus[0][:20]
    empty_df = documents(spark, [])
    docs = documents(spark, rows)
    sampled_df = sample_documents(docs, fit_importance_model(docs, empty_df))
    assert_same_rows(sampled_df.collect(), reference_sample(rows, []))
    assert sample_documents(empty_df, fit_importance_model(empty_df, docs)).isEmpty()


def test_query_matches_reference(spark, sample_dir):
    docs = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    targets = [row["text"] for row in read_rows(sample_dir, "benchmark")]
    sampled_df = importance_draw(spark, sample_dir)
    assert {dtype for _, dtype in sampled_df.dtypes} == {"bigint"}
    assert_same_rows(sampled_df.collect(), reference_sample(docs, targets))
