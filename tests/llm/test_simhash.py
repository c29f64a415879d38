import random
import re

import numpy as np
import pytest
import xxhash

from shelfline.llm.queries import simhash_duplicates
from shelfline.llm.simhash import (
    iter_close_pairs,
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_connected_components,
    table,
    with_conflicting_columns,
)
from tests.tables import read_rows, values

RESULT_COLUMNS = ("doc_id", "fingerprint", "component_id")


def plain_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_close_pairs(fingerprints, max_distance: int = 3) -> list[list[int]]:
    bits = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(bits[:, None] ^ bits) <= max_distance, 1)
    ).tolist()


def brute_force(texts: list) -> list[tuple]:
    fingerprints = list(map(plain_simhash, texts))
    component_ids = reference_connected_components(
        range(len(texts)), find_close_pairs(fingerprints)
    )
    return [
        (n, f"{fingerprint:016x}", component_ids[n])
        for n, fingerprint in enumerate(fingerprints)
    ]


def make_clustered_fingerprints() -> np.ndarray:
    """Generate random fingerprints, a dense cluster, and a long chain with Hamming steps of 2-4."""
    rng = random.Random(4)

    def flip_bits(value: int, num_bits: int, top_bits: int = 64) -> int:
        return value ^ sum(
            1 << 63 - bit for bit in rng.sample(range(top_bits), num_bits)
        )

    fingerprints = [rng.getrandbits(64) for _ in range(600)]
    fingerprints += [
        flip_bits(fingerprints[0], rng.randint(1, 8), top_bits=30) for _ in range(600)
    ]
    for _ in range(300):
        fingerprints.append(flip_bits(fingerprints[-1], rng.choice([2, 3, 3, 3, 4])))
    return np.array(sorted(set(fingerprints)), np.uint64)


@pytest.mark.parametrize("count", [1, 32])
def test_pivot_filtering_finds_all_close_pairs(count):
    fingerprints = make_clustered_fingerprints()
    pivots = np.random.default_rng(0).integers(0, 1 << 64, count, np.uint64)
    batches = iter_close_pairs(
        fingerprints, np.array([0, len(fingerprints)]), pivots, 3
    )
    actual = sorted(
        sorted(pair) for left, right in batches for pair in zip(left, right)
    )
    assert actual == find_close_pairs(fingerprints)


@pytest.mark.parametrize(
    ("max_distance", "cell_rows"), [(3, 4096), (3, 24), (2, 50), (0, 8)]
)
def test_connected_components_are_independent_of_cell_size(
    spark, settings, max_distance, cell_rows
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    fingerprints = make_clustered_fingerprints()
    nodes = fingerprints.view(np.int64).tolist()
    edges = link_fingerprints(
        table(spark, "node long", zip(nodes)), max_distance, cell_rows
    )
    reference_edges = [
        (nodes[a], nodes[b]) for a, b in find_close_pairs(fingerprints, max_distance)
    ]
    assert reference_connected_components(
        nodes, edges.collect()
    ) == reference_connected_components(nodes, reference_edges)


def test_grouping_matches_brute_force_on_edge_cases(spark, as_if_large):
    long_text = " ".join(f"w{n * n % 9973}" for n in range(70_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "One two",
        "ONE\x0b\ttwo\n",
        "É a\xa0b c\x1cd e",
        "é a\xa0b c\x1cd e",
    ]
    texts += ["a b c d", long_text, long_text + " and a little more"]
    result_df = group_near_duplicates(
        with_conflicting_columns(documents(spark, enumerate(texts)))
    )
    assert values(result_df, *RESULT_COLUMNS) == brute_force(texts)
    assert group_near_duplicates(documents(spark, [])).count() == 0


def test_deduplication_keeps_one_row_per_group_with_duplicate_ids(spark):
    rows = [(1, "same row")] * 2 + [
        (2, "SAME row"),
        (2, "other text"),
        (None, "other text"),
    ]
    rows += [(None, "no id"), (None, "NO ID"), (5, None), (6, ""), (7, "alone")]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    expected = [
        (None, "NO ID"),
        (1, "same row"),
        (2, "other text"),
        (5, None),
        (7, "alone"),
    ]
    assert (
        deduplicated_df.columns == docs.columns
        and values(deduplicated_df, "doc_id", "text") == expected
    )


def test_query_matches_brute_force_on_sample_corpus(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"])
    expected = brute_force([row["text"] for row in rows])
    assert values(simhash_duplicates(spark, sample_dir), *RESULT_COLUMNS) == expected
