import random
import struct
from collections import Counter
from itertools import accumulate

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, spark_partition_id

from shelfline.llm.columns import number_duplicates
from shelfline.llm.mixing import mix_sources
from shelfline.llm.queries import source_mix
from tests.llm.corpus import documents, with_conflicting_columns
from tests.tables import read_rows, values


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    """Compute per-source targets by repeatedly redistributing the excess from capped sources."""
    capped = {}
    while True:
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        scale = (budget - sum(capped.values())) / (sum(uncapped.values()) or 1)
        over_cap = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if scale * uncapped[s] > max_epochs * sizes[s]
        }
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= over_cap


def make_skewed_rows(count: int = 900) -> list[tuple]:
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "a", "B", "é", "tiny", None], [40, 20, 10, 20, 1, 9], k=count
    )
    return [
        (n, "w w\t" * rng.randint(0, 20), None, name) for n, name in enumerate(sources)
    ]


def assert_standard_mix(accounts_df, texts: dict, sources: dict):
    rows = accounts_df.collect()
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        assert row.size == len((texts[row.doc_id] or "").encode().split())
        assert row.taken in (0, row.size, 2 * row.size)
        sizes[sources[row.doc_id]] += row.size
        sampled_sizes[sources[row.doc_id]] += row.taken
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[index % 3] for index, name in enumerate(names)}
    targets = reference_targets(sizes, weights, 1.5 * sizes.total(), 2)
    max_doc_size = max(row.size for row in rows)
    assert (
        len(rows) == len(texts)
        and 0 <= 1.5 * sizes.total() - sampled_sizes.total() < max_doc_size
    )
    for row in rows:
        source = sources[row.doc_id]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert abs(sampled_sizes[source] - row.target) <= max_doc_size


def test_sampled_sizes_approximate_capped_targets(spark, as_if_large):
    rows = make_skewed_rows()
    mix = mix_sources(
        with_conflicting_columns(documents(spark, rows)), (3, 1, 2), 1.5, 2
    )
    assert_standard_mix(
        mix.accounts(), {r[0]: r[1] for r in rows}, {r[0]: r[3] for r in rows}
    )


def test_query_meets_targets_on_sample_data(spark, sample_dir):
    rows = read_rows(sample_dir, "documents")
    texts, sources = (
        {row["doc_id"]: row[name] for row in rows} for name in ("text", "source")
    )
    assert_standard_mix(source_mix(spark, sample_dir), texts, sources)


def test_every_window_of_the_mix_has_target_proportions(spark, as_if_large):
    rows = [(n, "one two", None, "abc"[n % 3]) for n in range(900)]
    mix = mix_sources(
        documents(spark, rows), {"a": 3, "b": 1}, budget_share=2 / 3, max_epochs=2
    )
    stream = values(mix.documents("position"), "position", "source", "doc_id")
    assert [position for position, *_ in stream] == list(range(600))
    for start in range(0, 600, 40):
        assert (
            abs(sum(source == "a" for _, source, _ in stream[start : start + 40]) - 30)
            <= 1
        )
    first_epoch = [doc_id for _, source, doc_id in stream if source == "a"][:300]
    assert sorted(first_epoch) == list(range(0, 900, 3)) != first_epoch


def test_sampling_depends_on_seed_but_not_partitioning(spark, settings):
    def get_copy_counts(docs, seed):
        return values(
            mix_sources(docs, [1], 0.5, seed=seed).accounts(), "doc_id", "copies"
        )

    docs = documents(spark, make_skewed_rows(200))
    baseline = get_copy_counts(docs, seed=0)
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "5"}
    )
    assert (
        get_copy_counts(docs.repartition(7), seed=0)
        == baseline
        != get_copy_counts(docs, seed=1)
    )


def test_handles_edge_case_rows(spark):
    rows = [(1, "a b", None, "s")] * 2 + [(None, "c", None, None), (2, None, None, "s")]
    rows += [(3, "", None, "wordless"), (4, "long " * 200_000, None, "s")]
    docs = with_conflicting_columns(documents(spark, rows))
    mix = mix_sources(docs, [1], budget_share=5, max_epochs=2)
    expected = [(None, 2), (1, 4), (1, 4), (2, 0), (3, 0), (4, 400_000)]
    assert values(mix.accounts(), "doc_id", "taken") == expected
    assert mix.documents().columns == docs.columns
    assert values(mix.documents(), "doc_id") == [None, None, 1, 1, 1, 1, 2, 2, 4, 4]


def test_heavily_duplicated_row_is_sampled_only_up_to_target(spark):
    duplicates_df = spark.range(70_000).selectExpr(
        "1L AS doc_id", "'w' AS text", "'s' AS source"
    )
    mix = mix_sources(duplicates_df, [1], budget_share=0.5)
    assert values(mix.accounts().groupBy("taken").count(), "count") == [35_000, 35_000]
    assert mix.documents().count() == 35_000


def test_duplicate_numbering_is_spread_across_partitions(spark):
    numbered_df = number_duplicates(spark.range(200_000).selectExpr("1 AS id"))
    assert numbered_df.select(count_distinct("copy"), F.max("copy")).first() == (
        200_000,
        199_999,
    )
    assert (
        max(values(numbered_df.groupBy(spark_partition_id()).count(), "count"))
        < 100_000
    )


def test_rows_differing_in_any_column_are_not_merged(spark):
    rows = [(1, "a", "s", url, {"k": 1}) for url in ("u1", "u2", "u2", None)]
    schema = (
        "doc_id long, text string, source string, url string, notes map<string, int>"
    )
    mix = mix_sources(spark.createDataFrame(rows, schema), [1])
    assert values(mix.documents(), "url") == [None, "u1", "u2", "u2"]


def test_order_and_budget_cutoff_match_reference_fair_queue(spark):
    mix = mix_sources(documents(spark, make_skewed_rows(200)), (3, 1, 2), 1.5, 2)
    entries = mix.entries.select("entry.*", "source", "size", "target").collect()

    def hash_entry(row, epoch: int) -> int:
        state = 42
        for format_char, value in zip("iiqqq", (0, epoch, row.doc_id, row.content, 0)):
            state = xxhash.xxh64_intdigest(struct.pack(f"<{format_char}", value), state)
        return state - (state >> 63 << 64)

    queued_sizes, queue = Counter(), []
    for _, entry_hash, row in sorted(
        (n, hash_entry(row, n), row) for n in range(2) for row in entries
    ):
        queued_sizes[row.source] += row.size
        queue.append((queued_sizes[row.source] / row.target, entry_hash, row))
    ordered_rows = [row for *_, row in sorted(queue)]
    running_totals = accumulate(row.size for row in ordered_rows)
    budget = 1.5 * queued_sizes.total() / 2
    expected_ids = [
        row.doc_id
        for row, total in zip(ordered_rows, running_totals)
        if total <= budget
    ]
    assert values(mix.documents("position"), "position", "doc_id") == list(
        enumerate(expected_ids)
    )


def test_handles_empty_input_and_rejects_fractional_weights(spark):
    assert mix_sources(documents(spark, []), {None: 1}).accounts().count() == 0
    with pytest.raises(ValueError, match="whole numbers"):
        mix_sources(documents(spark, []), [0.5])
