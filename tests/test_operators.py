"""Check the generic operators against brute-force results, with a third of rows on one hot key."""

import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from shelfline.operators.graphs import find_connected_components, find_shortest_paths
from shelfline.operators.intervals import lookup_as_of
from shelfline.operators.lookups import lookup_brand_key
from shelfline.operators.mart import upsert
from shelfline.operators.quantiles import compute_medians
from shelfline.operators.schemas import (
    to_record_map,
    enforce_types,
    collect_record_keys,
    union_sources,
    flatten_record,
)
from shelfline.operators.sequences import number_rows, scan_groups
from shelfline.operators.similarity import find_similar_sets
from shelfline.operators.skew import (
    MAX_GROUP_ROWS_SETTING,
    many_to_many_join,
    salted_join,
)
from shelfline.schema import TABLE_SCHEMAS
from tests.expected import assert_same_rows
from tests.tables import values


@pytest.fixture
def skewed(spark):
    rng = random.Random(3)
    keys = [rng.choice(["hot", None, f"k{rng.randrange(40)}"]) for _ in range(600)]
    rows = [
        (key, pos, rng.choice([None] * 60 + [1, 2, 7])) for pos, key in enumerate(keys)
    ]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "key string, at int, value int")


def test_row_numbers_are_consecutive_across_partitions(skewed, as_if_large):
    numbered_df = number_rows(skewed, [desc("at")], "number", after=10)
    assert values(numbered_df, "at", "number") == [
        (pos, 610 - pos) for pos in range(600)
    ]


@pytest.mark.parametrize("hot", [{}, None], ids=["whole groups", "slices"])
def test_scan_groups_computes_previous_value_running_sum_and_total(
    skewed, as_if_large, hot
):
    expected, groups = [], defaultdict(list)
    for key, pos, value in sorted(skewed.collect(), key=lambda row: -row.at):
        groups[key].append((pos, value))
    for key, rows in groups.items():
        seen_values = [None]
        for pos, value in rows:
            previous = seen_values[-1]
            total = sum(value or 0 for _, value in rows)
            seen_values += [value] if value else []
            expected.append((key, pos, value, previous, sum(seen_values[1:]), total))

    columns = {kind: {kind: col("value")} for kind in ("previous", "running", "total")}
    result_df = scan_groups(skewed, ["key"], [desc("at")], hot=hot, **columns)
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, as_if_large, how):
    lookup_df = (
        skewed.filter("key < 'k3'").selectExpr("key", "at % 2 AS parity").distinct()
    )
    expected_df = skewed.join(lookup_df, "key", how)
    assert_same_rows(
        salted_join(skewed, lookup_df, ["key"], how).collect(), expected_df.collect()
    )


def test_salted_join_spreads_hot_key_across_partitions(skewed, as_if_large):
    joined_df = salted_join(skewed, skewed.groupBy("key").count(), ["key"])
    assert max(values(joined_df.groupBy(spark_partition_id()).count(), "count")) < 100


def test_many_to_many_join_spreads_fan_out_across_partitions(skewed, settings):
    settings({MAX_GROUP_ROWS_SETTING: "1000"})
    left_df, right_df = (skewed.selectExpr("key", f"at AS {side}") for side in "ab")
    joined_df = many_to_many_join(left_df, right_df, ["key"])
    assert_same_rows(joined_df.collect(), left_df.join(right_df, "key").collect())
    partition_counts = values(joined_df.groupBy(spark_partition_id()).count(), "count")
    assert max(partition_counts) < sum(partition_counts) / 3


def test_enforce_types_casts_column_only_if_all_values_are_valid(spark):
    df = spark.createDataFrame(
        [("1", "1", "ab"), (None, "x", "abc")], ["a.b", "mixed", "text"]
    )
    types = {"a.b": "int", "mixed": "int", "text": "varchar(2)", "absent": "date"}
    typed_df, invalid_counts = enforce_types(df, types)
    assert invalid_counts == {"a.b": 0, "mixed": 1, "text": 1}
    assert typed_df.collect() == [(1, "1", "ab"), (None, "x", "abc")]


def test_exact_medians(skewed, as_if_large):
    groups = defaultdict(list)
    for key, pos, _ in skewed.collect():
        groups[key].append(pos // 7)
    medians_df = compute_medians(
        skewed.selectExpr("key", "at div 7 AS at"), ["key"], "at"
    )
    expected = [
        (key, float(statistics.median(vals)), len(vals)) for key, vals in groups.items()
    ]
    assert_same_rows(medians_df.collect(), expected)


@pytest.mark.parametrize("short_history", [0, 5, 1000])
def test_as_of_lookup_handles_overlaps_and_gaps(spark, short_history):
    rng = random.Random(5)
    origin = datetime(1969, 12, 30)
    times = sorted(origin + timedelta(microseconds=int(3**n)) for n in range(34))
    keys = ["hot"] * 10 + list("abcdefghijklmnopqrst")
    versions = []
    for version_id in range(150):
        start = rng.randrange(30)
        end = None if rng.random() < 0.03 else times[start + rng.randrange(-1, 5)]
        versions.append((rng.choice(keys), times[start], end, version_id))
    lookups = list(
        product(keys, times + [time - timedelta(microseconds=1) for time in times])
    )

    expected = {}
    for key, start, end, version_id in sorted(versions, key=lambda v: (v[1], v[3])):
        for lookup in lookups:
            if lookup[0] == key and start <= lookup[1] < (end or datetime.max):
                expected[lookup] = version_id

    schema = (
        "key string, effective_start timestamp_ntz, effective_end timestamp_ntz, id int"
    )
    result_df = lookup_as_of(
        spark.createDataFrame(
            [*lookups, ("hot", None)], "key string, at timestamp_ntz"
        ),
        spark.createDataFrame(versions, schema),
        *("key", "at", ["id"], short_history),
    )
    assert {(row.key, row.at): row.id for row in result_df.collect()} == expected


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, 1001 + n) for n in range(200)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (2002, 2002)]
    components = defaultdict(set)
    edges_df = spark.createDataFrame(chain + star + cycle, "a int, b int")
    for node, component_id in find_connected_components(edges_df).collect():
        components[component_id].add(node)
    expected = [set(range(301)), set(range(1000, 1201)), {2000, 2001, 2002}]
    assert sorted(components.values(), key=min) == expected


def test_shortest_paths_handle_cycles_and_do_not_cross_graphs(spark):
    edges = [("ring", n, (n + 1) % 21) for n in range(21)] + [
        ("other", 0, 10),
        ("other", 3, 3),
    ]
    paths_df = find_shortest_paths(
        spark.createDataFrame(edges, ["g", "upstream", "downstream"]), "g"
    )
    expected = [
        ("ring", a, b, (b - a) % 21) for a in range(21) for b in range(21) if a != b
    ]
    assert_same_rows(paths_df.collect(), [*expected, ("other", 0, 10, 1)])


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(1, 2)])
def test_find_similar_sets_matches_brute_force_jaccard(spark, threshold):
    rng, word_sets = random.Random(9), set()
    for size in [*range(1, 16), 20, 24, 30, 50, 55, 120] * 2:
        words = [f"w{n}" for n in range(size + size // 3 + 2)]
        for _ in range(12):
            sample_size = rng.randint(max(1, size * 2 // 3), size)
            word_sets.add(
                frozenset(rng.sample(words[: rng.choice([size, None])], sample_size))
            )
    expected = {
        frozenset((a, b)): len(a & b) / len(a | b)
        for a, b in combinations(word_sets, 2)
        if Fraction(len(a & b), len(a | b)) >= threshold
    }
    df = spark.createDataFrame(
        [(sorted(words),) for words in word_sets], "words array<string>"
    )
    actual = find_similar_sets(df, threshold).collect()
    assert len(actual) == len(expected) > 500
    assert {
        frozenset((frozenset(a), frozenset(b))): score for a, b, score in actual
    } == expected


def test_upsert_overwrites_with_nulls(spark):
    target_df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, value string")
    source_df = spark.createDataFrame([(2, None), (3, "c")], "id int, value string")
    expected = [(1, "a", "kept"), (2, None, "updated"), (3, "c", "inserted")]
    assert_same_rows(upsert(target_df, source_df, ["id"]).collect(), expected)


def test_upsert_keeps_last_source_row_per_key(spark):
    target_df = spark.createDataFrame([(1, "a")], "id int, value string")
    source_df = spark.createDataFrame(
        [(1, "z"), (2, "y"), (1, "b"), (2, "c")], target_df.schema
    )
    assert values(upsert(target_df, source_df, ["id"]), "id", "value") == [
        (1, "b"),
        (2, "c"),
    ]
    assert values(upsert(target_df, source_df, ["id"], ["value"]), "id", "value") == [
        (1, "z"),
        (2, "y"),
    ]


def test_brand_lookup_respects_collation(spark):
    products_df = spark.createDataFrame([("Oppo",), ("Sóny",), (None,)], "brand string")
    brands_df = spark.createDataFrame(
        [(4, "OPPO"), (7, "Oppo"), (9, "Sony")], TABLE_SCHEMAS["dim_brand"]
    )
    assert values(lookup_brand_key(products_df, brands_df), "brand_key") == [0, 0, 7]
    assert values(
        lookup_brand_key(products_df, brands_df, "UNICODE_CI_AI"), "brand_key"
    ) == [0, 4, 9]


def test_flatten_record_round_trips_keys_with_case_collisions_and_special_characters(
    spark,
):
    record = {
        key: f"<{key}>" for key in ("", "ID", "id", "RAM", "ram", "ram~2", "a.b", "a`b")
    }
    records_df = spark.createDataFrame(
        [(1, record)], "id int, record map<string,string>"
    )
    flattened_df = flatten_record(records_df, collect_record_keys(records_df))
    assert len(flattened_df.columns) == 9
    assert flattened_df.select("id", to_record_map(flattened_df)).first() == (1, record)


def test_union_matches_columns_by_name_and_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x")], ["n", "s"])
    b = spark.createDataFrame([("y",)], ["s"])
    assert values(union_sources(a, b, a), "n", "s") == [(None, "y"), (1, "x"), (1, "x")]
