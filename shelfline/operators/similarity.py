"""Exact Jaccard similarity self-join on word sets.

Uses prefix filtering with multi-word join keys (Wang, Li and Feng, "Can we beat the prefix
filtering?", 2012). Words are sorted by ascending frequency. If two sets share ``t`` words, the first
``k`` of those lie within the first ``size - t + k`` words of each. Joining on every ``k``-word
combination from that prefix therefore misses no pair. Product names have a small vocabulary, so
three-word keys stay selective where single-word keys would not.
"""

from fractions import Fraction
from math import ceil, comb

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from shelfline.operators.skew import many_to_many_join
from shelfline.sources.scratch import materialize

# Only the most frequent words are ranked; the result is exact for any ordering of the rest.
_MAX_RANKED_WORDS = 50_000

# Maximum words per join key, and the key count per set above which fewer words per key are used.
_MAX_WORDS_PER_KEY = 4
_MAX_KEYS_PER_SET = 128


def find_similar_sets(word_sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Find all unique pairs of distinct ``words`` arrays with Jaccard similarity >= ``threshold``.

    Each array must be sorted and free of duplicates. Returns ``words_a``, ``words_b`` and
    ``similarity``.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie strictly between 0 and 1")
    sorted_df = materialize(
        _sort_words_by_frequency(word_sets_df.select("words").distinct())
    )

    # The minimum overlap is higher when the other set is known to be at least as large.
    smaller_overlap_ratio = 2 * threshold / (1 + threshold)
    size_sql = "size(words)"
    smaller_df = sorted_df.selectExpr(
        "words", f"{_words_per_key_sql(size_sql, threshold)} AS k"
    )
    candidate_sizes_sql = (
        f"sequence({_min_overlap_sql(size_sql, threshold)}, {size_sql})"
    )
    key_lengths_sql = (
        f"transform({candidate_sizes_sql}, n -> {_words_per_key_sql('n', threshold)})"
    )
    larger_df = sorted_df.selectExpr(
        "words", f"explode(array_distinct({key_lengths_sql})) AS k"
    )

    overlap_sql = "size(array_intersect(words_a, words_b))"
    total_size_sql = "(size(words_a) + size(words_b))"
    numerator, denominator = threshold.as_integer_ratio()
    pair_order_sql = "struct(size(words_a), words_a) < struct(size(words_b), words_b)"
    # Force a sort-merge join: Spark's size estimate ignores the key explosion and could broadcast.
    larger_keys_df = _explode_prefix_keys(larger_df, threshold, "words_b").hint("merge")
    return (
        many_to_many_join(
            _explode_prefix_keys(smaller_df, smaller_overlap_ratio, "words_a"),
            larger_keys_df,
            ["key"],
        )
        .filter(
            f"{pair_order_sql} AND {numerator + denominator} * {overlap_sql} >= {numerator} * {total_size_sql}"
        )
        .drop("key")
        .distinct()
        .selectExpr(
            "sort_array(words_a) AS words_a",
            "sort_array(words_b) AS words_b",
            f"{overlap_sql} / ({total_size_sql} - {overlap_sql}) AS similarity",
        )
    )


def _sort_words_by_frequency(word_sets_df: DataFrame) -> DataFrame:
    words_df = word_sets_df.selectExpr("words", "explode(words) AS word")
    top_words_df = (
        words_df.groupBy("word")
        .count()
        .orderBy(desc("count"), "word")
        .limit(_MAX_RANKED_WORDS)
    )
    return (
        words_df.join(broadcast(top_words_df), "word", "left")
        .groupBy("words")
        .agg(expr("sort_array(collect_list(struct(count, word))).word AS ordered"))
        .selectExpr("ordered AS words")
    )


def _min_overlap_sql(size_sql: str, overlap_ratio: Fraction) -> str:
    """Return SQL for ``ceil(size * overlap_ratio)`` using integer arithmetic."""
    numerator, denominator = overlap_ratio.as_integer_ratio()
    return f"int(({size_sql} * {numerator}L + {denominator - 1}) div {denominator})"


def _words_per_key_sql(size_sql: str, threshold: Fraction) -> str:
    """Return SQL for the number of words per join key, given the size of a pair's smaller set."""
    cases, max_size = [], 0
    for num_words in range(_MAX_WORDS_PER_KEY, 1, -1):
        while (
            comb(max_size + 1 - ceil((max_size + 1) * threshold) + num_words, num_words)
            <= _MAX_KEYS_PER_SET
        ):
            max_size += 1
        cases.append(f"WHEN {size_sql} <= {max_size} THEN {num_words}")
    return f"least({_min_overlap_sql(size_sql, threshold)}, CASE {' '.join(cases)} ELSE 1 END)"


def _explode_prefix_keys(
    word_sets_df: DataFrame, overlap_ratio: Fraction, output_column: str
) -> DataFrame:
    """Explode each set into one row per ``k``-word prefix combination, hashed to a join ``key``."""
    slack_sql = f"size(words) - {_min_overlap_sql('size(words)', overlap_ratio)}"
    combinations_df = word_sets_df.selectExpr(
        "words", "k", f"{slack_sql} AS spare", "-1 AS last", "0L AS key"
    )
    for i in range(_MAX_WORDS_PER_KEY):
        positions_sql = f"if({i} < k, sequence(last + 1, spare + {i}), array(last))"
        combinations_df = combinations_df.selectExpr(
            "*", f"explode({positions_sql}) AS next"
        ).selectExpr(
            "words", "k", "spare", "next AS last", "xxhash64(key, words[next]) AS key"
        )
    return combinations_df.selectExpr(f"words AS {output_column}", "key")
