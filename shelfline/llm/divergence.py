"""Audit how term distributions diverge between the sources of each language, and on which terms.

For every source, and every language as a whole, each vocabulary term gets a smoothed relative
frequency in parts per billion:
``1 + floor(10^9 * (term count + smoothing) / (total count + smoothing * vocabulary size))``.
All arithmetic uses integers wide enough for any corpus, so results are exact and deterministic.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from shelfline.llm.term_vocabulary import (
    BROADCAST_BYTES,
    SHARD_BYTES,
    select_audit_columns,
    build_vocabulary,
    count_ordinals,
)
from shelfline.operators.picks import top_per_key
from shelfline.sources.scratch import materialize

_GROUP_KEYS = ["lang", "source"]
_BILLION = 10**9


def audit_sources(
    docs: DataFrame,
    min_documents: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
    *,
    tile: tuple[int, int] = (64, 4096),
    shard_bytes: int = SHARD_BYTES,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Compute pairwise source distances and each source's most overrepresented terms.

    Reads text, lang and source, and returns lang, source, ``part``, ``item``, ``value`` and
    ``rank``. A language's vocabulary is the terms found in at least ``min_documents`` of its rows.
    Where ``part`` is ``pair``, the items are all other sources in the language, and the value is
    the L1 distance between the two sources' frequencies over the vocabulary. Where it is ``term``,
    the items are the ``top_terms`` terms whose frequency in the source most exceeds that in the
    language. Ranks start at 1 in descending value order, with ties broken by the item's UTF-8 bytes.

    A null text, language or source is treated as an empty string, and duplicate rows are counted
    each time. Sources without terms are still included, and all distances are 0 in a language with
    an empty vocabulary. Other columns are ignored. Sources are compared in tiles of size ``tile``,
    given as (sources, terms). ``tile``, ``shard_bytes`` and ``broadcast_bytes`` bound memory use
    and never affect the result.
    """
    if smoothing < 1:
        raise ValueError(
            "smoothing must be at least 1, or a source without terms has no shares"
        )

    def smoothed_freq(term_count: Column, total_col: str) -> Column:
        numerator = (term_count + smoothing).cast("decimal(20,0)") * _BILLION
        denominator = greatest(col(total_col) + smoothing * col("terms"), lit(1))
        return 1 + call_function("div", numerator, denominator)

    vocabulary = build_vocabulary(docs, min_documents, shard_bytes)
    counts = count_ordinals(docs, vocabulary, broadcast_bytes)
    profiles = _build_source_profiles(
        select_audit_columns(docs), vocabulary.terms, counts, tile[1]
    )
    pairs = _compute_pairwise_distances(profiles, smoothed_freq, tile[0])
    terms = _top_overrepresented_terms(profiles, smoothed_freq, top_terms).join(
        vocabulary.terms, ["lang", "ordinal"]
    )
    return pairs.selectExpr(
        *_GROUP_KEYS, "'pair' AS part", "item", "value", "rank"
    ).union(terms.selectExpr(*_GROUP_KEYS, "'term'", "term", "value", "place"))


def _build_source_profiles(
    docs: DataFrame, terms: DataFrame, counts: DataFrame, block_size: int
) -> DataFrame:
    """Return one row per source and block of its language's term ordinals, including unused blocks.

    ``used`` lists the source's term counts for the ``width`` ordinals beginning at ``start``.
    Joining by block spreads even the largest source evenly across tasks and needs no broadcast.
    """
    blocks = counts.groupBy(
        *_GROUP_KEYS, expr(f"ordinal div {block_size} AS block")
    ).agg(
        collect_list(struct("ordinal", "uses")).alias("used"),
        F.sum("uses").alias("uses"),
    )
    blocks = materialize(blocks, as_table=True)
    source_counts = docs.selectExpr(*_GROUP_KEYS, "0L AS uses").union(
        blocks.select(*_GROUP_KEYS, "uses")
    )
    ordinal_ranges = terms.groupBy("lang").agg(
        F.min("ordinal").alias("first"), count("*").alias("terms")
    )
    lang_window = Window.partitionBy("lang")
    source_stats = (
        source_counts.groupBy(*_GROUP_KEYS)
        .agg(F.sum("uses").alias("source_uses"))
        .join(ordinal_ranges, "lang", "left")
        .fillna(0)
        .withColumn("language_uses", F.sum("source_uses").over(lang_window))
        .withColumn("sources", count("*").over(lang_window))
    )
    last_ordinal = "first + greatest(terms, 1) - 1"
    blocks_expr = f"explode(sequence(first div {block_size}, ({last_ordinal}) div {block_size})) AS block"
    return (
        materialize(source_stats, as_table=True)
        .selectExpr("*", blocks_expr)
        .join(blocks.drop("uses"), [*_GROUP_KEYS, "block"], "left")
        .withColumn("start", expr(f"greatest(first, block * {block_size})"))
        .withColumn(
            "width", expr(f"least(first + terms, (block + 1) * {block_size}) - start")
        )
    )


def _top_overrepresented_terms(
    profiles: DataFrame, freq_fn: Callable, limit: int
) -> DataFrame:
    term_counts = profiles.select(
        *_GROUP_KEYS, "terms", "source_uses", "language_uses", inline("used")
    )
    lang_term_count = F.sum("uses").over(Window.partitionBy("ordinal"))
    excess_freq = freq_fn(col("uses"), "source_uses") - freq_fn(
        lang_term_count, "language_uses"
    )
    overrepresented = term_counts.select(
        *_GROUP_KEYS, "ordinal", excess_freq.alias("value")
    ).filter("value > 0")
    return top_per_key(overrepresented, _GROUP_KEYS, [desc("value"), "ordinal"], limit)


def _compute_pairwise_distances(
    profiles: DataFrame, freq_fn: Callable, sources_per_band: int
) -> DataFrame:
    """Compute and rank the L1 distances between the sources of each language.

    Sources are hashed into bands, and each tile holds two bands' frequencies for one block of terms.
    """
    num_bands = ceil(col("sources") / sources_per_band)
    banded_df = profiles.select(
        *_GROUP_KEYS,
        "block",
        "width",
        freq_fn(lit(0), "source_uses").alias("unused_share"),
        transform("used", lambda term: term["ordinal"] - col("start")).alias("places"),
        transform("used", lambda term: freq_fn(term["uses"], "source_uses")).alias(
            "shares"
        ),
        pmod(xxhash64("source"), num_bands).alias("band"),
        explode(sequence(lit(0).cast("long"), num_bands - 1)).alias("other_band"),
    )
    tiled_df = banded_df.withColumn("bands", sort_array(array("band", "other_band")))
    partial_distances = tiled_df.groupBy("lang", "block", "bands").applyInArrow(
        _compute_tile_distances, "lang string, source string, item string, value long"
    )
    rank_window = Window.partitionBy(*_GROUP_KEYS).orderBy(desc("value"), "item")
    distances = partial_distances.groupBy(*_GROUP_KEYS, "item").agg(
        F.sum("value").alias("value")
    )
    return distances.withColumn("rank", row_number().over(rank_window))


def _compute_tile_distances(tile: pa.Table) -> pa.Table:
    freqs = np.repeat(
        tile["unused_share"].to_numpy()[:, None], tile["width"][0].as_py(), axis=1
    )
    term_offsets = tile["places"].combine_chunks()
    cell_indices = np.asarray(pc.list_parent_indices(term_offsets)), np.asarray(
        pc.list_flatten(term_offsets)
    )
    freqs[cell_indices] = np.asarray(pc.list_flatten(tile["shares"]))

    pair_mask = tile["other_band"].to_numpy()[:, None] == tile["band"].to_numpy()
    np.fill_diagonal(pair_mask, False)
    distances = [
        np.abs(freqs[row_mask] - row).sum(axis=1)
        for row, row_mask in zip(freqs, pair_mask)
    ]
    source_indices, item_indices = np.nonzero(pair_mask)
    columns = [
        tile["lang"].take(source_indices),
        *map(tile["source"].take, (source_indices, item_indices)),
    ]
    return pa.table(
        [*columns, np.concatenate(distances)], ["lang", "source", "item", "value"]
    )
