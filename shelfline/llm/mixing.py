"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
the cumulative size of its queue up to and including it, divided by its source's target. Sorting by
finish time interleaves the sources in their target proportions, and the mix is cut at the budget.

Null is treated as a separate source, and a null text has size 0. A source with zero weight or zero
size contributes nothing. Rows with the same id, source and text, including null ids, are queued
independently. Documents are never split, regardless of length. Ties are broken by a seeded hash.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    create_map,
    explode,
    isnull,
    least,
    lit,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from shelfline.functions.text import quoted
from shelfline.llm.columns import long_array, number_duplicates, word_count
from shelfline.llm.prefix_sums import with_prefix_sums
from shelfline.operators.layout import broadcast_if_within
from shelfline.operators.picks import first_per_key
from shelfline.operators.skew import find_hot_keys, salted_join
from shelfline.sources.scratch import materialize

Weights = Mapping[str | None, int] | Sequence[int]


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``schedule`` has one row for each time a document is sampled."""

    docs: DataFrame
    entries: DataFrame
    schedule: DataFrame

    def documents(self, position_col: str | None = None) -> DataFrame:
        """Return each input row once per time sampled, with its mix order in ``position_col`` if set.

        Texts are shuffled once. Only rows with exact duplicates are deduplicated before the join.
        """
        keyed_df = self.docs.select(
            _row_key(self.docs).alias("entry"), struct("*").alias("row")
        )
        dup_keys_df = self.entries.filter("copy = 1").select("entry")
        hot_keys = {}
        if num_dup_keys := dup_keys_df.count():
            dup_keys_df = broadcast_if_within(dup_keys_df, num_dup_keys)
            hot_keys = find_hot_keys(self.entries, ["entry"])
            deduped_df = first_per_key(
                keyed_df.join(dup_keys_df, "entry", "left_semi"),
                ["entry"],
                ["row.source"],
            )
            keyed_df = keyed_df.join(dup_keys_df, "entry", "left_anti").union(
                deduped_df
            )
        row = (
            col("row").withField(position_col, col("mix_position"))
            if position_col
            else col("row")
        )
        sampled_df = salted_join(self.schedule, keyed_df, ["entry"], hot=hot_keys)
        return sampled_df.select(row.alias("row")).select("row.*")

    def accounts(self) -> DataFrame:
        """Return each row's ``size``, its source's size and ``target``, and the size ``taken``."""
        sample_counts_df = self.schedule.groupBy("entry", "copy").agg(
            count("*").alias("copies")
        )
        joined_df = self.entries.join(
            sample_counts_df, ["entry", "copy"], "left"
        ).fillna(0, ["copies"])
        return joined_df.selectExpr(
            "entry.doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "source",
            "copies",
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    size_of: Callable[[str], Column] = word_count,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the size of ``docs`` (doc_id, source, text).

    ``weights`` are integers, either keyed by source name or assigned round-robin to the sources in
    code-point order, nulls last. Each target is capped at ``max_epochs`` times its source's size,
    and any shortfall is redistributed to the other sources by weight. Texts are read once and never
    shuffled, and no stage puts all sources, or all rows of one source, in a single task.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or any(
        not isinstance(weight, int) or weight < 0 for weight in weight_values
    ):
        raise ValueError("weights must be whole numbers, none of them negative")
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "the budget cannot be negative, and there must be at least one epoch"
        )

    doc_sizes_df = docs.select(
        _row_key(docs).alias("entry"),
        "source",
        zeroifnull(size_of("text")).alias("size"),
    )
    entries_df = materialize(number_duplicates(doc_sizes_df), as_table=True)
    targets_df, budget = _compute_source_targets(
        entries_df, weights, budget_share, max_epochs
    )
    entries_df = entries_df.join(
        targets_df, col("source").eqNullSafe(col("name"))
    ).drop("name")

    finish_times_df = materialize(
        _with_finish_times(entries_df, max_epochs, seed), as_table=True
    )
    cumulative_df = with_prefix_sums(
        finish_times_df,
        ["finish_time", "draw", "entry"],
        spent=col("size"),
        mix_position=lit(1),
    )
    schedule_df = cumulative_df.filter(col("spent") + col("size") <= budget)
    return MixPlan(docs, entries_df, schedule_df.drop("draw", "spent"))


def _row_key(docs: DataFrame) -> Column:
    """Build a key shared only by duplicate rows. Its ``rest`` field is not in the sampling hash."""
    other_cols = (
        col(quoted(name)) for name in docs.drop("doc_id", "source", "text").columns
    )
    other_hash = xxhash64(
        lit(0), *(expr for c in other_cols for expr in (c.isNull(), c.cast("string")))
    )
    content_hash = xxhash64(isnull("source"), "source", "text")
    key_fields = {"content": content_hash, "rest": xxhash64(other_hash, isnull("text"))}
    return struct("doc_id", *(field.alias(name) for name, field in key_fields.items()))


def _source_weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        return long_array(weights)[(col("place") % len(weights)).cast("int")]
    map_args = [
        lit(value) for item in weights.items() if item[0] is not None for value in item
    ]
    weight_by_name = try_element_at(
        create_map(*map_args).cast("map<string, long>"), col("name")
    )
    return when(isnull("name"), weights.get(None, 0)).otherwise(
        zeroifnull(weight_by_name)
    )


def _compute_source_targets(
    entries_df: DataFrame, weights: Weights, budget_share: float, max_epochs: int
) -> tuple[DataFrame, float]:
    """Return each source's ``name``, size, cumulative offset and ``target``, plus the budget.

    Uses water-filling: each target is ``min(supply, level * weight)``. Sources are exhausted in
    order of supply per unit of weight, and the level is the maximum that the remaining sources
    reach when some prefix of that order is fully consumed.
    """
    source_sizes_df = entries_df.groupBy(col("source").alias("name")).agg(
        F.sum("size").alias("source_size")
    )
    indexed_df = with_prefix_sums(
        source_sizes_df,
        [asc_nulls_last("name")],
        place=lit(1),
        size_before=col("source_size"),
    )
    sources_df = indexed_df.withColumns(
        {"weight": _source_weight(weights), "supply": col("source_size") * max_epochs}
    )
    num_sources, total_size, total_weight = sources_df.agg(
        count("*"), zeroifnull(F.sum("source_size")), zeroifnull(F.sum("weight"))
    ).first()
    budget = budget_share * total_size

    cumulative_df = with_prefix_sums(
        sources_df.filter("weight > 0"),
        [col("supply") / col("weight"), "place"],
        dry_supply=col("supply"),
        dry_weight=col("weight"),
    )
    candidate_levels = (budget - col("dry_supply")) / (total_weight - col("dry_weight"))
    level = cumulative_df.agg(F.max(candidate_levels)).first()[0] or 0.0
    target = least(col("supply").cast("double"), col("weight") * level)
    targets_df = sources_df.select(
        "name", "source_size", "size_before", target.alias("target")
    )
    return broadcast_if_within(targets_df, num_sources), budget


def _with_finish_times(entries_df: DataFrame, max_epochs: int, seed: int) -> DataFrame:
    """Compute a finish time per entry and epoch, using one prefix sum over the concatenated queues."""
    epochs_df = entries_df.withColumn(
        "epoch", explode(sequence(lit(0), lit(max_epochs - 1)))
    )
    sampling_hash = xxhash64(
        lit(seed), "epoch", "entry.doc_id", "entry.content", "copy"
    )
    hashed_df = epochs_df.withColumn("draw", sampling_hash)
    queued_df = with_prefix_sums(
        hashed_df,
        [asc_nulls_last("source"), "epoch", "draw", "entry"],
        ahead=col("size"),
    )
    cumulative_size = col("ahead") - max_epochs * col("size_before") + col("size")
    return queued_df.filter("target > 0").select(
        "entry",
        "copy",
        "epoch",
        "draw",
        "size",
        (cumulative_size / col("target")).alias("finish_time"),
    )
