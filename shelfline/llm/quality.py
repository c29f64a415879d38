"""Quality classifier: a factorisation machine over word, structure and metadata features.

The three feature groups share one feature space, so the model learns their interactions. For
example, heavy repetition is normal in a long text but signals low quality in a short one.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    explode,
    expr,
    lit,
    make_valid_utf8,
    size,
    try_divide,
    xxhash64,
    zeroifnull,
)

from shelfline.llm.batches import iter_text_slices
from shelfline.llm.byte_words import ALPHANUMERIC_BYTE_TABLE, split_words
from shelfline.llm.checksums import crc32
from shelfline.llm.factorization import (
    FEATURES_SCHEMA,
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
    fit_factorization_machine,
)
from shelfline.llm.model_files import load_arrays, save_arrays
from shelfline.llm.text_shape import STATISTICS, compute_shape_statistics
from shelfline.operators.layout import broadcast_if_within
from shelfline.operators.picks import first_per_key
from shelfline.operators.skew import salted_join
from shelfline.sources.scratch import materialize

_WORD_BUCKETS = 1 << 15
_METADATA_BUCKETS = 1 << 10

# Each statistic is interpolated between its two nearest knots. Knots are denser near 0.
_NUM_KNOTS = 9

_KNOT_OFFSET = _WORD_BUCKETS + _METADATA_BUCKETS
NUM_FEATURES = _KNOT_OFFSET + len(STATISTICS) * _NUM_KNOTS

# Metadata features available for any text. A corpus may add its own, such as site or media type.
TEXT_METADATA = {
    "size class": "floor(log2(1 + length(text)))",
    "is ASCII": "length(text) = octet_length(text)",
    "has links": "contains(text, '://')",
    "has mail addresses": "contains(text, '@')",
}


class QualityModel(NamedTuple):
    """A fitted factorisation machine and the SQL expressions for its categorical features."""

    machine: FactorizationMachine
    metadata: Mapping[str, str]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model parameters and SQL expressions to a new directory."""
        save_arrays(
            spark,
            path,
            bias=pa.array([self.machine.bias], pa.float64()),
            table=pa.array(list(self.machine.table)),
            names=pa.array(self.metadata.keys(), pa.string()),
            sql=pa.array(self.metadata.values(), pa.string()),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a saved model. Scoring executes the stored SQL, so only load from trusted paths."""
        bias, rows, names, sql = load_arrays(
            spark, path, "bias", "table", "names", "sql"
        )
        table = np.asarray(rows.flatten()).reshape(len(rows), -1)
        if table.shape[1] != NUM_FEATURES:
            raise ValueError(
                f"the model in {path} has {table.shape[1]} features, not {NUM_FEATURES}"
            )
        metadata = dict(zip(names.to_pylist(), sql.to_pylist()))
        return cls(FactorizationMachine(bias[0].as_py(), table), metadata)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Mapping[str, str] = TEXT_METADATA,
    sample_rows: int = 20_000,
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a model on ``docs`` (doc_id, text) and ``labels`` (doc_id, quality as 0 or 1).

    The model is fitted on the full texts of at most ``sample_rows`` labelled documents, chosen by
    lowest id hash. Null ids, null labels and labels with no matching document are ignored. Multiple
    labels for an id are averaged, documents are deduplicated by id, and duplicate texts count once.
    With no training data, every text scores 0.5.
    """
    targets_df = _aggregate_targets(labels).join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_targets_df = materialize(
        targets_df.orderBy(xxhash64("doc_id"), "doc_id").limit(sample_rows),
        as_table=True,
    )
    inputs_df = docs.select(
        "doc_id", "text", _hash_metadata(metadata).alias("categories")
    )
    sample_df = inputs_df.join(
        broadcast_if_within(sampled_targets_df, sample_rows), "doc_id"
    )
    deduped_df = first_per_key(sample_df, ["doc_id"], [xxhash64("text", "categories")])

    features = _apply_feature_udf(
        SparseRows.to_arrow, FEATURES_SCHEMA, col("categories")
    )
    train_df = deduped_df.select(features.alias("found"), "target").select(
        "found.*", "target"
    )
    return QualityModel(
        fit_factorization_machine(train_df, np.zeros(NUM_FEATURES), training), metadata
    )


def quality(model: QualityModel) -> Column:
    """Return the probability that a row is high quality, given its full ``text`` and metadata.

    A null text has the same word and structure features as an empty one. A null metadata value is
    treated as its own category.
    """
    machine = model.machine
    categories = _hash_metadata(model.metadata)
    return _apply_feature_udf(
        lambda features: pa.array(machine.chance(features)), "double", categories
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged and without a shuffle."""
    return docs.filter(quality(model) >= threshold)


def build_threshold_report(
    docs: DataFrame, labels: DataFrame, model: QualityModel, steps: int = 20
) -> DataFrame:
    """Evaluate :func:`filter_by_quality` at each ``threshold`` from 0 to 1, in one scoring pass.

    ``kept`` counts all rows that pass the filter, including duplicate and unlabelled ones.
    ``precision`` and ``recall`` cover the rows that have ``labels``, which should be held out and
    are preprocessed as in training; each is null when its denominator is 0. Thresholds that keep no
    rows are omitted.
    """
    scored_df = materialize(
        docs.select("doc_id", quality(model).alias("score")), as_table=True
    )
    thresholds = lit([step / steps for step in range(steps + 1)])
    num_thresholds_met = size(
        F.filter(thresholds, lambda threshold: col("score") >= threshold)
    )
    agg_exprs = [
        count("*").alias("n"),
        count("target").alias("known"),
        expr("sum(target) good"),
    ]
    labelled_df = salted_join(scored_df, _aggregate_targets(labels), ["doc_id"], "left")
    score_bins_df = materialize(
        labelled_df.groupBy(num_thresholds_met.alias("reached")).agg(*agg_exprs),
        as_table=True,
    )
    exploded_df = score_bins_df.withColumn(
        "threshold", explode(F.slice(thresholds, 1, col("reached")))
    )
    positives = zeroifnull(F.sum("good"))
    return exploded_df.groupBy("threshold").agg(
        F.sum("n").alias("kept"),
        try_divide(positives, F.sum("known")).alias("precision"),
        try_divide(positives, lit(score_bins_df.agg(positives).first()[0])).alias(
            "recall"
        ),
    )


def extract_quality_features(texts: pa.Array, categories: pa.Array) -> SparseRows:
    """Extract sparse features from non-null texts and their lists of hashed metadata values.

    Word counts are log-scaled and L2-normalised, so that structure features carry the same relative
    weight regardless of text length.
    """
    words = split_words(texts, ALPHANUMERIC_BYTE_TABLE)
    buckets = (crc32(words.vocabulary) % _WORD_BUCKETS)[words.entry]
    flat_indices, counts = np.unique(
        words.text * _WORD_BUCKETS + buckets, return_counts=True
    )
    (word_rows, bucket), weight = np.divmod(flat_indices, _WORD_BUCKETS), np.log1p(
        counts
    )
    word_features = (
        word_rows,
        bucket,
        weight / np.sqrt(np.bincount(word_rows, weight**2))[word_rows],
    )

    metadata_buckets = (
        np.asarray(pc.list_flatten(categories), np.int64) % _METADATA_BUCKETS
    )
    metadata_rows = np.repeat(np.arange(len(texts)), pc.list_value_length(categories))
    metadata_features = (
        metadata_rows,
        _WORD_BUCKETS + metadata_buckets,
        np.ones(len(metadata_buckets)),
    )

    position = np.sqrt(compute_shape_statistics(texts, words)) * (_NUM_KNOTS - 1)
    lower_knot = np.minimum(position.astype(np.int64), _NUM_KNOTS - 2)
    knot_idx = (
        _KNOT_OFFSET + _NUM_KNOTS * np.arange(len(STATISTICS)) + lower_knot
    ).ravel()
    shape_rows = np.repeat(np.arange(len(texts)), len(STATISTICS))
    fraction = (position - lower_knot).ravel()
    shape_features = [
        (shape_rows, knot_idx, 1 - fraction),
        (shape_rows, knot_idx + 1, fraction),
    ]
    return SparseRows.of(
        len(texts), [word_features, metadata_features, *shape_features]
    )


def _aggregate_targets(labels: DataFrame) -> DataFrame:
    valid_df = labels.filter("doc_id IS NOT NULL AND int(quality) IN (0, 1)")
    return valid_df.groupBy("doc_id").agg(expr("avg(int(quality)) AS target"))


def _hash_metadata(metadata: Mapping[str, str]) -> Column:
    hashes = (
        xxhash64(lit(name), expr(sql).cast("string")) for name, sql in metadata.items()
    )
    return array(*hashes).cast("array<long>")


def _apply_feature_udf(func, result_type: str, categories: Column) -> Column:
    def process_batch(texts: pa.Array, categories: pa.Array) -> pa.Array:
        results = []
        for text_slice in iter_text_slices(texts):
            results.append(
                func(
                    extract_quality_features(text_slice, categories[: len(text_slice)])
                )
            )
            categories = categories[len(text_slice) :]
        return pa.concat_arrays(results)

    # Marked nondeterministic only so that a filter on the result does not evaluate the UDF twice.
    feature_udf = arrow_udf(process_batch, result_type).asNondeterministic()
    return feature_udf(make_valid_utf8("text"), categories)
