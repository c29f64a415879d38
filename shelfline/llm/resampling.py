"""Importance resampling: sample the subset of a corpus that best matches a target.

The corpus and target are each modelled as a distribution over hashed unigrams and bigrams. A
document's weight is the mean log ratio of the two over its features. Adding Gumbel noise and taking
the top scores gives a weighted sample without replacement. Values are fixed-point thousandths,
rounded down, so that sums are exact and the sample does not depend on partitioning.
"""

from collections.abc import Callable, Iterator
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    conv,
    desc,
    lit,
    ln,
    make_valid_utf8,
    monotonically_increasing_id,
    sha2,
    struct,
    when,
)

from shelfline.llm.batches import map_texts, iter_text_slices
from shelfline.llm.head_vocabulary import (
    HashedFeatures,
    HeadVocabulary,
    fit_head_vocabulary,
)
from shelfline.llm.model_files import load_arrays, save_arrays
from shelfline.llm.prefix_sums import with_prefix_sums
from shelfline.operators.counting import materialize_and_count
from shelfline.operators.skew import salted_join

_FIXED_POINT_SCALE = 1000


class ImportanceModel(NamedTuple):
    """Feature counts per hash bucket for the ``corpus`` and the ``target``."""

    head: HeadVocabulary
    corpus: np.ndarray
    target: np.ndarray

    def gains(self) -> np.ndarray:
        """Return each bucket's target-to-corpus log-likelihood ratio, with add-one smoothing."""
        corpus_counts = self.corpus + 1.0
        target_counts = self.target + 1.0
        ratios = (
            target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
        )
        return np.array(
            [floor(_FIXED_POINT_SCALE * log(ratio)) for ratio in ratios], np.int64
        )

    def extended_by(self, docs: DataFrame) -> "ImportanceModel":
        """Return a model with ``docs`` added to the corpus, reading only the new documents."""
        return self._replace(
            corpus=self.corpus + count_features_by_bucket(docs, self.head)
        )

    def aimed_at(self, target: DataFrame) -> "ImportanceModel":
        """Return a model for a different target, without rereading the corpus."""
        return self._replace(target=count_features_by_bucket(target, self.head))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the bucket counts and the head vocabulary to a new directory."""
        corpus = pa.array(self.corpus)
        target = pa.array(self.target)
        save_arrays(spark, path, head=self.head.spelled(), corpus=corpus, target=target)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ImportanceModel":
        """Load a model written by :meth:`save`."""
        features, corpus, target = load_arrays(spark, path, *cls._fields)
        head = HeadVocabulary.of(features.to_pylist(), len(corpus))
        return cls(head, np.asarray(corpus), np.asarray(target))


def fit_importance_model(
    docs: DataFrame,
    target: DataFrame,
    buckets: int = 10_000,
    head: HeadVocabulary | None = None,
) -> ImportanceModel:
    """Fit exact feature counts on the ``text`` of both tables; each task emits one histogram.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. Null
    texts have no words, duplicate rows are all counted, and either table may be empty. Reusing the
    ``head`` of an earlier model saves one pass over the corpus and overrides ``buckets``.
    """
    head = head or fit_head_vocabulary(docs, buckets)
    return ImportanceModel(
        head,
        count_features_by_bucket(docs, head),
        count_features_by_bucket(target, head),
    )


def count_features_by_bucket(docs: DataFrame, head: HeadVocabulary) -> np.ndarray:
    """Count the features of the ``text`` column in each hash bucket of ``head``."""
    hash_features = _broadcast_head(docs.sparkSession, head)
    num_buckets = head.buckets

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for texts in iter_text_slices(batch["text"]):
                counts += sum(
                    np.bincount(chunk.bucket, minlength=num_buckets)
                    for chunk in hash_features(texts)
                )
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], ["bucket", "uses"]
        )

    texts_df = docs.select(make_valid_utf8("text").alias("text"))
    counts_df = (
        texts_df.mapInArrow(count_partition, "bucket long, uses long")
        .groupBy("bucket")
        .sum("uses")
    )
    bucket_ids, counts = map(np.asarray, counts_df.toArrow().columns)
    histogram = np.zeros(num_buckets, np.int64)
    histogram[bucket_ids] = counts
    return histogram


def compute_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_features`` and ``weight`` (0 if no words)."""
    hash_features = _broadcast_head(docs.sparkSession, model.head)
    log_ratios = model.gains()

    def compute_weights(texts: pa.Array) -> pa.Array:
        n_words, log_ratio_sums = np.zeros((2, len(texts)), np.int64)
        for chunk in hash_features(texts):
            n_words += chunk.words
            log_ratio_sums += np.bincount(
                chunk.text, log_ratios[chunk.bucket], len(texts)
            ).astype(np.int64)
        n_features = np.maximum(2 * n_words - 1, 0)
        columns = [n_words, n_features, log_ratio_sums // np.maximum(n_features, 1)]
        return pa.StructArray.from_arrays(columns, ["n_words", "n_features", "weight"])

    weights_col = map_texts(
        "text", compute_weights, "n_words long, n_features long, weight long"
    )
    return docs.select("doc_id", weights_col.alias("weighed")).select(
        "doc_id", "weighed.*"
    )


def sample_documents(
    docs: DataFrame,
    model: ImportanceModel,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_features``, ``weight``, ``score`` and sample ``rank``.

    Samples ``percent`` percent of the rows with at least ``min_words`` words, rounded down; other
    rows have a null rank. Ranks start at 1 in descending score order, with ties broken by the
    smaller id. A null id gets the same noise as an empty one and sorts last in a tie. Duplicate
    rows get distinct ranks. Texts are read once and never shuffled, and ranks are computed over
    range partitions rather than in a single task.
    """
    scored_df = compute_importance_weights(docs, model).select(
        "doc_id",
        "n_features",
        "weight",
        (col("weight") + gumbel_noise("doc_id", seed)).alias("score"),
        (col("n_words") >= min_words).alias("is_eligible"),
        monotonically_increasing_id().alias("row"),
    )
    materialized_df, num_eligible = materialize_and_count(
        scored_df, "is_eligible", as_table=True
    )
    # The row id prevents skew: identical rows would otherwise all land in one range partition.
    order_by = [desc("is_eligible"), desc("score"), asc_nulls_last("doc_id")]
    indexed_df = with_prefix_sums(
        materialized_df, [*order_by, "n_features", "row"], ahead=lit(1)
    )
    rank = when(col("ahead") < num_eligible * percent // 100, col("ahead") + 1)
    return indexed_df.select(
        "doc_id", "n_features", "weight", "score", rank.alias("rank")
    )


def resample(
    docs: DataFrame, target: DataFrame | ImportanceModel, percent: int = 25, **options
) -> DataFrame:
    """Return the rows whose id is selected by :func:`sample_documents`, unchanged.

    ``target`` is either a DataFrame of target texts or a fitted model. All rows with a sampled id
    are kept, and rows with a null id are dropped.
    """
    model = (
        target
        if isinstance(target, ImportanceModel)
        else fit_importance_model(docs, target)
    )
    ranked_df = sample_documents(docs, model, percent, **options)
    sampled_ids_df = ranked_df.filter("rank IS NOT NULL").select("doc_id").distinct()
    keyed_df = docs.select("doc_id", struct("*").alias("row"))
    return salted_join(keyed_df, sampled_ids_df, ["doc_id"], "left_semi").select(
        "row.*"
    )


def gumbel_noise(key: Column | str, seed: int) -> Column:
    """Return standard Gumbel noise in thousandths, from the first 32 bits of SHA-256(seed, key)."""
    digest = sha2(concat_ws("", lit(f"{seed}:"), key), 256)
    uniform = (conv(digest.substr(1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-_FIXED_POINT_SCALE * ln(-ln(uniform)))


def _broadcast_head(
    spark: SparkSession, head: HeadVocabulary
) -> Callable[[pa.Array], Iterator[HashedFeatures]]:
    """Broadcast ``head`` as a plain tuple, so executors can deserialize it without this package."""
    broadcast_head = spark.sparkContext.broadcast(tuple(head))
    return lambda texts: HeadVocabulary(*broadcast_head.value).feature_runs(texts)
