"""Shared model utilities: feature hashing for spec text and the train/test split."""

from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lower, transform

from shelfline.functions.text import strip_columns_to_array

# One row in this many is held out of training for evaluation.
HOLDOUT_MODULUS = 5


def is_holdout(id_column: str) -> Column:
    """Return whether a row belongs to the test set."""
    return col(id_column) % HOLDOUT_MODULUS == 0


def hash_categories(
    df: DataFrame, columns: Sequence[str], num_features: int
) -> DataFrame:
    """Hash categorical columns into a ``features`` vector, ignoring case and outer whitespace.

    Feature hashing needs no vocabulary, so the model size is fixed regardless of cardinality.
    """
    normalized = transform(strip_columns_to_array(columns), lower)
    category_cols = {f"_{name}": expr(f"_texts[{i}]") for i, name in enumerate(columns)}
    with_categories = df.withColumn("_texts", normalized).withColumns(category_cols)
    hasher = FeatureHasher(
        inputCols=list(category_cols), outputCol="features", numFeatures=num_features
    )
    return hasher.transform(with_categories).drop("_texts", *category_cols)
