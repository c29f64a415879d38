"""Infer the brand of a listing with a missing product name from its specs."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from shelfline.functions.text import has_value
from shelfline.models.features import hash_categories, is_holdout
from shelfline.schema import SPEC_COLUMNS, STAGING_TABLE
from shelfline.sources.scratch import materialize
from shelfline.sources.warehouse import Warehouse

__all__ = ["infer_brand_from_specs"]

_NUM_FEATURES = 1 << 13
_SMOOTHING = 0.05


def infer_brand_from_specs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the brand of unnamed staging rows and held-out named rows with naive Bayes.

    Chip and operating system identify most brands. The holdout error is reported alongside a
    baseline that always predicts the most frequent brand.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    has_name = has_value("product_name").eqNullSafe(True)
    split = (
        when(~has_name, "nameless")
        .when(is_holdout("row_id"), "test")
        .otherwise("train")
    )
    staged = warehouse.read(STAGING_TABLE).withColumn("split", split)
    listings = materialize(
        staged.selectExpr("row_id", "split", "brand", *SPEC_COLUMNS).distinct()
    )

    # A product appears many times with the same specs, so aggregate it into one weighted example.
    spec_counts = materialize(listings.groupBy("split", "brand", *SPEC_COLUMNS).count())
    examples = hash_categories(spec_counts, SPEC_COLUMNS, _NUM_FEATURES)
    train_df = examples.filter("split = 'train'")
    indexer = StringIndexer(
        inputCol="brand", outputCol="label", stringOrderType="alphabetAsc"
    )
    indexer_model = indexer.fit(train_df)
    inference_df = hash_categories(
        listings.filter("split != 'train'"), SPEC_COLUMNS, _NUM_FEATURES
    )
    if not indexer_model.labels:
        return inference_df.selectExpr(
            "row_id", "split", "brand", "string(NULL) AS predicted_brand"
        )

    model = NaiveBayes(weightCol="count", smoothing=_SMOOTHING).fit(
        indexer_model.transform(train_df)
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_brand", labels=indexer_model.labels
    )
    error_rates = _compute_error_rates(
        label_decoder.transform(model.transform(examples))
    )
    warehouse.report("infer_brand_from_specs", **error_rates)
    predictions = label_decoder.transform(model.transform(inference_df))
    return predictions.selectExpr("row_id", "split", "brand", "predicted_brand")


def _compute_error_rates(predictions: DataFrame) -> dict[str, float | None]:
    brand_counts = predictions.groupBy("brand").agg(
        expr("sum(if(split = 'train', count, 0)) AS trained"),
        expr("sum(if(split = 'test', count, 0)) AS tested"),
        expr("sum(if(split = 'test' AND predicted_brand != brand, count, 0)) AS wrong"),
    )
    error_rates = brand_counts.selectExpr(
        "try_divide(sum(wrong), sum(tested)) AS test_error",
        "1 - try_divide(max_by(tested, trained), sum(tested)) AS baseline_error",
    )
    return error_rates.first().asDict()
