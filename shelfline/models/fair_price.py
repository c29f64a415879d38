"""Estimate a fair price for each product from its brand and specs."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    expr,
    floor,
    lit,
    percentile_approx,
    regexp_extract,
    when,
)

from shelfline.functions.specs import gigabytes, milliamp_hours
from shelfline.models.features import hash_categories, is_holdout
from shelfline.schema import DIMENSION_TABLE
from shelfline.sources.scratch import materialize
from shelfline.sources.warehouse import Warehouse

__all__ = ["predict_price_from_specs"]

_RAW_CATEGORICAL_COLUMNS = (
    "brand",
    "category",
    "chip",
    "screen_tech",
    "network_support",
    "ip_rating",
    "sim",
)

# Small enough for the normal equation solver, which needs only a single pass over the data.
_NUM_FEATURES = 512
_RIDGE_PENALTY = 0.01


def predict_price_from_specs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the price of every current product with ridge regression on log price.

    ``split`` marks each row as train, test or unpriced. The test error is reported alongside a
    baseline that always predicts the median.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    products = warehouse.read(DIMENSION_TABLE).filter("is_current")
    split = (
        when(expr("(sale_price_vnd > 0) IS NOT TRUE"), "unpriced")
        .when(is_holdout("product_id"), "test")
        .otherwise("train")
    )
    examples = materialize(
        _with_features(products.withColumn("split", split)).selectExpr(
            "product_id",
            "split",
            "sale_price_vnd",
            "ln(sale_price_vnd) AS label",
            "features",
        )
    )
    train_df = examples.filter("split = 'train'")
    median_label = train_df.agg(percentile_approx("label", 0.5)).first()[0]
    if median_label is None:
        predictions = examples.withColumn("prediction", lit(None).cast("double"))
    else:
        model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(train_df)
        predictions = model.transform(examples)
        test_error, baseline_error = compute_holdout_errors(predictions, median_label)
        warehouse.report(
            "predict_price_from_specs",
            test_error=test_error,
            baseline_error=baseline_error,
        )
    return predictions.selectExpr(
        "product_id", "split", "sale_price_vnd", "exp(prediction) AS predicted_price"
    )


def compute_holdout_errors(predictions: DataFrame, baseline_label: float) -> Row:
    """Return the test-set median absolute log error of the model and of a constant baseline."""
    test_df = predictions.filter("split = 'test'")
    return test_df.selectExpr(
        "percentile_approx(abs(prediction - label), 0.5) AS model",
        f"percentile_approx(abs({baseline_label}D - label), 0.5) AS baseline",
    ).first()


def _with_features(products: DataFrame) -> DataFrame:
    """Add a ``features`` vector, parsing free-text specs into the quantities that drive price."""
    quantities = {
        "ram_gb": gigabytes("ram"),
        "storage_gb": gigabytes("rom"),
        "battery_ah": floor(milliamp_hours("battery") / 1000),
        "back_megapixels": regexp_extract("camera_back", r"(?i)(\d+) ?MP", 1),
        "front_megapixels": regexp_extract("camera_front", r"(?i)(\d+) ?MP", 1),
    }
    return hash_categories(
        products.withColumns(quantities),
        [*_RAW_CATEGORICAL_COLUMNS, *quantities],
        _NUM_FEATURES,
    )
