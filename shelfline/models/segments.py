"""Cluster products into market segments, from entry level to flagship."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, lit, log

from shelfline.functions.specs import gigabytes
from shelfline.schema import DIMENSION_TABLE
from shelfline.sources.scratch import materialize
from shelfline.sources.warehouse import read_table

__all__ = ["cluster_market_segments"]

_FEATURE_COLUMNS = ("sale_price_vnd", "ram_gb", "storage_gb")


def cluster_market_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 5
) -> DataFrame:
    """Cluster current products with k-means on price, RAM and storage. Segment 1 is the cheapest.

    Features are log-transformed and scaled to unit variance so that they carry equal weight.
    """
    current_df = read_table(spark, data_dir, DIMENSION_TABLE).filter("is_current")
    memory_columns = {"ram_gb": gigabytes("ram"), "storage_gb": gigabytes("rom")}
    features_df = materialize(
        current_df.withColumns(memory_columns).select("product_id", *_FEATURE_COLUMNS)
    )
    products = features_df.filter(
        " AND ".join(f"{feature} > 0" for feature in _FEATURE_COLUMNS)
    )

    # Collapse products with identical features into one weighted point.
    points = materialize(products.groupBy(*_FEATURE_COLUMNS).count())
    num_points = points.count()
    if min(num_points, segments) < 2:
        return products.withColumn("segment", lit(1))

    stddevs = products.selectExpr(
        *(f"stddev_pop(ln({feature}))" for feature in _FEATURE_COLUMNS)
    ).first()
    scaled_features = [
        log(feature) / (stddev or 1.0)
        for feature, stddev in zip(_FEATURE_COLUMNS, stddevs)
    ]
    feature_vector = array_to_vector(array(*scaled_features))
    kmeans = KMeans(
        k=min(num_points, segments), weightCol="count", maxIter=99, tol=1e-3, seed=1
    )
    model = kmeans.fit(points.withColumn("features", feature_vector))

    centroids = model.clusterCenters()
    cluster_sizes = model.summary.clusterSizes
    non_empty_clusters = [index for index, size in enumerate(cluster_sizes) if size]
    clusters_by_price = sorted(
        non_empty_clusters, key=lambda index: centroids[index][0]
    )
    segment = array_position(lit(clusters_by_price), col("prediction")).cast("int")
    predictions = model.transform(products.withColumn("features", feature_vector))
    return predictions.select("product_id", *_FEATURE_COLUMNS, segment.alias("segment"))
