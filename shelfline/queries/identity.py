"""Entity resolution for product names, which retailers often reword, pad and change."""

from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    lit,
    lower,
    pandas_udf,
    regexp_extract_all,
    sort_array,
)

from shelfline.functions.text import strip
from shelfline.functions.urls import normalize_page_url
from shelfline.operators.graphs import find_connected_components
from shelfline.operators.similarity import find_similar_sets
from shelfline.operators.skew import many_to_many_join, salted_join
from shelfline.schema import NOT_FOUND, STAGING_TABLE
from shelfline.sources.scratch import materialize
from shelfline.sources.warehouse import read_table

__all__ = ["match_similar_product_names", "resolve_product_identities"]


def resolve_product_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster names transitively linked by shared URLs; each cluster's minimum name is canonical."""
    raw_pairs = (
        read_table(spark, data_dir, STAGING_TABLE)
        .select("product_name", "url")
        .distinct()
    )
    normalized = raw_pairs.select(
        strip("product_name").alias("name"), normalize_page_url("url").alias("url")
    )
    pairs = materialize(normalized.where(~col("name").isin("", NOT_FOUND)))

    # Linking each name to its URL's minimum name gives the same components as linking all pairs.
    anchors = pairs.where("url != ''").groupBy("url").agg(F.min("name").alias("anchor"))
    edges = salted_join(pairs, anchors, ["url"]).selectExpr("anchor AS a", "name AS b")
    components = find_connected_components(edges)

    nodes = (
        pairs.selectExpr("name AS node", "0 AS urls")
        .union(anchors.selectExpr("anchor", "1"))
        .groupBy("node")
        .agg(F.sum("urls").alias("urls"))
    )
    members = materialize(
        nodes.join(components, "node", "left").withColumn(
            "group", coalesce("group", "node")
        )
    )
    cluster_stats = members.groupBy("group").agg(
        F.min("node").alias("canonical_name"),
        count("*").alias("group_names"),
        F.sum("urls").alias("group_urls"),
    )
    return salted_join(members, cluster_stats, ["group"]).selectExpr(
        "node AS product_name", "canonical_name", "group_names", "group_urls"
    )


def match_similar_product_names(
    spark: SparkSession, data_dir: str, *, threshold: float | str = "0.7"
) -> DataFrame:
    """Return all staged name pairs whose token sets have Jaccard similarity >= ``threshold``."""
    raw_names = (
        read_table(spark, data_dir, STAGING_TABLE).select("product_name").dropna()
    )
    names = raw_names.select(strip("product_name").alias("name")).distinct()

    @pandas_udf("string")
    def normalize_nfc(text: pd.Series) -> pd.Series:
        """Apply Unicode NFC normalization, for which Spark has no built-in function."""
        return text.str.normalize("NFC")

    tokens = regexp_extract_all(lower(normalize_nfc("name")), lit(r"[\p{L}\p{N}]+"), 0)
    tokenized = materialize(
        names.withColumn("words", sort_array(array_distinct(tokens)))
    )
    tokenized = tokenized.where("size(words) > 0")

    duplicate_token_sets = tokenized.groupBy("words").count().where("count > 1")
    matches = find_similar_sets(tokenized, Fraction(str(threshold))).union(
        duplicate_token_sets.selectExpr("words", "words", "1D")
    )
    with_name_a = many_to_many_join(
        materialize(matches), tokenized.toDF("a", "words_a"), ["words_a"]
    )
    return (
        many_to_many_join(with_name_a, tokenized.toDF("b", "words_b"), ["words_b"])
        .where("similarity < 1 OR a < b")
        .selectExpr("least(a, b) AS name_a", "greatest(a, b) AS name_b", "similarity")
    )
