"""Suggest mappings for unmapped spec labels, based on the labels the site rules already map."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit

from shelfline.operators.pages import spec_pairs
from shelfline.operators.picks import first_per_key
from shelfline.operators.schemas import union_sources
from shelfline.operators.site_rules import map_labels
from shelfline.operators.skew import salted_join
from shelfline.schema import SPEC_COLUMNS
from shelfline.sources.inputs import read_fetched_pages, read_site_rules
from shelfline.sources.scratch import materialize
from shelfline.sources.warehouse import Warehouse

__all__ = ["suggest_label_mappings"]

_LABEL_KEYS = ["site_name", "label"]


def suggest_label_mappings(
    spark: SparkSession, data_dir: str, *, min_similarity: float = 0.6
) -> DataFrame:
    """Find the spec field with the most similar values for each site's unmapped labels.

    ``likeness`` is a similarity from 0 to 1: the Bhattacharyya coefficient between the word
    distributions of the label's values and of the values mapped to ``closest_field`` at any site.
    ``suggested_field`` is set only if it reaches ``min_similarity``, since labels such as weight or
    colour match no spec field. ``pairs`` is the number of values a new rule would map.
    """
    warehouse = Warehouse.of(spark, data_dir)
    rules = read_site_rules(warehouse, with_labels=True)
    pairs = spec_pairs(read_fetched_pages(warehouse, "product"), rules)
    value_counts = materialize(pairs.groupBy(*_LABEL_KEYS, "value").count())
    label_counts = value_counts.groupBy(*_LABEL_KEYS).agg(F.sum("count").alias("pairs"))
    labels = materialize(map_labels(label_counts, rules))
    words = salted_join(value_counts, labels, _LABEL_KEYS).selectExpr(
        "*", r"explode(regexp_extract_all(lower(value), r'[\p{L}\p{N}]+', 0)) AS word"
    )

    unmapped = labels.filter("mapping_id IS NULL").select(*_LABEL_KEYS, "pairs")
    label_freqs = _compute_word_frequencies(
        words.filter("mapping_id IS NULL"), unmapped.columns, "in_label"
    )
    field_freqs = _compute_word_frequencies(
        words.filter(f"field_name IN {SPEC_COLUMNS}"), ["field_name"], "in_field"
    )
    similarities = (
        label_freqs.join(field_freqs, "word")
        .groupBy(*unmapped.columns, "field_name")
        .agg(expr("round(sum(sqrt(in_label * in_field)), 6) AS likeness"))
    )
    candidates = union_sources(similarities, unmapped.withColumn("likeness", lit(0.0)))
    return first_per_key(
        candidates, _LABEL_KEYS, [desc("likeness"), "field_name"]
    ).selectExpr(
        *unmapped.columns,
        f"if(likeness >= {min_similarity}, field_name, NULL) AS suggested_field",
        "field_name AS closest_field",
        "likeness",
    )


def _compute_word_frequencies(
    words: DataFrame, key: list[str], output_col: str
) -> DataFrame:
    counts = words.groupBy(*key, "word").agg(F.sum("count").alias("count"))
    totals = counts.groupBy(*key).agg(F.sum("count").alias("total"))
    return counts.join(totals, key).selectExpr(
        *key, "word", f"count / total AS {output_col}"
    )
