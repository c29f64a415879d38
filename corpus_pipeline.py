"""Training data pipeline: language ID, toxicity filtering, near-deduplication, mixing and packing.

Each stage consumes the full output of the previous one. All but the last return input rows
unchanged, including any extra columns, and an empty input produces an empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfline.llm import presets
from shelfline.llm.language import filter_by_language
from shelfline.llm.simhash import drop_near_duplicates
from shelfline.llm.toxicity import drop_toxic
from shelfline.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in an unrecognized language, including null, empty and letterless texts.

    If no row has a ``lang`` label to train on, only texts without any letters are dropped.
    """
    model = presets.train_default_language_model(docs)
    return (
        filter_by_language(docs, model)
        if model.languages
        else docs.filter(r"text RLIKE '\\p{L}'")
    )


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Null and empty texts are kept."""
    return drop_toxic(docs, presets.train_default_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID from each group of exact or near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents using the default mix, emitting each row zero, one or two times."""
    return presets.build_default_mix(docs).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sequence with its batch. Every copy is packed and long texts are split."""
    return presets.build_default_batches(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mix_sources", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing the output of each stage as Parquet."""
    docs = presets.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), as_table=True)
    return docs
