"""Queries that run each operator on its full table in ``data_dir`` with production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit

from shelfline.llm import presets
from shelfline.llm.chat_layouts import build_records_from_turns
from shelfline.llm.chat_template import format_conversations
from shelfline.llm.divergence import audit_sources
from shelfline.llm.embedding_dedup import group_similar_vectors
from shelfline.llm.language import identify_languages
from shelfline.llm.quality import quality, train_quality_model
from shelfline.llm.resampling import sample_documents, fit_importance_model
from shelfline.llm.sharding import assign_shards, shard_for_key
from shelfline.llm.simhash import group_near_duplicates
from shelfline.llm.token_files import read_token_files, write_token_files
from shelfline.llm.tokenizing import tokenizer_file
from shelfline.llm.top_k import quantize, top_inner_products
from shelfline.llm.toxicity import toxicity
from shelfline.sources.scratch import create_scratch_folder
from shelfline.sources.warehouse import read_table

__all__ = [
    "document_languages",
    "source_mix",
    "document_shards",
    "token_file_index",
    "formatted_conversations",
    "embedding_duplicates",
    "inner_product_neighbours",
    "simhash_duplicates",
    "toxicity_scores",
    "length_bucket_batches",
    "importance_draw",
    "source_divergence",
    "quality_scores",
]


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and spans, and whether it was held out."""
    docs = presets.read_documents(spark, data_dir)
    held_out = presets.is_language_holdout().alias("held_out")
    predictions_df = identify_languages(
        docs, presets.train_default_language_model(docs)
    )
    return predictions_df.select("doc_id", held_out, "lang_pred", "score", "spans")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count the default mix samples from each document, and its source's target."""
    return presets.build_default_mix(presets.read_documents(spark, data_dir)).accounts()


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Return each document's shard and slot, and its shard after one more shard is added.

    ``size`` is the text's byte length plus 16 bytes of framing. A null text has length 0 and
    checksum 0.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    doc_sizes_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 16).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(doc_sizes_df, shards).withColumn(
        "grown_shard", shard_for_key("doc_id", shards + 1)
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token files, then read back each document's offset and checksum."""
    output_path = out_dir or str(create_scratch_folder(spark) / "tokens")
    tokenizer_path = tokenizer_file(presets.TOKENIZER_FILE, tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_path,
        tokenizer_path,
        presets.EOS_TOKEN_ID,
    )
    tokens_df = read_token_files(spark, output_path, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's training text and loss mask, splitting very long ones."""
    return format_conversations(
        build_records_from_turns(read_table(spark, data_dir, "conversations"))
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.93
) -> DataFrame:
    """Return each embedding's links and duplicate group within its label, and whether it is kept."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return group_similar_vectors(embeddings_df, min_cosine, within="label")


def inner_product_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20
) -> DataFrame:
    """Return the top-k inner-product neighbours of every 20th embedding, quantized to 1/64."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    quantized_df = embeddings_df.select(
        "vec_id", quantize("embedding", 64).alias("embedding")
    )
    return top_inner_products(quantized_df.filter("vec_id % 20 = 0"), quantized_df, k)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the lowest id among its transitive near-duplicates."""
    return group_near_duplicates(presets.read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = presets.read_documents(spark, data_dir)
    score = toxicity(
        "text", presets.train_default_toxicity_model(docs, data_dir)
    ).alias("score")
    scored_df = docs.select(
        "doc_id", presets.is_toxicity_holdout().alias("held_out"), score
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def length_bucket_batches(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the length bucket, batch and slot of every sequence of every document."""
    return presets.build_default_batches(
        presets.read_documents(spark, data_dir), tokenizer_dir
    )


def importance_draw(spark: SparkSession, data_dir: str, percent: int = 25) -> DataFrame:
    """Return each document's importance weight against ``benchmark``, and its rank if sampled."""
    docs = presets.read_documents(spark, data_dir)
    model = fit_importance_model(docs, read_table(spark, data_dir, "benchmark"))
    return sample_documents(docs, model, percent)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise word-distribution divergence of sources and their overrepresented terms."""
    return audit_sources(presets.read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = presets.read_documents(spark, data_dir)
    held_out = presets.is_quality_holdout()
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored_df = docs.select(
        "doc_id", held_out.alias("held_out"), quality(model).alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.7).cast("int"))
