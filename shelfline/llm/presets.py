"""Tables and production parameters shared by the queries and the pipeline stages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from shelfline.llm.language import LanguageModel, train_language_model
from shelfline.llm.mixing import MixPlan, mix_sources
from shelfline.llm.packing import pack_batches
from shelfline.llm.tokenizing import token_count, tokenizer_file
from shelfline.llm.toxicity import ToxicityModel, train_toxicity_model
from shelfline.operators.layout import repartition_small_table
from shelfline.sources.warehouse import Warehouse, read_table

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, partitioned to use every core."""
    return repartition_small_table(read_table(spark, data_dir, "documents"), "doc_id")


def is_language_holdout() -> Column:
    """Flag the 25% of documents held out from language model training."""
    return _in_fold(2, folds=4)


def is_toxicity_holdout() -> Column:
    """Flag the 20% of documents whose labels are held out from toxicity model training."""
    return _in_fold(0, folds=5)


def is_quality_holdout() -> Column:
    """Flag the 25% of documents whose labels are held out from quality model training."""
    return _in_fold(2, folds=4)


def train_default_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language model on the documents' ``lang`` column, excluding the holdout set."""
    return train_language_model(docs.filter(~is_language_holdout()))


def train_default_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents, using the ``labels`` table if it exists."""
    warehouse = Warehouse.of(docs.sparkSession, data_dir)
    if not warehouse.exists("labels"):
        return train_toxicity_model(docs)
    return train_toxicity_model(
        docs, warehouse.read("labels").filter(~is_toxicity_holdout())
    )


def build_default_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus, with round-robin weights 3, 1, 2 and at most two epochs."""
    return mix_sources(docs, weights=(3, 1, 2), budget_share=1.5, max_epochs=2)


def build_default_batches(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents' tokens into batches, counting one EOS token after each document."""
    tokenizer_path = tokenizer_file(TOKENIZER_FILE, tokenizer_dir)
    return pack_batches(
        docs, token_count(docs.sparkSession, "text", tokenizer_path) + 1
    )


def _in_fold(fold: int, folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
