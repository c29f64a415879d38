"""Stream listings from landing to staging, with exact row count reconciliation."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from shelfline.operators.cleaning import clean_listings
from shelfline.plans.steps import run_concurrently
from shelfline.schema import (
    ATTRIBUTE_COLUMNS,
    LANDING_TABLE,
    STAGING_TABLE,
    TABLE_SCHEMAS,
)
from shelfline.sources.loads import FULL, OutputFolder
from shelfline.sources.scratch import materialize
from shelfline.sources.warehouse import Warehouse
from shelfline.streaming.feeds import TableStreamSource
from shelfline.streaming.ledger import BatchMetricsStore
from shelfline.streaming.runner import run_stream
from shelfline.streaming.sinks import AppendTableSink, Batch

__all__ = ["stream_landing_to_staging"]

REJECT_TABLE = "rejected_listings"
METRICS_FOLDER = "staging_ledger"
OUTCOMES = ("kept", "junk_name", "unreadable_date")


@dataclass(frozen=True, kw_only=True)
class _StagingFeed(TableStreamSource):
    """A source that also starts a new generation when a batch job overwrites the staging table."""

    staging: OutputFolder

    def generation(self) -> int:
        loads = self.staging.complete_loads()
        batch_job_loads = [
            load.number for load in loads if load.kind == FULL and not load.tag
        ]
        return super().generation() + max(batch_job_loads, default=0)


def stream_landing_to_staging(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    price_locale: str = "auto",
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Clean incoming listings into staging, quarantine rejected rows and record counts of both.

    Rejected rows are written unchanged to ``rejected_listings`` with a ``reason``.
    ``staging_ledger`` gets one entry per batch, even if the job is interrupted. Returns each
    listing's outcome, its staged values if it was valid, and the recorded total for that outcome.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    staging = AppendTableSink(warehouse, STAGING_TABLE, TABLE_SCHEMAS[STAGING_TABLE])
    rejects = AppendTableSink(
        warehouse, REJECT_TABLE, f"{TABLE_SCHEMAS[LANDING_TABLE]}, reason string"
    )
    metrics = BatchMetricsStore(warehouse.out_dir / METRICS_FOLDER, OUTCOMES)
    source = _StagingFeed(
        warehouse.data_dir,
        LANDING_TABLE,
        files_per_batch,
        every,
        staging=staging.output,
    )

    def build_classified_stream() -> DataFrame:
        return metrics.observed(
            _classify_listings(source.rows(), price_locale), source.generation()
        )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        materialized_df = materialize(batch_df)
        valid_df = materialized_df.filter("outcome = 'kept'")
        rejected_df = materialized_df.filter("outcome != 'kept'")
        run_concurrently(
            spark,
            lambda: staging.append(valid_df.select("staged.*"), batch),
            lambda: rejects.append(
                rejected_df.selectExpr("landed.*", "outcome AS reason"), batch
            ),
        )
        metrics.expect(batch)

    def count_outcomes(batch: Batch) -> dict:
        reason_counts_df = rejects.written_by(batch).groupBy("reason").count()
        return {
            "kept": staging.written_by(batch).count(),
            **dict(reason_counts_df.collect()),
        }

    def backfill_metrics() -> None:
        written_batches = set(staging.batches()) & set(rejects.batches())
        metrics.settle(sorted(written_batches), count_outcomes)

    backfill_metrics()
    with metrics.listening():
        run_stream(
            warehouse,
            "landing_to_staging",
            source,
            build_classified_stream,
            write_batch,
        )
    backfill_metrics()
    return _reconcile_counts(
        staging.read(), rejects.read(), metrics.read(source.generation())
    )


def _classify_listings(listings_df: DataFrame, price_locale: str) -> DataFrame:
    """Return each listing's ``outcome`` with its ``staged`` row, or raw ``landed`` row if rejected."""
    cleaned_df = clean_listings(
        listings_df.withColumn("landed", struct("*")), price_locale
    )
    staged_struct = struct(
        col("listing_id").alias("row_id"), *ATTRIBUTE_COLUMNS, "crawled_at", "date_key"
    )
    return cleaned_df.select(
        coalesce("rejection", lit("kept")).alias("outcome"),
        when(isnull("rejection"), staged_struct).alias("staged"),
        when(isnotnull("rejection"), col("landed")).alias("landed"),
    )


def _reconcile_counts(
    staged_df: DataFrame, rejected_df: DataFrame, metrics_df: DataFrame
) -> DataFrame:
    output_columns = ("product_name", "sale_price_vnd", "source", "brand", "crawled_at")
    outcomes_df = staged_df.selectExpr(
        "row_id AS listing_id", "'kept' AS outcome", *output_columns
    ).unionByName(
        rejected_df.selectExpr("listing_id", "reason AS outcome"),
        allowMissingColumns=True,
    )
    totals = create_map(
        *(expr for name in OUTCOMES for expr in (lit(name), F.sum(name)))
    )
    return outcomes_df.withColumn(
        "ledger_rows", metrics_df.select(totals).scalar()[col("outcome")]
    )
