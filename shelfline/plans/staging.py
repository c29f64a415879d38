"""Stage 3: clean landed listings into the staging table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators.cleaning import (
    LENGTH_LIMITS,
    clean_listings,
    unreadable_listings,
)
from shelfline.operators.counting import observe_counts
from shelfline.operators.layout import repartition_small_table
from shelfline.plans.steps import run_concurrently
from shelfline.schema import (
    ATTRIBUTE_COLUMNS,
    LANDING_NAME_IN_LOG,
    LANDING_TABLE,
    STAGING_TABLE,
    Stage,
)
from shelfline.sources.run_log import RunLog
from shelfline.sources.warehouse import Warehouse

__all__ = ["stage_listings"]


def stage_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    price_locale: str = "auto",
    by_day: bool = False,
) -> DataFrame:
    """Clean the landing table into typed staging rows with brand, category, price and crawl time.

    Rows without a product name are dropped, and rows with an unparseable crawl date are quarantined
    in ``unreadable_listings``. ``by_day`` partitions the output by crawl day, at the cost of a
    shuffle. Use it for multi-day backlogs, so jobs that filter by day can prune partitions.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    log = RunLog.after(warehouse, Stage.LOAD_STAGING)
    staged = load_staging_table(
        log, warehouse.read(LANDING_TABLE), price_locale, by_day=by_day
    )
    return staged.withColumnRenamed("row_id", "listing_id")


def load_staging_table(
    log: RunLog,
    landed: DataFrame,
    price_locale: str = "auto",
    keep: Sequence[str] = (),
    by_day: bool = False,
) -> DataFrame:
    """Overwrite the staging table in one logged run; ``keep`` lists extra columns to pass through.

    Report metrics are collected in the same pass that writes the table.
    """
    warehouse = log.warehouse
    write_table = warehouse.replace_by_day if by_day else warehouse.replace
    with log.run(Stage.TRANSFORM, LANDING_NAME_IN_LOG, STAGING_TABLE) as run:
        cleaned, observation = observe_counts(
            clean_listings(repartition_small_table(landed, "listing_id"), price_locale),
            junk="rejection = 'junk_name'",
            unreadable="rejection = 'unreadable_date'",
            **{
                c: f"rejection IS NULL AND length({c}) > {n}"
                for c, n in LENGTH_LIMITS.items()
            },
        )
        valid_rows = cleaned.filter("rejection IS NULL").selectExpr(
            "listing_id AS row_id", *ATTRIBUTE_COLUMNS, "crawled_at", "date_key", *keep
        )
        staged, _ = run_concurrently(
            warehouse.spark,
            lambda: write_table(STAGING_TABLE, valid_rows),
            lambda: warehouse.replace(
                "unreadable_listings", unreadable_listings(landed)
            ),
        )
        counts = observation.get
        run.skipped = counts["junk"] + counts["unreadable"]
        run.inserted = counts["rows"] - run.skipped
        warehouse.report(
            "stage_listings",
            rows_read=counts["rows"],
            rows_staged=run.inserted,
            junk_rows=counts["junk"],
            unreadable_dates=counts["unreadable"],
            values_over_length={
                name: counts[name] for name in LENGTH_LIMITS if counts[name]
            },
        )
    return staged
