"""Jobs that repair the product dimension's SCD2 history. Each applies its changes in one load."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators.calendar import lookup_date_key
from shelfline.operators.counting import materialize_and_count
from shelfline.operators.layout import broadcast_if_within
from shelfline.operators.repairs import (
    apply_corrections,
    compute_chain_corrections,
    build_late_arriving_versions,
    get_product_versions,
)
from shelfline.operators.schemas import union_sources
from shelfline.operators.versions import HISTORY_COLUMNS
from shelfline.schema import DIMENSION_TABLE, STAGING_TABLE, Stage
from shelfline.sources.inputs import open_dimension_table, read_calendar
from shelfline.sources.run_log import RunLog
from shelfline.sources.warehouse import Warehouse

__all__ = ["repair_dimension_history", "splice_late_versions"]


def repair_dimension_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Renumber, close and reopen versions so that every product passes the integrity audit.

    No rows are inserted or deleted, and an already valid dimension is not rewritten. Returns the
    version columns of the full repaired dimension, with ``is_repaired`` flagging the updated rows.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    with RunLog(warehouse).run(Stage.LOAD_DWH, DIMENSION_TABLE, DIMENSION_TABLE) as run:
        table = open_dimension_table(warehouse)
        dimension = table.rows
        corrections, run.updated = materialize_and_count(
            compute_chain_corrections(dimension)
        )
        repaired = apply_corrections(
            dimension, broadcast_if_within(corrections, run.updated)
        )
        if run.updated:
            table.update(repaired.filter("is_repaired").drop("is_repaired"))
        warehouse.take_over(DIMENSION_TABLE)
    version_columns = ("version_no", "effective_start", "effective_end", "is_current")
    return repaired.select(
        "product_id", "product_name", *version_columns, "is_repaired"
    )


def splice_late_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert late-arriving staged rows, which a merge skips, into the history at their crawl time.

    Only products that gain a version are renumbered, and only their partitions are rewritten. The
    job is idempotent. Returns the full updated dimension; inserted versions carry the ``row_id``
    of their staged row.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    with RunLog(warehouse).run(Stage.LOAD_DWH, STAGING_TABLE, DIMENSION_TABLE) as run:
        table = open_dimension_table(warehouse)
        dimension = table.rows
        late_versions = build_late_arriving_versions(
            warehouse.read(STAGING_TABLE), dimension
        )
        new_versions = lookup_date_key(
            late_versions.drop("row_id"), read_calendar(warehouse)
        )
        histories = union_sources(
            get_product_versions(dimension, late_versions), new_versions
        )
        corrections, num_corrections = materialize_and_count(
            compute_chain_corrections(histories)
        )
        if num_corrections:
            combined = union_sources(dimension, new_versions)
            repaired = apply_corrections(
                combined, broadcast_if_within(corrections, num_corrections)
            )
            result = table.update(repaired.filter("is_repaired").drop("is_repaired"))
            run.inserted, run.updated = result.inserted, result.updated
            dimension = warehouse.read(DIMENSION_TABLE)
        warehouse.take_over(DIMENSION_TABLE)
    row_ids = broadcast_if_within(
        late_versions.select("product_id", "row_id"), num_corrections
    )
    return (
        dimension.drop("row_id")
        .join(row_ids, "product_id", "left")
        .select(*HISTORY_COLUMNS)
    )
