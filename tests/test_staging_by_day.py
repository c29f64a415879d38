"""Partitioning staging by day gives every reader the same rows and enables partition pruning."""

import pytest

from shelfline.plans.dimension import sync_date_keys
from shelfline.plans.staging import stage_listings
from shelfline.plans.warehouse_load import daily_price_history
from shelfline.queries.staging import compare_staging_with_dimension
from shelfline.sources.warehouse import Warehouse, read_table
from shelfline.streaming.prices import stream_latest_prices
from tests.expected import assert_same_rows
from tests.plan_metrics import sum_scan_metric
from tests.tables import day, make_staged_row, values, write_tables


def write_daily_staging(spark, base_dir, days) -> str:
    """Stage one listing per given day, with the day number as its price. Day 1 is a Saturday."""
    listings = [
        {
            "listing_id": day_no,
            "product_name": "A",
            "price": str(day_no),
            "created_at": day(day_no),
        }
        for day_no in days
    ]
    data_dir = write_tables(base_dir, raw_listings=listings, dim_product=[])
    stage_listings(spark, data_dir, data_dir, by_day=True)
    return data_dir


@pytest.fixture(scope="module")
def backlog(spark, tmp_path_factory) -> str:
    return write_daily_staging(
        spark, tmp_path_factory.mktemp("backlog"), [*range(1, 11), 64]
    )


def test_partitioned_staging_matches_unpartitioned(spark, awkward_dir, out_dir):
    unpartitioned_df = stage_listings(spark, awkward_dir)
    partitioned_df = stage_listings(spark, awkward_dir, out_dir, by_day=True)
    assert partitioned_df.dtypes == unpartitioned_df.dtypes
    for df in (
        partitioned_df,
        Warehouse.of(spark, out_dir).read_as_stored("stg_products"),
    ):
        assert_same_rows(df.collect(), unpartitioned_df.collect())


@pytest.mark.parametrize(
    ("choice", "days"),
    [
        ({"crawl_day": "2025-11-04"}, [4]),
        ({"crawl_day": "2011-01-01"}, []),
        ({"days": "day_type = 'Weekend'"}, [1, 2, 8, 9, 64]),
    ],
)
def test_dry_run_scans_only_selected_partitions(
    spark, backlog, as_if_large, choice, days
):
    comparison_df = compare_staging_with_dimension(spark, backlog, **choice)
    assert values(comparison_df, "crawl_day") == [day(day_no).date() for day_no in days]
    assert sum_scan_metric(comparison_df, "stg_products", "numFiles") == len(days)


def test_unpartitioned_appends_are_readable_and_partitioned_on_rewrite(spark, tmp_path):
    data_dir = write_daily_staging(spark, tmp_path / "tables", [1, 3])
    late_dir = write_tables(
        tmp_path,
        stg_products=[make_staged_row(7, "B", on=1), make_staged_row(8, "B", on=None)],
    )
    warehouse = Warehouse.of(spark, data_dir)
    warehouse.append("stg_products", read_table(spark, late_dir, "stg_products"))
    weekend_df = compare_staging_with_dimension(
        spark, data_dir, days="day_type = 'Weekend'"
    )
    assert values(weekend_df, "total_stg") == [2]
    prices_df = daily_price_history(spark, data_dir, days=["2025-11-01"])
    assert values(prices_df, "product_name", "closing_price") == [("A", 1), ("B", 100)]

    sync_date_keys(spark, data_dir, data_dir)
    assert values(warehouse.read("stg_products"), "row_id") == [1, 3, 7, 8]
    monday_df = compare_staging_with_dimension(spark, data_dir, crawl_day="2025-11-03")
    assert sum_scan_metric(monday_df, "stg_products", "numFiles") == 1


def test_stream_reads_partitioned_staging_and_handles_empty_reload(spark, tmp_path):
    for days, expected in (([1, 2, 3], [3]), ([], [])):
        data_dir = write_daily_staging(spark, tmp_path, days)
        assert (
            values(stream_latest_prices(spark, data_dir, data_dir), "sale_price_vnd")
            == expected
        )
