"""Tests for per-day partition overwrite and partition pruning in the staging archive."""

from pathlib import Path

import pytest

from shelfline.plans.archive import archive_staging_by_day
from shelfline.queries.staging import compare_staging_with_dimension
from shelfline.sources.warehouse import read_table
from tests.expected import assert_same_rows
from tests.plan_metrics import sum_scan_metric
from tests.tables import make_staged_row, values, version, write_tables


@pytest.fixture(scope="module")
def november(spark, tmp_path_factory) -> str:
    """Build an archive with one row per day for November 1-20. The 1st is a Saturday."""
    rows = [make_staged_row(day, "A", on=day) for day in range(1, 21)] + [
        make_staged_row(0, "A", on=None)
    ]
    tables = {"stg_products": rows, "dim_product": [version(1, "A", 1, 0)]}
    folder = write_tables(tmp_path_factory.mktemp("november"), **tables)
    archive_staging_by_day(spark, folder, folder)
    return folder


@pytest.mark.parametrize(
    ("choice", "days"),
    [
        ({}, [1, 2, 8, 9, 15, 16]),
        ({"day": "2025-11-04"}, [4]),
        ({"days": "array_contains(array(3, 7), day_of_month)"}, [3, 7]),
        ({"days": "calendar_year = '2011'"}, []),
    ],
)
def test_day_filter_prunes_partitions(spark, november, as_if_large, choice, days):
    fetched_df = archive_staging_by_day(spark, november, fetch_only=True, **choice)
    assert values(fetched_df, "row_id") == days
    expected_files = [
        file
        for day in days
        for file in Path(november).glob(f"*/*/*=2025-11-{day:02}/*.parquet")
    ]
    assert (
        sum_scan_metric(fetched_df, "stg_archive", "numFiles")
        == len(expected_files)
        == len(days)
    )


def test_dry_run_reads_selected_days_from_archive(spark, november):
    archived_df = compare_staging_with_dimension(
        spark, november, archived="date_sk = 7612"
    )
    staged_df = compare_staging_with_dimension(spark, november, crawl_day="2025-11-03")
    assert_same_rows(archived_df.collect(), staged_df.collect())
    assert sum_scan_metric(archived_df, "stg_archive", "numFiles") == 1


def test_overwrite_and_append_preserve_other_partitions(spark, tmp_path, out_dir):
    def archive(days_by_id: dict, **options) -> list[int]:
        rows = [
            make_staged_row(row_id, None, on=day) for row_id, day in days_by_id.items()
        ]
        data_dir = write_tables(tmp_path, stg_products=rows * 2)
        archive_staging_by_day(spark, data_dir, out_dir, **options)
        return values(read_table(spark, out_dir, "stg_archive"), "row_id")

    assert archive({1: 1, 2: 2, 3: None}) == archive({1: 1, 2: 2, 3: None}) == [1, 2, 3]
    assert archive({4: 2.5, 6: None}) == [1, 3, 4, 6]
    assert archive({4: 2.5, 5: 2, 6: None}, keep_archived=True) == [1, 3, 4, 5, 6]
