"""Check each job and query against its reference SQL, where the result is expressible in SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfline.catalog import get_entry_points
from shelfline.expected import load_expected_sql, has_expected_sql
from tests.expected import assert_matches_sql

ENTRY_POINTS = get_entry_points()
ENTRY_POINTS_WITH_SQL = [name for name in ENTRY_POINTS if has_expected_sql(name)]

# These switch strategy on large tables for row numbering, ordered group scans or salted joins.
SIZE_AWARE_ENTRY_POINTS = [
    "audit_dimension_integrity",
    "backfill_product_history",
    "batch_lead_times",
    "compact_scrape_failure_versions",
    "daily_change_feed",
    "daily_run_health",
    "load_logged_batches",
    "merge_product_versions",
    "price_outliers",
    "repair_dimension_history",
    "replay_loaded_batches",
    "report_products_by_brand",
    "resolve_product_identities",
    "retag_stored_products",
    "roll_back_product_loads",
    "splice_late_versions",
    "stream_product_dimension",
    "version_at_crawl_time",
    "version_attribute_changes",
    "weekly_price_rollup",
]


def result_of(spark, name: str, data_dir: str):
    return ENTRY_POINTS[name](spark, data_dir).toArrow()


@pytest.fixture(scope="module")
def results() -> dict:
    return {}


@pytest.fixture
def check(request, spark, results):
    """Return a result checker. A test's selected cases run concurrently, since each is tiny."""

    def check_result(name: str, data_dir: str) -> None:
        test_func = request.function
        if test_func not in results:
            names = [
                item.callspec.params["name"]
                for item in request.session.items
                if item.function is test_func
            ]
            with ThreadPoolExecutor(4) as pool:
                results[test_func] = {
                    n: pool.submit(result_of, spark, n, data_dir) for n in names
                }
        result = results[test_func][name].result()
        if name in ENTRY_POINTS_WITH_SQL:
            assert_matches_sql(result, load_expected_sql(name), data_dir)
        else:
            assert result.num_rows == 0

    return check_result


@pytest.mark.parametrize("name", ENTRY_POINTS_WITH_SQL)
def test_sample_tables(check, sample_dir, name):
    check(name, sample_dir)


@pytest.mark.parametrize("name", ENTRY_POINTS_WITH_SQL)
def test_edge_case_tables_in_dst_timezone(check, settings, awkward_dir, name):
    settings({"spark.sql.session.timeZone": "America/Los_Angeles"})
    check(name, awkward_dir)


@pytest.mark.parametrize("name", SIZE_AWARE_ENTRY_POINTS)
def test_edge_case_tables_with_large_table_strategies(
    check, as_if_large, awkward_dir, name
):
    check(name, awkward_dir)


@pytest.mark.parametrize("name", ENTRY_POINTS)
def test_empty_tables(check, empty_dir, name):
    check(name, empty_dir)
