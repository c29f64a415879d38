"""Check physical plan properties that query results on small datasets cannot reveal."""

import re

import pytest

from shelfline.catalog import get_entry_points
from shelfline.operators.cleaning import clean_listings
from shelfline.operators.pages import extract_configured_listings
from shelfline.operators.records import explode_records, parse_files
from shelfline.sources.inputs import read_site_rules
from shelfline.sources.warehouse import Warehouse

ENTRY_POINTS = get_entry_points()
QUERIES = [
    name for name, query in ENTRY_POINTS.items() if ".queries." in query.__module__
]

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_LIMIT = 8000


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def tables(spark, sample_dirs) -> Warehouse:
    return Warehouse.of(spark, str(sample_dirs / "sf0.001"))


@pytest.fixture
def query(spark, tables):
    return lambda name, **options: ENTRY_POINTS[name](
        spark, str(tables.data_dir), **options
    )


def parse_method_sizes(plan: str) -> list[int]:
    return [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", plan)]


@pytest.mark.parametrize("name", QUERIES)
def test_no_cartesian_joins_global_windows_or_oversized_methods(
    query, plan_of, settings, name
):
    df = query(name)
    settings({"spark.sql.adaptive.enabled": "false"})
    plan = plan_of(df)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)
    assert max(parse_method_sizes(plan_of(df, "codegen"))) <= JIT_LIMIT


def test_cleaning_runs_in_single_codegen_stage(tables, plan_of):
    cleaned_df = clean_listings(tables.read("raw_listings"))
    (method_size,) = parse_method_sizes(plan_of(cleaned_df, "codegen"))
    assert method_size <= JIT_LIMIT and "Exchange" not in plan_of(cleaned_df)


@pytest.mark.parametrize(
    "name", ["staging_snapshot", "latest_run_status", "first_links_per_site"]
)
def test_window_group_limit_is_applied_before_shuffle(query, plan_of, name):
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan_of(query(name)))


def test_site_rules_are_broadcast_and_pages_are_parsed_once(
    tables, plan_of, as_if_large
):
    rules_df = read_site_rules(tables, with_labels=True)
    plan = plan_of(extract_configured_listings(tables.read("crawl_pages"), rules_df))
    plan_above_page_scan = plan[: plan.index("FileScan")]
    assert plan.count("MapInArrow") == 1 and "Exchange" not in plan_above_page_scan


def test_crawl_file_is_parsed_once(tables, plan_of):
    plan = plan_of(explode_records(parse_files(tables.read("crawl_files"))))
    assert len(re.findall(r"from_json\([^#]*content#", plan)) == 1


def test_scans_use_predicate_pushdown_and_column_pruning(query, plan_of):
    extract_plan = plan_of(query("extract_changed_products"), "formatted")
    assert re.search(
        r"PushedFilters: .*_changed_on.*Or\(GreaterThanOrEqual\(crawled_at",
        extract_plan,
    )
    day_plan = plan_of(
        query("compare_staging_with_dimension", crawl_day="2025-12-01"), "formatted"
    )
    assert "LessThan(crawled_at,2025-12-02T00:00)" in day_plan
    assert "html" not in plan_of(query("attach_site_rules"), "formatted")
    assert "content" not in plan_of(query("batch_replay_files"), "formatted")
