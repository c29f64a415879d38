"""Tests for staging and product dimension loads across repeated runs and step failures."""

import json
import random
from datetime import date

import pytest

from shelfline.operators.calendar import build_calendar
from shelfline.plans import dimension as jobs
from shelfline.plans import warehouse_load
from shelfline.plans.evolution import evolve_dimension_schema
from shelfline.plans.product_catalog import upsert_product_catalog
from shelfline.plans.repairs import repair_dimension_history, splice_late_versions
from shelfline.plans.staging import stage_listings
from shelfline.queries.history import audit_dimension_integrity
from shelfline.queries.staging import compare_staging_with_dimension
from shelfline.schema import VERSION_COLUMNS
from shelfline.sources.run_log import RunLog
from shelfline.sources.versioned_table import MIN_BUCKETS_SETTING
from shelfline.sources.warehouse import Warehouse
from tests.tables import (
    make_crawl_json,
    day,
    run,
    make_staged_row,
    values,
    version,
    write_files,
    write_tables,
)


@pytest.fixture
def warehouse(spark, out_dir) -> Warehouse:
    return Warehouse(spark, None, out_dir)


def batch(crawl_day: float | None, **prices) -> list[dict]:
    return [
        make_staged_row(n, name, price, crawl_day)
        for n, (name, price) in enumerate(prices.items())
    ]


def landed(listing_id: int, name: str | None, **overrides) -> dict:
    return {
        "listing_id": listing_id,
        "product_name": name,
        "created_at": day(1),
        **overrides,
    }


def test_staging_accounts_for_every_row(spark, tmp_path, out_dir, warehouse):
    rows = [
        landed(1, "A", price="990.000đ", os="x" * 51),
        landed(2, None, crawl_date="never"),
        landed(3, "B", crawl_date="31/02/2025"),
    ]
    data_dir = write_tables(tmp_path, raw_listings=rows)
    staged_df = stage_listings(spark, data_dir, out_dir, price_locale="vi")
    assert values(staged_df, "sale_price_vnd", "source", "os") == [
        (990000, "CellphoneS", "x" * 51)
    ]
    assert values(warehouse.read("unreadable_listings"), "listing_id") == [3]
    assert warehouse.last_report("stage_listings") == {
        "rows_read": 3,
        "rows_staged": 1,
        "junk_rows": 1,
        "unreadable_dates": 1,
        "values_over_length": {"os": 1},
    }
    logged_runs = values(
        RunLog(warehouse).all_runs(), "status", "records_inserted", "records_skipped"
    )
    assert logged_runs == [("success", 1, 2)]


def test_incremental_merges_build_scd2_history(spark, tmp_path, out_dir, warehouse):
    steps = [
        (batch(1, A=10, B=20, C=30), (3, 0, 0, 0)),
        (batch(3, A=11, B=20, D=40), (2, 1, 1, 0)),
        (batch(3, A=11, B=20, D=40), (0, 0, 3, 0)),
        (batch(4, A=10), (1, 1, 0, 0)),
        (batch(2, A=99, C=31), (1, 1, 0, 1)),
    ]
    for rows, expected_counts in steps:
        data_dir = write_tables(tmp_path, stg_products=rows)
        dimension_df = jobs.merge_product_versions(spark, data_dir, out_dir)
        assert (
            tuple(warehouse.last_report("merge_product_versions").values())
            == expected_counts
        )

    assert values(
        dimension_df, "product_id", "product_name", "sale_price_vnd", *VERSION_COLUMNS
    ) == [
        (1, "A", 10, day(1), day(3), False, 1),
        (2, "B", 20, day(1), None, True, 1),
        (3, "C", 30, day(1), day(2), False, 1),
        (4, "A", 11, day(3), day(4), False, 2),
        (5, "D", 40, day(3), None, True, 1),
        (6, "A", 10, day(4), None, True, 3),
        (7, "C", 31, day(2), None, True, 2),
    ]
    assert values(warehouse.read("late_product_changes"), "sale_price_vnd") == [99]


def test_backfill_matches_daily_merges(spark, tmp_path, out_dir):
    rng = random.Random(2)
    rows = [
        make_staged_row(
            n,
            rng.choice(["A", " A", "B", "C", "D"]),
            rng.choice([1, 2]),
            1 + n // 4 / 2,
        )
        for n in range(32)
    ]
    for start in range(0, 32, 8):
        data_dir = write_tables(
            tmp_path / "daily", stg_products=rows[start : start + 8]
        )
        merged_df = jobs.merge_product_versions(spark, data_dir, out_dir)
    backfilled_df = jobs.backfill_product_history(
        spark, write_tables(tmp_path, stg_products=rows[::-1])
    )
    columns = ("product_id", "product_name", "sale_price_vnd", *VERSION_COLUMNS)
    assert values(backfilled_df, *columns) == values(merged_df, *columns)
    assert audit_dimension_integrity(spark, out_dir).isEmpty()


def test_failed_load_leaves_dimension_unchanged_and_can_be_retried(
    spark, tmp_path, warehouse, monkeypatch
):
    def run_load(crawl_day: int, **prices):
        crawl_dir = write_files(
            tmp_path / f"crawl{crawl_day}",
            {"x.json": make_crawl_json(**prices)},
            day(crawl_day),
        )
        return jobs.load_versioned_dimension(
            spark, None, str(warehouse.out_dir), crawl_dir=crawl_dir
        )

    run_load(1, A=10)
    with monkeypatch.context() as patch:
        failing_predicate = "raise_error('disk full') IS NULL"
        patch.setattr(
            jobs,
            "apply_changes",
            lambda dimension_df, *_: dimension_df.filter(failing_predicate),
        )
        with pytest.raises(Exception, match="disk full"):
            run_load(2, A=11)
    assert values(warehouse.read("dim_product"), "sale_price_vnd", "is_current") == [
        (10, True)
    ]

    runs = RunLog(warehouse).all_runs().orderBy("etl_id").collect()[3:]
    assert {r.process_id: r.status for r in runs} == {
        2: "success",
        3: "success",
        4: "failed",
    }
    assert len({r.batch_id for r in runs}) == 1 and runs[-1].error_message
    for _ in range(2):
        assert values(run_load(2, A=11), "sale_price_vnd", "is_current") == [
            (10, False),
            (11, True),
        ]


def test_stage_only_load_with_crawl_date_skips_merge(
    spark, tmp_path, out_dir, warehouse
):
    options = {
        "crawl_dir": write_files(tmp_path / "in", {"x.json": make_crawl_json(A=1, B=2)})
    }
    comparison_df = jobs.load_versioned_dimension(
        spark, None, out_dir, crawl_date="3/2/2024", stage_only=True, **options
    )
    assert values(comparison_df, "crawl_day", "new_records") == [(date(2024, 2, 3), 2)]
    assert warehouse.exists("stg_products") and not warehouse.exists("dim_product")
    with pytest.raises(ValueError, match="unreadable"):
        jobs.load_versioned_dimension(spark, None, crawl_date="30/2/2024", **options)


def test_staging_comparison_filters_by_crawl_day(spark, tmp_path):
    rows = [make_staged_row(1, "A", on=1.9), make_staged_row(2, "B", on=2)]
    data_dir = write_tables(tmp_path, stg_products=rows, dim_product=[])
    comparison_df = compare_staging_with_dimension(
        spark, data_dir, crawl_day="2025-11-01"
    )
    assert values(comparison_df, "crawl_day", "total_stg") == [(date(2025, 11, 1), 1)]


def test_insert_only_load_requires_upstream_success_and_deduplicates_names(
    spark, tmp_path, out_dir, warehouse
):
    def run_load(upstream_status: str, *names: str, **options):
        rows = [landed(n, name, price=str(n)) for n, name in enumerate(names)]
        log_rows = [
            run(1, 2, "general"),
            run(2, 2, "general", upstream_status),
            run(3, 3, "other", "failed"),
        ]
        data_dir = write_tables(tmp_path, raw_listings=rows, etl_log=log_rows)
        result_df = jobs.load_insert_only_dimension(spark, data_dir, out_dir, **options)
        return values(
            result_df, "product_id", "product_name", "sale_price_vnd", "is_new"
        )

    assert run_load("failed", "A") == [] and not warehouse.exists("stg_products")
    assert run_load("success", "A", stage_only=True) == [] and warehouse.exists(
        "stg_products"
    )
    assert run_load("success", "B ", "B") == [(1, "B", 0, True)]
    assert run_load("success", "A", "B") == [(1, "B", 0, False), (2, "A", 0, True)]


def test_date_key_sync_requires_calendar_and_crawl_timestamps(
    spark, tmp_path, out_dir, warehouse, caplog
):
    data_dir = write_tables(
        tmp_path, stg_products=[make_staged_row(1, "A"), make_staged_row(2, "B", on=99)]
    )
    jobs.sync_date_keys(spark, data_dir, out_dir, then_merge=True)
    assert values(warehouse.read("stg_products"), "row_id", "date_key") == [
        (1, "7610"),
        (2, None),
    ]
    assert values(warehouse.read("dim_product"), "date_key") == [None, 7610]
    assert "1 rows have no date key" in caplog.text

    warehouse.replace("stg_products", warehouse.read("stg_products").drop("crawled_at"))
    with pytest.raises(ValueError, match="crawled_at"):
        jobs.sync_date_keys(spark, data_dir, out_dir)
    warehouse.replace("date_dims", build_calendar(spark).limit(0))
    with pytest.raises(ValueError, match="empty"):
        jobs.sync_date_keys(spark, data_dir, out_dir)


def test_evolved_schema_is_preserved_across_runs(spark, tmp_path, out_dir, warehouse):
    legacy_rows = [(7, "A", day(1))]
    legacy_schema = "product_id bigint, product_name string, crawled_at timestamp_ntz"
    warehouse.replace("dim_product", spark.createDataFrame(legacy_rows, legacy_schema))
    record = {
        "Tên sản phẩm": "B",
        "Giá": "1",
        "Size (W.H)": "7",
        "PRODUCT_NAME": "x",
        "Nil": None,
    }
    crawl_dir = write_files(tmp_path / "in", {"x.json": json.dumps([record])})

    first_run_df = evolve_dimension_schema(spark, None, out_dir, crawl_dir=crawl_dir)
    second_run_df = evolve_dimension_schema(spark, None, out_dir, crawl_dir=crawl_dir)
    assert values(first_run_df.filter("is_added"), "column_name") == [
        "PRODUCT_NAME",
        "Size (W.H)",
    ]
    assert second_run_df.filter("is_added").isEmpty()
    assert values(warehouse.read("dim_product"), *VERSION_COLUMNS) == [
        (day(1), None, True, 1)
    ]
    evolved_df = warehouse.read_as_stored("dim_product")
    assert warehouse.read("incoming_products").dtypes == evolved_df.dtypes

    jobs.merge_product_versions(
        spark, write_tables(tmp_path, stg_products=batch(2, A=5)), out_dir
    )
    merged_df = warehouse.read_as_stored("dim_product")
    assert values(merged_df, "product_id", "version_no") == [(7, 1), (8, 2)]
    assert merged_df.dtypes == evolved_df.dtypes


def test_warehouse_load_checks_upstream_isolates_failures_and_is_idempotent(
    spark, tmp_path, out_dir, monkeypatch
):
    log_rows = [
        run(1, 3, "stg_products"),
        run(2, 3, "stg_products", "failed", batch_id="batch_2"),
    ]
    data_dir = write_tables(
        tmp_path, stg_products=batch(70, A=1, B=2), etl_log=log_rows
    )

    def run_load(**options) -> dict:
        runs_df = warehouse_load.load_warehouse_dimensions(
            spark, data_dir, out_dir, **options
        )
        outcomes = values(runs_df, "target_table", "status", "records_inserted")
        return {
            table: status == "success" and inserted
            for table, status, inserted in outcomes
        }

    assert run_load() == {}
    with monkeypatch.context() as patch:
        patch.setattr(jobs, "apply_changes", None)
        first_result = run_load(batch_id="batch_1")
    lookup_tables = ["dim_brand", "dim_category", "dim_source"]
    assert first_result.pop("dim_product") is False
    assert first_result == dict.fromkeys(lookup_tables, 1) | {"date_dims": 7670}

    second_result = run_load(batch_id="batch_1", last_day="2026-01-31")
    assert second_result == dict.fromkeys(lookup_tables, 0) | {
        "date_dims": 31,
        "dim_product": 2,
    }
    assert (
        values(Warehouse(spark, None, out_dir).read("dim_product"), "date_key")
        == [7679] * 2
    )


def test_price_history_reload_overwrites_only_selected_partitions(
    spark, tmp_path, out_dir, warehouse, capsys
):
    def run_load(rows: list[dict], **options) -> list:
        data_dir = write_tables(tmp_path, stg_products=rows)
        history_df = warehouse_load.daily_price_history(
            spark, data_dir, out_dir, **options
        )
        return [
            (crawl_day.day, price)
            for crawl_day, price in values(history_df, "crawl_day", "closing_price")
        ]

    assert run_load([make_staged_row(n, "A", 10, on=n) for n in (1, 2, 3)]) == [
        (1, 10),
        (2, 10),
        (3, 10),
    ]
    corrected_rows = [make_staged_row(n, "B", 20, on=n) for n in (1, 2)]
    assert run_load(corrected_rows, days=["2025-11-02", "2025-11-03"]) == [
        (1, 10),
        (2, 20),
    ]

    warehouse.read("price_history").filter("crawl_day = DATE '2025-11-02'").explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan") == 1 and "PartitionFilters: [isnotnull(crawl_day" in plan
    )


def test_only_initial_merge_writes_expired_history(
    spark, tmp_path, out_dir, warehouse, settings
):
    settings({MIN_BUCKETS_SETTING: "1"})
    history = [version(n, "A", n, n, n + 1) for n in range(1, 6)]
    history += [version(6, "A", 6, 6), version(7, "B", 1, 1)]
    for crawl_day, expected_ids in ((7, list(range(1, 9))), (8, [7, 8, 9])):
        data_dir = write_tables(
            tmp_path, dim_product=history, stg_products=batch(crawl_day, A=crawl_day)
        )
        jobs.merge_product_versions(spark, data_dir, out_dir)
        latest_write_df = spark.read.parquet(
            warehouse.output("dim_product").current_paths()[-1]
        )
        assert values(latest_write_df, "product_id") == expected_ids
    expected = [(n, n in (7, 9)) for n in range(1, 10)]
    for reader in (Warehouse(spark, data_dir, out_dir), warehouse):
        assert (
            values(reader.read("dim_product"), "product_id", "is_current") == expected
        )


def test_repairs_pass_integrity_audit_and_are_idempotent(spark, awkward_dir, out_dir):
    job_args = (spark, awkward_dir, out_dir)
    assert not repair_dimension_history(*job_args).filter("is_repaired").isEmpty()
    assert not splice_late_versions(*job_args).filter("row_id IS NOT NULL").isEmpty()
    assert audit_dimension_integrity(spark, out_dir).isEmpty()
    assert repair_dimension_history(*job_args).filter("is_repaired").isEmpty()
    assert splice_late_versions(*job_args).filter("row_id IS NOT NULL").isEmpty()


def test_catalog_upsert_logs_counts_without_storing_count_columns(
    spark, tmp_path, out_dir, warehouse
):
    data_dir = write_tables(
        tmp_path, stg_products=[make_staged_row(n, "A", n) for n in range(3)]
    )
    for _ in range(2):
        upsert_product_catalog(spark, data_dir, out_dir)
        catalog_df = warehouse.read("product_catalog")
        assert catalog_df.columns[-1] == "crawled_at" and values(
            catalog_df, "sale_price_vnd"
        ) == [2]
    logged_counts = values(
        RunLog(warehouse).all_runs(), "records_inserted", "records_updated"
    )
    assert logged_counts == [(0, 3), (1, 2)]


def test_insert_only_load_applies_crawl_date_override(spark, tmp_path):
    data_dir = write_tables(tmp_path, raw_listings=[landed(1, "A", crawl_date="never")])
    loaded_df = jobs.load_insert_only_dimension(
        spark, data_dir, crawl_date="21/11/2025"
    )
    assert values(loaded_df, "crawled_at", "date_key") == [(day(21), 7630)]
