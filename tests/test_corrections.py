"""Tests for retagging and rollback, covering selective writes and recovery from partial runs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfline.plans.corrections import retag_stored_products, roll_back_product_loads
from shelfline.sources.versioned_table import VersionedTable
from shelfline.sources.warehouse import Warehouse
from tests.tables import day, values, version, write_tables

HISTORY = [
    version(1, "Zeta", 1, -70, -40),
    version(2, "Zeta ", 2, -40, 5),
    version(3, "Zeta", 3, 5),
    version(4, "Left open", 1, 1, is_current=False),
    version(5, "Left open", 2, 6),
    version(6, "Young", 1, 7),
    version(7, "Ended", 1, -200, -100),
]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Store HISTORY in both product tables' standard layout. The mart omits ID 3 and adds ID 9."""
    tags = {"brand_key": 1, "category": "Smartphone"}
    end_dates = {row["product_id"]: row["effective_end"] for row in HISTORY} | {9: None}
    mart_rows = [
        {"product_id": n, "expired_dt": end, **tags}
        for n, end in end_dates.items()
        if n != 3
    ]
    brands = [
        {"brand_key": 1, "brand_name": "Other"},
        {"brand_key": 8, "brand_name": "Other"},
    ]
    folder = write_tables(
        tmp_path, dim_product=HISTORY, mart_product=mart_rows, dim_brand=brands
    )
    seeded_warehouse = Warehouse.of(spark, folder)
    for name in ("dim_product", "mart_product"):
        VersionedTable(seeded_warehouse, name).replace(seeded_warehouse.read(name))
    return seeded_warehouse


def run_in_place(job, warehouse: Warehouse, **options):
    return job(
        warehouse.spark, str(warehouse.out_dir), str(warehouse.out_dir), **options
    )


def list_output_files(
    warehouse: Warehouse, pattern: str = "*/*/_COMPLETE"
) -> set[Path]:
    return set(Path(str(warehouse.out_dir)).glob(pattern))


def test_retagging_rewrites_only_changed_partitions(warehouse):
    commit_markers = list_output_files(warehouse)
    files_before = list_output_files(warehouse, "dim_product/*/*/*.parquet")
    assert (
        run_in_place(retag_stored_products, warehouse)
        .filter("is_retagged OR mart_changed")
        .isEmpty()
    )
    assert list_output_files(warehouse) == commit_markers

    retagged_df = run_in_place(
        retag_stored_products, warehouse, brands={"ZETA": "Z"}
    ).filter("is_retagged")
    outcomes = values(retagged_df, "product_id", "brand_key", "mart_changed")
    assert outcomes == [(1, 9, True), (2, 9, True), (3, 9, None)]
    change_counts = warehouse.last_report("retag_stored_products")
    assert change_counts == {"dim_brand": 1, "dim_product": 3, "mart_product": 2}
    assert values(warehouse.read("dim_product"), "brand") == ["Other"] * 4 + ["Z"] * 3
    assert values(warehouse.read("mart_product"), "brand_key") == [1] * 5 + [9] * 2
    new_files = list_output_files(warehouse, "dim_product/*/*/*.parquet") - files_before
    assert 7 not in [
        n for f in new_files for n in pq.ParquetFile(f).read()["product_id"].to_pylist()
    ]


def test_interrupted_rollback_completes_on_retry(warehouse, monkeypatch):
    original_update = VersionedTable.update

    def fail_on_dimension_update(table, *args):
        if table.name == "dim_product":
            raise OSError("stopped")
        return original_update(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(VersionedTable, "update", fail_on_dimension_update)
        run_in_place(roll_back_product_loads, warehouse, cutoff=day(5))
    result_df = run_in_place(roll_back_product_loads, warehouse, cutoff=day(5))

    end_dates = [(1, day(-40)), (2, None), (4, None), (7, day(-100))]
    assert values(result_df.filter("is_reopened AND is_current"), "product_id") == [
        2,
        4,
    ]
    assert (
        values(warehouse.read("dim_product"), "product_id", "effective_end")
        == end_dates
    )
    assert values(warehouse.read("mart_product"), "product_id", "expired_dt") == [
        *end_dates,
        (9, None),
    ]

    commit_markers = list_output_files(warehouse)
    rerun_df = run_in_place(roll_back_product_loads, warehouse, cutoff=day(5))
    assert (
        rerun_df.filter("is_reopened").isEmpty()
        and list_output_files(warehouse) == commit_markers
    )


def test_full_rollback_leaves_empty_dimension(warehouse):
    columns = warehouse.read_as_stored("dim_product").columns
    assert run_in_place(
        roll_back_product_loads, warehouse, cutoff="2000-01-01"
    ).isEmpty()
    assert warehouse.read_as_stored("dim_product").columns == columns
    assert values(warehouse.read("mart_product"), "product_id") == [9]


def test_retagging_adds_missing_brand_keys_to_mart_brand(warehouse):
    warehouse.replace("mart_brand", warehouse.read("dim_brand"))
    # Simulate a run interrupted between the dim_brand and mart_brand writes.
    warehouse.append(
        "dim_brand", warehouse.spark.sql("SELECT 9L brand_key, 'Young' brand_name")
    )
    rules = {"ZETA": "Zeta", "YOUNG": "Young"}
    run_in_place(retag_stored_products, warehouse, brands=rules)
    products_df = warehouse.read("mart_product")
    brands_df = warehouse.read("mart_brand")
    assert products_df.join(brands_df, "brand_key", "left_anti").isEmpty()
    assert values(brands_df.filter("brand_key > 8"), *brands_df.columns) == [
        (9, "Young"),
        (10, "Zeta"),
    ]

    commit_markers = list_output_files(warehouse)
    run_in_place(retag_stored_products, warehouse, brands=rules)
    assert list_output_files(warehouse) == commit_markers
