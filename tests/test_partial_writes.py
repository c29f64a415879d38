"""Updates, late-version splices and catalog upserts write only the affected partitions."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfline.plans import product_catalog
from shelfline.plans.product_catalog import upsert_product_catalog
from shelfline.plans.repairs import repair_dimension_history, splice_late_versions
from shelfline.sources.versioned_table import MIN_BUCKETS_SETTING, VersionedTable
from shelfline.sources.warehouse import Warehouse, read_table
from tests.expected import assert_same_rows
from tests.plan_metrics import find_exchanges_above, get_executed_plan
from tests.tables import day, make_staged_row, values, version, write_tables

PRODUCTS = [version(n, f"P{n}", 1, 10) for n in range(40)]
HISTORY = [version(40, "Old", 1, -90, -80), version(41, "Old", 2, -80)]


@pytest.fixture(autouse=True)
def few_buckets(settings):
    settings({MIN_BUCKETS_SETTING: "5"})


def create_warehouse(
    spark, data_dir: str, out_dir: str, table_name: str = "dim_product"
) -> Warehouse:
    table = VersionedTable(Warehouse(spark, data_dir, out_dir), table_name)
    table.replace(table.rows)
    return Warehouse.of(spark, out_dir)


def read_last_written_values(warehouse_dir: str, table: str, column: str) -> list:
    files = max(Path(warehouse_dir, table).iterdir()).rglob("*.parquet")
    return sorted(
        value for f in files for value in pq.ParquetFile(f).read()[column].to_pylist()
    )


def test_update_with_only_expired_rows_inserts_them(spark, tmp_path, out_dir):
    target_dir = write_tables(tmp_path / "stored", mart_product=[{"product_id": 1}])
    source_dir = write_tables(
        tmp_path / "given", mart_product=[{"product_id": 2, "expired_dt": day(1)}]
    )
    warehouse = create_warehouse(spark, target_dir, out_dir, "mart_product")
    expired_df = read_table(spark, source_dir, "mart_product")
    assert VersionedTable(warehouse, "mart_product").update(expired_df).inserted == 1
    assert values(warehouse.read("mart_product"), "product_id") == [1, 2]


def test_splice_rewrites_one_bucket_and_skips_unrelated_history(
    spark, tmp_path, out_dir
):
    late_rows = [make_staged_row(1, "P1", 7, on=2)]
    data_dir = write_tables(
        tmp_path, dim_product=PRODUCTS + HISTORY, stg_products=late_rows
    )
    warehouse = create_warehouse(spark, data_dir, out_dir)
    for _ in range(2):
        spliced_df = splice_late_versions(spark, data_dir, out_dir).filter(
            "product_name = 'P1'"
        )
        versions = values(spliced_df, "version_no", "product_id", "effective_end")
        assert versions == [(1, 42, day(10)), (2, 1, None)]
    assert len(warehouse.output("dim_product").complete_loads()) == 2

    bucket_filter = (
        "pmod(hash(product_name), 5) = pmod(hash('P1'), 5) AND product_id != 40"
    )
    ids_in_bucket = values(
        warehouse.read("dim_product").filter(bucket_filter), "product_id"
    )
    assert (
        read_last_written_values(out_dir, "dim_product", "product_id") == ids_in_bucket
    )


def test_in_place_splice_matches_full_rewrite(spark, awkward_dir, tmp_path, out_dir):
    create_warehouse(spark, awkward_dir, out_dir)
    output_dirs = (out_dir, str(tmp_path / "whole"))
    in_place, full_rewrite = (
        splice_late_versions(spark, awkward_dir, d).collect() for d in output_dirs
    )
    assert any(row.row_id is not None for row in full_rewrite)
    assert_same_rows(in_place, full_rewrite)
    assert_same_rows(
        *(read_table(spark, d, "dim_product").collect() for d in output_dirs)
    )


@pytest.mark.parametrize("job", [repair_dimension_history, splice_late_versions])
def test_unchanged_dimension_is_written_to_separate_output_dir(
    spark, tmp_path, out_dir, job
):
    job(spark, write_tables(tmp_path, dim_product=HISTORY, stg_products=[]), out_dir)
    assert values(read_table(spark, out_dir, "dim_product"), "product_id") == [40, 41]


def test_upsert_does_not_shuffle_or_rewrite_full_catalog(
    spark, tmp_path, out_dir, as_if_large, monkeypatch
):
    def upsert(*staged_rows: dict):
        data_dir = write_tables(tmp_path / str(len(staged_rows)), dim_product=PRODUCTS)
        write_tables(Path(data_dir), stg_products=list(staged_rows))
        return upsert_product_catalog(spark, data_dir, out_dir)

    def capture_plan(step):
        def wrapper(*args):
            plans.append(get_executed_plan(step(*args)))
            return step(*args)

        return wrapper

    plans = []
    assert upsert().count() == upsert().count() == 40
    assert (
        len(Warehouse.of(spark, out_dir).output("product_catalog").complete_loads())
        == 1
    )
    for step in ("_matched", "_untouched"):
        monkeypatch.setattr(
            product_catalog, step, capture_plan(getattr(product_catalog, step))
        )
    result_df = upsert(make_staged_row(1, "P1", 7), make_staged_row(2, " P1", 8))

    assert [find_exchanges_above(plan, "product_catalog") for plan in plans] == [[], []]
    changed_df = result_df.filter("row_id IS NOT NULL")
    assert values(changed_df, "product_name", "sale_price_vnd", "records_updated") == [
        ("P1", 8, 2)
    ]
    stored_df = read_table(spark, out_dir, "product_catalog")
    assert_same_rows(stored_df.collect(), result_df.select(stored_df.columns).collect())
    same_bucket_df = stored_df.filter(
        "pmod(hash(product_name), 5) = pmod(hash('P1'), 5)"
    )
    written_names = read_last_written_values(out_dir, "product_catalog", "product_name")
    assert (
        written_names == values(same_bucket_df, "product_name")
        and stored_df.count() == 40
    )
