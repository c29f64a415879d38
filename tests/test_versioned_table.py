"""Test dimension isolation, bucketing, partial rewrites, schema evolution and data skipping."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfline.operators import membership, versions
from shelfline.operators.versions import apply_changes, classify_changes, build_snapshot
from shelfline.plans.dimension import load_insert_only_dimension, merge_product_versions
from shelfline.plans.evolution import evolve_dimension_schema
from shelfline.plans.warehouse_load import daily_price_history, extend_lookup_dimensions
from shelfline.queries.mart import extract_changed_products
from shelfline.queries.staging import classify_product_changes
from shelfline.sources import versioned_table
from shelfline.sources.inputs import open_dimension_table
from shelfline.sources.scratch import materialize
from shelfline.sources.warehouse import Warehouse, read_table
from tests.expected import assert_same_rows
from tests.plan_metrics import (
    find_exchanges_above,
    get_executed_plan,
    sum_scan_metric,
    total,
)
from tests.tables import (
    as_arrow,
    day,
    make_staged_row,
    values,
    version,
    write_files,
    write_tables,
)

CATALOGUE = [version(n, f"P{n}", 1, 1) for n in range(40)] + [
    version(40, " P1", 0, -40, 1)
]


@pytest.fixture(autouse=True)
def few_buckets(settings):
    """Use fewer buckets than shuffle partitions, which can make Spark reshuffle bucketed data."""
    settings({versioned_table.MIN_BUCKETS_SETTING: "5"})


def create_warehouse(spark, data_dir: str, out_dir: str) -> Warehouse:
    table = open_dimension_table(Warehouse(spark, data_dir, out_dir))
    table.replace(table.rows)
    return Warehouse.of(spark, out_dir)


def write_staging(spark, folder, *rows: dict) -> str:
    staged_df = spark.createDataFrame(as_arrow("stg_products", list(rows)))
    ntz_df = staged_df.withColumn(
        "crawled_at", staged_df.crawled_at.cast("timestamp_ntz")
    )
    Warehouse.of(spark, str(folder)).replace("stg_products", ntz_df)
    return str(folder)


def list_data_files(folder) -> set[Path]:
    return set(Path(folder, "dim_product").rglob("*.parquet"))


def test_merges_chained_across_directories_match_in_place_merges(spark, tmp_path):
    dir_a, in_place = (
        write_tables(tmp_path / name, dim_product=CATALOGUE) for name in ("a", "here")
    )
    dir_b = str(tmp_path / "b")
    dir_c = str(tmp_path / "c")
    for source, target, price in (
        (dir_a, dir_b, 2),
        (dir_b, dir_c, 3),
        (in_place, in_place, 2),
        (in_place, in_place, 3),
    ):
        write_staging(
            spark,
            source,
            make_staged_row(1, "P1", price, price),
            make_staged_row(2, f"N{price}", on=price),
        )
        result_df = merge_product_versions(spark, source, target)
        stored_df = read_table(spark, target, "dim_product").select(result_df.columns)
        assert_same_rows(stored_df.collect(), result_df.collect())

    merge_product_versions(
        spark, write_staging(spark, dir_a, make_staged_row(1, "P2", 9, 9)), dir_a
    )
    assert read_table(spark, dir_b, "dim_product").count() == len(CATALOGUE) + 2
    assert_same_rows(
        *(
            read_table(spark, folder, "dim_product").collect()
            for folder in (dir_c, in_place)
        )
    )


def test_append_to_different_directory_copies_full_table(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path / "in",
        dim_product=CATALOGUE,
        dim_brand=[{"brand_key": 4, "brand_name": "Old"}],
        raw_listings=[
            {"listing_id": 1, "product_name": "N", "price": "5", "created_at": day(2)}
        ],
        stg_products=[make_staged_row(1, "A", on=1)],
    )
    daily_price_history(spark, data_dir, data_dir)
    for job in (
        load_insert_only_dimension,
        extend_lookup_dimensions,
        daily_price_history,
    ):
        job(spark, data_dir, out_dir)
    output_warehouse = Warehouse.of(spark, out_dir)
    assert values(output_warehouse.read("dim_product"), "product_id") == list(range(42))
    assert values(output_warehouse.read("dim_brand"), "brand_name") == ["Old", "Other"]
    assert values(output_warehouse.read("price_history"), "product_name") == ["A", "N"]


def test_merge_does_not_shuffle_bucketed_dimension(
    spark, awkward_dir, out_dir, as_if_large
):
    warehouse = create_warehouse(spark, awkward_dir, out_dir)
    staged_df = warehouse.replace(
        "stg_products", read_table(spark, awkward_dir, "stg_products")
    )
    unbucketed_df, bucketed_df = (
        classify_product_changes(spark, d) for d in (awkward_dir, out_dir)
    )
    assert_same_rows(bucketed_df.collect(), unbucketed_df.collect())
    assert find_exchanges_above(get_executed_plan(unbucketed_df), "dim_product")
    assert not find_exchanges_above(get_executed_plan(bucketed_df), "dim_product")

    table = open_dimension_table(warehouse)
    changes_df = materialize(
        classify_changes(build_snapshot(staged_df), table.open_rows())
    )
    dummy_date_key_df = changes_df.withColumn("date_key", changes_df.next_version_no)
    merged_df = apply_changes(table.open_rows(), dummy_date_key_df, 0, table.aligned)
    assert not find_exchanges_above(get_executed_plan(merged_df), "dim_product")


def test_single_change_rewrites_one_bucket_and_no_history(spark, tmp_path, out_dir):
    warehouse = create_warehouse(
        spark, write_tables(tmp_path, dim_product=CATALOGUE), out_dir
    )
    old_files = list_data_files(out_dir)
    merge_product_versions(
        spark, write_staging(spark, out_dir, make_staged_row(1, "P1", 7, 2)), out_dir
    )

    ids = [
        pq.ParquetFile(f).read()["product_id"]
        for f in list_data_files(out_dir) - old_files
    ]
    same_bucket = (
        "pmod(hash(product_name), 5) = pmod(hash('P1'), 5) AND product_id != 40"
    )
    same_bucket_ids = values(
        warehouse.read("dim_product").filter(same_bucket), "product_id"
    )
    assert sorted(n for column in ids for n in column.to_pylist()) == same_bucket_ids
    assert (
        len(same_bucket_ids) < 20
        and warehouse.read("dim_product").count() == len(CATALOGUE) + 1
    )


def test_bucket_count_increases_with_table_size(spark, tmp_path, out_dir, monkeypatch):
    warehouse = create_warehouse(
        spark, write_tables(tmp_path, dim_product=CATALOGUE), out_dir
    )
    with monkeypatch.context() as patched:
        patched.setattr(versioned_table, "BUCKET_BYTES", 1000)
        merge_product_versions(
            spark,
            write_staging(spark, out_dir, make_staged_row(1, "P1", 7, 2)),
            out_dir,
        )
    table = open_dimension_table(warehouse)
    assert table.is_bucketed and table.buckets > 5
    assert values(classify_product_changes(spark, out_dir), "change_type") == [
        "unchanged"
    ]


@pytest.mark.parametrize("is_laid_out", [False, True])
def test_adding_columns_does_not_rewrite_rows(spark, tmp_path, is_laid_out):
    folder = write_tables(tmp_path / "tables", dim_product=CATALOGUE)
    warehouse = (
        create_warehouse(spark, folder, folder)
        if is_laid_out
        else Warehouse.of(spark, folder)
    )
    old_files = list_data_files(folder)
    for index, key in enumerate(["Wi-Fi 6.E", "_key"]):
        crawl_dir = write_files(
            tmp_path / str(index), {"x.json": json.dumps([{key: "yes"}])}
        )
        evolve_dimension_schema(spark, folder, folder, crawl_dir=crawl_dir)

    assert [
        pq.ParquetFile(f).metadata.num_rows for f in list_data_files(folder) - old_files
    ] == [0, 0]
    evolved_df = warehouse.read_as_stored("dim_product")
    assert evolved_df.columns[-2:] == ["Wi-Fi 6.E", "_key~2"]
    assert values(evolved_df, "`Wi-Fi 6.E`") == [None] * len(CATALOGUE)
    merge_product_versions(
        spark, write_staging(spark, folder, make_staged_row(1, "P1", 7, 2)), folder
    )
    assert warehouse.read_as_stored("dim_product").schema == evolved_df.schema


def test_single_day_extract_skips_most_row_groups(spark, out_dir, settings):
    settings({"parquet.block.size": "8192"})
    history_df = spark.range(60_000).selectExpr(
        "id AS product_id",
        "string(id) AS product_name",
        "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(int(pmod(hash(id), 100))) AS crawled_at",
        "id % 3 = 0 AS is_current",
        """if(is_current, NULL, greatest(
            crawled_at, TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(int(pmod(hash(-id), 100)))
        )) AS effective_end""",
    )
    last_day_row = {"product_id": 0, "date_collected": datetime(2025, 4, 10)}
    write_tables(Path(out_dir), mart_product=[last_day_row], dim_brand=[])
    Warehouse.of(spark, out_dir).replace("dim_product", history_df)
    unsorted_df = extract_changed_products(spark, out_dir)
    create_warehouse(spark, out_dir, out_dir)
    clustered_df = extract_changed_products(spark, out_dir)

    assert values(clustered_df, "product_id") == values(unsorted_df, "product_id") != []
    assert sum_scan_metric(unsorted_df, "dim_product", "numOutputRows") > 50_000
    assert sum_scan_metric(clustered_df, "dim_product", "numOutputRows") < 6000


def test_small_batch_filters_known_names_before_shuffle(
    spark, out_dir, as_if_large, monkeypatch
):
    names_df = spark.range(50_000).selectExpr("'P' || id AS name")
    known_df = Warehouse.of(spark, out_dir).replace("known_names", names_df)
    batch_df = spark.range(49_900, 50_100).selectExpr("'P' || id AS name", "id")

    def count_shuffled_records() -> int:
        with membership.absent_rows(batch_df, known_df, "name") as unmatched_df:
            assert values(unmatched_df, "id") == list(range(50_000, 50_100))
            return total(
                find_exchanges_above(get_executed_plan(unmatched_df), "known_names"),
                "shuffleRecordsWritten",
            )

    assert 100 <= count_shuffled_records() < 2000
    monkeypatch.setattr(membership, "MOST_FILTERED_KEYS", 10)
    assert count_shuffled_records() == 50_000


def test_insert_only_load_uses_bloom_filter(
    spark, sample_dir, as_if_large, monkeypatch
):
    plans = []
    original_number_rows = versions.number_rows

    def capture_plan_and_number_rows(df, *args):
        plans.append(get_executed_plan(df).toString())
        return original_number_rows(df, *args)

    monkeypatch.setattr(versions, "number_rows", capture_plan_and_number_rows)
    load_insert_only_dimension(spark, sample_dir)
    assert "might_contain" in plans[0]
