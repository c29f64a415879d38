"""Published tables can be queried with plain SQL, without this library."""

from pathlib import Path

import duckdb
import pytest

from shelfline.plans.publishing import PUBLISHED_TABLES, publish_named_tables
from shelfline.sources.named_tables import DEFINITION_FILE, BucketSpec, CatalogTables
from shelfline.sources.storage import Location
from tests.expected import assert_same_rows
from tests.plan_metrics import find_exchanges_above, get_executed_plan, find_scan_paths
from tests.tables import run, make_staged_row, values, version, write_tables


@pytest.fixture
def database(spark, tmp_path) -> str:
    spark.sql(f"CREATE DATABASE {tmp_path.name} LOCATION '{tmp_path / 'database'}'")
    return tmp_path.name


@pytest.fixture
def tables(spark, out_dir, database) -> CatalogTables:
    return CatalogTables(Location(spark, out_dir), database)


def test_published_tables_are_queryable_with_sql(
    spark, tmp_path, out_dir, database, as_if_large
):
    data_dir = write_tables(
        tmp_path / "in",
        stg_products=[make_staged_row(1, "A", 7, on=2)],
        dim_product=[version(1, "\tA ", 1, 1), version(2, "B", 1, 1)],
        dim_brand=[{"brand_key": 1, "brand_name": "Other"}],
        mart_product=[],
        etl_log=[run(1, 1, "old"), run(99, 1, "recent")],
    )
    first_run, second_run = (
        publish_named_tables(spark, data_dir, out_dir, database=database).collect()
        for _ in "12"
    )
    assert_same_rows(first_run, second_run)
    write_tables(tmp_path / "in", dim_brand=[], dim_product=[])

    assert sorted(t.name for t in spark.catalog.listTables(database)) == sorted(
        PUBLISHED_TABLES
    )
    assert values(spark.table(f"{database}.dim_brand"), "brand_name") == ["Other"]
    assert values(spark.table(f"{database}.etl_log"), "target_table") == [
        "old",
        "recent",
    ]
    dim_table = f"{database}.dim_product"
    history_df = spark.sql(f"SELECT * FROM {dim_table} WHERE product_key = 'A'")
    assert values(history_df, "version_no", "sale_price_vnd") == [(1, 100), (2, 7)]
    ((*_, scan),) = find_scan_paths(get_executed_plan(history_df), "dim_product")
    assert scan.optionalBucketSet().get().cardinality() == 1
    counts_df = spark.sql(
        f"SELECT product_key, count(*) FROM {dim_table} GROUP BY product_key"
    )
    assert not find_exchanges_above(get_executed_plan(counts_df), "dim_product")


def test_append_preserves_existing_files_and_bucketing(spark, tables):
    squares_df = spark.range(9).selectExpr("id", "id * id n")
    tables.replace("squares", squares_df, BucketSpec("id", 3, "id"))
    files_before = set(tables.read("squares").inputFiles())
    tables.append("squares", spark.range(9, 12).selectExpr("id * id n", "id"))
    assert files_before < set(tables.read("squares").inputFiles())
    assert values(tables.read("squares").filter("id IN (2, 10)"), "n") == [4, 100]


def test_failed_replace_leaves_catalog_table_unchanged(spark, tables, database):
    tables.replace("numbers", spark.range(2))
    failing_df = spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) AS id")
    with pytest.raises(Exception, match="lost"):
        tables.replace("numbers", failing_df)
    tables.replace("numbers", tables.read("numbers").selectExpr("string(id) AS text"))
    assert values(tables.read("numbers"), "text") == ["0", "1"]
    assert [table.name for table in spark.catalog.listTables(database)] == ["numbers"]


def test_replaces_managed_table_or_view_without_data_loss(spark, tables, database):
    spark.range(5).write.saveAsTable(f"{database}.managed")
    spark.sql(f"CREATE VIEW {database}.viewed AS SELECT 1 AS id")
    for name in ("managed", "viewed"):
        tables.replace(name, spark.range(2))
        assert tables.read(name).count() == 2
    (backup_table,) = (
        t.name for t in spark.catalog.listTables(database) if "_until_" in t.name
    )
    assert tables.read(backup_table).count() == 5


def test_table_is_readable_by_other_catalogs_and_engines(
    spark, tables, database, out_dir
):
    tables.replace("numbers", spark.range(6), BucketSpec("id", 2, "id"))
    (ddl_file,) = Path(out_dir).rglob(DEFINITION_FILE)
    spark.sql(f"DROP TABLE {database}.numbers")
    spark.sql(ddl_file.read_text())
    assert values(tables.read("numbers").filter("id = 4"), "id") == [4]
    assert duckdb.sql(
        f"SELECT sum(id) FROM '{ddl_file.parent}/*.parquet'"
    ).fetchall() == [(15,)]
