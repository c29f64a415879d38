"""Key-range checksums detect every difference, and a resync repairs the affected mart rows."""

import random
from pathlib import Path

import pytest

from shelfline.operators.differences import diff_tables
from shelfline.plans.corrections import resync_product_mart
from shelfline.plans.repairs import splice_late_versions
from shelfline.queries.mart import reconcile_mart_with_warehouse
from shelfline.sources.warehouse import Warehouse
from tests.plan_metrics import get_executed_plan, iter_operator_paths, total
from tests.tables import make_staged_row, values, version, write_tables

BRANDS = [{"brand_key": 1, "brand_name": "Other"}]


@pytest.mark.parametrize("range_keys", [1, 7])
def test_diff_tables_matches_row_by_row_comparison(spark, as_if_large, range_keys):
    rng = random.Random(range_keys)
    value_pairs = [
        (None, None),
        ("a", None),
        (None, "a"),
        ("", "a"),
        ("a", ""),
        ("A", ""),
    ]
    source = {key: rng.choice(value_pairs) for key in (*range(-150, 150), 2**63 - 1)}
    target = source | {
        rng.randrange(-200, 200): rng.choice(value_pairs) for _ in range(60)
    }
    target = {key: row for key, row in target.items() if key % 41}
    source[900], target[900] = ("a", None), (None, "a")

    def create_df(rows_by_key: dict):
        rows = [(key, *row) for key, row in rows_by_key.items()]
        return spark.createDataFrame(rows, "id long, `a.b` string, stored string")

    diff_df = diff_tables(create_df(source), create_df(target), "id", range_keys)
    keys = sorted(source.keys() | target.keys())
    assert values(diff_df, "id") == [
        key for key in keys if source.get(key) != target.get(key)
    ]


def test_diff_tables_shuffles_only_mismatched_ranges(spark):
    source_df = spark.range(200_000).selectExpr("id", "id % 97 AS n")
    target_df = source_df.filter("id != 150000").selectExpr(
        "id", "if(id = 42, -1, n) AS n"
    )
    diff_df = diff_tables(source_df, target_df, "id", range_keys=100)
    shuffles = [
        path[-1]
        for path in iter_operator_paths(get_executed_plan(diff_df))
        if path[-1].nodeName() == "Exchange"
    ]
    assert total(shuffles, "shuffleRecordsWritten") == 399
    assert values(diff_df, "id") == [42, 150_000]


def test_resync_applies_changes_older_than_latest_mart_row(spark, tmp_path):
    history = [
        version(1, "A", 1, 1, 9),
        version(2, "A", 2, 9, price=5),
        version(3, "B", 1, 20),
    ]
    data_dir = write_tables(
        tmp_path,
        dim_product=history,
        stg_products=[make_staged_row(1, "A", 7, on=4)],
        mart_product=[{"product_id": 99}],
        dim_brand=BRANDS,
    )
    warehouse = Warehouse.of(spark, data_dir)
    assert (
        values(resync_product_mart(spark, data_dir, data_dir), "action")
        == ["inserted"] * 3
    )
    assert warehouse.last_report("resync_product_mart")["removed"] == 1

    splice_late_versions(spark, data_dir, data_dir)
    actions = values(
        resync_product_mart(spark, data_dir, data_dir), "product_id", "action"
    )
    assert actions == [(1, "updated"), (2, "kept"), (3, "kept"), (4, "inserted")]
    assert reconcile_mart_with_warehouse(spark, data_dir).isEmpty()

    commit_markers = set(Path(data_dir).glob("*/*/_COMPLETE"))
    assert (
        values(resync_product_mart(spark, data_dir, data_dir), "action") == ["kept"] * 4
    )
    assert set(Path(data_dir).glob("*/*/_COMPLETE")) == commit_markers


def test_resync_preserves_extra_mart_columns_and_fails_on_missing_dimension(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, mart_product=[{"product_id": 1}], dim_brand=BRANDS
    )
    warehouse = Warehouse.of(spark, data_dir)
    warehouse.replace(
        "mart_product", warehouse.read("mart_product").selectExpr("*", "7 `my.note`")
    )
    with pytest.raises(FileNotFoundError, match="dim_product"):
        resync_product_mart(spark, data_dir, data_dir)

    write_tables(tmp_path, dim_product=[version(1, "A", 1, 1), version(2, "B", 1, 1)])
    resync_product_mart(spark, data_dir, data_dir)
    mart_df = warehouse.read_as_stored("mart_product")
    assert values(mart_df, "product_name", "`my.note`") == [("A", 7), ("B", None)]
