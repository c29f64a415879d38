"""Tests for table storage, exports and database publishing. The malformed CSV is synthetic."""

import csv
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote

import pytest

from shelfline.plans import exports
from shelfline.sources.csv_files import load_csv, read_csv, write_csv
from shelfline.sources.scratch import create_scratch_folder
from shelfline.sources.warehouse import Warehouse
from tests.tables import day, values, write_files, write_tables


def test_failed_write_leaves_table_unchanged(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path, dim_brand=[{"brand_key": 1}])
    warehouse = Warehouse(spark, data_dir, out_dir)
    warehouse.append("dim_brand", spark.range(2, 3).toDF("brand_key"))
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('lost')) AS brand_key"
    )
    for write in (warehouse.replace, warehouse.append):
        with pytest.raises(Exception, match="lost"):
            write("dim_brand", failing_df)
    assert values(warehouse.read("dim_brand"), "brand_key") == [1, 2]

    warehouse.replace("dim_brand", warehouse.read("dim_brand").filter("brand_key > 1"))
    assert values(warehouse.read("dim_brand"), "brand_key") == [2]
    assert values(Warehouse(spark, data_dir).read("dim_brand"), "brand_key") == [1]


def cluster_session(spark, checkpoint_dir: str | None):
    """Return a stub SparkSession that appears to run on a YARN cluster."""
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        _jvm=spark._jvm,
        _jsc=spark._jsc,
    )


def test_scratch_storage_on_cluster_requires_checkpoint_dir(spark, tmp_path):
    scratch_dir = create_scratch_folder(cluster_session(spark, str(tmp_path)))
    assert scratch_dir.path.rpartition("/")[0] == f"file:{tmp_path}"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session(spark, None))


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        "a,b",
        "\\",
        '\\"',
        "\\N",
        "NULL",
        "a\r\nb",
        "\r",
        "\n",
    ]
    texts += ["#x", "\N{ZERO WIDTH NO-BREAK SPACE}x", "\0", "\0x", "é" * 70000]
    df = spark.createDataFrame(
        [(text, n, text) for n, text in enumerate(texts)], ["a", "n", "z"]
    )
    write_csv(df, tmp_path / "csv")
    reloaded_df = read_csv(spark, tmp_path / "csv", df.schema)
    assert values(reloaded_df, "n", "a", "z") == values(df, "n", "a", "z")


@pytest.mark.parametrize(
    "bad", ["id,n\n2,x\n", "id,n\n2,1\n2,3\n", "id,n\n,1\n", "n,id\n2,1\n"]
)
def test_invalid_csv_file_fails_entire_load(spark, tmp_path, out_dir, bad):
    warehouse = Warehouse(spark, None, out_dir)

    def load(files: dict) -> None:
        df = read_csv(spark, write_files(tmp_path / "csv", files), "id int, n int")
        load_csv(warehouse, df, "numbers", "id")

    load({"good.csv": "id,n\n1,1\n"})
    with pytest.raises(Exception, match="key|FAILED_READ_FILE"):
        load({"bad.csv": bad})
    assert values(warehouse.read("numbers"), "id") == [1]


def test_export_replaces_previous_export(spark, tmp_path, out_dir):
    def export(*sources: str):
        rows = [
            {"listing_id": n, "source": s, "created_at": day(1)}
            for n, s in enumerate(sources)
        ]
        data_dir = write_tables(tmp_path, raw_listings=rows)
        return exports.export_listings_by_source(spark, data_dir, out_dir)

    export("Old Shop")
    assert values(export("Chợ Máy", "ợ" * 300), "source_key") == ["chợmáy", "ợ" * 300]
    (export_dir,) = (
        Warehouse(spark, None, out_dir).output("listings_by_source").current_paths()
    )
    (part_file,) = Path(export_dir, "source_key=chợmáy").glob("part-*")
    assert '"Nguồn":"Chợ Máy"' in part_file.read_text(encoding="utf-8")


def test_partition_dir_uses_source_key_unless_too_long(spark, tmp_path, out_dir):
    within_limit = ["a" * 244, "ợ" * 81, "/" * 81]
    sources = [*within_limit, "b" * 245, "?" * 82]
    rows = [
        {"listing_id": n, "source": s, "created_at": day(1)}
        for n, s in enumerate(sources)
    ]
    exports.export_listings_by_source(
        spark, write_tables(tmp_path, raw_listings=rows), out_dir
    )
    partition_dirs = Path(out_dir).glob("listings_by_source/*/source_key=*")
    keys = {unquote(path.name.removeprefix("source_key=")) for path in partition_dirs}
    assert len(keys) == 5 and keys & set(sources) == set(within_limit)


def test_hub_tables_contain_each_price_history_key_once(spark, awkward_dir, out_dir):
    history = exports.export_hub_tables(spark, awkward_dir, out_dir).collect()
    warehouse = Warehouse(spark, awkward_dir, out_dir)
    (hub_dir,) = warehouse.output("hub").current_paths()
    report = warehouse.last_report("export_hub_tables")
    assert report["status"] == "success"
    assert report["input_rows"] == warehouse.read("stg_products").count()
    for table, key_column in {
        "product": "slug",
        "source": "source",
        "date": "date_key",
    }.items():
        keys = []
        for path in Path(hub_dir, table).glob("part-*"):
            with path.open(encoding="utf-8", newline="") as file:
                keys += [row[key_column] for row in csv.DictReader(file)]
        assert sorted(keys) == sorted({str(row[key_column]) for row in history})
        assert report["table_rows"][table] == len(keys)


def test_publish_overwrites_unless_append_is_set(spark, awkward_dir):
    def publish(**options) -> int:
        return exports.publish_mart_to_database(
            spark, awkward_dir, table="copy", **options
        ).count()

    row_count = publish()
    assert (
        row_count > 0
        and publish() == row_count
        and publish(append=True) == 2 * row_count
    )
