"""Tests for ingesting crawl files from directories on disk. The corrupt files are synthetic."""

import json
import time
from datetime import timedelta
from pathlib import Path

import pytest

from shelfline.plans import landing
from shelfline.plans.evolution import evolve_dimension_schema, narrow_open_listings
from shelfline.plans.landing import (
    import_crawl_files,
    land_open_schema,
    load_logged_batches,
    replay_loaded_batches,
)
from shelfline.queries.listings import crawl_file_report
from shelfline.sources import crawl_folder, inputs
from shelfline.sources.run_log import RunLog
from shelfline.sources.warehouse import Warehouse
from tests.tables import make_crawl_json, day, run, values, write_files, write_tables

FILES = {
    "a_1_ok.json": make_crawl_json(A=10, B=20),
    "a_2_50%+ [ạ].json": make_crawl_json(C=30),
    "a_3_zero.json": "",
    "a_4_none.json": "[]",
    "a_5_cut.json": make_crawl_json(D=1, E=2)[:-9],
    "a_6_mixed.json": '[{"Tên sản phẩm": "F"}, 7]',
    "a_7_wrapped.json": '{"note": "[{}]", "items": [{"Tên sản phẩm": "G"}]}',
    "a_8_open.json.tmp": make_crawl_json(H=1),
}


@pytest.fixture
def crawl_dir(tmp_path) -> str:
    return write_files(tmp_path / "crawl", FILES)


def test_file_report(spark, crawl_dir):
    report_df = crawl_file_report(spark, crawl_dir, crawl_dir=crawl_dir)
    assert [status for _, status in values(report_df, "file_name", "status")] == [
        *(
            "ok",
            "ok",
            "empty",
            "empty",
            "corrupt",
            "wrong_shape",
            "wrong_shape",
            "ignored",
        )
    ]


def test_import_loads_valid_files_and_reports_skipped_files(spark, crawl_dir, out_dir):
    landed_df = import_crawl_files(spark, None, out_dir, crawl_dir=crawl_dir)
    assert values(landed_df, "file_name", "position", "product_name") == [
        ("a_1_ok.json", 1, "A"),
        ("a_1_ok.json", 2, "B"),
        ("a_2_50%+ [ạ].json", 1, "C"),
    ]
    warehouse = Warehouse(spark, None, out_dir)
    assert values(warehouse.read("landed_files"), "records") == [0, 0, 0, 0, 0, 1, 2]
    status_counts = {"ok": 2, "empty": 2, "corrupt": 1, "wrong_shape": 2, "missing": 0}
    assert warehouse.last_report("import_crawl_files") == {
        "files": status_counts,
        "records": 3,
    }


def test_import_by_list_then_by_pattern_loads_each_file_once(spark, crawl_dir, out_dir):
    file_names = [
        "a_2_50%+ [ạ].json",
        "a_3_zero.json",
        "a_8_open.json.tmp",
        "gone.json",
    ]
    import_crawl_files(spark, None, out_dir, crawl_dir=crawl_dir, files=file_names)
    warehouse = Warehouse(spark, None, out_dir)
    file_statuses = values(warehouse.read("landed_files"), "file_name", "status")
    assert file_statuses == list(zip(file_names, ["ok", "empty", "ok", "missing"]))

    landed_df = import_crawl_files(spark, None, out_dir, crawl_dir=crawl_dir)
    assert values(landed_df, "product_name") == ["A", "B", "C", "H"]
    assert len(set(values(warehouse.read("raw_listings"), "listing_id"))) == 4


def test_non_string_values_are_serialized_as_compact_json(spark, tmp_path):
    emoji = "\N{MOBILE PHONE}"
    cases = {
        '"float": 24990000.0': ("float", "24990000.0"),
        '"cents": 12345678.25': ("cents", "12345678.25"),
        '"long": 12345678901234567.89': ("long", "12345678901234567.89"),
        '"huge": 1e400': ("huge", "1e400"),
        '"small": -0.0005': ("small", "-0.0005"),
        '"#5": "#5"': ("#5", "#5"),
        r'"[": "\u005b\"#5\"]"': ("[", '["#5"]'),
        '"deep": {"#1": [24990000.0, "#2", "[x"], "#": 0}': (
            "deep",
            '{"#1":[24990000.0,"#2","[x"],"#":0}',
        ),
        '"text": "1.5E8"': ("text", "1.5E8"),
        '"nested": {"z": [1, true], "a": "é"}': ("nested", '{"z":[1,true],"a":"é"}'),
        f'"gifts": {json.dumps([emoji, chr(92) + "uD83D"])}': (
            "gifts",
            f'["{emoji}","\\\\uD83D"]',
        ),
        '"twice": "first", "twice": "last"': ("twice", "last"),
        '"undone": "x", "undone": null, "blank": ""': ("blank", ""),
    }
    crawl_dir = write_files(tmp_path, {"x.json": "[{" + ", ".join(cases) + "}]"})
    fields_df = land_open_schema(spark, None, crawl_dir=crawl_dir)
    assert values(fields_df, "field", "value") == sorted(cases.values())


def test_open_schema_load_overwrites_table_unless_input_is_empty(
    spark, crawl_dir, tmp_path, out_dir
):
    def land_and_read(input_dir: str):
        land_open_schema(spark, None, out_dir, crawl_dir=input_dir)
        return Warehouse(spark, None, out_dir).read("open_listings")

    assert values(land_and_read(crawl_dir), "Tên sản phẩm") == ["A", "B", "C", "G"]
    assert land_and_read(write_files(tmp_path / "none", {"x.json": "{}"})).count() == 4
    overwritten_df = land_and_read(
        write_files(tmp_path / "other", {"x.json": '[{"Wi-Fi": 6, "NFC": null}]'})
    )
    assert overwritten_df.columns == ["file_name", "position", "NFC", "Wi-Fi"]


@pytest.mark.parametrize(
    ("batch", "names"),
    [
        (None, ["A", "A", "B", "B", "C"]),
        ("latest", ["C"]),
        ("batch_1", ["A", "A", "B", "B"]),
    ],
)
def test_logged_batch_load_overwrites_raw_listings(
    spark, crawl_dir, tmp_path, out_dir, batch, names
):
    log_rows = [
        run(1, 1, "a_8_open.json.tmp"),
        run(2, 1, "a_1_ok.json"),
        run(3, 1, "a_1_ok.json"),
        run(4, 1, "a_2_50%+ [ạ].json", batch_id="batch_2"),
        run(5, 1, "a_5_cut.json", batch_id="batch_2"),
        run(6, 1, "a_1_ok.json", "failed", batch_id="batch_3"),
    ]
    data_dir = write_tables(tmp_path / "data", etl_log=log_rows)
    for _ in range(2):
        result_df = load_logged_batches(
            spark, data_dir, out_dir, crawl_dir=crawl_dir, batch=batch
        )

    warehouse = Warehouse(spark, None, out_dir)
    assert values(warehouse.read("raw_listings"), "product_name") == names
    runs_df = (
        RunLog(warehouse).all_runs().filter("process_id = 2 AND end_time >= start_time")
    )
    assert values(
        runs_df, "batch_id", "source_table", "status", "records_inserted"
    ) == sorted(
        values(result_df, "batch_id", "file_name", "status", "records_inserted") * 2
    )


def test_import_handles_special_file_names_and_assigns_ids_chronologically(
    spark, tmp_path, out_dir
):
    modified_at = day(1) + timedelta(microseconds=456789)
    large_json = make_crawl_json(**{f"N{i}": i for i in range(500)})
    write_files(tmp_path / "in", {"a_0_large.json": large_json}, day(2))
    file_names = [".x_1_2.json", "_a_1_2.json", "a_1_10:30.json", "a_1_{*}%20.json"]
    crawl_dir = write_files(
        tmp_path / "in", dict.fromkeys(file_names, make_crawl_json(A=1)), modified_at
    )
    import_crawl_files(spark, None, out_dir, crawl_dir=crawl_dir)

    stored_df = Warehouse(spark, None, out_dir).read_as_stored("raw_listings")
    assert values(stored_df, "listing_id", "file_name", "position", "created_at") == [
        *(
            (listing_id, name, 1, modified_at)
            for listing_id, name in enumerate(file_names, 1)
        ),
        *(
            (4 + position, "a_0_large.json", position, day(2))
            for position in range(1, 501)
        ),
    ]


def test_incremental_import_reads_only_new_and_repaired_files(
    spark, crawl_dir, out_dir, monkeypatch
):
    files_read = []

    def read_and_track_files(file_list_df):
        files_read.extend(values(file_list_df, "file_name"))
        return crawl_folder.read_listed_files(file_list_df)

    import_crawl_files(spark, None, out_dir, crawl_dir=crawl_dir)
    changed_files = dict.fromkeys(
        ["a_1_ok.json", "a_5_cut.json", "a_9_new.json"], make_crawl_json(Z=1)
    )
    write_files(Path(crawl_dir), changed_files, day(3))
    monkeypatch.setattr(inputs, "read_listed_files", read_and_track_files)
    landed_df = import_crawl_files(spark, None, out_dir, crawl_dir=crawl_dir)
    assert files_read == ["a_5_cut.json", "a_9_new.json"]
    assert values(landed_df, "product_name") == ["A", "B", "C", "Z", "Z"]


def test_partitions_scale_with_file_size_and_missing_file_is_reported(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(crawl_folder, "TASK_BYTES", 100_000)
    crawl_dir = write_files(tmp_path, {f"{i}.json": " " * 90_000 for i in range(40)})
    file_list_df = crawl_folder.list_crawl_files(spark, [crawl_dir], "*").replace(
        "7.json", "gone.json"
    )
    files_df = crawl_folder.read_listed_files(file_list_df)
    assert files_df.rdd.getNumPartitions() >= 40
    assert values(files_df.filter("content IS NULL"), "file_name") == ["gone.json"]


def test_unbalanced_or_malformed_json_is_reported_as_corrupt(spark, tmp_path):
    payloads = [
        '[{"a":"X"}]],"x":[1',
        '[{}]],"values":[[{}]',
        "[{1.5:2}]",
        '[{"a":01}]',
    ]
    crawl_dir = write_files(
        tmp_path, {f"a_b_{n}.json": payload for n, payload in enumerate(payloads)}
    )
    report_df = crawl_file_report(spark, crawl_dir, crawl_dir=crawl_dir)
    assert values(report_df, "status") == ["corrupt"] * 4


def test_float_and_string_prices_import_in_comparable_time(spark, tmp_path):
    def time_import(case_name: str, price) -> float:
        payload = json.dumps([{"Tên sản phẩm": "Phone", "Giá": price}] * 20_000)
        crawl_dir = write_files(tmp_path / case_name, {"a_b_c.json": payload})
        start_time = time.perf_counter()
        assert (
            import_crawl_files(spark, None, crawl_dir=crawl_dir).first().price
            == "24990000.0"
        )
        return time.perf_counter() - start_time

    assert 5 * time_import("quoted", "24990000.0") > time_import(
        "fractional", 24990000.0
    )


def test_wide_records_get_one_column_per_key(spark, tmp_path, out_dir):
    record = {f"Key {i}": "v" for i in range(1200)} | {"Tên sản phẩm": "A"}
    job_args = (spark, None, out_dir)
    crawl_dir = write_files(tmp_path / "in", {"x.json": json.dumps([record])})
    assert values(land_open_schema(*job_args, crawl_dir=crawl_dir), "field") == sorted(
        record
    )
    assert Warehouse(*job_args).read("open_listings").columns[2:] == sorted(record)
    report_df = evolve_dimension_schema(*job_args, crawl_dir=crawl_dir)
    added_columns_df = report_df.filter("is_added AND new_values = 1")
    assert values(added_columns_df, "column_name") == sorted(record)[:-1]
    assert values(narrow_open_listings(*job_args, crawl_dir=crawl_dir), "field") == [
        "Tên sản phẩm"
    ]


def test_keys_colliding_with_dimension_columns_preserve_values(
    spark, tmp_path, out_dir
):
    record = {
        "RAM": "8 GB",
        "brand": "B",
        "ram": "12 GB",
        "product_id": "S-9",
        "version_no": "v2",
    }
    crawl_dir = write_files(tmp_path / "in", {"x.json": json.dumps([record])})
    for added_columns in (["product_id", "ram", "version_no"], []):
        report_df = evolve_dimension_schema(spark, None, out_dir, crawl_dir=crawl_dir)
        assert values(report_df.filter("is_added"), "column_name") == added_columns
        incoming_row = Warehouse(spark, None, out_dir).read("incoming_products").first()
        assert list(filter(None, incoming_row)) == ["8 GB", "B", "S-9", "12 GB", "v2"]


@pytest.mark.parametrize(
    ("prices", "misfits", "stored"),
    [
        (
            ["24.990.000đ", "990.000 ₫", "12.50", "1e3"],
            0,
            [12.5, 1000, 990_000, 24_990_000],
        ),
        (["12.345", "5đ", "1đ 2đ"], 2, ["12.345", "1đ 2đ", "5đ"]),
    ],
)
def test_prices_are_cast_only_when_lossless(
    spark, tmp_path, out_dir, prices, misfits, stored
):
    crawl_dir = write_files(
        tmp_path / "in", {"x.json": json.dumps([{"Giá": p} for p in prices])}
    )
    report_df = narrow_open_listings(spark, None, out_dir, crawl_dir=crawl_dir)
    assert report_df.first().misfits == misfits
    assert (
        values(Warehouse(spark, None, out_dir).read("typed_listings"), "Giá") == stored
    )


def test_replay_reprocesses_original_loads_and_ignores_previous_replays(
    spark, crawl_dir, tmp_path, out_dir
):
    loaded_files = ["a_8_open.json.tmp", "a_1_ok.json", "gone.json"]
    log_rows = [
        run(n, 2, "general", source_table=name)
        for n, name in enumerate(loaded_files, 1)
    ]
    data_dir = write_tables(
        tmp_path / "data", etl_log=[*log_rows, run(9, 1, "a_2_50%+ [ạ].json")]
    )
    for batch in (None, "batch_1"):
        replayed_df = replay_loaded_batches(
            spark, data_dir, out_dir, crawl_dir=crawl_dir, batch=batch
        )
        assert values(replayed_df, "replayed_etl_id", "product_name") == [
            (2, "A"),
            (2, "B"),
        ]
    logged_runs = values(
        RunLog(Warehouse(spark, None, out_dir)).all_runs(), "source_table", "status"
    )
    assert (
        logged_runs == [("a_1_ok.json", "success")] * 2 + [("gone.json", "failed")] * 2
    )


def test_unknown_batch_or_load_failure_leaves_table_unchanged(
    spark, crawl_dir, out_dir, monkeypatch
):
    job_args = (
        spark,
        write_tables(Path(out_dir), etl_log=[run(1, 1, "a_1_ok.json")]),
        out_dir,
    )
    load_logged_batches(*job_args, crawl_dir=crawl_dir)
    with pytest.raises(ValueError, match="no successful run"):
        load_logged_batches(*job_args, crawl_dir=crawl_dir, batch="mistyped")
    monkeypatch.setattr(landing, "parse_files", None)
    with pytest.raises(TypeError):
        load_logged_batches(*job_args, crawl_dir=crawl_dir)

    warehouse = Warehouse(*job_args)
    assert values(warehouse.read("raw_listings"), "product_name") == ["A", "B"]
    landing_runs_df = RunLog(warehouse).all_runs().filter("process_id = 2")
    assert values(landing_runs_df, "status") == ["failed", "success"]
