"""Streams match the batch result regardless of micro-batch boundaries, input order or restarts."""

import os
import random
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr, lit

from shelfline.catalog import get_entry_points
from shelfline.expected import load_expected_sql
from shelfline.plans.landing import import_crawl_files
from shelfline.plans.staging import stage_listings
from shelfline.schema import Stage
from shelfline.sources.run_log import RunLog
from shelfline.sources.warehouse import Warehouse
from shelfline.streaming.files import (
    stream_crawl_files_to_landing,
    stream_product_dimension,
)
from shelfline.streaming.runs import stream_run_monitor
from shelfline.streaming.sinks import Batch, KeyedTable
from tests.expected import assert_matches_sql
from tests.tables import as_arrow, make_crawl_json, day, read_rows, values, write_files

STREAMS = {
    "stream_crawl_files_to_landing": "crawl_files",
    "stream_product_dimension": "crawl_files",
    "stream_distinct_listings": "raw_listings",
    "stream_hourly_crawl_quality": "raw_listings",
    "stream_landing_to_staging": "raw_listings",
    "stream_latest_prices": "stg_products",
    "stream_price_drop_alerts": "stg_products",
    "stream_run_monitor": "etl_events",
}


@pytest.mark.parametrize(("name", "table"), STREAMS.items())
def test_out_of_order_input_with_crash(
    spark, awkward_dir, tmp_path, monkeypatch, name, table
):
    rows = read_rows(awkward_dir, table)
    random.Random(4).shuffle(rows)
    source_dir = tmp_path / f"{table}.parquet"
    source_dir.mkdir()

    def ingest(*parts: int):
        for part in parts:
            file = source_dir / f"{part}.parquet"
            pq.write_table(as_arrow(table, rows[part::4]), file)
            os.utime(file, (day(-30 * part).timestamp(),) * 2)
        return get_entry_points()[name](
            spark, str(tmp_path), str(tmp_path / "out"), files_per_batch=1
        )

    original_write = Warehouse._write

    def crash_after_writing(*args):
        original_write(*args)
        raise OSError("lost before the checkpoint")

    ingest(0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "_write", crash_after_writing)
        ingest(1)
    assert_matches_sql(ingest(2, 3).toArrow(), load_expected_sql(name), awkward_dir)


def test_hot_key_history_spans_micro_batches(
    spark, as_if_large, awkward_dir, tmp_path, out_dir
):
    rows = read_rows(awkward_dir, "crawl_files")
    source_dir = tmp_path / "crawl_files.parquet"
    source_dir.mkdir()
    for part in range(2):
        pq.write_table(
            as_arrow("crawl_files", rows[part::2]), source_dir / f"{part}.parquet"
        )
    versions_df = stream_product_dimension(
        spark, str(tmp_path), out_dir, files_per_batch=1
    )
    assert_matches_sql(
        versions_df.toArrow(),
        load_expected_sql("stream_product_dimension"),
        awkward_dir,
    )


def test_file_stream_ingests_each_file_exactly_once(spark, tmp_path, out_dir):
    def ingest(files: dict) -> list:
        crawl_dir = write_files(tmp_path / "crawl", files)
        landed_df = stream_crawl_files_to_landing(
            spark, None, out_dir, crawl_dir=crawl_dir
        )
        return values(landed_df, "product_name")

    # The truncated JSON file is synthetic test data.
    assert ingest(
        {"a_1_1.json": make_crawl_json(A=1), "a_1_2.json": "[{", "a_1_3.json": ""}
    ) == ["A"]
    assert ingest(
        {"a_2_1.json": make_crawl_json(B=1), "b.json": make_crawl_json(C=1)}
    ) == ["A", "B"]
    file_status_df = Warehouse(spark, None, out_dir).read("landed_files")
    assert values(file_status_df, "status") == ["corrupt", "empty", "ok", "ok"]


def test_late_arriving_file_is_merged_in_event_time_order(spark, tmp_path, out_dir):
    def ingest(name: str, day_no: int, price: int) -> list:
        crawl_dir = write_files(
            tmp_path / "crawl", {name: make_crawl_json(A=price)}, day(day_no)
        )
        versions_df = stream_product_dimension(
            spark, None, out_dir, crawl_dir=crawl_dir
        )
        return values(versions_df, "version_no", "sale_price_vnd", "effective_end")

    ingest("b_1_0.json", 1, 10)
    assert ingest("b_30_0.json", 30, 10) == [(1, 10, None)]
    assert ingest("b_2_0.json", 2, 11) == [
        (1, 10, day(2)),
        (2, 11, day(30)),
        (3, 10, None),
    ]
    assert ingest("a_2_0.json", 2, 10) == [(1, 10, None)]


def test_keyed_table_compaction_preserves_rows(spark, out_dir):
    warehouse = Warehouse(spark, None, out_dir)
    table = KeyedTable(
        warehouse, "squares", "id bigint, batch int", ["id"], compact_after=2
    )
    for batch_id in range(5):
        df = spark.range(batch_id, batch_id + 2).withColumn("batch", lit(batch_id))
        table.upsert(df, Batch(0, batch_id), delete=expr("id = 1 AND batch = 1"))
        assert len(warehouse.output("squares").current_loads()) <= 2
    df = KeyedTable.stored(warehouse, "squares").read()
    assert values(df, "id", "batch") == [(0, 0), (2, 2), (3, 3), (4, 4), (5, 4)]
    assert len(list(Path(out_dir, "squares").iterdir())) == 5


def test_streams_read_only_completed_batch_loads(spark, tmp_path, out_dir):
    warehouse = Warehouse.of(spark, out_dir)
    tables = ("raw_listings", "stg_products")
    for day_no, price in ((1, 100), (2, 50)):
        crawl_dir = write_files(
            tmp_path / "in",
            {f"a_{day_no}_0.json": make_crawl_json(A=price, B=7)},
            day(day_no),
        )
        import_crawl_files(spark, out_dir, out_dir, crawl_dir=crawl_dir)
    stage_listings(spark, out_dir, out_dir)
    for table in tables:
        pq.write_table(warehouse.read(table).toArrow(), tmp_path / f"{table}.parquet")
        uncommitted_df = warehouse.read(table).withColumn(
            "product_name", lit("Unfinished")
        )
        uncommitted_df.write.parquet(f"{out_dir}/{table}/00000009-append")

    for name in (name for name, table in STREAMS.items() if table in tables):
        result = get_entry_points()[name](spark, out_dir).toArrow()
        assert result.num_rows > 0
        assert_matches_sql(result, load_expected_sql(name), tmp_path)

    with pytest.raises(OSError), RunLog(warehouse).run(Stage.LOAD_DWH, "from", "to"):
        raise OSError
    assert values(stream_run_monitor(spark, out_dir), "process_id", "alert") == [
        (4, "failed")
    ]


@pytest.mark.parametrize("name", STREAMS)
def test_stream_fails_on_missing_source_table(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError):
        get_entry_points()[name](spark, str(tmp_path))


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("stream_product_dimension", "Or(IsNull(end_day),GreaterThanOrEqual(end_day"),
        ("stream_price_drop_alerts", "GreaterThanOrEqual(crawl_day"),
    ],
)
def test_micro_batch_scans_only_recent_history(
    spark, awkward_dir, tmp_path, monkeypatch, name, pushed
):
    original_read = KeyedTable.read
    plans = []
    table = STREAMS[name]

    def read_and_explain(*args, **kwargs):
        df = original_read(*args, **kwargs)
        with redirect_stdout(StringIO()) as plan_buffer:
            df.explain("formatted")
        plans.append(plan_buffer.getvalue())
        return df

    source_dir = tmp_path / f"{table}.parquet"
    rows = read_rows(awkward_dir, table)
    source_dir.mkdir()
    for part in range(2):
        pq.write_table(as_arrow(table, rows[part::2]), source_dir / f"{part}.parquet")
    monkeypatch.setattr(KeyedTable, "read", read_and_explain)
    get_entry_points()[name](spark, str(tmp_path), files_per_batch=1)
    assert pushed in plans[-2]
