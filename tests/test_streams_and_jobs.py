"""Test streaming correctness alongside batch jobs, in continuous mode, and in batch metrics."""

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfline.catalog import get_entry_points
from shelfline.expected import load_expected_sql
from shelfline.plans.landing import import_crawl_files
from shelfline.plans.staging import stage_listings
from shelfline.schema import TABLE_SCHEMAS
from shelfline.sources.warehouse import Warehouse
from shelfline.streaming import files, ledger, runner
from shelfline.streaming.feeds import TableStreamSource
from shelfline.streaming.files import stream_crawl_files_to_landing
from shelfline.streaming.prices import stream_latest_prices
from shelfline.streaming.sinks import KeyedTable
from shelfline.streaming.staging import (
    METRICS_FOLDER,
    OUTCOMES,
    stream_landing_to_staging,
)
from tests.expected import assert_matches_sql, to_tuples
from tests.tables import (
    as_arrow,
    make_crawl_json,
    day,
    read_rows,
    make_staged_row,
    values,
    write_files,
)


@pytest.fixture
def warehouse(spark, out_dir) -> Warehouse:
    return Warehouse.of(spark, out_dir)


def load(write: Callable, table: str, rows: list[dict]) -> None:
    write(
        table,
        write.__self__.spark.createDataFrame(
            as_arrow(table, rows), TABLE_SCHEMAS[table]
        ),
    )


def listing(listing_id: int, name: str | None, **overrides) -> dict:
    return {
        "listing_id": listing_id,
        "product_name": name,
        "created_at": day(1),
        **overrides,
    }


@contextmanager
def running(spark, stream: Callable) -> Iterator[Callable]:
    """Run a stream in the background and yield a function that polls for an expected result."""

    def wait_for(read: Callable, expected) -> None:
        deadline = time.monotonic() + 120
        while time.monotonic() < deadline and not future.done():
            with suppress(FileNotFoundError):
                if read() == expected:
                    return
            time.sleep(0.5)
        assert not future.done() or future.result()
        assert read() == expected

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(stream, every="1 second")
        try:
            yield wait_for
        finally:
            while not future.done():
                for query in spark.streams.active:
                    query.processAllAvailable()
                    query.stop()
                time.sleep(0.2)
        future.result()


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_hourly_crawl_quality", "raw_listings"),
        ("stream_distinct_listings", "raw_listings"),
        ("stream_landing_to_staging", "raw_listings"),
        ("stream_price_drop_alerts", "stg_products"),
    ],
)
def test_stream_matches_expected_sql_after_source_overwrite(
    spark, awkward_dir, tmp_path, out_dir, warehouse, name, table
):
    rows = read_rows(awkward_dir, table)
    stream = get_entry_points()[name]
    load(warehouse.replace, table, rows[::2])
    stream(spark, out_dir, out_dir)
    load(warehouse.append, table, rows[1::2])
    load(warehouse.replace, table, rows[::3])
    load(warehouse.append, table, rows[1::3])

    pq.write_table(warehouse.read(table).toArrow(), tmp_path / f"{table}.parquet")
    assert_matches_sql(
        stream(spark, out_dir, out_dir).toArrow(), load_expected_sql(name), tmp_path
    )


def test_aborted_load_with_visible_files_starts_new_generation(
    spark, out_dir, warehouse
):
    source = TableStreamSource(warehouse.out_dir, "raw_listings")
    load(warehouse.append, "raw_listings", [listing(1, "A")])
    warehouse.read("raw_listings").write.parquet(
        f"{out_dir}/raw_listings/00000002-append"
    )
    assert source.generation() == 0
    load(warehouse.append, "raw_listings", [listing(2, "B")])
    assert source.generation() == 2


def test_file_is_ingested_once_across_batch_and_stream(
    spark, tmp_path, out_dir, warehouse
):
    jobs = [import_crawl_files, stream_crawl_files_to_landing]
    for name, job_order in (("A", jobs), ("B", jobs[::-1])):
        crawl_dir = write_files(
            tmp_path / "in", {f"a_1_{name}.json": make_crawl_json(**{name: 1})}
        )
        for job in job_order:
            job(spark, out_dir, out_dir, crawl_dir=crawl_dir)
    ingested = values(warehouse.read("raw_listings"), "listing_id", "product_name")
    assert (
        ingested == [(1, "A"), (2, "B")] and warehouse.read("landed_files").count() == 2
    )


def test_file_stream_resumes_after_crash(
    spark, tmp_path, out_dir, warehouse, monkeypatch
):
    file_names = [".x_1_2.json", "_a_1_2.json", "a_1_10:30.json", "a_1_{*}%20.json"]

    def write_and_ingest(*new_files: str):
        crawl_dir = write_files(
            tmp_path / "in", dict.fromkeys(new_files, make_crawl_json(A=1))
        )
        options = {"crawl_dir": crawl_dir, "files_per_batch": 2}
        return stream_crawl_files_to_landing(spark, None, out_dir, **options)

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(files, "_report_streamed_files", None)
        write_and_ingest(*file_names[:3])
    assert warehouse.read("raw_listings").count() == 2
    assert values(write_and_ingest(file_names[3]), "file_name") == file_names
    assert values(warehouse.read("landed_files"), "file_name") == file_names


def test_running_query_ingests_new_files_without_restart(
    spark, tmp_path, out_dir, warehouse
):
    crawl_dir = write_files(tmp_path / "in", {"a_1_0.json": make_crawl_json(A=1)})
    stream = partial(
        stream_crawl_files_to_landing, spark, None, out_dir, crawl_dir=crawl_dir
    )

    def read_product_names() -> list:
        return values(warehouse.read("raw_listings"), "product_name")

    with running(spark, stream) as wait_for:
        wait_for(read_product_names, ["A"])
        (query,) = spark.streams.active
        write_files(tmp_path / "in" / "2025-11-02", {"a.tmp": make_crawl_json(B=1)})
        (tmp_path / "in/2025-11-02/a.tmp").rename(tmp_path / "in/2025-11-02/a_2_0.json")
        wait_for(read_product_names, ["A", "B"])
        assert query.isActive


def test_running_stream_processes_appends_and_overwrites(
    spark, out_dir, warehouse, monkeypatch
):
    monkeypatch.setattr(runner, "WATCH_SECONDS", 1)

    def read_latest_prices() -> list:
        prices_df = KeyedTable.stored(warehouse, "latest_prices").read()
        return values(prices_df, "sale_price_vnd", "first_seen_at")

    load(warehouse.replace, "stg_products", [make_staged_row(1, "A", 1, on=1)])
    with running(
        spark, partial(stream_latest_prices, spark, out_dir, out_dir)
    ) as wait_for:
        wait_for(read_latest_prices, [(1, day(1))])
        load(warehouse.append, "stg_products", [make_staged_row(2, "A", 3, on=3)])
        wait_for(read_latest_prices, [(3, day(1))])
        load(warehouse.replace, "stg_products", [make_staged_row(1, "A", 2, on=2)])
        wait_for(read_latest_prices, [(2, day(2))])


def test_metrics_have_one_entry_per_batch_across_restarts(
    spark, out_dir, warehouse, monkeypatch
):
    def append_and_stage(*rows: dict) -> None:
        load(warehouse.append, "raw_listings", list(rows))
        stream_landing_to_staging(spark, out_dir, out_dir)

    rejected = [listing(2, " ", price=" nan"), listing(3, "B ", crawl_date="never")]
    append_and_stage(listing(1, "A"), *rejected)
    with monkeypatch.context() as stopped_after_commit:
        stopped_after_commit.setattr(
            ledger.BatchMetricsStore, "_enter", lambda *_: None
        )
        stopped_after_commit.setattr(ledger, "REPORT_SECONDS", 1)
        append_and_stage(listing(4, None), listing(5, "C"))
    with monkeypatch.context() as stopped_before_commit, pytest.raises(
        StreamingQueryException
    ):
        stopped_before_commit.setattr(ledger.BatchMetricsStore, "expect", None)
        append_and_stage(listing(6, "D"))
    append_and_stage(listing(7, "E"))

    metrics_df = ledger.BatchMetricsStore(
        warehouse.out_dir / METRICS_FOLDER, OUTCOMES
    ).read(0)
    assert values(metrics_df, "batch", "rows_read", *OUTCOMES, "is_recount") == [
        (0, 3, 1, 1, 1, False),
        (1, 2, 1, 1, 0, True),
        (2, 1, 1, 0, 0, True),
        (3, 1, 1, 0, 0, False),
    ]
    assert values(warehouse.read("stg_products"), "row_id") == [1, 5, 6, 7]
    rejected_df = (
        warehouse.read("rejected_listings")
        .filter("listing_id < 4")
        .orderBy("listing_id")
    )
    assert to_tuples(rejected_df.drop("reason").toArrow()) == to_tuples(
        as_arrow("raw_listings", rejected)
    )


def test_alternating_batch_and_stream_staging_creates_no_duplicates(
    spark, out_dir, warehouse
):
    for listing_id, job in enumerate([stream_landing_to_staging, stage_listings] * 2):
        load(warehouse.append, "raw_listings", [listing(listing_id, "A")])
        job(spark, out_dir, out_dir)
        assert values(warehouse.read("stg_products"), "row_id") == list(
            range(listing_id + 1)
        )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_price_drop_alerts", "stg_products"),
        ("stream_product_dimension", "crawl_files"),
    ],
)
def test_truncating_source_table_clears_stream_output(
    spark, warehouse, out_dir, name, table
):
    file = {
        "file_name": "a_1_1.json",
        "modified_at": day(1),
        "content": make_crawl_json(A=5),
    }
    rows = {
        "stg_products": [make_staged_row(1, "A"), make_staged_row(2, "A", 50, on=2)],
        "crawl_files": [file],
    }
    for source_rows, expected_count in ((rows[table], 1), ([], 0)):
        load(warehouse.replace, table, source_rows)
        assert (
            get_entry_points()[name](spark, out_dir, out_dir).count() == expected_count
        )
