"""Tests for the crawl folder data source: partitioning and exactly-once offset tracking."""

import json
import os
import time
from pathlib import Path

import pytest

from shelfline.plans.landing import import_crawl_files
from shelfline.sources import crawl_source
from shelfline.sources.crawl_folder import list_crawl_files
from shelfline.sources.crawl_source import (
    CrawlFolderSource,
    FolderReader,
    FolderStreamReader,
)
from tests.tables import make_crawl_json, day, values, write_files


class StreamReaderDriver:
    """Drives a stream reader the way Spark does, round-tripping offsets through JSON."""

    def __init__(self, folder: Path, **options):
        self.options = {"path": str(folder), **options}
        self.reader = FolderStreamReader(self.options)
        self.offsets = [self.reader.initialOffset()]

    def restart(self, **options) -> None:
        self.reader = FolderStreamReader(self.options | options)

    def next_batch(self) -> list[str]:
        self.offsets.append(json.loads(json.dumps(self.reader.latestOffset())))
        return self.last_batch()

    def last_batch(self) -> list[str]:
        partitions = self.reader.partitions(*self.offsets[-2:])
        batches = (
            batch for partition in partitions for batch in self.reader.read(partition)
        )
        return sorted(
            name for batch in batches for name in batch["file_name"].to_pylist()
        )


@pytest.fixture
def object_store(monkeypatch):
    """Simulate an object store: a file's arrival time is its mtime, and directories have none."""

    def get_arrival_time(_, info) -> int | None:
        return info.mtime_ns // 1000 if info.is_file else None

    monkeypatch.setattr(crawl_source, "_arrival", get_arrival_time)


@pytest.fixture
def listed_days(monkeypatch) -> list[str]:
    days, original_list = [], FolderStreamReader._list

    def list_spy(reader, folder, day=""):
        days.extend(filter(None, [day]))
        return original_list(reader, folder, day)

    monkeypatch.setattr(FolderStreamReader, "_list", list_spy)
    return days


def test_source_loads_via_spark_read_format(spark, tmp_path):
    files = {"_a": "1", ".b": "", "c:d": "é"}
    write_files(tmp_path / "2025-11-21", {"e": "2"})
    write_files(tmp_path / "other", {"f": "3"})
    spark.dataSource.register(CrawlFolderSource)
    files_df = spark.read.format("crawl_folder").load(write_files(tmp_path, files))
    actual = {row.file_name: row.content.decode() for row in files_df.collect()}
    assert actual == files | {"2025-11-21/e": "2"}


def test_file_listing_uses_one_task_per_day(spark, tmp_path):
    for day_number in range(1, 6):
        write_files(
            tmp_path / f"2025-11-0{day_number}",
            {"a_b_c.json": make_crawl_json(A=day_number)},
        )
    assert list_crawl_files(spark, [str(tmp_path)], "*").rdd.getNumPartitions() == 6
    landed_df = import_crawl_files(
        spark, None, crawl_dir=str(tmp_path), first_day="2025-11-04"
    )
    assert values(landed_df, "file_name") == [
        "2025-11-04/a_b_c.json",
        "2025-11-05/a_b_c.json",
    ]


def test_partitions_are_balanced_by_size(tmp_path):
    write_files(tmp_path, {str(n): "x" * 10_000 * n for n in range(30)})
    partitions = FolderReader(
        {"path": str(tmp_path), "taskBytes": "500000"}
    ).partitions()
    sizes = [sum(file.size for file in partition.value[0]) for partition in partitions]
    assert len(sizes) == 10 and max(sizes) < 1.3 * min(sizes)


def test_batch_replay_is_deterministic_after_new_files_arrive(tmp_path):
    stream = StreamReaderDriver(Path(write_files(tmp_path, {"b": ""}, day(9))))
    assert stream.next_batch() == ["b"]
    write_files(tmp_path, {"a": ""}, day(1))
    stream.restart()
    assert stream.last_batch() == ["b"]
    assert stream.next_batch() == ["a"]
    stream.restart()
    assert stream.next_batch() == [] and stream.offsets[-1] == stream.offsets[-2]


def test_max_files_per_batch_applies_across_restarts_and_timestamp_ties(
    tmp_path, object_store
):
    for day_number in (1, 2):
        write_files(
            tmp_path, {f"{day_number}{letter}": "" for letter in "abc"}, day(day_number)
        )
    stream = StreamReaderDriver(tmp_path, maxFilesPerBatch="2")
    batches = []
    while batch := stream.next_batch():
        batches.append(batch)
        stream.restart(after=json.dumps(stream.offsets[-1]))
    assert batches == [["1a", "1b"], ["1c", "2a"], ["2b", "2c"]]


def test_offset_size_is_bounded_and_late_files_are_read(tmp_path, object_store):
    stream = StreamReaderDriver(
        Path(write_files(tmp_path, {"from the future": ""}, day(9999)))
    )
    assert stream.next_batch() == ["from the future"]
    for day_number in range(1, 30):
        write_files(tmp_path, {f"{day_number}": ""}, day(day_number))
        assert stream.next_batch() == [f"{day_number}"]
        write_files(tmp_path, {f"{day_number} slow": ""}, day(day_number - 0.04))
        assert stream.next_batch() == [f"{day_number} slow"]
    assert max(len(offset["recent"]) for offset in stream.offsets) == 3


def test_closed_day_directories_are_not_relisted(tmp_path, object_store, listed_days):
    for day_number in (1, 30):
        write_files(tmp_path / f"2025-11-{day_number:02}", {"a": ""}, day(31))
    stream = StreamReaderDriver(tmp_path)
    assert stream.next_batch() == ["2025-11-01/a", "2025-11-30/a"]
    listed_days.clear()
    write_files(tmp_path / "2025-11-30", {"late": ""}, day(40))
    assert stream.next_batch() == ["2025-11-30/late"] and listed_days == ["2025-11-30"]


def test_detects_old_file_moved_into_any_day_directory_on_local_disk(
    tmp_path, listed_days
):
    old_file = Path(write_files(tmp_path / "elsewhere", {"old": ""}, day(-400)), "old")
    for name in ("2020-01-01", "2020-01-02", "2020-01-03"):
        write_files(tmp_path / name, {"a": ""})
        time.sleep(0.3)
    stream = StreamReaderDriver(tmp_path, settleSeconds="0.1")
    assert len(stream.next_batch()) == 3
    listed_days.clear()
    os.link(old_file, tmp_path / "2020-01-01" / "old")
    assert stream.next_batch() == ["2020-01-01/old"] and "2020-01-02" not in listed_days
