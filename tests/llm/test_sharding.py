import random
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql.functions import col, spark_partition_id

from shelfline.llm.queries import document_shards
from shelfline.llm.sharding import assign_shards, jump_hash, write_shards
from shelfline.operators.skew import MAX_GROUP_ROWS_SETTING
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, table, with_conflicting_columns
from tests.tables import read_rows, values


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in values(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


@pytest.mark.parametrize("shards", [1, 2, 40, 1000, 2**31 - 1])
def test_jump_hash_matches_published_algorithm(spark, shards):
    rng = random.Random(shards)
    keys = [0, 1, -1, 2**63 - 1, -(2**63), 2**32 - 1]
    keys += [rng.getrandbits(64) - 2**63 for _ in range(2000)]
    result_df = table(spark, "key long", zip(keys)).withColumn(
        "shard", jump_hash(col("key"), shards)
    )
    assert dict(result_df.collect()) == {
        key: reference_jump_hash(key, shards) for key in keys
    }


def test_adding_a_shard_moves_only_a_proportional_share_of_rows(
    spark, sample_dir, as_if_large
):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(sample_dir, "documents")
    }
    sharded_df = document_shards(spark, sample_dir)
    assert_contiguous_slots(sharded_df)
    rows = sharded_df.collect()
    for row in rows:
        text = texts.pop(row.doc_id)
        key = xxhash.xxh64_intdigest(str(row.doc_id).encode(), 42)
        assert (row.size, row.text_crc32, row.law) == (
            len(text) + 16,
            zlib.crc32(text),
            "key",
        )
        assert row.shard == reference_jump_hash(key, 40) and row.grown_shard in (
            row.shard,
            40,
        )
    assert not texts
    assert 0.4 < sum(row.grown_shard == 40 for row in rows) / (len(rows) / 41) < 1.6


def test_edge_case_rows_get_same_slots_regardless_of_partitioning(spark, settings):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (1, ""),
        (1, "other"),
        (None, "a"),
        (None, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    sharded_df = assign_shards(docs, 3)
    assert_contiguous_slots(sharded_df)
    assert sorted(sharded_df.columns) == sorted(docs.columns)
    baseline = values(sharded_df, "doc_id", "text", "shard", "slot")
    assert Counter(row[:2] for row in baseline) == Counter(rows)
    settings({"spark.sql.shuffle.partitions": "3"})
    assert (
        values(assign_shards(docs.coalesce(1), 3), "doc_id", "text", "shard", "slot")
        == baseline
    )
    assert assign_shards(documents(spark, []), 3).count() == 0


def test_hot_key_stays_in_one_shard_but_spans_partitions(spark, as_if_large, out_dir):
    docs = documents(spark, [(n, "text", None, "hot") for n in range(2000)])
    sharded_df = assign_shards(docs, 2, key="source")
    assert max(values(sharded_df.groupBy(spark_partition_id()).count(), "count")) < 700
    write_shards(sharded_df, out_dir)
    written_df = spark.read.parquet(out_dir)
    assert_contiguous_slots(written_df)
    assert values(written_df.groupBy("shard").count(), "count") == [2000]


def test_skewed_id_gets_same_slots_when_split_across_partitions(spark, settings):
    rows = (
        [(7, "copy")] * 1500
        + [(None, str(n)) for n in range(400)]
        + [*enumerate("abc")]
    )
    docs = documents(spark, rows)
    columns = ("doc_id", "text", "shard", "slot")
    single_task_rows = values(assign_shards(docs, 3), *columns)
    settings(
        {
            MAX_GROUP_ROWS_SETTING: "100",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    sharded_df = assign_shards(docs, 3)
    assert values(sharded_df, *columns) == single_task_rows
    assert max(values(sharded_df.groupBy(spark_partition_id()).count(), "count")) < 700


def test_null_text_size_is_framing_overhead_only(spark, tmp_path):
    documents(spark, [(1, None), (2, "é")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = values(document_shards(spark, str(tmp_path)), "size", "text_crc32")
    assert actual == [(16, 0), (18, zlib.crc32("é".encode()))]
