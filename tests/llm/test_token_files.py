import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from shelfline.llm import tokenizing
from shelfline.llm.queries import token_file_index
from shelfline.llm.token_files import read_token_files, write_token_files
from shelfline.llm.tokenizing import Encoder, tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.tables import read_rows, values

WORD_BPE, BYTE_BPE = map(tokenizer_file, ("word_bpe_49k.json", "byte_bpe_50k.json"))
ENCODERS = {
    path: Encoder(Path(path).read_text("utf-8")) for path in (WORD_BPE, BYTE_BPE)
}
REFERENCE_TOKENIZERS = {path: Tokenizer.from_file(path) for path in ENCODERS}
TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0　́\0aE1.~İΣ漢😀",
    "'s",
    "the",
    "<|endoftext|>",
]


def reference_token_ids(text: str | None, path: str = WORD_BPE) -> list[int]:
    return REFERENCE_TOKENIZERS[path].encode(text or "", add_special_tokens=False).ids


def test_word_cache_is_enabled_only_if_tokenizer_drops_whitespace():
    assert ENCODERS[WORD_BPE].by_word and not ENCODERS[BYTE_BPE].by_word


@pytest.mark.parametrize("path", ENCODERS)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=300)
def test_encoder_matches_reference_tokenizer(path, texts):
    ids, offsets = ENCODERS[path].encode(pa.array(["left out", *texts])[1:])
    actual = [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])]
    assert actual == [reference_token_ids(text, path) for text in texts]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 5000)
    for step in range(1, 6):
        text = " ".join(f"w{n * step}" for n in range(300))
        assert ENCODERS[WORD_BPE].encode(pa.array([text]))[
            0
        ].tolist() == reference_token_ids(text)


@pytest.mark.parametrize(("path", "end_id"), [(WORD_BPE, 2), (BYTE_BPE, 70_000)])
def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, as_if_large, tmp_path, path, end_id
):
    rows = [(None, "no id"), (-5, "long text " * 600_000), (0, "twice"), (0, "twice")]
    rows += list(enumerate(EDGE_CASE_TEXTS, 1))
    output_dir = str(tmp_path / "token files")
    write_token_files(
        with_conflicting_columns(documents(spark, rows[::-1])), output_dir, path, end_id
    )
    ids = [[*reference_token_ids(text, path), end_id] for _, text in rows]
    offsets = accumulate(map(len, ids), initial=0)
    expected = [
        (offset, row[0], len(tokens), tokens)
        for offset, row, tokens in zip(offsets, rows, ids)
    ]
    assert (
        values(
            read_token_files(spark, output_dir), "start", "doc_id", "n_tokens", "ids"
        )
        == expected
    )


def test_files_are_flat_arrays_tracked_by_manifest(spark, as_if_large, out_dir):
    texts = [f"text number {number}" for number in range(40)]
    write_token_files(documents(spark, enumerate(texts)), out_dir, WORD_BPE, 2)
    (Path(out_dir) / "000000-lostattempt.tokens").write_bytes(b"\1\1")
    parts = spark.read.parquet(f"{out_dir}/manifest").orderBy("part").collect()
    part_tokens = [
        np.memmap(f"{out_dir}/{part.name}.tokens", "<u2", "r").tolist()
        for part in parts
    ]
    assert len(parts) > 1 and sum(part_tokens, []) == [
        i for t in texts for i in [*reference_token_ids(t), 2]
    ]
    assert [part.base for part in parts] == list(
        accumulate(map(len, part_tokens[:-1]), initial=0)
    )
    assert read_token_files(spark, out_dir).count() == 40

    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), out_dir, WORD_BPE, 2)
    Path(f"{out_dir}/{parts[0].name}.tokens").write_bytes(b"\1\1")
    with pytest.raises(PythonException, match="sizes in the manifest"):
        read_token_files(spark, out_dir).collect()


def test_empty_table_round_trips(spark, out_dir):
    write_token_files(documents(spark, []), out_dir, WORD_BPE, 2)
    assert read_token_files(spark, out_dir).count() == 0


def test_query_matches_reference_on_sample_corpus(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"])
    ids = [np.array([*reference_token_ids(row["text"]), 2], "<u4") for row in rows]
    offsets = accumulate(map(len, ids), initial=0)
    expected = [
        (r["doc_id"], offset, len(tokens), zlib.crc32(tokens))
        for r, offset, tokens in zip(rows, offsets, ids)
    ]
    index_df = token_file_index(spark, sample_dir)
    assert values(index_df, *index_df.columns) == expected
