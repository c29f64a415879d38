"""Tests that parsing JSON in byte ranges matches a full parse. Corrupt inputs are synthetic."""

import json

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from shelfline.plans.landing import import_crawl_files, land_unified_crawl_file
from shelfline.schema import LISTING_COLUMNS
from shelfline.sources import json_ranges
from shelfline.sources.array_file import (
    UnusableFileError,
    resolve_record_positions,
    resolve_start_states,
)
from shelfline.sources.json_ranges import ByteRange, effect, outline, record_runs
from shelfline.sources.run_log import RunLog
from shelfline.sources.warehouse import Warehouse
from tests.tables import make_crawl_json, values, write_files

TEXTS = st.text('"\\,[]{}:é\n a', max_size=6) | st.just("data")
VALUES = st.recursive(
    TEXTS | st.integers(0, 9) | st.none(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(TEXTS, children, max_size=3),
    max_leaves=6,
)
RECORDS = st.lists(st.dictionaries(TEXTS, VALUES, max_size=2), max_size=5)
DOCUMENTS = st.builds(
    json.dumps,
    RECORDS | st.dictionaries(TEXTS, RECORDS | VALUES, max_size=4),
    indent=st.sampled_from([None, 1]),
    ensure_ascii=st.booleans(),
)


@st.composite
def damaged_documents(draw) -> str:
    text = draw(DOCUMENTS)
    start = draw(st.integers(0, len(text)))
    end = start + draw(st.integers(0, 2))
    return text[:start] + draw(st.text('"\\,[]{}: 1', max_size=2)) + text[end:]


def parse_whole_document(text: str) -> list | None:
    try:
        document = json.loads(text, object_pairs_hook=tuple, parse_constant=int)
    except ValueError:
        return None
    if isinstance(document, tuple):
        arrays = [(key, value) for key, value in document if isinstance(value, list)]
        document = dict(arrays).get("data", arrays[0][1] if arrays else None)
    is_record_list = isinstance(document, list) and all(
        isinstance(item, tuple) for item in document
    )
    return document if is_record_list and document else None


def parse_in_ranges(text: str, range_bytes: int) -> list | None:
    file = pa.BufferReader(text.encode())
    ranges = [
        ByteRange(n, min(n + range_bytes, file.size()))
        for n in range(0, file.size() or 1, range_bytes)
    ]
    try:
        ranges = resolve_start_states(
            ranges, [next(effect(file, split)) for split in ranges]
        )
        ranges, array = resolve_record_positions(
            ranges, [next(outline(file, split)) for split in ranges]
        )
    except UnusableFileError:
        return None
    batches = [
        (n, parse_whole_document(batch))
        for split in ranges
        for n, batch in record_runs(file, split, array)
    ]
    if not all(records for _, records in batches):
        return None
    indexed_records = [
        pair for offset, records in batches for pair in enumerate(records, offset)
    ]
    assert [position for position, _ in indexed_records] == list(
        range(len(indexed_records))
    )
    return [record for _, record in indexed_records] or None


@settings(deadline=None, max_examples=600)
@given(DOCUMENTS | damaged_documents(), st.integers(1, 40))
@example('{"a": [{"x": 1}], "d\\u0061ta": [{}, {}], "data": 7, "b": {"data": [{}]}}', 3)
@example('{"a": {"data": [{}]}, "b": [{"x": "\\\\\\\\\\\\\\""}]}', 1)
def test_range_parse_matches_full_parse(text, step):
    assert parse_in_ranges(text, step) == parse_whole_document(text)


@pytest.mark.parametrize(
    "text",
    [
        *(
            "[{}][{}]",
            "[{}],",
            "[{},]",
            "[,{}]",
            "[{}}",
            "[{} {}]",
            "[{}]][",
            '[{}]""',
            "[{}] x",
        ),
        *(
            '{"a": [{}]]',
            '{"a": [{}],}',
            '{"a" [{}]}',
            '{"a": [{}], "b": NaN}',
            '{"a": [{}] [{}]}',
        ),
        *(
            '{"a": [{}], "b": [1 2]}',
            '{"a": [{}], "b": {"c": [}]}}',
            '{"a": [{}]}{"a": [{}]}',
        ),
    ],
)
def test_detects_malformed_json_at_any_position(text):
    assert [parse_in_ranges(text, step) for step in (1, 2, 5, 99)] == [None] * 4


def test_record_can_span_ranges_up_to_size_limit(monkeypatch):
    text = json.dumps([{"a": "\\" * 5000}, {"b": "]," * 2000}])
    monkeypatch.setattr(json_ranges, "_RUN_BYTES", 16)
    assert parse_in_ranges(text, 700) == parse_whole_document(text)
    monkeypatch.setattr(json_ranges, "LARGEST_PIECE_BYTES", 256)
    with pytest.raises(ValueError, match="too large"):
        parse_in_ranges(text, 700)


def test_parallel_landing_matches_file_import(spark, tmp_path, out_dir):
    record = '{"Pin": "%d \\"},{\\\\", "Giá": 1.50, "RAM": [1, {"a": "é"}], "ROM": 1, "ROM": ""}'
    text = "[" + ",\n".join(record % number for number in range(300)) + "]"
    files = {
        "a_b_c.json": text,
        "_any:name": f'{{"tags": ["x"], "data": {text}, "n": 1}}',
    }
    crawl_dir = write_files(tmp_path / "in", files)
    imported_df = import_crawl_files(spark, None, crawl_dir=crawl_dir)
    warehouse = Warehouse.of(spark, out_dir)
    for name in files:
        file = f"{crawl_dir}/{name}"
        landed_df = land_unified_crawl_file(
            spark, None, out_dir, file=file, range_bytes=2000
        )
        assert values(landed_df, *landed_df.columns) == values(
            imported_df, "position", *LISTING_COLUMNS
        )
        assert len(landed_df.inputFiles()) > 10
        assert warehouse.last_report("land_unified_crawl_file")["records"] == 300


def test_unusable_file_is_reported_and_not_loaded(spark, tmp_path, out_dir):
    warehouse = Warehouse.of(spark, out_dir)
    valid_json = make_crawl_json(A=1, B=2, C=3)

    def load_and_get_status(text: str | None) -> str:
        files = {} if text is None else {"unified_crawl.json": text}
        landed_df = land_unified_crawl_file(
            spark, write_files(tmp_path / "in", files), out_dir
        )
        assert landed_df.isEmpty() or text == valid_json
        return warehouse.last_report("land_unified_crawl_file")["status"]

    assert [load_and_get_status(None), load_and_get_status(valid_json)] == [
        "missing",
        "ok",
    ]
    assert [load_and_get_status(""), load_and_get_status("[ ]")] == ["empty"] * 2
    assert [
        load_and_get_status(valid_json[:-9]),
        load_and_get_status(valid_json.replace('"3', '3"')),
    ] == ["corrupt"] * 2
    assert [
        load_and_get_status(f"{valid_json[:-1]}, 7]"),
        load_and_get_status('{"a": 1}'),
    ] == ["wrong_shape"] * 2
    assert values(warehouse.read("raw_listings"), "product_name") == ["A", "B", "C"]
    assert values(RunLog(warehouse).all_runs(), "status") == ["failed"] * 7 + [
        "success"
    ]
