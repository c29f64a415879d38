"""Unit tests for column functions using hand-picked inputs."""

import sys
import unicodedata
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from shelfline.functions import (
    dates,
    fingerprints,
    json_text,
    prices,
    specs,
    tags,
    text,
    urls,
)
from shelfline.operators.calendar import build_calendar


@pytest.fixture
def check(spark):
    def check_cases(column_func, cases: dict) -> None:
        input_df = spark.createDataFrame([(value,) for value in cases], "value string")
        assert (
            dict(input_df.select("value", column_func(col("value"))).collect()) == cases
        )

    return check_cases


def to_decimal_cases(cases: dict) -> dict:
    return {
        raw_value: amount and Decimal(amount) for raw_value, amount in cases.items()
    }


def test_whitespace_matches_unicode_definition(check):
    spaces = {c for c in map(chr, range(sys.maxunicode)) if c.isspace()} - set(
        "\x1c\x1d\x1e\x1f"
    )
    assert set(text.WHITESPACE) == spaces
    check(text.strip, {f"{space}a{space}b{space} ": f"a{space}b" for space in spaces})
    check(
        text.has_value,
        dict.fromkeys(spaces, False) | {"\x1f": True, " a ": True, None: None},
    )


def test_null_if_missing_is_case_sensitive_and_preserves_padding(check):
    check(
        text.null_if_missing, {" nan\n": None, "<NA>": None, "NaN": "NaN", " x ": " x "}
    )


def test_parse_price_handles_mixed_locales(check):
    valid_cases = {
        "24.990.000đ": "24990000",
        "5.990.000₫": "5990000",
        "1.234,56": "1234.56",
        "1,234.56": "1234.56",
        "1,234": "1234",
        "1,2345": "1.23",
        "12,5": "12.5",
        "1,234,567": "1234567",
        "-5": "5",
        "9999999999999.99": "9999999999999.99",
    }
    invalid_cases = dict.fromkeys(
        [None, "", ".", "1.2,3,4", "24.990.000đ 27.990.000đ", "٣"]
    )
    common_cases = to_decimal_cases(valid_cases | invalid_cases)
    check(
        prices.parse_price,
        common_cases | to_decimal_cases({"990.000đ": "990", "2.675": "2.68"}),
    )
    vietnamese_cases = common_cases | to_decimal_cases(
        {"990.000đ": "990000", "2.6755": "2.68"}
    )
    check(lambda value: prices.parse_price(value, "vi"), vietnamese_cases)
    with pytest.raises(ValueError):
        prices.parse_price("price", "fr")


def test_parse_whole_dong(check):
    cases = {
        "990.000đ": 990000,
        "5.990.000₫": 0,
        "100.00": 10000,
        " -5 ": -5,
        "1e3": 0,
        None: 0,
    }
    check(prices.parse_whole_dong, cases)


def test_parse_crawl_date(check):
    date_only_inputs = ["21/11/2025", " 2025-11-21\n", "21-11-2025", "20251121"]
    invalid_inputs = [
        "31/02/2025",
        "1/1/2025 0:0:60",
        "1/1/0000",
        "20251321",
        "2025",
        "1/2-2025",
        "",
    ]
    check(
        dates.parse_crawl_date,
        dict.fromkeys(date_only_inputs, datetime(2025, 11, 21))
        | dict.fromkeys(invalid_inputs)
        | {"1/2/2025 8:30:5": datetime(2025, 2, 1, 8, 30, 5)},
    )


def test_tags_follow_rule_precedence(check):
    brands = {"SAMSUNG CASE FOR IPHONE": "Apple", "POCO X7": "Xiaomi", "IPAD": "Other"}
    check(tags.brand_of, brands | {None: "Other"})
    categories = {
        "TAB FLIP": "Foldable",
        "NOKIA PORTABLE": "Tablet",
        None: "Smartphone",
    }
    check(tags.category_of, categories)
    sources = {
        "The Gioi Di Dong": "tgdd",
        "Chợ Máy": "chợmáy",
        "  ": "unknown",
        "\t": "\t",
    }
    check(tags.source_key_of, sources)


def test_parses_storage_and_battery_capacity(check):
    storage_cases = {
        "8GB + 4GB": 8,
        "LPDDR5, 1,5 tb": 1536,
        "512 Mb": 0.5,
        ".5GB": 5,
        "8. GB 2GB": 2,
    }
    check(
        specs.gigabytes,
        storage_cases | dict.fromkeys(["1.2.3 GB 4GB", "8", "9" * 400 + "GB", None]),
    )
    battery_cases = {
        "4.550mAh": 4550,
        "33 W, 5,000 MAH": 5000,
        "9999999999 mAh": None,
        "big": None,
    }
    check(specs.milliamp_hours, battery_cases)


def test_url_resolution_follows_rfc_3986(check):
    relative_cases = {
        "g": "/b/c/g",
        "./g/": "/b/c/g/",
        "/g": "/g",
        "?y": "/b/c/d;p?y",
        "#s": "/b/c/d;p?q#s",
        "g?": "/b/c/g?",
        ".": "/b/c/",
        "..": "/b/",
        "../../../g": "/g",
        "/./g": "/g",
        "..g": "/b/c/..g",
        "g//../h": "/b/c/g/h",
        "g;x=1/../y": "/b/c/y",
        "g?y/../x": "/b/c/g?y/../x",
        "g#s/./x": "/b/c/g#s/./x",
    }
    absolute_cases = {
        "g:h": "g:h",
        "//g": "http://g",
        "HTTPS://X/a/../B": "HTTPS://X/B",
    }

    def make_resolver(base_url: str):
        return lambda href: urls.remove_dot_segments(
            urls.resolve_url(lit(base_url), href)
        )

    expected = {
        href: f"http://a{path}" for href, path in relative_cases.items()
    } | absolute_cases
    check(make_resolver("http://a/b/c/d;p?q#f"), expected)
    check(make_resolver("http://a?x=/y/"), {"g": "http://a/g"})


def test_slug_generation(check):
    name = "Điện thoại Ưu Đãi (8GB/256GB)"
    variants = [name, name.upper(), unicodedata.normalize("NFD", name)]
    check(
        urls.slugify,
        dict.fromkeys(variants, "dien-thoai-uu-dai-8gb-256gb") | {"+!": None},
    )
    check(urls.url_slug, {"http://a.b/X_1.v2.html/?q=/z#f": "x-1-v2", "/.html": None})


def test_record_hash_and_fingerprints(spark):
    rows = [("a", None, " đ"), ("a||", "", "b"), ("a", "||", "b"), ("a", "", "đ")]
    columns = ["x", "y", "z"]
    hash_exprs = (
        fingerprints.record_hash(columns),
        fingerprints.content_fingerprint(columns),
        fingerprints.exact_fingerprint(columns),
    )
    hashed_df = spark.createDataFrame(rows, columns).select(*hash_exprs)
    record_hashes, content_hashes, exact_hashes = zip(*hashed_df.collect())
    assert (
        record_hashes[0]
        == "e0e006973f37a042d39e9bb40875eb4dd167ff4ee36d34a9cec329592803b2f3"
    )
    assert [
        len(set(hashes)) for hashes in (record_hashes, content_hashes, exact_hashes)
    ] == [2, 3, 4]


def test_string_lists_are_parsed_strictly(check):
    malformed = [
        '["a"',
        '["a"] x',
        '["a"],["b"]',
        "['a']",
        '["a",1]',
        '["a",null]',
        '[["a"]]',
        "",
    ]
    valid_cases = {' ["a\\"]", "\\\\"]\n': ['a"]', "\\"], "[]": []}
    check(
        json_text.parse_string_list,
        valid_cases | dict.fromkeys([*malformed, '["a"]]}', None]),
    )


def test_calendar_matches_standard_library(spark):
    rows = build_calendar(spark, quarters=True).collect()
    assert len(rows) == 7670
    for offset, row in enumerate(rows):
        day = date(2005, 1, 1) + timedelta(offset)
        monday = day - timedelta(day.weekday())
        quarter = (day.month + 2) // 3
        sunday_week = int(f"{day:%U}") + 1
        monday_week = int(f"{day:%W}") + 1
        assert tuple(row) == (
            *(offset + 1, day, offset + 1, (day.year - 2005) * 12 + day.month),
            *(
                f"{day:%A}",
                f"{day:%B}",
                f"{day:%Y}",
                f"{day:%Y-%b}",
                day.day,
                int(f"{day:%j}"),
            ),
            *(sunday_week, f"{day.year}-W{sunday_week:02d}", monday - timedelta(1)),
            *(monday_week, f"{day.year}-W{monday_week:02d}", monday),
            *("Non-Holiday", "Weekend" if day.weekday() > 4 else "Weekday"),
            *(f"Q{quarter}", (day.year - 2005) * 4 + quarter),
        )


def test_calendar_extension_continues_surrogate_keys(spark):
    assert (
        build_calendar(spark, date(2026, 1, 1), date(2026, 1, 1)).first().date_sk
        == 7671
    )
