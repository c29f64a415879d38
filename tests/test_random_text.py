"""Fuzz the text parsers against pure-Python references with thousands of random and mutated strings.

All inputs are synthetic.
"""

import json
import random
import re
import unicodedata
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import array_size, col

from shelfline.functions.dates import parse_crawl_date
from shelfline.functions.prices import parse_price
from shelfline.functions.specs import gigabytes
from shelfline.functions.urls import slugify
from shelfline.operators.records import parse_files

NUM_CASES = 6000


def generate_random_strings(tokens, max_tokens: int) -> set[str]:
    rng = random.Random(1)
    return {
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens)))
        for _ in range(NUM_CASES)
    }


def mutate_strings(originals: list[str], alphabet: str) -> set[str]:
    rng, texts = random.Random(1), set(originals)
    for _ in range(NUM_CASES):
        text = rng.choice(originals)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        texts.add(text)
    return texts


@pytest.fixture
def differences(spark):
    def find_mismatches(spark_fn, reference_fn, texts) -> list:
        input_df = spark.createDataFrame([(text,) for text in texts], "text string")
        results = input_df.select("text", spark_fn(col("text"))).collect()
        return [
            (text, actual) for text, actual in results if actual != reference_fn(text)
        ]

    return find_mismatches


def plain_price(text: str) -> Decimal | None:
    amount = "".join(character for character in text if character in "0123456789.,")
    separators = [character for character in amount if character in ".,"]
    is_thousands_comma = separators == [","] and len(amount.partition(",")[2]) == 3
    if is_thousands_comma or (len(separators) > 1 and len(set(separators)) == 1):
        amount = amount.replace(separators[0], "")
    elif separators:
        amount = amount.replace(".,".replace(separators[-1], ""), "").replace(",", ".")
    if amount.count(".") > 1 or not amount.strip("."):
        return None
    price = Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return price if price < 10**13 else None


def test_parse_price_matches_reference(differences):
    texts = generate_random_strings(
        ["0", "5", "99", "995", ".", ".", ",", ",", " đ", "-", "e"], 8
    )
    assert differences(parse_price, plain_price, texts) == []


def plain_date(text: str) -> datetime | None:
    text = text.strip()
    for fmt in ("%d/%m/%Y", "%Y-%m-%d", "%d-%m-%Y", "%d/%m/%Y %H:%M:%S", "%Y%m%d"):
        if text.count(" ") == fmt.count(" ") and (fmt != "%Y%m%d" or len(text) == 8):
            try:
                return datetime.strptime(text, fmt)
            except ValueError:
                continue
    return None


def test_parse_crawl_date_matches_reference(differences):
    dates = ["29/2/2024", "2025-11-30", "11-12-1900", "3/4/2025 23:59:50", "20251031"]
    assert (
        differences(parse_crawl_date, plain_date, mutate_strings(dates, "0169/-: T"))
        == []
    )


def plain_gigabytes(text: str) -> float | None:
    for number_match in re.finditer(r"\d([\d.,]*\d)?", text):
        unit = text[number_match.end() :].lstrip(" ")[:2].upper()
        if unit in ("MB", "GB", "TB"):
            amount = number_match[0].replace(",", ".")
            factor = 1024.0 ** ("MGT".index(unit[0]) - 1)
            return float(amount) * factor if amount.count(".") < 2 else None
    return None


def test_gigabytes_matches_reference(differences):
    texts = generate_random_strings(
        ["1", "20", "8", ".", ",", " ", "GB", "mb", "Tb", "x"], 8
    )
    assert differences(gigabytes, plain_gigabytes, texts) == []


def plain_slug(text: str) -> str | None:
    decomposed = unicodedata.normalize("NFD", text.lower().replace("đ", "d"))
    unaccented = "".join(
        char for char in decomposed if unicodedata.category(char) != "Mn"
    )
    return "-".join(re.findall("[a-z0-9]+", unaccented)) or None


def test_slugify_matches_reference(differences):
    latin_chars = [
        *map(chr, [*range(0x20, 0x310), *range(0x1E00, 0x1F00), 0x212A, 0x212B])
    ]
    assert (
        differences(
            slugify,
            plain_slug,
            generate_random_strings(latin_chars + ["a", "-"] * 200, 5),
        )
        == []
    )


def reference_outcome(text: str) -> tuple[str, int | None]:
    try:
        value = json.loads(text)
    except ValueError:
        return ("corrupt" if text.strip() else "empty"), None
    if isinstance(value, dict):
        lists = [v for v in (value.get("data"), *value.values()) if isinstance(v, list)]
        value = lists[0] if lists else None
    if not isinstance(value, list) or not all(
        isinstance(record, dict) for record in value
    ):
        return "wrong_shape", None
    return ("ok" if value else "empty"), len(value)


def test_malformed_json_is_never_partially_parsed(spark):
    originals = [
        '[{"a":"x\\n","b":1.5},{"c":[true,{"d":null}],"e":""}]',
        '{"s":"[{}]","l":[{"a":"\\""}],"data":[{},{}]}',
        '[{"a":"","b":""},{}]',
        "[]",
    ]
    texts = mutate_strings(originals, '[]{}",:\\ \n0e-x\0')
    files_df = spark.createDataFrame(
        [(text, text) for text in texts], "text string, content string"
    )
    parsed_df = parse_files(files_df, unwrap=True).select(
        "text", "status", array_size("records")
    )
    assert [
        row for row in parsed_df.collect() if row[1:] != reference_outcome(row.text)
    ] == []
