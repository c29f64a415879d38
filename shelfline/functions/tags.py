"""Assign brand, category and retailer tags using ordered keyword rules.

Callers should normalize case in a separate projection. If it is inlined into the rules, Spark
repeats the conversion for every keyword.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, nullif, replace

from shelfline.functions.text import match_first_keyword

# Maps keywords in an upper-cased product name to brands, in priority order.
BRANDS = {
    "IPHONE": "Apple",
    "SAMSUNG": "Samsung",
    "XIAOMI": "Xiaomi",
    "OPPO": "Oppo",
    "REALME": "Realme",
    "VIVO": "Vivo",
    "NOKIA": "Nokia",
    "TECNO": "Tecno",
    "HONOR": "Honor",
    "SONY": "Sony",
    "ASUS": "Asus",
    "INFINIX": "Infinix",
    "POCO": "Xiaomi",
    "NOTHING": "Nothing",
    "NUBIA": "Nubia",
    "GOOGLE": "Google",
    "VSMART": "Vsmart",
}

# Maps keywords in an upper-cased product name to device categories, in priority order.
CATEGORIES = {
    "FOLD": "Foldable",
    "FLIP": "Foldable",
    "GALAXY Z": "Foldable",
    "TAB": "Tablet",
    "IPAD": "Tablet",
}

# Maps keywords in a lower-cased URL to the brands shown in crawl summaries, in priority order.
URL_BRANDS = {
    "iphone": "Apple",
    "samsung": "Samsung",
    "xiaomi": "Xiaomi",
    "oppo": "OPPO",
    "tecno": "TECNO",
    "honor": "HONOR",
}

# Maps retailers to the short names used for their exports.
SOURCE_KEYS = {"cellphones": "cellphones", "thegioididong": "tgdd"}


def brand_of(upper_name: Column, rules: Mapping[str, str] = BRANDS) -> Column:
    """Infer the brand from an upper-cased product name, defaulting to ``Other``."""
    return match_first_keyword(upper_name, rules, "Other")


def category_of(upper_name: Column, rules: Mapping[str, str] = CATEGORIES) -> Column:
    """Infer the device category from an upper-cased product name, defaulting to ``Smartphone``."""
    return match_first_keyword(upper_name, rules, "Smartphone")


def infer_brand_from_url(
    lower_url: Column, rules: Mapping[str, str] = URL_BRANDS
) -> Column:
    """Infer the brand from a lower-cased URL, defaulting to ``Khác`` ("other")."""
    return match_first_keyword(lower_url, rules, "Khác")


def source_key_of(source: Column | str) -> Column:
    """Return a retailer's export name in lower case without spaces, or ``unknown`` if missing."""
    normalized = nullif(replace(lower(source), lit(" ")), lit(""))
    return match_first_keyword(
        normalized, SOURCE_KEYS, coalesce(normalized, lit("unknown"))
    )
