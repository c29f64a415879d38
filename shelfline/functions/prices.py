"""Parse price strings in mixed locales into numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    when,
)

from shelfline.functions.text import strip
from shelfline.schema import MONEY_TYPE

# Formats in which dots are thousands separators and a comma, if present, is the decimal separator.
# All other amounts are parsed with commas as thousands separators and a dot as the decimal point.
_COMMA_AFTER_DOTS = r"[\d,]*\.[\d.,]*,\d*"
_SEVERAL_DOTS = r"\d*\.\d*\.[\d.]*"
_SINGLE_DECIMAL_COMMA = r"\d*,(?!\d{3}$)\d*"
_SINGLE_THOUSANDS_DOT = r"\d*\.\d{3}"
_DOT_THOUSANDS_PATTERNS = {
    "auto": (_COMMA_AFTER_DOTS, _SEVERAL_DOTS, _SINGLE_DECIMAL_COMMA),
    "vi": (
        _COMMA_AFTER_DOTS,
        _SEVERAL_DOTS,
        _SINGLE_DECIMAL_COMMA,
        _SINGLE_THOUSANDS_DOT,
    ),
}

_INTEGER_VND_PATTERN = (
    r"^(?:\d+|\d{1,3}(?:\.\d{3})+|\d{1,3}(?:,\d{3})+) ?(?:đ|₫|VND|VNĐ)\z"
)


def parse_price(text: Column | str, locale: str = "auto") -> Column:
    """Parse a price string to an amount with two decimal places, or null if it cannot be parsed.

    Only digits, dots and commas are used, and the decimal separator is inferred from their order.
    A single dot is ambiguous: ``990.000đ`` is 990 under ``auto`` and 990000 under ``vi``.
    """
    if locale not in _DOT_THOUSANDS_PATTERNS:
        raise ValueError(
            f"unknown price locale {locale!r}; choose from {list(_DOT_THOUSANDS_PATTERNS)}"
        )
    amount = regexp_replace(text, "[^0-9.,]+", "")
    uses_dot_thousands = amount.rlike(
        f"^(?:{'|'.join(_DOT_THOUSANDS_PATTERNS[locale])})$"
    )
    ungrouped = replace(amount, when(uses_dot_thousands, ".").otherwise(","))
    return nullif(replace(ungrouped, lit(","), lit(".")), lit("")).try_cast(MONEY_TYPE)


def without_currency(text: Column) -> Column:
    """Convert a single VND amount to a numeric string. Other text is kept to avoid losing detail."""
    return when(
        text.rlike(_INTEGER_VND_PATTERN), parse_price(text, "vi").cast("string")
    ).otherwise(text)


def parse_whole_dong(text: Column | str) -> Column:
    """Parse whole VND with the mart's simpler rule: drop ``đ`` and separators; 0 if invalid."""
    cleaned = strip(regexp_replace(text, "[đ.,]", ""))
    digits = nullif(regexp_extract(cleaned, r"^[+-]?[0-9]+\z", 0), lit(""))
    return coalesce(digits.cast("double"), lit(0.0))
