"""String helpers for whitespace trimming, missing values and keyword matching."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    expr,
    isnull,
    length,
    lit,
    nullif,
    substring,
    try_reflect,
    when,
)

from shelfline.schema import NOT_FOUND, NULL_TOKENS

# The Unicode White_Space characters. Spark's built-in trim removes only U+0020.
WHITESPACE = "\t\n\x0b\x0c\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name with backticks, since scraped labels contain spaces, dots and brackets."""
    return "`" + name.replace("`", "``") + "`"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    if isinstance(text, str):
        return expr(_strip_sql(text))
    return btrim(text, lit(WHITESPACE))


def texts(columns: Iterable[str]) -> Column:
    """Combine the columns into an array of strings."""
    return expr(_string_array_sql(columns))


def strip_columns_to_array(columns: Iterable[str]) -> Column:
    """Combine the columns into an array of stripped strings, replacing nulls with empty strings.

    Stripping many columns individually would generate a method too large for the JVM to compile.
    """
    return expr(
        f"transform({_string_array_sql(columns)}, text -> coalesce({_strip_sql('text')}, ''))"
    )


def strip_to_null(text: Column | str) -> Column:
    """Strip whitespace, returning null if the result is empty."""
    return nullif(strip(text), lit(""))


def has_value(text: Column | str, missing_words: Iterable[str] = ()) -> Column:
    """Check that the stripped text is neither empty nor in ``missing_words``; null for null input."""
    missing_pattern = "|".join(map(re.escape, missing_words))
    return ~as_column(text).rlike(rf"(?U)^\s*+(?:{missing_pattern})?\s*+\z")


def null_if_missing(
    text: Column | str, missing_words: Iterable[str] = NULL_TOKENS
) -> Column:
    """Replace blank text and missing-value tokens with null. Other text is not stripped."""
    return when(has_value(text, missing_words), as_column(text))


def strip_placeholder_to_null(text: Column | str) -> Column:
    """Strip whitespace, returning null for blank text or the crawler's "not found" placeholder."""
    return when(has_value(text, [NOT_FOUND]), strip(text))


def is_junk_name(name: Column | str) -> Column:
    """Check whether a scraped product name is null, blank or exactly the "not found" placeholder."""
    return isnull(name) | (as_column(name) == NOT_FOUND) | ~has_value(name)


def match_first_keyword(
    text: Column, rules: Mapping[str, str], default: Column | str
) -> Column:
    """Return the value of the first rule whose keyword occurs in the text, or ``default``."""
    case_expr = None
    for keyword, value in rules.items():
        is_match = text.contains(keyword)
        case_expr = (
            when(is_match, value)
            if case_expr is None
            else case_expr.when(is_match, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def to_case_insensitive_pattern(pattern: Column | str) -> Column:
    """Make a stored regex case-insensitive, returning null if it is empty or invalid.

    Spark's regex functions fail the job on an invalid pattern, so it is compiled first to check it.
    """
    pattern = as_column(pattern)
    case_insensitive = concat(lit("(?iU)"), pattern)
    compiled = try_reflect(
        lit("java.util.regex.Pattern"), lit("compile"), case_insensitive
    )
    return when(pattern != "", compiled)


def truncate_text(text: Column | str, max_length: int) -> Column:
    """Truncate text to ``max_length`` characters, ending with ``...`` if it was shortened."""
    text = as_column(text)
    truncated = concat(substring(text, 1, max_length - 3), lit("..."))
    return when(length(text) > max_length, truncated).otherwise(text)


def _string_array_sql(columns: Iterable[str]) -> str:
    return f"array({', '.join(f'string({quoted(column)})' for column in columns)})"


def _strip_sql(name: str) -> str:
    """Build a SQL expression that strips Unicode whitespace.

    Most values start and end with visible ASCII, and checking for that is much faster than trimming.
    """
    last_byte = f"substr(binary({name}), -1)"
    is_stripped = f"{name} >= '!' AND {name} < '~' AND {last_byte} > X'20' AND {last_byte} < X'7F'"
    return f"if({is_stripped}, {name}, btrim({name}, '{WHITESPACE}'))"
