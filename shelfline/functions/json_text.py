"""Strict JSON parsing and map helpers that handle duplicate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    json_object_keys,
    lit,
    map_entries,
    map_from_entries,
    regexp_replace,
    replace,
    size,
    substr,
    transform_values,
    try_element_at,
    when,
    xxhash64,
)

from shelfline.functions.text import as_column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_AMBIGUOUS_PREFIX_PATTERN = r"[#\[{]|\\u00(?:23|[57][bB])"

# Starts at the end of the previous match and skips ahead to the next value that needs a tag.
_NEXT_VALUE_TO_TAG_PATTERN = (
    rf'\G((?:[^"\-0-9]++|"(?!{_AMBIGUOUS_PREFIX_PATTERN}){_STRING_BODY_PATTERN}"|"{_STRING_BODY_PATTERN}"\s*+:)*+)'
    rf'(?:({_NUMBER_PATTERN})(?!\s*+:)|"({_STRING_BODY_PATTERN})")'
)
_NESTED_TAGGED_VALUE_PATTERN = (
    rf'(?<=[\[,:])(?:"#({_NUMBER_PATTERN})"|(")#({_STRING_BODY_PATTERN}"))(?!:)'
)


def parse_json_strict(text: Column | str, data_type: str) -> Column:
    """Parse the text as exactly one JSON value of ``data_type``, returning null otherwise.

    ``from_json`` stops after the first value and ignores trailing content. To detect that, the text
    is wrapped in an array inside a larger document whose final field is only parsed if the text is
    valid. That field holds the text's checksum, so the input cannot forge it. The top-level keys
    are also counted, so the input cannot close the array and inject another.
    """
    text = as_column(text)
    checksum = xxhash64(text)
    document = concat(
        lit('{"values":['), text, lit('],"end":'), checksum.cast("string"), lit("}")
    )
    parsed = from_json(
        document, f"`values` array<{data_type}>, `end` bigint", _STRICT_JSON_OPTIONS
    )
    valid = F.filter(
        array(parsed), lambda p: (p["end"] == checksum) & (size(p["values"]) == 1)
    )
    return when(size(json_object_keys(document)) == 2, get(get(valid, 0)["values"], 0))


def parse_json_array(text: Column | str, element_type: str) -> Column:
    """Parse a JSON array of non-null ``element_type`` values, returning null otherwise."""
    parsed = array(parse_json_strict(text, f"array<{element_type}>"))
    return get(F.filter(parsed, lambda items: forall(items, isnotnull)), 0)


def parse_string_list(text: Column | str) -> Column:
    """Parse a JSON array of strings, or return null. Spark alone would coerce numbers to strings."""
    without_strings = regexp_replace(regexp_replace(text, r"\\.", ""), '"[^"]*"', "")
    return when(
        without_strings.rlike(r"^\s*\[[\s,]*\]\s*$"), parse_json_array(text, "string")
    )


def tag_json_values(json_text: Column | str) -> Column:
    """Rewrite every JSON number as a string prefixed with ``#``, in a single pass.

    When parsing numbers as strings, Spark would round them and render 24990000.0 as 2.499E7. Strings
    starting with a bracket or ``#`` are tagged too, so they are not mistaken for nested values or
    numbers. Malformed JSON stays malformed.
    """
    return regexp_replace(json_text, _NEXT_VALUE_TO_TAG_PATTERN, '$1"#$2$3"')


def as_written(parsed_object: Column) -> Column:
    """Restore the original values of an object parsed from :func:`tag_json_values` output.

    Nested values are returned as compact JSON, with Spark's escaping of emoji also reversed.
    """

    def untag_value(_: Column, value: Column) -> Column:
        nested = _unescape_surrogate_pairs(
            regexp_replace(value, _NESTED_TAGGED_VALUE_PATTERN, "$1$2$3")
        )
        return (
            when(value.startswith("#"), substr(value, lit(2)))
            .when(value.startswith("[") | value.startswith("{"), nested)
            .otherwise(value)
        )

    return transform_values(parsed_object, untag_value)


def map_from_entries_keep_last(entries: Column) -> Column:
    """Build a map from ``(key, value)`` entries, keeping the last value for duplicate keys."""
    keys = entries["key"]

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(entries)), entry["key"])

    has_unique_keys = size(array_distinct(keys)) == size(entries)
    return map_from_entries(
        when(has_unique_keys, entries).otherwise(F.filter(entries, is_last_occurrence))
    )


def get_last_value(parsed_object: Column, key: str) -> Column:
    """Return the last value for ``key`` in a parsed map. A plain lookup would return the first."""
    matches = F.filter(map_entries(parsed_object), lambda entry: entry["key"] == key)
    return try_element_at(matches, lit(-1))["value"]


def _unescape_surrogate_pairs(json_text: Column) -> Column:
    """Unescape surrogate pairs by re-escaping everything else and decoding as a JSON string."""
    backslash = "\\u005c"
    protected = replace(json_text, lit("\\" * 2), lit(backslash * 2))
    escaped = regexp_replace(protected, r'\\(?!u005c|uD[89A-F])|"', r"\\$0")
    return from_json(concat(lit('["'), escaped, lit('"]')), "array<string>")[0]
