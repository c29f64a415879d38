"""Schema alignment, type enforcement and map flattening for tables with dynamic schemas."""

import re
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    create_map,
    explode,
    length,
    lit,
    map_keys,
    regexp_replace,
)

from shelfline.functions.text import quoted
from shelfline.schema import LAYOUT_COLUMNS

_KEY_METADATA_FIELD = "record_key"


def union_sources(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def align_schemas(*dfs: DataFrame) -> list[DataFrame]:
    """Align DataFrames to the union of their columns, in first-seen order; added ones are null."""
    fields = {}
    for df in dfs:
        fields |= {field.name: field for field in df.schema if field.name not in fields}

    def align(df: DataFrame) -> DataFrame:
        missing_fields = [
            field for name, field in fields.items() if name not in df.columns
        ]
        null_columns = [
            lit(None).cast(f.dataType).alias(f.name, metadata=f.metadata)
            for f in missing_fields
        ]
        return df.select("*", *null_columns).selectExpr(*map(quoted, fields))

    return [align(df) for df in dfs]


def enforce_types(
    df: DataFrame,
    types: Mapping[str, str],
    normalizers: Mapping[str, Callable[[Column], Column]] | None = None,
) -> tuple[DataFrame, dict[str, int]]:
    """Cast each string column to its declared type if all values are valid; leave others unchanged.

    Also returns the number of invalid values for each declared column present in ``df``. A value
    that the cast would round or truncate is invalid. ``normalizers`` convert a column's text to
    the format the cast expects. ``varchar(n)`` is only validated, since Spark stores it as a
    string anyway.
    """

    def normalize(name: str) -> Column:
        column = col(quoted(name))
        return normalizers[name](column) if name in (normalizers or {}) else column

    def count_invalid(name: str) -> Column:
        if varchar_match := re.fullmatch(r"varchar\((\d+)\)", types[name]):
            return count_if(length(quoted(name)) > int(varchar_match[1]))
        round_tripped = normalize(name).try_cast(types[name]).cast("string")
        is_lossless = _significant_digits(round_tripped) == _significant_digits(
            normalize(name)
        )
        return F.count(quoted(name)) - count_if(is_lossless | (round_tripped == "true"))

    declared_columns = [name for name in types if name in df.columns]
    invalid_counts = dict(
        zip(
            declared_columns,
            df.select(*map(count_invalid, declared_columns), F.count("*")).first(),
        )
    )
    castable_columns = [
        name
        for name in declared_columns
        if not invalid_counts[name] and "varchar" not in types[name]
    ]
    return (
        df.withColumns(
            {name: normalize(name).cast(types[name]) for name in castable_columns}
        ),
        invalid_counts,
    )


def collect_record_keys(records_df: DataFrame) -> list[str]:
    """Collect the distinct ``record`` map keys, sorted by code point, for use as column names."""
    keys_df = records_df.select(explode(map_keys("record")).alias("key")).distinct()
    return sorted(row.key for row in keys_df.collect())


def flatten_record(records_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flatten the ``record`` map into one string column per key from :func:`collect_record_keys`.

    Spark column names are case-insensitive, so a key that collides with another column gets a
    suffix such as ``~2``. :func:`get_flattened_columns` returns the original keys.
    """
    other_columns = [name for name in records_df.columns if name != "record"]
    used_names = {name.lower() for name in ("", *LAYOUT_COLUMNS, *other_columns)}
    record, flattened_columns = col("record"), []
    for key in keys:
        candidates = (key if n == 1 else f"{key}~{n}" for n in count(1))
        name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(name.lower())
        flattened_columns.append(
            record[key].alias(name, metadata={_KEY_METADATA_FIELD: key})
        )
    return records_df.select(*map(quoted, other_columns), *flattened_columns)


def get_flattened_columns(df: DataFrame) -> dict[str, str]:
    """Map each column created by :func:`flatten_record` to its original record key."""
    return {
        f.name: f.metadata[_KEY_METADATA_FIELD]
        for f in df.schema
        if _KEY_METADATA_FIELD in f.metadata
    }


def to_record_map(df: DataFrame) -> Column:
    """Rebuild the map flattened by :func:`flatten_record`, with null for keys missing from a row."""
    entries = [
        (lit(key), col(quoted(name))) for name, key in get_flattened_columns(df).items()
    ]
    return create_map(*(part for entry in entries for part in entry)).cast(
        "map<string,string>"
    )


def _significant_digits(text: Column) -> Column:
    """Extract the non-zero mantissa digits, which reformatting preserves but rounding does not."""
    return regexp_replace(text, r"[eE][+-]?\d+\s*$|[^1-9]", "")
