"""Parse crawl files into records. Parsing is all-or-nothing for each file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    lower,
    map_entries,
    pmod,
    regexp_replace,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from shelfline.functions.json_text import (
    as_written,
    map_from_entries_keep_last,
    parse_json_array,
    parse_json_strict,
    tag_json_values,
)
from shelfline.functions.text import has_value
from shelfline.schema import JSON_KEYS

_RECORD_TYPE = "map<string,string>"

# Extracts the record list from a wrapper object: its "data" array, falling back to its first array.
_WRAPPED_LIST_SQL = f"""
    transform(
        array(filter(
            map_entries(from_json(document, '{_RECORD_TYPE}')), member -> startswith(member.value, '[')
        )),
        lists -> coalesce(try_element_at(filter(lists, m -> m.key = 'data'), -1), get(lists, 0))
    )[0].value
"""


def parse_files(files_df: DataFrame, unwrap: bool = False) -> DataFrame:
    """Replace each file's ``content`` with a ``status`` and its ``records`` as string maps.

    The status is ``ok``, ``empty``, ``corrupt`` (not a single JSON value), ``wrong_shape`` (not a
    list of objects) or ``missing`` (absent or unreadable). ``records`` is null unless the file
    contains a list of objects. With ``unwrap``, the list may also be a member of a top-level object.
    """
    tagged_df = files_df.withColumn("content", tag_json_values("content"))
    parsed_df = tagged_df.withColumn(
        "records", parse_json_array("content", _RECORD_TYPE)
    )
    parsed_df = parsed_df.withColumn(
        "document", when(isnull("records"), parse_json_strict("content", "string"))
    )
    if unwrap:
        is_object = isnotnull("document") & col("content").rlike(r"^\s*\{")
        parsed_df = parsed_df.withColumn(
            "wrapped", when(is_object, expr(_WRAPPED_LIST_SQL))
        )
        parsed_df = parsed_df.withColumn(
            "records", coalesce("records", parse_json_array("wrapped", _RECORD_TYPE))
        )
    status = (
        when(isnull("content"), "missing")
        .when(array_size("records") > 0, "ok")
        .when(isnotnull("records") | ~has_value("content"), "empty")
        .when(isnull("document") & has_value("content", ["null"]), "corrupt")
        .otherwise("wrong_shape")
    )
    records = transform("records", as_written)
    result_df = parsed_df.withColumns({"status": status, "records": records})
    return result_df.drop("content", "document", "wrapped")


def summarize_parsed_files(parsed_df: DataFrame) -> DataFrame:
    """Replace each parsed file's ``records`` array with its record count."""
    return parsed_df.withColumn(
        "records", zeroifnull(array_size("records")).cast("bigint")
    )


def explode_records(parsed_df: DataFrame) -> DataFrame:
    """Return one row per ``record``, with its 1-based ``position`` in the file."""
    # A plain posexplode would add a filter on the array size, which parses every file again.
    exploded_df = parsed_df.selectExpr(
        "*", "posexplode_outer(records) AS (position, record)"
    )
    return (
        exploded_df.filter("position IS NOT NULL")
        .select("*", map_entries("record").alias("entries"))
        .withColumns(
            {
                "position": col("position") + 1,
                "record": map_from_entries_keep_last(col("entries")),
            }
        )
        .drop("status", "records", "entries")
    )


def records_to_listings(records_df: DataFrame) -> DataFrame:
    """Expand ``record`` into listing columns. Missing keys become null; extra keys are ignored."""
    listing_exprs = [
        f"record['{key}'] AS {column}" for column, key in JSON_KEYS.items()
    ]
    return records_df.selectExpr("* EXCEPT (record)", *listing_exprs)


def to_landing_rows(records_df: DataFrame, crawl_date: str | None = None) -> DataFrame:
    """Convert records to the landing schema, using the file modification time as ``created_at``."""
    listings_df = records_to_listings(records_df).withColumnRenamed(
        "modified_at", "created_at"
    )
    return listings_df.withColumn("crawl_date", lit(crawl_date).cast("string"))


def to_crawl_files(
    listings_df: DataFrame, crawl_id: str, files_per_source: int
) -> DataFrame:
    """Serialize listings into crawl files named ``<retailer>_<crawl_id>_<bucket>.json``.

    Each record keeps its ``page_id``. A retailer's listings are bucketed by a hash of that id, so
    reruns produce the same files.
    """
    json_fields = (col(column).alias(key) for column, key in JSON_KEYS.items())
    records = sort_array(collect_list(struct("page_id", *json_fields)))
    bucket = pmod(xxhash64("page_id"), lit(files_per_source)).alias("number")
    files_df = listings_df.groupBy("source", bucket).agg(
        to_json(records, {"ignoreNullFields": "false"}).alias("content")
    )
    source_slug = regexp_replace(lower("source"), "[^a-z0-9]", "").substr(1, 40)
    file_name = format_string(
        f"%s-%x_{crawl_id}_%d.json", source_slug, xxhash64("source"), "number"
    )
    return files_df.select(file_name.alias("file_name"), "content")
