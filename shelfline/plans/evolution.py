"""Schema evolution jobs that add columns for new crawl fields and enforce their declared types."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, map_filter, struct

from shelfline.functions.prices import without_currency
from shelfline.functions.text import quoted
from shelfline.operators.records import explode_records, parse_files
from shelfline.operators.schemas import (
    align_schemas,
    enforce_types,
    get_flattened_columns,
    collect_record_keys,
    flatten_record,
)
from shelfline.plans.steps import cached, run_concurrently
from shelfline.schema import DIMENSION_TABLE, JSON_KEYS, MONEY_TYPE, VERSION_COLUMNS
from shelfline.sources.crawl_folder import JSON_FILES_GLOB
from shelfline.sources.inputs import crawl_files, open_dimension_table
from shelfline.sources.versioned_table import VersionedTable
from shelfline.sources.warehouse import Warehouse

__all__ = ["evolve_dimension_schema", "narrow_open_listings"]

# Source JSON key for each standard column. The raw price string maps to no dimension column,
# because the dimension stores a numeric price.
_COLUMN_TO_JSON_KEY = JSON_KEYS | {"brand": "brand", "category": "category"}

# Column types that downstream databases declare for crawl file fields.
FIELD_TYPES = {
    "Tên sản phẩm": "varchar(255)",
    "Giá": MONEY_TYPE,
    "Nguồn": "varchar(100)",
    "Công nghệ NFC": "varchar(10)",
    "Hỗ trợ mạng": "varchar(10)",
    "Cổng sạc": "varchar(20)",
    "Hệ điều hành": "varchar(50)",
    "Chỉ số kháng nước, bụi": "varchar(10)",
    "Cảm biến vân tay": "varchar(50)",
    "Wi-Fi": "varchar(20)",
    "Bluetooth": "varchar(10)",
    "Thẻ SIM": "varchar(50)",
    "Loại CPU": "varchar(50)",
}


def evolve_dimension_schema(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    crawl_dir: str | None = None,
) -> DataFrame:
    """Add a string column to the dimension for each new field in the crawl files.

    Existing rows read as null in the new columns and are only rewritten if they lack the version
    columns. The raw records are written to ``incoming_products`` with the same schema. An unmapped
    key that collides with a column name, such as ``ram`` or ``product_id``, gets a suffixed column.
    Returns one row per column, with its non-null counts for existing and incoming rows.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    table = open_dimension_table(warehouse)
    dimension = table.rows
    with cached(
        parse_files(crawl_files(warehouse, crawl_dir, JSON_FILES_GLOB), unwrap=True)
    ) as parsed:
        evolved, incoming = align_schemas(
            dimension, _to_dimension_rows(explode_records(parsed), dimension)
        )
        old_rows, new_rows = run_concurrently(
            spark,
            lambda: _evolve_schema(table, evolved),
            lambda: warehouse.replace("incoming_products", incoming),
        )
    return _count_non_null_cells(old_rows, new_rows, len(dimension.columns))


def narrow_open_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    crawl_dir: str | None = None,
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write crawl records to ``typed_listings``, casting fields to their declared types if safe.

    No value is truncated or lost: a field stays a string if any value does not fit its type.
    Returns one row per declared field found in the data, with its non-null and type mismatch counts.
    """
    warehouse, types = Warehouse(spark, data_dir, out_dir), types or FIELD_TYPES
    with cached(
        parse_files(crawl_files(warehouse, crawl_dir, JSON_FILES_GLOB), unwrap=True)
    ) as parsed:
        records = explode_records(parsed)
        parsers = {JSON_KEYS["price"]: without_currency}
        narrowed, mismatch_counts = enforce_types(
            flatten_record(records, collect_record_keys(records)), types, parsers
        )
        typed = warehouse.replace("typed_listings", narrowed)
    field_stats = [
        struct(lit(field), lit(types[field]), F.count(quoted(field)), lit(count))
        for field, count in mismatch_counts.items()
    ]
    stats_schema = "field string, declared_type string, filled bigint, misfits bigint"
    summary = typed.select(
        array(*field_stats).cast(f"array<struct<{stats_schema}>>").alias("fields")
    )
    return summary.selectExpr("inline(fields)").selectExpr(
        "*", "misfits = 0 AS is_narrowed"
    )


def _evolve_schema(table: VersionedTable, evolved: DataFrame) -> DataFrame:
    """Persist the evolved schema and return the updated dimension."""
    warehouse = table.warehouse
    stored_columns = set(
        warehouse.read_as_stored(DIMENSION_TABLE, missing_ok=True).columns
    )
    if not stored_columns.issuperset(VERSION_COLUMNS):
        return table.replace(evolved)
    if not (
        stored_columns.issuperset(evolved.columns) and warehouse.owns(DIMENSION_TABLE)
    ):
        table.add_columns(evolved)
    return warehouse.read_as_stored(DIMENSION_TABLE)


def _to_dimension_rows(records: DataFrame, dimension: DataFrame) -> DataFrame:
    """Map record keys to the dimension's columns and append a column for each unmapped key."""
    json_keys = _COLUMN_TO_JSON_KEY | get_flattened_columns(dimension)
    mapped_columns = [
        (
            col("record")[json_keys[name]]
            if name in json_keys
            else lit(None).cast(dtype)
        ).alias(name)
        for name, dtype in dimension.dtypes
    ]
    unmapped = map_filter(
        "record", lambda key, value: value.isNotNull() & ~key.isin(*json_keys.values())
    )
    projected = records.select(*mapped_columns, unmapped.alias("record"))
    return flatten_record(projected, collect_record_keys(projected))


def _count_non_null_cells(
    old_rows: DataFrame, new_rows: DataFrame, old_column_count: int
) -> DataFrame:
    json_keys = get_flattened_columns(old_rows)
    column_names = lit([json_keys.get(name, name) for name in old_rows.columns])
    counts_expr = f"array({', '.join(f'count({quoted(name)})' for name in old_rows.columns)}) AS filled"
    old_counts = old_rows.selectExpr(counts_expr).selectExpr(
        "posexplode(filled) AS (index, old_values)"
    )
    new_counts = new_rows.selectExpr(counts_expr).selectExpr(
        "posexplode(filled) AS (index, new_values)"
    )
    return old_counts.join(new_counts, "index").select(
        column_names[col("index")].alias("column_name"),
        (col("index") + 1).alias("ordinal"),
        (col("index") >= old_column_count).alias("is_added"),
        "old_values",
        "new_values",
    )
