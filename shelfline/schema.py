"""Column definitions, table schemas and load stages for the warehouse."""

from enum import IntEnum
from typing import NamedTuple

# Placeholder ("not found") that crawlers write for a field they could not extract.
NOT_FOUND = "Không tìm thấy"

# Strings that upstream tools write in place of null.
NULL_TOKENS = ("nan", "None", "NaT", "<NA>")

# Maps each listing column to its JSON key in the crawl files.
JSON_KEYS = {
    "product_name": "Tên sản phẩm",
    "price": "Giá",
    "screen_tech": "Công nghệ màn hình",
    "camera_back": "Cam sau",
    "camera_front": "Cam trước",
    "chip": "Chip",
    "sim": "Sim",
    "network_support": "Hỗ trợ mạng",
    "ram": "RAM",
    "rom": "ROM",
    "battery": "Pin",
    "os": "Hệ điều hành",
    "ip_rating": "Kháng nước bụi",
    "url": "URL",
    "source": "Nguồn",
}
LISTING_COLUMNS = tuple(JSON_KEYS)
SPEC_COLUMNS = tuple(
    c for c in LISTING_COLUMNS if c not in ("product_name", "price", "url", "source")
)

# SCD Type 2 tracked columns: a change in any of them creates a new product version.
ATTRIBUTE_COLUMNS = (
    "url",
    "product_name",
    "sale_price_vnd",
    *SPEC_COLUMNS,
    "source",
    "brand",
    "category",
)
VERSION_COLUMNS = ("effective_start", "effective_end", "is_current", "version_no")

MONEY_TYPE = "decimal(15,2)"

LANDING_TABLE = "raw_listings"
LANDING_NAME_IN_LOG = "general"
REPLAY_NAME_IN_LOG = "general (replayed)"
FILE_REPORT_TABLE = "landed_files"
STAGING_TABLE = "stg_products"
STAGING_ARCHIVE_TABLE = "stg_archive"
DIMENSION_TABLE = "dim_product"
DYNAMIC_DIMENSION_TABLE = "dim_open_product"
CATALOG_TABLE = "product_catalog"
MART_TABLE = "mart_product"
CALENDAR_TABLE = "date_dims"

# Tables partitioned by crawl_day.
DAY_PARTITIONED_TABLES = ("price_history", STAGING_ARCHIVE_TABLE)


class TableLayout(NamedTuple):
    """A table's merge key, predicate for closed (immutable) rows and change timestamp columns."""

    key: str
    closed: str
    times: tuple[str, str]


_EXPIRED_CONDITION = "is_current IS FALSE"
VERSIONED_TABLES = {
    DIMENSION_TABLE: TableLayout(
        "product_name", _EXPIRED_CONDITION, ("crawled_at", "effective_end")
    ),
    DYNAMIC_DIMENSION_TABLE: TableLayout(
        "product_name", _EXPIRED_CONDITION, ("effective_start", "effective_end")
    ),
    MART_TABLE: TableLayout(
        "product_id", "expired_dt IS NOT NULL", ("date_collected", "expired_dt")
    ),
    CATALOG_TABLE: TableLayout("product_name", "false", ("crawled_at", "crawled_at")),
}

# Partition, bucket and sort columns of the versioned tables.
PARTITION, BUCKET_KEY, LAST_CHANGE = LAYOUT_COLUMNS = ("_part", "_key", "_changed_on")


class Stage(IntEnum):
    """Load stages in execution order; each value is the ``process_id`` in the run log."""

    EXTRACT = 1
    LOAD_STAGING = 2
    TRANSFORM = 3
    LOAD_DWH = 4
    LOAD_DATAMARTS = 5


_LISTING_DDL = ", ".join(f"{c} string" for c in LISTING_COLUMNS)
_ATTRIBUTES_DDL = ", ".join(
    f"{c} {MONEY_TYPE if c == 'sale_price_vnd' else 'string'}"
    for c in ATTRIBUTE_COLUMNS
)
_STAGING_DDL = (
    f"row_id bigint, {_ATTRIBUTES_DDL}, crawled_at timestamp_ntz, date_key string"
)
_RUN_DDL = "batch_id string, process_id int, source_table string, target_table string"
_RUN_RESULT_DDL = "records_inserted bigint, records_updated bigint, records_skipped bigint, error_message string"

TABLE_SCHEMAS = {
    "crawl_pages": (
        "page_id bigint, site_name string, page_kind string, url string, "
        "fetched_at timestamp_ntz, html string"
    ),
    "crawl_site_config": (
        "site_id bigint, site_name string, is_active boolean, list_page_url string, "
        "link_validation_pattern string"
    ),
    "crawl_selector_config": (
        "selector_id bigint, site_id bigint, selector_key string, selector_values string, "
        "priority int"
    ),
    "crawl_field_mapping": (
        "mapping_id bigint, site_id bigint, field_name string, mapping_keywords string, "
        "regex_pattern string"
    ),
    "crawl_files": "file_name string, modified_at timestamp_ntz, content string",
    "landed_files": "file_name string, modified_at timestamp_ntz, records bigint, status string",
    "raw_listings": f"listing_id bigint, {_LISTING_DDL}, crawl_date string, created_at timestamp_ntz",
    "stg_products": _STAGING_DDL,
    "stg_archive": f"{_STAGING_DDL}, crawl_day date",
    "dim_product": (
        f"product_id bigint, {_ATTRIBUTES_DDL}, crawled_at timestamp_ntz, date_key int, "
        "effective_start timestamp_ntz, effective_end timestamp_ntz, is_current boolean, "
        "version_no int"
    ),
    "product_catalog": f"{_ATTRIBUTES_DDL}, crawled_at timestamp_ntz",
    "dim_brand": "brand_key bigint, brand_name string",
    "dim_category": "category_key bigint, category_name string",
    "dim_source": "source_key bigint, source_name string",
    "price_history": (
        f"product_name string, source string, crawl_day date, closing_price {MONEY_TYPE}, "
        f"low_price {MONEY_TYPE}, high_price {MONEY_TYPE}, sightings bigint"
    ),
    "mart_brand": "brand_key bigint, brand_name string",
    "mart_product": (
        "product_id bigint, product_name string, brand_key bigint, category string, "
        f"price {MONEY_TYPE}, cpu string, ram string, storage string, os string, screen_size string, "
        "battery string, date_collected timestamp_ntz, date_key int, expired_dt timestamp_ntz"
    ),
    "etl_log": (
        f"etl_id bigint, {_RUN_DDL}, {_RUN_RESULT_DDL}, status string, start_time timestamp_ntz, "
        "end_time timestamp_ntz"
    ),
    "etl_events": (
        "event_id bigint, etl_id bigint, event_type string, event_time timestamp_ntz, "
        f"{_RUN_DDL}, status string, {_RUN_RESULT_DDL}"
    ),
}
