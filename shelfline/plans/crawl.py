"""Stage 1: extract JSON records from stored product pages."""

from collections.abc import Callable, Sequence
from datetime import date
from itertools import pairwise
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    map_filter,
    percentile_approx,
    to_json,
)

from shelfline.operators.cleaning import count_by_url_brand
from shelfline.operators.counting import observe_counts, materialize_and_count
from shelfline.operators.layout import broadcast_if_small
from shelfline.operators.pages import (
    extract_configured_listings,
    fixed_layout_listings,
    extract_dynamic_records,
)
from shelfline.operators.records import to_crawl_files, parse_files
from shelfline.operators.schemas import (
    to_record_map,
    get_flattened_columns,
    collect_record_keys,
    flatten_record,
)
from shelfline.operators.sightings import filter_by_crawl_days
from shelfline.operators.site_rules import join_site_rules
from shelfline.operators.versions import build_daily_history, build_daily_snapshots
from shelfline.plans.dimension import append_new_products, validate_crawl_date
from shelfline.plans.landing import report_file_outcomes
from shelfline.plans.staging import load_staging_table
from shelfline.plans.steps import cached, run_concurrently
from shelfline.schema import (
    JSON_KEYS,
    LANDING_NAME_IN_LOG,
    LANDING_TABLE,
    LISTING_COLUMNS,
    NOT_FOUND,
    DYNAMIC_DIMENSION_TABLE,
    Stage,
)
from shelfline.sources.crawl_folder import (
    SITE_FILES_GLOB,
    read_crawl_files,
    write_crawl_files,
)
from shelfline.sources.inputs import read_fetched_pages, read_site_rules
from shelfline.sources.json_files import read_listings, write_listings
from shelfline.sources.landing_table import LandingTable
from shelfline.sources.loads import APPEND, FULL, OutputFolder
from shelfline.sources.run_log import RunLog
from shelfline.sources.scratch import materialize
from shelfline.sources.storage import Location
from shelfline.sources.versioned_table import VersionedTable
from shelfline.sources.warehouse import Warehouse, read_paths

__all__ = [
    "crawl_configured_sites",
    "crawl_fixed_layouts",
    "crawl_open_specs",
    "crawl_sites_to_landing",
    "daily_crawl_to_dimension",
    "fixed_layout_crawl_to_dimension",
]

# By default, a crawl is saved in batches of up to about this many pages, with at least two batches.
PAGES_PER_SAVE = 5_000_000
_MIN_SAVES = 2

_PAGES_PER_FILE = 5000
_RANGES_TAG = "ranges"

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def crawl_configured_sites(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sites: Sequence[str] | None = None,
    saves: int | None = None,
) -> DataFrame:
    """Extract a listing from each product page using its site's rules, and write JSON per retailer.

    Pages are split into ``saves`` id ranges, each committed to ``site_listings`` on completion;
    reruns skip pages that are already saved. Success and failure counts per retailer are written to
    ``site_crawl_report``.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    rules = read_site_rules(warehouse, sites, with_labels=True)
    output = warehouse.output("site_listings")
    _save_in_ranges(
        warehouse,
        output,
        saves,
        extract=lambda pages: extract_configured_listings(pages, rules),
        write=lambda listings, folder: write_listings(
            listings, folder, "page_id", by_source=True
        ),
    )
    pages = warehouse.read("crawl_pages").filter("page_kind = 'product'")
    attempted_pages = join_site_rules(pages, rules.select("site_name"))
    warehouse.replace(
        "site_crawl_report",
        _count_page_outcomes(attempted_pages, _read_saved_pages(output)),
    )
    return read_listings(spark, output.current_paths(), "page_id")


def crawl_sites_to_landing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sites: Sequence[str] | None = None,
    saves: int | None = None,
) -> DataFrame:
    """Extract unprocessed pages, then load all saved listings into the landing table.

    Each listing uses its page's id and fetch time, so staging can run directly on the result. If
    this job was the table's last writer, only new listings are appended; otherwise it is replaced.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    log = RunLog(warehouse)
    with log.run(Stage.EXTRACT, "crawl_pages", "site_listings"):
        out_dir = str(warehouse.out_dir)
        crawl_configured_sites(spark, data_dir, out_dir, sites=sites, saves=saves)

    with log.run(Stage.LOAD_STAGING, "site_listings", LANDING_NAME_IN_LOG) as run:
        range_paths = warehouse.output("site_listings").current_paths()
        landed_count = _count_landed_ranges(warehouse.output(LANDING_TABLE))
        new_listings = read_listings(spark, range_paths[landed_count:], "page_id")
        fetch_times = warehouse.read("crawl_pages").select("page_id", "fetched_at")
        listings = new_listings.join(fetch_times, "page_id").selectExpr(
            "page_id AS listing_id",
            *LISTING_COLUMNS,
            "string(NULL) AS crawl_date",
            "fetched_at AS created_at",
        )
        observed_df, counts = observe_counts(listings)
        write = warehouse.append if landed_count else warehouse.replace
        write(LANDING_TABLE, observed_df, f"{_RANGES_TAG}{len(range_paths)}")
        run.inserted = counts.get["rows"]
    return warehouse.read(LANDING_TABLE)


def crawl_fixed_layouts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract listings from pages in the two built-in layouts into one JSON output."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    with warehouse.output("fixed_layout_listings").new_load() as folder:
        listings = fixed_layout_listings(read_fetched_pages(warehouse, "product"))
        write_listings(listings, folder, "page_id", by_source=False)
    return read_listings(spark, [folder], "page_id")


def fixed_layout_crawl_to_dimension(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    crawl_date: str = "21/11/2025",
    saves: int | None = None,
) -> DataFrame:
    """Extract the built-in layouts to crawl files, land and stage them, and insert new products.

    The files under ``fixed_layout_files`` are JSON arrays per retailer, saved by id range as in
    ``crawl_configured_sites``. They overwrite the landing table, using page ids as listing ids and
    the same ``crawl_date`` for every row. Returns the dimension, with ``is_new`` marking inserts.
    """
    validate_crawl_date(spark, crawl_date)
    warehouse = Warehouse(spark, data_dir, out_dir)
    log = RunLog(warehouse)
    output = warehouse.output("fixed_layout_files")

    def write_json_arrays(listings: DataFrame, folder: Location) -> None:
        files_per_source = max(ceil(listings.count() / _PAGES_PER_FILE), 1)
        write_crawl_files(
            to_crawl_files(listings, folder.name, files_per_source), folder
        )

    with log.run(Stage.EXTRACT, "crawl_pages", "fixed_layout_files") as run:
        run.inserted = _save_in_ranges(
            warehouse, output, saves, fixed_layout_listings, write_json_arrays
        )

    with log.run(Stage.LOAD_STAGING, "fixed_layout_files", LANDING_NAME_IN_LOG) as run:
        files = read_crawl_files(spark, output.current_paths(), SITE_FILES_GLOB)
        with cached(parse_files(files)) as parsed:
            landing = LandingTable(warehouse)
            outcomes = landing.land(
                parsed, FULL, crawl_date=crawl_date, id_key="page_id"
            )
        run.inserted = report_file_outcomes(
            warehouse, "fixed_layout_crawl_to_dimension", outcomes
        )
    return append_new_products(
        log, load_staging_table(log, warehouse.read(LANDING_TABLE))
    )


def crawl_open_specs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each table-layout page as a JSON object with one field per spec label.

    Returns one row per page and field, and reports the number of records per brand.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    records = materialize(
        extract_dynamic_records(read_fetched_pages(warehouse, "product"))
    )

    def write_records() -> None:
        with warehouse.output("open_spec_records").new_load() as folder:
            records.select(to_json("record")).write.text(str(folder))

    def report_brand_counts() -> None:
        urls = records.select(col("record")[JSON_KEYS["url"]].alias("url"))
        brand_counts = dict(count_by_url_brand(urls).collect())
        warehouse.report(
            "crawl_open_specs",
            records=sum(brand_counts.values()),
            by_brand=brand_counts,
        )

    run_concurrently(spark, write_records, report_brand_counts)
    return records.selectExpr("page_id", "explode(record) AS (field, value)")


def daily_crawl_to_dimension(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day: date | str | None = None,
) -> DataFrame:
    """Extract dynamic-schema records to JSON and load them into ``dim_open_product`` (SCD Type 2).

    With ``day``, only that day's pages are read and merged incrementally; records no newer than
    their product's current version are ignored. Otherwise the dimension is rebuilt from all stored
    days. If extraction fails, the dimension is left unchanged.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    log = RunLog(warehouse)

    with log.run(Stage.EXTRACT, "crawl_pages", "page_records") as run:
        pages = read_fetched_pages(warehouse, "product")
        if day:
            pages = filter_by_crawl_days(
                pages, [date.fromisoformat(str(day))], "fetched_at"
            )
        records, counts = observe_counts(extract_dynamic_records(pages))
        with warehouse.output("page_records").new_load(
            APPEND if day else FULL
        ) as folder:
            records.write.options(**_MICROSECOND_TIMESTAMP_OPTIONS).json(str(folder))
        run.inserted = counts.get["rows"]

    with log.run(Stage.LOAD_DWH, "page_records", DYNAMIC_DIMENSION_TABLE) as run:
        extracted = (
            spark.read.schema(records.schema)
            .options(**_MICROSECOND_TIMESTAMP_OPTIONS)
            .json(str(folder))
        )
        timeline, record_keys = _get_latest_daily_records(
            extracted
        ), collect_record_keys(extracted)
        if is_incremental := day and warehouse.exists(DYNAMIC_DIMENSION_TABLE):
            table = VersionedTable(warehouse, DYNAMIC_DIMENSION_TABLE)
            current = table.open_rows()
            timeline = _union_current_and_newer(current, timeline)
            record_keys = list(
                dict.fromkeys([*get_flattened_columns(current).values(), *record_keys])
            )
        versions, run.inserted = materialize_and_count(
            _build_dynamic_versions(timeline), "is_new"
        )
        flattened = flatten_record(versions.drop("is_new"), record_keys)
        if is_incremental:
            table.replace_open_rows(flattened)
        else:
            VersionedTable(warehouse, DYNAMIC_DIMENSION_TABLE, flattened).replace(
                flattened
            )
    output_schema = versions.drop("record", "is_new").schema
    return read_paths(spark, output_schema, warehouse.paths(DYNAMIC_DIMENSION_TABLE))


def _save_in_ranges(
    warehouse: Warehouse,
    output: OutputFolder,
    saves: int | None,
    extract: Callable[[DataFrame], DataFrame],
    write: Callable[[DataFrame, Location], None],
) -> int:
    """Extract and write unsaved product pages by id range, and return the listing count."""
    saved_ids = broadcast_if_small(_read_saved_pages(output).select("page_id"))
    ids = (
        warehouse.read("crawl_pages").filter("page_kind = 'product'").select("page_id")
    )
    pages = read_fetched_pages(warehouse, "product").join(
        saved_ids, "page_id", "left_anti"
    )
    listing_count = 0
    for predicate in _build_id_range_predicates(
        ids.join(saved_ids, "page_id", "left_anti"), saves
    ):
        with output.new_load(APPEND) as folder, cached(
            extract(pages.filter(predicate))
        ) as listings:
            write(listings, folder)
            progress = listings.selectExpr(
                "page_id", "source", "product_name != '' AS is_named"
            )
            observed_df, counts = observe_counts(progress)
            observed_df.write.parquet(str(output.notes / folder.name))
            listing_count += counts.get["rows"]
    return listing_count


def _count_landed_ranges(landing: OutputFolder) -> int:
    """Return the number of ranges in the landing table, or 0 if another job wrote to it last."""
    tag = next((load.tag for load in landing.current_loads()[-1:]), None) or ""
    return int(tag.removeprefix(_RANGES_TAG)) if tag.startswith(_RANGES_TAG) else 0


def _read_saved_pages(output: OutputFolder) -> DataFrame:
    progress_paths = [
        str(output.notes / load.folder.name) for load in output.current_loads()
    ]
    return read_paths(
        output.root.spark,
        "page_id bigint, source string, is_named boolean",
        progress_paths,
    )


def _build_id_range_predicates(ids: DataFrame, parts: int | None) -> list[str]:
    """Build predicates that split page ids into roughly equal ranges and allow data skipping."""
    parts = parts or max(ceil(ids.count() / PAGES_PER_SAVE), _MIN_SAVES)
    quantiles = [part / parts for part in range(1, parts + 1)]
    upper_bounds = ids.agg(percentile_approx("page_id", quantiles)).first()[0] or []
    bound_predicates = [
        "true",
        *(f"page_id > {bound}" for bound in sorted(set(upper_bounds))[:-1]),
        "false",
    ]
    return [f"{lower} AND NOT {upper}" for lower, upper in pairwise(bound_predicates)]


def _count_page_outcomes(
    attempted_pages: DataFrame, saved_pages: DataFrame
) -> DataFrame:
    """Count succeeded and failed pages per retailer; success means a product name was extracted."""
    page_counts = attempted_pages.groupBy(col("site_name").alias("source")).agg(
        count("*").alias("pages")
    )
    success_counts = saved_pages.groupBy("source").agg(
        expr("count_if(is_named) AS succeeded")
    )
    outcomes = page_counts.join(success_counts, "source", "left").fillna(0, "succeeded")
    return outcomes.selectExpr("*", "pages - succeeded AS failed")


def _get_latest_daily_records(records: DataFrame) -> DataFrame:
    observations = records.selectExpr(
        "page_id",
        "fetched_at AS crawled_at",
        f"record['{JSON_KEYS['product_name']}'] AS product_name",
        "record",
        "int(NULL) AS stored_version",
    ).filter(col("product_name") != NOT_FOUND)
    return build_daily_snapshots(observations, ["page_id"]).drop("crawl_day")


def _union_current_and_newer(current: DataFrame, records: DataFrame) -> DataFrame:
    """Convert current versions to the record schema and union them with newer records."""
    current_records = current.select(
        "page_id",
        col("effective_start").alias("crawled_at"),
        "product_name",
        map_filter(to_record_map(current), lambda _, value: value.isNotNull()).alias(
            "record"
        ),
        col("version_no").alias("stored_version"),
    )
    start_times = current.select("product_name", "effective_start")
    newer_records = records.join(start_times, "product_name", "left").filter(
        "effective_start IS NULL OR crawled_at > effective_start"
    )
    return current_records.unionByName(newer_records.drop("effective_start"))


def _build_dynamic_versions(timeline: DataFrame) -> DataFrame:
    content_hash = expr("sha2(to_json(sort_array(map_entries(record))), 256)")
    return build_daily_history(
        timeline, content_hash, steps="coalesce(stored_version, 1)"
    ).selectExpr(
        "product_name",
        "version_no",
        "page_id",
        f"record['{JSON_KEYS['price']}'] AS price",
        "effective_start",
        "effective_end",
        "is_current",
        "record",
        "stored_version IS NULL AS is_new",
    )
