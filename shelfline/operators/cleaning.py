"""Clean raw listings into staging rows. Cleaning runs in a single pass without a shuffle."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, isnull, lit, lower, upper, when

from shelfline.functions.dates import to_date_key, parse_crawl_date
from shelfline.functions.prices import parse_price
from shelfline.functions.tags import (
    BRANDS,
    CATEGORIES,
    brand_of,
    category_of,
    infer_brand_from_url,
)
from shelfline.functions.text import is_junk_name, null_if_missing, strip
from shelfline.schema import SPEC_COLUMNS

# Default retailer for listings with a null source.
DEFAULT_SOURCE = "CellphoneS"

# Maximum staging column lengths, in characters, as declared by downstream databases.
LENGTH_LIMITS = {
    "product_name": 255,
    "source": 100,
    "brand": 50,
    "category": 50,
    "os": 50,
    "network_support": 10,
    "date_key": 8,
}


def drop_junk_rows(listings: DataFrame) -> DataFrame:
    """Drop listings without a valid product name."""
    return listings.filter(~is_junk_name("product_name"))


def add_brand_and_category(
    listings: DataFrame,
    brands: Mapping[str, str] = BRANDS,
    categories: Mapping[str, str] = CATEGORIES,
) -> DataFrame:
    """Add ``brand`` and ``category`` based on keywords in the product name."""
    upper_name = col("_upper_name")
    return (
        listings.withColumn("_upper_name", upper("product_name"))
        .withColumns(
            {
                "brand": brand_of(upper_name, brands),
                "category": category_of(upper_name, categories),
            }
        )
        .drop("_upper_name")
    )


def add_crawl_timestamp(listings: DataFrame) -> DataFrame:
    """Add ``crawled_at`` and ``date_key`` from ``crawl_date``, falling back to ``created_at``.

    Both are null if the operator supplied a crawl date that cannot be parsed.
    """
    has_crawl_date = col("crawl_date") != ""
    crawled_at = when(has_crawl_date, parse_crawl_date("crawl_date")).otherwise(
        col("created_at")
    )
    with_timestamp = listings.withColumn("crawled_at", crawled_at)
    return with_timestamp.withColumn("date_key", to_date_key("crawled_at"))


def clean_listings(listings: DataFrame, price_locale: str = "auto") -> DataFrame:
    """Add the staging columns and a ``rejection`` reason, which is null for valid listings.

    The default source is applied before missing-value placeholders are converted to null, so only
    an originally null source gets the default retailer.
    """
    rejection = when(is_junk_name("product_name"), "junk_name").when(
        isnull("crawled_at"), "unreadable_date"
    )
    parsed_df = add_crawl_timestamp(add_brand_and_category(listings)).withColumns(
        {
            "rejection": rejection,
            "sale_price_vnd": parse_price("price", price_locale),
            "source": coalesce(strip("source"), lit(DEFAULT_SOURCE)),
        }
    )
    text_columns = ("url", "product_name", "source", *SPEC_COLUMNS)
    return parsed_df.withColumns(
        {column: null_if_missing(column) for column in text_columns}
    )


def unreadable_listings(listings: DataFrame) -> DataFrame:
    """Return the raw listings that are rejected only because of an unparseable crawl date."""
    with_crawl_date = listings.filter("crawl_date != ''")
    return drop_junk_rows(
        with_crawl_date.filter(parse_crawl_date("crawl_date").isNull())
    )


def build_length_report(
    df: DataFrame, limits: Mapping[str, int] = LENGTH_LIMITS
) -> DataFrame:
    """Return one row per column in ``limits``, reporting whether its values fit the length limit."""
    checks_sql = ", ".join(f"""struct(
            '{name}' AS column_name,
            {limit} AS length_limit,
            count({name}) AS filled,
            count_if({name} > {limit}) AS too_long,
            max({name}) AS max_length
        )""" for name, limit in limits.items())
    lengths = df.selectExpr(*(f"length({name}) AS {name}" for name in limits))
    report = lengths.selectExpr(f"array({checks_sql}) AS checks").selectExpr(
        "inline(checks)"
    )
    return report.selectExpr("*", "too_long = 0 AS fits")


def count_by_url_brand(listings: DataFrame) -> DataFrame:
    """Count listings per ``brand`` inferred from the URL, which is present even on junk rows."""
    lowercase_urls = listings.select(lower("url").alias("url"))
    brands = lowercase_urls.select(infer_brand_from_url(col("url")).alias("brand"))
    return brands.groupBy("brand").agg(count("*").alias("listings"))
