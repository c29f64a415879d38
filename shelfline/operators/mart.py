"""Load dimension rows into the reporting mart and build its star schema view."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, monotonically_increasing_id, struct

from shelfline.functions.dates import timestamp_ntz_literal
from shelfline.operators.calendar import lookup_full_date
from shelfline.operators.layout import broadcast_if_small
from shelfline.operators.lookups import lookup_brand_key
from shelfline.operators.picks import first_per_key

# Maps each column of the mart's product table to its source expression in the warehouse.
PRODUCT_COLUMNS = {
    "product_id": "product_id",
    "product_name": "product_name",
    "brand_key": "brand_key",
    "category": "category",
    "price": "coalesce(sale_price_vnd, 0)",
    "cpu": "chip",
    "ram": "ram",
    "storage": "rom",
    "os": "os",
    "screen_size": "screen_tech",
    "battery": "battery",
    "date_collected": "crawled_at",
    "date_key": "date_key",
    "expired_dt": "effective_end",
}


def get_high_water_mark(mart_products: DataFrame) -> str | None:
    """Return the latest crawl time in the mart as a string, or None if the mart is empty."""
    return mart_products.agg(F.max("date_collected").cast("string")).first()[0]


def filter_changed_since(dimension: DataFrame, cutoff: str | None) -> DataFrame:
    """Return versions crawled or expired at or after ``cutoff``, or all versions if it is None."""
    if cutoff is None:
        return dimension
    cutoff_ts = timestamp_ntz_literal(cutoff)
    return dimension.filter(
        (col("crawled_at") >= cutoff_ts) | (col("effective_end") >= cutoff_ts)
    )


def project_to_mart(versions: DataFrame, brands: DataFrame) -> DataFrame:
    """Project dimension rows onto the mart schema."""
    columns = [
        f"{expression} AS {name}" for name, expression in PRODUCT_COLUMNS.items()
    ]
    return lookup_brand_key(versions, brands).selectExpr(*columns)


def changed_products(
    dimension: DataFrame, brands: DataFrame, cutoff: str | None
) -> DataFrame:
    """Return the product versions changed since ``cutoff``, in the mart schema."""
    return project_to_mart(filter_changed_since(dimension, cutoff), brands)


def with_upsert_action(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Add each product's upsert ``action``, based on the changed IDs and their ``was_stored`` flag."""
    action_sql = (
        "decode(was_stored, true, 'updated', false, 'inserted', 'kept') AS action"
    )
    return products.join(changes, "product_id", "left").selectExpr(
        *products.columns, action_sql
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``source`` into ``target`` by key, overwriting matched rows even with null values.

    The source is deduplicated to the last row per key, by ``order_by`` or else by input order.
    The ``action`` column is ``inserted``, ``updated`` or ``kept``. Each join uses only the keys of
    the other side, so full target rows are never shuffled when the source is small.
    """
    unchanged_df = target.join(source.select(*key).distinct(), list(key), "left_anti")
    source = keep_last_per_key(source, key, order_by)
    upserted_df = source.join(
        target.selectExpr(*key, "'updated' AS action"), list(key), "left"
    )
    return unchanged_df.selectExpr("*", "'kept' AS action").unionByName(
        upserted_df.fillna("inserted", "action")
    )


def keep_last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate to the last row per key, by ``order_by`` or else by input order."""
    sort_key = struct(*order_by) if order_by else monotonically_increasing_id()
    deduplicated_df = first_per_key(
        df.withColumn("_arrival", sort_key), key, [desc("_arrival")]
    )
    return deduplicated_df.drop("_arrival")


def with_brand_name(products: DataFrame, brands: DataFrame) -> DataFrame:
    """Add the ``brand_name`` for each ``brand_key``, or null if the key is unknown."""
    return products.join(broadcast_if_small(brands), "brand_key", "left")


def build_star_view(
    products: DataFrame,
    brands: DataFrame,
    calendar: DataFrame,
    current_only: bool = False,
) -> DataFrame:
    """Join mart products to the brand and date dimensions."""
    if current_only:
        products = products.filter("expired_dt IS NULL")
    joined = lookup_full_date(with_brand_name(products, brands), calendar)
    spec_columns = ("cpu", "ram", "storage", "os")
    return joined.select(
        "product_id", "product_name", "price", *spec_columns, "brand_name", "full_date"
    )
