"""Small key/name lookup dimensions: brands, categories and sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collate

from shelfline.operators.layout import broadcast_if_small
from shelfline.operators.sequences import get_max_key, number_rows

LOOKUP_COLUMNS = ("brand", "category", "source")
UNKNOWN_KEY = 0


def find_new_members(lookup_df: DataFrame, df: DataFrame, column: str) -> DataFrame:
    """Return values missing from the lookup, with surrogate keys after its maximum in name order."""
    key_col = f"{column}_key"
    name_col = f"{column}_name"
    distinct_values = df.select(col(column).alias(name_col)).dropna().distinct()
    new_members = distinct_values.join(lookup_df, name_col, "left_anti")
    return number_rows(
        new_members, [name_col], key_col, after=get_max_key(lookup_df, key_col)
    ).select(key_col, name_col)


def lookup_brand_key(
    products: DataFrame, brands: DataFrame, collation: str = "UTF8_BINARY"
) -> DataFrame:
    """Add the ``brand_key`` for each ``brand``, using the lowest for duplicates and 0 if unknown.

    Names must match exactly unless a collation such as ``UNICODE_CI_AI`` is given.
    """
    by_name = brands.groupBy(collate("brand_name", collation).alias("_brand"))
    brand_keys = broadcast_if_small(by_name.agg(F.min("brand_key").alias("brand_key")))
    joined = products.join(
        brand_keys, collate("brand", collation) == col("_brand"), "left"
    )
    return joined.fillna(UNKNOWN_KEY, "brand_key").drop("_brand")
