"""Read and write listings as UTF-8 JSON Lines, using the crawlers' field names."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    octet_length,
    regexp_replace,
    substring,
    when,
    xxhash64,
)

from shelfline.functions.tags import source_key_of
from shelfline.functions.text import quoted
from shelfline.schema import JSON_KEYS

# File names are limited to 255 bytes. Spark percent-encodes each of these characters as three bytes.
_MAX_KEY_BYTES = 255 - len("source_key=")
_ESCAPED_CHARS_PATTERN = r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]"""

# Leaves room for the hash suffix even if every character takes four bytes.
_TRUNCATED_LENGTH = 56


def write_listings(
    listings: DataFrame, folder: str, id_column: str, by_source: bool
) -> None:
    """Write one JSON object per listing to a new folder, optionally partitioned by retailer.

    Each task writes its own rows for every retailer, so a skewed retailer causes no stragglers. A
    partition value too long for a folder name is truncated and suffixed with its hash.
    """
    aliased_columns = [
        f"{column} AS {quoted(key)}" for column, key in JSON_KEYS.items()
    ]
    if by_source:
        listings = listings.withColumn(
            "source_key", _to_partition_value(source_key_of("source"))
        )
    partition_columns = ["source_key"] if by_source else []
    writer = listings.selectExpr(
        id_column, *aliased_columns, *partition_columns
    ).write.partitionBy(*partition_columns)
    writer.json(str(folder), ignoreNullFields=False)


def read_listings(
    spark: SparkSession, folders: Sequence[str], id_column: str
) -> DataFrame:
    """Read the listings that :func:`write_listings` wrote to the given folders."""
    fields_ddl = ", ".join(f"{quoted(key)} string" for key in JSON_KEYS.values())
    json_df = spark.read.schema(f"{id_column} bigint, {fields_ddl}").json(
        [str(folder) for folder in folders], recursiveFileLookup=True, mode="FAILFAST"
    )
    return json_df.toDF(id_column, *JSON_KEYS)


def _to_partition_value(key: Column) -> Column:
    truncated_key = concat_ws(
        "-", substring(key, 1, _TRUNCATED_LENGTH), F.hex(xxhash64(key))
    )
    escaped_length = octet_length(regexp_replace(key, _ESCAPED_CHARS_PATTERN, "%00"))
    return when(escaped_length > _MAX_KEY_BYTES, truncated_key).otherwise(key)
