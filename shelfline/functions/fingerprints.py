"""SHA-256 row hashes that let wide rows be compared and shuffled as a single short value."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array_join, sha2, to_json

from shelfline.functions.text import strip_columns_to_array, texts
from shelfline.schema import ATTRIBUTE_COLUMNS


def record_hash(columns: Iterable[str] = ATTRIBUTE_COLUMNS) -> Column:
    """Compute the published row hash from stripped values joined with ``||``, nulls as empty."""
    return sha2(array_join(strip_columns_to_array(columns), "||"), 256)


def content_fingerprint(columns: Iterable[str] = ATTRIBUTE_COLUMNS) -> Column:
    """Hash the stripped column values, treating nulls as empty strings.

    Unlike :func:`record_hash`, this quotes the values, so text that shifts between adjacent
    columns always changes the hash.
    """
    return sha2(to_json(strip_columns_to_array(columns)), 256)


def exact_fingerprint(columns: Iterable[str]) -> Column:
    """Hash the exact column values. Whitespace is significant and null only matches null."""
    return sha2(to_json(texts(columns)), 256)
