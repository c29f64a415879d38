"""Anti join of a batch against a much larger table, using a Bloom filter to limit the shuffle."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfline.operators.counting import materialize_and_count
from shelfline.session import default_settings

# Ten bits per key give a false positive rate of about 1% and a maximum filter size of 16 MB.
_BITS_PER_KEY = 10
MOST_FILTERED_KEYS = (1 << 27) // _BITS_PER_KEY

# The Bloom filter is not worth building if the table has fewer bytes than this per batch key.
_TABLE_BYTES_PER_KEY = 16


@contextmanager
def absent_rows(batch: DataFrame, table: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield the batch rows whose string key is non-null and not in the table.

    Evaluate the result inside the ``with`` block. There, Spark builds a Bloom filter of the batch
    keys and applies it to the table scan, so little more than the matching keys is shuffled for
    the exact join. A batch of more than ``MOST_FILTERED_KEYS`` rows is joined without a filter,
    with the same result.
    """
    batch_df, num_keys = materialize_and_count(batch, as_table=True)
    existing_keys_df = table.select(key).distinct().withColumn("_is_held", lit(True))
    # Spark only builds the filter from a scan with a comparison predicate, and not for anti joins.
    joined_df = batch_df.filter(col(key) >= "").join(existing_keys_df, key, "left")
    bloom_options = {
        "creationSideThreshold": "1t",
        "applicationSideScanSizeThreshold": num_keys * _TABLE_BYTES_PER_KEY,
        "expectedNumItems": num_keys,
        "maxNumItems": MOST_FILTERED_KEYS,
        "numBits": num_keys * _BITS_PER_KEY,
        "maxNumBits": MOST_FILTERED_KEYS * _BITS_PER_KEY,
    }
    settings = {
        f"spark.sql.optimizer.runtime.bloomFilter.{k}": str(v)
        for k, v in bloom_options.items()
    }
    with default_settings(
        batch.sparkSession, settings if 0 < num_keys <= MOST_FILTERED_KEYS else {}
    ):
        yield joined_df.filter("_is_held IS NULL").select(batch.columns)
