"""Read and write UTF-8 CSV with a header, in a format that round-trips every value.

The files follow RFC 4180. A null is written as an empty field and an empty string as ``""``.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfline.sources.warehouse import Warehouse

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV is not splittable, so cap the file size to keep reads parallel.
_ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, folder: str) -> None:
    """Write the DataFrame as CSV to a new folder."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(str(folder))


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV with an explicit schema, failing on a header mismatch or a malformed value."""
    # Spark reads any value equal to nullValue as null, so use a sentinel that no file contains.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(
        str(path),
        multiLine=True,
        nullValue=null_sentinel,
        enforceSchema=False,
        mode="FAILFAST",
    )


def load_csv(
    warehouse: Warehouse, typed_df: DataFrame, table: str, key: str
) -> DataFrame:
    """Overwrite a table with CSV rows, failing on malformed values and duplicate or null keys.

    The key is validated on the written Parquet before the commit, so the CSV is parsed only once.
    """
    with warehouse.output(table).new_load() as folder:
        typed_df.write.parquet(str(folder))
        loaded_df = warehouse.spark.read.schema(typed_df.schema).parquet(str(folder))
        validate_primary_key(loaded_df, [key])
    return loaded_df


def validate_primary_key(df: DataFrame, key: Sequence[str]) -> None:
    """Raise ``ValueError`` unless the key is unique and none of its columns are null."""
    violation_condition = " OR ".join(
        ["count > 1", *(f"{column} IS NULL" for column in key)]
    )
    violation = df.groupBy(*key).count().filter(violation_condition).first()
    if violation:
        raise ValueError(f"repeated or missing key: {violation.asDict()}")
