"""Top-N selection and deduplication per key.

Spark applies a ranking window's limit in each map task, before the shuffle. Even a hot key that
covers a third of the table therefore sends only a few rows per task to its reducer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number

from shelfline.operators.sequences import scan_groups

Columns = Sequence[Column | str]


def top_per_key(df: DataFrame, key: Columns, order: Columns, limit: int) -> DataFrame:
    """Return the top ``limit`` rows per key (all if 0), with their 1-based rank in ``place``."""
    pushdown_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if 0 < limit <= pushdown_threshold:
        window = Window.partitionBy(*key).orderBy(*order)
        return df.withColumn("place", row_number().over(window)).filter(
            f"place <= {limit}"
        )
    ranked_df = scan_groups(df, key, order, running={"place": lit(1)})
    top_df = ranked_df.filter(f"place <= {limit}") if limit else ranked_df
    return top_df.withColumn("place", col("place").cast("int"))


def first_per_key(df: DataFrame, key: Columns, order: Columns) -> DataFrame:
    """Return the first row per key. Only exact duplicates may tie under ``order``."""
    window = Window.partitionBy(*key).orderBy(*order)
    return (
        df.withColumn("_rank", row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def latest_per_key(
    df: DataFrame, key: Columns, time_column: str, tiebreakers: Columns
) -> DataFrame:
    """Return the latest row per key. Null timestamps sort last and ``tiebreakers`` resolve ties."""
    return first_per_key(df, key, [desc(time_column), *tiebreakers])
