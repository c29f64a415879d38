"""Column profiling with exact counts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, isnull, lit, posexplode, when

from shelfline.functions.text import texts
from shelfline.operators.schemas import union_sources


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the 1-based ordinal and the row, null and distinct counts for each table column.

    Each table is scanned once. Values are counted with map-side aggregation, so even a heavily
    skewed value is shuffled only once per task.
    """
    unpivoted_dfs = []
    for name, table in tables.items():
        # Add a zero-weight placeholder row so that empty tables still appear in the output.
        placeholder_df = table.sparkSession.range(1).select(
            lit([None] * len(table.columns)), lit(0)
        )
        weighted_df = table.select(
            texts(table.columns).alias("cells"), lit(1).alias("n")
        ).union(placeholder_df)
        exploded_df = weighted_df.select(
            posexplode("cells").alias("index", "value"), "n"
        )
        unpivoted_dfs.append(exploded_df.withColumn("table_name", lit(name)))
    by_value = union_sources(*unpivoted_dfs).groupBy("table_name", "index", "value")
    by_column = by_value.agg(F.sum("n").alias("n")).groupBy("table_name", "index")
    column_names = create_map(
        *(lit(part) for k, t in tables.items() for part in (k, t.columns))
    )
    metrics = {
        "row_count": F.sum("n"),
        "null_values": F.sum(when(isnull("value"), col("n"))),
        "distinct_values": count("value"),
    }
    return by_column.agg(
        *(metric.alias(name) for name, metric in metrics.items())
    ).select(
        "table_name",
        column_names[col("table_name")][col("index")].alias("column_name"),
        (col("index") + 1).alias("ordinal"),
        *metrics,
    )
