"""Row counts collected as observed metrics, without an extra pass over the data."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from shelfline.sources.scratch import materialize


def observe_counts(
    df: DataFrame, sum_of: str | None = None, **conditions: str
) -> tuple[DataFrame, Observation]:
    """Observe the total row count and a count per SQL condition while ``df`` is written."""
    metrics = [
        "count(*) AS rows",
        *(f"count_if({v}) AS {k}" for k, v in conditions.items()),
    ]
    if sum_of:
        metrics.append(f"coalesce(sum({sum_of}), 0) AS {sum_of}")
    observation = Observation()
    return df.observe(observation, *map(expr, metrics)), observation


def materialize_and_count(
    df: DataFrame, condition: str = "true", as_table: bool = False
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with the number of rows matching ``condition``."""
    observed_df, observation = observe_counts(df, matches=condition)
    return materialize(observed_df, as_table), observation.get["matches"]
