"""Small synthetic corpora for tests."""

import random
from collections.abc import Hashable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "rows",
        "entry",
        "size",
        "count",
        "name",
        "draw",
        "node",
        "id",
        "group",
        "label",
    ),
    *(
        "score",
        "slot",
        "shard",
        "bucket",
        "length",
        "place",
        "target",
        "turns",
        "_slice",
        "a.b",
    ),
)

EDGE_CASE_TEXTS = [None, "", " \t\n", "12 + 3 = 15", "\0", "́", "😀", "a", "x" * 50_000]


def table(
    spark, schema: str, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from tuples, filling omitted trailing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).repartition(num_partitions)


def documents(spark, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, DOCUMENT_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def generate_text(rng: random.Random, syllables: str, num_words: int) -> str:
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
