"""Helpers for inspecting executed physical plans and their Spark SQL metrics."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def get_executed_plan(df: DataFrame):
    """Execute the DataFrame and return its physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan()


def iter_operator_paths(node, ancestors: tuple = ()) -> Iterator[tuple]:
    """Yield the path from the plan root to each operator."""
    yield (*ancestors, node)
    if node.nodeName() == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif node.nodeName().endswith("QueryStage"):
        children = [node.plan()]
    else:
        children = [node.children().apply(n) for n in range(node.children().size())]
    for child in children:
        yield from iter_operator_paths(child, (*ancestors, node))


def find_scan_paths(plan, table: str) -> list[tuple]:
    """Return the operator paths to Parquet scans whose file location contains ``table``."""
    scan_paths = (
        path
        for path in iter_operator_paths(plan)
        if path[-1].nodeName().startswith("Scan parquet")
    )
    return [
        path
        for path in scan_paths
        if table in str(path[-1].relation().location().rootPaths())
    ]


def total(nodes, metric: str) -> int:
    return sum(node.metrics().apply(metric).value() for node in nodes)


def sum_scan_metric(df: DataFrame, table: str, metric: str) -> int:
    return total(
        (path[-1] for path in find_scan_paths(get_executed_plan(df), table)), metric
    )


def find_exchanges_above(plan, table: str) -> list:
    """Return the shuffle and broadcast exchanges downstream of the table's scan."""
    (path,) = find_scan_paths(plan, table)
    return [node for node in path if "Exchange" in node.nodeName()]
