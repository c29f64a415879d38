"""Group near-duplicate pairs into labeled connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.graphs import find_connected_components
from shelfline.operators.skew import salted_join
from shelfline.sources.scratch import materialize


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on one task's edges, pointing each row at the lowest index in its component.

    Initialize ``roots`` with ``np.arange(num_rows)``. A task then emits one edge per row, regardless
    of how many pairs it found.
    """
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def label_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``group`` and ``component_id`` of each ``node`` that appears in an edge ``(a, b)``.

    The component id is the minimum ``first_id`` in ``nodes`` across the group's members.
    """
    members = find_connected_components(edges).join(
        nodes.select("node", "first_id"), "node"
    )
    members = materialize(members, as_table=True)
    component_ids = members.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    labeled_df = salted_join(
        members, materialize(component_ids, as_table=True), ["group"]
    )
    return labeled_df.select("node", "group", "component_id")
