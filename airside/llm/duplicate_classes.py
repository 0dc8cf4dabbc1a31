"""From links between different values to classes of near-duplicate rows."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airside.distributed.components import connected_components
from airside.distributed.skew import join_many_to_one
from airside.sources.scratch import materialize


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets containing ``a`` and ``b``; return the smallest member of each element's set.

    This vectorized union-find lets a task emit one edge per member instead of every matched pair.
    """
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def assign_component_ids(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component_id``, the smallest row id in its component.

    ``edges_df`` has columns ``a`` and ``b``. Each node in ``nodes_df`` represents ``copies`` rows,
    whose smallest id is ``first_id``. Unique rows with no edges, which are the majority, are
    omitted because each is its own component.
    """
    components_df = nodes_df.select("node", "first_id").join(
        connected_components(edges_df), "node"
    )
    components_df = materialize(components_df, "components")
    min_ids_df = components_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    connected_df = join_many_to_one(
        components_df, min_ids_df, ["component"], "inner"
    ).select("node", "component_id")
    exact_duplicates_df = nodes_df.filter(col("copies") > 1).select("node", "first_id")
    return (
        connected_df.union(exact_duplicates_df)
        .groupBy("node")
        .agg(F.min("component_id").alias("component_id"))
    )
