"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.frames import with_group_totals
from holdfast.runtime import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given (`node`, `root`) edges, return each connected `node` with the smallest node in its component as `root`.

    Root nodes have no row of their own. The number of iterations is logarithmic in the component size. Every step is
    materialized to shared storage, and the edges of high-degree nodes are salted across all tasks.
    """
    stars_df = _materialize_edges(
        edges_df, F.greatest("node", "root"), F.least("node", "root")
    )
    while not _is_star_forest(stars_df):
        # Link each node's larger neighbours (large-star), then itself and its smaller ones (small-star), to its minimum.
        neighbours_df = _with_min_root(
            stars_df.union(stars_df.select("root", "node"))
        ).where("root > node")
        stars_df = _materialize_edges(
            neighbours_df, F.col("root"), F.least("node", "lowest")
        )
        neighbours_df = _with_min_root(stars_df)
        stars_df = _materialize_edges(
            neighbours_df,
            F.when(F.expr("root = lowest"), F.col("node")).otherwise(F.col("root")),
            F.col("lowest"),
        )
    return stars_df


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node for each of nodes 0 to `n_nodes` - 1, for edges held in a single task."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _with_min_root(edges_df: DataFrame) -> DataFrame:
    return with_group_totals(edges_df, "node", salt_by=["root"], lowest=(F.min, "root"))


def _materialize_edges(edges_df: DataFrame, node: Column, root: Column) -> DataFrame:
    return materialize(
        edges_df.select(node.alias("node"), root.alias("root"))
        .where("node <> root")
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node has at most one root and no root is also a leaf."""
    endpoints_df = edges_df.select("node", F.lit(True).alias("is_leaf")).union(
        edges_df.select("root", F.lit(False))
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("n_edges"), F.bool_or("is_leaf").alias("is_leaf")
    )
    return degrees_df.where("is_leaf AND n_edges > 1").count() == 0
