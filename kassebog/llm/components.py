"""Connected components by hooking and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassebog.llm.staging import stage_small_table


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``input_edges`` has two integer columns. Self-loops and edges with a null endpoint are ignored.
    Each iteration hooks a node's parents onto the smallest one, then replaces each parent with its
    own parent, if any, so a path of length n takes about log2(n) iterations. No task collects a
    node's adjacency list.
    """
    src, dst = (input_edges[name] for name in input_edges.columns)
    edges = input_edges.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    )
    while True:
        parents = stage_small_table(
            edges.groupBy("node").agg(
                F.min("parent").alias("root"), F.max("parent").alias("greatest")
            ),
            "parents",
        )
        roots = parents.select("node", "root")
        ancestors = roots.toDF("root", "ancestor")
        is_forest = parents.filter(F.col("root") < F.col("greatest")).isEmpty()
        if is_forest and not roots.join(ancestors, "root", "left_semi").count():
            return roots
        parent_edges = (
            edges.join(roots, "node")
            .filter(F.col("parent") > F.col("root"))
            .select(F.col("parent").alias("node"), "root")
        )
        hooked_edges = roots if is_forest else roots.unionByName(parent_edges)
        compressed_edges = hooked_edges.join(ancestors, "root", "left").select(
            "node", F.coalesce("ancestor", "root").alias("parent")
        )
        edges = stage_small_table(compressed_edges, "links")
