"""Connected components and PageRank over edge tables.

Both partition the graph into blocks that fit in one task, solve each block locally and exchange
only cross-block updates. This needs far fewer shuffles than propagating one hop at a time, and a
graph that fits in one block converges in a single iteration.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.plans.joins import lookup_join
from earshot.plans.ranking import rows_per_task
from earshot.plans.scratch import (
    MeasuredFrame,
    materialize,
    materialize_with,
    materialize_and_measure,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in an edge table with endpoints ``a`` and ``b``.

    A component's ID is one of its nodes. Each iteration contracts the nodes connected within a
    block of edges into the node with the lowest hash. The hash is reseeded every iteration, so
    even a long chain shrinks by a constant factor each time.
    """
    remaining = materialize_and_measure(edges.select("a", "b"))
    nodes = remaining.rows.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = nodes.withColumn("component", F.col("node"))
    iteration = 0
    while remaining.count:
        num_blocks = _num_blocks(remaining)
        if num_blocks == 1:
            roots = materialize_and_measure(
                _block_roots(remaining.rows.coalesce(1), iteration)
            )
            if iteration == 0:
                return roots.rows.toDF("node", "component")
            return _relabel(labels, "component", roots)
        local_roots = _block_roots(
            remaining.rows.repartition(num_blocks, "a", "b"), iteration
        )
        min_root = F.min_by("root", F.struct(_priority("root", iteration), "root"))
        roots = materialize_and_measure(
            local_roots.groupBy("member").agg(min_root.alias("root"))
        )
        labels = _relabel(labels, "component", roots)
        contracted = _relabel(_relabel(remaining.rows, "a", roots), "b", roots)
        remaining = materialize_and_measure(
            contracted.where(F.col("a") != F.col("b")).distinct()
        )
        iteration += 1
    return labels


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Return ``node`` and ``rank`` for edges with ``source``, ``target`` and positive ``weight``.

    Dangling nodes distribute their rank uniformly. Since random jumps do the same, the ranks are
    the solution of ``score = 1 + damping * inflow``, normalized to sum to 1.
    """
    if not 0 <= damping < 1:
        raise ValueError("The damping must be at least 0 and below 1.")
    graph = materialize_and_measure(edges)
    num_blocks = _num_blocks(graph)

    def block(node_col: str) -> Column:
        return F.pmod(F.xxhash64(node_col), F.lit(num_blocks))

    out_weights = graph.rows.groupBy("source").agg(F.sum("weight").alias("total"))
    links = lookup_join(graph.rows, out_weights, ["source"]).select(
        "source", "target", (damping * F.col("weight") / F.col("total")).alias("share")
    )
    nodes = graph.rows.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    if num_blocks > 1:
        links = materialize(links)
        nodes = materialize(nodes)
    local_links = links.where(block("source") == block("target")).withColumn(
        "block", block("source")
    )
    cross_block_links = links.where(block("source") != block("target"))
    inflow = base_inflow = nodes.withColumn("inflow", F.lit(1.0))

    # Scores never decrease, so the increase in their sum is the L1 change for the iteration.
    total = 0.0
    while True:
        block_scores = _solve_blocks(
            inflow.withColumn("block", block("node")), local_links
        )
        scores, metrics = materialize_with(block_scores, total=F.sum("score"))
        prev_total, total = total, metrics["total"]
        if num_blocks == 1 or total - prev_total <= tolerance * total:
            return scores.select("node", (F.col("score") / total).alias("rank"))
        joined = lookup_join(
            cross_block_links, scores.withColumnRenamed("node", "source"), ["source"]
        )
        contribs = joined.select("target", F.col("share") * F.col("score"))
        inflow = (
            base_inflow.union(contribs)
            .groupBy("node")
            .agg(F.sum("inflow").alias("inflow"))
        )


def _num_blocks(edges: MeasuredFrame) -> int:
    return max(1, math.ceil(edges.count / rows_per_task(edges.rows)))


def _relabel(df: DataFrame, node_col: str, roots: MeasuredFrame) -> DataFrame:
    joined = lookup_join(
        df.withColumn("member", F.col(node_col)), roots, ["member"], "left"
    )
    return joined.withColumn(node_col, F.coalesce("root", "member")).select(*df.columns)


def _priority(node_col: str, iteration: int) -> Column:
    return F.xxhash64(F.lit(iteration), node_col)


def _block_roots(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-hash node connected to it within each partition of ``edges``."""

    def union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = list(batches)
        if not frames:
            return
        block = pd.concat(frames)
        endpoints = pd.concat(
            block[[f"hash_{col}", col]].set_axis(["hash", "node"], axis=1)
            for col in "ab"
        )
        nodes = pd.Index(
            endpoints.drop_duplicates("node").sort_values(["hash", "node"])["node"]
        )
        a = nodes.get_indexer(block["a"])
        b = nodes.get_indexer(block["b"])
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pd.DataFrame({"member": nodes, "root": nodes[root]})

    node_type = edges.schema["a"].dataType.simpleString()
    hashed_edges = edges.withColumns(
        {f"hash_{col}": _priority(col, iteration) for col in "ab"}
    )
    return hashed_edges.mapInPandas(union_find, f"member {node_type}, root {node_type}")


def _solve_blocks(inflow: DataFrame, local_links: DataFrame) -> DataFrame:
    """Compute node scores within each block, given the inflow from outside the block."""

    def solve_block(nodes: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
        index = pd.Index(nodes["node"])
        source = index.get_indexer(links["source"])
        target = index.get_indexer(links["target"])
        weights = links["share"].to_numpy(dtype=float)
        scores = residual = nodes["inflow"].to_numpy()
        while residual.sum() > np.finfo(float).eps * scores.sum():
            residual = np.bincount(
                target, weights * residual[source], minlength=len(index)
            )
            scores = scores + residual
        return pd.DataFrame({"node": nodes["node"], "score": scores})

    cogrouped = inflow.groupBy("block").cogroup(local_links.groupBy("block"))
    return cogrouped.applyInPandas(solve_block, "node string, score double")
