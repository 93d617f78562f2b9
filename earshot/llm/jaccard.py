"""Exact Jaccard similarity verification for candidate groups of any size.

The input is a DataFrame of shingle sets: ``node``, ``digest``, ``size`` and ``shingles``. Each task
verifies one bounded tile of sets and returns a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.texts import concat_ranges
from earshot.plans.graphs import connected_components
from earshot.plans.joins import lookup_join
from earshot.plans.ranking import running_total
from earshot.plans.scratch import materialize

SET_COLUMNS = ("node", "digest", "size", "shingles")
# Fixed per-set overhead in a task, measured in shingles.
SET_OVERHEAD = 64


def load(size: Column) -> Column:
    """Return the block capacity used by a set of ``size`` shingles, including overhead."""
    return size + SET_OVERHEAD


def connected_components_by_key(members: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for nodes that share a ``key``, directly or transitively.

    Each node is connected only to its key's minimum node, so a key with n nodes yields n - 1 edges.
    """
    hubs = (
        members.groupBy("key")
        .agg(F.min("node").alias("hub"), F.max("node").alias("last"))
        .filter(F.col("hub") < F.col("last"))
        .drop("last")
    )
    edges = lookup_join(members, hubs, ["key"]).filter(F.col("node") != F.col("hub"))
    return connected_components(edges.selectExpr("hub AS a", "node AS b").distinct())


def verify_tiles(sets: DataFrame, tile: list[str], threshold: Fraction) -> DataFrame:
    """Map each non-root ``digest`` and ``node`` to ``root``, its component's minimum in a tile."""

    def verify(members: pa.Table) -> pa.Table:
        nodes = members["node"].to_numpy()
        labels = _label_components(members, threshold)
        roots = nodes.copy()
        np.minimum.at(roots, labels, nodes)
        result = members.select(["digest", "node"]).append_column(
            "root", pa.array(roots[labels])
        )
        return result.filter(roots[labels] < nodes)

    tiles = sets.select(*tile, *SET_COLUMNS).groupBy(*tile)
    return tiles.applyInArrow(verify, "digest binary, node long, root long")


def verify_large_groups(
    sets: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Return ``digest`` and ``root`` (minimum connected node) for groups too large for one task.

    Three exact steps keep the cost near linear for typical large groups. Prefix filtering separates
    sets that share only boilerplate. Near-duplicates of one text are matched with one comparison
    each, against their family's centre. The remaining sets are split into blocks, and two blocks
    are paired in a tile only if their size bounds allow a match that is not already known.
    """
    agg_exprs = [F.first(name).alias(name) for name in ("size", "shingles")]
    distinct_sets = sets.groupBy("digest").agg(F.min("node").alias("least"), *agg_exprs)
    sets = materialize(
        distinct_sets.withColumn("node", F.monotonically_increasing_id())
    )
    members = materialize(
        _compare_with_centres(
            _partition_by_prefix_filter(sets, threshold), sets, threshold
        )
    )

    tiled_sets = _assign_tiles(members, block_shingles).join(sets, "node")
    tile_edges = verify_tiles(
        tiled_sets, ["family", "left", "right"], threshold
    ).select("node", "root")
    centre_edges = members.filter("central").select("node", "centre")
    components = connected_components(tile_edges.union(centre_edges).toDF("a", "b"))
    labelled_sets = materialize(
        components.join(sets.select("node", "digest", "least"), "node")
    )
    roots = labelled_sets.groupBy("component").agg(F.min("least").alias("root"))
    return lookup_join(labelled_sets, roots, ["component"]).select("digest", "root")


def _partition_by_prefix_filter(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Partition sets into families with no cross-family matches, dropping sets that cannot match.

    With shingles sorted by ascending frequency, two matching sets must share one of their first
    ``size - ceil(threshold * size) + 1`` shingles. ``reach`` is an upper bound on the size of a
    set's matches, given how many of its shingles also occur in other sets.
    """
    numer = threshold.numerator
    denom = threshold.denominator
    postings = sets.select("node", "size", F.explode("shingles").alias("shingle"))
    frequencies = postings.groupBy("shingle").count().filter(F.col("count") > 1)
    overlap_slack = F.expr(
        f"n_shared - (size * {numer} + {denom - 1}) DIV {denom}"
    ).cast("int")
    prefixes = materialize(
        lookup_join(postings, frequencies, ["shingle"])
        .groupBy("node", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("shared"),
            F.count("*").alias("n_shared"),
            F.sum("count").alias("overlaps"),
        )
        .filter(overlap_slack >= 0)
        .select(
            "node",
            F.slice("shared.shingle", 1, overlap_slack + 1).alias("prefix"),
            F.expr(f"n_shared * {numer + denom} DIV {numer} - size").alias("reach"),
            (F.col("overlaps") / F.sqrt("size")).alias("typicality"),
        )
    )
    components = connected_components_by_key(
        prefixes.select("node", F.explode("prefix").alias("key"))
    )
    families = components.withColumnRenamed("component", "family")
    return materialize(prefixes.drop("prefix").join(families, "node"))


def _compare_with_centres(
    families: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Add each family's most typical set as ``centre``, and flag its matches as ``central``."""
    centres = (
        families.groupBy("family")
        .agg(F.max_by("node", F.struct("typicality", "node")).alias("node"))
        .join(sets, "node")
        .selectExpr("family", "node AS centre", "shingles AS centre_shingles")
    )
    overlap = F.size(F.array_intersect("shingles", "centre_shingles")).cast("long")
    union_size = F.col("size") + F.size("centre_shingles") - overlap
    is_match = overlap * threshold.denominator >= union_size * threshold.numerator
    joined = lookup_join(families.join(sets, "node"), centres, ["family"])
    return joined.select(
        "family", "node", "size", "reach", "centre", is_match.alias("central")
    )


def _assign_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each ``node`` to the tiles (``family``, ``left``, ``right``) it is compared in."""
    size, reach = F.col("size"), F.col("reach")
    sort_keys = [F.col("central"), reach >= size, size, reach, F.col("node")]
    assignments = materialize(
        running_total(members, ["family"], sort_keys, load(size), "through").withColumn(
            "block", F.expr(f"(through - 1) DIV {block_shingles}")
        )
    )
    blocks = assignments.groupBy("family", "block").agg(
        F.min(size).alias("size"),
        F.max(reach).alias("reach"),
        F.min("central").alias("central"),
    )

    def alias_blocks(name: str) -> DataFrame:
        return blocks.select(
            "family", F.struct("block", "size", "reach", "central").alias(name)
        )

    unresolved_blocks = (
        alias_blocks("a").filter("NOT a.central").repartition("family", "a.block")
    )
    tiles = (
        lookup_join(unresolved_blocks, alias_blocks("b"), ["family"])
        .filter(
            "(b.central OR a.block <= b.block) AND a.size <= b.reach AND b.size <= a.reach"
        )
        .selectExpr("family", "a.block AS left", "b.block AS right")
        .withColumn("block", F.explode(F.array_distinct(F.array("left", "right"))))
    )
    return assignments.join(tiles, ["family", "block"]).select(
        "family", "left", "right", "node"
    )


class _IntersectionIndex:
    """Inverted index for computing exact intersection sizes between the sets in a tile.

    Each set is stored as its symmetric difference from the consensus (the shingles present in most
    sets), omitting shingles unique to that set. Near-duplicates have few differences, so posting
    lists stay short even when an index on shingles would list every set.
    """

    def __init__(self, sizes: np.ndarray, shingles: np.ndarray) -> None:
        n_sets = len(sizes)
        set_ids = np.repeat(np.arange(n_sets), sizes)
        _, shingle_ids, frequencies = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        is_shared = frequencies[shingle_ids] > 1
        in_consensus = 2 * frequencies[shingle_ids] > n_sets
        self.shared = np.bincount(set_ids[is_shared], minlength=n_sets)

        consensus = np.flatnonzero(2 * frequencies > n_sets)
        is_missing = np.ones((n_sets, len(consensus)), bool)
        is_missing[
            set_ids[in_consensus], np.searchsorted(consensus, shingle_ids[in_consensus])
        ] = False
        self._consensus = len(consensus)
        self._lacking = is_missing.sum(axis=1)

        missing_rows, missing_cols = np.nonzero(is_missing)
        diff_set_ids = np.concatenate(
            [missing_rows, set_ids[is_shared & ~in_consensus]]
        )
        diffs = np.concatenate(
            [consensus[missing_cols], shingle_ids[is_shared & ~in_consensus]]
        )
        self._by_set = self._index(diff_set_ids, diffs, n_sets)
        self._by_difference = self._index(diffs, diff_set_ids, len(frequencies))

    def of(self, set_id: int, others: np.ndarray) -> np.ndarray:
        """Return the intersection size of set ``set_id`` with each set in ``others``."""
        postings = self._by_difference(self._by_set(np.array([set_id])))
        n_shared_diffs = np.bincount(postings, minlength=len(self.shared))[others]
        return (
            self._consensus
            - self._lacking[set_id]
            - self._lacking[others]
            + n_shared_diffs
        )

    @staticmethod
    def _index(keys: np.ndarray, values: np.ndarray, count: int) -> Callable:
        """Build a lookup function that returns all values for an array of keys."""
        lengths = np.bincount(keys, minlength=count)
        offsets = np.cumsum(lengths) - lengths
        grouped_values = values[np.argsort(keys)]
        return lambda query: grouped_values[
            concat_ranges(offsets[query], lengths[query])
        ]


def _label_components(members: pa.Table, threshold: Fraction) -> np.ndarray:
    """Label each set in a tile with its connected component in the graph of verified matches.

    Two sets are intersected only if they are not yet connected and each shares enough shingles with
    the rest of the tile to meet the threshold.
    """
    sizes = members["size"].to_numpy()
    index = _IntersectionIndex(
        sizes, members["shingles"].combine_chunks().flatten().to_numpy()
    )
    n_shared = index.shared

    def is_match(overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (total_size - overlap) * threshold.numerator
        )

    candidates = np.flatnonzero(is_match(n_shared, sizes + n_shared))
    # Sets with the fewest unshared shingles go first: they match most, saving later comparisons.
    candidates = candidates[np.argsort((sizes - n_shared)[candidates])]
    labels = np.arange(len(sizes))
    for position, set_id in enumerate(candidates[:-1]):
        others = candidates[position + 1 :]
        others = others[labels[others] != labels[set_id]]
        others = others[
            is_match(
                np.minimum(n_shared[others], n_shared[set_id]),
                sizes[others] + sizes[set_id],
            )
        ]
        if len(others):
            matches = others[
                is_match(index.of(set_id, others), sizes[others] + sizes[set_id])
            ]
            merge_mask = np.zeros(len(sizes), bool)
            merge_mask[labels[matches]] = True
            labels[merge_mask[labels]] = labels[set_id]
    return labels
