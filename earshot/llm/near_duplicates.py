"""Near-duplicate detection using Circulant MinHash, LSH banding and exact Jaccard verification.

A single pass reduces each text to a few hundred bytes of band keys. Identical shingle sets are
deduplicated, and sets that share a band key form candidate groups. Only candidate texts are read
again, and each full set is shuffled once, to the task that verifies its group.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm import jaccard
from earshot.llm.columns import pack_rows, unpack_rows
from earshot.llm.minhash import (
    SHINGLE_SET_SCHEMA,
    SKETCH_SCHEMA,
    CirculantMinHash,
    bands_needed,
    full_sets,
)
from earshot.llm.texts import broadcast_helper, map_texts
from earshot.plans.joins import lookup_join
from earshot.plans.scratch import materialize, materialize_with


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose shingle sets have Jaccard similarity >= ``threshold``.

    The number of bands is chosen so that the false negative rate at the threshold is at most
    ``miss_probability``. A task holds at most two blocks of ``block_shingles`` shingles, each
    rounded up to whole documents. The block size affects speed and memory use, not the matches.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    rows_per_band: int = 5
    miss_probability: float = 1e-6
    block_shingles: int = 2_000_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The threshold and the miss probability must lie between 0 and 1."
            )


def near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the row's connected component of matching texts, and the
    row with that id is marked ``kept``. Every match is verified on the full sets of 64-bit shingle
    hashes, and the threshold is inclusive.

    Null, empty or blank texts have no shingles and never match. Rows with a null id never match
    either; they are kept and have a null component. Long texts are not truncated. Rows with a
    duplicate id each get a result based on their own text. Other columns are ignored, and empty
    input produces empty output.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("node"), "text")
    sketches = _compute_sketches(texts, config)
    valid_sketches = sketches.filter(F.col("node").isNotNull() & (F.col("size") > 0))
    distinct_sketches = materialize(
        valid_sketches.groupBy("digest").agg(
            F.min("node").alias("node"),
            F.count("*").alias("rows"),
            F.first("bands").alias("bands"),
        )
    )
    roots = _find_component_roots(
        texts, _find_lsh_candidates(distinct_sketches, valid_sketches, config), config
    )

    components = (
        distinct_sketches.join(roots, "digest", "left")
        .filter("rows > 1 OR root IS NOT NULL")
        .select("digest", F.least("node", "root").alias("least"))
    )
    component_id = F.when(F.col("node").isNotNull(), F.least("node", "least"))
    return lookup_join(sketches, components, ["digest"], "left").select(
        F.col("node").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("node")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group found by ``near_duplicate_groups``, with its columns unchanged.

    An id is retained if any of its rows is kept. Rows with the same id and text are deduplicated.
    """
    duplicate_ids, totals = materialize_with(
        near_duplicate_groups(documents, config)
        .filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
        .filter("NOT kept OR rows > 1")
        .drop("rows"),
        repeated=F.count_if("kept"),
    )
    keyed = pack_rows(documents, doc_id=F.col("doc_id").cast("long"))
    flagged = lookup_join(keyed, duplicate_ids, ["doc_id"], "left")
    retained = flagged.filter(F.col("kept").isNull()).select("row")
    if totals["repeated"]:
        duplicate_groups = flagged.filter("kept").groupBy(
            "doc_id", F.xxhash64("row.text")
        )
        deduplicated = duplicate_groups.agg(
            F.min_by("row", F.to_json("row")).alias("row")
        )
        retained = retained.union(deduplicated.select("row"))
    return unpack_rows(retained)


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    rows_per_band = config.rows_per_band
    num_bands = bands_needed(config.threshold, rows_per_band, config.miss_probability)
    # The two permutations take 8 MB regardless of corpus size.
    hasher = broadcast_helper(
        texts.sparkSession,
        CirculantMinHash(config.shingle_words, num_bands, rows_per_band, config.seed),
    )
    sketch = map_texts(
        lambda batch: hasher.value.sketches(batch), SKETCH_SCHEMA, "text"
    )
    try:
        return materialize(
            texts.select("node", sketch.alias("sketch")).select("node", "sketch.*")
        )
    finally:
        hasher.destroy()


def _find_lsh_candidates(
    distinct_sketches: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Group nodes that share a band key by ``component``, flagging oversized groups ``crowded``."""
    buckets = distinct_sketches.select("node", F.explode("bands").alias("key"))
    node_loads = sketches.groupBy("node").agg(
        F.sum(jaccard.load(F.col("size"))).alias("load")
    )
    members = materialize(
        jaccard.connected_components_by_key(buckets).join(node_loads, "node")
    )
    large_groups = (
        members.groupBy("component")
        .agg((F.sum("load") > config.block_shingles).alias("crowded"))
        .filter("crowded")
    )
    return lookup_join(
        members.drop("load"), large_groups, ["component"], "left"
    ).fillna(False)


def _find_component_roots(
    texts: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each matched set's ``digest`` and ``root``, the smallest id in its component."""
    threshold = Fraction(config.threshold).limit_denominator(10_000)
    shingle_set = map_texts(
        partial(full_sets, width=config.shingle_words), SHINGLE_SET_SCHEMA, "text"
    )
    candidate_texts = lookup_join(texts, candidates, ["node"]).withColumn(
        "set", shingle_set
    )
    candidate_sets = candidate_texts.select(*candidates.columns, "set.*")
    has_large_groups = not candidates.filter("crowded").isEmpty()
    if has_large_groups:
        candidate_sets = materialize(candidate_sets)
    roots = jaccard.verify_tiles(
        candidate_sets.filter("NOT crowded"), ["component"], threshold
    ).drop("node")
    if has_large_groups:
        large_group_roots = jaccard.verify_large_groups(
            candidate_sets.filter("crowded"), threshold, config.block_shingles
        )
        roots = roots.union(large_group_roots)
    return roots.groupBy("digest").agg(F.min("root").alias("root"))
