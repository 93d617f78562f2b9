"""Outlier-robust sentiment baselines per brand, computed by iterative sigma clipping."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from earshot.functions.logic import is_finite, alias_columns, rounding_lower_bound
from earshot.operators.anomalies import SPIKE_Z_THRESHOLD
from earshot.operators.staging import latest_versions
from earshot.plans.joins import lookup_join
from earshot.plans.scratch import materialize, materialize_with
from earshot.schemas import BOOLEAN, LONG, DOUBLE, STRING, build_schema

# Scores are binned by their arctangent, which gives at most pi times this many bins per brand.
CELLS_PER_RADIAN = 4096
BASELINE_SCHEMA = build_schema(
    brand_name=STRING,
    posts=LONG,
    kept_posts=LONG,
    rounds=LONG,
    baseline_mean=DOUBLE,
    baseline_deviation=DOUBLE,
)
CLIP_STATE_SCHEMA = build_schema(
    BASELINE_SCHEMA, low=DOUBLE, high=DOUBLE, settled=BOOLEAN
)


def clipped_sentiment_baselines(
    staged: DataFrame, z_threshold: float = SPIKE_Z_THRESHOLD
) -> DataFrame:
    """Return each brand's mean and standard deviation after sigma clipping at ``z_threshold``.

    ``rounds`` counts the iterations that removed scores. Each pass over the posts aggregates their
    scores into narrow bins, which are then clipped iteratively. A brand needs another pass only if
    its cutoff falls inside a bin; that pass applies the cutoff to the exact scores.
    """
    if z_threshold <= 1:
        raise ValueError("A cut at one deviation or less could remove all scores.")
    score = F.col("sentiment_score")
    scores = materialize(
        latest_versions(staged, "brand_mentioned", "sentiment_score")
        .where(is_finite(score))
        .select(F.col("brand_mentioned").alias("brand_name"), score)
    )
    remaining = scores.withColumns({"posts": F.lit(0), "rounds": F.lit(0)})
    cutoff = rounding_lower_bound(z_threshold)
    results = []
    while True:
        clipped = _clip(remaining, cutoff)
        clip_state, counts = materialize_with(
            clipped, open=F.count_if(~F.col("settled"))
        )
        results.append(clip_state.where("settled").select(*BASELINE_SCHEMA.names))
        if not counts["open"]:
            return reduce(DataFrame.unionByName, results)
        z_score = F.try_divide(score - F.col("baseline_mean"), "baseline_deviation")
        remaining = (
            lookup_join(scores, clip_state.where(~F.col("settled")), ["brand_name"])
            .where(
                score.between(F.col("low"), F.col("high")) & (F.abs(z_score) < cutoff)
            )
            .withColumn("rounds", F.col("rounds") + 1)
        )


def _clip(scores: DataFrame, cutoff: float) -> DataFrame:
    """Drop whole outlier bins per brand until convergence or the cutoff falls inside a bin."""
    score = F.col("sentiment_score")
    aggregates = {
        "count": F.count("*"),
        "mean": F.avg(score),
        "variance": F.var_pop(score),
        "low": F.min(score),
        "high": F.max(score),
    }
    stat_names = list(aggregates)
    state_schema = to_arrow_schema(CLIP_STATE_SCHEMA)

    def clip_brand(bins: pa.Table) -> pa.Table:
        brand, post_count, rounds = (
            bins[name][0].as_py() for name in ("brand_name", "posts", "rounds")
        )
        bin_stats = np.column_stack([bins[name].to_numpy() for name in stat_names])
        post_count = post_count or int(bin_stats[:, 0].sum())
        while True:
            counts, means, variances, lows, highs = bin_stats.T
            size = counts.sum()
            low = lows.min()
            high = highs.max()
            if low == high:
                mean = low
                stddev = 0.0 if size > 1 else None
                converged = True
                break
            mean = counts @ means / size
            stddev = np.sqrt(counts @ (variances + (means - mean) ** 2) / (size - 1))
            z_bounds = (np.column_stack([lows, highs]) - mean) / (stddev or np.inf)
            has_outliers = (np.abs(z_bounds) >= cutoff).any(axis=1)
            all_outliers = (z_bounds >= cutoff).all(axis=1) | (z_bounds <= -cutoff).all(
                axis=1
            )
            converged = not has_outliers.any()
            if converged or (has_outliers != all_outliers).any():
                break
            bin_stats = bin_stats[~all_outliers]
            rounds = rounds + 1
        state_row = (
            brand,
            post_count,
            int(size),
            rounds,
            mean,
            stddev,
            low,
            high,
            converged,
        )
        return pa.table([[value] for value in state_row], state_schema)

    bin_id = F.floor(F.atan(score) * CELLS_PER_RADIAN).alias("cell")
    bins = scores.groupBy("brand_name", "posts", "rounds", bin_id).agg(
        *alias_columns(aggregates)
    )
    return bins.groupBy("brand_name").applyInArrow(clip_brand, CLIP_STATE_SCHEMA)
