"""Case-insensitive substring matching of known brand names in text."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from earshot.plans.joins import lookup_join
from earshot.plans.scratch import materialize

# A brand master DataFrame, a short list of names, or None to use DEFAULT_BRANDS.
Brands = DataFrame | Sequence[str] | None

# Brands to match when the caller does not specify any.
DEFAULT_BRANDS = ("Apple", "Google", "Microsoft", "Amazon", "Tesla")
KNOWN_BRANDS_SCHEMA = "array<struct<brand_id: bigint, brand_name: string>>"
MAX_NAMES_PER_TASK = 200_000


def filter_active_brands(brand_master: DataFrame) -> DataFrame:
    """Return the brands whose ``is_active`` flag is true or null."""
    return brand_master.filter(~F.col("is_active").eqNullSafe(False))


def find_brands(text: Column, names: Sequence[str] | None = None) -> Column:
    """Match a short list of ``names`` against ``text``, using 1-based positions as brand ids."""
    lower_text = F.lower(text)
    matches = (
        F.when(
            lower_text.contains(F.lower(F.lit(name))),
            F.struct(F.lit(brand_id), F.lit(name)),
        )
        for brand_id, name in enumerate(names or DEFAULT_BRANDS, start=1)
    )
    return F.array_compact(F.array(*matches)).cast(KNOWN_BRANDS_SCHEMA)


def with_known_brands(
    df: DataFrame, text: Column, brands: Brands, max_names: int = MAX_NAMES_PER_TASK
) -> DataFrame:
    """Add ``known_brands``: the id and name of each brand found in ``text``, ordered by id.

    Inactive brands in a brand master are excluded. Up to ``max_names`` names are shipped to each
    task and matched in a single pass with no shuffle. A larger master is matched in shards.
    """
    if not isinstance(brands, DataFrame):
        return df.withColumn("known_brands", find_brands(text, brands))
    active_brands = filter_active_brands(brands).select(
        "brand_id", "brand_name", F.lower("brand_name").alias("needle")
    )
    brand_rows = active_brands.limit(max_names + 1).collect()
    if len(brand_rows) > max_names:
        return _match_by_shards(df, F.lower(text), active_brands, max_names)
    return df.withColumn(
        "known_brands", _match_with_udf(F.lower(text), sorted(brand_rows))
    )


def _match_with_udf(lower_text: Column, brands: Sequence[Row]) -> Column:
    entries = [(brand.brand_id, brand.brand_name) for brand in brands]
    indices_by_pattern: dict[str, list[int]] = {}
    for idx, brand in enumerate(brands):
        indices_by_pattern.setdefault(brand.needle, []).append(idx)
    empty_pattern_indices = indices_by_pattern.pop("", [])

    def match_brands(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for pattern, indices in indices_by_pattern.items():
            automaton.add_word(pattern, indices)
        automaton.make_automaton()
        brand_lookup = pa.array(
            entries, pa.struct([("brand_id", pa.int64()), ("brand_name", pa.string())])
        )
        for texts in batches:
            offsets, matched_indices = [0], []
            for text in texts.to_numpy(zero_copy_only=False):
                if text is not None:
                    matches = automaton.iter(text) if indices_by_pattern else ()
                    hits = empty_pattern_indices + [
                        idx for _, indices in matches for idx in indices
                    ]
                    matched_indices += sorted(set(hits)) if len(hits) > 1 else hits
                offsets.append(len(matched_indices))
            yield pa.ListArray.from_arrays(
                offsets, brand_lookup.take(pa.array(matched_indices, pa.int32()))
            )

    return F.arrow_udf(match_brands, KNOWN_BRANDS_SCHEMA)(lower_text)


def _match_by_shards(
    df: DataFrame, lower_text: Column, brands: DataFrame, shard_size: int
) -> DataFrame:
    """Scan the texts once per shard of about ``shard_size`` brands, materializing only matches."""
    keyed = df.withColumn("_digest", F.sha2(lower_text, 256))
    num_shards = math.ceil(brands.count() / max(shard_size, 1))

    def match_shard(shard: int) -> DataFrame:
        shard_brands = brands.filter(
            F.pmod(F.xxhash64("brand_id"), F.lit(num_shards)) == shard
        ).collect()
        brand = F.explode(_match_with_udf(lower_text, sorted(shard_brands))).alias(
            "brand"
        )
        return materialize(keyed.select("_digest", brand))

    matches = (
        reduce(DataFrame.union, map(match_shard, range(num_shards)))
        .groupBy("_digest")
        .agg(F.sort_array(F.collect_set("brand")).alias("known_brands"))
    )
    known_brands = F.coalesce(
        "known_brands", F.array().cast(KNOWN_BRANDS_SCHEMA)
    ).alias("known_brands")
    return lookup_join(keyed, matches, ["_digest"], "left").select(
        *df.columns, known_brands
    )
