"""Shingle sets and their Circulant MinHash signatures (Li and Li, 2022)."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from earshot.llm.texts import (
    GOLDEN_GAMMA,
    NON_SPACE,
    TextBatch,
    list_array,
    mix64,
    window_hashes,
)

# Number of buckets that shingles are hashed into, and the length of both permutations.
UNIVERSE_SIZE = 1 << 20
SHINGLES_PER_STEP = 512

SKETCH_SCHEMA = "size long, digest binary, bands array<long>"
SHINGLE_SET_SCHEMA = "size long, digest binary, shingles array<long>"


def bands_needed(threshold: float, rows_per_band: int, max_miss_rate: float) -> int:
    """Return the fewest LSH bands with false negative rate <= ``max_miss_rate`` at ``threshold``."""
    band_miss_rate = 1 - threshold**rows_per_band
    return math.ceil(math.log(max_miss_rate, band_miss_rate)) if band_miss_rate else 1


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Texts are split on ASCII whitespace, with ASCII letters lowercased. A text shorter than
    ``width`` words yields a single shingle, or an empty set if it has no words.
    """
    words = TextBatch(texts).words(NON_SPACE, lower=True)
    hashes = window_hashes(words.hashes, width).view(np.int64)
    bounds = words.bounds.tolist()
    for start, end in zip(bounds, bounds[1:]):
        if end == start:
            yield hashes[:0]
        elif end - start < width:
            yield window_hashes(words.hashes[start:end], end - start).view(np.int64)
        else:
            sorted_hashes = np.sort(hashes[start : end - width + 1])
            yield sorted_hashes[
                np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
            ]


def full_sets(texts: pa.Array, width: int) -> pa.Array:
    """Return a ``SHINGLE_SET_SCHEMA`` struct per text: set size, 128-bit digest and shingles."""
    sets = list(shingle_sets(texts, width))
    bounds = np.cumsum([0, *map(len, sets)])
    return _sets_to_struct_array(
        sets, shingles=list_array(bounds, np.concatenate(sets))
    )


class CirculantMinHash:
    """MinHash using two permutations instead of one per signature position.

    The first permutation reorders a set's hash buckets. Position k is the minimum over those
    buckets of the second permutation, circularly shifted by k. A shingle's values for all positions
    are therefore a contiguous slice of the second permutation, so no per-position hash is needed.
    """

    def __init__(self, width: int, bands: int, rows_per_band: int, seed: int) -> None:
        self.width = width
        self.bands = bands
        self.rows_per_band = rows_per_band
        rng = np.random.default_rng(seed)
        self.scatter = rng.permutation(UNIVERSE_SIZE).astype(np.int32)
        permutation = rng.permutation(UNIVERSE_SIZE).astype(np.int32)
        self.unrolled = np.concatenate(
            [permutation, permutation[: bands * rows_per_band - 1]]
        )

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return the MinHash signature matrix, with one row per set."""
        shifts = sliding_window_view(self.unrolled, self.bands * self.rows_per_band)
        min_hashes = np.full((len(sets), shifts.shape[1]), UNIVERSE_SIZE, np.int32)
        for signature, shingles in zip(min_hashes, sets):
            buckets = self.scatter[shingles & (UNIVERSE_SIZE - 1)]
            for start in range(0, len(buckets), SHINGLES_PER_STEP):
                values = shifts[buckets[start : start + SHINGLES_PER_STEP]]
                np.minimum(signature, values.min(axis=0), out=signature)
        return min_hashes

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return a ``SKETCH_SCHEMA`` struct per text: set size, 128-bit digest and band keys."""
        sets = list(shingle_sets(texts, self.width))
        banded = self.signatures(sets).reshape(
            len(sets), self.bands, self.rows_per_band
        )
        keys = np.tile(
            np.arange(1, self.bands + 1, dtype=np.uint64) * GOLDEN_GAMMA, (len(sets), 1)
        )
        for row in range(self.rows_per_band):
            keys = mix64(keys + banded[:, :, row].astype(np.uint64))
        bounds = np.arange(len(sets) + 1) * self.bands
        return _sets_to_struct_array(
            sets, bands=list_array(bounds, keys.view(np.int64).ravel())
        )


def _sets_to_struct_array(sets: list[np.ndarray], **extra_fields: pa.Array) -> pa.Array:
    sizes = pa.array(map(len, sets), pa.int64())
    digests = pa.array(
        [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets], pa.binary()
    )
    return pa.record_batch(
        {"size": sizes, "digest": digests, **extra_fields}
    ).to_struct_array()
