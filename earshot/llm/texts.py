"""Vectorised word splitting and hashing for batches of UTF-8 text, run inside Spark tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from earshot.llm.columns import sanitize_text

# Tasks process about this much text at a time, which bounds memory use and improves cache locality.
SLICE_BYTES = 1 << 20

# Lookup tables of word bytes, excluding ASCII whitespace, ASCII non-alphanumerics or newlines.
NON_SPACE = bytes(not bytes([code]).isspace() for code in range(256))
ALPHANUMERIC = bytes(code > 127 or bytes([code]).isalnum() for code in range(256))
NON_NEWLINE = bytes(code != ord("\n") for code in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to bounded slices of whole texts, one result per text. Treat null as empty."""

    @F.arrow_udf(return_type)
    def map_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(text_slice) for text_slice in iter_slices(texts)])

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for each filter on its result.
    return map_slices.asNondeterministic()(sanitize_text(text))


def broadcast_helper(spark: SparkSession, helper: object) -> Broadcast:
    """Broadcast a fixed-size object along with its code. Workers cache it across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(helper),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each about ``size`` bytes plus at most one text."""
    offsets, _ = buffers(texts)
    split_points = np.flatnonzero(np.diff(offsets[:-1] // size)) + 1
    for start, end in zip([0, *split_points], [*split_points, len(texts)]):
        yield texts[start:end]
        # Arrow's allocator would otherwise retain the memory freed while processing the slice.
        pa.default_memory_pool().release_unused()


def buffers(values: pa.Array) -> tuple[np.ndarray, pa.Buffer]:
    """Return the zero-based offsets and the data buffer of a string or binary array."""
    binary = values.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return offsets - offsets[0], (data or pa.py_buffer(b""))[offsets[0] : offsets[-1]]


def list_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build an Arrow list array from ``offsets`` into the flat ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each complete sliding window of ``width`` values."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = np.full(n_windows, width, np.uint64)
    for offset in range(width):
        combined = combined * GOLDEN_GAMMA + hashes[offset : offset + n_windows]
    return mix64(combined)


@dataclass(frozen=True)
class WordBatch:
    """Word spans and hashes for a batch. Text ``i`` has the words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


class TextBatch:
    """A batch of texts in one buffer, each newline-terminated so that words never span texts."""

    def __init__(self, texts: pa.Array) -> None:
        terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        self.offsets, data = buffers(terminated)
        self.data = data.to_pybytes()
        self.count = len(texts)

    def words(self, byte_table: bytes, lower: bool = False) -> WordBatch:
        """Split into maximal runs of bytes flagged in ``byte_table``. ``lower`` hashes A-Z as a-z."""
        is_word_byte = np.frombuffer(self.data.translate(byte_table), np.bool_)
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        hashes = _span_hashes(self.data.lower() if lower else self.data, starts, ends)
        return WordBatch(starts, ends, hashes, np.searchsorted(starts, self.offsets))


class Vocabulary:
    """Maps distinct words to zero-based ids. Out-of-vocabulary words map to ``len(words)``."""

    def __init__(self, words: Sequence[str]) -> None:
        offsets, data = buffers(pa.array(words, pa.string()))
        hashes = _span_hashes(data.to_pybytes(), offsets[:-1], offsets[1:])
        self._hashes = pa.array(hashes)
        self.unknown = len(words)

    def numbers(self, words: WordBatch) -> np.ndarray:
        """Return the vocabulary id of each word."""
        return (
            pc.index_in(words.hashes, self._hashes).fill_null(self.unknown).to_numpy()
        )


def _span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        n_extra_chunks = (lengths[long_spans] - 1) // 8
        chunk_indices = concat_ranges(np.ones_like(n_extra_chunks), n_extra_chunks)
        offsets = np.repeat(starts[long_spans], n_extra_chunks) + 8 * chunk_indices
        chunks = (
            uint64_view[offsets]
            & LOW_BYTE_MASKS[
                np.minimum(np.repeat(ends[long_spans], n_extra_chunks) - offsets, 8)
            ]
        )
        chunk_hashes = mix64(chunks + chunk_indices.view(np.uint64) * GOLDEN_GAMMA)
        hashes[long_spans] += np.add.reduceat(
            chunk_hashes, np.cumsum(n_extra_chunks) - n_extra_chunks
        )
    return hashes + lengths.view(np.uint64)
