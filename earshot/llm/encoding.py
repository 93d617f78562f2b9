"""Encode text to token ids with the ``tokenizers`` library, caching results for repeated words."""

from __future__ import annotations

import json
import os
from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from earshot.llm.texts import buffers, list_array

# Size limit of each worker's cache of encoded pieces: about half a million words.
REMEMBERED_BYTES = 24 << 20
LONGEST_JOINED_WORD = 64
PIECES_PER_CALL = 128

LETTER_MASK = bytes(bytes([code]).isalpha() for code in range(256))
# UTF-8 lead bytes of non-ASCII whitespace characters.
SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
NON_SPACE_MASK = bytes(
    code > 0x20 and code not in SPACE_LEAD_BYTES for code in range(256)
)
WORD_START_PATTERN = r"^ [^\x00-\x20\xC2\xE1-\xE3]"


class Encoder:
    """Caching encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level BPE tokenizer never merges an ASCII letter with a following ASCII non-letter, or
    anything with the next word's leading space. Texts are split at those boundaries, and each
    distinct piece is encoded once. Texts are not split if they contain an added token or the
    tokenizer is of another type. Truncation and padding are always disabled.
    """

    def __init__(self, tokenizer_json: str) -> None:
        settings = json.loads(tokenizer_json)
        self._cuts_are_safe = _is_plain_byte_level(settings)
        self._added_tokens = [
            token["content"] for token in settings.get("added_tokens", [])
        ]
        self._definition = tokenizer_json
        self._tokenizer: Tokenizer | None = None
        self._token_bytes = np.zeros(0, int)
        self._pieces = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array, eos_token_id: int) -> pa.Array:
        """Return the 32-bit token ids of each text, followed by ``eos_token_id``."""
        if self._tokenizer is None:
            self._load()
        offsets, data = buffers(texts)
        split_offsets = self._cuts(texts, offsets, data.to_pybytes())
        pieces = pa.Array.from_buffers(
            pa.large_binary(),
            len(split_offsets) - 1,
            [None, pa.py_buffer(split_offsets), data],
        ).dictionary_encode()
        piece_bounds, packed = buffers(
            self._packed_ids(pieces.dictionary).take(pieces.indices)
        )
        bounds = piece_bounds[np.searchsorted(split_offsets, offsets)] // 4
        ids = np.insert(np.frombuffer(packed, np.int32), bounds[1:], eos_token_id)
        return list_array(bounds + np.arange(len(bounds)), ids)

    def _cuts(self, texts: pa.Array, offsets: np.ndarray, data: bytes) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_are_safe and data:
            codes = np.frombuffer(data, np.uint8)
            is_letter = np.frombuffer(data.translate(LETTER_MASK), np.bool_)
            is_non_space = np.frombuffer(data.translate(NON_SPACE_MASK), np.bool_)
            is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (codes[1:] < 0x80)
            is_boundary[:-2] |= (codes[:-1] == 0x20) & is_non_space[1:]
            for token in self._added_tokens:
                if token.encode() in data:
                    has_token = pc.match_substring(texts, token).to_numpy(
                        zero_copy_only=False
                    )
                    is_boundary[:-1] &= ~np.repeat(has_token, np.diff(offsets))
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _packed_ids(self, pieces: pa.Array) -> pa.Array:
        while self._pieces.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            # Evict the newest entries, since pieces seen first tend to be the most frequent.
            n_retained = len(self._pieces) * 3 // 4
            self._pieces, self._ids = self._pieces[:n_retained], self._ids[:n_retained]
        input_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        is_miss = np.ones(len(pieces), bool)
        is_miss[input_indices[hits]] = False

        is_short = pc.binary_length(pieces).to_numpy() <= LONGEST_JOINED_WORD
        is_word = pc.match_substring_regex(pieces, WORD_START_PATTERN).to_numpy(
            zero_copy_only=False
        )
        joinable = is_short & is_word & self._cuts_are_safe
        words = np.flatnonzero(is_miss & joinable)
        others = np.flatnonzero(is_miss & ~joinable)
        encoded = []
        for positions, encode in (
            (words, self._encode_joined),
            (others, self._encode_each),
        ):
            pending = pieces.take(positions).to_numpy(zero_copy_only=False).tolist()
            for start in range(0, len(pending), PIECES_PER_CALL):
                encoded += encode(pending[start : start + PIECES_PER_CALL])

        misses = np.concatenate([words, others])
        rows = np.empty(len(pieces), int)
        rows[input_indices[hits]], rows[misses] = hits, len(self._pieces) + np.arange(
            len(misses)
        )
        self._pieces = pa.concat_arrays([self._pieces, pieces.take(misses)])
        self._ids = pa.concat_arrays([self._ids, pa.array(encoded, pa.large_binary())])
        return self._ids.take(rows)

    def _encode_each(self, pieces: list[bytes]) -> list[bytes]:
        texts = [piece.decode() for piece in pieces]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("i", encoding.ids).tobytes() for encoding in encodings]

    def _encode_joined(self, words: list[bytes]) -> list[bytes]:
        """Encode words as one string to halve the cost, then split the ids by word byte length."""
        joined = b"".join(words)
        if any(token.encode() in joined for token in self._added_tokens):
            return self._encode_each(words)
        [packed] = self._encode_each([joined])
        token_ends = np.cumsum(self._token_bytes[np.frombuffer(packed, np.int32)])
        word_ends = np.searchsorted(
            token_ends, np.cumsum(list(map(len, words))), side="right"
        )
        return [
            packed[start:end] for start, end in pairwise([0, *(4 * word_ends).tolist()])
        ]

    def _load(self) -> None:
        # Disable tokenizer parallelism by default; Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, int)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))


def _is_plain_byte_level(settings: dict) -> bool:
    """Return whether the tokenizer uses the default ByteLevel regex and one symbol per byte."""
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    model = settings["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not settings.get("normalizer")
        and "merges" in model
        and not any(map(model.get, unsupported_options))
        and all(symbol in model["vocab"] for symbol in ByteLevel.alphabet())
    )
