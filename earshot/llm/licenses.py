"""License detection by template matching.

All templates are compiled into one word-level position automaton. A text matches when a template's
required words match exactly, allowing for optional sections and wildcards. The scan is a single
narrow transformation: a bigram lookup table finds the few positions where a template could start,
and the automaton runs only from those.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from earshot.llm.columns import with_fields
from earshot.llm.license_templates import EVIDENCE_WEIGHTS, TEMPLATES, LicenseTemplate
from earshot.llm.texts import ALPHANUMERIC, TextBatch, Vocabulary, map_texts

MARKUP_TOKEN = re.compile(r"<\w+:[1-9]\d*>|[\[\]()|]|[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CLOSING_BRACKETS = {"[": "]", "(": ")"}

SCAN_SCHEMA = (
    "n_words long, "
    "matches array<struct<label string, kind string, first_word long, last_word long>>, "
    "labels array<string>, score double"
)
MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "kind": pa.string(),
        "first_word": pa.int64(),
        "last_word": pa.int64(),
    }
)


class AutomatonFragment(NamedTuple):
    """The start and end states of a template fragment, and whether it is optional."""

    first: frozenset[int]
    last: frozenset[int]
    optional: bool


class TokenAutomaton:
    """NFA with one state per template word. A state with no word is a wildcard."""

    def __init__(self, templates: Sequence[LicenseTemplate]) -> None:
        self._words: list[str | None] = []
        self._next: list[set[int]] = []
        self._accepts: dict[int, LicenseTemplate] = {}
        start_states = [
            state for template in templates for state in self._add(template)
        ]

        unique_words = sorted({word for word in self._words if word})
        word_to_id = {word: word_id for word_id, word in enumerate(unique_words)}
        self.vocabulary = Vocabulary(unique_words)
        self._wanted = [word_to_id.get(word) for word in self._words]
        self._openers: dict[int, set[int]] = {}
        self._opens = np.zeros((len(unique_words) + 1, len(unique_words) + 1), bool)
        for state in start_states:
            first_id = self._wanted[state]
            self._openers.setdefault(first_id, set()).add(state)
            second_ids = [self._wanted[next_state] for next_state in self._next[state]]
            allows_any_second = state in self._accepts or None in second_ids
            self._opens[first_id, slice(None) if allows_any_second else second_ids] = (
                True
            )

    def possible_starts(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the positions whose bigram could start a template match."""
        next_ids = np.append(word_ids, self.vocabulary.unknown)[1:]
        return np.flatnonzero(self._opens[word_ids, next_ids])

    def run(self, word_ids: np.ndarray) -> dict[LicenseTemplate, int]:
        """Map each template matching a prefix of ``word_ids`` to its longest match's last index."""
        accepted = {}
        candidates = self._openers[word_ids[0]]
        for position, word_id in enumerate(map(int, word_ids)):
            active = [
                state for state in candidates if self._wanted[state] in (None, word_id)
            ]
            if not active:
                break
            accepted |= {
                self._accepts[s]: position for s in active if s in self._accepts
            }
            candidates = set().union(*(self._next[state] for state in active))
        return accepted

    def _add(self, template: LicenseTemplate) -> frozenset[int]:
        markup = template.markup.encode().lower().decode()
        fragment = self._choice(iter(MARKUP_TOKEN.findall(markup)), closer=None)
        if fragment.optional or any(
            self._words[state] is None for state in fragment.first
        ):
            raise ValueError(
                f"A template of {template.label} does not begin with fixed wording."
            )
        self._accepts.update(dict.fromkeys(fragment.last, template))
        return fragment.first

    def _choice(self, tokens: Iterator[str], closer: str | None) -> AutomatonFragment:
        empty_fragment = AutomatonFragment(frozenset(), frozenset(), True)
        alternatives = [empty_fragment]
        while (token := next(tokens, None)) != closer:
            if token is None or token in CLOSING_BRACKETS.values():
                raise ValueError("The brackets of a template do not match.")
            if token == "|":
                alternatives.append(empty_fragment)
            else:
                alternatives[-1] = self._then(
                    alternatives[-1], self._region(token, tokens)
                )
        first_sets, last_sets, optional_flags = zip(*alternatives)
        is_optional = closer == "]" or any(optional_flags)
        return AutomatonFragment(
            frozenset().union(*first_sets), frozenset().union(*last_sets), is_optional
        )

    def _region(self, token: str, tokens: Iterator[str]) -> AutomatonFragment:
        if token in CLOSING_BRACKETS:
            return self._choice(tokens, CLOSING_BRACKETS[token])
        words = (
            [None] * int(token[:-1].split(":")[1]) if token.startswith("<") else [token]
        )
        states = range(len(self._words), len(self._words) + len(words))
        self._words += words
        self._next += [*({state} for state in states[1:]), set()]
        return AutomatonFragment(frozenset(states[:1]), frozenset(states), False)

    def _then(
        self, left: AutomatonFragment, right: AutomatonFragment
    ) -> AutomatonFragment:
        for state in left.last:
            self._next[state] |= right.first
        return AutomatonFragment(
            left.first | right.first if left.optional else left.first,
            left.last | right.last if right.optional else right.last,
            left.optional and right.optional,
        )


def scan_licenses(
    documents: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Scan ``text`` for licenses and add ``n_words``, ``matches``, ``labels`` and ``score``.

    Words are runs of digits, letters and non-ASCII characters, indexed from 0, with ASCII letters
    lowercased. ``matches`` holds the longest match per template and start word, sorted by position;
    matches may overlap. ``labels`` holds their sorted distinct labels, and ``score`` is their
    highest weight in ``EVIDENCE_WEIGHTS``, or 0 if there are no matches.

    Null or empty text has no words or matches. Long texts are not truncated. Rows are scanned
    independently, so duplicates get the same result and empty input gives empty output. Existing
    columns are preserved unless an added column has the same name.
    """
    automaton = TokenAutomaton(templates)
    return with_fields(
        documents, map_texts(lambda texts: _scan(texts, automaton), SCAN_SCHEMA, "text")
    )


def _scan(texts: pa.Array, automaton: TokenAutomaton) -> pa.Array:
    words = TextBatch(texts).words(ALPHANUMERIC, lower=True)
    word_ids = automaton.vocabulary.numbers(words)
    starts = automaton.possible_starts(word_ids)
    matches: list[list[tuple]] = [[] for _ in range(len(texts))]
    for start, doc_idx in zip(
        starts, np.searchsorted(words.bounds, starts, side="right") - 1
    ):
        offset = start - words.bounds[doc_idx]
        accepted = automaton.run(word_ids[start : words.bounds[doc_idx + 1]])
        matches[doc_idx] += sorted(
            (t.label, t.kind, offset, offset + n) for t, n in accepted.items()
        )
    labels = [sorted({label for label, *_ in doc_matches}) for doc_matches in matches]
    scores = [
        max((EVIDENCE_WEIGHTS[kind] for _, kind, *_ in doc_matches), default=0.0)
        for doc_matches in matches
    ]
    columns = {
        "n_words": words.counts(),
        "matches": pa.array(matches, pa.list_(MATCH_TYPE)),
        "labels": pa.array(labels, pa.list_(pa.string())),
        "score": pa.array(scores, pa.float64()),
    }
    return pa.record_batch(columns).to_struct_array()
