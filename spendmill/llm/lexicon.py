"""Find lexicon terms in texts and score how abusive each match is from its context."""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from spendmill.llm.fuzzy_trie import NO_TERM, FuzzyTrie

# Masking characters that count as part of a word when between letters, as in "d*mn".
MASK_CHARS = "@$*!"
WORD_PATTERN = (
    rf"[\p{{L}}\p{{N}}\p{{M}}]++(?:[{MASK_CHARS}][\p{{L}}\p{{N}}\p{{M}}]++)*+"
)
# English, French, German and Spanish cue words for reported speech and for direct address.
REPORTING_CUES = (
    "called insult quote quoted said says slur term word wrote "
    "dit écrit insulte nannte sagte schrieb dijo escribió llamó"
).split()
ADDRESSING_CUES = "you your yourself toi vous bist dich eres usted".split()

HIT_TYPE = pa.struct(
    {
        "word_no": pa.int64(),
        "term": pa.string(),
        "edits": pa.int32(),
        "quoted": pa.bool_(),
        "abuse": pa.float64(),
        "window_abuse": pa.float64(),
    }
)
FINDINGS_TYPE = pa.struct({"n_words": pa.int64(), "hits": pa.list_(HIT_TYPE)})

_QUOTATION = re.compile(
    r"""  "[^"\n]*" | „[^„“”\n]*[“”] | “[^“”\n]*” | «[^«»\n]*»
        | (?<!\w)'[^'\n]*'(?!\w) | ^>.* """,
    re.MULTILINE | re.VERBOSE,
)


class Term(NamedTuple):
    """A lowercase term. Misspellings within edit distance ``edits`` score ``trust * weight``."""

    word: str
    weight: float = 1.0
    edits: int = 0
    trust: float = 0.8


@dataclass(frozen=True)
class ContextParams:
    """Context multipliers for term weights, and window radii in words for nearby cues and terms."""

    quoted: float = 0.25
    reported: float = 0.4
    addressed: float = 1.5
    cue_words: int = 4
    window_words: int = 100


@dataclass(frozen=True)
class Lexicon:
    """Abusive terms, with a ``harmless`` allowlist of words that would be false fuzzy matches."""

    terms: tuple[Term, ...]
    harmless: frozenset[str] = frozenset()
    context: ContextParams = ContextParams()

    @cached_property
    def _trie(self) -> FuzzyTrie:
        cues = [(cue, 0) for cue in REPORTING_CUES + ADDRESSING_CUES]
        return FuzzyTrie([(term.word, term.edits) for term in self.terms] + cues)

    def scan(self, texts: list[str]) -> list[tuple[int, list[tuple]]]:
        """Return the word count and hits of each text, matching ``FINDINGS_TYPE``."""
        lowercased = [text.lower() for text in texts]
        joined = "\n" + "\n".join(lowercased) + "\n"
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.int32)
        starts, ends = _word_spans(code_points)
        edits, term_ids = self._trie.match(code_points, starts, ends).T
        text_offsets = np.cumsum([1] + [len(text) + 1 for text in lowercased])
        first_word_indices = np.searchsorted(starts, text_offsets)
        for word_idx in np.flatnonzero(edits > 0):
            if joined[starts[word_idx] : ends[word_idx]] in self.harmless:
                term_ids[word_idx] = NO_TERM

        hits: list[list[tuple]] = [[] for _ in texts]
        hit_indices = np.flatnonzero(
            (term_ids != NO_TERM) & (term_ids < len(self.terms))
        )
        for text_idx in np.unique(
            np.searchsorted(first_word_indices, hit_indices, "right") - 1
        ):
            span = slice(first_word_indices[text_idx], first_word_indices[text_idx + 1])
            word_offsets = starts[span] - text_offsets[text_idx]
            hits[text_idx] = self._in_context(
                lowercased[text_idx], word_offsets, term_ids[span], edits[span]
            )
        return list(zip(np.diff(first_word_indices).tolist(), hits))

    def _in_context(
        self,
        text: str,
        word_offsets: np.ndarray,
        term_ids: np.ndarray,
        edits: np.ndarray,
    ) -> list[tuple]:
        context = self.context
        cue_ids = term_ids - len(self.terms)
        hit_indices = np.flatnonzero((term_ids != NO_TERM) & (cue_ids < 0))
        quote_bounds = [
            pos for quotation in _QUOTATION.finditer(text) for pos in quotation.span()
        ]
        is_quoted = (
            np.searchsorted(quote_bounds, word_offsets[hit_indices], "right") % 2 == 1
        )
        is_address_cue = cue_ids >= len(REPORTING_CUES)
        is_reported = (
            _window_sums(
                (cue_ids >= 0) & ~is_address_cue, hit_indices, context.cue_words
            )
            > 0
        )
        is_addressed = _window_sums(is_address_cue, hit_indices, context.cue_words) > 0

        words, weights, _, trust = zip(
            *(self.terms[term_id] for term_id in term_ids[hit_indices])
        )
        scores = np.array(weights) * np.where(edits[hit_indices] > 0, trust, 1.0)
        scores[is_quoted] *= context.quoted
        scores[is_reported] *= context.reported
        scores[is_addressed & ~is_quoted & ~is_reported] *= context.addressed
        window_scores = _window_sums(
            np.bincount(hit_indices, scores), hit_indices, context.window_words
        )
        columns = (edits[hit_indices], is_quoted, scores, window_scores)
        return list(
            zip(hit_indices.tolist(), words, *(column.tolist() for column in columns))
        )


def _word_spans(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of ``WORD_PATTERN`` matches.

    The text must not begin or end with a word.
    """
    counts = np.bincount(code_points)
    distinct_codes = np.flatnonzero(counts)
    is_word_char = np.zeros(len(counts), bool)
    is_word_char[distinct_codes] = [
        unicodedata.category(chr(code))[0] in "LNM" for code in distinct_codes
    ]
    in_word = is_word_char[code_points]
    gaps = np.flatnonzero(in_word[:-2] & ~in_word[1:-1] & in_word[2:]) + 1
    in_word[gaps] = np.isin(code_points[gaps], [ord(char) for char in MASK_CHARS])
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    return boundaries[::2], boundaries[1::2]


def _window_sums(values: np.ndarray, centres: np.ndarray, radius: int) -> np.ndarray:
    prefix_sums = np.concatenate([[0], np.cumsum(values)])
    end_sums = prefix_sums.take(centres + radius + 1, mode="clip")
    return end_sums - prefix_sums.take(centres - radius, mode="clip")
