"""Vectorized fuzzy matching of words against lexicon terms within a maximum edit distance.

A state of a term's Levenshtein automaton is a prefix and its edit count. Running the automata over
the lexicon's trie shares common prefixes, and subset construction turns the result into a DFA. The
transition table is filled lazily, after which matching a word costs one lookup per character.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

NO_TERM = -1

_DEAD, _START, _UNKNOWN = 0, 1, -1


class FuzzyTrie:
    """Matcher for terms with per-term edit limits. Prefers fewer edits, then the earlier term."""

    def __init__(self, terms: Sequence[tuple[str, int]]) -> None:
        alphabet = sorted({char for term, _ in terms for char in term})
        # Symbol 0 represents every character that appears in no term.
        self._symbols = np.zeros(ord(max(alphabet, default=" ")) + 2, np.int32)
        self._symbols[[ord(char) for char in alphabet]] = np.arange(
            1, len(alphabet) + 1
        )
        self._children: list[dict[int, int]] = [{}]
        self._most_edits = [max((max_edits for _, max_edits in terms), default=0)]
        self._ending: dict[int, tuple[int, int]] = {}
        for term_id, (term, max_edits) in enumerate(terms):
            self._ending.setdefault(
                self._add_path(term, max_edits), (term_id, max_edits)
            )

        self._states: list[frozenset[tuple[int, int]]] = []
        self._numbers: dict[frozenset[tuple[int, int]], int] = {}
        self._moves = np.full((64, len(alphabet) + 1), _UNKNOWN, np.int32)
        self._accepted = np.zeros((64, 2), np.int32)
        self._state([])
        self._state([(0, 0)])

    def match(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return (edit distance, term index) per ``code_points[start:end]``, or ``NO_TERM``."""
        matches = np.full((len(starts), 2), NO_TERM, np.int32)
        word_ids = np.arange(len(starts))
        offsets = starts
        states = np.full(len(starts), _START)
        while len(word_ids):
            states = self._step(
                states, self._symbols.take(code_points[offsets], mode="clip")
            )
            offsets = offsets + 1
            at_word_end = offsets == ends[word_ids]
            matches[word_ids[at_word_end]] = self._accepted[states[at_word_end]]
            active = np.flatnonzero(~at_word_end & (states != _DEAD))
            word_ids = word_ids[active]
            offsets = offsets[active]
            states = states[active]
        return matches

    def _add_path(self, term: str, max_edits: int) -> int:
        node = 0
        for symbol in self._symbols[[ord(char) for char in term]].tolist():
            node = self._children[node].setdefault(symbol, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._most_edits.append(0)
            self._most_edits[node] = max(self._most_edits[node], max_edits)
        return node

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        n_symbols = self._moves.shape[1]
        flat_indices = states.astype(np.int64) * n_symbols + symbols
        for index in np.unique(
            flat_indices[self._moves.take(flat_indices) == _UNKNOWN]
        ).tolist():
            state, symbol = divmod(index, n_symbols)
            next_state = self._state(self._after(state, symbol))
            self._moves[state, symbol] = next_state
        return self._moves.take(flat_indices)

    def _after(self, state: int, symbol: int) -> list[tuple[int, int]]:
        """Return the NFA states reached on ``symbol`` by a match, insertion or substitution."""
        successors = []
        for node, edits in self._states[state]:
            children = self._children[node]
            if symbol in children:
                successors.append((children[symbol], edits))
            if edits < self._most_edits[node]:
                successors += [
                    (next_node, edits + 1) for next_node in (node, *children.values())
                ]
        return successors

    def _state(self, pending: list[tuple[int, int]]) -> int:
        """Get or create the DFA state id for these NFA states and their closure under deletions."""
        min_edits: dict[int, int] = {}
        while pending:
            node, edits = pending.pop()
            if edits < min_edits.get(node, self._most_edits[node] + 1):
                min_edits[node] = edits
                if edits < self._most_edits[node]:
                    pending += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        nfa_states = frozenset(min_edits.items())
        state_id = self._numbers.setdefault(nfa_states, len(self._states))
        if state_id == len(self._states):
            self._states.append(nfa_states)
            if state_id == len(self._moves):
                self._moves = np.vstack(
                    [self._moves, np.full_like(self._moves, _UNKNOWN)]
                )
                self._accepted = np.vstack([self._accepted, self._accepted])
            terminals = (
                (min_edits[node], *self._ending[node])
                for node in min_edits
                if node in self._ending
            )
            matches = (
                (edits, term_id)
                for edits, term_id, limit in terminals
                if edits <= limit
            )
            self._accepted[state_id] = min(matches, default=(NO_TERM, NO_TERM))
        return state_id
