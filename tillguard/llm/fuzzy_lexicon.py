"""Fuzzy word lookup by edit distance, using a Levenshtein automaton intersected with a trie.

A position in the product automaton is a trie node, the edits used to reach it, and the pending
character of an unfinished transposition. Sets of positions become DFA states lazily, as words
first reach them (Schulz and Mihov, 2002), so a lookup costs one table transition per character
regardless of the number of terms.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from tillguard.llm.arrays import lengths_to_offsets
from tillguard.llm.text import code_points

# Leetspeak substitutions, which do not count as edits.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_DEAD, _START, _UNBUILT = 0, 1, -1

_Position = tuple[int, int, str]


def max_edit_distance(term: str) -> int:
    """Return the edits allowed for a term. Short terms get none, as edits often give other words."""
    return min(len(term) // 5, 2)


class FuzzyLexicon:
    """Matches terms allowing insertions, deletions, substitutions and adjacent transpositions."""

    def __init__(self, terms: Sequence[str]):
        self.terms = list(terms)
        self._children: list[dict[str, int]] = [{}]
        self._budgets, self._term_at = [0], {}
        for term_id, term in enumerate(self.terms):
            self._term_at.setdefault(
                self._insert(term.translate(_LEETSPEAK_TABLE)), term_id
            )
        # Symbol 0 represents any character that does not occur in a term.
        self._alphabet = [
            " ",
            *sorted({char for node in self._children for char in node}),
        ]
        self._symbols = np.zeros(max(128, *map(ord, self._alphabet)) + 2, np.int32)
        self._symbols[list(map(ord, self._alphabet))] = range(len(self._alphabet))
        self._symbols[list(_LEETSPEAK_TABLE)] = self._symbols[
            list(_LEETSPEAK_TABLE.values())
        ]

        self._states: list[frozenset[_Position]] = []
        self._numbers: dict[frozenset[_Position], int] = {}
        self._moves = np.empty((0, len(self._alphabet)), np.int32)
        self._matches = np.empty((0, 2), np.int32)
        self._state_of([])
        self._state_of([(0, 0, "")])

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's nearest term index and edit distance, or -1 for both if unmatched.

        Ties go to the first term.
        """
        codepoints, lengths = code_points(words)
        symbols = self._symbols.take(codepoints, mode="clip")
        starts = lengths_to_offsets(lengths)
        states = np.full(len(words), _START)
        active = np.flatnonzero(lengths)
        step = 0
        while len(active):
            states[active] = self._follow(
                states[active], symbols[starts[active] + step]
            )
            step += 1
            active = active[(states[active] != _DEAD) & (lengths[active] > step)]
        edits, term_ids = self._matches[states].T
        return term_ids, edits

    def _insert(self, term: str) -> int:
        path = [0]
        for char in term:
            if char not in self._children[path[-1]]:
                self._children[path[-1]][char] = len(self._children)
                self._children.append({})
                self._budgets.append(0)
            path.append(self._children[path[-1]][char])
        for node in path:
            self._budgets[node] = max(self._budgets[node], max_edit_distance(term))
        return path[-1]

    def _follow(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        is_unbuilt = self._moves[states, symbols] == _UNBUILT
        for state, symbol in set(
            zip(states[is_unbuilt].tolist(), symbols[is_unbuilt].tolist())
        ):
            char = self._alphabet[symbol]
            successors = [
                succ for pos in self._states[state] for succ in self._after(pos, char)
            ]
            next_state = self._state_of(successors)
            self._moves[state, symbol] = next_state
        return self._moves[states, symbols]

    def _after(self, position: _Position, char: str) -> Iterator[_Position]:
        node, edits, pending = position
        if pending:
            if char == pending:
                yield node, edits, ""
            return
        if char in self._children[node]:
            yield self._children[node][char], edits, ""
        if edits < self._budgets[node]:
            yield node, edits + 1, ""
            for expected, child in self._children[node].items():
                yield child, edits + 1, ""
                if char in self._children[child]:
                    yield self._children[child][char], edits + 1, expected

    def _state_of(self, positions: list[_Position]) -> int:
        """Return the DFA state id for the closure of ``positions`` under character deletions."""
        min_edits: dict[tuple[int, str], int] = {}
        while positions:
            node, edits, pending = positions.pop()
            if edits < min_edits.get((node, pending), self._budgets[node] + 1):
                min_edits[node, pending] = edits
                if not pending and edits < self._budgets[node]:
                    positions += [
                        (child, edits + 1, "")
                        for child in self._children[node].values()
                    ]
        state = frozenset(
            (node, edits, pending) for (node, pending), edits in min_edits.items()
        )
        if state not in self._numbers:
            self._add(state)
        return self._numbers[state]

    def _add(self, state: frozenset[_Position]) -> None:
        state_id = self._numbers[state] = len(self._states)
        self._states.append(state)
        if state_id == len(self._moves):
            pad_width = ((0, state_id + 64), (0, 0))
            self._moves = np.pad(self._moves, pad_width, constant_values=_UNBUILT)
            self._matches = np.pad(self._matches, pad_width)
        candidates = [
            (edits, self._term_at.get(node))
            for node, edits, pending in state
            if not pending
        ]
        self._matches[state_id] = min(
            (
                (edits, term_id)
                for edits, term_id in candidates
                if term_id is not None
                and edits <= max_edit_distance(self.terms[term_id])
            ),
            default=(-1, -1),
        )
