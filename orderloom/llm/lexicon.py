"""Fuzzy matching of words against a lexicon.

The Levenshtein automaton is intersected with the lexicon's trie: a state is the set of trie nodes
reachable from the input so far, each with its minimum edit distance. States are built lazily and
cached in a transition table, which NumPy uses to advance a whole batch of words at once. Most
words reach the dead state after two or three characters.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.arrays import RaggedArray, sizes_to_offsets

# Characters substituted for letters to evade filters. These do not count as edits.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
# The transition table is reset once it exceeds this many states.
MAX_STATES = 200_000

_DEAD, _START, _UNKNOWN = 0, 1, -1


@dataclass(frozen=True)
class Term:
    """A lowercase word, or a stem that matches any word with that prefix."""

    text: str
    weight: float = 1.0
    is_stem: bool = False

    @property
    def max_edits(self) -> int:
        """The maximum allowed edit distance. Zero for short terms and stems."""
        return (
            0 if self.is_stem or len(self.text) < 5 else 1 if len(self.text) < 9 else 2
        )


class TermMatcher:
    """Matches each word to the closest term by edit distance."""

    def __init__(self, terms: Sequence[Term]):
        self._terms = terms
        # A word this long can only match a stem, so any further characters are irrelevant.
        self._telling_letters = (
            max((len(t.text) + t.max_edits for t in terms), default=0) + 1
        )
        self._letters = [
            "",
            *sorted({letter for term in terms for letter in term.text}),
        ]
        self._letter_numbers = np.zeros(0x110000, np.int32)
        letter_ids = {
            letter: letter_id
            for letter_id, letter in enumerate(self._letters)
            if letter
        }
        for symbol, letter in LEETSPEAK_MAP.items():
            letter_ids.setdefault(symbol, letter_ids.get(letter, 0))
        self._letter_numbers[list(map(ord, letter_ids))] = list(letter_ids.values())

        self._children: list[dict[str, int]] = [{}]
        self._edits_below = [0]
        self._ending: dict[int, list[int]] = {}
        for term_idx, term in enumerate(terms):
            self._ending.setdefault(self._insert(term), []).append(term_idx)
        self._reset()

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching term index (-1 if none) and edit distance for each word.

        Ties are broken by highest weight, then by lowest index.
        """
        if len(self._states) > MAX_STATES:
            self._reset()
        words = pc.utf8_slice_codeunits(words, 0, self._telling_letters)
        joined = RaggedArray.from_binary(words).values.tobytes().decode()
        letter_ids = self._letter_numbers[
            np.frombuffer(joined.encode("utf-32-le"), "<u4")
        ]
        offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
        states = np.full(len(words), _START)
        active, pos = np.flatnonzero(np.diff(offsets)), 0
        while len(active):
            states[active] = self._step(
                states[active], letter_ids[offsets[active] + pos]
            )
            pos += 1
            active = active[
                (states[active] != _DEAD)
                & (offsets[active] + pos < offsets[active + 1])
            ]
        return tuple(np.array(self._outcomes)[states].T)

    def _insert(self, term: Term) -> int:
        """Add a term to the trie and return its final node. Stems end in a wildcard self-loop."""
        node = 0
        for letter in [*term.text, ""] if term.is_stem else term.text:
            self._edits_below[node] = max(self._edits_below[node], term.max_edits)
            if letter not in self._children[node]:
                self._children[node][letter] = len(self._children)
                self._children.append({} if letter else {"": len(self._children)})
                self._edits_below.append(0)
            node = self._children[node][letter]
        self._edits_below[node] = max(self._edits_below[node], term.max_edits)
        return node

    def _reset(self) -> None:
        self._numbers: dict[frozenset[tuple[int, int]], int] = {}
        self._states: list[frozenset[tuple[int, int]]] = []
        self._outcomes: list[tuple[int, int]] = []
        self._table = np.full((2, len(self._letters)), _UNKNOWN, np.int32)
        self._state([])
        self._state([(0, 0)])

    def _step(self, states: np.ndarray, letter_ids: np.ndarray) -> np.ndarray:
        uncached = self._table[states, letter_ids] == _UNKNOWN
        for state, letter_id in set(
            zip(states[uncached].tolist(), letter_ids[uncached].tolist())
        ):
            next_state = self._state(self._moves(state, self._letters[letter_id]))
            self._table[state, letter_id] = next_state
        return self._table[states, letter_ids]

    def _moves(self, state: int, letter: str) -> list[tuple[int, int]]:
        """Return a letter's insertion, match and substitution transitions as (node, edits)."""
        transitions = []
        for node, edits in self._states[state]:
            transitions.append((node, edits + 1))
            for expected, child in self._children[node].items():
                transitions.append((child, edits + (expected not in ("", letter))))
        return transitions

    def _state(self, transitions: list[tuple[int, int]]) -> int:
        """Get or create the state id for these nodes and those reachable from them by deletions."""
        min_edits: dict[int, int] = {}
        while transitions:
            node, edits = transitions.pop()
            if edits < min_edits.get(node, self._edits_below[node] + 1):
                min_edits[node] = edits
                transitions += [
                    (child, edits + bool(letter))
                    for letter, child in self._children[node].items()
                ]
        state = frozenset(min_edits.items())
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            self._outcomes.append(self._closest(min_edits))
            if len(self._states) > len(self._table):
                self._table = np.vstack(
                    [self._table, np.full_like(self._table, _UNKNOWN)]
                )
        return self._numbers[state]

    def _closest(self, min_edits: dict[int, int]) -> tuple[int, int]:
        matches = [
            (edits, -self._terms[term_idx].weight, term_idx)
            for node, edits in min_edits.items()
            for term_idx in self._ending.get(node, ())
            if edits <= self._terms[term_idx].max_edits
        ]
        edits, _, term_idx = min(matches, default=(0, 0, -1))
        return term_idx, edits
