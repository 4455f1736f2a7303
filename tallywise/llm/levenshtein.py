"""Fuzzy matching of words against a lexicon, by intersecting Levenshtein automata with the lexicon's trie.

After a prefix of a word, the state of the product automaton is the set of trie nodes still within the edit budget,
each with its minimum edit distance. States and transitions are determinised lazily and cached in a transition table,
so all words in a batch advance together with one table lookup per character.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallywise.functions.arrays import lengths_to_offsets
from tallywise.llm.words import flatten

MAX_EDITS = 2
MAX_TABLE_CELLS = 8 << 20
_DEAD, _START = 0, 1


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for a term: 0 below four characters, 1 for four to seven, otherwise 2."""
    return min(len(term) // 4, MAX_EDITS)


class FuzzyLexicon:
    """Finds each word's nearest term within that term's `allowed_edits`. Ties resolve to the earliest term."""

    def __init__(self, terms: Sequence[str]):
        alphabet = sorted(set(map(ord, "".join(terms))))
        self.symbols = np.zeros(max(alphabet, default=0) + 2, np.int64)
        self.symbols[alphabet] = np.arange(1, len(alphabet) + 1)
        self.width = len(alphabet) + 1
        self.children: list[dict[int, int]] = [{}]
        self.budgets = [MAX_EDITS]
        self.endings: dict[int, tuple[int, int]] = {}
        for term_id, term in enumerate(terms):
            node = 0
            for symbol in self.symbols[list(map(ord, term))].tolist():
                node = self.children[node].setdefault(symbol, len(self.children))
                if node == len(self.children):
                    self.children.append({})
                    self.budgets.append(0)
                self.budgets[node] = max(self.budgets[node], allowed_edits(term))
            self.endings.setdefault(node, (term_id, allowed_edits(term)))
        self._forget()

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's matching term (-1 if there is none) and the edit distance to it."""
        code_points = np.frombuffer(
            flatten(words)[0].decode().encode("utf-32-le"), np.uint32
        )
        symbols = self.symbols.take(code_points, mode="clip")
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        if self.table.size > MAX_TABLE_CELLS:
            self._forget()
        states = np.full(len(words), _START)
        positions = offsets[:-1].copy()
        active = np.flatnonzero(np.diff(offsets))
        while len(active):
            transitions = states[active] * self.width + symbols[positions[active]]
            for transition in np.unique(
                transitions[self.table[transitions] < 0]
            ).tolist():
                next_state = self._state(self._step(*divmod(transition, self.width)))
                self.table[transition] = next_state
            states[active] = self.table[transitions]
            positions[active] += 1
            active = active[
                (states[active] != _DEAD) & (positions[active] < offsets[active + 1])
            ]
        edits, term_ids = self.nearest[states].T
        return term_ids, edits

    def _forget(self) -> None:
        self.numbers: dict[tuple[int, ...], int] = {}
        self.reaches: list[tuple[int, ...]] = []
        self.table = np.full(self.width, -1, np.int32)
        self.nearest = np.zeros((1, 2), np.int64)
        self._state([])
        self._state([(0, 0)])

    def _step(self, state: int, symbol: int) -> list[tuple[int, int]]:
        """Return the (node, edits) pairs reached by consuming `symbol` as a match, substitution or insertion."""
        successors = []
        for node, edits in (
            divmod(entry, MAX_EDITS + 1) for entry in self.reaches[state]
        ):
            if symbol in self.children[node]:
                successors.append((self.children[node][symbol], edits))
            if edits < self.budgets[node]:
                successors += [
                    (target, edits + 1)
                    for target in (node, *self.children[node].values())
                ]
        return successors

    def _state(self, frontier: list[tuple[int, int]]) -> int:
        """Get or create the state for these nodes and those reachable from them by deletions, and return its id."""
        min_edits: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, self.budgets[node] + 1):
                min_edits[node] = edits
                if edits < self.budgets[node]:
                    frontier += [
                        (child, edits + 1) for child in self.children[node].values()
                    ]
        key = tuple(
            sorted(node * (MAX_EDITS + 1) + edits for node, edits in min_edits.items())
        )
        state = self.numbers.setdefault(key, len(self.reaches))
        if state == len(self.reaches):
            self.reaches.append(key)
            if state == len(self.nearest):
                self.table = np.pad(
                    self.table, (0, len(self.table)), constant_values=-1
                )
                self.nearest = np.pad(self.nearest, ((0, state), (0, 0)))
            candidates = (
                (edits, *self.endings[node])
                for node, edits in min_edits.items()
                if node in self.endings
            )
            self.nearest[state] = min(
                (
                    (edits, term_id)
                    for edits, term_id, max_edits in candidates
                    if edits <= max_edits
                ),
                default=(0, -1),
            )
        return state
