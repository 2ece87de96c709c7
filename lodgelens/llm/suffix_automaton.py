"""Greedy parsing of texts into the longest phrases found in a sample, using a suffix automaton."""

from typing import NamedTuple

import numpy as np


class Automaton(NamedTuple):
    """Transitions of a text's suffix automaton, which matches all substrings from start state 0."""

    states: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray


def build_automaton(sample: bytes) -> Automaton:
    """Build a suffix automaton online (Blumer et al., 1985), with at most two states per byte."""
    transitions: list[dict[int, int]] = [{}]
    suffix_link, max_len, last = [-1], [0], 0
    for symbol in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_len.append(max_len[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = suffix_link[last] = transitions[state][symbol]
        if max_len[target] > max_len[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_link.append(suffix_link[target])
            max_len.append(max_len[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_link[state]
    edges = [
        (state, *edge)
        for state, outgoing in enumerate(transitions)
        for edge in outgoing.items()
    ]
    return Automaton(*np.array(edges, np.int32).reshape(-1, 3).T)


class PhraseCounter:
    """Counts phrases using a dense transition table in which a mismatch starts a new phrase.

    The first byte of a phrase leads to a copy of the state it would reach from the start state.
    These copies come first in the table, so each step is a single lookup and a low state index
    marks a new phrase.
    """

    # Pads a segment without affecting the count. This byte never occurs in UTF-8.
    PADDING = 0xFF

    def __init__(self, automaton: Automaton):
        unknown_idx, padding_idx = 0, 1
        alphabet = np.unique(automaton.symbols)
        width = len(alphabet) + 2
        self._column = np.full(256, unknown_idx, np.uint8)
        self._column[self.PADDING] = padding_idx
        self._column[alphabet] = np.arange(2, width)

        start = width
        table = np.empty(
            (start + automaton.targets.max(initial=0) + 1, width), np.int32
        )
        table[:] = np.arange(width)
        table[:, padding_idx] = start
        table[start + automaton.states, self._column[automaton.symbols]] = (
            start + automaton.targets
        )
        table[2:width] = table[table[start, 2:]]
        table[start] = table[unknown_idx]
        table *= width
        self._table = table.ravel()
        self._start = start * width

    def count(self, segments: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of a byte matrix, vectorized across columns."""
        state = np.full(segments.shape[1], self._start, np.int32)
        visited = np.empty(segments.shape, np.int32)
        for step, symbols in enumerate(self._column[segments]):
            state = self._table.take(state + symbols, out=visited[step], mode="clip")
        return (visited < self._start).sum(axis=0, dtype=np.int32)
