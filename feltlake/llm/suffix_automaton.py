"""Suffix automaton (Blumer et al., 1985) that accepts every substring of a set of sequences."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

ROOT_STATE = 0


class SuffixAutomaton:
    """Generalized suffix automaton, built in linear time with at most two states per input symbol.

    Each state represents substrings with the same end positions. ``edges`` holds its transitions,
    ``length`` the length of its longest substring, and ``link`` its suffix link, which points to
    the state of the next shorter suffix.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.edges: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for sequence in sequences:
            state = ROOT_STATE
            for symbol in sequence:
                state = self._extend(state, symbol)

    def step(self, state: int, match_length: int, symbol: int) -> tuple[int, int]:
        """Consume a symbol and return the state and length of the longest match ending with it."""
        while state != ROOT_STATE and symbol not in self.edges[state]:
            state = self.link[state]
            match_length = self.length[state]
        target = self.edges[state].get(symbol)
        return (ROOT_STATE, 0) if target is None else (target, match_length + 1)

    def _extend(self, last_state: int, symbol: int) -> int:
        if symbol in self.edges[last_state]:
            return self._exact_target(last_state, symbol)
        new_state = self._add_state({}, ROOT_STATE, self.length[last_state] + 1)
        state = last_state
        while state >= 0 and symbol not in self.edges[state]:
            self.edges[state][symbol] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_target(state, symbol)
        return new_state

    def _exact_target(self, state: int, symbol: int) -> int:
        """Return a transition's target state, cloning it if it also represents longer strings."""
        target = self.edges[state][symbol]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add_state(
            dict(self.edges[target]), self.link[target], self.length[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.edges[state].get(symbol) == target:
            self.edges[state][symbol] = clone
            state = self.link[state]
        return clone

    def _add_state(self, edges: dict[int, int], link: int, length: int) -> int:
        self.edges.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.edges) - 1
