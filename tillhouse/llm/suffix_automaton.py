"""A generalised suffix automaton (Blumer et al., 1987) that accepts every substring of a set of token sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

ROOT = 0


class SuffixAutomaton:
    """Each state represents the substrings with the same end positions: a longest one and some of its suffixes.

    `length` holds the length of that longest substring, and `link` is the suffix link to the state of the next shorter
    suffix. There are at most two states per input token.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for sequence in sequences:
            last = ROOT
            for token in sequence:
                last = self._extend(last, token)

    def stream(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each token."""
        transitions = self.moves
        link = self.link
        length = self.length
        state = match_length = ROOT
        for token in tokens:
            while state != ROOT and token not in transitions[state]:
                state = link[state]
                match_length = length[state]
            state = transitions[state].get(token, ROOT)
            match_length = match_length + 1 if state != ROOT else 0
            yield state, match_length

    def windows(self, sequence: Iterable[int], width: int) -> Iterator[int]:
        """Yield the state for each sliding window of `width` tokens in an indexed sequence."""
        state = ROOT
        for prefix_length, token in enumerate(sequence, 1):
            state = self.moves[state][token]
            while self.length[self.link[state]] >= width:
                state = self.link[state]
            if prefix_length >= width:
                yield state

    def shortest_first(self) -> list[int]:
        """Return the non-root states sorted by length, so each comes after its suffix link target."""
        return sorted(range(1, len(self.length)), key=self.length.__getitem__)

    def _extend(self, last: int, token: int) -> int:
        if token in self.moves[last]:
            return self._target(last, token)
        new_state = self._add({}, ROOT, self.length[last] + 1)
        state = last
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._target(state, token)
        return new_state

    def _target(self, state: int, token: int) -> int:
        """Return the state whose longest string is that of `state` plus `token`, cloning a longer state if needed."""
        target = self.moves[state][token]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.link[target], self.length[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state][token] == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1
