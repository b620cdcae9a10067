"""A suffix automaton over the word sequences of several templates."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field


@dataclass
class SuffixAutomaton:
    """Recognises every run of words that occurs in one of the templates.

    ``places`` lists, for each state, the (template, end) positions at which the
    runs of that state end.
    """

    steps: list[dict[int, int]] = field(default_factory=lambda: [{}])
    length: list[int] = field(default_factory=lambda: [0])
    link: list[int] = field(default_factory=lambda: [-1])
    places: dict[int, list[tuple[int, int]]] = field(default_factory=lambda: defaultdict(list))

    @classmethod
    def of(cls, templates: Iterable[Sequence[int]]) -> SuffixAutomaton:
        made = cls()
        ends = []
        for number, words in enumerate(templates):
            state = 0
            for at, word in enumerate(words):
                state = made._extend(state, word)
                ends.append((state, number, at + 1))
        for state, number, at in ends:
            while state > 0:
                made.places[state].append((number, at))
                state = made.link[state]
        return made

    def _add(self, length: int, steps: dict[int, int], link: int) -> int:
        self.steps.append(steps)
        self.length.append(length)
        self.link.append(link)
        return len(self.steps) - 1

    def _split(self, state: int, word: int) -> int:
        """The state that ``word`` leads to, holding no run longer than from here."""
        target = self.steps[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._add(self.length[state] + 1, dict(self.steps[target]), self.link[target])
        self.link[target] = part
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, last: int, word: int) -> int:
        if word in self.steps[last]:
            return self._split(last, word)
        state = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split(last, word)
        return state

    def matches(self, words: Sequence[int]) -> list[tuple[int, int]]:
        """For each word, (state, length) of the longest known run that ends there."""
        state, length, found = 0, 0, []
        for word in words:
            while state and word not in self.steps[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.steps[state]:
                state = self.steps[state][word]
                length += 1
            found.append((state, length))
        return found
