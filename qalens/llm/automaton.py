"""A generalised suffix automaton over the words of many short texts.

It answers, for every position of a long text read once, how many words up
to that position occur consecutively in some stored text. It is built on the
driver from a bounded set of items and sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Sequence


class SuffixAutomaton:
    """States of all substrings of the added items; state 0 is the empty string."""

    def __init__(self, items: Sequence[Sequence[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.items = [list(words) for words in items]
        for words in self.items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self._mark_whole_items()

    def _new(self, length: int, edges: dict[bytes, int], link: int) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, source: int, word: bytes, target: int) -> int:
        """The state of the strings that reach ``target`` over ``source``, apart from longer ones."""
        if self.length[target] == self.length[source] + 1:
            return target
        copy = self._new(self.length[source] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while source >= 0 and self.next[source].get(word) == target:
            self.next[source][word] = copy
            source = self.link[source]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        state = self._new(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split(last, word, self.next[last][word])
        return state

    def _mark_whole_items(self) -> None:
        """``whole[state]``: items that end wherever the state is reached, with their lengths."""
        own: dict[int, list[int]] = {}
        for item, words in enumerate(self.items):
            state = 0
            for word in words:
                state = self.next[state][word]
            if words:
                own.setdefault(state, []).append(item)
        self.whole: dict[int, list[tuple[int, int]]] = {}
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            found = [(len(self.items[i]), i) for i in own.get(state, ())] + self.whole.get(self.link[state], [])
            if found:
                self.whole[state] = found

    def matches(self, words: Sequence[bytes], least: int = 1):
        """``(position, state, length)`` wherever a stored substring of ``least`` words ends; the longest each time."""
        follow, link, lengths = self.next, self.link, self.length
        root = follow[0]
        state = length = 0
        for position, word in enumerate(words):
            if not state:
                state = root.get(word, 0)
                length = 1 if state else 0
            else:
                target = follow[state].get(word)
                while target is None and state:
                    state = link[state]
                    length = lengths[state]
                    target = follow[state].get(word)
                if target is None:
                    state = length = 0
                else:
                    state = target
                    length += 1
            if length >= least:
                yield position, state, length

    def ancestor(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a match of at least that length."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state
