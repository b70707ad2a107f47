"""A generalized suffix automaton over sequences of word ids, stored as flat arrays."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from stintlab.llm.arrays import lengths_to_offsets

ROOT = 0
# Sentinel word id that appears in no sequence, so it resets matching to the root.
SEPARATOR = -1


@dataclass(frozen=True)
class SuffixAutomaton:
    """Accepts every substring (contiguous span of words) of the input sequences.

    A state represents the substrings with the same end positions. ``longest`` is their maximum
    length, and ``link`` is the suffix link. The transitions of state ``s`` are stored in
    ``words`` and ``targets`` from ``bounds[s]`` to ``bounds[s + 1]``, sorted by word id.
    """

    longest: np.ndarray
    link: np.ndarray
    bounds: np.ndarray
    words: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, sequences: Iterable[Sequence[int]]) -> SuffixAutomaton:
        """Build the automaton in time and space linear in the number of words."""
        longest, link, transitions = [0], [-1], [{}]

        def get_or_clone_target(state: int, word: int) -> int:
            """Follow a transition, cloning its target if it also represents longer substrings."""
            target = transitions[state][word]
            if longest[target] == longest[state] + 1:
                return target
            clone = len(transitions)
            longest.append(longest[state] + 1)
            link.append(link[target])
            transitions.append(dict(transitions[target]))
            link[target] = clone
            while state >= 0 and transitions[state].get(word) == target:
                transitions[state][word] = clone
                state = link[state]
            return clone

        def extend(state: int, word: int) -> int:
            if word in transitions[state]:
                return get_or_clone_target(state, word)
            new_state = len(transitions)
            longest.append(longest[state] + 1)
            link.append(ROOT)
            transitions.append({})
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = new_state
                state = link[state]
            if state >= 0:
                link[new_state] = get_or_clone_target(state, word)
            return new_state

        for sequence in sequences:
            last = ROOT
            for word in sequence:
                last = extend(last, word)
        edges = (edge for table in transitions for edge in sorted(table.items()))
        words, targets = np.fromiter(edges, (np.int32, 2)).T
        columns = (
            longest,
            link,
            lengths_to_offsets([len(table) for table in transitions]),
            words,
            targets,
        )
        return cls(*(np.array(column, np.int32) for column in columns))

    def stream(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each word."""
        longest, link, offsets, words, targets = map(
            memoryview, (self.longest, self.link, self.bounds, self.words, self.targets)
        )
        state, length, states, lengths = ROOT, 0, [], []
        for word in word_ids.tolist():
            while word != SEPARATOR:
                end = offsets[state + 1]
                edge = bisect_left(words, word, offsets[state], end)
                if edge < end and words[edge] == word:
                    state, length = targets[edge], length + 1
                    break
                if state == ROOT:
                    break
                state = link[state]
                length = longest[state]
            else:
                state, length = ROOT, 0
            states.append(state)
            lengths.append(length)
        return np.array(states, np.int64), np.array(lengths, np.int64)

    def nearest(self, is_marked: np.ndarray) -> np.ndarray:
        """Map each state to its nearest marked suffix-link ancestor, or to itself if marked.

        The root is always treated as marked.
        """
        ancestors = np.where(
            is_marked, np.arange(len(is_marked), dtype=np.int32), self.link
        )
        ancestors[ROOT] = ROOT
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors
