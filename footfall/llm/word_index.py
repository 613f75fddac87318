"""A bidirectional index over word ids that lists all repeated and single phrases.

The index holds the word before each suffix of a word sequence, in the order of the
suffixes (its Burrows-Wheeler transform), and the same for the sequence read
backwards.  The places of a phrase are one interval in either order, so a phrase's
count is the length of its interval, or what its places add up to, and what stands
before and after it can be read off.  Putting a word in front of a phrase narrows one
interval and moves the other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Where the suffixes of ``words`` begin, in ascending order.

    0 is a boundary; it ends a comparison, so no phrase runs over it.  The
    sequence must end in one.
    """
    n, edge = len(words), words == 0
    # Boundaries sort first and all differ: a comparison never goes past one.
    rank = np.where(edge, np.cumsum(edge) - 1, words + np.count_nonzero(edge)).astype(np.int64)
    width = 1
    while True:
        after = np.zeros(n, np.int64)
        after[:max(n - width, 0)] = rank[width:] + 1
        key = rank * (int(rank.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        new = np.diff(key[order], prepend=-1) != 0
        rank[order] = np.cumsum(new) - 1
        if new.all():
            return order
        width *= 2


@dataclass
class Phrases:
    """All phrases of one length: word ids (a row each), counts, and neighbours.

    ``before`` and ``after`` are the id of the word that stands there at every
    occurrence, or 0.
    """

    words: np.ndarray
    counts: np.ndarray
    before: np.ndarray
    after: np.ndarray


class WordIndex:
    """The index of a sequence of word ids from 1 on; 0 is a boundary.

    With ``times``, a phrase that begins at a word counts as often as given there.
    """

    def __init__(self, words: np.ndarray, times: np.ndarray | None = None):
        words = np.pad(words, 1)
        order = suffix_order(words)
        self._front = words[order - 1]
        self._back = words[::-1][suffix_order(words[::-1]) - 1]
        times = np.ones(len(words), np.int64) if times is None else np.pad(times, 1)
        self._times = np.insert(np.cumsum(times[order]), 0, 0)
        # Where each row's suffix lands once the word before it is put in front.
        self._lands = np.empty(len(self._front), np.int64)
        self._lands[np.argsort(self._front, kind="stable")] = np.arange(len(self._front))
        self._front_turns = np.cumsum(np.diff(self._front, prepend=-1) != 0)
        self._back_turns = np.cumsum(np.diff(self._back, prepend=-1) != 0)

    def phrases(self, longest: int, wanted: Callable[[np.ndarray], np.ndarray] | None = None) -> Iterator[Phrases]:
        """The phrases of 1 to ``longest`` words, one length after the other.

        ``wanted`` tells which of the phrases in its rows to list; one that
        ends in an unwanted phrase is not listed either.
        """
        places = np.bincount(self._front)
        ends = np.cumsum(places)
        ids = np.flatnonzero(places[1:]) + 1
        words, sizes = ids[:, None], places[ids]
        front = back = ends[ids] - sizes
        for length in range(1, longest + 1):
            if not len(words):
                return
            yield Phrases(words, self._times[front + sizes] - self._times[front],
                          self._same(self._front, self._front_turns, front, sizes),
                          self._same(self._back, self._back_turns, back, sizes))
            if length < longest:
                words, sizes, front, back = self._extend(words, sizes, front, back)
                if wanted:
                    chosen = wanted(words)
                    words, sizes, front, back = words[chosen], sizes[chosen], front[chosen], back[chosen]

    @staticmethod
    def _same(column: np.ndarray, turns: np.ndarray, begin: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.where(turns[begin] == turns[begin + counts - 1], column[begin], 0)

    def _extend(self, words, counts, front, back):
        """Put every word that occurs before a phrase in front of it."""
        of = np.repeat(np.arange(len(counts)), counts)
        within = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
        rows = front[of] + within
        key = of * (int(self._front.max()) + 1) + self._front[rows]
        order = np.argsort(key, kind="stable")
        starts = np.flatnonzero(np.diff(key[order], prepend=-1))
        sizes = np.diff(starts, append=len(key))
        first = rows[order[starts]]
        word, parent = self._front[first], of[starts]
        real = word != 0
        word, parent, first, starts, sizes = (x[real] for x in (word, parent, first, starts, sizes))
        # Backwards, the places are ordered by the new word: those of smaller words come first.
        skipped = starts - (np.cumsum(counts) - counts)[parent]
        return np.column_stack([word, words[parent]]), sizes, self._lands[first], back[parent] + skipped
