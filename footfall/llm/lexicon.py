"""A word list as a minimal acyclic transducer in flat arrays.

States that accept the same endings are one state.  Each transition carries a
number, and the numbers along a word add up to the word's position in the
sorted list, which indexes the table of outputs.  The arrays lie in one file
that workers map into memory, so all of them share one copy.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def compile_lexicon(words: dict[bytes, Sequence[int]], path: str) -> None:
    """Write the transducer of ``words`` (bytes to output ids) to ``path``."""
    ordered = sorted(words)
    finals: list[bool] = []
    edges: list[tuple] = []  # of each finished state: (byte, target) in ascending order
    sizes: list[int] = []  # words that can be read from each finished state
    register: dict[tuple, int] = {}

    def finish(node: list) -> int:
        """The state equal to ``node`` (final, edges), made only if there is none."""
        key = (node[0], tuple(node[1]))
        if key not in register:
            register[key] = len(finals)
            finals.append(node[0])
            edges.append(key[1])
            sizes.append(node[0] + sum(sizes[target] for _, target in key[1]))
        return register[key]

    path_nodes: list[list] = [[False, []]]
    last = b""
    for word in [*ordered, None]:
        shared = 0
        if word is not None:
            while shared < min(len(last), len(word)) and last[shared] == word[shared]:
                shared += 1
        while len(path_nodes) > shared + 1:
            child = finish(path_nodes.pop())
            path_nodes[-1][1].append((last[len(path_nodes) - 1], child))
        if word is not None:
            path_nodes.extend([False, []] for _ in word[shared:])
            path_nodes[-1][0] = True
            last = word
    root = finish(path_nodes[0])

    # One row of 256 targets per state would be wide; bytes in use get a column each.
    used = sorted({byte for out in edges for byte, _ in out})
    column = np.full(256, len(used), np.int32)
    column[used] = np.arange(len(used))
    width = len(used) + 1
    target = np.full((len(finals) + 1, width), len(finals), np.int32)  # the last state is a dead end
    number = np.zeros((len(finals) + 1, width), np.int32)
    for state, out in enumerate(edges):
        count = int(finals[state])
        for byte, to in out:
            target[state, column[byte]], number[state, column[byte]] = to, count
            count += sizes[to]
    outputs = [np.asarray(words[word], np.int32) for word in ordered]
    ends = np.cumsum([0, *map(len, outputs)]).astype(np.int32)
    parts = [column, target.ravel(), number.ravel(), np.array([*finals, False], np.int32), ends,
             np.concatenate([np.empty(0, np.int32), *outputs])]
    head = np.array([root, width, *map(len, parts)], np.int32)
    with open(path, "wb") as file:
        np.save(file, np.concatenate([head, *parts]))


class Lexicon:
    """Reads a compiled file through a memory map."""

    def __init__(self, path: str):
        flat = np.load(path, mmap_mode="r")
        self._root, width, *lengths = flat[:8].tolist()
        ends = 8 + np.cumsum(lengths)
        column, target, number, final, self._ends, self._ids = (
            flat[end - length:end] for end, length in zip(ends, lengths))
        self._column, self._final = column, final
        self._target, self._number = target.reshape(-1, width), number.reshape(-1, width)

    def look_up(self, words: Sequence[bytes]) -> list[bytes | None]:
        """The outputs of each word as little-endian ids; None for a word not listed."""
        if not words:
            return []
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-lengths, kind="stable")
        text = np.frombuffer(b"".join(words) + b"\0", np.uint8)
        begins = (np.cumsum(lengths) - lengths)[order]
        lengths = lengths[order]
        state = np.full(len(words), self._root, np.int32)
        position = np.zeros(len(words), np.int64)
        for step in range(int(lengths[0])):  # all words advance by one byte together
            live = int(np.searchsorted(-lengths, -step, side="left"))
            column = self._column[text[begins[:live] + step]]
            position[:live] += self._number[state[:live], column]
            state[:live] = self._target[state[:live], column]
        out: list[bytes | None] = [None] * len(words)
        for i in np.flatnonzero(self._final[state]).tolist():
            at = position[i]
            out[order[i]] = self._ids[self._ends[at]:self._ends[at + 1]].astype("<u4").tobytes()
        return out
