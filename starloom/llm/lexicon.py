"""A word lexicon as a minimal acyclic transducer that workers memory-map.

Words with equal endings share states, so the automaton is much smaller than the
words. Every transition carries how many words sort before those behind it; the
sum along a word's path is the word's number, and the number gives its token ids.
The whole lexicon is one file of unsigned 32-bit integers.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

_PARTS = 6  # arrays in the file, each preceded by its length in the header


def compile_lexicon(words: Sequence[bytes], word_ids: Sequence[bytes], path: str) -> None:
    """Write the transducer of distinct ``words``, each with its token ids, to ``path``.

    States are minimized while the sorted words are added: once a word leaves a
    branch for good, the branch's states are replaced by equal ones met before.
    """
    order = sorted(range(len(words)), key=words.__getitem__)
    known: dict[tuple, int] = {}
    finals: list[bool] = []
    below: list[int] = []  # words that can be completed from a state
    arcs: list[tuple] = []  # (byte, target) pairs of a state

    def settle(final: bool, out: list) -> int:
        key = (final, tuple(out))
        if key not in known:
            known[key] = len(finals)
            finals.append(final)
            arcs.append(key[1])
            below.append(final + sum(below[target] for _, target in out))
        return known[key]

    open_states: list[list] = [[False, []]]  # along the latest word: final, settled arcs
    last = b""
    for i in order:
        word = words[i]
        shared = next((k for k, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        for k in range(len(last), shared, -1):
            target = settle(*open_states.pop())
            open_states[-1][1].append((last[k - 1], target))
        open_states += [[False, []] for _ in range(len(word) - shared)]
        open_states[-1][0] = True
        last = word
    for k in range(len(last), 0, -1):
        target = settle(*open_states.pop())
        open_states[-1][1].append((last[k - 1], target))
    root = settle(*open_states.pop())

    keys, targets, skips = [], [], []
    for state, out in enumerate(arcs):
        skip = int(finals[state])
        for byte, target in out:
            keys.append(state << 8 | byte)
            targets.append(target)
            skips.append(skip)
            skip += below[target]
    sizes = [len(word_ids[i]) // 4 for i in order]
    parts = [np.array(keys), np.array(targets), np.array(skips), np.array(finals), np.cumsum([0, *sizes]),
             np.frombuffer(b"".join(word_ids[i] for i in order), np.uint32)]
    with open(path, "wb") as f:
        np.array([root, *map(len, parts)], "<u4").tofile(f)
        for part in parts:
            part.astype("<u4").tofile(f)


class Lexicon:
    """Read-only view of a compiled lexicon file; processes on one machine share its pages."""

    def __init__(self, path: str):
        data = np.memmap(path, "<u4", mode="r")
        self._root = int(data[0])
        ends = np.cumsum(data[1:_PARTS + 1], dtype=np.int64) + _PARTS + 1
        parts = [data[a:b] for a, b in zip([_PARTS + 1, *ends[:-1]], ends)]
        self._keys, self._targets, self._skips, self._finals, self.offsets, self.ids = map(np.asarray, parts)

    def numbers(self, words: pa.Array) -> np.ndarray:
        """Each word's number in the lexicon, or -1. All words take their next step together."""
        words = words.cast(pa.large_string())
        _, offsets, data = words.buffers()
        ends = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
        size = np.diff(ends)
        out = np.full(len(size), -1, np.int64)
        if not len(self._keys) or data is None or not len(size):
            return out
        raw = np.frombuffer(data, np.uint8)
        alive = np.flatnonzero(size > 0)
        state, number, step = np.full(len(alive), self._root, np.uint32), np.zeros(len(alive), np.int64), 0
        while len(alive):
            key = state << np.uint32(8) | raw[ends[alive] + step]
            at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            on = self._keys[at] == key
            alive, at = alive[on], at[on]
            state, number, step = self._targets[at], number[on] + self._skips[at], step + 1
            over = size[alive] == step
            found = over & (self._finals[state] > 0)
            out[alive[found]] = number[found]
            alive, state, number = alive[~over], state[~over], number[~over]
        return out
