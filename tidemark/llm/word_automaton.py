"""A minimal acyclic transducer from words to lists of ids, in one file that readers map into memory.

Words with equal endings share their last states.  Outputs on the arcs add up to
the word's place in sorted order, by which its ids are found.
"""

from __future__ import annotations

import numpy as np


def compile_words(words: dict[bytes, list[int]]) -> bytes:
    """The transducer as one block of 32-bit numbers.

    States are numbered as they are closed, so that equal ones are found by
    their arcs; the root comes last.
    """
    register: dict[tuple, int] = {}
    below: list[int] = []  # of each state: how many words end at or behind it
    open_states: list[tuple[list[bool], list[tuple[int, int]]]] = [([False], [])]

    def close() -> int:
        final, arcs = open_states.pop()
        state = register.setdefault((final[0], *arcs), len(register))
        if state == len(below):
            below.append(final[0] + sum(below[target] for _, target in arcs))
        return state

    ordered, previous = sorted(words), b""
    for word in [*ordered, b""]:
        shared = next((i for i, (a, b) in enumerate(zip(word, previous)) if a != b), min(len(word), len(previous)))
        while len(open_states) > shared + 1:
            label = previous[len(open_states) - 2]
            state = close()
            open_states[-1][1].append((label, state))
        open_states.extend(([False], []) for _ in range(len(word) - shared))
        if word or b"" in words:
            open_states[-1][0][0] = True
        previous = word
    close()

    keys, targets, outputs = [], [], []
    for state, (final, *arcs) in enumerate(register):
        passed = int(final)
        for label, target in arcs:
            keys.append(state << 8 | label)
            targets.append(target)
            outputs.append(passed)
            passed += below[target]
    ids = [words[w] for w in ordered]
    ends = np.cumsum([0, *map(len, ids)])
    parts = [keys, targets, outputs, [int(final) for final, *_ in register], ends, [i for some in ids for i in some]]
    return np.concatenate([[len(p) for p in parts], *parts]).astype(np.int32).tobytes()


class WordAutomaton:
    """Looks up words in a compiled file, whose pages all processes of a machine share."""

    def __init__(self, path: str):
        block = np.asarray(np.memmap(path, np.int32, "r"))
        cuts = 6 + np.cumsum(block[:6])
        self.keys, self.targets, self.outputs, self.final, self.ends, self.ids = np.split(block[6:], cuts[:-1] - 6)

    def find(self, words: list[bytes]) -> list[np.ndarray | None]:
        """The ids of each word, None for words that the automaton doesn't hold."""
        if not words or not len(self.keys):
            return [None] * len(words)
        size = np.array([len(w) for w in words])
        order = np.argsort(-size, kind="stable")
        text = np.frombuffer(b"".join(words), np.uint8)
        begin = (np.cumsum(size) - size)[order]
        size = size[order]
        state = np.full(len(words), len(self.final) - 1, np.int32)
        place, live = np.zeros(len(words), np.int64), np.arange(len(words))
        step = 0
        while len(live := live[size[live] > step]):
            key = state[live] << 8 | text[begin[live] + step]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[arc] == key
            state[live[~known]] = -1
            live, arc = live[known], arc[known]
            state[live], place[live] = self.targets[arc], place[live] + self.outputs[arc]
            step += 1
        out: list[np.ndarray | None] = [None] * len(words)
        for i in np.flatnonzero((state >= 0) & (self.final[state] == 1)).tolist():
            out[order[i]] = self.ids[self.ends[place[i]]:self.ends[place[i] + 1]]
        return out
