"""Probabilistic automata inferred from example strings by merging compatible prefix-tree states."""
from __future__ import annotations

from collections import deque

import numpy as np

#: Characters that the automata tell apart: by class, since which digit or letter it is tells nothing.
SYMBOLS = ("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", *"+/_.=-")
SYMBOL = np.zeros(256, np.int64)
for _k, _group in enumerate(SYMBOLS):
    SYMBOL[[ord(c) for c in _group]] = _k


class _Tree:
    """Prefix tree with the number of strings that pass each state, take each step and end there."""

    def __init__(self, strings: list[bytes]):
        self.next: list[dict[int, int]] = [{}]
        self.taken: list[dict[int, int]] = [{}]
        self.ends = [0]
        for string in strings:
            at = 0
            for s in SYMBOL[np.frombuffer(string, np.uint8)].tolist():
                self.taken[at][s] = self.taken[at].get(s, 0) + 1
                if s not in self.next[at]:
                    self.next[at][s] = len(self.next)
                    self.next.append({})
                    self.taken.append({})
                    self.ends.append(0)
                at = self.next[at][s]
            self.ends[at] += 1

    def passed(self, at: int) -> int:
        return self.ends[at] + sum(self.taken[at].values())

    def compatible(self, a: int, b: int, width: float) -> bool:
        """Whether both states, and all that follow them alike, could have the same chances (Hoeffding's bound)."""
        stack = [(a, b)]
        while stack:
            a, b = stack.pop()
            n, m = self.passed(a), self.passed(b)
            if not n or not m:
                continue
            room = width * (n ** -0.5 + m ** -0.5)
            if abs(self.ends[a] / n - self.ends[b] / m) > room:
                return False
            for s in self.taken[a].keys() | self.taken[b].keys():
                if abs(self.taken[a].get(s, 0) / n - self.taken[b].get(s, 0) / m) > room:
                    return False
                if s in self.next[a] and s in self.next[b]:
                    stack.append((self.next[a][s], self.next[b][s]))
        return True

    def fold(self, into: int, tree: int) -> None:
        stack = [(into, tree)]
        while stack:
            a, b = stack.pop()
            self.ends[a] += self.ends[b]
            for s, n in self.taken[b].items():
                self.taken[a][s] = self.taken[a].get(s, 0) + n
                if s in self.next[a]:
                    stack.append((self.next[a][s], self.next[b][s]))
                else:
                    self.next[a][s] = self.next[b][s]


class Automaton:
    """The merged states as tables: where each symbol leads, and how likely it is."""

    def __init__(self, strings: list[bytes], alpha: float = 0.01):
        tree, width = _Tree(strings), (0.5 * np.log(2 / alpha)) ** 0.5
        kept, open_steps = [0], deque((0, s) for s in sorted(tree.next[0]))
        while open_steps:
            a, s = open_steps.popleft()
            b = tree.next[a][s]
            if b in kept:
                continue
            same = next((k for k in kept if tree.compatible(k, b, width)), None)
            if same is None:
                kept.append(b)
                open_steps.extend((b, s) for s in sorted(tree.next[b]))
            else:
                tree.next[a][s] = same
                tree.fold(same, b)
                open_steps.extend((k, s) for k in kept for s in sorted(tree.next[k]) if tree.next[k][s] not in kept)
        place = {k: i for i, k in enumerate(kept)}
        width = len(SYMBOLS)
        self.next = np.full((len(kept) + 1, width), len(kept), np.int64)  # the last state: never seen in the examples
        self.logp = np.full((len(kept) + 1, width), -np.log(width + 1.0))
        self.logend = np.full(len(kept) + 1, -np.log(width + 1.0))
        for k, i in place.items():
            total = tree.passed(k) + 0.1 * (width + 1)
            self.logp[i] = np.log([(tree.taken[k].get(s, 0) + 0.1) / total for s in range(width)])
            self.logend[i] = np.log((tree.ends[k] + 0.1) / total)
            for s, b in tree.next[k].items():
                self.next[i, s] = place[b]

    def log_likelihood(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Of each string ``data[start:start + length]``; all strings advance together, longest first."""
        order = np.argsort(-lengths, kind="stable")
        starts, sizes = starts[order], lengths[order]
        state, total = np.zeros(len(order), np.int64), np.zeros(len(order))
        for k in range(int(sizes[0]) if len(sizes) else 0):
            n = np.searchsorted(-sizes, -k, "left")  # those longer than k
            symbol = SYMBOL[data[starts[:n] + k]]
            total[:n] += self.logp[state[:n], symbol]
            state[:n] = self.next[state[:n], symbol]
        out = np.empty(len(order))
        out[order] = total + self.logend[state]
        return out
