"""A minimal acyclic transducer: a sorted vocabulary as a small automaton that numbers its terms.

Terms that begin or end alike share states. Every edge carries how many terms come before those that take it, so the
numbers along a term's path add up to its place in the sorted vocabulary. Many words are looked up at once, one byte of
each per step.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np


@dataclass(frozen=True)
class Transducer:
    """Edges sorted by ``keys``, which hold the state in the upper bits and the byte in the lowest eight.

    To find an edge without a search, each state has its bytes as a bit set: the bits below a byte's count the edges before it.
    """

    keys: np.ndarray
    targets: np.ndarray
    skips: np.ndarray
    finals: np.ndarray

    @cached_property
    def _bits(self) -> tuple[np.ndarray, np.ndarray]:
        """Four words of bits for each state, and the number of edges before each word."""
        word = self.keys >> 6
        bits = np.zeros(4 * len(self.finals), np.uint64)
        np.bitwise_or.at(bits, word, np.uint64(1) << (self.keys & 63).astype(np.uint64))
        return bits, np.searchsorted(word, np.arange(len(bits)))

    @classmethod
    def build(cls, terms: Iterable[bytes]) -> Transducer:
        """From distinct, non-empty terms in ascending byte order.

        A state is frozen once no later term can pass it, and an equal frozen state is used again if there is one.
        """
        known: dict[tuple, int] = {}
        sizes: list[int] = []
        path: list[tuple[bool, list[tuple[int, int]]]] = [(False, [])]
        last = b""

        def freeze(depth: int) -> None:
            while len(path) > depth + 1:
                path[-2][1].append((last[len(path) - 2], state(*path.pop())))

        def state(final: bool, edges: list[tuple[int, int]]) -> int:
            shape = (final, *edges)
            if shape not in known:
                known[shape] = len(known)
                sizes.append(final + sum(sizes[target] for _, target in edges))
            return known[shape]

        for term in terms:
            shared = 0
            while shared < len(last) and shared < len(term) and last[shared] == term[shared]:
                shared += 1
            freeze(shared)
            path += [(i == len(term) - 1, []) for i in range(shared, len(term))]
            last = term
        freeze(0)
        state(*path[0])

        edges = []
        for number, (final, *following) in enumerate(known):
            skip = int(final)
            for byte, target in following:
                edges.append((number << 8 | byte, target, skip))
                skip += sizes[target]
        table = np.array(edges, np.int64).reshape(-1, 3).T
        return cls(table[0], table[1], table[2], np.array([shape[0] for shape in known]))

    def numbers(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place in the vocabulary of each word of ``data``, -1 for words that it lacks."""
        out = np.full(len(starts), -1, np.int64)
        bits, before = self._bits
        word = np.flatnonzero(ends > starts)
        at, number = starts[word], np.zeros(len(word), np.int64)
        # The whole vocabulary hangs on the last state to be frozen.
        state = np.full(len(word), len(self.finals) - 1, np.int64)
        while len(word):
            byte = data[at]
            place, bit = state << 2 | byte >> 6, np.uint64(1) << (byte & 63).astype(np.uint64)
            going = bits[place] & bit != 0
            word, at, place, bit = word[going], at[going] + 1, place[going], bit[going]
            edge = before[place] + np.bitwise_count(bits[place] & (bit - np.uint64(1)))
            number, state = number[going] + self.skips[edge], self.targets[edge]
            over = at == ends[word]
            found = over & self.finals[state]
            out[word[found]] = number[found]
            word, at, number, state = (x[~over] for x in (word, at, number, state))
        return out
