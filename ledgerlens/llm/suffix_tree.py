"""Suffix trees of integer sequences, and common extensions answered in constant time."""

from __future__ import annotations

import numpy as np


def ukkonen(symbols: list[int]) -> tuple[dict[int, int], list[int], list[int], int]:
    """The suffix tree of a sequence whose last symbol occurs nowhere else.

    Returns the edges, from ``node * width + symbol`` to the child, where each node's edge
    label starts and stops in the sequence, and the width.  Node 0 is the root.
    """
    end, width = len(symbols), max(symbols) + 1
    edges: dict[int, int] = {}
    first, stop, link = [0], [0], [0]
    node = edge = length = waiting = 0
    for i, symbol in enumerate(symbols):
        unlinked = 0
        waiting += 1
        while waiting:
            if not length:
                edge = i
            key = node * width + symbols[edge]
            child = edges.get(key)
            if child is None:
                edges[key] = len(first)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                begin = first[child]
                span = stop[child] - begin
                if length >= span:
                    node, edge, length = child, edge + span, length - span
                    continue
                if symbols[begin + length] == symbol:
                    if unlinked:
                        link[unlinked] = node
                    length += 1
                    break
                split = len(first)
                first.append(begin)
                stop.append(begin + length)
                link.append(0)
                edges[key] = split
                first[child] = begin + length
                edges[split * width + symbols[begin + length]] = child
                edges[split * width + symbol] = split + 1
                if unlinked:
                    link[unlinked] = split
                unlinked = split
            first.append(i)
            stop.append(end)
            link.append(0)
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return edges, first, stop, width


class Extensions:
    """How far two suffixes of a sequence agree, from the lowest common ancestor of their leaves.

    An Euler tour of the suffix tree visits the leaves in the order of their suffixes.
    Between two leaves, the tour's least depth is their ancestor's, which is the length that
    the suffixes share.  A table of least depths over stretches of every power of two answers
    any pair with two look-ups.  ``rank`` is each suffix's place in the order; the empty suffix
    at the end comes first.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        """``symbols`` are integers from 1 up."""
        edges, first, stop, width = ukkonen([*symbols.tolist(), 0])
        size = len(symbols) + 1
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        order = np.argsort(keys)
        children = np.fromiter(edges.values(), np.int64, len(edges))[order].tolist()
        offsets = np.searchsorted(keys[order], np.arange(len(first) + 1) * width).tolist()

        leaves, shared = [], []
        low = 0
        # A node, the depth of its parent, and whether an earlier sibling was visited.
        tour = [(0, 0, False)]
        while tour:
            node, above, later = tour.pop()
            if later:
                low = above
            begin, end = offsets[node], offsets[node + 1]
            depth = above + stop[node] - first[node]
            if begin == end:
                leaves.append(size - depth)
                shared.append(low)
                continue
            for i in range(end - 1, begin, -1):
                tour.append((children[i], depth, True))
            tour.append((children[begin], depth, False))
        self.rank = np.empty(size, np.int64)
        self.rank[leaves] = np.arange(size)
        least = np.array(shared, np.int32)
        self.least = [least]
        for k in range(size.bit_length() - 1):
            half = 1 << k
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The common length of the suffixes at each pair of different positions."""
        low = np.minimum(self.rank[a], self.rank[b]) + 1
        high = np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        common = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            table = self.least[k]
            common[at] = np.minimum(table[low[at]], table[high[at] - (1 << int(k))])
        return common
