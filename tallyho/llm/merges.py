"""Byte-pair merging with a heap over a linked list, shared by the tokenizers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from heapq import heapify, heappop, heappush
from sys import getsizeof

# Memory for the results that a Python worker remembers of one function.
REMEMBERED_BYTES = 1 << 27


def merge(text: Sequence, priority: Callable) -> list[int]:
    """Merge neighbouring symbols until none can be merged; return where each symbol ends.

    Every element of ``text`` starts as a symbol. The pair of neighbours whose joined text has
    the lowest ``priority`` is merged first, the leftmost on ties; None means it can't be
    merged. ``result[i]`` is the end of the symbol starting at ``i``, 0 where none starts.
    Takes O(n log n) steps.
    """
    n = len(text)
    end = list(range(1, n + 1))
    before = list(range(-1, n))
    heap = [(p, i, i + 2) for i in range(n - 1) if (p := priority(text[i : i + 2])) is not None]
    heapify(heap)
    while heap:
        _, start, stop = heappop(heap)
        middle = end[start]
        if not middle or middle >= n or end[middle] != stop:
            continue  # one of the two symbols has been merged since
        end[start], end[middle] = stop, 0
        if stop < n:
            before[stop] = start
            if (p := priority(text[start : end[stop]])) is not None:
                heappush(heap, (p, start, end[stop]))
        if (left := before[start]) >= 0 and (p := priority(text[left:stop])) is not None:
            heappush(heap, (p, left, stop))
    return end


class Remembered(dict):
    """Results of a function of one word, in bounded memory.

    When half of the memory is full, the results become the older half, from which words used
    again come back; what is left there goes when the next half is full.
    """

    def __init__(self, compute: Callable, limit: int = REMEMBERED_BYTES):
        super().__init__()
        self.compute, self.limit, self.held, self.older = compute, limit, 0, {}

    def __missing__(self, word):
        out = self.older.pop(word) if word in self.older else self.compute(word)
        self.held += getsizeof(word) + getsizeof(out) + 100
        if 2 * self.held > self.limit:
            self.older, self.held = dict(self), 0
            self.clear()
        self[word] = out
        return out
