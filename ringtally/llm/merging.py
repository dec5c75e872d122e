"""Byte-pair encoding (BPE) merges in O(n log n), using a heap of adjacent pairs over a linked list of symbols."""

from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from typing import AnyStr


def merge_pairs(piece: AnyStr, ranks: Mapping[AnyStr, float]) -> tuple[int, list[int]]:
    """Repeatedly merge the lowest-ranked adjacent pair, leftmost first on ties, until no pair has a rank.

    The initial symbols are the characters or bytes of `piece`. Returns the number of merges and, for each offset,
    the end offset of the symbol that starts there, or 0 if none does.
    """
    length = len(piece)
    get_rank = ranks.get
    num_merges = 0
    next_start = list(range(1, length + 1))
    prev_start = list(range(-1, length))
    heap = [
        (rank, i, i + 2)
        for i in range(length - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_start[start]
        # An entry is stale once either of its symbols has merged with another neighbour.
        if not start < middle < end or next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, 0, start
        num_merges += 1
        if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], end))
        if (
            end < length
            and (rank := get_rank(piece[start : next_start[end]])) is not None
        ):
            heappush(heap, (rank, start, next_start[end]))
    return num_merges, next_start
