"""Prediction by partial matching over bytes: the context trie and its code lengths.

The trie is held as sorted arrays.  A node of order ``k`` is a run of ``k`` context bytes
and the byte that followed them, packed into one integer with the newest byte lowest, so a
shorter context is a mask away.  A byte is coded in the longest context that has been seen;
if the byte never followed it, an escape is paid (half a count for each distinct follower)
and the next shorter context is tried, without the bytes already ruled out.  Below order 1, what
is left of the 256 byte values is equally likely.
"""

from __future__ import annotations

import numpy as np

#: The part of each distinct follower's count that is set aside for bytes not seen yet.
ESCAPE = 0.5

#: Contexts of up to so many bytes count as short: the alphabet bounds how many there are.
SHORT = 2


def grams(data: np.ndarray, order: int) -> np.ndarray:
    """Each byte of ``data`` from ``order`` on, packed with the ``order`` bytes before it."""
    packed = np.zeros(max(len(data) - order, 0), np.uint64)
    for back in range(order + 1):
        packed |= data[order - back : len(data) - back].astype(np.uint64) << np.uint64(8 * back)
    return packed


class ContextTrie:
    """Code lengths under PPM with exclusion, from the counts of ``order + 1``-byte runs.

    ``shorter`` has the runs and counts from which short contexts are learned.  With it,
    ``runs`` can be a part of all: those whose contexts end in some of the ``SHORT + 1`` bytes.
    """

    def __init__(
        self, runs: np.ndarray, counts: np.ndarray, order: int, shorter: tuple[np.ndarray, np.ndarray] | None = None
    ) -> None:
        self._levels = []
        for k in range(order, 0, -1):
            if k == min(order, SHORT) and shorter is not None:
                runs, counts = shorter
            nodes, inverse = np.unique(runs & np.uint64((1 << 8 * (k + 1)) - 1), return_inverse=True)
            self._levels.append((k, nodes, np.bincount(inverse, counts, len(nodes))))
        self._contexts = {}
        for at, (k, nodes, seen) in enumerate(self._levels):
            contexts, owner = np.unique(nodes >> np.uint64(8), return_inverse=True)
            total = np.bincount(owner, seen, len(contexts))
            distinct = np.bincount(owner, minlength=len(contexts)).astype(float)
            ruled_out = np.zeros(len(contexts))
            if k > 1:
                _, shorter, below = self._levels[at + 1]
                same = np.searchsorted(shorter, nodes & np.uint64((1 << 8 * k) - 1))
                ruled_out = np.bincount(owner, below[same], len(contexts))
            self._contexts[k] = contexts, total, distinct, ruled_out

    @staticmethod
    def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
        return at, table[at] == keys if len(table) else np.zeros(len(keys), bool)

    def log10(self, runs: np.ndarray) -> np.ndarray:
        """log10 probability of the newest byte of each run after the bytes before it."""
        result = np.zeros(len(runs))
        left = np.arange(len(runs))  # runs whose byte no longer context has coded yet
        gone, gone_distinct = np.zeros(len(runs)), np.zeros(len(runs))
        for k, nodes, seen in self._levels:
            if not len(nodes) or not len(left):
                continue
            run = runs[left] & np.uint64((1 << 8 * (k + 1)) - 1)
            node, hit = self._find(nodes, run)
            contexts, total, distinct, ruled_out = self._contexts[k]
            at, known = self._find(contexts, run >> np.uint64(8))
            count, new = total[at] - gone, distinct[at] - gone_distinct
            result[left[hit]] += np.log10((seen[node[hit]] - ESCAPE) / count[hit])
            escaped = known & ~hit & (new > 0)
            result[left[escaped]] += np.log10(ESCAPE * new[escaped] / count[escaped])
            gone, gone_distinct = np.where(known, ruled_out[at], 0), np.where(known, distinct[at], 0)
            left, gone, gone_distinct = left[~hit], gone[~hit], gone_distinct[~hit]
        result[left] -= np.log10(256 - gone_distinct)
        return result
