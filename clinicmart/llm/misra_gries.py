"""Mergeable Misra-Gries summaries (Agarwal et al., 2012) for finding heavy hitters in bounded memory."""

import numpy as np

_MIN_BUFFER_SIZE = 2**18


class MisraGries:
    """Approximate item counts for a weighted stream, using at most ``capacity`` counters.

    Counts are never overestimated, and are underestimated by at most ``error``, treating untracked items as 0.
    ``error`` is bounded by ``total_weight / (capacity + 1)`` regardless of merge order.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.error = 0
        self._items = [np.empty(0, np.uint32)]
        self._counts = [np.empty(0, np.int64)]
        self._waiting = 0

    def merge(self, items: np.ndarray, counts: np.ndarray, error: int = 0) -> None:
        """Merge the counters of a summary with equal or greater capacity. For exact counts, ``error`` is 0."""
        self._items.append(items)
        self._counts.append(counts)
        self.error += error
        self._waiting += len(items)
        if self._waiting >= max(self.capacity, _MIN_BUFFER_SIZE):
            self.counters()

    def counters(self) -> tuple[np.ndarray, np.ndarray]:
        """Compact the buffer and return the items and their counts.

        Counts are summed per item. If over capacity, the largest evicted count is subtracted from all of them.
        """
        items = np.concatenate(self._items)
        order = np.argsort(items, kind="stable")
        items = items[order]
        run_starts = np.flatnonzero(
            np.append(True, items[1:] != items[:-1])[: len(items)]
        )
        items = items[run_starts]
        counts = np.add.reduceat(np.concatenate(self._counts)[order], run_starts)
        if len(items) > self.capacity:
            cutoff = int(np.partition(counts, -self.capacity - 1)[-self.capacity - 1])
            items = items[counts > cutoff]
            counts = counts[counts > cutoff] - cutoff
            self.error += cutoff
        self._items, self._counts, self._waiting = [items], [counts], 0
        return items, counts

    def survivors(self, threshold: int) -> np.ndarray:
        """Return the candidate items whose true count may reach ``threshold``.

        There are no false negatives if the capacity exceeds ``total_weight / threshold``.
        """
        items, counts = self.counters()
        return items[counts + self.error >= threshold]
