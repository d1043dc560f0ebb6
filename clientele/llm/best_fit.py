"""Best-fit decreasing bin packing, in logarithmic time per item (Ding et al., 2024)."""

import numpy as np


class OpenWindows:
    """Partially filled windows, indexed by remaining capacity with a segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._windows: dict[int, list[int]] = {}

    def add(self, window_id: int, remaining: int) -> None:
        self._windows.setdefault(remaining, []).append(window_id)
        self._set(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best fit for ``length`` as (window ID, remaining capacity); None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        remaining = node - self._leaves
        window_id = self._windows[remaining].pop()
        if not self._windows[remaining]:
            self._set(remaining, 0)
        return window_id, remaining

    def _set(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        while node and self._largest[node] != value:
            self._largest[node] = value
            node, value = node // 2, max(value, self._largest[node ^ 1])


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based window ID and offset. Lengths must be 1 to ``capacity``."""
    window_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    open_windows = OpenWindows(capacity)
    num_windows = 0
    order = np.argsort(-lengths, kind="stable")
    for item_idx, length in zip(order.tolist(), lengths[order].tolist()):
        window_id, remaining = open_windows.take_tightest(length) or (
            num_windows,
            capacity,
        )
        num_windows += window_id == num_windows
        window_ids[item_idx], offsets[item_idx] = window_id, capacity - remaining
        if remaining > length:
            open_windows.add(window_id, remaining - length)
    return window_ids, offsets
