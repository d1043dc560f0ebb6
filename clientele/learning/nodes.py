"""Find tree splits from per-node histograms.

Only the smaller sibling's histogram is built; the other is derived by subtraction from the parent.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class SplitRules(NamedTuple):
    """Split candidates and limits. Splitting at ``kept[i]`` sends bins ``i:ends[i]`` right."""

    kept: np.ndarray
    ends: np.ndarray
    max_depth: int
    least_weight: float
    nodes_at_once: int


class Nodes:
    """Per-node arrays, roots first. Children are ``left`` and ``left + 1``; leaves self-reference.

    ``sums`` holds the weighted targets, the weights and, optionally, the row counts. ``splits``
    is ``left, cell, gain``; if it is omitted, all nodes are leaves.
    """

    def __init__(
        self, sums: np.ndarray, depths: np.ndarray, splits: tuple | None = None
    ):
        leaf_defaults = (
            np.arange(len(depths)),
            np.zeros(len(depths), int),
            np.zeros(len(depths)),
        )
        self.sums, self.depths = sums, depths
        self.left, self.cell, self.gain = splits or leaf_defaults

    def may_split(self, nodes: np.ndarray, rules: SplitRules) -> np.ndarray:
        has_min_weight = self.sums[1, nodes] >= 2 * rules.least_weight
        return (
            (self.left[nodes] == nodes)
            & has_min_weight
            & (self.depths[nodes] < rules.max_depth)
        )

    def grow(
        self,
        nodes: np.ndarray,
        histograms: np.ndarray,
        rules: SplitRules,
        build_histograms: Callable[[np.ndarray], np.ndarray],
        max_subtree_rows: int = 0,
    ) -> None:
        """Split ``nodes`` recursively, skipping children with at most ``max_subtree_rows`` rows."""
        split_indices, cells, gains, child_sums = _find_best_splits(
            histograms, self.sums[:, nodes], rules
        )
        parents = nodes[split_indices]
        new_nodes = Nodes(
            child_sums.reshape(len(child_sums), -1),
            np.repeat(self.depths[parents] + 1, 2),
        )
        children = self.graft(parents[:0], new_nodes).reshape(-1, 2)
        self.cell[parents], self.gain[parents] = rules.kept[cells], gains
        self.left[parents] = children[:, 0]

        siblings = np.take_along_axis(
            children, child_sums[-1].argsort(axis=1), axis=1
        ).T
        should_grow = self.may_split(siblings, rules) & (
            self.sums[-1, siblings] > max_subtree_rows
        )
        pending_pairs = np.flatnonzero(should_grow.any(axis=0))
        for start in range(0, len(pending_pairs), rules.nodes_at_once):
            batch = pending_pairs[start : start + rules.nodes_at_once]
            smaller_hist, (grow_smaller, grow_larger) = (
                build_histograms(siblings[0, batch]),
                should_grow[:, batch],
            )
            larger_hist = histograms.take(
                split_indices[batch[grow_larger]], axis=1
            ) - smaller_hist.compress(grow_larger, axis=1)
            child_hist = np.concatenate(
                [smaller_hist.compress(grow_smaller, axis=1), larger_hist], axis=1
            )
            self.grow(
                siblings[:, batch][should_grow[:, batch]],
                child_hist,
                rules,
                build_histograms,
                max_subtree_rows,
            )

    def graft(self, leaves: np.ndarray, other: "Nodes") -> np.ndarray:
        """Replace ``leaves`` with ``other``'s first nodes; append the rest and return their IDs."""
        n_roots = len(leaves)
        new_ids = len(self.left) + np.arange(len(other.left) - n_roots)
        left = np.append(leaves, new_ids)[other.left]
        self.cell[leaves], self.gain[leaves] = (
            other.cell[:n_roots],
            other.gain[:n_roots],
        )
        self.left[leaves] = left[:n_roots]
        self.left = np.append(self.left, left[n_roots:])
        self.cell = np.append(self.cell, other.cell[n_roots:])
        self.gain = np.append(self.gain, other.gain[n_roots:])
        self.depths = np.append(self.depths, other.depths[n_roots:])
        self.sums = np.hstack([self.sums[: len(other.sums)], other.sums[:, n_roots:]])
        return new_ids


def _find_best_splits(
    histograms: np.ndarray, sums: np.ndarray, rules: SplitRules
) -> tuple:
    """Return the indices of nodes with positive gain, and each one's best cell, gain and child sums.

    Gains within rounding error tie-break to the first cell, so summation order does not matter.
    """
    prefix_sums = np.cumulative_sum(histograms, axis=2, include_initial=True)
    right = prefix_sums.take(rules.ends, axis=2) - prefix_sums[:, :, :-1]
    parent = sums[:, :, None]
    left = parent - right
    numerator = ((left[0] * right[1] - right[0] * left[1]) / parent[1]) ** 2
    has_min_weight = np.minimum(left[1], right[1]) >= rules.least_weight
    gains = np.divide(
        numerator,
        left[1] * right[1],
        out=np.zeros_like(numerator),
        where=has_min_weight,
    )
    best_gains = gains.max(axis=1)
    split_indices = np.flatnonzero(best_gains > np.finfo(float).eps)
    cells = (gains >= best_gains[:, None] * (1 - 1e-9)).argmax(axis=1)[split_indices]
    child_sums = np.stack(
        [left[:, split_indices, cells], right[:, split_indices, cells]], axis=2
    )
    return split_indices, cells, best_gains[split_indices], child_sums
