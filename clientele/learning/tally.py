"""Per-task histogram accumulation by group and bin.

Updating a histogram cell costs far more than combining two bin indices. For large inputs, columns
are therefore bundled: each row updates one joint histogram per bundle, and the per-column
histograms are recovered as its marginals.
"""

import math

import numpy as np

# Keep each joint histogram within the CPU cache and small relative to the row count.
MAX_BUNDLE_CELLS = 2**14
ROWS_PER_BUNDLE_CELL = 8


class HistogramAccumulator:
    """Per-group histograms over about ``rows`` total rows, with ``bin_counts`` bins per column."""

    def __init__(self, bin_counts: list[int], num_groups: int, rows: int):
        self._sizes, self._groups = bin_counts, num_groups
        max_cells = min(MAX_BUNDLE_CELLS, rows // ROWS_PER_BUNDLE_CELL) // num_groups
        self._bundles = _bundle_columns(bin_counts, max_cells)
        self._tables: dict[tuple[int, int], np.ndarray] = {}

    def add(
        self, group_ids: np.ndarray, binned_columns: np.ndarray, *stats: np.ndarray
    ) -> None:
        """Add each row's ``stats`` to its group's histograms, at the row's bin in each column."""
        for bundle_idx, bundle in enumerate(self._bundles):
            num_cells = self._groups * math.prod(bundle.values())
            cell_indices = group_ids.astype(
                np.promote_types(np.min_scalar_type(num_cells), binned_columns.dtype)
            )
            for col_idx, num_bins in bundle.items():
                cell_indices *= num_bins
                cell_indices += binned_columns[col_idx]
            cell_indices = cell_indices.astype(np.intp)
            for stat_idx, values in enumerate(stats):
                if (stat_idx, bundle_idx) not in self._tables:
                    self._tables[stat_idx, bundle_idx] = np.zeros(
                        num_cells, values.dtype
                    )
                np.add.at(self._tables[stat_idx, bundle_idx], cell_indices, values)

    def sums(self, stat_idx: int) -> np.ndarray:
        """Return one statistic's sums by group and bin, or zeros if it was never added."""
        if (stat_idx, 0) not in self._tables:
            return np.zeros((self._groups, sum(self._sizes)))
        marginals = [None] * len(self._sizes)
        for bundle_idx, bundle in enumerate(self._bundles):
            histogram, (*leading_cols, last_col) = (
                self._tables[stat_idx, bundle_idx],
                bundle,
            )
            for col_idx in leading_cols:
                histogram = histogram.reshape(self._groups, bundle[col_idx], -1)
                marginals[col_idx], histogram = histogram.sum(axis=2), histogram.sum(
                    axis=1
                )
            marginals[last_col] = histogram.reshape(self._groups, -1)
        return np.concatenate(marginals, axis=1)


def _bundle_columns(bin_counts: list[int], max_cells: int) -> list[dict[int, int]]:
    """Pack columns into ``{column index: bin count}`` bundles using first-fit decreasing."""
    bundles = []
    for col_idx, num_bins in sorted(enumerate(bin_counts), key=lambda pair: -pair[1]):
        for bundle in bundles:
            if num_bins * math.prod(bundle.values()) <= max_cells:
                bundle[col_idx] = num_bins
                break
        else:
            bundles.append({col_idx: num_bins})
    return bundles
