"""Encode feature vectors as compact blocks of bin codes, for training with hundreds of passes.

A numeric value is encoded as the number of thresholds below it. The one-hot indicators of a
categorical column collapse into a single code. A row thus takes about a byte per source column.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

# Sized so that a block's working arrays fit in the CPU cache.
ROWS_PER_BLOCK = 30_000
# Maximum values per feature in a task's summary. Larger ones are reduced to equal-weight quantiles.
VALUES_PER_SUMMARY = 2048


class Bins:
    """Candidate tree splits, computed from all of ``rows``.

    Each (column, code) pair is a histogram bin. The split at a bin sends ``span`` codes of its
    ``column`` to the right child, starting at its own ``code``. These are the rows whose
    ``feature`` exceeds ``threshold``. A column's first bin has zero span and defines no split.
    """

    def __init__(self, rows: DataFrame, max_bins: int):
        self.width = rows.select("features").first()[0].size
        self._levels = [
            n for n in rows.schema["features"].metadata.get("levels", []) if n
        ]
        self._cuts = _learn_thresholds(rows, self._levels, self.width, max_bins - 1)
        bins, feature = [], 0
        for column, num_levels in enumerate(self._levels):
            bins.append((column, 0, 0, -1, 0.0))
            bins += [(column, i + 1, 1, feature + i, 0.5) for i in range(num_levels)]
            feature += num_levels
        for column, cuts in enumerate(self._cuts, start=len(self._levels)):
            bins.append((column, 0, 0, -1, 0.0))
            bins += [
                (column, i + 1, len(cuts) - i, feature, cut)
                for i, cut in enumerate(cuts)
            ]
            feature += 1
        self.column, code, span, self.feature, self.threshold = map(
            np.array, zip(*bins)
        )
        dtype = np.min_scalar_type(code.max())
        self.code = code.astype(dtype)
        self.span = span.astype(dtype)

    def narrowed(self, weights: np.ndarray, max_bins: int) -> np.ndarray:
        """Return the start indices of merged bins.

        Each numeric column gets at most ``max_bins`` bins of roughly equal weight.
        """
        offsets = np.flatnonzero(self.code == 0)
        bin_starts = []
        for column, col_weights in enumerate(np.split(weights, offsets[1:])):
            limit = len(col_weights) if column < len(self._levels) else max_bins
            bin_starts.append(
                offsets[column]
                + np.append(0, 1 + _select_cut_indices(col_weights, limit - 1))
            )
        return np.concatenate(bin_starts)

    def pack(self, rows: DataFrame) -> RDD:
        """Encode rows as ``fits, codes, signs, margins`` blocks. Labels 1/0 become signs 1/-1."""
        levels = self._levels
        cuts = self._cuts
        num_features = self.width
        dtype = self.code.dtype

        def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _coalesce_batches(batches):
                matrix = _decode_one_hot(block["features"], levels, num_features)
                for column, thresholds in enumerate(cuts, start=len(levels)):
                    matrix[:, column] = np.searchsorted(thresholds, matrix[:, column])
                label, is_train, margin = (
                    values.to_numpy(False) for values in block.columns[1:]
                )
                if not np.isin(label, (0, 1)).all():
                    raise ValueError("labels must be 0 or 1")
                arrays = matrix.astype(dtype), (2 * label - 1).astype(np.int8), margin
                for flag in np.unique(is_train).tolist():
                    packed = ([array[is_train == flag].tobytes()] for array in arrays)
                    yield pa.record_batch(
                        [[flag], *packed], ["fits", "codes", "signs", "margins"]
                    )

        def deserialize_block(block: Row) -> tuple:
            signs = np.frombuffer(block.signs, np.int8)
            codes = np.frombuffer(block.codes, dtype).reshape(len(signs), -1)
            return block.fits, codes, signs, np.frombuffer(block.margins)

        input_df = rows.select(
            F.unwrap_udt("features").alias("features"), "label", "fits", "margin"
        )
        schema = "fits boolean, codes binary, signs binary, margins binary"
        return (
            input_df.dropna(subset="fits")
            .mapInArrow(encode, schema)
            .rdd.map(deserialize_block)
        )


def _learn_thresholds(
    rows: DataFrame, levels: list[int], num_features: int, max_cuts: int
) -> list[list]:
    """Compute up to ``max_cuts`` split thresholds for each numeric feature."""

    def summarise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block_summaries = []
        for block in _coalesce_batches(batches):
            numeric = _decode_one_hot(block["features"], levels, num_features)[
                :, len(levels) :
            ]
            block_summaries.append(
                [
                    _downsample_summary(*np.unique(col, return_counts=True))
                    for col in numeric.T
                ]
            )
        for i, parts in enumerate(zip(*block_summaries)):
            values, counts = _downsample_summary(
                *_sum_counts_by_value(*map(np.concatenate, zip(*parts)))
            )
            yield pa.record_batch(
                {"no": np.full(len(values), i), "value": values, "n": counts}
            )

    def select_thresholds(summaries: pa.Table) -> pa.Table:
        values, counts = _sum_counts_by_value(
            summaries["value"].to_numpy(), summaries["n"].to_numpy()
        )
        indices = _select_cut_indices(counts, max_cuts)
        cuts = pa.array(
            [(values[indices] + values[indices + 1]) / 2], pa.list_(pa.float64())
        )
        return pa.table({"no": summaries["no"][:1], "cuts": cuts})

    vectors = rows.select(F.unwrap_udt("features").alias("features"))
    summaries = vectors.mapInArrow(
        summarise_partition, "no long, value double, n double"
    )
    cuts_df = summaries.groupBy("no").applyInArrow(
        select_thresholds, "no long, cuts array<double>"
    )
    cuts = dict(cuts_df.collect())
    return [cuts[i] for i in range(num_features - sum(levels))]


def _sum_counts_by_value(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distinct, inverse = np.unique(values, return_inverse=True)
    return distinct, np.bincount(inverse, counts)


def _downsample_summary(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    if len(values) <= VALUES_PER_SUMMARY:
        return values, counts
    weight = counts.sum() / VALUES_PER_SUMMARY
    midpoints = np.searchsorted(
        np.cumsum(counts), weight * np.arange(0.5, VALUES_PER_SUMMARY)
    )
    return values[midpoints], np.full(VALUES_PER_SUMMARY, weight)


def _select_cut_indices(counts: np.ndarray, max_cuts: int) -> np.ndarray:
    """Return the indices of the values to split after.

    With more than ``max_cuts`` candidates, select the next unused index nearest each quantile.
    """
    if (num_candidates := len(counts) - 1) <= max_cuts:
        return np.arange(num_candidates)
    ranks = (np.cumsum(counts) - counts / 2)[1:]
    steps = np.arange(max_cuts)
    nearest = np.searchsorted(
        ranks, (steps + 1) * counts.sum() / (max_cuts + 1), side="right"
    )
    indices = steps + np.maximum.accumulate(nearest - steps)
    return indices[indices < num_candidates]


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= ROWS_PER_BLOCK:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _decode_one_hot(
    vectors: pa.StructArray, levels: list[int], num_features: int
) -> np.ndarray:
    """For sparse or dense vectors: each category's set indicator, from 1, and then the numbers."""
    entries = vectors.field("values")
    values = entries.flatten().to_numpy()
    lengths = entries.value_lengths().to_numpy()
    if not np.isfinite(values).all():
        raise ValueError("features must be finite")
    row = np.repeat(np.arange(len(vectors)), lengths)
    feature = np.arange(len(values)) - (np.cumsum(lengths) - lengths)[row]
    is_sparse = vectors.field("type").to_numpy() == 0
    feature[is_sparse[row]] = vectors.field("indices").flatten().to_numpy()

    sizes = np.array([*levels, *[1] * (num_features - sum(levels))])
    column = np.repeat(np.arange(len(sizes)), sizes)
    position = 1 + np.arange(num_features) - (np.cumsum(sizes) - sizes)[column]
    flat_idx = row * len(sizes) + column[feature]
    shape = (len(vectors), len(sizes))
    return (
        np.bincount(flat_idx, values * position[feature], np.prod(shape))
        .reshape(shape)
        .astype(float)
    )
