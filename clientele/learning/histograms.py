"""Distributed tree training: one aggregation per upper level, one shuffle for all lower levels.

Each task builds gradient histograms by node and bin, and splits are chosen from the merged
histograms. In the lower levels of a deep tree the histograms would be larger than the data, so the
rows of small nodes are shuffled by node and each task grows its subtrees locally (Panda et al.,
2009). Either way, each split uses all rows of its node and all earlier trees, regardless of
partitioning.
"""

import gc
import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame

from clientele.learning.bins import ROWS_PER_BLOCK, Bins
from clientele.learning.nodes import Nodes, SplitRules
from clientele.learning.tally import HistogramAccumulator
from clientele.runtime import RollingCache

# Below this row count, per-level job overhead exceeds the work, so MLlib's estimators are used.
LEAST_ROWS = 100_000
# A packed row takes about 25 bytes, and a task needs enough rows to justify its launch overhead.
LEAST_ROWS_PER_TASK = 100_000
MOST_ROWS_PER_TASK = 2_000_000
# On smaller blocks, NumPy call overhead exceeds the cost of evaluating a split.
MIN_ROWS_PER_BLOCK = 60_000
# Wider levels take several passes. Above the second limit, histograms are merged by a shuffle.
MOST_CELLS_PER_PASS = 1_000_000
MOST_CELLS_FETCHED = 1_000_000
# A shuffle costs as much as several levels, so it gains nothing for trees up to this depth.
MAX_UNSHUFFLED_LEVELS = 10
# A subtree is grown in one task if it is within both this row count and this fraction of all rows.
# Late boosting rounds split few rows off the largest node, so halving it would take many passes.
MAX_ROWS_PER_SUBTREE = 400_000
MAX_SHARE_PER_SUBTREE = 0.75
# Evaluating one split on all rows is about this many times faster than traversing one level.
MASKS_PER_LEVEL = 24

# Maps signs and margins to per-row weighted targets and weights; weights are None if all are 1.
GradientFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray | None]]
# Maps a block's bin codes to the selected row indices and the group of each.
RowSelector = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


class Tree(NamedTuple):
    """A tree as per-node arrays. Children are ``left`` and ``left + 1``; leaves self-reference."""

    bins: Bins
    levels: int
    cell: np.ndarray
    left: np.ndarray
    gain: np.ndarray
    value: np.ndarray
    weight: np.ndarray

    def depth(self) -> int:
        return self.levels


def should_use_binning(size: int) -> bool:
    return size >= LEAST_ROWS


class BinnedTreeTrainer:
    """Fits trees and tracks margins for ``size`` rows with ``features, label, fits, margin``.

    Trees are fitted on rows where ``fits`` is true; ``errors`` counts misclassifications among the
    rest. ``concurrent_fits`` trainers share the cores, so each launches fewer tasks.
    """

    def __init__(
        self,
        rows: DataFrame,
        size: int,
        max_bins: int,
        gradients: GradientFn,
        cache: RollingCache,
        concurrent_fits: int = 1,
    ):
        self._bins = Bins(rows.filter("fits"), max_bins)
        self._gradients = gradients
        self._cache, self._size = cache, size
        self._branch_rows = min(MAX_ROWS_PER_SUBTREE, int(size * MAX_SHARE_PER_SUBTREE))
        cores = rows.sparkSession.sparkContext.defaultParallelism
        cores_per_fit = min(cores, 1 + math.ceil(cores / concurrent_fits))
        blocks = _coalesce_partitions(self._bins.pack(rows), size, cores_per_fit)
        self._tasks = blocks.getNumPartitions()
        self._store(blocks.mapPartitions(_concat_blocks))

    def best_tree(self, max_depth: int, min_child_weight: float, max_bins: int) -> Tree:
        """Grow a tree, choosing each split to minimise the weighted variance of the targets.

        For this tree, each numeric feature's bins are merged into ``max_bins`` equal-weight bins.
        """
        bin_starts = self._bins.narrowed(self._root[1, 0], max_bins)
        split_ends = np.searchsorted(
            bin_starts, bin_starts + self._bins.span[bin_starts]
        )
        nodes_per_pass = max(1, MOST_CELLS_PER_PASS // len(self._bins.code))
        rules = SplitRules(
            bin_starts, split_ends, max_depth, min_child_weight, nodes_per_pass
        )
        tree = Nodes(
            self._root[:, :, self._bins.column == 0].sum(axis=2), np.zeros(1, int)
        )
        max_subtree_rows = self._branch_rows if max_depth > MAX_UNSHUFFLED_LEVELS else 0

        def build_histograms(nodes: np.ndarray) -> np.ndarray:
            routes = self._routes(tree.cell, tree.left, tree.depths[nodes[0]])
            select = partial(_select_leaf_rows, nodes, routes)
            n_rows = tree.sums[-1, nodes].sum()
            return self._total(select, len(nodes), n_rows, bin_starts)[0]

        if max_depth:
            histograms = np.add.reduceat(self._root, bin_starts, axis=2)
            tree.grow(
                np.zeros(1, int), histograms, rules, build_histograms, max_subtree_rows
            )
        subtree_roots = np.flatnonzero(tree.sums[-1] <= max_subtree_rows)
        if len(subtree_roots := subtree_roots[tree.may_split(subtree_roots, rules)]):
            self._finish(tree, subtree_roots, rules)
        (targets, weights), depth = tree.sums[:2], int(tree.depths.max())
        return Tree(
            self._bins,
            depth,
            tree.cell,
            tree.left,
            tree.gain,
            targets / weights,
            weights,
        )

    def add(self, tree: Tree, rate: float) -> None:
        """Update each row's margin by ``rate`` times the value of its leaf."""
        routes = self._routes(tree.cell, tree.left, tree.levels)
        leaves = np.flatnonzero(tree.left == np.arange(len(tree.left)))
        self._store(
            self._blocks.map(
                partial(_update_margins, routes, leaves, rate * tree.value[leaves])
            )
        )

    def _store(self, blocks: RDD) -> None:
        all_cells = np.arange(len(self._bins.code))
        with self._cache.advancing(blocks) as self._blocks:
            self._root, self.errors = self._total(None, 1, self._size, all_cells)

    def _routes(self, cell: np.ndarray, left: np.ndarray, depth: int) -> tuple:
        return (
            depth,
            self._bins.column[cell],
            self._bins.code[cell],
            self._bins.span[cell],
            left,
        )

    def _total(
        self, select: RowSelector | None, n_groups: int, rows: float, kept: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Return per-group histograms of targets, weights and row counts, and the error count.

        Each bin starts at a cell in ``kept``. At most ``rows`` rows are selected. Without a
        selector, all rows form one group.
        """
        merge_on_driver = self._tasks * n_groups * len(kept) <= MOST_CELLS_FETCHED
        n_chunks = 1 if merge_on_driver else math.isqrt(self._tasks) + 1
        layout = (
            np.bincount(self._bins.column).tolist(),
            n_groups,
            int(rows) // self._tasks,
        )
        aggregate_partition = partial(
            _compute_histograms, select, layout, kept, self._gradients, n_chunks
        )
        chunks_rdd = self._blocks.mapPartitions(aggregate_partition)
        if merge_on_driver:
            sums = sum(chunk for _, chunk in chunks_rdd.collect())
        else:
            merged_chunks = chunks_rdd.reduceByKey(np.add, n_chunks, int).collectAsMap()
            sums = np.concatenate([merged_chunks[i] for i in range(n_chunks)])
        return sums[:-1].reshape(-1, n_groups, len(kept)), int(sums[-1])

    def _finish(self, tree: Nodes, leaves: np.ndarray, rules: SplitRules) -> None:
        """Shuffle rows by node and grow the subtree under each of ``leaves`` in a single task."""
        row_counts = tree.sums[-1, leaves]
        n_tasks = min(
            len(leaves),
            max(self._tasks, math.ceil(row_counts.sum() / self._branch_rows)),
        )
        leaves_by_partition = [
            leaves[indices] for indices in _balance_partitions(row_counts, n_tasks)
        ]
        routes = self._routes(tree.cell, tree.left, tree.depths[leaves].max())
        keyed_rdd = self._blocks.mapPartitionsWithIndex(
            partial(_partition_rows_by_node, routes, leaves_by_partition)
        )
        roots = [
            (tree.sums[:2, nodes], tree.depths[nodes]) for nodes in leaves_by_partition
        ]
        splits = self._bins.column, self._bins.code, self._bins.span
        grow = partial(_grow_subtrees, roots, splits, rules, self._gradients)
        subtrees_rdd = keyed_rdd.partitionBy(n_tasks, int).mapPartitions(grow)
        for partition_id, subtrees in subtrees_rdd.collect():
            tree.graft(leaves_by_partition[partition_id], Nodes(*subtrees))
        subtrees_rdd.cleanShuffleDependencies()


def _coalesce_partitions(blocks: RDD, size: int, cores: int) -> RDD:
    """Coalesce partitions evenly, aiming for one task per core within the rows-per-task limits."""
    n_partitions = blocks.getNumPartitions()
    min_per_task = round(LEAST_ROWS_PER_TASK * n_partitions / size)
    max_per_task = MOST_ROWS_PER_TASK * n_partitions // size
    waves = math.ceil(n_partitions / (cores * max(max_per_task, 1)))
    partitions_per_task = max(min_per_task, math.ceil(n_partitions / (cores * waves)))
    return blocks.coalesce(math.ceil(n_partitions / partitions_per_task))


def _concat_blocks(blocks: Iterable[tuple]) -> Iterator[tuple]:
    """Concatenate small blocks, keeping training and validation rows separate."""

    def flush(is_train: bool) -> tuple:
        codes, signs, margins = map(np.concatenate, zip(*buffers.pop(is_train)))
        # A split reads one column across many rows, so store the codes in column-major order.
        return is_train, np.asfortranarray(codes), signs, margins

    buffers = {}
    for is_train, *arrays in blocks:
        buffers.setdefault(is_train, []).append(arrays)
        if sum(len(codes) for codes, *_ in buffers[is_train]) >= MIN_ROWS_PER_BLOCK:
            yield flush(is_train)
    yield from map(flush, list(buffers))


def _balance_partitions(sizes: np.ndarray, count: int) -> list[list[int]]:
    """Assign indices of ``sizes``, largest first, to the least loaded of ``count`` partitions."""
    partitions = [[] for _ in range(count)]
    loads = np.zeros(count)
    for index in np.argsort(-sizes, kind="stable"):
        least_loaded = loads.argmin()
        partitions[least_loaded].append(index)
        loads[least_loaded] += sizes[index]
    return partitions


def _reached(routes: tuple, codes: np.ndarray) -> np.ndarray:
    """Return each row's leaf node by traversing the tree level by level."""
    depth, column, code, span, left = routes
    flat_codes = codes.ravel("F")
    offsets = column * len(codes)
    rows = np.arange(len(codes))
    node = np.zeros(len(codes), int)
    for _ in range(depth):
        # Codes are unsigned, so a code below the split's wraps around and falls outside its span.
        relative_codes = flat_codes.take(offsets.take(node) + rows) - code.take(node)
        node = left.take(node) + (relative_codes < span.take(node))
    return node


def _is_small_tree(routes: tuple) -> bool:
    depth, *_, left = routes
    return len(left) // 2 <= MASKS_PER_LEVEL * depth


def _compute_leaf_masks(routes: tuple, codes: np.ndarray) -> dict[int, np.ndarray]:
    """Return a boolean row mask for each leaf."""
    _, column, code, span, left = routes
    internal_nodes = np.flatnonzero(left != np.arange(len(left)))
    splits = (array[internal_nodes].tolist() for array in (left, column, code, span))
    columns = list(codes.T)
    masks = {0: np.ones(len(codes), bool)}
    for node, child, column_index, first_code, n_codes in zip(
        internal_nodes.tolist(), *splits
    ):
        mask = masks.pop(node)
        goes_right = columns[column_index] - first_code < n_codes
        goes_right &= mask
        mask ^= goes_right
        masks[child], masks[child + 1] = mask, goes_right
    return masks


def _find_leaf_indices(
    leaves: np.ndarray, routes: tuple, codes: np.ndarray
) -> np.ndarray:
    """Return the 1-based index of each row's leaf in ``leaves``, or 0 if it is not listed."""
    dtype = np.min_scalar_type(len(leaves))
    positions = np.arange(1, len(leaves) + 1, dtype=dtype)
    if not _is_small_tree(routes):
        position_by_node = np.zeros(len(routes[-1]), dtype)
        position_by_node[leaves] = positions
        return position_by_node.take(_reached(routes, codes))
    leaf_indices = np.zeros(len(codes), dtype)
    masks = _compute_leaf_masks(routes, codes)
    for position, leaf in zip(positions, leaves.tolist()):
        leaf_indices += masks[leaf].view(np.uint8) * position
    return leaf_indices


def _select_leaf_rows(
    leaves: np.ndarray, routes: tuple, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows that fall in ``leaves`` and the 0-based index of each row's leaf."""
    leaf_indices = _find_leaf_indices(leaves, routes, codes)
    rows = np.flatnonzero(leaf_indices > 0)
    return rows, leaf_indices.take(rows) - 1


def _update_margins(
    routes: tuple, leaves: np.ndarray, steps: np.ndarray, block: tuple
) -> tuple:
    _freeze_imports()
    is_train, codes, signs, margins = block
    return (
        is_train,
        codes,
        signs,
        margins + steps.take(_find_leaf_indices(leaves, routes, codes) - 1),
    )


def _freeze_imports() -> None:
    """Exclude imported libraries' objects from garbage collection in this process.

    A Python worker runs GC after every task, and scanning them takes longer than a level's work.
    ``gc.get_objects`` omits frozen objects, so this only triggers again after more large imports.
    """
    if len(gc.get_objects()) > 20_000:
        gc.collect()
        gc.freeze()


def _pack_as_complex(targets: np.ndarray, weights: np.ndarray | None) -> np.ndarray:
    """Pack targets and weights into complex numbers so that one addition sums both."""
    packed = np.empty(len(targets), complex)
    packed.real, packed.imag = targets, 1 if weights is None else weights
    return packed


def _compute_histograms(
    select: RowSelector | None,
    layout: tuple,
    kept: np.ndarray,
    gradients: GradientFn,
    pieces: int,
    blocks: Iterable[tuple],
) -> Iterator[tuple[int, np.ndarray]]:
    """Return a partition's histograms of selected rows, then its error count, as indexed chunks."""
    _freeze_imports()
    accumulator = HistogramAccumulator(*layout)
    errors = 0
    for is_train, codes, signs, margins in blocks:
        if not is_train:
            errors += np.count_nonzero((margins > 0) != (signs > 0))
            continue
        group_ids, columns = np.zeros(len(codes), np.uint8), codes.T
        if select:
            rows, group_ids = select(codes)
            columns, signs, margins = (
                array.take(rows, -1) for array in (columns, signs, margins)
            )
        targets, weights = gradients(signs, margins)
        ones = [] if weights is None else [np.ones(len(group_ids))]
        accumulator.add(group_ids, columns, _pack_as_complex(targets, weights), *ones)
    sums, counts = (
        np.add.reduceat(accumulator.sums(term), kept, axis=1) for term in (0, 1)
    )
    histograms = np.stack([sums.real, sums.imag, counts if counts.any() else sums.imag])
    return enumerate(np.array_split(np.append(histograms, errors), pieces))


def _partition_rows_by_node(
    routes: tuple, shares: list[np.ndarray], origin: int, blocks: Iterable[tuple]
) -> Iterator[tuple[int, tuple]]:
    """Yield rows keyed by target partition, with their node's index in its ``shares`` entry."""
    _freeze_imports()
    leaves = np.concatenate(shares)
    offsets = np.cumsum([0, *map(len, shares[:-1])])
    buffers = [[] for _ in shares]
    for is_train, codes, signs, margins in blocks:
        if is_train:
            rows, leaf_indices = _select_leaf_rows(leaves, routes, codes)
            order = leaf_indices.argsort(kind="stable")
            rows, leaf_indices = rows.take(order), leaf_indices.take(order)
            arrays = [
                leaf_indices,
                *(array.take(rows, -1) for array in (codes.T, signs, margins)),
            ]
            for partition_id, (start, end) in enumerate(
                pairwise([*leaf_indices.searchsorted(offsets), len(rows)])
            ):
                if start < end:
                    buffers[partition_id].append(
                        [array[..., start:end] for array in arrays]
                    )
    for partition_id, buffer in enumerate(buffers):
        if buffer:
            leaf_indices, *arrays = (
                np.concatenate(chunks, axis=-1) for chunks in zip(*buffer)
            )
            yield partition_id, (
                origin,
                leaf_indices - int(offsets[partition_id]),
                *arrays,
            )


def _grow_subtrees(
    roots: list[tuple],
    splits: tuple,
    rules: SplitRules,
    gradients: GradientFn,
    parcels: Iterable[tuple],
) -> Iterator[tuple[int, tuple]]:
    """Grow subtrees from one partition's shuffled rows; yield its ID and the node arrays."""
    _freeze_imports()
    if not (parcels := sorted(parcels, key=lambda record: record[1][0])):
        return
    partition_id = parcels[0][0]
    chunks_by_field = zip(*(batch[1:] for _, batch in parcels))
    root_indices, columns, signs, margins = (
        np.concatenate(chunks, axis=-1) for chunks in chunks_by_field
    )
    tree = Nodes(*roots[partition_id])
    packed_gradients = _pack_as_complex(*gradients(signs, margins))
    column, code, span = splits
    bins_per_column = np.bincount(column).tolist()
    rows_by_root = np.split(
        root_indices.argsort(kind="stable"), np.bincount(root_indices).cumsum()[:-1]
    )
    rows_by_node = dict(enumerate(rows_by_root))

    def build_histograms(nodes: np.ndarray) -> np.ndarray:
        """Build histograms for ``nodes``, partitioning parent rows lazily to skip work on leaves."""
        internal_nodes = np.flatnonzero(tree.left != np.arange(len(tree.left)))
        parent_of = np.full(len(tree.left), -1)
        parent_of[tree.left[internal_nodes]] = parent_of[
            tree.left[internal_nodes] + 1
        ] = internal_nodes
        for parent in filter(rows_by_node.__contains__, parent_of[nodes].tolist()):
            rows = rows_by_node.pop(parent)
            cell = tree.cell[parent]
            child = int(tree.left[parent])
            goes_right = columns[column[cell]].take(rows) - code[cell] < span[cell]
            rows_by_node[child], rows_by_node[child + 1] = rows.compress(
                ~goes_right
            ), rows.compress(goes_right)
        node_rows = [rows_by_node[node] for node in nodes.tolist()]
        rows = np.concatenate(node_rows)
        group_ids = np.repeat(np.arange(len(node_rows)), list(map(len, node_rows)))
        accumulator = HistogramAccumulator(bins_per_column, len(nodes), len(rows))
        for start in range(0, len(rows), ROWS_PER_BLOCK):
            block = slice(start, start + ROWS_PER_BLOCK)
            accumulator.add(
                group_ids[block],
                columns.take(rows[block], 1),
                packed_gradients.take(rows[block]),
            )
        sums = np.add.reduceat(accumulator.sums(0), rules.kept, axis=1)
        return np.stack([sums.real, sums.imag])

    nodes = np.arange(len(tree.left))
    tree.grow(nodes, build_histograms(nodes), rules, build_histograms)
    yield partition_id, (tree.sums, tree.depths, (tree.left, tree.cell, tree.gain))
