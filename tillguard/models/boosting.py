"""Histogram-based gradient-boosted trees with logistic loss (Friedman, 2001).

Spark caches the examples as blocks of bin indices, with per-row margins that lag by a few trees.
Jobs aggregate the residuals by feature and bin, and splits are chosen from these histograms.

Trees tend to share their top splits, so the first job for each tree aggregates all rows by cell in
a grid of those splits. A node made up of whole cells needs no extra job. Other nodes take one job
per level, which aggregates only the smaller sibling; the larger is derived by histogram subtraction.

Each task also periodically sorts its rows by those splits. Most blocks then fall on one side of a
tree's top splits and can skip the branches on the other side.

Residuals are quantized just enough to make every sum exact. The trees therefore depend only on the
rows, not on row order, partitioning, the grid or the number of cores.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil
from operator import add

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from tillguard.errors import TooFewRowsError
from tillguard.models import binning
from tillguard.models.regions import Split, Grid, Path, order_by_splits, places
from tillguard.operators.narrow_rows import batches_by_count
from tillguard.schema import FEATURES, MODEL_TREES

_MIN_ROWS_PER_TASK = 100_000
_MAX_ROWS_PER_TASK = 8_000_000
_BLOCK_ROWS = 60_000
_SORTED_ROWS = 1_000_000
_GATHER_BATCH_ROWS = 40_000
_SUMS_PER_BATCH = 128
# Reapplying a few trees in every job is cheaper than caching new margins after each tree.
_TREES_PER_CACHE = 4
_TREES_PER_SORT = 6 * _TREES_PER_CACHE
_TREES_PER_LINEAGE = 25 * _TREES_PER_CACHE
# Decay factors for a split's priority in the grid, per subsequent tree and per level of depth.
_FADING_BY_TREE, _FADING_BY_LEVEL = 0.9, 0.1
_MAX_TRACKED_SPLITS = 64
# A double has 53 bits of precision, and a residual lies between -4 and 4.
_EXACT_BITS = 51
_LEAF = -1

Block = tuple[np.ndarray, np.ndarray, np.ndarray]
Steps = list[tuple[Path, float]]


@dataclass
class _Node:
    """A tree node covering the rows that match all ``(slot, bin, is_above)`` tests in ``path``."""

    path: Path
    rows: float = 0.0
    residual: float = 0.0
    gain: float = 0.0
    children: tuple["_Node", ...] = ()

    def split(self, histogram: np.ndarray, min_leaf_rows: int) -> None:
        """Apply the split that reduces squared error the most, if any has a positive gain."""
        left = histogram.cumsum(axis=1)
        right = left[:, -1:] - left
        is_valid = np.minimum(left.imag, right.imag) >= min_leaf_rows
        with np.errstate(invalid="ignore", divide="ignore"):
            mean_diff = left.real / left.imag - right.real / right.imag
        gains = np.where(
            is_valid, mean_diff**2 * (left.imag * right.imag) / self.rows, 0
        )
        best = divmod(int(gains.argmax()), gains.shape[1])
        if gains[best] > 0:
            self.gain = float(gains[best])
            self.children = tuple(
                _Node(
                    (*self.path, (*best, is_above)),
                    float(totals.imag),
                    float(totals.real),
                )
                for is_above, totals in ((False, left[best]), (True, right[best]))
            )

    def walk(self) -> Iterator["_Node"]:
        yield self
        for child in self.children:
            yield from child.walk()


@dataclass(frozen=True)
class BinnedExamples:
    """``size`` binned examples in repartitioned blocks, reusable across model fits."""

    blocks: RDD
    size: int
    bins: int
    limits: list[np.ndarray]

    @classmethod
    def of(cls, examples: DataFrame, size: int, bins: int) -> "BinnedExamples":
        if bins < 2:
            raise ValueError("Boosting takes at least two bins.")
        if not size:
            raise TooFewRowsError("There are no rows to fit a classifier on.")
        with batches_by_count(examples.select(*FEATURES)):
            bin_edges = binning.bin_limits(examples, size, bins)
            num_tasks = _task_count(examples, size)
            packed = binning.binned_blocks(examples, bin_edges).repartition(num_tasks)
            return cls(
                packed.rdd.mapPartitions(_with_zero_margins), size, bins, bin_edges
            )


def fit_trees(
    examples: BinnedExamples,
    *,
    trees: int,
    learning_rate: float,
    max_depth: int,
    min_leaf_rows: int,
) -> tuple[list[dict], list[float]]:
    """Fit on all examples and return each tree's node lists and each feature's total gain.

    The first tree is fitted directly to the labels and is not scaled by the learning rate.
    """
    if min(trees, min_leaf_rows, max_depth + 1) < 1 or not 0 < learning_rate <= 1:
        raise ValueError("Boosting takes a tree, a row per leaf and a rate in (0, 1].")
    size = examples.size
    bins = examples.bins
    bin_edges = examples.limits
    blocks = unscored_blocks = examples.blocks
    fitted_trees = []
    tree_leaves = []
    gains = [0.0] * len(FEATURES)
    cached_rdds = []
    quantization_unit = 2.0 ** (size.bit_length() - _EXACT_BITS)
    reduce_depth = 1 if blocks.getNumPartitions() <= _SUMS_PER_BATCH else 2
    priorities, counts_by_grid = Counter(), {}
    try:
        for tree_index in range(trees):
            if not tree_index % _TREES_PER_CACHE:
                if tree_index % _TREES_PER_LINEAGE:
                    blocks = blocks.map(
                        partial(_update_margins, tree_leaves[-_TREES_PER_CACHE:])
                    )
                else:
                    # Recompute from the shuffle output to keep the RDD lineage short.
                    blocks = unscored_blocks.map(
                        partial(_update_margins, list(tree_leaves))
                    )
                if (
                    tree_index % _TREES_PER_LINEAGE % _TREES_PER_SORT
                    == _TREES_PER_CACHE
                ):
                    blocks = blocks.mapPartitions(partial(_sorted_by, list(priorities)))
                cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            aggregator = _HistogramAggregator(
                bins,
                quantization_unit,
                not tree_index,
                tree_leaves[tree_index - tree_index % _TREES_PER_CACHE :],
            )
            grid = Grid.of(priorities)
            cell_hists = _total(
                blocks,
                reduce_depth,
                aggregator.by_cell,
                grid,
                grid not in counts_by_grid,
            )
            cell_hists = cell_hists + 1j * counts_by_grid.get(grid, 0)
            counts_by_grid = {grid: cell_hists.imag}
            compute_node_hists = partial(
                _total, blocks, reduce_depth, aggregator.by_node
            )
            root = _grow_tree(
                size, grid, cell_hists, compute_node_hists, max_depth, min_leaf_rows
            )
            priorities = _update_split_priorities(priorities, root, max_depth)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            weight = 2 * (learning_rate if tree_index else 1)
            leaf_values = {}
            for node in root.walk():
                if node.children:
                    gains[node.children[0].path[-1][0]] += node.gain
                else:
                    leaf_values[node.path] = weight * (node.residual / node.rows)
            tree_leaves.append(list(leaf_values.items()))
            fitted_trees.append(_serialize_tree(root, leaf_values, bin_edges))
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return fitted_trees, gains


def _task_count(examples: DataFrame, size: int) -> int:
    """Choose a count giving full waves of medium-sized tasks, since each tree runs several jobs."""
    cores = examples.sparkSession.sparkContext.defaultParallelism
    return min(
        ceil(size / _MIN_ROWS_PER_TASK), cores * ceil(size / cores / _MAX_ROWS_PER_TASK)
    )


def _total(
    blocks: RDD, rounds: int, add_up: Callable, *arguments: object
) -> np.ndarray:
    return blocks.mapPartitions(partial(add_up, *arguments)).treeReduce(add, rounds)


def _grow_tree(
    size: int,
    grid: Grid,
    cell_hists: np.ndarray,
    compute_node_hists: Callable[[list[Path]], np.ndarray],
    max_depth: int,
    min_leaf_rows: int,
) -> _Node:
    """Grow a tree from the grid's cell histograms, running jobs for nodes not aligned with it."""
    root_hist = cell_hists.sum(axis=0)
    root = _Node((), size, float(root_hist[0].sum().real))
    ready, pending = [(root, root_hist)] if max_depth else [], []
    while ready:
        node, histogram = ready.pop()
        node.split(histogram, min_leaf_rows)
        if node.children and len(node.path) + 1 < max_depth:
            smaller, larger = sorted(node.children, key=lambda child: child.rows)
            if grid.follows(smaller.path):
                smaller_hist = cell_hists[grid.inside(smaller.path)].sum(axis=0)
                ready += [(smaller, smaller_hist), (larger, histogram - smaller_hist)]
            else:
                pending.append((smaller, larger, histogram))
        if pending and not ready:
            node_hists = compute_node_hists([smaller.path for smaller, _, _ in pending])
            for (smaller, larger, parent_hist), smaller_hist in zip(
                pending, node_hists, strict=True
            ):
                ready += [(smaller, smaller_hist), (larger, parent_hist - smaller_hist)]
            pending = []
    return root


def _update_split_priorities(
    priorities: Counter, root: _Node, max_depth: int
) -> Counter:
    """Return updated split priorities, highest first, favoring recent splits near the root."""
    updated = Counter(
        {split: priority * _FADING_BY_TREE for split, priority in priorities.items()}
    )
    for node in root.walk():
        if 0 < len(node.path) < max_depth:
            updated[node.path[-1][:2]] += _FADING_BY_LEVEL ** len(node.path)
    return Counter(dict(updated.most_common(_MAX_TRACKED_SPLITS)))


@dataclass(frozen=True)
class _HistogramAggregator:
    """Build a partition's histograms for one tree, indexed by cell or node, feature and bin.

    Residual sums are stored in the real parts and row counts in the imaginary parts. The cached
    margins do not yet include the ``recent`` trees.
    """

    width: int
    unit: float
    is_first: bool
    recent: list[Steps]

    def by_cell(
        self, grid: Grid, counts_rows: bool, blocks: Iterator[Block]
    ) -> Iterator[np.ndarray]:
        keyed_blocks = (
            (*_update_margins(self.recent, block), grid.cells(block[0]))
            for block in blocks
        )
        yield self._add_up(keyed_blocks, grid.size, counts_rows)

    def by_node(
        self, paths: list[Path], blocks: Iterator[Block]
    ) -> Iterator[np.ndarray]:
        keyed_blocks = _coalesce_blocks(
            self._gathered(paths, blocks), _GATHER_BATCH_ROWS
        )
        yield self._add_up(keyed_blocks, len(paths), counts_rows=True)

    def _gathered(self, paths: list[Path], blocks: Iterator[Block]) -> Iterator[tuple]:
        """Yield each block's rows that match one of ``paths``, with the zero-based path index."""
        for block in blocks:
            path_ids = places(block[0], paths)
            if len(matched_indices := np.flatnonzero(path_ids > 0)):
                *matched_block, matched_path_ids = _take_rows(
                    (*block, path_ids), matched_indices
                )
                yield *_update_margins(self.recent, matched_block), matched_path_ids - 1

    def _add_up(
        self, keyed_blocks: Iterator[tuple], num_groups: int, counts_rows: bool
    ) -> np.ndarray:
        histograms = np.zeros(
            (len(FEATURES), num_groups * self.width), complex if counts_rows else float
        )
        for bins, signs, margins, group_ids in keyed_blocks:
            weights = (
                signs.astype(float)
                if self.is_first
                else _residuals(signs, margins, self.unit)
            )
            weights = weights + 1j if counts_rows else weights
            offsets = (
                group_ids.astype(np.min_scalar_type(num_groups * self.width))
                * self.width
            )
            flat_indices = np.empty(len(offsets), np.intp)
            for histogram, bin_indices in zip(histograms, bins, strict=True):
                flat_indices[:] = bin_indices + offsets
                if counts_rows:
                    np.add.at(histogram, flat_indices, weights)
                else:
                    histogram += np.bincount(flat_indices, weights, len(histogram))
        return histograms.reshape(len(FEATURES), num_groups, self.width).swapaxes(0, 1)


def _sorted_by(cuts: list[Split], blocks: Iterator[Block]) -> Iterator[Block]:
    """Cluster rows into blocks by the given splits, sorting a bounded number of rows at a time."""
    for batch in _coalesce_blocks(blocks, _SORTED_ROWS):
        order = order_by_splits(batch[0], cuts)
        for indices in np.array_split(order, ceil(len(order) / _BLOCK_ROWS)):
            yield _take_rows(batch, indices)


def _coalesce_blocks(blocks: Iterator[tuple], rows: int) -> Iterator[tuple]:
    """Merge consecutive blocks so that all but the last have at least ``rows`` rows."""

    def concat_blocks(buffer: list[tuple]) -> tuple:
        return tuple(
            np.concatenate(arrays, axis=-1) for arrays in zip(*buffer, strict=True)
        )

    buffer, buffered_rows = [], 0
    for block in blocks:
        buffer.append(block)
        buffered_rows += len(block[1])
        if buffered_rows >= rows:
            yield concat_blocks(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield concat_blocks(buffer)


def _take_rows(block: tuple, indices: np.ndarray) -> tuple:
    return tuple(array.take(indices, axis=-1, mode="wrap") for array in block)


def _residuals(signs: np.ndarray, margins: np.ndarray, unit: float) -> np.ndarray:
    """Compute ``4 * sign / (1 + exp(sign * margin))``, rounded to a multiple of ``unit``."""
    values = signs * margins
    with np.errstate(over="ignore"):
        np.exp(values, out=values)
    values += 1
    np.divide(4 / unit, values, out=values)
    np.rint(values, out=values)
    values *= unit
    values *= signs
    return values


def _with_zero_margins(pieces: Iterator[Row]) -> Iterator[Block]:
    for bins, signs in _coalesce_blocks(
        (binning.unpack_block(*chunk) for chunk in pieces), _BLOCK_ROWS
    ):
        yield bins, signs, np.zeros(len(signs))


def _update_margins(trees: list[Steps], block: Block) -> Block:
    bins, signs, margins = block
    for leaves in trees:
        paths, leaf_values = zip(*leaves, strict=True)
        deltas = np.array([0.0, *leaf_values]).take(places(bins, paths), mode="wrap")
        margins = np.add(margins, deltas, out=deltas)
    return bins, signs, margins


def _serialize_tree(
    root: _Node, leaf_values: dict[Path, float], bin_edges: Sequence[np.ndarray]
) -> dict:
    """Serialize a tree to the node lists stored in a row of the tree table."""
    node_ids = {node.path: node_id for node_id, node in enumerate(root.walk())}
    nodes = []
    for node in root.walk():
        if node.children:
            slot, split_bin, _ = node.children[0].path[-1]
            child_ids = (node_ids[child.path] for child in node.children)
            nodes.append((slot, float(bin_edges[slot][split_bin]), *child_ids, 0.0))
        else:
            nodes.append((_LEAF, 0.0, _LEAF, _LEAF, leaf_values[node.path]))
    return dict(
        zip(MODEL_TREES.names[3:], map(list, zip(*nodes, strict=True)), strict=True)
    )
