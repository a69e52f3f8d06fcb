"""K-d tree partitioning of feature space and nearest-neighbour search within a task."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

_BLOCK_POINTS = 192
_ROUNDING_TOLERANCE = 1 + 1e-9
_NO_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Cells:
    """A k-d tree node: a numbered leaf cell, or two children split at ``limit`` on ``axis``."""

    number: int | None = None
    axis: int = 0
    limit: float = 0.0
    halves: tuple["Cells", ...] = ()

    @classmethod
    def fit(cls, points: np.ndarray, leaf_size: int) -> "Cells":
        """Split on the widest axis until cells have at most ``leaf_size`` points or no spread."""
        cell_ids = count()

        def build_node(subset: np.ndarray) -> "Cells":
            if len(subset) <= leaf_size or not np.ptp(subset, axis=0).any():
                return cls(next(cell_ids))
            quartile_indices = np.linspace(0, len(subset) - 1, 5).astype(int)
            minimum, q1, median, q3, maximum = np.sort(subset, axis=0)[quartile_indices]
            # Choose the axis by interquartile range, so that a few outliers cannot dominate.
            axis = int(np.lexsort([maximum - minimum, q3 - q1])[-1])
            values = subset[:, axis]
            limit = min(median[axis], values[values < maximum[axis]].max())
            children = build_node(subset[values <= limit]), build_node(
                subset[values > limit]
            )
            return cls(None, axis, limit, children)

        return build_node(points)

    @property
    def size(self) -> int:
        """The number of cells."""
        return sum(child.size for child in self.halves) or 1

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the cell that contains each point."""
        cell_ids = np.full(len(points), self.number or 0, dtype=np.int32)
        if self.halves and len(points):
            is_left = points[:, self.axis] <= self.limit
            for child, mask in zip(self.halves, (is_left, ~is_left), strict=True):
                cell_ids[mask] = child.homes(points[mask])
        return cell_ids

    def within_reach(
        self, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (cell id, point indices, distances to the cell) for cells in the search radii."""
        stack = [(self, np.arange(len(points)), np.zeros_like(points))]
        while stack:
            node, indices, gaps = stack.pop()
            if not node.halves:
                yield node.number, indices, _distance_lower_bound(gaps)
                continue
            signed_gap = points[indices, node.axis] - node.limit
            for child, gap in zip(node.halves, (signed_gap, -signed_gap), strict=True):
                child_gaps = gaps.copy()
                child_gaps[:, node.axis] = np.maximum(gaps[:, node.axis], gap)
                in_radius = _distance_lower_bound(child_gaps) <= radii[indices]
                if in_radius.any():
                    stack.append((child, indices[in_radius], child_gaps[in_radius]))


@dataclass(frozen=True)
class Points:
    """A batch of coordinate vectors and their ids."""

    ids: np.ndarray
    vectors: np.ndarray

    def __getitem__(self, indices: np.ndarray) -> "Points":
        return Points(self.ids[indices], self.vectors[indices])


def find_nearest(
    queries: Points, candidates: Points, k: int, radii: np.ndarray | float = np.inf
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and distances of each query's ``k`` nearest candidates within its radius.

    Ties are broken by the smaller id, self-matches are excluded, and missing neighbours have an
    infinite distance. Candidates are partitioned into small blocks, and each query prunes the
    blocks that are farther away than its current k-th nearest neighbour.
    """
    best_ids = np.full((len(queries.ids), k), _NO_ID)
    best_dists = np.broadcast_to(np.reshape(radii, (-1, 1)), best_ids.shape).copy()
    if not len(queries.ids):
        return best_ids, best_dists
    candidates = candidates[np.argsort(candidates.ids)]
    tree = Cells.fit(candidates.vectors, _BLOCK_POINTS)
    blocks = {
        cell_id: candidates[indices]
        for cell_id, indices in _group_by_cell(tree.homes(candidates.vectors))
    }

    def search_block(block: Points, query_indices: np.ndarray) -> None:
        vectors = queries.vectors[query_indices]
        gaps = vectors - vectors.clip(
            block.vectors.min(axis=0), block.vectors.max(axis=0)
        )
        query_indices = query_indices[
            _distance_lower_bound(gaps) <= best_dists[query_indices, -1]
        ]
        for start in range(0, len(query_indices), _BLOCK_POINTS):
            batch = query_indices[start : start + _BLOCK_POINTS]
            new_ids, new_dists = _nearest_in_block(queries[batch], block, k)
            ids = np.hstack([best_ids[batch], new_ids])
            dists = np.hstack([best_dists[batch], new_dists])
            top_k = np.lexsort([ids, dists])[:, :k]
            best_ids[batch] = np.take_along_axis(ids, top_k, axis=1)
            best_dists[batch] = np.take_along_axis(dists, top_k, axis=1)

    query_cells = tree.homes(queries.vectors)
    for cell_id, query_indices in _group_by_cell(query_cells):
        search_block(blocks[cell_id], query_indices)
    for cell_id, query_indices, _ in tree.within_reach(
        queries.vectors, best_dists[:, -1]
    ):
        search_block(
            blocks[cell_id], query_indices[query_cells[query_indices] != cell_id]
        )
    return best_ids, np.where(best_ids == _NO_ID, np.inf, best_dists)


def _nearest_in_block(
    queries: Points, block: Points, k: int
) -> tuple[np.ndarray, np.ndarray]:
    squared_dists = np.zeros((len(queries.ids), len(block.ids)))
    for query_coords, block_coords in zip(
        queries.vectors.T.copy(), block.vectors.T.copy(), strict=True
    ):
        squared_dists += np.subtract.outer(query_coords, block_coords) ** 2
    dists = np.where(queries.ids[:, None] == block.ids, np.inf, np.sqrt(squared_dists))
    query_indices = np.arange(len(dists))
    neighbor_ids = []
    neighbor_dists = []
    for _ in range(k):
        closest = dists.argmin(axis=1)
        neighbor_ids.append(block.ids[closest])
        neighbor_dists.append(dists[query_indices, closest])
        dists[query_indices, closest] = np.inf
    return np.column_stack(neighbor_ids), np.column_stack(neighbor_dists)


def _distance_lower_bound(gaps: np.ndarray) -> np.ndarray:
    """Return each row's Euclidean norm, slightly reduced to keep pruning safe despite rounding."""
    return np.sqrt(np.einsum("ij,ij->i", gaps, gaps)) / _ROUNDING_TOLERANCE


def _group_by_cell(cell_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(cell_ids, kind="stable")
    cells, starts = np.unique(cell_ids[order], return_index=True)
    return zip(cells.tolist(), np.split(order, starts)[1:], strict=True)
