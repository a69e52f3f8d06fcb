"""K-nearest-neighbour search as a spatial self-join that avoids comparing all pairs.

1. Rows with identical vectors are capped at the k + 1 that can be another row's neighbour.
2. A bounded sample partitions the space into cells of similar size, and each cell is searched
   independently. A row's local k-th distance is an upper bound on its true neighbour distances.
3. Each row probes only the other cells within that bound, and the top k results are kept.
"""

from collections.abc import Sequence
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, expr, row_number

from tillguard import settings
from tillguard.errors import TooFewRowsError
from tillguard.operators.cells import Cells, Points, find_nearest
from tillguard.operators.joins import salted_join
from tillguard.operators.slicing import Slicing
from tillguard.storage.scratch import materialize

_MIN_CELL_POINTS = 128
_MAX_CELLS = 32_768
_SAMPLES_PER_CELL = 32

_NEIGHBORS_FIELD = "finds array<struct<distance: double, neighbor_id: bigint>>"


def nearest_neighbors(
    df: DataFrame,
    columns: Sequence[str],
    k: int,
    *,
    row_id: str = "transaction_id",
    allowed_misses: float = 0.0,
) -> DataFrame:
    """Return ``k`` rows per input row: ``neighbor_rank``, ``neighbor_id``, Euclidean ``distance``.

    Ties are broken by the smaller id. The result is exact by default. With ``allowed_misses`` above
    0, probes of other cells are skipped while still guaranteeing that at most this fraction of all
    returned pairs is farther apart than the row's true k-th neighbour distance.
    """
    if k < 1:
        raise ValueError(f"At least one neighbour must be asked for, not {k}.")
    vector_expr = f"array({', '.join(f'double({name})' for name in columns)})"
    points = df.selectExpr(f"{row_id} AS id", f"{vector_expr} AS vector")
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    # Spark applies this limit in every task before the shuffle.
    candidates = materialize(
        points.withColumn("copy", duplicate_rank).filter(f"copy <= {k + 1}")
    )
    num_points, max_copies = candidates.selectExpr("count(*)", "max(copy)").first()
    if num_points <= k:
        raise TooFewRowsError(
            f"Finding {k} neighbours takes at least {k + 1} rows; got {num_points}."
        )

    neighbors = _search(candidates.drop("copy"), num_points, k, allowed_misses)
    if max_copies > k:
        neighbors = neighbors.union(_neighbors_for_duplicates(points, candidates, k))
    return neighbors.selectExpr(
        f"id AS {row_id}", "neighbor_rank", "find.neighbor_id", "find.distance"
    )


def _search(
    points: DataFrame, num_points: int, k: int, allowed_misses: float
) -> DataFrame:
    cells = _plan_cells(points, num_points)
    # The search is CPU-heavy per byte, so fix the partition count to stop Spark from coalescing.
    num_partitions = min(cells.size, settings.shuffle_partitions(points.sparkSession))

    @arrow_udf("int")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(cells.homes(_to_matrix(vectors)))

    def search_cell(cell_rows: pa.Table) -> pa.Table:
        return _search_own_cell(cell_rows, cells, k, allowed_misses)

    schema = f"id bigint, vector array<double>, cell int, {_NEIGHBORS_FIELD}, visits array<int>"
    local_results = materialize(
        points.withColumn("cell", assign_cell("vector"))
        .repartition(num_partitions, "cell")
        .groupBy("cell")
        .applyInArrow(search_cell, schema)
    )
    merged = (
        local_results.filter("size(visits) > 0")
        .select("id", "finds")
        .union(_search_other_cells(local_results, k, num_partitions))
        .selectExpr("id", "explode(finds) AS find")
        .withColumn(
            "neighbor_rank", row_number().over(Window.partitionBy("id").orderBy("find"))
        )
        .filter(f"neighbor_rank <= {k}")
    )
    return _explode_with_rank(local_results.filter("size(visits) = 0")).union(merged)


def _plan_cells(points: DataFrame, num_points: int) -> Cells:
    """Fit cells to a sample whose size is bounded by ``_MAX_CELLS`` regardless of the input size.

    Both cell size and cell count scale with the data, and the result depends only on the data.
    """
    points_per_cell = max(
        8 * isqrt(num_points), _MIN_CELL_POINTS, ceil(num_points / _MAX_CELLS)
    )
    stride = points_per_cell // _SAMPLES_PER_CELL
    sample = points.filter(f"xxhash64(id) % {stride} = 0").select("vector").toArrow()
    return Cells.fit(_to_matrix(sample["vector"].combine_chunks()), _SAMPLES_PER_CELL)


def _search_other_cells(
    local_results: DataFrame, k: int, num_partitions: int
) -> DataFrame:
    """Find neighbours in the other cells that each row probes, salting hot cells across tasks."""

    def search_cell(queries: pa.Table, cell_rows: pa.Table) -> pa.Table:
        neighbors = find_nearest(
            _to_points(queries), _to_points(cell_rows), k, np.asarray(queries["radius"])
        )
        return queries.select(["id"]).append_column(
            "finds", _to_neighbor_lists(*neighbors)
        )

    radius_expr = (
        f"coalesce(get(finds, {k - 1}).distance, double('infinity')) AS radius"
    )
    queries = local_results.selectExpr(
        "id", "vector", radius_expr, "explode(visits) AS cell"
    )
    slicing = Slicing(queries, ["cell"], ["id"])
    query_groups, candidate_groups = (
        df.repartition(num_partitions, *slicing.partition_columns).groupBy(
            *slicing.partition_columns
        )
        for df in (
            slicing.assign(queries),
            slicing.repeat(local_results.drop("finds", "visits")),
        )
    )
    return query_groups.cogroup(candidate_groups).applyInArrow(
        search_cell, f"id bigint, {_NEIGHBORS_FIELD}"
    )


def _neighbors_for_duplicates(
    points: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Return neighbours for the excluded duplicates: the first ``k`` rows with the same vector."""
    copies_expr = "sort_array(collect_list(struct(0D AS distance, id AS neighbor_id)))"
    copies_by_vector = candidates.groupBy("vector").agg(expr(f"{copies_expr} AS kept"))
    duplicates = salted_join(
        points,
        copies_by_vector.filter(f"size(kept) > {k}"),
        ["vector"],
        spread_by="id",
        how="inner",
    )
    excluded = duplicates.filter(f"id > get(kept, {k}).neighbor_id")
    return _explode_with_rank(
        excluded.selectExpr("id", f"slice(kept, 1, {k}) AS finds")
    )


def _explode_with_rank(df: DataFrame) -> DataFrame:
    exploded = df.selectExpr("id", "posexplode(finds) AS (place, find)")
    return exploded.selectExpr("id", "find", "place + 1 AS neighbor_rank")


def _search_own_cell(
    cell_rows: pa.Table, cells: Cells, k: int, allowed_misses: float
) -> pa.Table:
    """Find neighbours within one cell and list the other cells that each point must probe."""
    cell_rows = cell_rows.sort_by("id")
    points = _to_points(cell_rows)
    own_cell = cell_rows["cell"][0].as_py()
    neighbor_ids, distances = find_nearest(points, points, k)

    probes = [np.empty((2, 0), int)]
    boundary_dists = np.full(len(cell_rows), np.inf)
    for cell, query_indices, cell_dists in cells.within_reach(
        points.vectors, distances[:, -1]
    ):
        if cell != own_cell:
            boundary_dists[query_indices] = np.minimum(
                boundary_dists[query_indices], cell_dists
            )
            probes.append(np.broadcast_arrays(query_indices, cell))
    probes = np.hstack(probes)
    probes = probes[
        :,
        ~np.isin(
            probes[0], _can_skip_other_cells(distances, boundary_dists, allowed_misses)
        ),
    ]
    point_indices, target_cells = probes[
        :, np.argsort(probes[0], kind="stable")
    ].astype(np.int32)
    offsets = np.searchsorted(point_indices, np.arange(len(cell_rows) + 1)).astype(
        np.int32
    )
    return cell_rows.append_column(
        "finds", _to_neighbor_lists(neighbor_ids, distances)
    ).append_column("visits", pa.ListArray.from_arrays(offsets, target_cells))


def _can_skip_other_cells(
    distances: np.ndarray, boundary_dists: np.ndarray, allowed_misses: float
) -> np.ndarray:
    """Return the indices of as many points as can skip other cells within ``allowed_misses``.

    ``boundary_dists`` holds each point's distance to the nearest other cell. Neighbours closer than
    that are guaranteed to be correct, and the rest count as possible misses.
    """
    uncertain_counts = (distances >= boundary_dists[:, None]).sum(axis=1)
    max_misses = np.where(np.isfinite(distances[:, -1]), uncertain_counts, np.inf)
    order = np.argsort(max_misses, kind="stable")
    return order[np.cumsum(max_misses[order]) <= allowed_misses * distances.size]


def _to_points(table: pa.Table) -> Points:
    return Points(np.asarray(table["id"]), _to_matrix(table["vector"].combine_chunks()))


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    values = np.asarray(vectors.flatten())
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def _to_neighbor_lists(ids: np.ndarray, distances: np.ndarray) -> pa.ListArray:
    is_valid = np.isfinite(distances)
    offsets = np.concatenate([[0], np.cumsum(is_valid.sum(axis=1))]).astype(np.int32)
    neighbors = pa.StructArray.from_arrays(
        [distances[is_valid], ids[is_valid]], ["distance", "neighbor_id"]
    )
    return pa.ListArray.from_arrays(offsets, neighbors)
