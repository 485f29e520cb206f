"""Exact top-k inner product search using a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

Vectors are mapped to a unit sphere with one extra dimension, where a larger inner product means a
smaller distance (Bachrach et al., 2014). Queries and data are then assigned to the cell of their
nearest pivot. Per-cell data statistics bound the search radius around each pivot, and a data row
is replicated only to the groups containing a cell whose search radius covers it.

Pruning effectiveness depends on the data. Uniformly distributed high-dimensional vectors fall
within every cell's search radius, and the join then costs as much as a blocked brute-force search.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctlens.functions.expressions import exprs
from acctlens.llm.columns import column
from acctlens.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from acctlens.llm.workers import share
from acctlens.plans.ordering import top_n_per_group
from acctlens.plans.scratch import materialize, materialize_measured

_RESULT = ("query_id", "rank", "vec_id", "score")
_MAX_PIVOTS = 2048
_MAX_VALUES_PER_SLICE = 2**21
# Well above the rounding error of a distance, so bounds never prune a true neighbour.
_TOLERANCE = 1e-6
_LONG = np.iinfo(np.int64)


def quantise(vector: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null, NaN or infinite."""
    doubles = vector.cast("array<double>")
    is_finite = F.forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(is_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def _matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    rows = Ragged.from_arrow(vectors)
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < rows.lengths[:, None]] = rows.values
    return matrix


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


@dataclass(frozen=True)
class _VoronoiCells:
    """Voronoi pivots on the unit sphere. ``longest`` is the maximum L2 norm of the data vectors."""

    width: int
    longest: float
    pivots: np.ndarray | None = None

    def lifted(self, data: pa.Array) -> np.ndarray:
        scaled = _matrix(data, self.width) / self.longest
        return np.column_stack([scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(1), 0))])

    def from_data(self, data: pa.Array) -> np.ndarray:
        return _distances(self.lifted(data), self.pivots)

    def from_queries(self, queries: pa.Array) -> np.ndarray:
        padded = _matrix(queries, self.width + 1).astype(float)
        return _distances(
            padded / np.maximum(np.linalg.norm(padded, axis=1), 1)[:, None], self.pivots
        )


@dataclass(frozen=True)
class _PartitionPlan:
    """Assigns query and data rows to ``(group, block)`` partitions.

    Queries are ordered by cell and split into groups, so a skewed cell spans several groups.
    Each group's data is split into ``blocks``.
    """

    cells: _VoronoiCells
    reach: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    group_size: int
    groups_of_cell: Ragged
    blocks: np.ndarray

    def of_queries(self, rows: pa.RecordBatch) -> tuple:
        cell_ids = rows["cell"].to_numpy()
        positions = (
            self.starts[cell_ids] + rows["draw"].to_numpy() % self.counts[cell_ids]
        )
        groups = positions // self.group_size
        num_replicas = self.blocks[groups]
        row_indices = np.repeat(np.arange(len(rows)), num_replicas)
        return (
            groups[row_indices],
            concat_ranges(0 * num_replicas, num_replicas),
            *rows.take(row_indices).columns[:2],
        )

    def of_data(self, rows: pa.RecordBatch) -> tuple:
        matched_rows, cell_ids = np.nonzero(
            self.cells.from_data(rows["vector"]) <= self.reach
        )
        target_groups = self.groups_of_cell.take(cell_ids)
        pairs = np.unique(
            np.repeat(matched_rows, target_groups.lengths) * len(self.blocks)
            + target_groups.values
        )
        row_indices, groups = np.divmod(pairs, len(self.blocks))
        blocks = rows["draw"].to_numpy()[row_indices] % self.blocks[groups]
        return groups, blocks, *rows.take(row_indices).columns[:2]


def _map_in_slices(
    rows: DataFrame, func: Callable, schema: str, values_per_row: int
) -> DataFrame:
    """Apply ``func`` to Arrow batch slices, sized using ``values_per_row`` to bound memory use."""
    shared_func = share(rows.sparkSession, func)
    slice_size = max(1, _MAX_VALUES_PER_SLICE // values_per_row)
    column_names = [field.split()[0] for field in schema.split(", ")]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), slice_size):
                yield pa.record_batch(
                    list(shared_func.value(batch.slice(start, slice_size))),
                    column_names,
                )

    return rows.mapInArrow(map_batches, schema)


def _prepare_points(
    rows: DataFrame, id_col: str, vector_col: str
) -> tuple[DataFrame, int, int, float]:
    """Drop invalid rows, deduplicate by id and materialise ``(id, vector, draw)``.

    Returns the DataFrame, its row count, the maximum dimension and the maximum L2 norm.
    ``draw`` is a hash of the id, used for sampling and partitioning.
    """
    vector = column(vector_col).cast("array<bigint>")
    valid_rows = rows.select(
        column(id_col).cast("bigint").alias("id"), vector.alias("vector")
    ).where("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return materialize_measured(
        valid_rows.groupBy("id").agg(
            *exprs("min(vector) AS vector", "xxhash64(id) AS draw")
        ),
        "count(*)",
        "max(size(vector))",
        "sqrt(max(aggregate(vector, 0D, (total, x) -> total + pow(x, 2))))",
    )


def _nearest_pivot(cells: _VoronoiCells, rows: pa.RecordBatch) -> tuple:
    distances = cells.from_data(rows["vector"])
    return distances.argmin(1), distances.min(1)


def _compute_cell_stats(
    data: DataFrame, cells: _VoronoiCells, depth: int
) -> tuple[np.ndarray, ...]:
    """Return each cell's row count, radius and ``depth`` smallest distances to its pivot."""
    schema = "cell bigint, distance double"
    assignments = materialize(
        _map_in_slices(data, partial(_nearest_pivot, cells), schema, len(cells.pivots))
    )
    sizes, radii = np.zeros((2, len(cells.pivots)))
    for cell, size, radius in (
        assignments.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        sizes[cell], radii[cell] = size, radius
    nearest_distances = np.full((len(cells.pivots), depth), np.inf)
    for cell, distance, rank in top_n_per_group(
        assignments, ["cell"], ["distance"], depth
    ).collect():
        nearest_distances[cell, rank - 1] = distance
    return sizes, radii, nearest_distances


def _compute_query_bounds(
    cells: _VoronoiCells, innermost: np.ndarray, rows: pa.RecordBatch
) -> tuple:
    """Append each query's nearest cell and the search radius it needs around that cell's pivot.

    ``innermost`` holds each cell's smallest pivot-to-data distances. Adding the query-to-pivot
    distances gives an upper bound on the kNN distance by the triangle inequality.
    """
    distances = cells.from_queries(rows["vector"])
    depth = innermost.shape[1]
    candidate_cells = np.argsort(distances + innermost[:, 0], axis=1)[:, :depth]
    upper_bounds = (
        np.take_along_axis(distances, candidate_cells, 1)[:, :, None]
        + innermost[candidate_cells]
    )
    knn_bound = np.sort(upper_bounds.reshape(len(rows), -1), axis=1)[:, depth - 1]
    return *rows.columns, distances.argmin(1), distances.min(1) + knn_bound + _TOLERANCE


def _order_cells_by_proximity(pivot_distances: np.ndarray) -> list[int]:
    """Order cells greedily, following each with its nearest unvisited neighbour."""
    order = [0]
    visited = np.zeros(len(pivot_distances), bool)
    while len(order) < len(pivot_distances):
        visited[order[-1]] = True
        order.append(
            int(np.where(visited, np.inf, pivot_distances[order[-1]]).argmin())
        )
    return order


def _plan_partitions(
    assigned_queries: DataFrame,
    cells: _VoronoiCells,
    cell_stats: tuple,
    group_size: int,
    block_size: int,
) -> _PartitionPlan:
    counts = np.zeros(len(cells.pivots), np.int64)
    search_radii = np.full(len(cells.pivots), -np.inf)
    for cell, count, max_radius in (
        assigned_queries.groupBy("cell").agg(F.count("*"), F.max("reach")).collect()
    ):
        counts[cell], search_radii[cell] = count, max_radius
    pivot_distances = _distances(cells.pivots, cells.pivots)
    order = _order_cells_by_proximity(pivot_distances)
    starts = np.empty_like(counts)
    starts[order] = lengths_to_offsets(counts[order])[:-1]
    first_group = starts // group_size
    group_counts = np.where(
        counts > 0, (starts + counts - 1) // group_size - first_group + 1, 0
    )
    groups_by_cell = Ragged(
        concat_ranges(first_group, group_counts), lengths_to_offsets(group_counts)
    )

    sizes, cell_radii, _ = cell_stats
    overlaps = pivot_distances - cell_radii <= search_radii[:, None]
    member_cells = groups_by_cell.owners[np.argsort(groups_by_cell.values)]
    cells_by_group = Ragged(
        member_cells, lengths_to_offsets(np.bincount(groups_by_cell.values))
    )
    max_rows = np.array(
        [sizes[overlaps[cell_ids].any(0)].sum() for cell_ids in cells_by_group]
    )
    block_counts = np.maximum(np.ceil(max_rows / block_size), 1).astype(np.int64)
    return _PartitionPlan(
        cells, search_radii, starts, counts, group_size, groups_by_cell, block_counts
    )


def _compute_exact_scores(
    queries: np.ndarray, data: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield all inner products in batches of queries, using doubles only when they are exact."""
    max_abs = [
        np.abs(matrix.astype(float)).max(initial=0) for matrix in (queries, data)
    ]
    score_bound = max_abs[0] * max_abs[1] * data.shape[1]
    dtype = (
        float if score_bound < 2**52 else np.int64 if score_bound < 2**62 else object
    )
    data_t = data.astype(dtype).T
    batch_size = max(1, _MAX_VALUES_PER_SLICE // len(data))
    for start in range(0, len(queries), batch_size):
        scores = queries[start : start + batch_size].astype(dtype) @ data_t
        yield (
            scores.clip(-_LONG.max, _LONG.max) if dtype is object else scores
        ).astype(np.int64)


def _top_k_in_block(
    queries: pa.Table, data: pa.Table, k: int, dim: int, exclude_self: bool
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(data):
        data = data.sort_by("id")
        query_ids = queries["id"].to_numpy()
        data_ids = data["id"].to_numpy()
        matrices = (
            _matrix(table["vector"].combine_chunks(), dim) for table in (queries, data)
        )
        for scores in _compute_exact_scores(*matrices):
            batch_ids, query_ids = np.split(query_ids, [len(scores)])
            if exclude_self:
                scores[batch_ids[:, None] == data_ids] = _LONG.min
            for _ in range(min(k, len(data))):
                # argmax returns the first maximum, so ties go to the smallest id.
                best = np.arange(len(batch_ids)), scores.argmax(1)
                matches = np.array([batch_ids, data_ids[best[1]], scores[best]])
                results.append(matches[:, scores[best] > _LONG.min])
                scores[best] = _LONG.min
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _route(
    queries: DataFrame,
    data: DataFrame,
    cells: _VoronoiCells,
    depth: int,
    group_size: int,
    block_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Replicate query and data rows, tagging each replica with its ``(group, block)`` key."""
    cell_stats = _compute_cell_stats(data, cells, depth)
    schema = "id bigint, vector array<bigint>, draw bigint, cell bigint, reach double"
    compute_bounds = partial(_compute_query_bounds, cells, cell_stats[2])
    assigned_queries = materialize(
        _map_in_slices(queries, compute_bounds, schema, len(cells.pivots) + depth**2)
    )
    plan = _plan_partitions(assigned_queries, cells, cell_stats, group_size, block_size)

    def replicate(rows: DataFrame, func: Callable, max_replicas: int) -> DataFrame:
        schema = "group bigint, block bigint, id bigint, vector array<bigint>"
        return _map_in_slices(
            rows, func, schema, len(cells.pivots) + max_replicas * cells.width
        )

    routed_queries = replicate(
        assigned_queries, plan.of_queries, int(plan.blocks.max())
    )
    return routed_queries, replicate(data, plan.of_data, len(plan.blocks))


def _choose_rows_per_task(rows: int, min_rows: int, max_rows: int) -> int:
    """Choose a task size. Larger tasks replicate the other side less but reduce parallelism."""
    return min(max(32 * isqrt(rows), min_rows), max_rows)


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    exclude_self: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_size: int | None = None,
    block_size: int | None = None,
) -> DataFrame:
    """Return up to ``k`` top-scoring data rows per query as ``(query_id, rank, vec_id, score)``.

    Ids and vectors are integers (see ``quantise``), so scores are exact, except that they saturate
    on 64-bit overflow. Ties go to the smaller id. With ``exclude_self``, a query does not match the
    data row with the same id. Each task scores about ``group_size`` queries against ``block_size``
    rows; by default, both scale with the input size up to a fixed limit.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Short vectors are zero-padded. Other columns are ignored,
    and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, query_count, query_dim, _ = _prepare_points(queries, id_col, vector_col)
    data, data_count, data_dim, max_norm = _prepare_points(data, id_col, vector_col)
    if not (query_count and data_count):
        return data.limit(0).selectExpr("id", "0", "id", "id").toDF(*_RESULT)

    dim = max(query_dim, data_dim)
    sphere = _VoronoiCells(dim, max(max_norm, 1))
    sample = data.orderBy("draw").limit(min(isqrt(data_count), _MAX_PIVOTS)).toArrow()
    pivots = np.unique(sphere.lifted(sample["vector"].combine_chunks()), axis=0)
    cells = _VoronoiCells(dim, sphere.longest, pivots)
    group_size = group_size or _choose_rows_per_task(query_count, 2**10, 2**14)
    block_size = block_size or _choose_rows_per_task(data_count, 2**13, 2**15)
    routed_queries, routed_data = _route(
        queries, data, cells, k + exclude_self, group_size, block_size
    )

    def search_block(query_group: pa.Table, data_block: pa.Table) -> pa.Table:
        return _top_k_in_block(query_group, data_block, k, dim, exclude_self)

    local_top_k = (
        routed_queries.groupBy("group", "block")
        .cogroup(routed_data.groupBy("group", "block"))
        .applyInArrow(search_block, "query_id bigint, vec_id bigint, score bigint")
    )
    global_top_k = top_n_per_group(
        local_top_k, ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return global_top_k.withColumnRenamed("place", "rank").select(*_RESULT)
