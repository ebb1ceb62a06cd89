"""Per-task k-nearest-neighbour search over a bounded block of points."""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from samplekin.operators.neighbors.geometry import (
    cells_within_radius,
    nearest_pivot,
    fit_pivots,
    eligible_home_cells,
)
from samplekin.operators.neighbors.screen import CandidateFilter
from samplekin.vectors import enable_memory_reuse, to_list_array, to_matrix

# Sized to fit the CPU cache and to keep each result batch within a few megabytes.
_QUERIES_PER_TILE = 128
_DISTANCE_BATCH_SIZE = 2048
_NEIGHBORS_PER_BATCH = 50_000
_QUERIES_PER_BATCH = 512
_FINE_CELL_SIZE = 1024
_SAMPLES_PER_CELL = 64

# Parallel arrays of query indices, point indices and distances.
NeighborMatches = tuple[np.ndarray, np.ndarray, np.ndarray]


def rounding_margin(decimals: int | None) -> float:
    """Return the maximum difference between two distances that are equal when rounded to ``decimals``."""
    return 0.0 if decimals is None else 10.0**-decimals


class Block:
    """An in-memory k-NN index over rows with an ``embedding``. Ties are broken by row order.

    With ``decimals``, distances are rounded before selecting the top k. With ``pivots``, a query
    probes only the cells within its ``reach``, as ``CellSearch`` does across tasks.
    """

    def __init__(
        self,
        corpus: pa.Table,
        k: int,
        passthrough_cols: Sequence[str],
        decimals: int | None = None,
        pivots: np.ndarray | None = None,
        reach: float = 1.0,
    ) -> None:
        self._k = k
        self._decimals = decimals
        self._reach = reach
        self._carried = {
            name: corpus[name].combine_chunks() for name in passthrough_cols
        }
        self._points = to_matrix(corpus["embedding"], dtype=None)
        pivots = self._points[:1].astype(np.float64) if pivots is None else pivots
        cells = nearest_pivot(self._points, pivots)
        nonempty_cells, self._sizes = np.unique(cells, return_counts=True)
        self._pivots = pivots[nonempty_cells]
        self._members = [np.flatnonzero(cells == cell) for cell in nonempty_cells]
        self._screens = [
            CandidateFilter(self._points[idx], k, rounding_margin(decimals))
            for idx in self._members
        ]

    @classmethod
    def subdivided(
        cls,
        corpus: pa.Table,
        k: int,
        passthrough_cols: Sequence[str],
        decimals: int | None,
        reach: float,
    ) -> "Block":
        """Build a block with a fixed target cell size, fitting pivots on evenly spaced ``corpus`` rows."""
        num_cells = len(corpus) // max(4 * k, _FINE_CELL_SIZE)
        if num_cells < 2:
            return cls(corpus, k, passthrough_cols, decimals)
        sample = corpus["embedding"].take(
            np.arange(0, len(corpus), len(corpus) // (_SAMPLES_PER_CELL * num_cells))
        )
        return cls(
            corpus,
            k,
            passthrough_cols,
            decimals,
            fit_pivots(to_matrix(sample), num_cells),
            reach,
        )

    def search(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add ``neighbors`` to query rows. An optional ``_radius`` column limits the search distance."""
        enable_memory_reuse()
        for batch in batches:
            for chunk in self._chunks(batch):
                radius = (
                    chunk["_radius"]
                    if "_radius" in chunk.schema.names
                    else np.full(len(chunk), np.inf)
                )
                neighbors = self._neighbors(
                    to_matrix(chunk["embedding"]), np.array(radius)
                )
                yield chunk.append_column("neighbors", neighbors)

    def _chunks(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Chunk queries by cell, since a cell's queries scan similar points. Hot cells get their own chunks."""
        if not len(batch):
            return
        chunk_size = min(math.ceil(_NEIGHBORS_PER_BATCH / self._k), _QUERIES_PER_BATCH)
        cells = nearest_pivot(to_matrix(batch["embedding"]), self._pivots)
        order = np.argsort(cells, kind="stable")
        groups = np.where(np.bincount(cells)[cells] >= _QUERIES_PER_TILE, cells, -1)[
            order
        ]
        for query_idx in (order[groups == group] for group in np.unique(groups)):
            yield from map(
                batch.take,
                np.array_split(query_idx, math.ceil(len(query_idx) / chunk_size)),
            )

    def _neighbors(self, queries: np.ndarray, radius: np.ndarray) -> pa.ListArray:
        empty_matches = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
        query_idx, point_idx, distances = map(
            np.concatenate, zip(empty_matches, *self._finds(queries, radius))
        )
        in_radius = distances <= radius[query_idx] + rounding_margin(self._decimals)
        query_idx, point_idx, distances = (
            query_idx[in_radius],
            point_idx[in_radius],
            distances[in_radius],
        )
        distances = (
            distances if self._decimals is None else distances.round(self._decimals)
        )
        counts = np.bincount(query_idx, minlength=len(queries))
        ranks = np.arange(len(query_idx)) - np.repeat(counts.cumsum() - counts, counts)
        # Complex numbers sort by real then imaginary part, ordering by distance and point index in one pass.
        top_k = np.lexsort((distances + 1j * point_idx, query_idx.astype(np.int16)))[
            ranks < self._k
        ]
        passthrough = (
            column.take(point_idx[top_k]) for column in self._carried.values()
        )
        neighbors = pa.StructArray.from_arrays(
            [distances[top_k], *passthrough], ["distance", *self._carried]
        )
        return to_list_array(neighbors, np.minimum(counts, self._k))

    def _finds(
        self, queries: np.ndarray, radius: np.ndarray
    ) -> Iterator[NeighborMatches]:
        """Yield candidate matches, probing the queries' home cells and then the other cells, nearest first.

        ``radius`` is tightened in place to the k-th smallest distance found so far.
        """
        if not len(self._points):
            return
        best_distances = np.full(
            (len(queries), min(self._k, len(self._points) + 1)), np.inf
        )
        eligible_cells = eligible_home_cells(self._sizes, self._k)
        home_cells = eligible_cells[
            nearest_pivot(queries, self._pivots[eligible_cells])
        ]
        for home_cell in np.unique(home_cells):
            yield from self._visit(
                home_cell,
                np.flatnonzero(home_cells == home_cell),
                queries,
                radius,
                best_distances,
            )
        if len(self._pivots) > 1:
            probe_radius = self._reach * radius + rounding_margin(self._decimals)
            cells, counts = cells_within_radius(queries, probe_radius, self._pivots)
            query_idx = np.repeat(np.arange(len(queries)), counts)
            is_other_cell = cells != home_cells[query_idx]
            for cell in np.argsort(
                np.linalg.norm(self._pivots - queries.mean(axis=0), axis=1)
            ):
                if len(cell_query_idx := query_idx[is_other_cell & (cells == cell)]):
                    yield from self._visit(
                        cell, cell_query_idx, queries, radius, best_distances
                    )

    def _visit(
        self,
        cell: int,
        cell_query_idx: np.ndarray,
        queries: np.ndarray,
        radius: np.ndarray,
        best_distances: np.ndarray,
    ) -> Iterator[NeighborMatches]:
        prefilter = self._screens[cell]
        for idx, in_range in prefilter.within_reach(
            queries[cell_query_idx], radius[cell_query_idx], _QUERIES_PER_TILE
        ):
            tile = cell_query_idx[idx]
            candidates = prefilter.candidates(queries[tile], radius[tile], in_range)
            query_idx = tile[candidates.queries]
            point_idx = self._members[cell][candidates.points]
            distances = self._distances(queries, query_idx, point_idx)
            best_distances[tile] = _merge_smallest_distances(
                best_distances[tile], candidates.queries, distances
            )
            radius[tile] = np.minimum(candidates.radius, best_distances[tile, -1])
            yield query_idx, point_idx, distances

    def _distances(
        self, queries: np.ndarray, query_idx: np.ndarray, point_idx: np.ndarray
    ) -> np.ndarray:
        distances = np.empty(len(query_idx))
        for start in range(0, len(query_idx), _DISTANCE_BATCH_SIZE):
            pairs = slice(start, start + _DISTANCE_BATCH_SIZE)
            diffs = queries.take(query_idx[pairs], axis=0) - self._points.take(
                point_idx[pairs], axis=0
            )
            # Sum one dimension at a time so a pair's distance is bitwise identical across tasks.
            distances[pairs] = np.sqrt(sum((diffs * diffs).T))
        return distances


def _merge_smallest_distances(
    best_distances: np.ndarray, query_idx: np.ndarray, distances: np.ndarray
) -> np.ndarray:
    """Merge in new distances, keeping the ``best_distances.shape[1]`` smallest per row, with the largest last."""
    order = np.argsort(query_idx.astype(np.int16), kind="stable")
    counts = np.bincount(query_idx, minlength=len(best_distances))
    padded = np.full((len(best_distances), counts.max()), np.inf)
    padded[np.arange(counts.max()) < counts[:, None]] = distances[order]
    return np.partition(
        np.hstack([best_distances, padded]), best_distances.shape[1] - 1
    )[:, : best_distances.shape[1]]
