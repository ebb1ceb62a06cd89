"""Candidate filtering: prune points that cannot be among a query's k nearest neighbours.

A matrix product computes all squared distances quickly, but with rounding error. That error has a known
bound, and every point that could be a neighbour within the bound is kept.

In a dense cluster, a query's search radius overlaps almost every cell, but only on its near side. The
distance between two points is at least the distance between their projections onto any line, so the
far side is pruned before computing the product.
"""

import math
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np

# Small enough to fit in the CPU cache together with one tile of queries.
_POINTS_PER_TILE = 1040
# Above this magnitude, squared norms may overflow single precision.
_SINGLE_PRECISION_RANGE = 1e15
# Well above the rounding error of a projection, relative to the coordinates involved.
_TOLERANCE = 1e-10


class Candidates(NamedTuple):
    """Candidate (query, point) row index pairs, with an upper bound on neighbour distance per query."""

    queries: np.ndarray
    points: np.ndarray
    radius: np.ndarray


class CandidateFilter:
    """Selects candidate neighbours, including points up to ``margin`` farther than the k-th nearest."""

    def __init__(self, points: np.ndarray, k: int, margin: float) -> None:
        self._points = points
        self._k = k
        self._margin = margin
        self._magnitude = _magnitude(points)

    def within_reach(
        self, queries: np.ndarray, radius: np.ndarray, tile_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Tile queries by projection bound, yielding each tile's query indices and unpruned point indices.

        Projections are onto the line from the query centroid to the point centroid.
        """
        direction = self._centre - queries.mean(axis=0)
        direction /= max(np.abs(direction).max(), np.finfo(float).tiny)
        direction /= max(np.linalg.norm(direction), 1)
        projections = self._points @ direction
        tolerance = (
            _TOLERANCE * (radius + self._magnitude + _magnitude(queries)) + self._margin
        )
        projection_bounds = queries @ direction + radius + tolerance
        for tile in np.array_split(
            np.argsort(projection_bounds), math.ceil(len(queries) / tile_size)
        ):
            if len(
                point_indices := np.flatnonzero(
                    projections <= projection_bounds[tile[-1]]
                )
            ):
                yield tile, point_indices

    def candidates(
        self, queries: np.ndarray, radius: np.ndarray, point_indices: np.ndarray
    ) -> Candidates:
        """Select candidates from the points at ``point_indices``.

        Uses single precision, unless it could overflow or cannot separate densely clustered points.
        """
        if max(self._magnitude, _magnitude(queries)) < _SINGLE_PRECISION_RANGE:
            coarse_candidates = self._coarse.candidates(queries, radius, point_indices)
            if len(coarse_candidates.points) <= len(queries) * (
                2 * self._k + len(self._points) // 64
            ):
                return coarse_candidates
        return self._fine.candidates(queries, radius, point_indices)

    @cached_property
    def _centre(self) -> np.ndarray:
        return self._points.mean(axis=0, dtype=np.float64)

    @cached_property
    def _coarse(self) -> "_Floors":
        return _Floors(self._points, self._k, self._margin, np.float32)

    @cached_property
    def _fine(self) -> "_Floors":
        return _Floors(self._points, self._k, self._margin, np.float64)


class _Floors:
    """Computes lower bounds on the squared distances |q|^2 - 2 dot(q, p) + |p|^2, one tile at a time.

    Both squared norms are reduced by the worst-case rounding error, so no bound exceeds the true value.
    Coordinates are taken relative to the points' centre, which keeps that error small.
    """

    def __init__(self, points: np.ndarray, k: int, margin: float, dtype: type) -> None:
        self._k = k
        self._margin = margin
        self._dtype = dtype
        self._error = (points.shape[1] + 8) * float(np.finfo(dtype).eps)
        self._centre = np.median(points[:_POINTS_PER_TILE], axis=0).astype(np.float64)
        centred = points - self._centre
        # An extra sentinel point with infinite norm pads the last tile.
        self._terms = np.zeros((len(points) + 1, points.shape[1] + 2), dtype)
        self._terms[:-1, :-2], self._terms[:-1, -2] = -2 * centred, 1
        self._terms[:, -1] = np.append(
            (1 - self._error) * (centred * centred).sum(axis=1), np.inf
        )

    def candidates(
        self, queries: np.ndarray, radius: np.ndarray, point_indices: np.ndarray
    ) -> Candidates:
        num_tiles = math.ceil(len(point_indices) / max(_POINTS_PER_TILE, 4 * self._k))
        tile_size = 8 * math.ceil(len(point_indices) / num_tiles / 8)
        point_indices = np.append(
            point_indices, np.full(num_tiles * tile_size - len(point_indices), -1)
        )
        queries = queries - self._centre
        sq_norms = (queries * queries).sum(axis=1)
        query_terms = np.column_stack(
            [queries, (1 - self._error) * sq_norms, np.ones_like(sq_norms)]
        )
        query_terms = query_terms.astype(self._dtype)

        # Each column of ``running_min`` is the minimum over a disjoint set of points, so a row's k-th
        # smallest value bounds the search. The bound is tightened whenever too many points have passed it.
        running_min = np.full((len(queries), tile_size), np.inf, self._dtype)
        lower_bounds = np.empty_like(running_min)
        candidate_chunks = []
        threshold = self._limit(radius)
        budget = 2 * self._k * len(queries)
        for tile in point_indices.reshape(num_tiles, tile_size):
            np.minimum(
                running_min,
                np.matmul(
                    query_terms, self._terms.take(tile, axis=0).T, out=lower_bounds
                ),
                out=running_min,
            )
            in_range = lower_bounds <= threshold[:, None]
            if (budget := budget - np.count_nonzero(in_range)) < 0:
                radius = self._tightened(radius, running_min, sq_norms)
                threshold = self._limit(radius)
                budget = 2 * self._k * len(queries)
                in_range = lower_bounds <= threshold[:, None]
            flat_indices = _sparse_flatnonzero(in_range)
            query_indices, columns = np.divmod(flat_indices, tile_size)
            candidate_chunks.append(
                (query_indices, tile.take(columns), lower_bounds.take(flat_indices))
            )

        query_indices, point_indices, lower_bounds = map(
            np.concatenate, zip(*candidate_chunks)
        )
        if np.bincount(query_indices).max(initial=0) >= self._k:
            radius = self._tightened(radius, running_min, sq_norms)
        is_candidate = lower_bounds <= self._limit(radius).take(query_indices)
        return Candidates(
            query_indices[is_candidate], point_indices[is_candidate], radius
        )

    def _tightened(
        self, radius: np.ndarray, running_min: np.ndarray, sq_norms: np.ndarray
    ) -> np.ndarray:
        if self._k > running_min.shape[1]:
            return radius
        kth_bound = (
            np.partition(running_min, self._k - 1)[:, self._k - 1]
            + 6 * self._error * sq_norms
        )
        return np.minimum(radius, np.sqrt(self._raised(np.maximum(kth_bound, 0))))

    def _limit(self, radius: np.ndarray) -> np.ndarray:
        sq_radius = self._raised((radius + self._margin) ** 2)
        return np.minimum(sq_radius, np.finfo(self._dtype).max).astype(self._dtype)

    def _raised(self, sq_distances: np.ndarray) -> np.ndarray:
        """Pad squared distances to allow for rounding error and underflow."""
        return sq_distances * (1 + 8 * self._error) + float(np.finfo(self._dtype).tiny)


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Compute ``np.flatnonzero`` several times faster on a sparse mask by testing eight flags at once."""
    words = mask.reshape(-1).view(np.uint64)
    word_indices = np.flatnonzero(words != 0)
    flag_indices = np.flatnonzero(words.take(word_indices).view(bool))
    return word_indices.take(flag_indices >> 3) * 8 + (flag_indices & 7)


def _magnitude(values: np.ndarray) -> float:
    max_abs = float(np.maximum(values.max(), -values.min()))
    if not math.isfinite(max_abs * max_abs):
        raise ValueError("embeddings and their squares must be finite")
    return max_abs
