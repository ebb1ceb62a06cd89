"""Voronoi partitioning: each point belongs to the cell of its nearest pivot."""

import math
from collections.abc import Iterator

import numpy as np

MAX_CELLS = 16_384
MAX_SAMPLE = 131_072
MAX_MEAN_CELL_SIZE = 262_144
# A query is replicated to every cell it probes, so beyond this count, prefer larger cells to more cells.
SMALL_CELL_COUNT = 24

_PAIRS_PER_TILE = 1 << 20
_POINTS_PER_TILE = 4096
# Well above the rounding error of a squared distance, relative to the squared norms involved.
_TOLERANCE = 1e-12


def cell_count(num_points: int, k: int) -> int:
    """Choose a cell count that gives cells several times k points on average.

    The count stays within ``SMALL_CELL_COUNT`` until each cell is large enough to fill a task.
    """
    cell_size = max(
        4 * k,
        min(
            max(16 * math.isqrt(num_points), num_points // SMALL_CELL_COUNT),
            MAX_MEAN_CELL_SIZE,
        ),
    )
    return min(max(1, num_points // cell_size), MAX_CELLS)


def sample_size(num_cells: int) -> int:
    """Return the number of points to sample when fitting ``num_cells`` pivots."""
    return min(128 * num_cells, MAX_SAMPLE)


def eligible_home_cells(cell_sizes: np.ndarray, k: int) -> np.ndarray:
    """Return the cells with at least k points, which give a finite radius, or else the largest cells."""
    return np.flatnonzero(cell_sizes >= min(k, cell_sizes.max()))


def fit_pivots(sample: np.ndarray, num_pivots: int, iterations: int = 8) -> np.ndarray:
    """Fit k-means centroids to the distinct points of ``sample``, which must be in random order."""
    sample = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])]
    pivots = sample[:num_pivots]
    for _ in range(iterations):
        cells = nearest_pivot(sample, pivots)
        sizes = np.bincount(cells)
        sums = np.column_stack(
            [np.bincount(cells, coordinates) for coordinates in sample.T]
        )
        pivots = sums[sizes > 0] / sizes[sizes > 0, None]
    return pivots


def nearest_pivot(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest pivot."""
    if len(pivots) <= 1 or not len(points):
        return np.zeros(len(points), int)
    tiles = (points[tile].astype(np.float64) for tile in _tile_slices(points, pivots))
    return np.concatenate(
        [_squared_distance_scores(tile, pivots).argmin(axis=1) for tile in tiles]
    )


def cells_within_radius(
    points: np.ndarray, radius: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cells that may be within each point's radius, as flattened IDs and a count per point.

    A cell lies entirely beyond the hyperplane bisecting its pivot and the point's nearest pivot, so
    it can be pruned if that hyperplane is outside the radius.
    """
    cells, counts = [], []
    pivot_sq_norms = (pivots * pivots).sum(axis=1)
    for tile in _tile_slices(points, pivots):
        sq_distances = _squared_distance_scores(points[tile], pivots)
        nearest = sq_distances.argmin(axis=1)
        tile_radius = radius[tile, None]
        sq_norms = (points[tile] ** 2).sum(axis=1) + pivot_sq_norms[nearest]
        tolerance = _TOLERANCE * (
            sq_norms[:, None] + tile_radius * tile_radius + pivot_sq_norms
        )
        pivot_distances = np.sqrt(
            np.maximum(_squared_distance_scores(pivots[nearest], pivots), 0) + tolerance
        )
        in_range = (
            sq_distances - sq_distances.min(axis=1, keepdims=True)
            <= 2 * pivot_distances * tile_radius + tolerance
        )
        cells.append(in_range.nonzero()[1])
        counts.append(in_range.sum(axis=1))
    return np.concatenate(cells), np.concatenate(counts)


def _squared_distance_scores(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    sq_norms = (points * points).sum(axis=1)[:, None] + (pivots * pivots).sum(axis=1)
    return sq_norms - 2 * (points @ pivots.T)


def _tile_slices(points: np.ndarray, pivots: np.ndarray) -> Iterator[slice]:
    tile_size = min(_POINTS_PER_TILE, _PAIRS_PER_TILE // len(pivots))
    return (
        slice(start, start + tile_size) for start in range(0, len(points), tile_size)
    )
