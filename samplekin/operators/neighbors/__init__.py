"""Nearest-neighbour joins by Euclidean distance, with ties broken by ascending ``sha256``.

A search is built once for a corpus with ``sha256`` and ``embedding`` columns. Calling
``nearest(queries)`` then replaces each query row's ``embedding`` with ``neighbors``: the k nearest
corpus rows in order, each a struct of ``distance`` and the passthrough corpus columns. For an exact
search, query rows must be uniquely identified by their other columns.
"""

from samplekin.operators.neighbors.cells import CellIndex, CellSearch
from samplekin.operators.neighbors.search import (
    BROADCAST_SETTING,
    Search,
    approximate_search,
    exact_search,
)

__all__ = [
    "BROADCAST_SETTING",
    "CellIndex",
    "CellSearch",
    "Search",
    "approximate_search",
    "exact_search",
]
