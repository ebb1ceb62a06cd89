"""Working through Arrow data in tasks, a bounded piece at a time."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_SLICE_BYTES = 1 << 20


def iter_slices(texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES) -> Iterator[slice]:
    """Consecutive ranges of ``texts``, each of at most ``max_bytes`` plus one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    piece = (np.cumsum(sizes) - sizes) // max_bytes
    starts = np.flatnonzero(np.diff(piece, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; none for a null."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def find_run_starts(*columns: pa.Array) -> np.ndarray:
    """The positions at which a run of equal rows begins, in columns without nulls."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for column in columns:
        begins[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(
            zero_copy_only=False
        )
    return np.flatnonzero(begins)
