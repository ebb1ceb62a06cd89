"""Build shingle sets and 8-bit MinHash signatures, and compare them within a task."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from samplekin.llm.batches import as_bytes

# False negative rate for a pair exactly at the threshold; it drops quickly for more similar pairs.
MISS_RATE = 1e-6

_SHINGLES_PER_CHUNK = 1024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Takes a member's index and an array of candidate indices, and returns a mask of the matching candidates.
type Closeness = Callable[[int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Similarity:
    """Match texts whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    A signature has ``chunks`` chunks of ``chunk_symbols`` one-byte symbols. Lower thresholds need
    more or shorter chunks, and a configuration that would exceed ``MISS_RATE`` is rejected.
    """

    shingle_words: int = 5
    min_percent: int = 80
    chunks: int = 24
    chunk_symbols: int = 6

    def __post_init__(self) -> None:
        if not (
            self.shingle_words > 0
            and 0 < self.min_percent <= 100
            and 2 <= self.chunk_symbols <= 6
        ):
            raise ValueError(
                "need words, a percentage above 0, and chunks of 2 to 6 symbols"
            )
        if (
            self._chance_of_more_errors(1, self.chunk_symbols) ** self.chunks
            > MISS_RATE
        ):
            raise ValueError("this threshold needs more or shorter chunks")

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """Largest Hamming distance that guarantees a chunk with at most one mismatched symbol."""
        return 2 * self.chunks - 1

    @cached_property
    def max_distance(self) -> int:
        """Maximum Hamming distance for candidates sharing a bucket; above ``radius`` if ``MISS_RATE`` requires."""
        distances = range(self.radius, self.symbols + 1)
        return next(
            d
            for d in distances
            if self._chance_of_more_errors(d, self.symbols) <= MISS_RATE
        )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct 64-bit shingle hashes of each text."""
        word_hashes, offsets = _hash_words(texts)
        shingle_hashes = _rolling_hash(word_hashes, self.shingle_words)
        for start, stop in pairwise(offsets.tolist()):
            if stop - start < self.shingle_words:
                yield _rolling_hash(word_hashes[start:stop], max(stop - start, 1))
            else:
                sorted_hashes = np.sort(
                    shingle_hashes[start : stop - self.shingle_words + 1]
                )
                yield sorted_hashes[
                    np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
                ]

    def signature(self, shingles: np.ndarray) -> bytes:
        """Return the MinHash signature of a non-empty shingle set, using 8 bits per permutation."""
        values = shingles.astype(np.uint32) | np.uint32(1)
        minima = np.full(self.symbols, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(values), _SHINGLES_PER_CHUNK):
            np.minimum(
                minima,
                (self._multipliers * values[start : start + _SHINGLES_PER_CHUNK]).min(
                    axis=1
                ),
                out=minima,
            )
        return (minima * _HASH_MULTIPLIER >> 56).astype(np.uint8).tobytes()

    def index_keys(self, signatures: pa.Array) -> np.ndarray:
        """Return one index key per symbol: its chunk with that symbol masked to allow a mismatch there."""
        symbols = (
            self._matrix(signatures)
            .reshape(-1, self.chunks, self.chunk_symbols)
            .astype(np.int64)
        )
        shifted = symbols << 8 * np.arange(self.chunk_symbols)
        masked = (shifted.sum(axis=2, keepdims=True) - shifted).reshape(
            -1, self.symbols
        )
        return masked | np.arange(self.symbols) << 48

    def compare_signatures(self, signatures: pa.Array) -> Closeness:
        """Return a match predicate based on Hamming distance."""
        symbols = self._matrix(signatures)
        max_distance = self.max_distance
        return (
            lambda query, candidates: (symbols[candidates] != symbols[query]).sum(
                axis=1
            )
            <= max_distance
        )

    def compare_texts(self, texts: pa.Array) -> Closeness:
        """Return a match predicate based on exact Jaccard similarity, using bitmaps of shared shingles."""
        sets = list(self.shingle_sets(texts))
        sizes = np.array([len(shingles) for shingles in sets])
        _, shingle_ids, doc_freq = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = (doc_freq > 1)[shingle_ids]
        row = np.repeat(np.arange(len(sets)), sizes)[is_shared]
        bit = np.cumsum(doc_freq > 1)[shingle_ids[is_shared]]
        bitmaps = np.zeros((len(sets), bit.max(initial=0) // 64 + 1), np.uint64)
        np.add.at(
            bitmaps, (row, bit // 64), np.uint64(1) << (bit % 64).astype(np.uint64)
        )

        def are_similar(query: int, candidates: np.ndarray) -> np.ndarray:
            overlap = np.bitwise_count(bitmaps[candidates] & bitmaps[query]).sum(
                axis=1, dtype=np.int64
            )
            return 100 * overlap >= self.min_percent * (
                sizes[candidates] + sizes[query] - overlap
            )

        return are_similar

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return np.array(
            [
                [xxhash.xxh32_intdigest(b"minhash", seed) | 1]
                for seed in range(self.symbols)
            ],
            np.uint32,
        )

    def _matrix(self, signatures: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(
            -1, self.symbols
        )

    def _chance_of_more_errors(self, max_errors: int, n_symbols: int) -> float:
        error_rate = (1 - self.min_percent / 100) * 255 / 256
        return sum(
            math.comb(n_symbols, k)
            * error_rate**k
            * (1 - error_rate) ** (n_symbols - k)
            for k in range(max_errors + 1, n_symbols + 1)
        )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened word hashes and each text's offset into them, ending with the total word count."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = as_bytes(encoded.dictionary)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Skip the empty tokens produced by leading or trailing whitespace.
    non_empty = np.flatnonzero(pc.binary_length(tokens.flatten()).to_numpy())
    return hashes[encoded.indices.to_numpy()[non_empty]], np.searchsorted(
        non_empty, tokens.offsets.to_numpy()
    )


def _rolling_hash(word_hashes: np.ndarray, width: int) -> np.ndarray:
    count = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:count].copy()
    for offset in range(1, width):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + count]
    return hashes ^ hashes >> 32
