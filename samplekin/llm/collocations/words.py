"""Tokenize batches of texts within a task and find the phrases that have an open counter."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

from samplekin.llm.batches import as_bytes, iter_slices
from samplekin.llm.collocations.counters import compute_key

# Sentinel step value for a phrase that has not reached the threshold.
NEVER_FREQUENT = 255

# Segment delimiters, which phrases cannot span, and word delimiters.
_STOPS, _BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"
_IN_WORD, _STOP = 1, 2
_BYTE_CLASSES = bytes(
    _STOP if byte in _STOPS else 0 if byte in _BLANKS else _IN_WORD
    for byte in range(256)
)

# Words up to this length use vectorized hashing, eight bytes at a time.
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """A batch of ``lang, text`` rows tokenized into one flat sequence of words."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        texts = as_bytes(batch["text"])
        langs = batch["lang"].dictionary_encode()
        self._content = b"\n".join([b"", *texts, b" " * 8]).lower()
        byte_classes = np.frombuffer(self._content.translate(_BYTE_CLASSES), np.uint8)
        self._edges = np.flatnonzero(np.diff(byte_classes == _IN_WORD)) + 1
        starts = self._edges[::2].copy()
        self._opens_piece = np.zeros(len(starts) + 1, bool)
        self._opens_piece[
            np.searchsorted(starts, np.flatnonzero(byte_classes == _STOP))
        ] = True

        text_ends = np.cumsum([len(text) + 1 for text in texts])
        self._lang_names = langs.dictionary
        self._langs = np.repeat(
            langs.indices.to_numpy(), np.diff(starts.searchsorted(text_ends), prepend=0)
        )
        self._keys = self._hash_words(starts, self._edges[1::2] - starts)

    @classmethod
    def of(cls, batches: Iterable[pa.RecordBatch]) -> Iterator["Words"]:
        return (
            cls(batch[row_slice])
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        )

    def occurrences(
        self, frequent_from: np.ndarray, max_words: int, min_first_step: int
    ) -> Iterator[pa.Table]:
        """Yield a count of 1 per word or phrase occurrence whose counter opened at or after ``min_first_step``.

        A phrase's counter opens once both subphrases (without the first and without the last word) are frequent.
        ``frequent_from`` stores one step per hash slot, indexed by the low bits of the key.
        """
        # Skip a position between segments so that phrases cannot span them.
        positions = np.cumsum(self._opens_piece[:-1] + 1)
        keys = self._keys
        prefix = np.zeros_like(keys)
        last = keys
        first_step = np.zeros(len(keys), np.uint8)
        for length in range(1, max_words + 1):
            if length > 1:
                frequent_step = np.maximum(
                    first_step, frequent_from[keys & (len(frequent_from) - 1)]
                )
                pair_step = np.maximum(frequent_step[:-1], frequent_step[1:])
                pair_idx = np.flatnonzero(
                    (pair_step != NEVER_FREQUENT) & (np.diff(positions) == 1)
                )
                positions = positions[pair_idx]
                prefix = keys[pair_idx]
                last = last[pair_idx + 1]
                first_step = pair_step[pair_idx]
                keys = compute_key(prefix, last)
            if len(open_idx := np.flatnonzero(first_step >= min_first_step)):
                key_columns = {"prefix": prefix[open_idx], "last": last[open_idx]}
                steps = first_step[open_idx].astype(np.int16)
                ones = np.ones(len(open_idx), np.int64)
                yield pa.table({**key_columns, "first_step": steps, "count": ones})

    def spell_frequent(self, frequent_from: np.ndarray) -> pa.RecordBatch:
        """Return ``key, lang, phrase, words`` for each distinct word in a frequent slot, with ``words`` set to 0."""
        frequent_idx = np.flatnonzero(
            frequent_from[self._keys & (len(frequent_from) - 1)] != NEVER_FREQUENT
        )
        encoded_keys = pa.array(self._keys[frequent_idx]).dictionary_encode()
        unique_idx = np.empty(len(encoded_keys.dictionary), np.int64)
        unique_idx[encoded_keys.indices.to_numpy()] = frequent_idx
        lang = self._lang_names.take(self._langs[unique_idx])
        phrase = self._spellings(unique_idx)
        return _to_phrase_batch(
            encoded_keys.dictionary, lang, phrase, np.zeros_like(unique_idx)
        )

    def totals(self) -> pa.RecordBatch:
        """Return each language's word count as ``key, lang, phrase, words``, with a null key and an empty phrase."""
        counts = np.bincount(self._langs, minlength=len(self._lang_names))
        return _to_phrase_batch(
            pa.nulls(len(counts), pa.int64()),
            self._lang_names,
            pa.repeat(b"", len(counts)),
            counts,
        )

    def _hash_words(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Hash each word together with its language."""
        uint64_view = np.ndarray(
            len(self._content) - 7, "<u8", self._content, strides=1
        )
        hashes = (
            _hash_strings(self._lang_names)[self._langs]
            + sizes.view(np.uint64) * _HASH_MULTIPLIER
        )
        remaining = slice(None)
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            chunk = (
                uint64_view[starts[remaining] + offset]
                & _LOW_BYTE_MASKS[np.minimum(sizes[remaining] - offset, 8)]
            )
            hashes[remaining] = _mix_bits(hashes[remaining] ^ chunk)
            remaining = np.flatnonzero(sizes > offset + 8)
        hashes[remaining] ^= _hash_strings(self._spellings(remaining))
        return hashes.view(np.int64)

    def _spellings(self, word_idx: np.ndarray) -> pa.Array:
        # With word boundaries as offsets, array elements alternate between separators and words.
        buffers = [
            None,
            pa.py_buffer(np.append(0, self._edges)),
            pa.py_buffer(self._content),
        ]
        spans = pa.Array.from_buffers(pa.large_binary(), len(self._edges), buffers)
        return spans.take(2 * word_idx + 1).cast(pa.binary())


def _to_phrase_batch(*columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(list(columns), ["key", "lang", "phrase", "words"])


def _mix_bits(bits: np.ndarray) -> np.ndarray:
    for shift in (32, 29):
        bits = (bits ^ bits >> shift) * _HASH_MULTIPLIER
    return bits ^ bits >> 32


def _hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )
