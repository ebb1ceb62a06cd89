"""Byte-level BPE implemented as DuckDB queries, with one in-memory database per partition.

Texts are pre-tokenized into words, and each word missing from the task's cache is exploded to one row
per byte. A recursive query joins those rows to the merge table and merges each word's leftmost
lowest-rank pair until no mergeable pairs remain. Decoding joins ids to their bytes and concatenates
them in order. The ids match tiktoken's output for the same rank file, without special tokens.
"""

import base64
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplekin.llm.batches import as_bytes, iter_slices
from samplekin.llm.rows import add_result_columns, build_struct
from samplekin.vectors import from_matrix, to_list_array

# Pre-tokenization pattern that byte-level vocabularies use to split text into words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The query rewrites a word on every merge, so its cost is quadratic in word length. Longer words are
# encoded in spans of SPAN_BYTES, then _SEAM_TOKENS tokens on each side of each boundary are re-encoded.
SPAN_BYTES = 64
_SEAM_TOKENS = 4

# Batch and cache size limits that bound per-task memory.
_TEXT_BYTES = 4 << 20
_WORD_BYTES_PER_QUERY = 200_000
_TOKENS_PER_QUERY = 200_000
_REMEMBERED_BYTES = 16 << 20

_IDS = pa.list_(pa.int32())

_ENCODE = """
WITH RECURSIVE state(word, pos, token, following, settled) AS (
    SELECT word, pos, token, following, false FROM word_bytes
    UNION ALL (
        WITH unsettled AS (SELECT * FROM state WHERE NOT settled),
        best AS (
            SELECT word, min(merged::BIGINT << 32 | pos) AS choice
            FROM unsettled JOIN merges USING (token, following)
            GROUP BY word
        ),
        chosen AS (SELECT word, (choice >> 32)::INT AS merged, (choice & 4294967295)::INT AS spot FROM best)
        SELECT word,
               CASE WHEN pos > spot THEN pos - 1 ELSE pos END,
               CASE WHEN pos = spot + 1 THEN merged ELSE token END,
               CASE WHEN pos = spot - 1 THEN merged ELSE following END,
               spot IS NULL
        FROM unsettled LEFT JOIN chosen USING (word)
        WHERE pos IS DISTINCT FROM spot
    )
)
SELECT word, token FROM state WHERE settled ORDER BY word, pos
"""

_DECODE = """
SELECT doc, list(spelling ORDER BY pos) AS spelt
FROM doc_tokens LEFT JOIN spellings USING (token)
GROUP BY doc
"""


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks and a merge table of all token pairs that concatenate to another token."""

    ranks: dict[bytes, int]
    merges: pa.Table

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> "Vocabulary":
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        merges = [
            {
                "token": ranks[token[:split]],
                "following": ranks[token[split:]],
                "merged": rank,
            }
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        schema = pa.schema(dict.fromkeys(("token", "following", "merged"), pa.int32()))
        return cls(ranks, pa.Table.from_pylist(merges, schema))

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Read a local ``.tiktoken`` file. Its contents ship with tasks, so executors need no copy."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``token_ids`` column, without truncation. Null and empty texts produce an empty array.

    Rows are encoded independently, so document ids and duplicates do not affect the result.
    """

    def encode_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(Codec(vocabulary)) as codec:
            yield from map(codec.encode, _portions(batches))

    return add_result_columns(
        docs,
        build_struct(token_ids=F.arrow_udf(encode_partition, "array<int>")("text")),
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    A null array decodes to empty bytes. An array containing a null or unknown id decodes to null.
    """

    def decode_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(Codec(vocabulary)) as codec:
            yield from map(codec.decode, batches)

    return add_result_columns(
        df, build_struct(decoded=F.arrow_udf(decode_partition, "binary")("token_ids"))
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply ``encode`` then ``decode`` in a single UDF, sharing one worker and database."""

    def round_trip_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(Codec(vocabulary)) as codec:
            for ids in map(codec.encode, _portions(batches)):
                yield pa.StructArray.from_arrays(
                    [ids, codec.decode(ids)], ["token_ids", "decoded"]
                )

    return add_result_columns(
        docs,
        F.arrow_udf(round_trip_partition, "token_ids array<int>, decoded binary")(
            "text"
        ),
    )


class Codec:
    """Per-task encoder and decoder with its own database and a cache of word and phrase token ids."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._ranks = ranks = vocabulary.ranks
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._tokens = pa.array(list(ranks.values()), pa.int32())
        self._spellings = pa.array(list(ranks), pa.large_binary())
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._db.from_arrow(vocabulary.merges).create("merges")
        decode_table = pa.table({"token": self._tokens, "spelling": self._spellings})
        self._db.from_arrow(decode_table).create("spellings")
        self._forget()

    def close(self) -> None:
        self._db.close()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        phrases, phrase_offsets = _split_phrases(as_bytes(texts))
        dict_array = phrases.dictionary_encode()
        self._learn(dict_array.dictionary)
        return _concat_lists(
            self._look_up(dict_array.dictionary).take(dict_array.indices),
            phrase_offsets,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        tokens = ids.flatten()
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        docs = np.repeat(np.arange(len(ids), dtype=np.int32), lengths)
        doc_chunks: list[list[bytes | None]] = [[] for _ in range(len(ids))]
        for start in range(0, len(tokens), _TOKENS_PER_QUERY):
            batch = slice(start, start + _TOKENS_PER_QUERY)
            pos = np.arange(len(docs[batch]), dtype=np.int32)
            self._db.register(
                "doc_tokens",
                pa.table({"doc": docs[batch], "pos": pos, "token": tokens[batch]}),
            )
            decoded = self._db.sql(_DECODE).to_arrow_table()
            contents = pc.binary_join(decoded["spelt"], b"")
            for doc, content in zip(decoded["doc"].to_pylist(), contents.to_pylist()):
                doc_chunks[doc].append(content)
        return pa.array(
            [None if None in chunks else b"".join(chunks) for chunks in doc_chunks],
            pa.binary(),
        )

    @cached_property
    def _spelling_of(self) -> dict[int, bytes]:
        return {token: token_bytes for token_bytes, token in self._ranks.items()}

    def _learn(self, phrases: pa.Array) -> None:
        if self._known.nbytes > _REMEMBERED_BYTES:
            self._forget()
        uncached = self._unknown(phrases)
        is_word = pc.match_substring_regex(uncached, r"^ ?\pL+$")
        to_split = uncached.filter(pc.invert(is_word))
        words = pa.array(
            map(self._split, to_split.to_pylist()), pa.list_(pa.large_string())
        )
        self._learn_words(
            self._unknown(
                pa.concat_arrays([uncached.filter(is_word), words.flatten()]).unique()
            )
        )
        self._remember(
            to_split,
            _concat_lists(self._look_up(words.flatten()), words.offsets.to_numpy()),
        )

    def _learn_words(self, words: pa.Array) -> None:
        """Encode and cache words. A vocabulary word maps to its token even if merges cannot produce it."""
        tokens = self._tokens.take(
            pc.index_in(words.cast(pa.large_binary()), self._spellings)
        )
        self._remember(
            words.filter(tokens.is_valid()),
            from_matrix(tokens.drop_null().to_numpy()[:, None]),
        )
        words = words.filter(tokens.is_null())
        is_long = pc.greater(pc.binary_length(words), SPAN_BYTES)
        long_words = words.filter(is_long)
        short_words = words.filter(pc.invert(is_long))
        for batch in iter_slices(long_words, _WORD_BYTES_PER_QUERY):
            merger = _SpanMerger(self._merge, self._spelling_of)
            self._remember(
                long_words[batch],
                pa.array(merger.encode(as_bytes(long_words[batch])), _IDS),
            )
        for batch in iter_slices(short_words, _WORD_BYTES_PER_QUERY):
            self._remember(short_words[batch], self._merge(short_words[batch]))

    def _merge(self, words: pa.Array) -> pa.ListArray:
        _, offsets_buffer, data_buffer = words.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(words) + 1, 8 * words.offset
        )
        tokens = self._byte_tokens[
            np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
        ]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - offsets[0] - 1] = -1
        word_indices = np.repeat(
            np.arange(len(words), dtype=np.int32), np.diff(offsets)
        )
        pos = (np.arange(offsets[0], offsets[-1]) - offsets[word_indices]).astype(
            np.int32
        )
        columns = {
            "word": word_indices,
            "pos": pos,
            "token": tokens,
            "following": next_tokens,
        }
        self._db.register("word_bytes", pa.table(columns))
        merged = self._db.execute(_ENCODE).fetchnumpy()
        return to_list_array(merged["token"], np.bincount(merged["word"]))

    def _unknown(self, phrases: pa.Array) -> pa.Array:
        return phrases.filter(pc.invert(pc.is_in(phrases, self._known["phrase"])))

    def _look_up(self, phrases: pa.Array) -> pa.ListArray:
        return self._known["ids"].take(pc.index_in(phrases, self._known["phrase"]))

    def _remember(self, phrases: pa.Array, ids: pa.ListArray) -> None:
        self._known = pa.concat_batches(
            [self._known, pa.record_batch({"phrase": phrases, "ids": ids})]
        )

    def _forget(self) -> None:
        self._known = pa.record_batch(
            {"phrase": pa.array([], pa.large_string()), "ids": pa.array([], _IDS)}
        )


class _SpanMerger:
    """Computes the exact encoding of long words while passing only short spans to the query.

    A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent
    pair: the first merge across a boundary would also occur for that pair in isolation. Two encodings can
    therefore be joined by re-encoding a window around their boundary. If the window's outermost tokens
    are unchanged, every adjacent pair comes from a valid encoding. Otherwise, the window is doubled.
    """

    def __init__(
        self,
        merge: Callable[[pa.Array], pa.ListArray],
        token_bytes: Mapping[int, bytes],
    ) -> None:
        self._merge = merge
        self._spelling_of = token_bytes
        self._merged: dict[bytes, list[int]] = {}

    def encode(self, words: Sequence[bytes]) -> list[list[int]]:
        byte_spans = [
            [word[i : i + SPAN_BYTES] for i in range(0, len(word), SPAN_BYTES)]
            for word in words
        ]
        self._learn(chain.from_iterable(byte_spans))
        token_spans = [[self._merged[span] for span in spans] for spans in byte_spans]
        # The initial window is enough for almost every boundary, so encode these windows in bulk.
        self._learn(
            self._around(*pair, _SEAM_TOKENS)
            for spans in token_spans
            for pair in pairwise(spans)
        )
        return [self._join(spans) for spans in token_spans]

    def _join(self, spans: Sequence[list[int]]) -> list[int]:
        tokens = list(spans[0])
        for span in spans[1:]:
            reach = _SEAM_TOKENS
            while (reencoded := self._mend(tokens, span, reach)) is None:
                reach *= 2
            tokens[-reach:] = reencoded + span[reach:]
        return tokens

    def _mend(
        self, before: list[int], after: list[int], reach: int
    ) -> list[int] | None:
        """Re-encode ``reach`` tokens on each side of a boundary. Return None if the window is too small."""
        window = self._around(before, after, reach)
        self._learn([window])
        reencoded = self._merged[window]
        is_left_stable = reach >= len(before) or reencoded[0] == before[-reach]
        is_right_stable = reach >= len(after) or reencoded[-1] == after[reach - 1]
        return reencoded if is_left_stable and is_right_stable else None

    def _around(self, before: list[int], after: list[int], reach: int) -> bytes:
        return b"".join(
            self._spelling_of[token] for token in before[-reach:] + after[:reach]
        )

    def _learn(self, byte_spans: Iterable[bytes]) -> None:
        if uncached := list({span for span in byte_spans if span not in self._merged}):
            span_array = pa.array(uncached, pa.large_binary())
            for batch in iter_slices(span_array, _WORD_BYTES_PER_QUERY):
                self._merged.update(
                    zip(uncached[batch], self._merge(span_array[batch]).to_pylist())
                )


def _portions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch, _TEXT_BYTES)
    )


def _concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive group offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def _split_phrases(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word boundaries. Return the phrases and per-text offsets, ending with the total count.

    A word never continues from a visible character into a space, or from a letter into a comma or period.
    Splitting there is safe, so the regex only has to run on the few distinct multi-word phrases.
    """
    joined = b"".join(texts)
    data = np.frombuffer(joined, np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    lead_byte = data[:-2]
    prev_byte = data[1:-1]
    next_byte = data[2:]
    # The range U+00C0 to U+07FF contains no whitespace.
    after_visible = (prev_byte > ord(" ")) & (prev_byte <= ord("~")) | (
        lead_byte >= 0xC3
    ) & (lead_byte <= 0xDF)
    after_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    is_punctuation = (next_byte == ord(",")) | (next_byte == ord("."))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = (
        after_visible & (next_byte == ord(" ")) | after_letter & is_punctuation
    )
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    phrases = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(joined)
    )
    return phrases, np.searchsorted(offsets, text_offsets)
