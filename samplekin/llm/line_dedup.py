"""Deduplicate lines across documents to remove boilerplate such as menus, signatures and disclaimers.

Only line hashes are sorted. They are range-partitioned by hash, document and position, so a very
common line spans multiple partitions instead of causing skew. Each partition is scanned once: the
first row in a run of equal hashes identifies the owner, the document that keeps the line. The result
is a compressed bitmap per document, which can be stored and applied to the texts later.
"""

import zlib
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplekin.llm.batches import as_bytes, find_run_starts, iter_slices
from samplekin.llm.rows import (
    get_passthrough_columns,
    carry,
    restore_columns,
    row_join_key,
    text_or_empty,
)
from samplekin.session import materialize

MIN_KEY_CHARS = 10

_LINE_SCHEMA = "hash binary, doc_id long, text_hash long, pos int"
_RAW_DEFLATE = -15


def dedup_lines(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Remove duplicate lines from ``text``, and add ``n_lines`` (the original count) and ``n_dropped``.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. A line of at least
    ``min_chars`` code points is kept only in the document with the smallest ``doc_id`` that
    contains it. All of its occurrences in that document are kept.

    Null or empty text counts as one line and is returned unchanged. Rows with the same id count as one
    document, so they are not deduplicated against each other. Rows with a null id count as one document
    that sorts last. Texts are never truncated.
    """
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_chars))


def build_keep_bitmaps(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Return ``doc_id, text_hash, n_dropped, keep_bitmap`` for each document with lines to drop.

    The bitmap is DEFLATE-compressed and has a 1 for each line to keep. Lines past its end are also kept.
    """
    texts = docs.select(row_join_key().alias("key"), "text").select("key.*", "text")
    # Materialize so that sampling the range boundaries does not rescan the texts.
    lines = materialize(
        texts.mapInArrow(partial(_hash_lines, min_chars=min_chars), _LINE_SCHEMA)
    )
    sort_keys = ["hash", F.asc_nulls_last("doc_id"), "pos", "text_hash"]
    sorted_lines = materialize(
        lines.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    )
    dropped = sorted_lines.mapInArrow(
        partial(
            _find_duplicate_lines, handed_on=_collect_boundary_owners(sorted_lines)
        ),
        _LINE_SCHEMA,
    )
    by_document = dropped.groupBy("doc_id", "text_hash").agg(
        F.collect_set("pos").alias("positions")
    )
    return by_document.select(
        "doc_id",
        "text_hash",
        F.size("positions").cast("long").alias("n_dropped"),
        F.arrow_udf(_to_bitmaps, "binary")("positions").alias("keep_bitmap"),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove the duplicate lines found by ``build_keep_bitmaps``. Documents without a bitmap are unchanged."""
    keyed_bitmaps = bitmaps.select(
        F.struct("doc_id", "text_hash").alias("key"), "n_dropped", "keep_bitmap"
    )
    n_lines = F.regexp_count(text_or_empty(), F.lit("\n")).cast("long") + 1
    joined = carry(docs, key=row_join_key(), n_lines=n_lines).join(
        keyed_bitmaps.hint("shuffle_hash"), "key", "left"
    )
    text = get_passthrough_columns(joined)["text"]
    text_to_filter = F.when(F.col("keep_bitmap").isNotNull(), text)
    deduped_text = F.coalesce(
        F.arrow_udf(_remove_lines, "string")(text_to_filter, "keep_bitmap"), text
    )
    return restore_columns(
        joined,
        "n_lines",
        n_dropped=F.coalesce("n_dropped", F.lit(0)),
        text=deduped_text,
    )


def _hash_lines(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[rows] for batch in batches for rows in iter_slices(batch["text"])
    ):
        lines = pc.split_pattern(pc.ascii_lower(chunk["text"].fill_null("")), "\n")
        keys = pc.ascii_trim_whitespace(lines.flatten())
        eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        row_indices = lines.value_parent_indices().to_numpy()[eligible_indices]
        hashes = map(xxhash.xxh3_128_digest, as_bytes(keys.take(eligible_indices)))
        yield pa.record_batch(
            {
                "hash": pa.array(hashes, pa.binary()),
                "doc_id": chunk["doc_id"].take(row_indices),
                "text_hash": chunk["text_hash"].take(row_indices),
                "pos": pa.array(
                    eligible_indices - lines.offsets.to_numpy()[row_indices], pa.int32()
                ),
            }
        )


def _collect_boundary_owners(sorted_lines: DataFrame) -> dict[bytes, int | None]:
    """Map each hash that may cross a partition boundary to its owner. Collects one row per partition."""
    last_hash_owner = F.max_by(
        F.struct("hash", "doc_id"), F.struct("hash", F.bitwise_not("doc_id"))
    )
    boundary_rows = (
        sorted_lines.groupBy(F.spark_partition_id()).agg(last_hash_owner).collect()
    )
    return {
        bytes(owner.hash): owner.doc_id
        for _, owner in sorted(boundary_rows, reverse=True)
    }


def _find_duplicate_lines(
    batches: Iterator[pa.RecordBatch], handed_on: Mapping[bytes, int | None]
) -> Iterator[pa.RecordBatch]:
    """Yield the lines in a sorted partition that are owned by an earlier document."""
    current_hash = current_owner = None
    for batch in filter(len, batches):
        hashes, doc_ids = batch["hash"], batch["doc_id"]
        run_starts = find_run_starts(hashes)
        run_start_by_row = np.repeat(run_starts, np.diff(run_starts, append=len(batch)))
        if (first_hash := hashes[0].as_py()) != current_hash:
            current_owner = handed_on.get(first_hash, doc_ids[0].as_py())
        owners = pc.if_else(
            run_start_by_row == 0,
            pa.scalar(current_owner, pa.int64()),
            doc_ids.take(run_start_by_row),
        )
        # Null ids sort last, so a null owner means that every row of the run has a null id.
        yield batch.filter(
            pc.coalesce(pc.not_equal(doc_ids, owners), owners.is_valid())
        )
        current_hash = hashes[-1].as_py()
        current_owner = owners[-1].as_py()


def _to_bitmaps(dropped: pa.Array) -> pa.Array:
    def encode_bitmap(positions: list[int]) -> bytes:
        drop_mask = np.zeros(max(positions) + 1, bool)
        drop_mask[positions] = True
        return zlib.compress(~np.packbits(drop_mask), wbits=_RAW_DEFLATE)

    return pa.array(map(encode_bitmap, dropped.to_pylist()), pa.binary())


def _remove_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    def apply_bitmap(text: pa.Scalar, bitmap: pa.Scalar) -> str | None:
        if not text.is_valid:
            return None
        keep_mask = np.unpackbits(
            np.frombuffer(zlib.decompress(bitmap.as_py(), _RAW_DEFLATE), np.uint8)
        )
        return "\n".join(
            compress(text.as_py().split("\n"), chain(keep_mask.tolist(), repeat(1)))
        )

    return pa.array(map(apply_bitmap, texts, bitmaps), pa.string())
