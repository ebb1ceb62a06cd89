"""Split documents into shards of roughly equal byte size, without UDFs.

Records are ordered by a hash of their text, which shuffles the corpus and keeps duplicates adjacent.
Quantiles of a size-weighted sample serve as splitters that partition this order into many small
ranges. Exact range sizes are then computed, oversized ranges are resampled and split, and consecutive
ranges are packed into shards. No task has to hold more than one range at a time, regardless of shard size.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import count, groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from samplekin.llm.arrays import constant, count_at_most
from samplekin.llm.rows import carry, restore_columns, text_or_empty
from samplekin.session import collect_bounded, materialize

RANGES_PER_SHARD = 64
RANGE_BYTES = 128 << 20
# Bounds the splitter count and sample size. Beyond 8 TB, ranges grow in size rather than in number.
MAX_RANGES = 1 << 16
SAMPLES_PER_RANGE = 8
# Duplicate texts stay in one shard if their combined size is at most this fraction of the shard.
GROUP_SHARE = 0.05

_FIRST_TIE = -(1 << 63)

type Position = tuple[int, int]


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Return ``docs`` in shard order, adding ``size``, ``shard`` and ``slot`` (0-based index in the shard).

    A row's size is its UTF-8 text length in bytes plus 1, so null and empty texts have size 1. For up
    to 1,024 shards, each shard deviates from the mean size by at most 5% or the size of the largest
    document, whichever is greater. Texts are never split. Duplicate texts are adjacent, ordered by a
    hash of their ids, and share a shard unless their combined size exceeds that tolerance. Every row
    gets a unique slot, including duplicate rows and rows with null ids. ``docs`` is read twice.
    """
    if not 0 < shards <= MAX_RANGES:
        raise ValueError(f"the number of shards must be from 1 to {MAX_RANGES}")
    records = carry(
        docs,
        key=F.shiftright(F.xxhash64(text_or_empty()), 1),
        tie=F.xxhash64("doc_id"),
        size=F.octet_length(text_or_empty()).cast("long") + 1,
    )
    splitters, ranges = _find_ranges(records, shards)
    if any(r.overfull and r.rows > 1 for r in ranges):
        # Rows with the same id and text share a sort key, so break ties with a materialized unique id.
        records = materialize(
            records.withColumn("tie", F.monotonically_increasing_id())
        )
        splitters, ranges = _find_ranges(records, shards)

    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    assignments = _assign_ranges_to_shards(ranges, shards, num_partitions)
    assignment_lookup = constant(
        [assignments.get(range_id) for range_id in range(len(splitters) + 1)],
        "array<struct<shard: int, first_slot: long, task: int>>",
    )
    assigned_df = records.withColumn("range", _range_index(splitters)).withColumn(
        "place", F.get(assignment_lookup, "range")
    )
    assigned_df = (
        assigned_df.select("*", "place.*")
        .drop("place")
        .repartitionById(num_partitions, "task")
    )
    row_number = F.row_number().over(
        Window.partitionBy("task", "range").orderBy("key", "tie")
    )
    return restore_columns(
        assigned_df, "size", "shard", slot=F.col("first_slot") + row_number - 1
    )


def write_shards(
    docs: DataFrame, path: str, shards: int, format: str = "parquet"
) -> None:
    """Write one ``shard=<n>`` partition directory per shard under ``path``, which must not exist yet."""
    sorted_df = shard_documents(docs, shards).sortWithinPartitions("shard", "slot")
    sorted_df.write.save(path, format, partitionBy="shard")


def _find_ranges(records: DataFrame, shards: int) -> tuple[list[Position], list[Row]]:
    """Return the splitters and statistics for the non-empty ranges between them.

    A range can remain oversized only if all its rows share the same ``(key, tie)`` sort key.
    """
    sizes = materialize(records.select("key", "tie", "size"))
    total_bytes = sizes.agg(F.sum("size")).first()[0]
    if not total_bytes:
        return [], []
    target = total_bytes / min(
        max(shards * RANGES_PER_SHARD, total_bytes // RANGE_BYTES), MAX_RANGES
    )
    splitters, to_split_df = [], sizes
    for attempt in count():
        sample = _weighted_sample(
            to_split_df,
            bytes_per_draw=target / SAMPLES_PER_RANGE / 2**attempt,
            seed=attempt,
        )
        splitters = sorted({*splitters, *_quantile_splitters(sample, target)})
        bucketed_df = sizes.withColumn("range", _range_index(splitters))
        ranges = _collect_range_stats(bucketed_df, limit=2 * target)
        ranges_to_split = [r.range for r in ranges if r.overfull and r.first != r.last]
        if not ranges_to_split:
            return splitters, ranges
        to_split_df = bucketed_df.filter(
            F.array_contains(constant(ranges_to_split, "array<int>"), F.col("range"))
        )


def _weighted_sample(sizes: DataFrame, bytes_per_draw: float, seed: int) -> list[Row]:
    """Return a sorted, size-weighted sample of sort keys with the estimated bytes each represents."""
    uniform = F.shiftrightunsigned(F.xxhash64("key", "tie", F.lit(seed)), 11) / float(
        1 << 53
    )
    sampled_df = sizes.filter(uniform * bytes_per_draw < F.col("size"))
    weighted_df = sampled_df.groupBy("key", "tie").agg(
        F.sum(F.greatest("size", F.lit(bytes_per_draw)))
    )
    return sorted(
        collect_bounded(
            weighted_df, 2 * SAMPLES_PER_RANGE * MAX_RANGES, "the sample of keys"
        )
    )


def _quantile_splitters(sample: Sequence[Row], target: float) -> set[Position]:
    """Choose a splitter every ``target`` bytes, on a key boundary unless the key spans multiple quantiles."""
    quantiles, cumulative_bytes = [], 0.0
    for key, tiebreaker, weight in sample:
        quantiles += [(key, tiebreaker)] * int(
            (cumulative_bytes + weight) // target - cumulative_bytes // target
        )
        cumulative_bytes += weight
    quantiles_per_key = Counter(key for key, _ in quantiles)
    splitters = {(key, _FIRST_TIE) for key in quantiles_per_key}
    for key, tiebreaker in quantiles:
        if quantiles_per_key[key] > 1:
            splitters |= {(key, tiebreaker), (key + 1, _FIRST_TIE)}
    return splitters


def _range_index(splitters: Sequence[Position]) -> Column:
    bounds = constant(
        [{"key": key, "tie": tiebreaker} for key, tiebreaker in splitters],
        "array<struct<key: long, tie: long>>",
    )
    return count_at_most(bounds, len(splitters), F.struct("key", "tie"))


def _collect_range_stats(bucketed_df: DataFrame, limit: float) -> list[Row]:
    sort_key = F.struct("key", "tie")
    stats_df = bucketed_df.groupBy("range").agg(
        F.count("*").alias("rows"),
        F.sum("size").alias("bytes"),
        F.max("size").alias("largest"),
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
        (F.sum("size") > limit).alias("overfull"),
    )
    return sorted(stats_df.collect())


def _assign_ranges_to_shards(
    ranges: Sequence[Row], shards: int, num_partitions: int
) -> dict[int, dict[str, int]]:
    """Map each range to its shard (chosen by byte midpoint), starting slot and Spark partition."""
    total_bytes = sum(r.bytes for r in ranges)
    tolerance = max([GROUP_SHARE * total_bytes / shards, *(r.largest for r in ranges)])
    range_groups = []
    for _, range_iter in groupby(ranges, key=lambda r: r.first.key):
        key_ranges = list(range_iter)
        range_groups += (
            [key_ranges]
            if sum(r.bytes for r in key_ranges) <= tolerance
            else [[r] for r in key_ranges]
        )

    assignments = {}
    rows_per_shard = Counter()
    cumulative_bytes = 0
    for group in range_groups:
        shard = (
            (2 * cumulative_bytes + sum(r.bytes for r in group))
            * shards
            // (2 * total_bytes)
        )
        for r in group:
            assignments[r.range] = {
                "shard": shard,
                "first_slot": rows_per_shard[shard],
                "task": cumulative_bytes * num_partitions // total_bytes,
            }
            rows_per_shard[shard] += r.rows
            cumulative_bytes += r.bytes
    return assignments
