"""Frequent phrase mining with dynamic itemset counting (Brin, Motwani, Ullman and Tsur, SIGMOD 1997).

Texts are hash-partitioned into shards, which are scanned in a cycle, one per step. Words are counted from
the first step. A longer phrase gets a counter as soon as both its subphrases (without its first word and
without its last word) reach the threshold, even if they are still being counted. Each step therefore
counts phrases of several lengths, and a counter closes after one full pass over the shards.

Counters stay in Spark, keyed by 64-bit hashes. Tasks look up which keys have reached the threshold in a
fixed-size broadcast array that stores one step per hash slot. A slot collision can only open a counter early
or unnecessarily; it still runs for exactly one cycle. Finally, the frequent words are recovered from the
texts, and each frequent phrase is reconstructed from its prefix and its last word.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samplekin.llm.collocations.counters import (
    BLOCK_SCHEMA,
    KEY_EXPR,
    sum_counters,
    sum_counters_in_chunks,
    pack_counters,
    unpack,
)
from samplekin.llm.collocations.words import NEVER_FREQUENT, Words
from samplekin.operators.joins import salted_join
from samplekin.session import materialize
from samplekin.vectors import enable_memory_reuse

UNDETERMINED = "und"
# Bytes of input text per counter bucket. This bounds how much a single task aggregates.
BYTES_PER_BUCKET = 4 << 20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Cycle:
    """Counting config. Phrases of up to ``max_words`` words are frequent at ``min_count`` or more occurrences.

    The other fields only affect performance. More ``shards`` open counters sooner, but keep each open
    for more steps. ``2 ** slot_bits`` bytes are broadcast to tasks; once frequent phrases outnumber the
    slots, collisions open a growing number of unnecessary counters.
    """

    min_count: int = 30
    max_words: int = 4
    shards: int = 2
    slot_bits: int = 24

    def __post_init__(self) -> None:
        if (
            min(self.min_count, self.max_words, self.shards) < 1
            or self.max_steps >= NEVER_FREQUENT
        ):
            raise ValueError(
                f"need positive counts, and fewer than {NEVER_FREQUENT} shards times words"
            )
        if not 6 <= self.slot_bits <= 30:
            raise ValueError("need 6 to 30 slot bits")

    @property
    def max_steps(self) -> int:
        """Worst-case step count, where each phrase length starts only after the previous one finishes."""
        return self.max_words * self.shards


def frequent_phrases(docs: DataFrame, cycle: Cycle = Cycle()) -> DataFrame:
    """Return ``lang, phrase, count`` for frequent words and phrases; the empty phrase has the total word count.

    A-Z is lowercased. Texts are split into segments on ``.,;:!?`` and line breaks, then into words on
    spaces and tabs. Every occurrence within a segment counts, including overlaps and occurrences in
    duplicate rows. Texts are not truncated, null text is treated as empty, and null ``lang`` becomes ``und``.
    ``docs`` is scanned at every step, so materialize it first if it is expensive to compute.
    """
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED)).alias("lang"),
        "text",
    )
    counters, frequent_from = count_in_cycles(texts, cycle)
    vocabulary = materialize(
        _build_vocabulary(
            texts, docs.sparkSession.sparkContext.broadcast(frequent_from)
        )
    )
    last_words = vocabulary.selectExpr("key AS last", "lang", "phrase")
    with_last_word = materialize(
        salted_join(counters, last_words, ["last"], spread_by="key")
    )
    by_length = [with_last_word.filter("prefix = 0")]
    while len(by_length) < cycle.max_words:
        prefixes = by_length[-1].selectExpr("key AS prefix", "phrase AS start")
        extended = salted_join(
            with_last_word.filter("prefix != 0"), prefixes, ["prefix"], spread_by="key"
        )
        by_length.append(
            materialize(
                extended.withColumn("phrase", F.concat_ws(" ", "start", "phrase"))
            )
        )
    totals = vocabulary.filter("key IS NULL").selectExpr(
        "lang", "phrase", "words AS count"
    )
    return reduce(
        DataFrame.unionByName,
        (phrases.select(totals.columns) for phrases in by_length),
        totals,
    )


def count_in_cycles(texts: DataFrame, cycle: Cycle) -> tuple[DataFrame, np.ndarray]:
    """Return the frequent counters and the step from which each hash slot is frequent.

    ``texts`` has columns ``lang, text``; the counters have ``key, prefix, last, first_step, count``.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = total_bytes // BYTES_PER_BUCKET + 1
    frequent_from = np.full(1 << cycle.slot_bits, NEVER_FREQUENT, np.uint8)
    open_blocks = []
    closed_counters = []
    last_opening_step = 0
    for step in range(cycle.max_steps):
        if step >= last_opening_step + cycle.shards:
            break
        frequent_from_bc = texts.sparkSession.sparkContext.broadcast(frequent_from)
        shard = texts.filter(
            F.pmod(F.hash("text"), F.lit(cycle.shards)) == step % cycle.shards
        )
        shard_counts = _count_shard(shard, frequent_from_bc, step, cycle, buckets)
        with _eager_shuffle_cleanup(texts.sparkSession):
            blocks = materialize(
                _aggregate_step(
                    reduce(DataFrame.unionByName, open_blocks, shard_counts),
                    step,
                    cycle,
                )
            )
        frequent_from_bc.destroy()
        open_blocks = [blocks.filter("is_open").select(shard_counts.columns)]
        closed_counters.append(_unpack_counters(blocks.filter("NOT is_open")))

        frequent_mask = _collect_slot_mask(
            _unpack_counters(blocks.filter("is_frequent")), len(frequent_from)
        )
        if (is_new := frequent_mask & (frequent_from == NEVER_FREQUENT)).any():
            frequent_from[is_new] = last_opening_step = step + 1
    return (
        materialize(
            reduce(DataFrame.unionByName, closed_counters).hint("rebalance", "key")
        ),
        frequent_from,
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a step's shuffle files once its result is materialized, so they do not accumulate."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _count_shard(
    shard: DataFrame, frequent_from: Broadcast, step: int, cycle: Cycle, buckets: int
) -> DataFrame:
    """Return the shard's partial counts, packed into blocks, for the counters open at this step."""
    occurrence_args = cycle.max_words, max(step - cycle.shards + 1, 0)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enable_memory_reuse()
        slots = frequent_from.value
        occurrences = (
            table
            for words in Words.of(batches)
            for table in words.occurrences(slots, *occurrence_args)
        )
        return (
            pack_counters(counters, buckets)
            for counters in sum_counters_in_chunks(occurrences)
        )

    return shard.mapInArrow(count_partition, BLOCK_SCHEMA)


def _aggregate_step(blocks: DataFrame, step: int, cycle: Cycle) -> DataFrame:
    """Sum counters and pack them by ``is_open`` (after this step) and ``is_frequent``; drop any that are neither."""
    closing_cutoff = step + 1 - cycle.shards
    min_count = cycle.min_count

    def aggregate_bucket(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = reduce(
            lambda *tables: sum_counters(tables),
            sum_counters_in_chunks(map(unpack, batches)),
        )
        is_open = sums["first_step"].to_numpy() > closing_cutoff
        is_frequent = sums["count"].to_numpy() >= min_count
        for state in ((True, False), (True, True), (False, True)):
            if len(
                block := pack_counters(
                    sums.filter((is_open == state[0]) & (is_frequent == state[1])),
                    buckets=1,
                )
            ):
                columns = [
                    pa.repeat(key[0], 1),
                    *block.columns[1:],
                    *([flag] for flag in state),
                ]
                yield pa.record_batch(
                    columns, [*block.column_names, "is_open", "is_frequent"]
                )

    return blocks.groupBy("bucket").applyInArrow(
        aggregate_bucket, f"{BLOCK_SCHEMA}, is_open boolean, is_frequent boolean"
    )


def _unpack_counters(blocks: DataFrame) -> DataFrame:
    counters = blocks.selectExpr("inline(arrays_zip(prefix, last, first_step, count))")
    return counters.selectExpr(f"{KEY_EXPR} AS key", "*")


def _collect_slot_mask(counters: DataFrame, slots: int) -> np.ndarray:
    """Return a mask of the slots that contain a counter. Collects one bit per slot regardless of input size."""
    slot_expr = f"(key & {slots - 1})"
    bits = F.expr(f"bit_or(shiftleft(1L, int({slot_expr} % 64))) AS bits")
    collected = (
        counters.groupBy(F.expr(f"{slot_expr} div 64 AS word")).agg(bits).toArrow()
    )
    bitmap = np.zeros(slots // 64, "<i8")
    bitmap[collected["word"].to_numpy()] = collected["bits"].to_numpy()
    return np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)


def _build_vocabulary(texts: DataFrame, frequent_from: Broadcast) -> DataFrame:
    """Return ``key, lang, phrase`` for frequent words, plus a null-key row with each language's ``words`` total."""

    def extract_vocabulary(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        enable_memory_reuse()
        for words in Words.of(batches):
            yield from (words.totals(), words.spell_frequent(frequent_from.value))

    entries = texts.mapInArrow(
        extract_vocabulary, "key long, lang string, phrase binary, words long"
    )
    return entries.groupBy("key", "lang", F.expr("string(phrase) AS phrase")).agg(
        F.sum("words").alias("words")
    )
