"""Mix sources to target weights using weighted sampling without replacement.

Each source's allocation is first filled with full epochs, each of which includes every document once.
For the remainder, each document gets an exponential sampling key divided by its quality (Efraimidis and
Spirakis, "Weighted random sampling with a reservoir", 2006). Documents are selected in key order until
their cumulative word count reaches the remainder. Keys are derived from hashes, so runs are reproducible.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samplekin.llm.rows import alias_columns, row_join_key, text_or_empty
from samplekin.operators.joins import MAX_BROADCAST_ROWS, with_join_hint, salted_join
from samplekin.operators.numbering import number_rows
from samplekin.session import materialize

_BLANK = r"[\x20\x09-\x0D]"
_VISIBLE = r"[^\x20\x09-\x0D]"
# A document's sampling order, as a single comparable struct.
_TURN = "struct(sampling_key IS NULL AS is_late, sampling_key, key)"


@dataclass(frozen=True)
class Budget:
    """Word budget for the mix: ``share`` times the corpus size, with at most ``max_epochs`` per source."""

    share: float = 1.5
    max_epochs: int = 2

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_epochs < 1:
            raise ValueError("need a share of at least 0 and at least one epoch")


def prose_quality() -> Column:
    """Return a simple sampling weight: 1 for plain prose, decreasing with the fraction of digits and symbols."""
    non_prose_count = F.regexp_count(
        text_or_empty(), F.lit(r"[0-9#$%&*+/<=>@\[\\\]^_{|}~]")
    )
    return 1 - non_prose_count / (F.octet_length(text_or_empty()) + 1)


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, cycling ``pattern`` over the sources sorted by name with nulls last."""
    numbered = number_rows(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    weight = F.get(
        F.lit([float(weight) for weight in pattern]),
        (F.col("pos") % len(pattern)).cast("int"),
    )
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: Budget = Budget(),
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, taken, sampling_key`` for each row of ``docs``.

    Sizes are word counts of the full text, split on ASCII whitespace; null text has size 0. The budget is
    allocated in proportion to ``weights`` (``source, weight``). Any excess over a source's capacity is
    redistributed by weight, or left unused if all sources are capped. Null is treated as a regular source,
    multiple weights for a source are summed, and a source without a positive weight gets nothing.

    ``taken`` is the number of words a document contributes across all epochs, and sums to the rounded
    ``target`` of its source, so the last sampled document may be truncated. Documents whose ``quality``
    (``prose_quality`` by default) is not positive are sampled last. Ties on the sampling key go to the
    smaller id, and duplicate rows are counted separately.
    """
    return _build_plan(docs, weights, budget, quality, seed).select(
        "key.doc_id",
        "group.source",
        "size",
        "source_size",
        "target",
        "taken",
        "sampling_key",
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    budget: Budget = Budget(),
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by ``plan_mix``: one ``doc_id, source, epoch, text`` row per use of a document.

    Epochs are zero-based. A partially sampled document is truncated after its last sampled word.

    To avoid shuffling texts, the plan is reduced to a full epoch count and a cutoff key per source. Each
    document's key is recomputed and compared with the cutoff, so ``quality`` must be deterministic.
    Only each source's cutoff text is shuffled, unless there are too many sources to broadcast.
    """
    full_plan = _build_plan(docs, weights, budget, quality, seed)
    plan = materialize(
        full_plan.selectExpr(
            "group", "row", "epochs", "drawn_words", f"{_TURN} AS turn"
        )
    )
    cutoff_key = F.expr("max(if(drawn_words > 0, turn, NULL)) AS last_turn")
    cutoffs = materialize(
        plan.groupBy("group").agg(F.expr("int(max(epochs)) AS full_epochs"), cutoff_key)
    )
    can_broadcast = cutoffs.count() <= MAX_BROADCAST_ROWS

    def join_cutoffs(df: DataFrame, salt_column: str) -> DataFrame:
        if can_broadcast:
            return df.join(F.broadcast(cutoffs), "group")
        return salted_join(df, cutoffs, ["group"], salt_column)

    keyed = docs.filter(F.col("text").rlike(_VISIBLE)).select(
        *_sampling_columns(quality, seed), "text"
    )
    texts = join_cutoffs(keyed.selectExpr("group", f"{_TURN} AS turn", "text"), "turn")
    num_copies = "full_epochs + if(turn < last_turn, 1, 0)"
    full_docs = texts.selectExpr(
        "*", f"posexplode(array_repeat(0, {num_copies})) AS (epoch, _)"
    )

    # Duplicates of the cutoff row share its key, so their sampled word counts must come from the plan.
    cutoff_texts = texts.filter("turn = last_turn").select("group", "text").distinct()
    cutoff_rows = materialize(
        join_cutoffs(plan.filter("drawn_words > 0"), "row").filter("turn = last_turn")
    )
    leading_words = F.slice(
        F.split("text", f"(?<={_VISIBLE})(?={_BLANK})"),
        1,
        F.col("drawn_words").cast("int"),
    )
    text = F.when(
        F.col("drawn_words") < _word_count(), F.array_join(leading_words, "")
    ).otherwise(F.col("text"))
    cutoff_docs = salted_join(cutoff_rows, cutoff_texts, ["group"], spread_by="row")
    cutoff_docs = cutoff_docs.withColumns({"epoch": F.col("full_epochs"), "text": text})
    columns = "turn.key.doc_id", "group.source", "epoch", "text"
    return full_docs.select(*columns).union(cutoff_docs.select(*columns))


def _build_plan(
    docs: DataFrame,
    weights: DataFrame,
    budget: Budget,
    quality: Column | None,
    seed: int,
) -> DataFrame:
    # The row id is only a tiebreaker, so that the sort can spread duplicate rows across tasks.
    columns = alias_columns(size=_word_count(), row=F.monotonically_increasing_id())
    keyed = materialize(docs.select(*_sampling_columns(quality, seed), *columns))
    sort_keys = F.asc_nulls_last("sampling_key"), "key", "row"

    # The sort splits large sources across range partitions; only partition totals enter the per-source window.
    ordered = materialize(
        keyed.orderBy("group", *sort_keys).withColumn("run", F.spark_partition_id())
    )
    partitions = materialize(
        ordered.groupBy("group", "run").agg(F.sum("size").alias("words"))
    )
    targets = _allocate_targets(
        partitions.groupBy("group").agg(F.sum("words").alias("source_size")),
        weights,
        budget,
    )
    partition_offset = F.sum("words").over(
        Window.partitionBy("group").orderBy("run")
    ) - F.col("words")
    partitions = partitions.select(
        "group", "run", partition_offset.alias("offset")
    ).join(targets.hint("merge"), "group")
    local_offset = F.sum("size").over(
        Window.partitionBy("group", "run").orderBy(*sort_keys)
    ) - F.col("size")
    with_offsets = ordered.join(
        with_join_hint(materialize(partitions)), ["group", "run"]
    ).withColumns(
        {
            "before": F.col("offset") + local_offset,
            "due": F.round("target").cast("long"),
        }
    )
    epochs = "due div greatest(source_size, 1)"
    remainder = "due % greatest(source_size, 1)"
    return with_offsets.selectExpr(
        "*",
        f"{epochs} AS epochs",
        f"least(greatest({remainder} - before, 0), size) AS drawn_words",
    ).selectExpr("*", "epochs * size + drawn_words AS taken")


def _sampling_columns(quality: Column | None, seed: int) -> list[Column]:
    """Return the deterministic ``group, key, sampling_key`` columns."""
    sampling_key = _sampling_key(prose_quality() if quality is None else quality, seed)
    return [_group(), *alias_columns(key=row_join_key(), sampling_key=sampling_key)]


def _word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(f"{_VISIBLE}+")).cast("long")


def _sampling_key(quality: Column, seed: int) -> Column:
    """Return an exponential variate with rate ``quality``, or null if the rate is not positive."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / float(1 << 52)
    return F.try_divide(
        -F.ln(uniform),
        F.greatest(F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(0.0)),
    )


def _allocate_targets(
    sizes: DataFrame, weights: DataFrame, budget: Budget
) -> DataFrame:
    """Add each source's ``target`` by water-filling: raise words per unit weight until no new source is capped."""
    source_weights = weights.groupBy(_group()).agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    sources = materialize(
        sizes.join(source_weights.hint("merge"), "group", "left").withColumn(
            "weight", F.expr("greatest(weight, 0)")
        )
    )
    capacity = F.col("source_size").cast("double") * budget.max_epochs
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = capacity <= F.col("weight") * words_per_weight
        num_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * budget.share
            - F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        words_per_weight = remaining_budget / uncapped_weight
        prev_num_capped = num_capped
    return sources.select(
        "group",
        "source_size",
        F.least(capacity, F.col("weight") * words_per_weight).alias("target"),
    )


def _group() -> Column:
    """Wrap the source in a struct to use as a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("group")
