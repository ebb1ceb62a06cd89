"""Fold assignment, class balancing, shuffling and batching.

Strata are often heavily skewed, so no step processes a whole stratum in one task. Randomness
comes from hashing a seed with each row's key, so results are independent of input partitioning
and deterministic across task retries. Pass ids only, and join wide columns back afterwards.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplekin.functions.labels import label_name, decode_stratum_key
from samplekin.operators.joins import with_join_hint
from samplekin.operators.numbering import number_rows
from samplekin.session import materialize
from samplekin.taxonomy import Taxonomy

FOLDS = 3
BATCH_SIZE = 100
DRAW_SEED = 42
SHUFFLE_SEED = 0

_SLOTS_PER_CHUNK = 20_000


def class_counts(samples_df: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return each stratum's size before and after oversampling. The taxonomy bounds the number of strata."""
    counts_df = (
        samples_df.groupBy("stratum")
        .count()
        .withColumn("codes", decode_stratum_key("stratum"))
    )
    return counts_df.select(
        "stratum",
        label_name("codes[0]", taxonomy).alias("first_label"),
        label_name("codes[1]", taxonomy).alias("second_label"),
        F.expr("count AS rows_before"),
        F.expr("max(count) OVER () AS rows_after"),
    )


def stratified_folds(samples_df: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Add ``fold`` by splitting each stratum into contiguous id ranges; the first folds take the remainder.

    Only the ids are sorted, to find the fold boundaries, which are then joined back to the full rows.
    """
    base_size = f"(group_size div {folds})"
    remainder = f"(group_size % {folds})"
    fold_expr = f"if(pos < {remainder} * ({base_size} + 1), pos div ({base_size} + 1), (pos - {remainder}) div {base_size})"
    boundaries_df = (
        number_rows(
            samples_df.select("stratum", "sha256"), ["sha256"], within=["stratum"]
        )
        .groupBy("stratum", F.expr(f"{fold_expr} AS fold"))
        .agg(F.expr("min(sha256) AS first_id"))
        .groupBy("stratum")
        .agg(F.expr("collect_list(first_id) AS _first_ids"))
    )
    return samples_df.join(
        with_join_hint(materialize(boundaries_df)), "stratum", "left"
    ).selectExpr(
        *samples_df.columns,
        "size(filter(_first_ids, first_id -> first_id <= sha256)) - 1 AS fold",
    )


def expand_training_splits(df: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Repeat each row for every ``held_out_fold`` other than its own ``fold``."""
    other_folds_expr = (
        f"explode(array_remove(sequence(0, {folds - 1}), fold)) AS held_out_fold"
    )
    return df.selectExpr("* EXCEPT (fold)", other_folds_expr)


def fold_sizes(folds_df: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Return each fold's ``test_rows`` and its training set size before and after oversampling."""
    all_folds_expr = f"explode(sequence(0, {folds - 1})) AS fold"
    strata_df = (
        folds_df.groupBy("stratum", F.expr("fold AS own"))
        .count()
        .selectExpr("*", all_folds_expr)
        .groupBy("fold", "stratum")
        .agg(
            F.expr("sum(if(own = fold, count, 0)) test"),
            F.expr("sum(if(own = fold, 0, count)) train"),
        )
    )
    zero_counts_df = folds_df.sparkSession.range(1, numPartitions=1).selectExpr(
        all_folds_expr, "0L test", "0L train"
    )
    return (
        strata_df.drop("stratum")
        .unionByName(zero_counts_df)
        .groupBy("fold")
        .agg(
            F.expr("sum(test) AS test_rows"),
            F.expr("sum(train) AS train_samples"),
            F.expr("count_if(train > 0) * max(train) AS train_rows"),
        )
    )


def oversample(
    samples_df: DataFrame,
    seed: int = DRAW_SEED,
    by: Sequence[str] = (),
    key: str = "sha256",
) -> DataFrame:
    """Oversample each stratum to match the largest in its ``by`` group, adding ``slot`` and ``is_drawn``.

    The first slots hold the original samples in ``key`` order; the rest are drawn uniformly with replacement.
    """
    stratum_cols = [*by, "stratum"]
    numbered_df = number_rows(samples_df, [key], within=stratum_cols)
    max_size_expr = (
        f"max(group_size) OVER ({'PARTITION BY ' + ', '.join(by) if by else ''})"
    )
    # Samples in rare strata are drawn very often, so replicate them across salt buckets to avoid join skew.
    strata_df = materialize(
        numbered_df.select(*stratum_cols, "group_size")
        .distinct()
        .selectExpr("*", f"{max_size_expr} AS _slots")
        .selectExpr("*", f"ceil(_slots / group_size / {_SLOTS_PER_CHUNK}) AS _lanes")
    )
    salted_df = numbered_df.join(
        with_join_hint(strata_df.drop("group_size")), stratum_cols
    ).selectExpr(
        *samples_df.columns, "pos", "explode(sequence(0, _lanes - 1)) AS _lane"
    )
    random_pos_expr = (
        f"pmod(xxhash64({seed:d}L, {', '.join(stratum_cols)}, slot), group_size)"
    )
    slots_df = (
        strata_df.selectExpr(
            "*", f"explode(sequence(0, _slots - 1, {_SLOTS_PER_CHUNK})) AS _start"
        )
        .repartition(
            samples_df.sparkSession.sparkContext.defaultParallelism,
            *stratum_cols,
            "_start",
        )
        .selectExpr(
            "*",
            f"explode(sequence(_start, least(_start + {_SLOTS_PER_CHUNK}, _slots) - 1)) slot",
        )
        .selectExpr(
            *stratum_cols,
            "slot",
            "slot >= group_size AS is_drawn",
            f"if(slot < group_size, slot, {random_pos_expr}) AS pos",
            "slot % _lanes AS _lane",
        )
    )
    oversampled_df = slots_df.hint("merge").join(
        salted_df, [*stratum_cols, "pos", "_lane"]
    )
    return oversampled_df.select(*samples_df.columns, "slot", "is_drawn")


def seeded_shuffle(
    df: DataFrame,
    key_cols: Sequence[str] = ("sha256",),
    seed: int = SHUFFLE_SEED,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``pos``, the row's position in a seeded permutation of its ``by`` group, and ``group_size``."""
    keyed_df = df.selectExpr("*", _random_order_expr(seed, [*by, *key_cols]))
    return number_rows(keyed_df, ["_order", *key_cols], within=by).drop("_order")


def minibatches(numbered_df: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Convert ``pos`` and ``group_size`` to ``batch_no`` and ``slot``, keeping full batches only."""
    return numbered_df.filter(f"pos < group_size - group_size % {size}").selectExpr(
        "* EXCEPT (pos, group_size)",
        f"pos div {size} AS batch_no",
        f"int(pos % {size}) AS slot",
    )


def balanced_batches(
    samples_df: DataFrame,
    size: int = BATCH_SIZE,
    by: Sequence[str] = (),
    draw_seed: int = DRAW_SEED,
    shuffle_seed: int = SHUFFLE_SEED,
    key: str = "sha256",
) -> DataFrame:
    """Build the training batches for each ``by`` group: oversample, shuffle once and batch."""
    oversampled_df = oversample(samples_df, draw_seed, by, key).drop("is_drawn")
    shuffled_df = seeded_shuffle(oversampled_df, ["stratum", "slot"], shuffle_seed, by)
    return minibatches(shuffled_df.drop("slot"), size)


def batched_ids(
    samples_df: DataFrame, size: int = BATCH_SIZE, by: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct ``sha256`` values in ``balanced_batches``. The input must be a single ``by`` group.

    Only the final partial batch is dropped, so a top-N query finds its rows and avoids a full sort.
    """
    counts_df = samples_df.groupBy("stratum").count()
    remainder = (counts_df.selectExpr("count(*) * max(count)").first()[0] or 0) % size
    key_cols = ["stratum", "slot"]
    oversampled_df = oversample(samples_df, by=by).selectExpr(
        "*", _random_order_expr(SHUFFLE_SEED, [*by, *key_cols])
    )
    partial_batch_df = (
        oversampled_df.orderBy(["_order", *key_cols], ascending=False)
        .limit(remainder)
        .select(key_cols)
    )
    return (
        oversampled_df.join(
            F.broadcast(materialize(partial_batch_df)), key_cols, "left_anti"
        )
        .select("sha256")
        .distinct()
    )


def _random_order_expr(seed: int, key_cols: Sequence[str]) -> str:
    return f"xxhash64({seed:d}L, {', '.join(key_cols)}) AS _order"
