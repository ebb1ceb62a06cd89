"""Calibrate quality thresholds with a statistical bound on the false rejection rate per stratum.

Labelled texts are split by hash. A quarter form a training set used to select a cutoff for each
rule from its candidate levels. The rest are a holdout that certifies those cutoffs: starting with
all rules fully relaxed and tightening one level at a time, each setting must pass an exact binomial
test of its false rejections. Multiple comparisons are controlled by fixed-sequence testing across
settings and a Bonferroni correction across strata (Angelopoulos et al., "Learn then Test", 2021).
Only aggregate counts are collected to the driver.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samplekin.llm.arrays import constant
from samplekin.session import collect_bounded, materialize

NUM_THRESHOLD_LEVELS = 16
MAX_STRATA = 1_000
# Cost of rejecting a good document relative to keeping a bad one, used when selecting cutoffs.
FALSE_REJECTION_COST = 3
# Fallback for null, unseen or insufficiently labelled strata when pooling is enabled.
POOLED_STRATUM = "*"


@dataclass(frozen=True)
class Rule:
    """Reject rows where ``part / whole`` exceeds a cutoff calibrated between ``lenient`` and ``strict``."""

    name: str
    part: str
    whole: str
    lenient: float
    strict: float

    @property
    def ladder(self) -> list[float]:
        return np.geomspace(self.lenient, self.strict, NUM_THRESHOLD_LEVELS).tolist()

    @property
    def value(self) -> Column:
        return F.col(self.part) / F.greatest(self.whole, F.lit(1))


RULES = (
    Rule("symbols", "n_symbols", "n_words", lenient=3.0, strict=0.02),
    Rule("capitals", "n_capitals", "word_chars", lenient=0.9, strict=0.1),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", lenient=0.9, strict=0.1),
    Rule("repeated_words", "n_repeat_words", "n_words", lenient=0.3, strict=0.03),
    Rule("long_words", "word_chars", "n_words", lenient=40.0, strict=6.0),
    Rule("short_words", "n_words", "word_chars", lenient=0.9, strict=0.25),
)


@dataclass(frozen=True)
class Thresholds:
    """Cutoffs of the active rules for each value of the ``stratum`` column."""

    stratum: str
    rules: Sequence[Rule]
    cutoffs: Mapping[str, Mapping[str, float]]


def calibrate(
    signals_df: DataFrame,
    labels_df: DataFrame,
    stratum_col: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.9,
    rules: Sequence[Rule] = RULES,
    pool: bool = False,
) -> Thresholds:
    """Select cutoffs from the output of ``measure`` and all labels (``doc_id``, ``quality`` 0 or 1).

    With the given ``confidence``, simultaneously across strata, the rules reject at most
    ``max_false_rejection`` of the good texts that pass the base checks. No rules apply to strata
    that are null, unseen or have too few labels for certification. With ``pool``, these strata
    share cutoffs and the guarantee holds only for the pool as a whole. Null ids and labels are
    ignored. Duplicate texts count once, and are treated as good if any of their labels is good.
    """
    doc_labels_df = (
        labels_df.groupBy("doc_id").agg((F.max("quality") > 0).alias("good")).dropna()
    )
    rejecting_levels = F.array(*map(_first_rejecting_level, rules))
    labelled_df = materialize(
        signals_df.filter(~F.col("base_failed"))
        .select(
            "doc_id",
            "text_hash",
            F.col(stratum_col).cast("string").alias("stratum"),
            rejecting_levels.alias("rungs"),
        )
        .join(doc_labels_df, "doc_id")
        .groupBy("stratum", "text_hash", "rungs")
        .agg(F.max("good").alias("good"))
    )
    is_holdout = F.pmod("text_hash", F.lit(4)) > 0
    holdout_sizes_df = (
        labelled_df.filter(is_holdout & F.col("good"))
        .groupBy("stratum")
        .count()
        .dropna()
    )
    certifiable = _certifiable_strata(
        holdout_sizes_df, max_false_rejection, 1 - confidence
    )
    labelled_df = labelled_df.withColumn(
        "stratum",
        F.when(F.col("stratum").isin(certifiable), F.col("stratum")).otherwise(
            POOLED_STRATUM
        ),
    )
    strata = [*certifiable, POOLED_STRATUM] if pool else certifiable
    labelled_df = labelled_df.filter(F.col("stratum").isin(strata))

    levels_by_stratum = _choose_threshold_levels(
        labelled_df.filter(~is_holdout), strata, len(rules)
    )
    margins = _margin_counts(
        labelled_df.filter(is_holdout & F.col("good")), levels_by_stratum
    )
    cutoffs = {}
    for stratum, levels in levels_by_stratum.items():
        backoff = find_certified_backoff(
            margins[stratum],
            max_false_rejection,
            (1 - confidence) / len(levels_by_stratum),
        )
        certified_levels = (
            (rule, level - backoff) for rule, level in zip(rules, levels)
        )
        cutoffs[stratum] = {
            rule.name: rule.ladder[level - 1]
            for rule, level in certified_levels
            if level > 0
        }
    return Thresholds(stratum_col, rules, cutoffs)


def apply_thresholds(signals_df: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add ``failed_rules`` and ``kept`` to the output of ``measure``. A value equal to its cutoff passes.

    Each row is evaluated on its counts and stratum alone, so ids and duplicates have no effect.
    """
    cutoff_lookup = constant(thresholds.cutoffs, "map<string, map<string, double>>")
    cutoffs = F.coalesce(
        cutoff_lookup[F.col(thresholds.stratum).cast("string")],
        cutoff_lookup[POOLED_STRATUM],
    )
    failed_rules = F.array_compact(
        F.array(
            *(
                F.when(rule.value > cutoffs[rule.name], rule.name)
                for rule in thresholds.rules
            )
        )
    )
    return signals_df.withColumns(
        {
            "failed_rules": failed_rules,
            "kept": ~F.col("base_failed") & (F.size(failed_rules) == 0),
        }
    )


def binomial_tail(failures: int, trials: int, rate: float) -> float:
    """Return the exact probability P(X <= failures) for X ~ Binomial(trials, rate)."""
    k = np.arange(1, failures + 1)
    log_ratios = np.log((trials - k + 1) / k * rate / (1 - rate))
    return float(np.exp(trials * math.log1p(-rate) + np.cumsum([0, *log_ratios])).sum())


def find_certified_backoff(
    margin_counts: np.ndarray, rate: float, significance: float
) -> int:
    """Return the minimum number of levels to relax the rules by, according to the binomial test.

    ``margin_counts[i]`` is the number of good documents that need a backoff of ``i`` levels to pass.
    """
    trials = int(margin_counts.sum())
    backoff = NUM_THRESHOLD_LEVELS
    while (
        backoff
        and binomial_tail(int(margin_counts[backoff:].sum()), trials, rate)
        <= significance
    ):
        backoff -= 1
    return backoff


def _first_rejecting_level(rule: Rule) -> Column:
    return F.size(
        F.filter(
            constant(rule.ladder, "array<double>"), lambda cutoff: rule.value <= cutoff
        )
    )


def _certifiable_strata(
    holdout_sizes_df: DataFrame, rate: float, significance: float
) -> list[str]:
    """Return the largest strata whose holdouts would pass the test with one false rejection."""
    min_holdout_size = math.log(significance) / math.log1p(-rate)
    counts = collect_bounded(
        holdout_sizes_df.filter(F.col("count") >= min_holdout_size),
        MAX_STRATA,
        "the list of strata",
    )
    ranked = enumerate(
        sorted(counts, key=lambda row: (-row["count"], row.stratum)), start=1
    )
    return [
        stratum
        for rank, (stratum, size) in ranked
        if binomial_tail(1, size, rate) <= significance / (rank + 1)
    ]


def _choose_threshold_levels(
    train_df: DataFrame, strata: Sequence[str], n_rules: int
) -> dict[str, list[int]]:
    """Select the level with the highest cumulative gain for each stratum and rule.

    Ties resolve to the median level. If no level has a positive gain, 0 disables the rule.
    """
    gain = F.sum(F.when(F.col("good"), -FALSE_REJECTION_COST).otherwise(1))
    exploded_df = train_df.select(
        "stratum", "good", F.posexplode("rungs").alias("rule", "rung")
    )
    gains = {
        stratum: np.zeros((n_rules, NUM_THRESHOLD_LEVELS + 1), int)
        for stratum in strata
    }
    for stratum, rule, level, value in (
        exploded_df.groupBy("stratum", "rule", "rung").agg(gain).collect()
    ):
        gains[stratum][rule, level] = value

    def select_level(gain_by_level: np.ndarray) -> int:
        cumulative_gain = gain_by_level[:NUM_THRESHOLD_LEVELS].cumsum()
        best_indices = np.flatnonzero(cumulative_gain == cumulative_gain.max())
        return (
            int(best_indices[(len(best_indices) - 1) // 2]) + 1
            if cumulative_gain.max() > 0
            else 0
        )

    return {
        stratum: [select_level(rule_gains) for rule_gains in by_rule]
        for stratum, by_rule in gains.items()
    }


def _margin_counts(
    good_holdout_df: DataFrame, levels_by_stratum: dict[str, list[int]]
) -> dict[str, np.ndarray]:
    """Return a histogram per stratum of the backoff, in levels, that documents need to pass all rules."""
    levels = constant(levels_by_stratum, "map<string, array<int>>")[F.col("stratum")]
    margin = F.greatest(
        F.array_max(
            F.zip_with(
                levels, "rungs", lambda selected, rejecting: selected - rejecting
            )
        ),
        F.lit(0),
    )
    counts = defaultdict(lambda: np.zeros(NUM_THRESHOLD_LEVELS + 1, int))
    for stratum, backoff, n_docs in (
        good_holdout_df.groupBy("stratum", margin).count().collect()
    ):
        counts[stratum][backoff] = n_docs
    return counts
