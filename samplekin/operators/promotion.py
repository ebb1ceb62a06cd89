"""Promotion checks that compare a retrained model with its baseline.

Retraining uses only the new samples, so it can fail in two ways. It may not learn from them, which the
held-out folds detect, or it may regress on earlier samples (catastrophic forgetting), which they cannot:
a model retrained on a single family learns to always predict it, and scores perfectly on the new data.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplekin.functions.logits import is_exact_match
from samplekin.model import Model
from samplekin.operators import scoring


class AccuracyComparison(NamedTuple):
    """Exact-match accuracy before and after retraining; None if there were no samples to evaluate.

    Accuracy on the ``new`` samples is measured on held-out folds. The baseline may have been trained on
    the ``earlier`` samples, which inflates its accuracy, so a small drop there is expected.
    """

    new_before: float | None = None
    new_after: float | None = None
    earlier_before: float | None = None
    earlier_after: float | None = None

    def passes(self, max_drop: float) -> bool:
        """Return True if neither accuracy drops by more than ``max_drop``."""
        pairs = (self.new_before, self.new_after), (
            self.earlier_before,
            self.earlier_after,
        )
        # Round so that floating-point error cannot fail a drop exactly at the threshold.
        return all(
            round(before - after, 12) <= max_drop
            for before, after in pairs
            if before is not None
        )


def compute_retention(
    examples_df: DataFrame, baseline: Model, candidate: Model
) -> DataFrame:
    """Count per ``stratum`` the samples, each model's exact matches, and the matches unique to each model.

    Both models score in one pass, and only the counts are shuffled.
    """
    scored_df = examples_df.withColumns(
        {"before": scoring.logits(baseline), "after": scoring.logits(candidate)}
    )
    evaluated_df = scored_df.select(
        "stratum",
        is_exact_match("before", "label_codes").alias("was_right"),
        is_exact_match("after", "label_codes").alias("is_right"),
    )
    return evaluated_df.groupBy("stratum").agg(
        F.expr("count(*) AS samples"),
        F.expr("count_if(was_right) AS right_before"),
        F.expr("count_if(is_right) AS right_after"),
        F.expr("count_if(was_right AND NOT is_right) AS forgotten"),
        F.expr("count_if(is_right AND NOT was_right) AS gained"),
    )


def compare_models(
    earlier_df: DataFrame,
    baseline: Model,
    candidate: Model,
    fold_metrics_df: DataFrame | None = None,
) -> AccuracyComparison:
    """Evaluate both models on ``earlier_df`` and average the held-out accuracies, weighted by fold size."""
    accuracy_df = compute_retention(earlier_df, baseline, candidate).selectExpr(
        *(
            f"try_divide(sum(right_{suffix}), sum(samples)) AS earlier_{suffix}"
            for suffix in ("before", "after")
        )
    )
    accuracies = accuracy_df.first().asDict()
    if fold_metrics_df is not None:
        weighted_mean_sql = (
            "try_divide(sum(accuracy_{0} * test_rows), sum(test_rows)) AS new_{0}"
        )
        accuracies |= (
            fold_metrics_df.selectExpr(
                weighted_mean_sql.format("before"), weighted_mean_sql.format("after")
            )
            .first()
            .asDict()
        )
    return AccuracyComparison(**accuracies)
