"""Predictions and metrics computed from a sample's per-label logits."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def threshold_logits(logits: str) -> Column:
    """Return 1 for each label with probability above 0.5, otherwise 0."""
    return F.expr(f"transform({logits}, z -> int(z > 0))")


def predicted_codes(logits: str) -> Column:
    """Return the codes of labels with probability above 0.5, in ascending order."""
    return F.expr(
        f"array_compact(transform({logits}, (z, code) -> if(z > 0, code, NULL)))"
    )


def sample_loss(logits: str, true_codes: str) -> Column:
    """Compute numerically stable sigmoid cross-entropy against the true codes, averaged over labels."""
    label_losses = f"""transform(CAST({logits} AS array<double>), (z, code) ->
        greatest(z, 0D) - if(array_contains({true_codes}, code), z, 0D) + log1p(exp(-abs(z))))"""
    return F.expr(
        f"aggregate({label_losses}, 0D, (total, term) -> total + term) / size({logits})"
    )


def is_exact_match(logits: str, true_codes: str) -> Column:
    """Check whether every label, positive or negative, is predicted correctly."""
    label_matches = f"transform({logits}, (z, code) -> (z > 0) = array_contains({true_codes}, code))"
    return F.expr(f"array_min({label_matches})")


def euclidean_distance(left: str, right: str) -> Column:
    """Compute the Euclidean distance between two vector columns, bit-identical to the neighbour search."""
    diffs = f"zip_with({left}, {right}, (a, b) -> double(a) - double(b))"
    return F.expr(f"sqrt(aggregate({diffs}, 0D, (total, gap) -> total + gap * gap))")
