"""Measure how well signature rules predict malware families."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplekin.functions.reports import matched_rules
from samplekin.functions.sql import constant
from samplekin.operators.reports import (
    decompress_reports,
    drop_empty_yara,
    filter_service,
    sample_labels,
)
from samplekin.schemas import SIGNATURE_SERVICE
from samplekin.taxonomy import Taxonomy


def extract_sample_rules(results_df: DataFrame) -> DataFrame:
    """Return distinct ``sha256, rule_name`` pairs, parsing reports before the shuffle and skipping corrupt ones."""
    reports_df = drop_empty_yara(
        decompress_reports(filter_service(results_df, SIGNATURE_SERVICE))
    )
    return reports_df.select(
        "sha256", F.explode(matched_rules("report_text")).alias("rule_name")
    ).distinct()


def scanned_samples(
    catalog_df: DataFrame, objects_df: DataFrame, taxonomy: Taxonomy
) -> DataFrame:
    """Return ``sha256`` and distinct ``families`` for non-benign samples with a catalogued signature scan."""
    families_expr = f"array_intersect(labels, {constant(taxonomy.families, 'array<string>')}) AS families"
    labelled_df = sample_labels(objects_df).selectExpr("sha256", families_expr)
    return labelled_df.join(
        filter_service(catalog_df, SIGNATURE_SERVICE), "sha256", "left_semi"
    )


def rule_family_metrics(rules_df: DataFrame, scanned_df: DataFrame) -> DataFrame:
    """Compute counts, precision and recall for each rule and family that share a sample.

    The inputs come from ``extract_sample_rules`` and ``scanned_samples``. Precision is computed over all
    samples matching the rule, with or without a family, and recall over all scanned samples of the family.
    """
    # Also count each sample under a null family to get the per-rule total in the same pass.
    counts_df = (
        rules_df.join(scanned_df.hint("merge"), "sha256")
        .selectExpr("rule_name", "explode(array_append(families, NULL)) AS family")
        .groupBy("rule_name", "family")
        .agg(F.expr("count(*) AS samples"))
        .selectExpr("*", "max(samples) OVER (PARTITION BY rule_name) AS rule_samples")
    )
    # The taxonomy size bounds both this broadcast table and the window partitions above.
    family_counts_df = (
        scanned_df.selectExpr("explode(families) AS family").groupBy("family").count()
    )
    return counts_df.join(F.broadcast(family_counts_df), "family").selectExpr(
        "rule_name",
        "family",
        "samples",
        "rule_samples",
        "count AS family_samples",
        "samples / rule_samples AS rule_precision",
        "samples / count AS rule_recall",
    )
