import math
import random
from collections import Counter
from itertools import takewhile

import numpy as np
import pyarrow as pa
import pytest

from samplekin.llm import quality, queries
from samplekin.llm.quality import thresholds
from samplekin.llm.tables import read_table
from samplekin.session import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    documents,
    generate_text,
    uses_python_udf,
    add_conflicting_columns,
)


def compute_reference_counts(text):
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": len(b"".join(words).decode()),
        "n_symbols": sum(map(data.count, b"#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def test_counts_match_reference_implementation(spark):
    rng = random.Random(0)
    fuzz_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "<é>\t", " \n"], [9, 5, 2, 1, 1], k=n))
        for n in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        "w " * 8,
        "w " * 9,
        "w " * 100_000,
        f"{generate_text(1, 60_000)} {generate_text(1, 9)}",
    ]
    metrics_df = quality.measure(
        add_conflicting_columns(
            documents(spark, [(None, text) for text in texts]), "n_words", "base_failed"
        )
    )
    rows = metrics_df.collect()
    assert (
        len(rows) == len(texts)
        and conflicting_columns_preserved(rows)
        and not uses_python_udf(metrics_df)
    )
    for row in rows:
        assert compute_reference_counts(row.text).items() <= row.asDict().items()


def test_binomial_tail_is_exact():
    for failures, trials in [(0, 0), (0, 50), (3, 50), (50, 50), (20, 700)]:
        expected = sum(
            math.comb(trials, k) * 0.05**k * 0.95 ** (trials - k)
            for k in range(failures + 1)
        )
        assert thresholds.binomial_tail(failures, trials, 0.05) == pytest.approx(
            expected
        )


def test_risk_bound_holds_across_simulated_holdouts():
    probabilities = np.array([0.84, *[0.0101] * 15, 0.0085])
    holdouts = np.random.default_rng(0).multinomial(400, probabilities, size=500)
    risks = np.array(
        [
            probabilities[
                thresholds.find_certified_backoff(holdout, 0.05, 0.1) + 1 :
            ].sum()
            for holdout in holdouts
        ]
    )
    assert np.mean(risks > 0.05) <= 0.1 and np.median(risks) > 0.02


def test_cutoffs_are_calibrated_per_stratum(spark):
    def generate_symbol_text(seed):
        return generate_text(seed, 30).replace(" ", " # ")

    # Symbols indicate low-quality prose, but also appear in a sixth of the high-quality code.
    rows = [(generate_text(i, 30), "prose", 1) for i in range(300)] + [
        (generate_symbol_text(i), "prose", 0) for i in range(60)
    ]
    rows += [
        (generate_text(i, 30) if i % 6 else generate_symbol_text(i), "code", 1)
        for i in range(300)
    ]
    rows += [(generate_symbol_text(i), "code", 0) for i in range(300, 900)]
    rows += [
        (generate_symbol_text(i), lang, 0) for i in range(20) for lang in ("rare", None)
    ] + [(generate_text(0, 30), "rare", 1)] * 500
    rows += [(None, None, None), (generate_symbol_text(999), "prose", None)]
    texts, langs, labels = zip(*rows)
    labels_df = spark.createDataFrame(
        [*enumerate(labels), (None, 1), (0, 0), (0, 1)], "doc_id long, quality int"
    )
    metrics_df = quality.measure(
        add_conflicting_columns(
            documents(spark, enumerate(texts), lang=list(langs)), "kept"
        )
    )
    calibration = quality.calibrate(metrics_df, labels_df)
    results = quality.apply_thresholds(metrics_df, calibration).collect()
    assert set(calibration.cutoffs) == {
        "prose",
        "code",
    } and conflicting_columns_preserved(results)
    for row in results:
        is_low_quality = row.lang == "prose" and "#" in row.text
        assert row.kept == (bool(row.text) and not is_low_quality)
        assert row.failed_rules == ["symbols", "short_words"] * is_low_quality


def test_small_stratum_uses_pooled_cutoffs_only_when_enabled(spark):
    rows = [(generate_text(i, 30), f"prose{i % 8}", 1) for i in range(320)]
    rows += [
        (generate_text(i, 30).replace(" ", " # "), f"prose{i % 8}", 0)
        for i in range(80)
    ]
    rows += [
        (generate_text(-i, 30).replace(" ", " <> "), lang, 1)
        for i, lang in enumerate(["code", "code", None])
    ]
    texts, langs, labels = zip(*rows)
    labels_df = spark.createDataFrame(
        list(enumerate(labels)), "doc_id long, quality int"
    )
    metrics_df = materialize(
        quality.measure(documents(spark, enumerate(texts), lang=list(langs)))
    )
    for pool in (False, True):
        result_df = quality.apply_thresholds(
            metrics_df, quality.calibrate(metrics_df, labels_df, pool=pool)
        )
        assert [row.kept for row in result_df.filter("doc_id >= 400").collect()] == [
            not pool
        ] * 3


def test_selects_strictest_certified_cutoff_with_inclusive_boundary(spark):
    rule = thresholds.Rule("symbols", "n_symbols", "n_words", lenient=1, strict=0.05)
    rng = random.Random(0)
    rows = [(n, n, "en", False, rng.expovariate(12), 1, 1) for n in range(800)]
    rows += [
        (n, n, "en", False, rng.uniform(0.05, 1), 1, 0) for n in range(800, 80_000, 4)
    ]
    columns = (
        "doc_id",
        "text_hash",
        "lang",
        "base_failed",
        "n_symbols",
        "n_words",
        "quality",
    )
    labelled_df = spark.createDataFrame(pa.table(dict(zip(columns, zip(*rows)))))
    calibration = quality.calibrate(
        labelled_df.drop("quality"), labelled_df, rules=[rule]
    )

    def is_certified(cutoff):
        rejected = sum(value > cutoff for value in holdout)
        trials = len(holdout)
        return (
            sum(
                math.comb(trials, k) * 0.05**k * 0.95 ** (trials - k)
                for k in range(rejected + 1)
            )
            <= 0.1
        )

    holdout = [row[4] for row in rows if row[1] % 4]
    *_, strictest_cutoff = takewhile(is_certified, rule.ladder)
    assert (
        calibration.cutoffs == {"en": {"symbols": strictest_cutoff}}
        and strictest_cutoff > rule.strict
    )
    boundary_values = strictest_cutoff, math.nextafter(strictest_cutoff, 2)
    boundary_df = spark.createDataFrame(
        [("en", False, value, 1) for value in boundary_values], columns[2:6]
    )
    assert [
        row.kept for row in quality.apply_thresholds(boundary_df, calibration).collect()
    ] == [True, False]


def test_only_base_rules_apply_without_labels(spark):
    metrics_df = quality.measure(
        documents(
            spark,
            enumerate(["# " * 5, generate_text(0, 30).upper()]),
            lang=["en", None],
        )
    )
    calibration = quality.calibrate(
        metrics_df.limit(0), spark.createDataFrame([], "doc_id long, quality int")
    )
    assert dict(
        quality.apply_thresholds(metrics_df, calibration)
        .select("doc_id", "kept")
        .collect()
    ) == {0: False, 1: True}
    assert quality.apply_thresholds(metrics_df.limit(0), calibration).collect() == []


def test_retention_rates_on_sample_documents(spark, data_root):
    sample_dir = str(data_root / "sf0.1")
    result_df = queries.document_quality(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    retention_by_label = dict(
        result_df.filter("NOT base_failed")
        .selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert (
        retention_by_label[1] >= 0.95 and retention_by_label[0] <= 0.3
    ), retention_by_label
