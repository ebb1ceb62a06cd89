import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from samplekin.llm import mixture, queries
from samplekin.llm.mixture import Budget
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import configured, create_df, read_table, collect_sorted_rows

WEIGHTS_SCHEMA = "source string, weight double"


def count_words(text):
    return len((text or "").encode().split())


def compute_exact_targets(texts, sources):
    sizes = Counter()
    for text, source in zip(texts, sources):
        sizes[source] += count_words(text)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, targets = {
        source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)
    }, {}
    while weights:
        words_per_weight = (
            Fraction(3, 2) * sizes.total() - sum(targets.values())
        ) / sum(weights.values())
        capped_targets = {
            name: 2 * sizes[name]
            for name in weights
            if words_per_weight * weights[name] > 2 * sizes[name]
        }
        targets |= capped_targets or {
            source: words_per_weight * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return {
        source: (sizes[source], pytest.approx(float(targets[source])))
        for source in sizes
    }


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(n, generate_text(n, n % 23), "hot") for n in range(300)]
    rows += [
        (300 + n, generate_text(n, 30), source)
        for n, source in enumerate(["", "Z", "😀", "￮", None] * 9)
    ]
    rows += [(None, text, "odd") for text in EDGE_CASE_TEXTS * 2] + [
        (7, generate_text(7, 9), "hot")
    ] * 20
    rows += [(900, generate_text(9, 30_000), "long"), (901, None, "mute")]
    return rows, documents(
        spark, [row[:2] for row in rows], source=[row[2] for row in rows]
    )


def test_plan_matches_reference_allocation_on_edge_cases(spark, odd):
    rows, docs = odd
    weights = mixture.assign_cyclic_weights(docs, (3, 1, 2))
    plan = mixture.plan_mix(
        add_conflicting_columns(docs, "size", "group"), weights
    ).collect()
    assert collect_sorted_rows(row[:3] for row in plan) == collect_sorted_rows(
        (n, source, count_words(text)) for n, text, source in rows
    )
    targets = compute_exact_targets(*list(zip(*rows))[1:])
    assert all((row.source_size, row.target) == targets[row.source] for row in plan)

    for source in targets:
        source_rows = sorted(
            (row for row in plan if row.source == source),
            key=lambda r: (r.sampling_key, -r.taken),
        )
        expected_counts = [0] * len(source_rows)
        remaining = math.floor(source_rows[0].target + 0.5)
        for index in [*range(len(source_rows))] * 2:
            allocated = min(source_rows[index].size, remaining)
            expected_counts[index], remaining = (
                expected_counts[index] + allocated,
                remaining - allocated,
            )
        assert [row.taken for row in source_rows] == expected_counts and not remaining

    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert collect_sorted_rows(
            mixture.plan_mix(docs.repartition(7), weights)
        ) == collect_sorted_rows(plan)


@pytest.mark.parametrize("broadcast_rows", [mixture.MAX_BROADCAST_ROWS, 0])
def test_mix_word_counts_match_plan(odd, monkeypatch, broadcast_rows):
    monkeypatch.setattr(mixture, "MAX_BROADCAST_ROWS", broadcast_rows)
    rows, docs = odd
    weights = mixture.assign_cyclic_weights(docs, (3, 1, 2))
    planned_counts = Counter()
    actual_counts = Counter()
    for row in mixture.plan_mix(docs, weights).collect():
        planned_counts[row.doc_id] += row.taken
    for row in mixture.mix_documents(docs, weights).collect():
        actual_counts[row.doc_id] += count_words(row.text)
        assert row.epoch in (0, 1)
        assert any(
            doc_id == row.doc_id and (text or "").startswith(row.text)
            for doc_id, text, _ in rows
        )
    assert actual_counts == planned_counts


def test_budget_cutoff_within_duplicate_rows(spark):
    docs = add_conflicting_columns(
        documents(spark, [(None, " a b c d\n")] * 5, source=[None] * 5), "turn", "epoch"
    )
    mix_df = mixture.mix_documents(
        docs, mixture.assign_cyclic_weights(docs, [1]), quality=F.lit(0)
    )
    row_counts = Counter((row.epoch, row.text) for row in mix_df.collect())
    assert row_counts == {(0, " a b c d\n"): 5, (1, " a b c d\n"): 2, (1, " a b"): 1}


def test_first_sample_is_weighted_by_quality(spark):
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id", "'word' AS text", "string(id div 4) AS source"
    )
    quality = F.expr("array(3, 1, 0, NULL)[doc_id % 4]")
    plan_df = mixture.plan_mix(
        docs, mixture.assign_cyclic_weights(docs, [1]), Budget(share=0.25), quality
    )
    sample_counts = Counter(
        row.doc_id % 4 for row in plan_df.filter("taken > 0").collect()
    )
    assert (
        sample_counts.keys() == {0, 1}
        and sample_counts.total() == 3_000
        and sample_counts[0] == pytest.approx(2_250, abs=80)
    )


def test_unweighted_sources_are_not_sampled_and_weighted_sources_are_capped(spark):
    docs = documents(
        spark, enumerate(["a b"] * 4), source=["wanted", "unlisted", "zero", "null"]
    )
    weights = [("wanted", 1), ("wanted", 1), ("zero", 0), ("null", None), ("absent", 5)]
    plan_df = mixture.plan_mix(docs, create_df(spark, weights, WEIGHTS_SCHEMA))
    assert collect_sorted_rows(plan_df.select("doc_id", "taken")) == [
        (0, 4),
        (1, 0),
        (2, 0),
        (3, 0),
    ]


def test_sample_sources_meet_targets(spark, data_dir):
    docs = read_table(data_dir, "documents")
    targets = compute_exact_targets(
        [doc["text"] for doc in docs], [doc["source"] for doc in docs]
    )
    plan = queries.source_mix(spark, data_dir).collect()
    allocated_words = defaultdict(int)
    for row in plan:
        assert (row.source_size, row.target) == targets[
            row.source
        ] and 0 <= row.taken <= 2 * row.size
        allocated_words[row.source, row.target] += row.taken
    assert len(plan) == len(docs) and all(
        abs(total - target) <= 0.5 for (_, target), total in allocated_words.items()
    )


def test_empty_table(spark):
    docs = documents(spark, [], source=[])
    assert (
        mixture.mix_documents(docs, mixture.assign_cyclic_weights(docs, [1])).collect()
        == []
    )
