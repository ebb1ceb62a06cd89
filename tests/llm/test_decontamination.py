"""All questions and person names in these tests are synthetic."""

import random

import pytest

from samplekin.llm import decontamination, queries
from samplekin.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    documents,
    generate_text,
    uses_python_udf,
    add_conflicting_columns,
)

SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market and then another {3} {4} to the house of {1}. "
    "If {5} comes back by the same road, how many {4} does {6} walk in all?"
)
WALK_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", "Anna", "3", "12", "miles", "Tom", "Tom"
)
APPLES_TEMPLATE = "Today {0} has 5 apples and {1} asks {0} for 2 of them, so {0} hands them over. How many are {0}'s now?"
PASSAGE = generate_text(1, 60)
SHORT = "why is glass called transparent"
BENCHMARK_ITEMS = [
    (1, WALK_QUESTION),
    (2, PASSAGE),
    (2, PASSAGE),
    (7, PASSAGE),
    (3, SHORT),
    (4, None),
    (5, ""),
    (6, "the end"),
]
BENCHMARK_ITEMS += [
    (8, " ".join(map(str, range(20)))),
    (None, generate_text(2, 20)),
    (9, APPLES_TEMPLATE.format("Tom", "Sue Ann")),
]

CONTAMINATED_CASES = {
    f"{generate_text(3, 30_000)} {WALK_QUESTION} {generate_text(4, 9)}": (1, False),
    WALK_QUESTION.upper().replace(" ", "!!\n"): (1, False),
    WALK_QUESTION.lower(): (1, False),
    WALK_QUESTION.title(): (1, False),
    QUESTION_TEMPLATE.format(
        "Priya", "Ben", "seven", "1,250.5", "km", "Priya", "Priya"
    ): (1, True),
    " ".join(
        QUESTION_TEMPLATE.format(name, "Ben", "1", "2", "m", name, name)
        for name in ("Kim", "Lee")
    ): (1, True),
    QUESTION_TEMPLATE.format(
        "Anna Zed", "Ben Ali Roy", "twenty five", "2", "m", "Anna Zed", "Anna Zed"
    ): (1, True),
    APPLES_TEMPLATE.format("Mary Jane", "Kim"): (9, True),
    " ".join(PASSAGE.split()[20:33]): (2, False),
    f"{PASSAGE[:200]} inserted {PASSAGE[200:]}": (2, False),
    f"So, {SHORT}?": (3, False),
    ", ".join(map(str, range(20))): (8, False),
    generate_text(2, 20): (None, False),
}
CLEAN_TEXTS = [
    *EDGE_CASE_TEXTS,
    QUESTION_TEMPLATE.format("Priya", "Ben", "7", "9", "km", "Olga", "Kim"),
    " ".join(PASSAGE.split()[20:30]),
    " ".join(map(str, range(100, 200))),
    "and that was the end",
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (doc_id, text)
        for text in [*CONTAMINATED_CASES, *CLEAN_TEXTS]
        for doc_id in (None, 5, 5)
    ]
    return add_conflicting_columns(documents(spark, rows), "coverage")


@pytest.mark.parametrize("broadcast_limit", [decontamination.MAX_BROADCAST_WINDOWS, 0])
def test_copies_and_consistent_variants_are_flagged(
    docs, benchmark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", broadcast_limit)
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", broadcast_limit)
    rows = decontamination.flag_contaminated(docs, benchmark).collect()
    assert len(rows) == 3 * (
        len(CONTAMINATED_CASES) + len(CLEAN_TEXTS)
    ) and conflicting_columns_preserved(rows)
    assert {
        row.text[-300:]: (row.item_id, row.reparameterised)
        for row in rows
        if row.contaminated
    } == {text[-300:]: expected for text, expected in CONTAMINATED_CASES.items()}
    assert all(
        row.n_items == (row.text in CONTAMINATED_CASES) + (row.item_id == 2)
        for row in rows
    )


def test_drop_contaminated_preserves_clean_rows(docs, benchmark):
    clean_df = decontamination.drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert sorted(str(row.text) for row in clean_df.collect()) == sorted(
        map(str, 3 * CLEAN_TEXTS)
    )


def test_duplicate_items_are_matched_once_and_all_counted(spark):
    duplicates_df = spark.createDataFrame(
        [(None, WALK_QUESTION), *((i, WALK_QUESTION) for i in range(3, 3_000))], SCHEMA
    )
    matches = decontamination.find_matches(
        documents(spark, [(1, WALK_QUESTION), (2, PASSAGE)]), duplicates_df
    ).collect()
    assert [(row.doc_id, row.item_id, row.n_items) for row in matches] == [
        (1, 3, 2_998)
    ]


def test_shared_instruction_alone_produces_no_candidates_or_matches(spark, monkeypatch):
    instruction = generate_text(0, 18)
    original_align = decontamination._aligned_words
    candidate_counts = []
    items = [(n, f"{instruction} {generate_text(n, 30)}") for n in range(1, 301)] + [
        (301, f"{instruction} why not")
    ]
    # Repeat one question with different numbers so that all of its windows are high-frequency.
    items += [
        (400 + n, QUESTION_TEMPLATE.format("Tom", "Anna", n, 12, "miles", "Tom", "Tom"))
        for n in range(12)
    ]
    texts = [
        f"{generate_text(1_000 + n, 9)} {instruction} {generate_text(2_000 + n, 9)}"
        for n in range(300)
    ]
    texts += [
        items[4][1],
        generate_text(7, 30),
        items[300][1],
        WALK_QUESTION,
        WALK_QUESTION[:100],
    ]

    def align_spy(hits, rules):
        candidate_counts.append(hits.select("key", "item").distinct().count())
        return original_align(hits, rules)

    monkeypatch.setattr(decontamination, "_aligned_words", align_spy)
    docs = documents(spark, enumerate(texts))
    matches_df = decontamination.find_matches(
        docs, spark.createDataFrame(items, SCHEMA)
    )
    expected = [(300, 5), (301, 7), (302, 301), *((303, 400 + n) for n in range(12))]
    assert sorted((row.doc_id, row.item_id) for row in matches_df.collect()) == expected
    assert candidate_counts == [3 + 2 * 12]


def test_template_variants_match_reference_slot_consistency_check(spark, benchmark):
    rng = random.Random(0)
    original_values = "Tom 3 miles 12 miles Anna If Tom miles Tom".split()
    template = QUESTION_TEMPLATE.format(
        "{}", "{}", "{}", "{}", "{}", "{}", "{}"
    ).replace("If", "{}")
    replacements = {
        "Tom": ["Kim", "Kim", "Lee"],
        "miles": ["km", "km", "feet"],
        "3": ["4", "ten"],
        "12": ["7"],
    }
    variants = [
        [rng.choice(replacements.get(value, [value])) for value in original_values]
        for _ in range(80)
    ]

    def is_consistent(variant):
        slots = [pair for pair in zip(original_values, variant) if pair[0] != "If"]
        slot_is_consistent = [
            len({new for old, new in slots if old == value}) == 1 for value, _ in slots
        ]
        return sum(slot_is_consistent) >= 0.75 * len(slots)

    docs = documents(
        spark, enumerate(template.format(*variant) for variant in variants)
    )
    flagged_ids = {
        row.doc_id for row in decontamination.find_matches(docs, benchmark).collect()
    }
    assert 0 < len(flagged_ids) < 80 and flagged_ids == {
        n for n, variant in enumerate(variants) if is_consistent(variant)
    }


def test_coverage_tie_resolves_to_smallest_item_id(spark):
    items_df = spark.createDataFrame([(5, PASSAGE), (4, generate_text(2, 20))], SCHEMA)
    docs = documents(spark, [(1, f"{PASSAGE} {generate_text(2, 20)}")])
    [row] = decontamination.flag_contaminated(docs, items_df).collect()
    assert (row.n_items, row.item_id, row.coverage) == (2, 4, 1)


def test_empty_tables(docs, benchmark):
    matches_df = decontamination.find_matches(docs, benchmark.limit(0))
    assert not uses_python_udf(matches_df) and matches_df.collect() == []
    assert decontamination.flag_contaminated(docs.limit(0), benchmark).collect() == []


def test_sample_document_flags_match_substring_search(spark, data_dir):
    def normalize(text):
        return "".join(filter(str.isalpha, text.casefold()))

    items = [
        normalize(row.text)
        for row in read_table(spark, data_dir, "benchmark").collect()
    ]
    texts = {
        row.doc_id: normalize(row.text)
        for row in read_table(spark, data_dir, "documents").collect()
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, data_dir).collect()
        if row.contaminated
    }
    assert flagged_ids and flagged_ids == {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
