from collections import Counter

from samplekin.llm import line_dedup
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import configured


def brute_force_line_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    first_doc_by_line = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        for line in (text or "").split("\n"):
            first_doc_by_line.setdefault(normalize(line), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or first_doc_by_line[normalize(line)] == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_dedup_handles_edge_cases_and_hot_line_across_partitions_and_batches(spark):
    hot_line = "Subscribe to our newsletter"
    rows = [
        (
            100 + i,
            f"{generate_text(i, 4)}\n{hot_line}\n{generate_text(i // 3, 5)}\n {hot_line.upper()}\t",
        )
        for i in range(300)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, start=10),
        (
            -5,
            "twice in its owner\ntwice in its owner\nnine char\nten chars!\nÉÉÉÉÉÉÉÉÉÉ",
        ),
        (2, "Twice in its owner\r\nnine char\nten chars!\néééééééééé\n😀😀😀😀😀"),
        (3, "😀😀😀😀😀\nonly in repeated rows"),
        (3, "😀😀😀😀😀\nonly in repeated rows"),
        (3, "only in repeated rows\nten chars!"),
        (None, f"{hot_line}\nonly without an id"),
        (None, "only without an id"),
        (2**62, hot_line),
        (999, "\n".join(generate_text(i % 7000, 4) for i in range(20_000))),
    ]
    with configured(
        spark,
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        actual = line_dedup.dedup_lines(
            add_conflicting_columns(documents(spark, rows), "n_lines")
        ).collect()
        actual_without_long_doc = line_dedup.dedup_lines(
            documents(spark, rows[:-1])
        ).collect()
    assert Counter(
        (r.doc_id, r.text, r.n_lines, r.n_dropped) for r in actual
    ) == Counter(brute_force_line_dedup(rows))
    assert Counter(map(tuple, actual_without_long_doc)) == Counter(
        brute_force_line_dedup(rows[:-1])
    )
    assert conflicting_columns_preserved(actual)


def test_bitmaps_are_compact_and_only_built_for_documents_with_dropped_lines(spark):
    docs = documents(
        spark, [(1, "a line in common"), (2, "a line in common\n" * 50_000)]
    )
    [bitmap] = line_dedup.build_keep_bitmaps(docs).collect()
    assert (bitmap.doc_id, bitmap.n_dropped) == (2, 50_000)
    assert len(bitmap.keep_bitmap) < 50


def test_empty_table(spark):
    assert line_dedup.dedup_lines(documents(spark, [])).collect() == []
