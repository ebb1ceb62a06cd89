"""All names, numbers, addresses and keys in these tests are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from samplekin.llm import pii, queries
from samplekin.llm.pii import label_model
from samplekin.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    documents,
    uses_python_udf,
    add_conflicting_columns,
)


def find_baseline_spans(text):
    def extract_digits(span):
        return [int(digit) for digit in re.findall("[0-9]", span)]

    def passes_luhn(span):
        return (
            sum(
                sum(divmod(d * (1 + i % 2), 10))
                for i, d in enumerate(reversed(extract_digits(span)))
            )
            % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda span: max(map(int, span.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda span: 12 <= len(extract_digits(span)) <= 19 and passes_luhn(span),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda span: 9 <= len(extract_digits(span)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in detectors.items()
        for m in re.finditer(pattern, text or "")
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


ADDITIONAL_PII_CASES = {
    'api_token = "0123456789abcdef0123456789abcdef"': (
        "secret",
        "0123456789abcdef0123456789abcdef",
    ),
    "😀 call (555) 010-9999 today": ("phone", "(555) 010-9999"),
    "write to sam [at] example [dot] org": ("email", "sam [at] example [dot] org"),
    "from 2001:db8::8a2e:370:7334 at noon": ("ip", "2001:db8::8a2e:370:7334"),
    "SSN 123-45-6789.": ("national_id", "123-45-6789"),
    "pay to GB82 WEST 1234 5698 7654 32 now": ("iban", "GB82 WEST 1234 5698 7654 32"),
    "born on 1990-02-03": ("birth_date", "1990-02-03"),
    "lives at 12 Example Street, in town": ("address", "12 Example Street"),
    "Dear Zorblat Quuxington, hello": ("name", "Zorblat Quuxington"),
    "we met Mary Placeholder there": ("name", "Mary Placeholder"),
}
NON_PII_TEXTS = [
    "commit 0123456789abcdef0123456789abcdef01234567",
    "order number 9234567890123450",
    "the New York office opened on 2020-01-02 at 10:30:15",
    "version 1.2.3.999, and invoice 555-010-9999",
]


@pytest.fixture(scope="module")
def found(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b.c",
        "@",
        "x@y.z",
        ".",
        "-",
        " ",
        "+",
        "+1",
        "(",
        "_",
        "1",
        "25",
        "256",
        "0007",
        "1.2.3",
        "é",
        "😀",
        "\n",
    ]
    fragments += ["4111111111111111", "4111 1111 1111 1111", "555 0100"]
    fuzz_texts = ["".join(rng.choices(fragments, k=25)) for _ in range(400)]
    texts = [
        *EDGE_CASE_TEXTS,
        *ADDITIONAL_PII_CASES,
        *ADDITIONAL_PII_CASES,
        *NON_PII_TEXTS,
        *fuzz_texts,
        "call +1 (555) 010-9999",
    ]
    docs = add_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "spans"
    )
    result_df = pii.find_spans(docs, pii.fit_span_model(docs))
    assert not uses_python_udf(result_df)
    rows = result_df.collect()
    assert len(rows) == len(texts) and conflicting_columns_preserved(rows)
    return {row.text: row.spans for row in rows}


def test_base_spans_match_reference_regexes(found):
    assert {
        span.kind for spans in found.values() for span in spans if span.base
    } == set(pii.BASE_KINDS)
    for text, spans in found.items():
        assert [span[:3] for span in spans if span.base] == find_baseline_spans(
            text
        ), text


def test_classifier_detects_additional_spans(found):
    assert {
        text: [(s.kind, text[s.start : s.end]) for s in found[text]]
        for text in ADDITIONAL_PII_CASES
    } == {text: [span] for text, span in ADDITIONAL_PII_CASES.items()}
    assert [span[:3] for span in found["call +1 (555) 010-9999"]] == [("phone", 5, 22)]


def test_non_pii_texts_have_no_spans(found):
    assert {
        text: found[text] for text in [*NON_PII_TEXTS, *EDGE_CASE_TEXTS] if found[text]
    } == {}


def test_long_texts_with_model_fitted_on_empty_table(spark):
    texts = [
        "a" * 200_000 + " @",
        "1" * 100_000,
        "1 " * 50_000,
        "x@" + "y." * 50_000,
        "a@b.org, " * 5_000,
    ]
    model = pii.fit_span_model(documents(spark, []))
    span_counts_df = pii.find_spans(
        documents(spark, enumerate(texts)), model
    ).selectExpr("doc_id", "size(spans)")
    assert sorted(map(tuple, span_counts_df.collect())) == list(
        enumerate([0, 0, 0, 1, 5_000])
    )


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.choice([-1, 1], (20_000, 1))
    reliabilities = np.array([0.95, 0.9, 0.75, 0.8, 0.99, 0.72])
    votes = np.where(
        rng.random((20_000, 6)) < reliabilities, true_labels, -true_labels
    ) * (rng.random((20_000, 6)) < 0.7)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = label_model.fit(patterns, counts)
    assert list(model.reliabilities.values()) == pytest.approx(reliabilities, abs=0.02)
    assert np.mean(np.sign(votes @ model.weights) == true_labels[:, 0]) > np.mean(
        np.sign(votes.sum(axis=1)) == true_labels[:, 0]
    )


def test_label_model_converges_to_em_fixed_point():
    rng = np.random.default_rng(1)
    n_labellers = len(label_model.LABELLERS)
    true_labels = rng.choice([-1, 1], (3_000, 1))
    votes = true_labels * rng.choice(
        [1, 0, -1], (3_000, n_labellers), p=[0.6, 0.3, 0.1]
    )
    patterns, pattern_indices, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    reliabilities, posteriors = label_model.aggregate_votes(patterns, counts)
    span_posteriors = posteriors[pattern_indices]
    prior_votes = label_model.PRIOR_VOTES
    base_rate = (span_posteriors.sum() + prior_votes / 2) / (len(votes) + prior_votes)
    for pattern, posterior in zip(patterns, posteriors):
        p_pii, p_non_pii = base_rate, 1 - base_rate
        for vote, p_correct in zip(pattern, reliabilities):
            p_pii *= {1: p_correct, 0: 1, -1: 1 - p_correct}[vote]
            p_non_pii *= {1: 1 - p_correct, 0: 1, -1: p_correct}[vote]
        assert posterior == pytest.approx(p_pii / (p_pii + p_non_pii), abs=1e-5)
    for labeller_votes, prior_reliability, reliability in zip(
        votes.T, label_model.LABELLERS.values(), reliabilities
    ):
        p_correct = [
            prob if vote > 0 else 1 - prob
            for vote, prob in zip(labeller_votes, span_posteriors)
            if vote
        ]
        assert reliability == pytest.approx(
            (sum(p_correct) + prior_votes * prior_reliability)
            / (len(p_correct) + prior_votes)
        )
    predicted_probs = 1 / (
        1 + np.exp(-patterns @ label_model.fit(patterns, counts).weights)
    )
    assert predicted_probs == pytest.approx(posteriors, abs=0.02)


def test_pii_report_on_sample_documents(spark, data_dir):
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    for row in queries.personal_data(spark, data_dir).collect():
        spans = find_baseline_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in pii.BASE_KINDS
        )
        assert not row.spans or re.search("[0-9]", texts[row.doc_id])


def test_redaction_replaces_only_detected_spans(spark):
    expected = {text: text for text in [*EDGE_CASE_TEXTS, *NON_PII_TEXTS]} | {
        "😀 sam@example.org, 𝔘 at 192.0.2.1": "😀 <email>, 𝔘 at <ip>",
        "192.0.2.1@example.org overlaps": "<email> overlaps",
        "a@example.org\n" * 300: "<email>\n" * 300,
    }
    docs = add_conflicting_columns(
        documents(spark, [(None, text) for text in expected]), "redacted"
    )
    redacted_df = pii.redact(pii.find_spans(docs, pii.fit_span_model(docs)))
    rows = redacted_df.collect()
    assert {row.text: row.redacted for row in rows} == expected
    assert conflicting_columns_preserved(rows) and not uses_python_udf(redacted_df)
