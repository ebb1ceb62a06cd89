"""Extract, classify and redact candidate PII spans.

Training and inference each take one scan. All text processing is row-local, and only vote pattern
counts are shuffled.
"""

import operator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samplekin.llm.arrays import constant, let, prefix_scan
from samplekin.llm.pii import label_model
from samplekin.llm.pii.kinds import NEGATIVE_CUE, PII_TYPES, PiiType
from samplekin.llm.pii.label_model import LABELLERS, SpanClassifier
from samplekin.llm.rows import (
    carry,
    expand_struct,
    build_struct,
    restore_columns,
    text_or_empty,
)

CONTEXT_CHARS = 40

# One vote per labelling function, plus an assignment flag, a quote flag and an intercept.
_NUM_FEATURES = len(LABELLERS) + 3

# One classifier per entry in ``PII_TYPES``, since each has its own labelling rules.
type SpanModel = tuple[SpanClassifier, ...]


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Estimate labelling function accuracies from all of ``docs``, and train the span classifiers."""
    candidates = _with_candidates(docs.select("text")).select(F.inline("candidates"))
    counts_by_type: list[dict[tuple[int, ...], int]] = [{} for _ in PII_TYPES]
    for type_index, features, count in sorted(
        candidates.groupBy("source", "features").count().collect()
    ):
        counts_by_type[type_index][tuple(features)] = count
    return tuple(
        label_model.fit(
            np.reshape(list(counts), (-1, _NUM_FEATURES)), list(counts.values())
        )
        for counts in counts_by_type
    )


def find_spans(docs: DataFrame, model: SpanModel, min_score: float = 0.5) -> DataFrame:
    """Add a ``spans`` column to ``docs``: an array of ``kind, start, end, base, score``, ordered by start.

    Offsets are zero-based code points, and ``end`` is exclusive. Well-formed email addresses, IPv4
    addresses, card numbers and international phone numbers are always reported, as ``base`` spans.
    Other candidates are reported if they score above ``min_score`` and are not contained in an
    earlier span.

    A null or empty text has no spans. Each row is processed independently and without truncation,
    so IDs and duplicate rows do not affect the result.
    """

    def score_candidate(candidate: Column) -> Column:
        weights = constant(
            [classifier.weights for classifier in model], "array<array<double>>"
        )[candidate.source]
        terms = F.zip_with(
            candidate.features, weights, lambda value, weight: value * weight
        )
        score = 1 / (
            1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term))
        )
        type_name = F.get(
            F.lit([pii_type.name for pii_type in PII_TYPES]), candidate.source
        )
        return build_struct(
            kind=type_name,
            start=candidate.start,
            end=candidate.end,
            base=candidate.base,
            score=score,
        )

    def drop_nested_spans(spans: Column) -> Column:
        return let(
            prefix_scan(spans.end, F.greatest),
            lambda max_ends: F.filter(
                spans,
                lambda span, i: span.base
                | (i == 0)
                | (span.end > F.get(max_ends, i - 1)),
            ),
        )

    scored = F.transform(F.sort_array("candidates"), score_candidate)
    accepted = F.filter(scored, lambda span: span.base | (span.score > min_score))
    return restore_columns(
        expand_struct(
            _with_candidates(docs), build_struct(spans=let(accepted, drop_nested_spans))
        ),
        "spans",
    )


def redact(docs: DataFrame) -> DataFrame:
    """Add a ``redacted`` column to the output of ``find_spans``, replacing each span with ``<kind>``.

    Overlapping spans are merged and use the first span's kind. Texts without spans, including null
    and empty texts, are returned unchanged.
    """
    working_df = carry(docs, text=F.col("text"), spans=F.col("spans"))

    def replace_spans(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def redact_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            placeholder = F.concat(F.lit("<"), span.kind, F.lit(">"))
            return F.when(
                span.start >= prev_end,
                F.concat(slice_text(prev_end, span.start), placeholder),
            )

        suffix = slice_text(F.array_max(max_ends), F.size(chars))
        return F.concat_ws("", F.transform("spans", redact_segment), suffix)

    # Slicing a character array is O(slice length), whereas taking a substring is O(text length).
    chars = F.split("text", "")
    max_ends = prefix_scan(F.col("spans.end"), F.greatest)
    redacted = let(
        chars,
        lambda chars: let(max_ends, lambda max_ends: replace_spans(chars, max_ends)),
    )
    return restore_columns(
        working_df,
        redacted=F.when(F.size("spans") > 0, redacted).otherwise(F.col("text")),
    )


def _with_candidates(docs: DataFrame) -> DataFrame:
    """Add a ``candidates`` column with the base spans and any others that have a positive vote."""
    text = F.col("text")
    flags = {
        prefilter: f"has_{i}"
        for i, prefilter in enumerate(
            dict.fromkeys(pii_type.needs for pii_type in PII_TYPES)
        )
    }
    working_df = expand_struct(
        carry(docs, text=text_or_empty()),
        build_struct(
            **{flag: text.rlike(prefilter) for prefilter, flag in flags.items()}
        ),
    )
    candidates_by_type = [
        F.when(F.col(flags[pii_type.needs]), _find_candidates(text, i, pii_type))
        for i, pii_type in enumerate(PII_TYPES)
    ]
    supported = F.filter(
        F.flatten(F.array_compact(F.array(*candidates_by_type))), _is_supported
    )
    return expand_struct(working_df, build_struct(candidates=supported))


def _is_supported(candidate: Column) -> Column:
    return candidate.base | F.array_contains(
        F.slice(candidate.features, 1, len(LABELLERS)), 1
    )


def _find_candidates(text: Column, type_index: int, pii_type: PiiType) -> Column:
    """Return the candidate spans for one PII type, or null if there are none.

    Offsets are computed from the cumulative lengths of the matches and the gaps between them.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_candidate(end: Column, i: Column) -> Column:
            span = matches[i]
            features = _extract_features(
                pii_type,
                span,
                F.right(gaps[i], F.lit(CONTEXT_CHARS)),
                F.left(gaps[i + 1], F.lit(1)),
            )
            is_base = (
                pii_type.check(span)
                if pii_type.base and pii_type.check
                else F.lit(pii_type.base)
            )
            start = end - F.length(span)
            return build_struct(
                start=start,
                source=F.lit(type_index),
                end=end,
                base=is_base,
                features=features,
            )

        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(prefix_scan(segment_lengths, operator.add), build_candidate)

    return let(
        F.regexp_extract_all(text, F.lit(pii_type.pattern), 0),
        lambda matches: F.when(
            F.size(matches) > 0,
            let(
                F.split(text, pii_type.pattern),
                lambda gaps: locate_matches(matches, gaps),
            ),
        ),
    )


def _extract_features(
    pii_type: PiiType, span: Column, left_context: Column, next_char: Column
) -> Column:
    """Build the feature vector: the ``LABELLERS`` votes followed by the classifier-only features."""

    def vote(condition: Column | None, allow_negative: bool = False) -> Column:
        return (
            F.lit(0)
            if condition is None
            else F.when(condition, 1).otherwise(-1 if allow_negative else 0)
        )

    return F.array(
        vote(span.rlike(pii_type.shape) if pii_type.shape else None),
        vote(pii_type.check(span) if pii_type.check else None, allow_negative=True),
        vote(
            span.rlike(pii_type.gazetteer) if pii_type.gazetteer else None,
            allow_negative=pii_type.exhaustive,
        ),
        vote(left_context.rlike(_build_preceding_cue_pattern(pii_type.cue, 3))),
        -vote(left_context.rlike(_build_preceding_cue_pattern(NEGATIVE_CUE, 2))),
        -vote(
            left_context.rlike(r"[\p{L}\p{N}/]\z") | next_char.rlike(r"[\p{L}\p{N}/]")
        ),
        vote(left_context.rlike(r"[:=]\W{0,3}\z")),
        vote(next_char.isin('"', "'")),
        F.lit(1),
    )


def _build_preceding_cue_pattern(pattern: str, max_words: int) -> str:
    separator = r"[^\p{L}\p{N}]"
    return rf"(?iu)(?<!\p{{L}}){pattern}(?:{separator}++\p{{L}}++){{0,{max_words - 1}}}{separator}*+\z"
