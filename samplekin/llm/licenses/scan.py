"""Match passages against license templates using the Dice coefficient of their word bigrams.

For sets A and B the coefficient is 2|A & B| / (|A| + |B|). It can reach a threshold t only if the smaller
set is at least t / (2 - t) times the size of the larger, so a size filter prunes most templates.
Rows are processed independently, so the scan needs no shuffle and also supports streaming DataFrames.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import groupby, pairwise

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samplekin.llm.arrays import constant, let, zip_shifted
from samplekin.llm.licenses.templates import (
    RIGHTS_RESERVED,
    STANDARD_TEMPLATES,
    Template,
)
from samplekin.llm.rows import (
    carry,
    expand_struct,
    build_struct,
    restore_columns,
    text_or_empty,
)

MIN_DICE = 0.8
# Capped because the templates are embedded in the query plan.
MAX_TEMPLATE_BIGRAMS = 500_000

# Normalization keeps words and numbers, and drops the "version" or "v." before a number.
_WORD_CHAR = r"[\p{L}\p{N}]"
_WORD = f"{_WORD_CHAR}+"
_VERSION_PREFIX = r"v(?<!\p{L}v)(?:ersion|\.)?\s*(?=[0-9])"
_BRITISH, _AMERICAN = "licence", "license"

_BLANK_LINE = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_END = r"[.!?]\s|\n"
_SPDX_TAG = "spdx-license-identifier: "
_SPDX_EXPRESSION = r"spdx-license-identifier:(.*)"
_SPDX_OPERATOR = r"\s(?:or|and)\s"
_TEMPLATES_SCHEMA = "array<struct<license: string, category: string, length: int, ending: string, bigrams: array<string>>>"
_ROUNDING_TOLERANCE = 1e-9
# Shorter words are too common to make a selective prefilter.
_MIN_ANCHOR_WORD_LENGTH = 6


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Add ``licenses``, an array of ``license, category, dice``, and its first element's fields to ``docs``.

    The full text and each paragraph, line, sentence and block of license-like lines is matched to its
    most similar template, provided the score is at least ``min_dice``. A notice is also compared with each
    window of the same length that starts with its first two words; the longer notice wins a tie. Every
    license in an SPDX expression is reported.

    The array is deduplicated by license and sorted by descending score, then by identifier. "All rights
    reserved" sorts last, since it often precedes a license that grants those rights. If nothing matches,
    as with null or empty text, the array is empty and the other three columns are null. Each row is
    scanned in full and independently, so ids and duplicate rows do not affect the result.
    """
    bigram_sequences = [_template_bigrams(template.text) for template in templates]
    bigram_sets = list(map(set, bigram_sequences))
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    if (
        not all(bigram_sets)
        or not 0 < sum(map(len, bigram_sets)) <= MAX_TEMPLATE_BIGRAMS
    ):
        raise ValueError(
            f"templates need two words each, and at most {MAX_TEMPLATE_BIGRAMS} bigrams in all"
        )
    min_size_ratio = min_dice / (2 - min_dice) - _ROUNDING_TOLERANCE
    entries, notices = [], defaultdict(list)
    for template, bigrams in zip(templates, bigram_sequences):
        metadata = {"license": template.license, "category": template.category}
        entries.append(
            metadata
            | {"length": len(bigrams), "bigrams": sorted(set(map(" ".join, bigrams)))}
        )
        if template.is_notice:
            entries[-1]["ending"] = " ".join(bigrams[-1])
            notices[" ".join(bigrams[0])].append(entries[-1])
    template_array = constant(entries, _TEMPLATES_SCHEMA)
    notice_index = constant(notices, f"map<string, {_TEMPLATES_SCHEMA}>")

    def find_best_match(sequence: Column) -> Column:
        def score_full_passage(passage: Column) -> Column:
            def passes_size_filter(template: Column) -> Column:
                sizes = F.size(passage), F.size(template.bigrams)
                return F.least(*sizes) >= min_size_ratio * F.greatest(*sizes)

            return F.transform(
                F.filter(template_array, passes_size_filter),
                lambda entry: _score_passage(passage, entry, F.lit(0)),
            )

        def match_notices_at(first_bigram: Column, start: Column) -> Column:
            def score_notice(notice: Column) -> Column:
                window = F.array_distinct(F.slice(sequence, start + 1, notice.length))
                in_bounds = start + notice.length <= F.size(sequence)
                return F.when(in_bounds, _score_passage(window, notice, notice.length))

            best_notice = F.array_min(
                F.transform(notice_index[first_bigram], score_notice)
            )
            return F.when(first_bigram.isin(list(notices)), best_notice)

        full_passage_matches = let(F.array_distinct(sequence), score_full_passage)
        return F.array_min(
            F.concat(full_passage_matches, F.transform(sequence, match_notices_at))
        )

    def has_anchor(passage: Column) -> Column:
        return passage.rlike(rf"(?<!{_WORD_CHAR})(?:{anchor_pattern})(?!{_WORD_CHAR})")

    anchor_pattern = _build_phrase_pattern(_select_anchors(bigram_sets, min_size_ratio))
    vocabulary = sorted(
        {word for bigrams in bigram_sets for pair in bigrams for word in pair}
    )
    text = F.col("text")
    passages = F.filter(_extract_passages(text, vocabulary), has_anchor)
    candidates = F.transform(
        passages, lambda passage: let(_extract_bigrams(passage), find_best_match)
    )
    accepted = F.filter(candidates, lambda match: match.dice >= min_dice)
    matches = F.sort_array(
        F.transform(accepted, lambda match: match.withField("rank", -match.dice))
    )
    licenses = F.when(has_anchor(text), let(matches, _deduplicate_matches)).otherwise(
        F.array()
    )

    normalized = F.replace(F.lower(text_or_empty()), F.lit(_BRITISH), F.lit(_AMERICAN))
    scanned = expand_struct(
        carry(docs, text=F.regexp_replace(normalized, _VERSION_PREFIX, " ")),
        build_struct(licenses=licenses),
    )
    best_match = F.get("licenses", 0)
    return restore_columns(
        scanned,
        "licenses",
        license=best_match.license,
        category=best_match.category,
        dice=best_match.dice,
    )


def _score_passage(passage: Column, template: Column, window_length: Column) -> Column:
    """Return a match struct that sorts best first, or null if a notice's last bigram (its name) is missing."""

    def build_match(dice: Column) -> Column:
        rank = build_struct(distance=-dice, window=-window_length)
        return build_struct(
            rank=rank, license=template.license, category=template.category, dice=dice
        )

    overlap = F.size(F.array_intersect(passage, template.bigrams))
    has_required_ending = template.ending.isNull() | F.array_contains(
        passage, template.ending
    )
    return F.when(
        has_required_ending,
        let(2 * overlap / (F.size(passage) + F.size(template.bigrams)), build_match),
    )


def _extract_passages(text: Column, vocabulary: list[str]) -> Column:
    known_words = constant(vocabulary, "array<string>")

    def is_license_like(words: Column) -> Column:
        return 4 * F.size(F.array_except(words, known_words)) <= F.size(words)

    lines = F.split(text, "\n")
    masked_lines = F.transform(
        lines,
        lambda line: F.when(let(_extract_words(line), is_license_like), line).otherwise(
            "\n"
        ),
    )
    blocks = F.split(F.array_join(masked_lines, " "), "\n")
    operands = F.split(
        F.array_join(F.regexp_extract_all(text, F.lit(_SPDX_EXPRESSION)), " or "),
        _SPDX_OPERATOR,
    )
    tags = F.transform(
        F.array_remove(operands, ""),
        lambda operand: F.concat(F.lit(_SPDX_TAG), operand),
    )
    return F.array_distinct(
        F.concat(
            F.array(text),
            F.split(text, _BLANK_LINE),
            blocks,
            lines,
            F.split(text, _SENTENCE_END),
            tags,
        )
    )


def _extract_words(passage: Column) -> Column:
    return F.regexp_extract_all(passage, F.lit(_WORD), 0)


def _extract_bigrams(passage: Column) -> Column:
    return zip_shifted(
        _extract_words(passage),
        1,
        lambda first, second: F.concat_ws(" ", first, second),
    )


def _template_bigrams(text: str) -> list[tuple[str, str]]:
    normalized = text.lower().replace(_BRITISH, _AMERICAN)
    return list(
        pairwise(regex.findall(_WORD, regex.sub(_VERSION_PREFIX, " ", normalized)))
    )


def _select_anchors(
    bigram_sets: Sequence[set[tuple[str, str]]], min_size_ratio: float
) -> set[str]:
    """Select long words or bigrams for prefiltering. A passage with none of them cannot reach the threshold."""
    anchors: set[str] = set()
    for bigrams in sorted(bigram_sets, key=len):
        while True:
            uncovered = [
                pair for pair in bigrams if anchors.isdisjoint([*pair, " ".join(pair)])
            ]
            if len(uncovered) < min_size_ratio * len(bigrams):
                break
            length, word, pair = max(
                (len(word), word, pair) for pair in uncovered for word in pair
            )
            anchors.add(word if length >= _MIN_ANCHOR_WORD_LENGTH else " ".join(pair))
    return anchors


def _build_phrase_pattern(phrases: set[str]) -> str:
    """Build a regex matching any of the phrases, grouped by first character to reduce backtracking."""
    by_initial = groupby(sorted(phrases), key=lambda phrase: phrase[0])
    branches = (
        f"{initial}(?:{'|'.join(phrase[1:] for phrase in group)})"
        for initial, group in by_initial
    )
    return "|".join(branches).replace(" ", r"[^\p{L}\p{N}]++")


def _deduplicate_matches(matches: Column) -> Column:
    def get_first_match(license_id: Column) -> Column:
        return F.get(
            matches, (F.array_position(matches.license, license_id) - 1).cast("int")
        ).dropFields("rank")

    granted_licenses = F.array_remove(matches.license, RIGHTS_RESERVED)
    return F.transform(
        F.array_union(granted_licenses, matches.license), get_first_match
    )
