"""Text statistics used by the quality rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samplekin.llm.arrays import let, total, zip_shifted
from samplekin.llm.rows import add_result_columns, build_struct, text_or_empty

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

_NON_WHITESPACE = r"[^\x20\x09-\x0D]"


def measure(docs: DataFrame) -> DataFrame:
    """Add the ``COUNTS`` columns, ``text_hash`` and ``base_failed``, computed over each full text.

    Words are delimited by ASCII whitespace, and blank lines are not counted. Symbols are the
    characters ``#*$%&|<>``. A line is a duplicate if it equals an earlier one, and a word is
    repeated if it belongs to an 8-gram that occurs at least twice. ``base_failed`` is true if the
    text has fewer than 20 words (including null or empty text) or more than 30% repeated words.
    """
    text = text_or_empty()

    def count_matching_chars(pattern: str) -> Column:
        return F.length(
            F.array_join(F.regexp_extract_all(text, F.lit(f"{pattern}+"), 0), "")
        )

    def compute_signals(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_matching_chars("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": let(_window_hashes(words), _count_repeated_words),
            "n_lines": F.size(lines),
            "n_capitals": count_matching_chars(r"\p{Lu}"),
        }
        return build_struct(
            **{name: counts[name].cast("long") for name in COUNTS},
            text_hash=F.xxhash64(text),
        )

    all_words = F.regexp_extract_all(text, F.lit(f"{_NON_WHITESPACE}+"), 0)
    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(_NON_WHITESPACE)
    )
    signals_df = add_result_columns(
        docs,
        let(
            all_words,
            lambda words: let(
                nonblank_lines, lambda lines: compute_signals(words, lines)
            ),
        ),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return signals_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def _window_hashes(words: Column) -> Column:
    """Compute a 64-bit hash per sliding window from those of two shorter overlapping or adjacent windows."""
    hashes, width = words, 1
    while width < REPEAT_WINDOW:
        shift = min(width, REPEAT_WINDOW - width)
        hashes = zip_shifted(hashes, shift, lambda left, right: F.xxhash64(left, right))
        width = width + shift
    return hashes


def _count_repeated_words(hashes: Column) -> Column:
    def find_repeated_starts(by_hash: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window.hash == F.get(by_hash, i - 1).hash) | (
                window.hash == F.get(by_hash, i + 1).hash
            )

        return F.sort_array(F.filter(by_hash, is_duplicate).start)

    windows = F.sort_array(
        F.transform(hashes, lambda value, i: build_struct(hash=value, start=i))
    )
    covered_word_counts = zip_shifted(
        let(windows, find_repeated_starts),
        1,
        lambda start, next_start: F.least(next_start - start, F.lit(REPEAT_WINDOW)),
    )
    has_repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
    return F.when(has_repeats, total(covered_word_counts) + REPEAT_WINDOW).otherwise(0)
