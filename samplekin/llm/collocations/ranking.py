"""Rank frequent phrases by their minimum Dice coefficient over all split points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplekin.llm.collocations.counting import Cycle, frequent_phrases
from samplekin.operators.joins import with_join_hint, salted_join
from samplekin.operators.numbering import number_rows
from samplekin.session import materialize

TOP_PHRASES = 2_000
# A phrase is treated as a fragment if a longer one accounts for at least this percentage of its occurrences.
FRAGMENT_PERCENT = 80
# The score of a phrase whose parts only ever occur together.
MAX_SCORE = 1_000_000


def find_collocations(
    docs: DataFrame,
    cycle: Cycle = Cycle(),
    top: int = TOP_PHRASES,
    fragment_percent: int = FRAGMENT_PERCENT,
) -> DataFrame:
    """Return the ``top`` phrases per language as ``lang, rank, phrase, a, l, r, n, score``.

    See ``frequent_phrases`` for counting and ``score_phrases`` for scoring; ``n`` is the language's
    total word count. Ties are broken by descending frequency, then by ascending byte order.
    Only ``lang`` and ``text`` are read. Languages with no frequent phrases produce no rows.
    """
    counts = materialize(frequent_phrases(docs, cycle))
    scored = materialize(score_phrases(counts, fragment_percent))
    top_phrases = number_rows(
        scored, [F.desc("score"), F.desc("a"), "phrase"], ["lang"]
    ).filter(F.col("pos") < top)
    totals = counts.filter("phrase = ''").selectExpr("lang", "count AS n")
    return top_phrases.join(with_join_hint(totals), "lang").selectExpr(
        "lang", "pos + 1 AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def score_phrases(
    counts: DataFrame, fragment_percent: int = FRAGMENT_PERCENT
) -> DataFrame:
    """Return ``lang, phrase, a, l, r, score`` for multi-word phrases, excluding fragments.

    ``counts`` is the materialized output of ``frequent_phrases``. A phrase occurs ``a`` times, and each split
    gives left and right parts that occur ``l`` and ``r`` times. A split's score is the Dice coefficient
    ``2a / (l + r)`` in integer millionths. The lowest-scoring split is used, with ties going to the first.
    """
    phrases = counts.filter("contains(phrase, ' ')").selectExpr(
        "lang", "phrase", "count AS a"
    )
    with_length = phrases.selectExpr("*", "size(split(phrase, ' ')) AS words")
    parts_expr = "array(substring_index(phrase, ' ', cut), substring_index(phrase, ' ', cut - words))"
    parts = with_length.selectExpr(
        "*", "explode(sequence(1, words - 1)) AS cut"
    ).selectExpr(*phrases.columns, "cut", f"posexplode({parts_expr}) AS (side, part)")
    # The join key is skewed: the most common words begin or end a large share of all phrases.
    part_counts = salted_join(
        parts, counts.withColumnRenamed("phrase", "part"), ["lang", "part"], "phrase"
    )
    splits = part_counts.groupBy(*phrases.columns, "cut").agg(
        F.expr("max(if(side = 0, count, NULL)) AS l"),
        F.expr("max(if(side = 1, count, NULL)) AS r"),
    )
    score_expr = f"CAST(a AS decimal(20)) * {2 * MAX_SCORE} div (CAST(l AS decimal(20)) + r) AS score"
    min_scores = splits.groupBy(*phrases.columns).agg(
        F.expr(f"min(struct({score_expr}, cut, l, r)) AS joint")
    )

    # Checking one-word extensions is enough: any longer extension contains one that is at least as frequent.
    extensions = parts.groupBy("lang", F.col("part").alias("phrase")).agg(
        F.max("a").alias("widened")
    )
    is_fragment = f"CAST(widened AS decimal(20)) * 100 >= CAST(a AS decimal(20)) * {fragment_percent:d}"
    return (
        min_scores.join(
            extensions.filter("contains(phrase, ' ')").hint("merge"),
            ["lang", "phrase"],
            "left",
        )
        .filter(f"widened IS NULL OR NOT {is_fragment}")
        .select(*phrases.columns, "joint.l", "joint.r", "joint.score")
    )
