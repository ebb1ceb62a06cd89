import random
import re
from collections import Counter

import pytest

from samplekin.llm.collocations import Cycle, counting, find_collocations, score_phrases
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, add_conflicting_columns
from tests.support import create_df, collect_sorted_rows


def brute_force_collocations(texts, langs, min_count, top):
    ngram_counts, word_totals = Counter(), Counter()
    for text, lang in zip(texts, langs):
        lang = "und" if lang is None else lang
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            word_totals[lang] += len(words)
            ngram_counts.update(
                (lang, *words[i : i + n])
                for n in range(1, 5)
                for i in range(len(words) - n + 1)
            )
    for lang, n in word_totals.items():
        frequent_phrases = {
            " ".join(key[1:]): count
            for key, count in ngram_counts.items()
            if key[0] == lang and count >= min_count
        }
        rows = []
        for phrase, count in frequent_phrases.items():
            words = phrase.split(" ")
            superphrase_counts = [
                freq
                for other, freq in frequent_phrases.items()
                if other != phrase and f" {phrase} " in f" {other} "
            ]
            if len(words) > 1 and 100 * max(superphrase_counts, default=0) < 80 * count:
                split_counts = [
                    (ngram_counts[lang, *words[:k]], ngram_counts[lang, *words[k:]])
                    for k in range(1, len(words))
                ]
                min_score_split = min(
                    split_counts, key=lambda split: 2_000_000 * count // sum(split)
                )
                rows.append(
                    (
                        phrase,
                        count,
                        *min_score_split,
                        n,
                        2_000_000 * count // sum(min_score_split),
                    )
                )
        rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(rows[:top], start=1))


@pytest.mark.parametrize(
    "cycle", [Cycle(4), Cycle(4, shards=3, slot_bits=6)], ids=["roomy", "crowded"]
)
def test_ranking_matches_brute_force_with_edge_cases_ties_and_long_texts(
    spark, monkeypatch, cycle
):
    monkeypatch.setattr(counting, "BYTES_PER_BUCKET", 20_000)
    rng = random.Random(0)
    fragments = [
        "a",
        "B",
        "b",
        "É",
        "é",
        "😀",
        "￮",
        "New York",
        "to be or not",
        "x\ty",
        "u\xa0v",
        *".,;:!?\n\r",
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS * 4,
        "la " * 40_000 + "the very end. " * 4,
        *["😀 z. ￮ z"] * 8,
    ]
    langs = [rng.choice(["en", "en", "und", None, ""]) for _ in texts[:-8]] + [
        "tie"
    ] * 8
    docs_df = add_conflicting_columns(
        documents(spark, [(None, text) for text in texts], lang=langs),
        "phrase",
        "shard",
    )
    assert collect_sorted_rows(
        find_collocations(docs_df, cycle, top=60)
    ) == collect_sorted_rows(brute_force_collocations(texts, langs, 4, top=60))


def test_counting_is_pipelined_across_phrase_lengths(spark):
    docs_df = documents(
        spark,
        [(n, f"one two three four. word{n}") for n in range(60)],
        lang=["en"] * 60,
    )
    counts_df, _ = counting.count_in_cycles(
        docs_df.select("lang", "text"), Cycle(min_count=2, shards=3)
    )
    expected = [
        (step, 60)
        for step, num_phrases in enumerate([4, 3, 2, 1])
        for _ in range(num_phrases)
    ]
    assert collect_sorted_rows(counts_df.select("first_step", "count")) == expected


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    trigram_count, max_long = 2**61 + 1, 2**63 - 1
    counts = {
        "x": max_long,
        "y": max_long,
        "z": max_long,
        "x y": max_long - 1,
        "y z": max_long - 2,
        "x y z": trigram_count,
    }
    counts_df = create_df(
        spark,
        [("en", *row) for row in counts.items()],
        "lang string, phrase string, count long",
    )
    assert collect_sorted_rows(score_phrases(counts_df)) == [
        ("en", "x y", max_long - 1, max_long, max_long, 999_999),
        ("en", "x y z", trigram_count, max_long, max_long - 2, 250_000),
        ("en", "y z", max_long - 2, max_long, max_long, 999_999),
    ]


def test_empty_table(spark):
    assert find_collocations(documents(spark, [], lang=[])).collect() == []
