import hashlib
import random
import sys
import unicodedata
from itertools import product

import pyarrow as pa
import pytest
import tiktoken

from samplekin.llm import bpe, queries
from samplekin.llm.tables import read_table, read_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return read_vocabulary(tokenizer_dir)


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "own",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_token_ids_match_tiktoken(vocabulary, expected_ids, monkeypatch):
    monkeypatch.setattr(bpe, "_TOKENS_PER_QUERY", 9_001)
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", 1_000)
    rng = random.Random(0)
    fragments = [
        *" " * 6,
        *"\n\t\r\x1c\x7f\x85\xa0 　aaeéß1'.!😀語я",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    assigned_chars = [
        c
        for c in map(chr, range(0, sys.maxunicode, 23))
        if unicodedata.category(c) not in ("Cn", "Co", "Cs")
    ]
    batches = [
        ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(2_000)],
        [f"a{c} 1{c}  {c}" for c in assigned_chars],
        [
            "a" * 256,
            "a" * 257,
            "ab" * 5_000,
            " " * 3_000 + "x",
            generate_text(1, 2_000).replace(" ", ""),
        ],
        [""],
    ]
    codec = bpe.Codec(vocabulary)
    for texts in batches:
        ids = codec.encode(pa.array(texts))
        assert ids.to_pylist() == list(map(expected_ids, texts))
        assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_long_words_are_merged_in_bounded_spans(vocabulary, expected_ids, monkeypatch):
    rng = random.Random(0)
    span_sizes = []
    original_merge = bpe.Codec._merge

    def merge_spy(codec, words):
        span_sizes.extend(map(len, words.to_pylist()))
        return original_merge(codec, words)

    monkeypatch.setattr(bpe.Codec, "_merge", merge_spy)
    texts = [
        "".join(rng.choices(alphabet, k=20_000))
        for alphabet in ("etaoinshrdlu", "ACGT", "語日本я", "01")
    ]
    # A prefix that misaligns the repeated pattern with the spans shifts the tokens at every span boundary.
    texts += [
        prefix + pattern * 20_000
        for prefix in ("", " ", " b")
        for pattern in ("a", "-", "ha", "語")
    ]
    assert bpe.Codec(vocabulary).encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )
    assert max(span_sizes) <= 16 * bpe.SPAN_BYTES and sum(span_sizes) <= 2 * len(
        "".join(texts).encode()
    )


@pytest.mark.parametrize("seed", range(4))
def test_merges_across_span_boundaries_with_random_ranks(monkeypatch, seed):
    monkeypatch.setattr(bpe, "SPAN_BYTES", 5)
    monkeypatch.setattr(bpe, "_SEAM_TOKENS", 1)
    rng = random.Random(seed)
    merged_tokens = rng.sample(
        [bytes(token) for n in (2, 3, 4, 5) for token in product(b"ab", repeat=n)], 40
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *merged_tokens]
        )
    }
    encoding = tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(60)]
    actual_ids = bpe.Codec(bpe.Vocabulary.from_ranks(ranks)).encode(pa.array(texts))
    assert actual_ids.to_pylist() == list(map(encoding.encode_ordinary, texts))


def test_edge_case_rows_round_trip(spark, vocabulary, expected_ids):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(1, 200) * 300]
    docs_df = add_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "token_ids"
    )
    rows = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary).collect()
    assert len(rows) == len(texts) and conflicting_columns_preserved(rows)
    assert all(
        row.token_ids == expected_ids(row.text)
        and row.decoded == (row.text or "").encode()
        for row in rows
    )
    assert bpe.round_trip(docs_df.limit(0), vocabulary).collect() == []


def test_decode_returns_null_for_invalid_token_ids(vocabulary):
    token_ids = pa.array(
        [None, [], [64], [64, None], [64, 10**6]], pa.list_(pa.int32())
    )
    assert bpe.Codec(vocabulary).decode(token_ids).to_pylist() == [
        b"",
        b"",
        b"a",
        None,
        None,
    ]


def test_token_digests_match_reference_on_sample_documents(
    spark, tiny_dir, expected_ids
):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded_docs = [
        (row, expected_ids(row.text))
        for row in read_table(spark, tiny_dir, "documents").collect()
    ]
    assert set(map(tuple, queries.token_digests(spark, tiny_dir).collect())) == {
        (row.doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(row.text))
        for row, ids in encoded_docs
    }
