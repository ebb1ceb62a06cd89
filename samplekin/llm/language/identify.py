"""Train a language classifier on a bounded sample of labelled texts and apply it to full documents."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from samplekin.llm.batches import as_bytes, iter_slices
from samplekin.llm.language import network
from samplekin.llm.language.network import PAD, WINDOW_BYTES
from samplekin.llm.rows import add_result_columns, expand_struct, build_struct
from samplekin.model.adam import Adam
from samplekin.session import collect_bounded
from samplekin.vectors import enable_memory_reuse

UNDETERMINED = "und"
MAX_TRAINING_WINDOWS = 40_000
MAX_LANGUAGES = 1_000
STEPS_PER_LANGUAGE = 100

_BATCH_WINDOWS = 48
_LEARNING_RATE = 0.02
_MIN_CROP_LENGTH = 6


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier: the sorted language labels and the network weights.

    ``grams`` holds the byte 4-grams seen in words during training. ``coverage`` is, per language,
    the expected fraction of a new text's 4-grams that appear in ``grams``.
    """

    languages: tuple[str, ...]
    weights: dict[str, np.ndarray]
    grams: np.ndarray
    coverage: np.ndarray


def has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def fit_languages(
    labelled: DataFrame, max_windows: int = MAX_TRAINING_WINDOWS, seed: int = 0
) -> LanguageModel:
    """Train on at most ``max_windows`` 80-byte windows, with an equal quota for each ``lang``.

    Within a language, windows are sampled uniformly from the full texts. Rows with a null ``lang``
    or no letters in ``text`` are skipped; if no rows remain, an empty model is returned.
    ``doc_id`` is only used for sampling, which is deterministic regardless of partitioning.
    """
    sample = _sample_windows(
        labelled.filter(F.col("lang").isNotNull() & has_letter()), max_windows, seed
    )
    if not sample:
        return LanguageModel((), {}, np.zeros(0, np.uint32), np.zeros(0))
    languages, labels = np.unique([row.lang for row in sample], return_inverse=True)
    excerpts = [bytes(row.excerpt) for row in sample]
    weights = _train(excerpts, labels, np.random.default_rng(seed))

    windows = _windows(excerpts)[0]
    ngrams = []
    coverage = []
    for lang_windows in (windows[labels == label] for label in range(len(languages))):
        shifted_ngrams = (
            _extract_ngrams(lang_windows[:, start : start - 4])[0] for start in range(4)
        )
        unique_ngrams, counts = np.unique(
            np.concatenate(list(shifted_ngrams)), return_counts=True
        )
        ngrams.append(unique_ngrams)
        # Good-Turing: estimate the probability of an unseen n-gram from those seen exactly once.
        coverage.append(1 - (counts == 1).sum() / (counts.sum() + 1))
    vocabulary = np.unique(np.concatenate(ngrams))
    return LanguageModel(
        tuple(languages.tolist()), weights, vocabulary, np.array(coverage)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``familiarity`` to ``docs``, using only ``text``.

    The full text is split into windows whose probabilities are averaged, weighted by letter count, so the
    score approximates the fraction of the text in that language. Ties go to the first label in sort order.
    The network always predicts some language, so ``familiarity`` helps detect unknown ones: it is near 1 if
    the text has as many known byte n-grams as is typical for the predicted language, and 0 for another script.

    Null text, text without letters, or an empty model gives ``und`` with zero score and familiarity.
    Rows are scored independently, so ids and duplicates do not affect the result.
    """

    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        enable_memory_reuse()
        return (
            _predict(model, as_bytes(batch[row_slice]))
            for batch in batches
            for row_slice in iter_slices(batch)
        )

    valid_text = F.when(has_letter(), F.col("text"))
    result_schema = "lang_pred string, score double, familiarity double"
    return add_result_columns(docs, F.arrow_udf(identify, result_schema)(valid_text))


def _sample_windows(labelled: DataFrame, max_windows: int, seed: int) -> list[Row]:
    n_windows = F.sum(F.ceil(F.octet_length("text") / WINDOW_BYTES))
    counts = collect_bounded(
        labelled.groupBy("lang").agg(n_windows), MAX_LANGUAGES, "the list of languages"
    )
    if not counts:
        return []
    if max_windows < len(counts):
        raise ValueError(
            f"{len(counts)} languages cannot be learnt from {max_windows} windows"
        )
    quota = max_windows // len(counts)
    # Pre-sample each language to slightly above its quota to limit the number of rows to rank.
    rates = F.create_map(
        *(F.lit(part) for lang, n in counts for part in (lang, (1.1 * quota + 20) / n))
    )
    sampling_fields = build_struct(
        content=F.col("text").cast("binary"),
        salt=F.xxhash64("doc_id", "text", F.lit(seed)),
        rate=rates[F.col("lang")],
    )

    def hash_to_uniform(start: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64("salt", start), 11) / float(1 << 53)

    def build_window(start: Column) -> Column:
        return build_struct(
            draw=hash_to_uniform(start),
            excerpt=F.substring("content", start, WINDOW_BYTES),
        )

    starts = F.sequence(F.lit(1), F.length("content"), F.lit(WINDOW_BYTES))
    sampled_windows = F.transform(
        F.filter(starts, lambda start: hash_to_uniform(start) < F.col("rate")),
        build_window,
    )
    texts = expand_struct(labelled.select("doc_id", "lang", "text"), sampling_fields)
    candidates = texts.select("lang", F.inline(sampled_windows)).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return sorted(
        candidates.withColumn("rank", rank).filter(F.col("rank") <= quota).collect()
    )


def _train(
    excerpts: Sequence[bytes], labels: np.ndarray, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    """Train with Adam on class-balanced random crops, about a third of them shorter than a full window."""
    enable_memory_reuse()
    class_counts = np.bincount(labels)
    sample_probs = 1 / (class_counts[labels] * len(class_counts))
    sizes = np.array([len(excerpt) for excerpt in excerpts])
    optimiser = Adam.start(network.init_weights(len(class_counts), rng))
    steps = STEPS_PER_LANGUAGE * len(class_counts)
    for step in range(steps):
        batch_idx = rng.choice(len(excerpts), _BATCH_WINDOWS, p=sample_probs)
        lengths = np.minimum(
            rng.integers(_MIN_CROP_LENGTH, 3 * WINDOW_BYTES, _BATCH_WINDOWS),
            WINDOW_BYTES,
        )
        starts = rng.integers(0, np.maximum(sizes[batch_idx] - lengths, 0) + 1)
        crops = [
            excerpts[i][start : start + n]
            for i, start, n in zip(batch_idx, starts, lengths)
        ]
        windows, _ = _windows(crops)
        gradients = network.compute_gradients(
            optimiser.weights, windows, labels[batch_idx]
        )
        optimiser.step(gradients, _LEARNING_RATE * (1 - step / steps))
    return optimiser.weights


def _predict(model: LanguageModel, texts: Sequence[bytes]) -> pa.StructArray:
    # Column 0 is "und". It stays zero, so argmax selects it only when no language gets a vote.
    votes = np.zeros((len(texts), 1 + len(model.languages)))
    known_fraction = np.zeros(len(texts))
    if model.languages:
        windows, text_idx = _windows(texts)
        is_letter = (windows >= ord("a")) & (windows <= ord("z")) | (
            windows >= 0xC0
        ) & (windows != PAD)
        letter_counts = is_letter.sum(axis=1)
        for column, probs in enumerate(
            network.predict_proba(model.weights, windows).T, start=1
        ):
            votes[:, column] = np.bincount(text_idx, probs * letter_counts, len(texts))
        ngrams, window_idx = _extract_ngrams(windows)
        is_known = pc.is_in(pa.array(ngrams), pa.array(model.grams)).to_numpy(
            zero_copy_only=False
        )
        unknown_counts = np.bincount(text_idx[window_idx], ~is_known, len(texts))
        known_fraction = 1 - unknown_counts / (
            np.bincount(text_idx[window_idx], minlength=len(texts)) + 1
        )
    best_idx = votes.argmax(axis=1)
    predictions = pa.array([UNDETERMINED, *model.languages]).take(best_idx)
    scores = votes.max(axis=1) / np.maximum(votes.sum(axis=1), np.finfo(float).tiny)
    familiarity = np.minimum(
        known_fraction / np.append(np.inf, model.coverage)[best_idx], 1
    )
    return pa.StructArray.from_arrays(
        [predictions, scores, familiarity], ["lang_pred", "score", "familiarity"]
    )


def _extract_ngrams(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-overlapping byte 4-grams with at most one non-letter byte, and each one's window index."""
    in_word = (windows >= ord("a")) & (windows <= ord("z")) | (windows >= 0x80) & (
        windows != PAD
    )
    is_word_ngram = np.bitwise_count(in_word.view(np.uint32)) >= 3
    return (windows * in_word).view("<u4")[is_word_ngram], np.repeat(
        np.arange(len(windows)), is_word_ngram.sum(axis=1)
    )


def _windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded byte windows with A-Z lowercased; also return each window's text index."""
    counts = [-(-len(text) // WINDOW_BYTES) for text in texts]
    padded = b"".join(
        text.ljust(count * WINDOW_BYTES, bytes([PAD]))
        for text, count in zip(texts, counts)
    )
    windows = np.frombuffer(padded.lower(), np.uint8).reshape(-1, WINDOW_BYTES)
    return windows, np.repeat(np.arange(len(texts)), counts)
