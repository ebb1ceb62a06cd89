"""Queries that run each corpus operator on its full input table. Each takes ``(spark, data_dir)``.

To keep the reports compact, output texts and token lists are represented by digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from samplekin.llm import (
    bpe,
    collocations,
    decontamination,
    language,
    licenses,
    line_dedup,
    mixture,
    neardup,
    pii,
    quality,
    sharding,
    webpages,
)
from samplekin.llm.rows import alias_columns, text_or_empty
from samplekin.llm.tables import read_table, read_vocabulary
from samplekin.session import materialize

SHARDS = 16
LANGUAGE_FOLDS = 5
SOURCE_WEIGHTS = (3, 1, 2)
REPORT_SIMILARITY = neardup.Similarity(shingle_words=4, min_percent=80)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents, and report line counts and a digest of the remaining text."""
    deduped_df = line_dedup.dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return webpages.extract_main_text(read_table(spark, data_dir, "pages")).drop("html")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Training excludes null ids and the ``held_out`` 20% of ids."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = F.crc32(F.col("doc_id").cast("string")) % LANGUAGE_FOLDS == 0
    predictions_df = language.identify_languages(
        docs, language.fit_languages(docs.filter(~is_holdout))
    )
    return predictions_df.select(
        "doc_id",
        F.coalesce(is_holdout, F.lit(False)).alias("held_out"),
        "lang_pred",
        "score",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts by kind and a digest of base spans, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs = read_table(spark, data_dir, "documents")
    spans_df = pii.find_spans(docs, pii.fit_span_model(docs))
    base_spans = F.filter("spans", lambda span: span.base)
    counts = {
        f"n_{kind}": (
            F.size(base_spans) - F.size(F.array_remove(base_spans.kind, kind))
        ).cast("long")
        for kind in pii.BASE_KINDS
    }
    return spans_df.select(
        "doc_id",
        *alias_columns(
            **counts,
            base_sha256=F.sha2(format_spans(base_spans), 256),
            spans=format_spans(F.col("spans")),
        ),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the best-matching item."""
    docs, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged_df = decontamination.flag_contaminated(docs, benchmark_df)
    return flagged_df.select(
        "doc_id", "contaminated", "n_items", "item_id", "coverage", "reparameterised"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's best-matching license, if any, and all detected licenses."""
    licenses_df = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return licenses_df.select(
        "doc_id",
        "license",
        "category",
        "dice",
        F.array_join("licenses.license", ",").alias("licenses"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 16 shards balanced by byte size."""
    sharded_df = sharding.shard_documents(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), SHARDS
    )
    return sharded_df.select(
        "doc_id",
        "size",
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality signals and filter results, using cutoffs calibrated per language on ``labels``."""
    signals_df = quality.measure(read_table(spark, data_dir, "documents"))
    signals_df = materialize(
        signals_df.select("doc_id", "lang", "text_hash", "base_failed", *quality.COUNTS)
    )
    evaluated_df = quality.apply_thresholds(
        signals_df, quality.calibrate(signals_df, read_table(spark, data_dir, "labels"))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and an 80% similarity threshold."""
    return neardup.find_near_duplicates(
        read_table(spark, data_dir, "documents"), REPORT_SIMILARITY
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    tokenized_df = bpe.round_trip(
        read_table(spark, data_dir, "documents"), read_vocabulary()
    )
    return tokenized_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to four words that occur at least 30 times."""
    return collocations.find_collocations(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report words sampled per document for a mix of 150% of the corpus, capped at two epochs per source."""
    docs = read_table(spark, data_dir, "documents")
    plan_df = mixture.plan_mix(
        docs, mixture.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")
