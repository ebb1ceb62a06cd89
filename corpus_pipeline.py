"""Five-stage pipeline that cleans and tokenizes raw documents into a training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables.
All stages except the last preserve the input columns, regardless of their names. No stage
truncates long texts, and empty input produces empty output.

Usage: ``python corpus_pipeline.py --data FOLDER --output FOLDER``.
"""

import argparse
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samplekin import files
from samplekin.llm import bpe, decontamination, language, line_dedup, neardup
from samplekin.llm.rows import carry, restore_columns, text_or_empty
from samplekin.llm.tables import read_table, read_vocabulary
from samplekin.session import build_session, scratch_folder
from samplekin.sources.commits import FULL_SNAPSHOT, CommitLog

# Below 0.5 so that a text split evenly between its own language and a quoted one is kept.
MIN_LANGUAGE_SCORE = 0.4
# Minimum rate of known character n-grams, relative to the language's training texts.
MIN_FAMILIARITY = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no language learned from ``lang``.

    If there are no labelled texts to train on, every text containing a letter is kept. Thresholds
    are inclusive, and duplicate rows are kept or dropped together.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.filter(language.has_letter())
    scored_docs = language.identify_languages(_select_operator_inputs(docs), model)
    is_known = (F.col("score") >= MIN_LANGUAGE_SCORE) & (
        F.col("familiarity") >= MIN_FAMILIARITY
    )
    return restore_columns(scored_docs.filter(is_known))


def cut_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document and recompute ``n_chars``. No rows are dropped.

    Rows with the same id count as one document and are not deduplicated against each other. A duplicate
    document retains only its short or edited lines; if no words remain, the next stage drops it.
    """
    deduped_docs = line_dedup.dedup_lines(_select_operator_inputs(docs))
    return restore_columns(deduped_docs, "text", n_chars=F.length("text").cast("long"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing the smallest id.

    Null and blank texts are dropped, including duplicates emptied by line deduplication. Partially
    emptied documents are compared on their remaining text and kept unless they are near duplicates.
    """
    return neardup.drop_near_duplicates(
        docs.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain any item from the ``benchmark`` table.

    Null and empty texts never match, and duplicate rows are kept or dropped together.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, token_ids, n_tokens`` and a flag for whether the ids decode back to the text.

    Null and empty texts produce no tokens, and duplicate rows are encoded independently. Ties between
    identical token pairs are broken by merging the leftmost first.
    """
    return bpe.round_trip(docs.select("doc_id", "text"), read_vocabulary()).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == text_or_empty().cast("binary")).alias("round_trips"),
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_shared_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table.

    Each stage's output is materialized in the shared scratch directory until the application exits.
    """
    return build_corpus(spark, sf_dir, scratch_folder(spark))


def build_corpus(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Run the pipeline on ``documents``, checkpointing each stage to a subdirectory of ``output``.

    A rerun resumes after the last completed stage, unless an input file or the vocabulary has changed.
    """
    docs = read_table(spark, sf_dir, "documents")
    benchmark_fingerprint = files.fingerprint(
        spark, read_table(spark, sf_dir, "benchmark").inputFiles()
    )
    for name, stage in PIPELINE_STAGES:
        commit_log = CommitLog(spark, f"{output}/{name}", None)
        commit_name = f"{FULL_SNAPSHOT}-{files.fingerprint(spark, docs.inputFiles())}-{benchmark_fingerprint}"
        if stage is tokenize:
            commit_name += f"-{hashlib.sha256(repr(read_vocabulary().ranks).encode()).hexdigest()[:16]}"
        if commit_name not in (commit.name for commit in commit_log.live()):
            commit_log.write(stage(spark, docs, sf_dir), commit_name)
        docs = commit_log.read()
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean and tokenize a corpus. A rerun takes up the work."
    )
    parser.add_argument(
        "--data", required=True, help="the folder of the tables documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the result of each stage"
    )
    args, spark = parser.parse_args(), build_session()
    build_corpus(spark, args.data, args.output)
    for name, _ in PIPELINE_STAGES:
        commit_log = CommitLog(spark, f"{args.output}/{name}", None)
        print(
            f"{name}: {commit_log.read().count()} documents in {commit_log.live()[0].path}"
        )


def _select_operator_inputs(docs: DataFrame) -> DataFrame:
    """Expose only an operator's input columns, so its outputs cannot overwrite the caller's columns."""
    return carry(docs, doc_id=F.col("doc_id"), text=F.col("text"))


if __name__ == "__main__":
    main()
