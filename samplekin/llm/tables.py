"""Readers for the input tables and tokenizer vocabulary used by the corpus jobs."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from samplekin.llm.bpe import Vocabulary
from samplekin.sources.tables import scan_table

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return scan_table(
        spark, f"{str(data_dir).rstrip('/')}/{name}.parquet", SCHEMAS[name]
    )


def read_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
