"""Decompress stored analysis reports, join them to the catalog and deduplicate them."""

import gzip
import hashlib
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from samplekin.functions.sql import quote
from samplekin.functions.tags import is_benign, parse_tags
from samplekin.operators.joins import LANE, find_skewed_keys, join_with_salt
from samplekin.schemas import SIGNATURE_SERVICE

ANALYSIS = ("sha256", "service_name")
EMPTY_SIGNATURE_REPORT = '{"yara": []}'
# Used instead of the full report text in shuffles and streaming state.
DIGEST = "unhex(sha2(report_text, 256)) AS digest"

REPORTS_PER_LANE = 2_000
_BATCH_BYTES = 16 << 20
_DECOMPRESSED = (
    "sha256 string, service_name string, outcome string, report_text string, results binary, "
    "copies bigint"
)
_DIGESTED = "sha256 string, service_name string, results binary, digest binary"


def filter_service(df: DataFrame, *services: str) -> DataFrame:
    """Keep rows whose ``service_name`` exactly matches one of ``services``."""
    return df.filter(f"service_name IN ({', '.join(map(quote, services))})")


def drop_benign(df: DataFrame) -> DataFrame:
    """Drop rows whose ``source_tags`` are null or contain ``benign``."""
    return df.filter(~is_benign("source_tags"))


def sample_labels(objects_df: DataFrame) -> DataFrame:
    """Return ``sha256, labels`` for each tagged, non-benign sample."""
    return drop_benign(objects_df).select(
        "sha256", parse_tags("source_tags").alias("labels")
    )


def attach_tags(catalog_df: DataFrame, objects_df: DataFrame) -> DataFrame:
    """Join each distinct catalogued analysis to its sample's tags, dropping samples without an object."""
    return (
        catalog_df.select(*ANALYSIS)
        .distinct()
        .join(objects_df.select("sha256", "source_tags"), "sha256")
    )


def decompress_reports(results_df: DataFrame) -> DataFrame:
    """Decompress the ``results`` column into ``report_text`` without a shuffle.

    ``outcome`` is ``ok``, ``missing``, ``bad_gzip`` or ``bad_text``. Only unreadable rows keep
    their ``results``. Duplicates within an output batch are collapsed into one row with a ``copies``
    count, so a heavily duplicated report is parsed and shuffled only a few times per task.
    """
    return results_df.select(*ANALYSIS, "results").mapInArrow(
        _decompress_batches, _DECOMPRESSED
    )


def join_catalog_and_deduplicate(
    reports_df: DataFrame,
    catalog_df: DataFrame,
    results_df: DataFrame,
    dedup_cols: Sequence[str],
) -> DataFrame:
    """Join ``reports_df`` to ``catalog_df`` and deduplicate each analysis's reports on ``dedup_cols``.

    Both steps share a single shuffle. Skewed join keys are detected from the key columns of
    ``results_df`` and salted using the first column in ``dedup_cols``.
    """
    skewed_keys = find_skewed_keys(results_df, ANALYSIS, REPORTS_PER_LANE)
    joined_df = join_with_salt(
        reports_df, catalog_df, ANALYSIS, skewed_keys, spread_by=dedup_cols[0]
    )
    return joined_df.dropDuplicates([*catalog_df.columns, LANE, *dedup_cols]).drop(LANE)


def attach_reports(catalog_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Join each catalogued analysis to its distinct report texts; its unreadable reports yield one null.

    Spark sizes tasks by compressed bytes, and sorting the text takes many times that. Reports are therefore
    shuffled in compressed form, deduplicated by digest, and decompressed again after the shuffle.
    """
    hashed_df = results_df.select(*ANALYSIS, "results").mapInArrow(
        _deduplicate_by_digest, _DIGESTED
    )
    deduplicated_df = join_catalog_and_deduplicate(
        hashed_df, catalog_df, results_df, ["digest"]
    ).drop("digest")
    text_field = StructField("report_text", StringType())
    output_schema = StructType(
        [
            text_field if field.name == "results" else field
            for field in deduplicated_df.schema
        ]
    )
    return deduplicated_df.mapInArrow(_with_report_text, output_schema)


def drop_empty_yara(reports_df: DataFrame) -> DataFrame:
    """Drop reports that are unreadable or exactly match ``EMPTY_SIGNATURE_REPORT``."""
    return reports_df.filter(f"report_text != {quote(EMPTY_SIGNATURE_REPORT)}")


def yara_matches(catalog_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Return the distinct, non-empty reports of catalogued signature scans."""
    scans_df = (
        filter_service(catalog_df, SIGNATURE_SERVICE).select(*ANALYSIS).distinct()
    )
    results_df = filter_service(results_df, SIGNATURE_SERVICE)
    reports_df = drop_empty_yara(decompress_reports(results_df)).select(
        *ANALYSIS, "report_text"
    )
    return join_catalog_and_deduplicate(
        reports_df, scans_df, results_df, ["report_text"]
    )


def fingerprint_reports(results_df: DataFrame) -> DataFrame:
    """Run ``decompress_reports`` and replace each text with its ``digest`` and ``text_bytes``."""
    return decompress_reports(results_df).selectExpr(
        "* EXCEPT (report_text)", DIGEST, "octet_length(report_text) AS text_bytes"
    )


def unreadable_reports(reports_df: DataFrame) -> DataFrame:
    """Return every unreadable source row, including duplicates, with its outcome."""
    unreadable_df = reports_df.filter("outcome != 'ok'").selectExpr(
        "*", "explode(sequence(1, copies))"
    )
    return unreadable_df.select(*ANALYSIS, "results", "outcome")


def outcome_counts(fingerprints_df: DataFrame) -> DataFrame:
    """Count rows, samples, distinct reports and text bytes by service and outcome."""
    return fingerprints_df.groupBy("service_name", "outcome").agg(
        F.expr("sum(copies) AS stored_rows"),
        F.expr("count(DISTINCT sha256) AS samples"),
        F.expr(
            "if(outcome = 'ok', count(DISTINCT sha256, digest), NULL) AS distinct_reports"
        ),
        F.expr("sum(copies * text_bytes) AS text_bytes"),
    )


def reconcile_sources(
    catalog_df: DataFrame, objects_df: DataFrame, results_df: DataFrame
) -> DataFrame:
    """Return the analyses that staging drops because a catalog entry, report or object is missing."""
    catalog_keys_df = catalog_df.selectExpr(*ANALYSIS, "true AS listed")
    result_keys_df = results_df.selectExpr(*ANALYSIS, "false AS listed")
    counts_df = (
        catalog_keys_df.unionByName(result_keys_df)
        .groupBy(*ANALYSIS)
        .agg(
            F.expr("count_if(listed) catalog_rows"),
            F.expr("count_if(NOT listed) result_rows"),
        )
    )
    return (
        counts_df.join(
            objects_df.selectExpr("sha256", "true AS has_object"), "sha256", "left"
        )
        .fillna({"has_object": False})
        .filter(
            "catalog_rows = 0 OR result_rows = 0 "
            f"OR NOT has_object AND service_name != '{SIGNATURE_SERVICE}'"
        )
    )


def _decompress_report(payload: bytes | None) -> tuple[str, str | None, bytes | None]:
    if not payload:
        return "missing", None, payload
    try:
        return "ok", gzip.decompress(payload).decode(), None
    except UnicodeDecodeError:
        return "bad_text", None, payload
    except (OSError, EOFError, zlib.error):
        return "bad_gzip", None, payload


def _deduplicate_by_digest(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add ``digest`` and keep each batch's first row per analysis and text. Unreadable ``results`` become null."""
    for batch in filter(len, batches):
        payload_by_key = {}
        for sha256, service, payload in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            if (text := _decompress_report(payload)[1]) is None:
                payload_by_key[sha256, service, None] = None
            else:
                payload_by_key.setdefault(
                    (sha256, service, hashlib.sha256(text.encode()).digest()), payload
                )
        ids, services, digests = zip(*payload_by_key)
        columns = (ids, services, list(payload_by_key.values()), digests)
        types = [pa.string()] * 2 + [pa.binary()] * 2
        yield pa.record_batch(
            list(map(pa.array, columns, types)), [*batch.schema.names, "digest"]
        )


def _with_report_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``results`` with the decompressed ``report_text``, yielding size-limited batches."""
    for batch in batches:
        results_index = batch.schema.get_field_index("results")
        texts = []
        buffered_size = 0
        for stop, payload in enumerate(batch["results"].to_pylist(), 1):
            texts.append(_decompress_report(payload)[1])
            buffered_size += len(texts[-1] or "")
            if buffered_size > _BATCH_BYTES or stop == len(batch):
                chunk = batch.slice(stop - len(texts), len(texts))
                yield chunk.set_column(
                    results_index, "report_text", pa.array(texts, pa.string())
                )
                texts, buffered_size = [], 0


def _decompress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row_counts: Counter = Counter()
    buffered_size = 0
    for batch in batches:
        for sha256, service, payload in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            outcome, text, unreadable_payload = _decompress_report(payload)
            row_counts[sha256, service, outcome, text, unreadable_payload] += 1
            buffered_size += 256 + len(text or unreadable_payload or "")
            if buffered_size > _BATCH_BYTES:
                yield _to_batch(row_counts)
                row_counts, buffered_size = Counter(), 0
    if row_counts:
        yield _to_batch(row_counts)


def _to_batch(row_counts: Counter) -> pa.RecordBatch:
    columns = [*zip(*row_counts), list(row_counts.values())]
    types = [pa.string()] * 4 + [pa.binary(), pa.int64()]
    names = [field.split()[0] for field in _DECOMPRESSED.split(",")]
    return pa.record_batch(list(map(pa.array, columns, types)), names)
