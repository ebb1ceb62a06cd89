"""Queries over stored reports, their catalog, tags and vocabularies."""

from pyspark.sql import DataFrame, SparkSession

from samplekin.operators import features, reports
from samplekin.plans import preprocessing
from samplekin.queries import RUN_TIME
from samplekin.schemas import CUCKOO, OBJDUMP, PEINFO, RICHHEADER
from samplekin.sources import vocabulary
from samplekin.sources.tables import Tables
from samplekin.sources.workspace import Workspace


def validate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readable, corrupt and duplicate reports stored for each service."""
    return preprocessing.validate_reports(Workspace.temporary(spark, data_dir))


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find analyses that are never staged because they lack a catalog entry, report or sample object."""
    read = Tables(spark, data_dir).read
    return reports.reconcile_sources(
        read("service_catalog"), read("sample_objects"), read("service_results")
    )


def attach_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each catalogued feature analysis to its sample's tags, as input for preprocessing."""
    return preprocessing.tagged_analyses(Tables(spark, data_dir))


def parse_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse labels from the tags of each tagged, non-benign sample."""
    return reports.sample_labels(Tables(spark, data_dir).read("sample_objects"))


def stage_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the deduplicated report texts of the four feature services with their samples' tags."""
    return preprocessing.stage_reports(Workspace.temporary(spark, data_dir))


def yara_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct non-empty YARA scan reports."""
    read = Tables(spark, data_dir).read
    return reports.yara_matches(read("service_catalog"), read("service_results"))


def yara_rule_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each YARA rule's precision and recall for every malware family it matches."""
    return preprocessing.rate_rules(Workspace.temporary(spark, data_dir))


def load_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token ID of each API call and opcode."""
    return vocabulary.token_ids(Tables(spark, data_dir).read("vocab_lines"))


def unknown_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the out-of-vocabulary API calls and opcodes that truncate sequences."""
    tables = Tables(spark, data_dir)
    return features.unknown_tokens(
        preprocessing.tagged_analyses(tables),
        tables.read_spread("service_results"),
        vocabulary.load_vocabularies(tables),
    )


def preprocess_cuckoo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract labelled API call sequences from the Cuckoo sandbox reports."""
    return preprocessing.preprocess(
        Workspace.temporary(spark, data_dir), CUCKOO.service, RUN_TIME
    )


def preprocess_objdump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract labelled opcode sequences from the disassembly reports."""
    return preprocessing.preprocess(
        Workspace.temporary(spark, data_dir), OBJDUMP.service, RUN_TIME
    )


def preprocess_peinfo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract labelled section metrics and compile timestamps from the PE header reports."""
    return preprocessing.preprocess(
        Workspace.temporary(spark, data_dir), PEINFO.service, RUN_TIME
    )


def preprocess_richheader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract labelled compiler triples from the Rich header reports."""
    workspace = Workspace.temporary(spark, data_dir)
    return preprocessing.preprocess(workspace, RICHHEADER.service, RUN_TIME)
