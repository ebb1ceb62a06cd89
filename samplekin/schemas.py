"""Input table schemas and the layout of a sample's feature blocks."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Block:
    """The block of features that one analysis service contributes to a sample."""

    name: str
    service: str
    width: int
    element: str
    vocabulary: str | None = None

    @property
    def column(self) -> str:
        return f"features_{self.name}"


CUCKOO = Block("cuckoo", "CUCKOO", 150, "int", vocabulary="api_calls")
OBJDUMP = Block("objdump", "objdump", 100, "double", vocabulary="opcodes")
PEINFO = Block("peinfo", "peinfo", 17, "double")
RICHHEADER = Block("richheader", "richheader", 80, "double")

DENSE_BLOCKS = (OBJDUMP, PEINFO, RICHHEADER)
BLOCKS = (CUCKOO, *DENSE_BLOCKS)
BLOCK_COLUMNS = tuple(block.column for block in BLOCKS)
FEATURE_SERVICES = tuple(block.service for block in BLOCKS)
SIGNATURE_SERVICE = "yara"

DENSE_WIDTH = sum(block.width for block in DENSE_BLOCKS)
MAX_CALL_ID = 321
LABEL_COUNT = 29
ID_LENGTH = 64

# Sample metadata columns that a request can select.
INDICATORS = ("sha256", "source_tags", "object_type", "file_mime", "md5")

TABLES = {
    "service_catalog": "service_name string, sha256 string",
    "service_results": "sha256 string, service_name string, results binary",
    "sample_objects": ", ".join(f"{name} string" for name in INDICATORS),
    "sample_features": (
        "sha256 string, features_cuckoo array<int>, features_objdump array<double>, "
        "features_peinfo array<double>, features_richheader array<double>, "
        "labels array<string>, written_at bigint"
    ),
    "service_features": (
        "sha256 string, service_name string, features array<double>, labels array<string>, "
        "written_at bigint, arrived_at timestamp"
    ),
    "embedding_index": "sha256 string, embedding array<float>, label_codes array<int>",
    "relationship_requests": (
        "request_id bigint, sent_at timestamp, sha256 string, indicators array<string>, "
        "node_limit int"
    ),
    "predict_requests": (
        "request_id bigint, sent_at timestamp, features_cuckoo array<string>, "
        "features_objdump array<string>, features_peinfo array<string>, "
        "features_richheader array<string>"
    ),
    "saved_graphs": "graph_id bigint, query_sha256 string, graph_json string",
    "vocab_lines": "vocab string, line_no int, token string",
    "label_taxonomy": "label_name string, label_code int, category_code int",
    "model_tensors": "model_version bigint, tensor string, shape array<int>, weights array<double>",
}
