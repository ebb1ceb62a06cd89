"""Unoptimized pure-Python reference implementations of the library's computations."""

import ast
import gzip
import json
import math
import re
import zlib

import numpy as np

from tests.support import read_table

SERVICES = ("CUCKOO", "objdump", "peinfo", "richheader")
SECTIONS = [
    name + r"\x00" * (8 - len(name)) for name in (".text", ".data", ".rsrc", ".rdata")
]


def decompress_report(compressed):
    if not compressed:
        return "missing", None
    try:
        content = gzip.decompress(compressed)
    except (OSError, EOFError, zlib.error):
        return "bad_gzip", None
    text = content.decode(errors="replace")
    return ("ok", text) if text.encode() == content else ("bad_text", None)


def read_listed_reports(data_dir, services):
    catalog_keys = {
        (r["sha256"], r["service_name"])
        for r in read_table(data_dir, "service_catalog")
    }
    return {
        (r["sha256"], r["service_name"], decompress_report(r["results"])[1])
        for r in read_table(data_dir, "service_results")
        if r["service_name"] in services
        and (r["sha256"], r["service_name"]) in catalog_keys
    }


def build_staged_reports(data_dir, services=SERVICES):
    tags = {
        r["sha256"]: r["source_tags"] for r in read_table(data_dir, "sample_objects")
    }
    return [
        (*row, tags[row[0]])
        for row in read_listed_reports(data_dir, services)
        if row[0] in tags
    ]


def parse_labels(tags):
    if tags is None or "benign" in tags:
        return None
    labels = tags[1:-1].split(",")
    malicious_index = (
        labels.index("malicious") if "malicious" in labels else len(labels)
    )
    return labels[:malicious_index] + labels[malicious_index + 1 :]


def read_vocabularies(data_dir):
    vocabularies = {"api_calls": {}, "opcodes": {}}
    for line in sorted(read_table(data_dir, "vocab_lines"), key=lambda r: r["line_no"]):
        vocabularies[line["vocab"]].setdefault(
            line["token"], line["line_no"] + (line["vocab"] == "api_calls")
        )
    return vocabularies


def parse(text, expected_type):
    parsers = (json.loads, ast.literal_eval) if expected_type is list else (json.loads,)
    for parser in parsers if text is not None else ():
        try:
            document = parser(text)
        except (ValueError, SyntaxError):
            continue
        return document if isinstance(document, expected_type) else None
    return None


def get_nested_value(value, *keys):
    for key in keys:
        value = None if value is None else value.get(key)
    return value


def extract_token_sequences(service, text):
    """Return a report's token sequences, or None if it cannot be parsed.

    The caller truncates each sequence at its first out-of-vocabulary token.
    """
    if service == "CUCKOO":
        events = parse(text, list)
        if events is None:
            return None
        relevant_events = [
            event
            for event in events
            if get_nested_value(event, "Subtype") in (None, "api_call")
        ]
        return [
            [
                (
                    get_nested_value(event, "Result")
                    if get_nested_value(event, "Subtype")
                    else None
                )
                for event in relevant_events
            ]
        ]
    sections = get_nested_value(parse(text, dict), "sections")
    if sections is None:
        return None
    return [
        get_nested_value(block, "opcodes") or []
        for s in sections.values()
        for block in get_nested_value(s, "blocks") or []
    ]


def extract_features(service, text, vocabularies):
    if service in ("CUCKOO", "objdump"):
        vocabulary, width = (
            (vocabularies["api_calls"], 150)
            if service == "CUCKOO"
            else (vocabularies["opcodes"], 100)
        )
        sequences = extract_token_sequences(service, text)
        if sequences is None:
            return (
                [0.0] * width if service == "CUCKOO" and text is not None else None
            ), False
        encoded = ([*map(vocabulary.get, sequence), None] for sequence in sequences)
        values = [
            token_id
            for sequence in encoded
            for token_id in sequence[: sequence.index(None)]
        ]
    elif service == "peinfo":
        values = _extract_header_features(parse(text, dict))
        width = 17
    else:
        report, width = parse(text, dict), 80
        entries = [None] if report is None else report.get("cmpids") or []
        values = [
            get_nested_value(entry, key)
            for entry in entries
            for key in ("mcv", "pid", "cnt")
        ]
    if None in values:
        return None, False
    return [*map(float, values)] + [0.0] * (width - len(values)), True


def _extract_header_features(report):
    sections = get_nested_value(report, "Sections")
    timestamp_hex = (
        get_nested_value(report, "HEADERS", "FILE_HEADER", "TimeDateStamp", "Value")
        or ""
    ).partition(" ")[0]
    if sections is None or not re.fullmatch("(0[xX])?[0-9a-fA-F]+", timestamp_hex):
        return [None]
    fields = ("VirtualAddress", "Misc_VirtualSize", "SizeOfRawData")
    section_features = [
        (
            get_nested_value(s, "Name", "Value"),
            [
                get_nested_value(s, "entrophy"),
                *(get_nested_value(s, k, "Value") for k in fields),
            ],
        )
        for s in sections
    ]
    if any(
        name is None or name in SECTIONS and None in values
        for name, values in section_features
    ):
        return [None]
    return [
        x for name in SECTIONS for x in dict(section_features).get(name, [0] * 4)
    ] + [int(timestamp_hex, 16)]


def feature_rows(data_dir, written_at, services=SERVICES):
    vocabularies = read_vocabularies(data_dir)
    rows = []
    for sha256, service, text, tags in build_staged_reports(data_dir, services):
        if parse_labels(tags) is not None:
            features, parse_ok = extract_features(service, text, vocabularies)
            rows.append(
                (sha256, service, features, parse_labels(tags), written_at, parse_ok)
            )
    return rows


def wide_rows(long_rows, existing_rows=()):
    """Return one tuple per sample: id, four feature blocks, labels and write time."""
    rows_by_sample = {}
    for sha256, service, features, labels, written_at, *_ in long_rows:
        if service in SERVICES:
            blocks = [
                features if service == block_service else None
                for block_service in SERVICES
            ]
            rows_by_sample.setdefault(sha256, []).append((*blocks, labels, written_at))
    for sha256, *values in existing_rows:
        rows_by_sample.setdefault(sha256, []).append(values)

    def get_latest_non_null(rows, column):
        return max(
            ((row[5], row[column]) for row in rows if row[column] is not None),
            default=[None] * 2,
        )[1]

    return [
        (sha256, *(get_latest_non_null(rows, column) for column in range(6)))
        for sha256, rows in rows_by_sample.items()
    ]


def logits(model, blocks):
    """Run a forward pass on one sample's four raw feature blocks, convolving one kernel position at a time."""
    resized_blocks = [
        ((block or []) + [0] * width)[:width]
        for block, width in zip(blocks, (150, 100, 17, 80))
    ]
    w = model.weights
    span = model.scaler.high - model.scaler.low
    static = (np.concatenate(resized_blocks[1:]) - model.scaler.low) / (
        span + (span == 0)
    )
    for layer in ("dense1", "dense2"):
        static = np.maximum(static @ w[f"{layer}_w"] + w[f"{layer}_b"], 0)
    feature_map = w["token_emb"][np.array(resized_blocks[0], int)][:, :, None]
    for layer, pool_size in (("conv1", 2), ("conv2", 75)):
        padded = np.pad(feature_map, ((1, 1), (4, 5), (0, 0)))
        conv_terms = (
            padded[i : i + len(feature_map), j : j + 10] @ w[f"{layer}_w"][i, j]
            for i, j in np.ndindex(3, 10)
        )
        feature_map = np.maximum(sum(conv_terms) + w[f"{layer}_b"], 0)
        feature_map = feature_map.reshape(-1, pool_size, *feature_map.shape[1:]).mean(
            axis=1
        )
    return (
        np.concatenate([static, feature_map.ravel()]) @ w["out_w"] + w["out_b"]
    ).tolist()


def nearest(query_vector, vectors_by_id, k, decimals=None):
    """Return ``(distance, id)`` for the k nearest neighbors in ``vectors_by_id``."""
    distances = []
    for sha256, candidate in vectors_by_id.items():
        squared_distance = 0.0
        for a, b in zip(query_vector, candidate):
            squared_distance += (a - b) * (a - b)
        distances.append(
            (
                (
                    math.sqrt(squared_distance)
                    if decimals is None
                    else round(math.sqrt(squared_distance), decimals)
                ),
                sha256,
            )
        )
    return sorted(distances)[:k]
