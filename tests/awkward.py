"""Small input tables covering edge cases. All IDs, reports and requests are synthetic, and the
malformed ones are intentional. The data is skewed: one sample, one embedding and one label each
account for about a third of their table."""

import gzip
import json
import random
import shutil
from datetime import UTC, datetime, timedelta
from itertools import cycle
from pathlib import Path

from samplekin.queries import LAST_TRAINED
from samplekin.taxonomy import STANDARD_TAXONOMY
from tests.plain import SECTIONS, SERVICES
from tests.support import sample_id, write_table

SAMPLE_IDS = [sample_id(number) for number in range(90)]
HOT_KEY = SAMPLE_IDS[0]
API_CALLS = [
    "open",
    "read",
    "",
    "close",
    "read",
    "Open",
    "it's",
    "${env:HOME}",
    "back\\slash",
    "größe",
]
OPCODES = ["mov", "push", "ret", "mov", " nop"]
TAGS = [
    *["[malicious,nitol]"] * 6,
    *[
        "[malicious,apt1]",
        "[locker,malicious]",
        "{malicious,expiro}",
        "[malicious,apt1,locker]",
    ]
    * 2,
    *[
        "[malicious,nitol,nitol]",
        "[malicious,apt1,locker,simda]",
        "[malicious,x,malicious]",
        "[malicious]",
    ],
    *[
        "[malicious, nitol]",
        "[Benign]",
        "[malicious,not_benign]",
        "[]",
        "",
        "x",
        None,
        "«Trojan,要,,🙂»",
    ],
]
LABELS = [["nitol"]] * 6 + [
    ["apt1"],
    ["locker"],
    ["apt1", "locker"],
    ["locker", "apt1"],
    ["nitol", "nitol"],
]
LABELS += [
    ["apt1", "locker", "simda"],
    [],
    None,
    [""],
    ["Trojan"],
    ["x", "x"],
    ["x", "ü", "nitol"],
]


def _make_pe_section(name, entropy=6.5, size=512):
    sizes = {"VirtualAddress": 4096, "Misc_VirtualSize": 2**33, "SizeOfRawData": size}
    return {"Name": {"Value": name}, "entrophy": entropy} | {
        k: {"Value": v} for k, v in sizes.items()
    }


def _make_peinfo_report(sections, timestamp="0x10 [date]"):
    return {
        "HEADERS": {"FILE_HEADER": {"TimeDateStamp": {"Value": timestamp}}},
        "Sections": sections,
    }


def _make_single_block_report(opcodes):
    return {"blocks": [{"opcodes": opcodes}]}


def _make_api_calls(*names):
    return [{"Subtype": "api_call", "Result": name} for name in names]


DOCUMENTS = {
    "CUCKOO": [
        _make_api_calls(*API_CALLS),
        _make_api_calls("read") * 151,
        _make_api_calls("read", "bogus", "open", "bogus", "READ"),
        _make_api_calls("read", None, "open"),
        [
            *_make_api_calls("read"),
            {"Subtype": "file", "Result": "x", "extra": [True, None]},
            *_make_api_calls("open"),
        ],
        [
            *_make_api_calls("read"),
            {"Result": "open"},
            *_make_api_calls("open", "late"),
        ],
        [*_make_api_calls("read"), None, *_make_api_calls("open")],
        [{"subtype": "api_call", "result": "open"}],
        _make_api_calls("open")[0],
    ],
    "objdump": [
        {
            "sections": {
                "z": _make_single_block_report(["push", "bogus", "ret"]),
                "a": _make_single_block_report(OPCODES),
            }
        },
        {
            "sections": {
                "a": None,
                "b": {},
                "c": {"blocks": [None, {}, {"opcodes": ["ret", None, "nop"]}]},
            }
        },
        {"sections": {"a": _make_single_block_report(["ret"] * 101)}},
        {"sections": {}},
        {"sections": None},
    ],
    "peinfo": [
        _make_peinfo_report([_make_pe_section(SECTIONS[1])]),
        _make_peinfo_report(
            [
                _make_pe_section(SECTIONS[0], 1),
                _make_pe_section(SECTIONS[3]),
                _make_pe_section(SECTIONS[0], 2),
            ]
        ),
        _make_peinfo_report(
            [_make_pe_section(SECTIONS[0], 1), _make_pe_section(".text")]
        ),
        _make_peinfo_report(
            [_make_pe_section(SECTIONS[2], None), _make_pe_section(SECTIONS[2])]
        ),
        _make_peinfo_report([_make_pe_section("other", None)]),
        _make_peinfo_report([_make_pe_section(None)]),
        _make_peinfo_report([None]),
        _make_peinfo_report(None),
        *(
            _make_peinfo_report([], s)
            for s in (
                "0",
                "000",
                "0X00fF",
                "0x",
                "4FZZ",
                " 10",
                "-1",
                "10\n",
                "F" * 20,
                None,
            )
        ),
    ],
    "richheader": [
        {"cmpids": [{"cnt": 3, "mcv": 7, "pid": 1}] * 27},
        {"cmpids": [{"cnt": 3, "mcv": 2**40, "pid": 0}]},
        {"cmpids": [{"cnt": 3, "mcv": 7, "PID": 1}]},
        {"cmpids": [None]},
        {"cmpids": []},
        {"cmpids": None},
    ],
    "yara": [{"yara": []}, {"yara": [{"rule": "packed"}]}],
}


def make_report_texts(service: str) -> list[str]:
    valid_json = json.dumps(DOCUMENTS[service][0])
    malformed = ["", " ", "null", "{}", "[]", '{"error": "late"}']
    malformed += [valid_json[:-1], valid_json[:25], valid_json + "}", valid_json + " x"]
    return [
        *map(json.dumps, DOCUMENTS[service]),
        *malformed,
        f"\n {valid_json}\n",
        repr(DOCUMENTS[service][0]),
    ]


def make_stored_reports(service: str) -> list[bytes | None]:
    payload = json.dumps(DOCUMENTS[service][0], ensure_ascii=False).encode()
    compressed = gzip.compress(payload, mtime=0)
    corrupt = [
        None,
        b"",
        payload,
        compressed[:-5],
        compressed[:-8] + bytes(8),
        compressed + b"x",
    ]
    corrupt += [gzip.compress(b"\xff\xfe")]
    multi_member_gzip = gzip.compress(payload[:-7]) + gzip.compress(payload[-7:])
    gzip_variants = [compressed, gzip.compress(payload, 1, mtime=7), multi_member_gzip]
    return [
        *(gzip.compress(text.encode()) for text in make_report_texts(service)),
        *corrupt,
        *gzip_variants,
    ]


def write_fixed_tables(output_dir: Path, model_source_dir: str) -> None:
    shutil.copyfile(
        f"{model_source_dir}/model_tensors.parquet",
        output_dir / "model_tensors.parquet",
    )
    taxonomy = zip(STANDARD_TAXONOMY.names, range(29), STANDARD_TAXONOMY.categories)
    write_table(output_dir, "label_taxonomy", taxonomy)
    vocabularies = {"api_calls": API_CALLS, "opcodes": OPCODES}
    lines = [
        (name, *line)
        for name, tokens in vocabularies.items()
        for line in enumerate(tokens)
    ]
    write_table(output_dir, "vocab_lines", lines)


def write_tables(output_dir: Path) -> None:
    rng = random.Random(5)
    _write_reports(output_dir, rng)
    _write_features(output_dir, rng)
    _write_index_and_requests(output_dir, rng)
    _write_graphs(output_dir)


def _make_timestamp(hours: float) -> datetime:
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def _write_reports(output_dir, rng):
    payloads = {service: make_stored_reports(service) for service in DOCUMENTS}
    results = [
        (HOT_KEY, service, report)
        for service, reports in payloads.items()
        for report in reports
    ]
    results += [
        (i, s, rng.choice(payloads[s]))
        for i in SAMPLE_IDS
        for s in payloads
        if rng.random() < 0.6
    ]
    results += [
        (HOT_KEY, "cuckoo", payloads["CUCKOO"][0]),
        (HOT_KEY.upper(), "CUCKOO", payloads["CUCKOO"][0]),
    ]
    results += results[::9]
    catalog = [(s, i) for i, s, _ in results if i == HOT_KEY or rng.random() < 0.9] + [
        ("peinfo", "lost")
    ]
    sample_tags = zip(SAMPLE_IDS[:84], cycle(TAGS))
    objects = [
        (i, tags, "file", rng.choice([None, "exe"]), i[:32]) for i, tags in sample_tags
    ]
    write_table(output_dir, "service_results", results)
    write_table(output_dir, "service_catalog", catalog)
    write_table(output_dir, "sample_objects", objects)


def _write_features(output_dir, rng):
    def make_block(width, max_value):
        length = rng.choice([None, 0, 1, 3, width - 9, width - 1, width, width + 5])
        return (
            None
            if length is None
            else [rng.randint(0, max_value) for _ in range(length)]
        )

    def make_blocks():
        return [
            make_block(150, 321),
            make_block(100, 200),
            make_block(17, 9),
            make_block(80, rng.choice([0, 300])),
        ]

    def make_write_time():
        return LAST_TRAINED + rng.randint(-2, 2)

    duplicate_blocks = make_blocks()
    samples = [
        (
            sample,
            *rng.choice([duplicate_blocks, make_blocks(), make_blocks(), [None] * 4]),
            rng.choice(LABELS),
            make_write_time(),
        )
        for sample in SAMPLE_IDS
    ]
    updates = []
    for _ in range(150):
        service, features = rng.choice([*zip(SERVICES, make_blocks()), ("cuckoo", [1])])
        sample = HOT_KEY if rng.random() < 0.33 else sample_id(rng.randint(70, 110))
        arrival_time = _make_timestamp(rng.choice([-1e-9, 0, 23.9, 24, 100, -500_000]))
        updates.append(
            (
                sample,
                service,
                features,
                rng.choice(LABELS),
                make_write_time(),
                arrival_time,
            )
        )
    # Give the hot key a known family in its latest update, so that a rebuilt index includes it.
    updates.append(
        (HOT_KEY, "peinfo", None, ["nitol"], LAST_TRAINED + 3, _make_timestamp(0))
    )
    write_table(output_dir, "sample_features", samples)
    write_table(output_dir, "service_features", updates + updates[:10])

    api_call_values = [
        "7",
        " 321 ",
        "007",
        "322",
        "3.0",
        "-1",
        "+1",
        "",
        "٣",
        "9" * 30,
        "7\n",
        "\t7",
    ]
    float_values = [
        "-1.5e-3",
        " +.5 ",
        "5.",
        "1E2",
        "NaN",
        "inf",
        "1e999",
        "6,25",
        "",
        ".",
        "1d",
        "0x10",
        "1 2",
    ]
    requests = [([text], None, [], ["2"]) for text in api_call_values]
    requests += [(["1"], ["3"], [text], None) for text in float_values]
    requests += [
        (None,) * 4,
        (["1"] * 150 + ["cut"], ["1"] * 100 + ["cut"], None, None),
    ]
    request_rows = [
        (n, _make_timestamp(n) if n % 5 else None, *blocks)
        for n, blocks in enumerate(requests)
    ]
    write_table(output_dir, "predict_requests", request_rows + request_rows[:4])


def _write_index_and_requests(output_dir, rng):
    centroids = [[rng.gauss(-3, 4) for _ in range(29)] for _ in range(4)]
    label_codes = [[15, 22], [22, 15], [15, 15, 22], [1], [1, 12], []]
    index_rows = []
    for number in range(640):
        cluster = rng.randrange(4)
        stddev = rng.choice([0, 1e-6, 1, 1, 1])
        vector = (
            centroids[0]
            if number % 3 == 0
            else [rng.gauss(x, stddev) for x in centroids[cluster]]
        )
        index_rows.append(
            (
                sample_id(number),
                vector,
                rng.choice([label_codes[cluster]] * 9 + label_codes),
            )
        )
    index_rows += [
        (sample_id("far"), [3e4, -3e4] + [0.0] * 27, [0]),
        ("short", centroids[1], [1]),
    ]
    write_table(output_dir, "embedding_index", index_rows)

    ids = (
        [HOT_KEY] * 10
        + SAMPLE_IDS[1:12]
        + [SAMPLE_IDS[87], sample_id(639), sample_id("far"), sample_id("absent")]
    )
    ids += ["short", None, None, HOT_KEY.upper(), f" {HOT_KEY}"]
    indicators = [
        None,
        [],
        ["file_mime"],
        ["md5", "sha256", "md5"],
        ["source_tags"],
        ["MD5"],
        ["md5", ""],
    ]
    limits = [None, 0, -1, 3, 2**31 - 1]
    requests = [
        (
            n,
            _make_timestamp(n) if n % 4 else None,
            sample,
            indicators[n % 7],
            limits[n % 5],
        )
        for n, sample in enumerate(ids)
    ]
    write_table(output_dir, "relationship_requests", requests + requests[::4])


def _write_graphs(output_dir):
    nodes = [
        {"id": "a", "name": "first", "labels": "x", "match": 0, "features": ["f"]},
        {"id": "b", "name": "Prüfen", "match": 0.0},
        {"name": "nobody", "match": 1},
        None,
        {"id": "A", "name": "0zA", "match": 5},
        {"id": "c", "match": 5.5, "features": []},
        {"id": "d", "name": "c", "match": None},
        {"id": "a", "name": "PRUF", "match": 5},
        {"id": "alone", "name": "ffF"},
    ]
    edges = ["ab", "ba", "ab", "aa", "aA", "cd", "ax", "ac", ("a", None)]
    links = [None, *({"source": source, "target": target} for source, target in edges)]
    graph_json = json.dumps({"nodes": nodes, "links": links}, indent=1)
    texts = [graph_json, graph_json, json.dumps({"nodes": nodes})]
    texts += [graph_json[:-2], f"[{graph_json}]", graph_json + "x", None, "", "{}"]
    write_table(
        output_dir,
        "saved_graphs",
        [(number, None, text) for number, text in enumerate(texts)],
    )
