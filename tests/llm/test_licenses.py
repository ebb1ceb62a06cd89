import random
import textwrap
from itertools import pairwise

import pytest

from samplekin.llm import queries
from samplekin.llm.licenses import STANDARD_TEMPLATES, Template, scan_licenses
from samplekin.llm.licenses.templates import RIGHTS_RESERVED
from samplekin.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    documents,
    generate_text,
    uses_python_udf,
    add_conflicting_columns,
)


def embed_license_comment(license_id):
    text = max((t.text for t in STANDARD_TEMPLATES if t.license == license_id), key=len)
    paragraphs = (
        textwrap.fill(sentence, 70, initial_indent=" * ", subsequent_indent=" * ")
        for sentence in text.split(". ")
    )
    return (
        f"{generate_text(1, 300)}\n"
        + ".\n *\n".join(paragraphs)
        + f"\n{generate_text(2, 300)}"
    )


def test_scan_handles_notices_full_texts_and_edge_cases(spark):
    expected = {
        text: []
        for text in [
            *EDGE_CASE_TEXTS,
            "She lost her driving license under the bridge at MIT.",
        ]
    }
    expected |= {
        embed_license_comment(name): [name]
        for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0")
    }
    expected |= {
        f"{generate_text(3, 50_000)}. RELEASED under the MIT licence! {generate_text(4, 50)}": [
            "MIT"
        ],
        "This work is licensed under the GNU General Public License v3": ["GPL-3.0"],
        "Licensed under CC BY-NC 4.0.\nLicensed under CC BY 4.0.\nLicensed under CC BY 4.0": [
            "CC-BY-4.0",
            "CC-BY-NC-4.0",
        ],
        "// SPDX-License-Identifier: MPL-2.0": ["MPL-2.0"],
        "(c) Nobody. All rights reserved.\nLicensed under the MIT License.": [
            "MIT",
            RIGHTS_RESERVED,
        ],
        "(c) Nobody. All rights reserved.": [RIGHTS_RESERVED],
    }
    cc_notice = "This work is licensed under a Creative Commons Attribution-{} 4.0 International License."
    expected |= {
        "This software is released under the MIT License.": ["MIT"],
        "This work is licensed under the Frobnicate License.": [],
        "It is distributed under the terms of the contract.": [],
        "License: MIT": ["MIT"],
        "# SPDX-License-Identifier: (MIT OR Apache-2.0)": ["Apache-2.0", "MIT"],
        "This work is licensed under CC BY-SA 3.0": ["CC-BY-SA-3.0"],
        cc_notice.format("NonCommercial-NoDerivatives"): ["CC-BY-NC-ND-4.0"],
        cc_notice.format("NonCommercial-ShareAlike"): ["CC-BY-NC-SA-4.0"],
        f"GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\n{generate_text(5, 900)}": [
            "LGPL-3.0"
        ],
        f"GNU LIBRARY GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\n{generate_text(5, 900)}": [
            "LGPL-2.0"
        ],
        f"Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n{generate_text(5, 900)}": [
            "CC0-1.0"
        ],
    }
    docs = add_conflicting_columns(
        documents(spark, [(None, text) for text in [*expected, *expected]]), "license"
    )
    scanned_df = scan_licenses(docs)
    rows = scanned_df.collect()
    assert (
        len(rows) == 2 * len(expected)
        and conflicting_columns_preserved(rows)
        and not uses_python_udf(scanned_df)
    )
    for row in rows:
        assert [match.license for match in row.licenses] == expected[row.text]
        assert row.license == next(iter(expected[row.text]), None)
    assert scan_licenses(docs.limit(0)).collect() == []


def test_candidate_pruning_matches_brute_force(spark):
    def get_bigrams(text):
        return set(pairwise(text.split()))

    def find_best_match(text):
        scores = [
            (
                2
                * len(get_bigrams(text) & get_bigrams(t.text))
                / (len(get_bigrams(text)) + len(get_bigrams(t.text))),
                t.license,
            )
            for t in templates
        ]
        dice, license_id = min(scores, key=lambda score: (-score[0], score[1]))
        return (license_id, dice) if dice >= 0.6 else (None, None)

    rng = random.Random(0)
    words = generate_text(5, 60).split()
    templates = [
        Template(f"t{i:02}", "", " ".join(words[i : i + rng.randint(2, 30)]))
        for i in range(0, 60 - 2, 3)
    ]
    spans = [sorted(rng.sample(range(61), 2)) for _ in range(300)]
    texts = [
        " ".join(word for word in words[start:stop] if rng.random() > 0.1)
        for start, stop in spans
    ]
    rows = scan_licenses(
        documents(spark, enumerate(texts)), templates, min_dice=0.6
    ).collect()
    assert 50 < sum(row.license is not None for row in rows) < 290
    assert all((row.license, row.dice) == find_best_match(row.text) for row in rows)


def test_rejects_invalid_templates(spark):
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), [Template("x", "", "word")])


def test_sample_document_licenses_match_keyword_search(spark, data_dir):
    license_by_keyword = {
        "MIT License": "MIT",
        "Apache": "Apache-2.0",
        "GNU": "GPL-3.0",
        "BY-NC": "CC-BY-NC-4.0",
    }
    license_by_keyword["rights reserved"] = "LicenseRef-All-Rights-Reserved"
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    for row in queries.document_licenses(spark, data_dir).collect():
        assert set(filter(None, row.licenses.split(","))) == {
            license_by_keyword[keyword]
            for keyword in license_by_keyword
            if keyword in texts[row.doc_id]
        }
