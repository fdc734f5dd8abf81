import random

import pyarrow as pa
import pytest

from cohortkit.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from cohortkit.llm.licenses import TemplateIndex, scan_licenses
from cohortkit.llm.queries import license_notices
from tests.llm.corpora import (
    TEXT_SCHEMA,
    collect_by_id,
    make_text,
    with_conflicting_columns,
    words,
)

LICENSE_BY_NOTICE = {
    "under the MIT License": "MIT",
    "under the Apache License, Version 2.0": "Apache-2.0",
    "under the GNU General Public License, version 3": "GPL-3.0",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "All rights reserved": "Proprietary",
}


@pytest.fixture(scope="module")
def index():
    return TemplateIndex(DEFAULT_TEMPLATES, 5, 0.8, 0.9999)


def test_query_finds_all_license_notices_without_false_positives(
    spark, data_dir, documents
):
    actual = collect_by_id(license_notices(spark, data_dir))
    assert len(actual) == len(documents)
    for doc_id, text in documents.text.items():
        assert {
            name for notice, name in LICENSE_BY_NOTICE.items() if notice in text
        } <= set(actual[doc_id].licenses)
        assert (
            "licen" in text.lower()
            or "rights" in text.lower()
            or not actual[doc_id].licenses
        )
    assert {name for row in actual.values() for name in row.licenses} == set(
        LICENSE_BY_NOTICE.values()
    )


def test_every_tier_meets_target_collision_probability(index):
    for tier in index.tiers:
        assert 1 - (1 - tier.similarity**tier.rows) ** tier.bands >= 0.9999


def test_distinguishes_templates_at_every_offset(index):
    for offset in range(9):
        texts = [
            f"{make_text(offset, offset)} {t.text.upper()} {make_text(0, 3)}"
            for t in DEFAULT_TEMPLATES
        ]
        actual = [
            [notice[0] for notice in notices]
            for notices in index.notices(pa.array(texts))
        ]
        assert actual == [[template.license] for template in DEFAULT_TEMPLATES]


def test_template_retrieval_matches_brute_force():
    def get_shingles(text):
        return set(zip(*(text.split()[offset:] for offset in range(5))))

    rng = random.Random(7)
    templates = [
        LicenseTemplate(str(n), "permissive", make_text(n, rng.randint(5, 150)))
        for n in range(40)
    ]
    texts = []
    for i in range(600):
        notice = rng.choice(templates).text.split()
        for _ in range(rng.randrange(6)):
            notice[rng.randrange(len(notice))] = "changed"
        texts.append(" ".join(words(f"before {i}", rng.randrange(200)) + notice))
    expected = [
        [
            t.license
            for t in templates
            if 5 * len(doc_shingles & get_shingles(t.text))
            >= 4 * len(get_shingles(t.text))
        ]
        for doc_shingles in map(get_shingles, texts)
    ]
    actual = TemplateIndex(templates, 5, 0.8, 0.9999).notices(pa.array(texts))
    assert 200 < sum(map(len, expected)) < 500
    assert [[notice[0] for notice in notices] for notices in actual] == expected


def test_handles_edge_case_rows(table):
    dual_license_text = (
        "é😀 “Released under the\nMIT License”. © 2020: all\u00a0rights reserved"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "all rights"),
        (4, "reserved"),
        (5, dual_license_text),
        (5, dual_license_text),
    ]
    rows += [
        (6, f"{make_text('long', 200_000)} SPDX-License-Identifier: MIT"),
        (None, dual_license_text),
    ]
    scanned_df = scan_licenses(
        with_conflicting_columns(
            table(TEXT_SCHEMA, rows), "notices licenses terms"
        ).coalesce(1)
    )
    actual = collect_by_id(scanned_df)
    assert scanned_df.count() == len(rows)
    assert [actual[n][1:] for n in range(1, 5)] == [([], None, [])] * 4
    assert actual[5][1:3] == actual[None][1:3] == (["MIT", "Proprietary"], "reserved")
    spans = [
        dual_license_text[notice.start : notice.end] for notice in actual[5].notices
    ]
    assert spans == ["under the\nMIT License", "all\u00a0rights reserved"]
    assert actual[6].licenses == ["MIT"]


def test_handles_empty_inputs(table):
    assert scan_licenses(table(TEXT_SCHEMA, [])).collect() == []
    assert scan_licenses(table(TEXT_SCHEMA, [(1, None)])).first().licenses == []
    assert (
        scan_licenses(table(TEXT_SCHEMA, [(1, "all rights reserved")]), [])
        .first()
        .licenses
        == []
    )
