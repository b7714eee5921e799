"""Tests for licence detection on notices worded differently from the training data."""

import pytest

from tests.llm.support import generate_text, texts
from tests.support import index_by_key, get_physical_plan, collect_records
from tillwatch.llm import licences

# Synthetic test data.
NOTICES = {
    "Our code is released under the MIT license, have fun!": "MIT",
    "PERMISSION IS HEREBY GRANTED, free of charge, to any person\n * obtaining a copy of this\n"
    " * software and associated documentation files, to deal in the Software": "MIT",
    "Copyright 2031 Acme. All rights reserved. Licensed under the Apache License 2.0.": "Apache",
    "The game is distributed under the terms of the GNU General Public License v2.": "GPL",
    "The parser is available under the GNU Lesser General Public License.": "LGPL",
    "Server code is licensed under the GNU Affero General Public License.": "AGPL",
    "Photos are licensed under CC BY-NC 3.0.": "CC-BY-NC",
    "Text is available under the Creative Commons Attribution-ShareAlike License.": "CC-BY-SA",
    "Maps are licensed under CC BY 4.0 by their makers.": "CC-BY",
    "(c) 2031 Acme Ltd. All Rights Reserved.": "proprietary",
    "She left MIT and lost her driving license.": "unknown",
    "The general public has rights, and two rows are reserved for it.": "unknown",
    "Released under the supervision of a judge.": "unknown",
    "Licensed under the Frobnicate License.": "unknown",
    "": "unknown",
    None: "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    repeated_notices = [(n, "Released under the MIT License.") for n in range(100, 400)]
    rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (2, None),
        (None, "A free copy."),
        *repeated_notices,
    ]
    return licences.train_licence_model(texts(spark, rows))


def scan_licences(docs, model):
    return licences.build_licence_report(docs, licences.find_notices(docs, model))


def test_detects_licence_families_without_false_positives(spark, model):
    report = index_by_key(
        scan_licences(texts(spark, list(enumerate(NOTICES))), model), "doc_id"
    )
    assert {text: report[n]["licence"] for n, text in enumerate(NOTICES)} == NOTICES


def test_classifies_each_paragraph_of_long_text_independently(spark, model):
    filler = f"{generate_text(1)}.\n" * 3_000
    text = f"Licensed under the BSD License\n\n{filler}Licensed under the Mozilla Public License."
    docs = texts(
        spark,
        [(1, text), (1, text), (None, "All rights reserved.\r\nAll rights reserved.")],
    )
    notices = licences.find_notices(docs, model)
    confirmed_notices = notices.where("confirmed AND doc_id = 1").select(
        "paragraph", "family"
    )
    assert sorted(confirmed_notices.collect()) == [(0, "BSD"), (3_001, "MPL")]
    report = collect_records(
        licences.build_licence_report(docs, notices).orderBy("doc_id")
    )
    assert [row["licences"] for row in report] == [
        ["proprietary"],
        ["BSD", "MPL"],
        ["BSD", "MPL"],
    ]
    assert report[0]["paragraph"] == 0


def test_report_ignores_predictions_without_template_match(spark, model):
    docs = texts(spark, [(1, "Mozilla Public License")])
    notices = licences.find_notices(docs, model, min_template_share=0.99)
    assert notices.select("family", "confirmed").collect() == [("MPL", False)]
    assert licences.build_licence_report(docs, notices).first()[1:3] == ("unknown", [])


def test_handles_empty_corpus_and_scans_without_python_udfs(spark):
    docs = texts(spark, [])
    model = licences.train_licence_model(docs)
    assert scan_licences(docs, model).collect() == []
    plan = get_physical_plan(scan_licences(texts(spark, [(1, "text")]), model))
    assert not any(name in plan for name in ("Python", "Arrow", "Pandas"))
