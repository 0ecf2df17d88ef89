import pyarrow.parquet as pq
import pytest

from skilltide.llm.licence_templates import FAMILIES, get_family_templates
from skilltide.llm.licences import fit_licence_model, scan_licences
from skilltide.llm.queries import document_licences, read_table
from tests.llm.corpora import EDGE_CASE_ROWS, index_by_doc_id, documents

# Synthetic licence notices and hard negatives. None of them is a template.
HELD_OUT_CASES = {
    "Copyright 2020 Example Org. All Rights Reserved.": ["proprietary"],
    "The source of this site is released under the MIT license, so do what you like.": [
        "mit"
    ],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl"],
    "Text is available under CC BY-SA 4.0 unless noted.": ["cc-by-sa"],
    "Photos licensed under CC BY 4.0.\n\nCode licensed under the Apache License 2.0.": [
        "apache",
        "cc-by",
    ],
    "# You can redistribute it under the terms of\n# the GNU Lesser General\n# Public License, version 2.1.": [
        "lgpl"
    ],
    "All rights reserved. Use of this code is governed by a BSD-style license.": [
        "bsd"
    ],
    "Dual licensed under the MIT License or the Apache License, Version 2.0, as you choose.": [
        "apache",
        "mit",
    ],
    "Photos are licensed under CC BY-SA 4.0, and the code is released under the GNU GPL.": [
        "cc-by-sa",
        "gpl",
    ],
    "Available under the ISC License, the Eclipse Public License or the BSD License.": [
        "bsd",
        "epl",
        "isc",
    ],
    "She studied at MIT and lost her driving license.": [],
    "The Apache helicopter flew under the bridge.": [],
    "The general public has all the rights that we reserved a table for.": [],
    "Licensed under the Frobnitz License, Version 2.0.": [],
    "The prisoner was released under the terms of the treaty.": [],
}


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return fit_licence_model(read_table(spark, small_dir, "documents"))


def test_classifies_held_out_notices_and_ignores_hard_negatives(spark, model):
    scanned_df = scan_licences(documents(spark, list(enumerate(HELD_OUT_CASES))), model)
    assert dict(scanned_df.select("text", "licences").collect()) == HELD_OUT_CASES


def test_classifies_every_template_as_its_family(spark, model):
    expected = {
        text: [family] for family in FAMILIES for text in get_family_templates(family)
    }
    scanned_df = scan_licences(documents(spark, list(enumerate(expected))), model)
    assert dict(scanned_df.select("text", "licences").collect()) == expected


def test_handles_edge_cases_long_texts_and_column_name_collisions(spark, model):
    long_text = "some words " * 200_000 + "end.\nReleased under the MIT License.\nMore."
    rows = scan_licences(
        documents(spark, [*EDGE_CASE_ROWS, (6, long_text)], notices="old", row="r"),
        model,
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and all(row.row == "r" for row in rows)
    (notice,) = (notice for row in rows for notice in row.notices)
    assert long_text[notice.start : notice.end] == "Released under the MIT License."
    assert notice.confirmed and notice.similarity == 1 and notice.probability > 0.9


def test_fits_model_on_empty_input(spark):
    model = fit_licence_model(documents(spark, []))
    assert scan_licences(documents(spark, []), model).collect() == []
    scanned_df = scan_licences(
        documents(spark, {1: "All rights reserved.", 2: "Plain words."}), model
    )
    assert index_by_doc_id(scanned_df, "licences") == {1: ["proprietary"], 2: []}


def test_query_matches_keyword_search_on_sample_data(spark, large_dir):
    markers = {
        "Apache License": "apache",
        "CC BY-NC": "cc-by-nc",
        "GNU General": "gpl",
        "MIT License": "mit",
    }
    markers["All rights reserved"] = "proprietary"
    rows = pq.read_table(f"{large_dir}/documents.parquet").to_pylist()
    expected = {
        row["doc_id"]: [
            family
            for marker, family in markers.items()
            if marker.lower() in row["text"].lower()
        ]
        for row in rows
    }
    assert index_by_doc_id(document_licences(spark, large_dir), "licences") == expected
