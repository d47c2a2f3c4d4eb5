"""Tests for license template retrieval and match verification."""

import random

import pytest

from portal_uptake.llm.license_notices import NOTICES, load_license_texts
from portal_uptake.llm.licenses import (
    required_band_count,
    load_builtin_templates,
    find_licenses,
)
from portal_uptake.llm.queries import document_licenses
from tests.llm.corpus import (
    EDGE_CASE_ID_ROWS,
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    read_sample_rows,
)
from tests.support import assert_same_rows


def shingles(text):
    tokens = text.split()
    return set(zip(tokens, tokens[1:], tokens[2:]))


def test_band_count_is_minimal_for_target_false_negative_rate():
    n_bands = required_band_count(0.8, 0.001)
    band_miss_probability = 1 - (0.8 / 4.2) ** 2
    assert (
        band_miss_probability**n_bands <= 0.001 < band_miss_probability ** (n_bands - 1)
    )


def test_each_notice_matches_only_its_own_license(spark, at_any_size):
    notices = [(name, text) for name, texts in NOTICES.items() for text in texts]
    rows = [
        (100 + n, f"{random_text(n, n)} {text.upper().replace(' ', ' # ')} more")
        for n, (_, text) in enumerate(notices)
    ]
    dual_license_row = (
        99,
        "Licensed under the MIT License. Licensed under the Apache License, Version 2.0.",
    )
    matches_df = find_licenses(
        make_documents_df(
            spark,
            [
                *rows,
                dual_license_row,
                dual_license_row,
                *EDGE_CASE_ROWS,
                *EDGE_CASE_ID_ROWS,
            ],
        ),
        load_builtin_templates(spark),
    )
    expected = [(100 + n, name, 1.0) for n, (name, _) in enumerate(notices)]
    assert_same_rows(
        [row[:3] for row in matches_df.collect()],
        [*expected, (99, "MIT", 1.0), (99, "Apache-2.0", 1.0)],
    )


def test_edited_template_detection_matches_brute_force(spark):
    rng = random.Random(3)
    templates = {
        f"made-up-{length}": random_text(length, length)
        for length in (19, 34, 35, 130, 700)
    }
    rows, expected = [], []
    for doc_id in range(100):
        name, template = rng.choice(list(templates.items()))
        edited = " ".join(
            "x" if rng.random() < doc_id / 800 else word for word in template.split()
        )
        rows.append(
            (
                doc_id,
                f"{random_text(f'before {doc_id}', rng.randint(0, 300))} {edited} {random_text('after', 50)}",
            )
        )
        containment = len(shingles(template) & shingles(edited)) / len(
            shingles(template)
        )
        if containment >= 0.8:
            expected.append((doc_id, name, containment))
    invalid_templates = [
        (None, random_text("after", 50)),
        ("empty", ""),
        ("null", None),
        ("short", "x x"),
    ]
    templates_df = spark.createDataFrame(
        [*templates.items(), *invalid_templates], "license string, text string"
    )
    assert 30 < len(expected) < 90
    assert_same_rows(
        [
            row[:3]
            for row in find_licenses(
                make_documents_df(spark, rows), templates_df
            ).collect()
        ],
        expected,
    )


@pytest.mark.parametrize("gap, licenses", [(0, 1), (200, 0)])
def test_widely_separated_shingles_do_not_match(spark, gap, licenses):
    text = f"this work is licensed under the gnu {random_text(1, gap)} the gnu general public license version 3"
    assert (
        find_licenses(
            make_documents_df(spark, [(1, text)]), load_builtin_templates(spark)
        ).count()
        == licenses
    )


def test_document_licenses_query_on_sample_data(spark, sample_dir):
    expected = [
        (
            doc_id,
            sorted(
                name
                for name, notices in NOTICES.items()
                if any(notice in text for notice in notices)
            ),
        )
        for doc_id, text in read_sample_rows(sample_dir)
    ]
    assert_same_rows(
        document_licenses(spark, sample_dir).select("doc_id", "licenses").collect(),
        expected,
    )


def test_full_texts_and_spdx_tags_match_only_their_own_license(spark):
    texts = load_license_texts()
    assert {"CC0-1.0", "LGPL-3.0", "GFDL-1.3"} <= texts.keys()
    cases = [
        *texts.items(),
        *((name, f"# SPDX-License-Identifier: {name}") for name in NOTICES | texts),
        ("MIT", "Distributed under the MIT License."),
        ("GFDL-1.3", f"SPDX-License-Identifier: GFDL-1.3\n{texts['GFDL-1.3'][:-300]}"),
    ]
    rows = [
        (n, f"{random_text(n, 7 * n)}\n{text}\n{random_text('after', 20)}")
        for n, (_, text) in enumerate(cases)
    ]
    matches = find_licenses(
        make_documents_df(spark, rows), load_builtin_templates(spark)
    ).collect()
    assert_same_rows(
        [row[:3] for row in matches],
        [(n, name, 1.0) for n, (name, _) in enumerate(cases)],
    )
