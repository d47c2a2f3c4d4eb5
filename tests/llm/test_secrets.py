"""Tests for secret format inference and scanning. All credentials here are fake."""

import hashlib
import itertools
import math
import random
import re
import string

import pytest

from portal_uptake.llm.queries import secret_spans
from portal_uptake.llm.secret_formats import infer_automaton
from portal_uptake.llm.secret_scan import (
    LearnedFormats,
    find_secrets,
    label_examples,
    learn_formats,
    redact_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_ID_ROWS,
    EDGE_CASE_ROWS,
    make_documents_df,
    read_sample_rows,
)
from tests.support import assert_same_rows

RNG = random.Random(0)
SECRET_FORMATS = {
    "access": ("AKIA", string.ascii_uppercase + string.digits, 16),
    "prefixed": ("demo_", string.ascii_letters + string.digits, 30),
    "hex": ("", "0123456789abcdef", 32),
    "word": ("", "aeinorstlh", 18),
    "number": ("", string.digits, 16),
}


def make_fake_secrets(format_name, count):
    prefix, alphabet, length = SECRET_FORMATS[format_name]
    return [prefix + "".join(RNG.choices(alphabet, k=length)) for _ in range(count)]


def pattern_spans(text, whole_matches=False):
    assignment_pattern = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_automaton_learns_fixed_prefix_and_generalises_random_suffix():
    automaton = infer_automaton(make_fake_secrets("access", 300))
    assert 5 <= len(automaton.states) <= 8
    assert (
        automaton.log2_probability("AKIA" + "Z9" * 8)
        > automaton.log2_probability("BLOB" + "Z9" * 8) + 20
    )
    assert automaton.log2_probability("akia" + "Z9" * 8) == -math.inf


def test_automaton_probabilities_sum_to_one():
    automaton = infer_automaton(["a-1", "b-2", "c_"] * 50)
    strings = (
        map("".join, itertools.product("abcdef0123456789-_", repeat=length))
        for length in range(4)
    )
    assert sum(
        2 ** automaton.log2_probability(value) for value in itertools.chain(*strings)
    ) == pytest.approx(1)


def test_learned_formats_classify_held_out_strings(spark):
    is_secret = {
        format_name: format_name not in ("word", "number")
        for format_name in SECRET_FORMATS
    }
    examples = [
        (format_name, value, is_secret[format_name])
        for format_name in SECRET_FORMATS
        for value in make_fake_secrets(format_name, 400)
    ]
    examples = spark.createDataFrame(
        [*examples, (None, None, None)], "label string, value string, is_secret boolean"
    )
    formats = learn_formats(examples, max_examples=300)
    for format_name in SECRET_FORMATS:
        labels = [
            label if bits >= 10 else None
            for bits, label in map(formats.score, make_fake_secrets(format_name, 200))
        ]
        assert labels.count(format_name if is_secret[format_name] else None) >= 196


def test_format_learned_from_assignments_detects_standalone_secret(spark):
    standalone_secret = make_fake_secrets("prefixed", 1)[0]
    rows = [
        (doc_id, f"api_key = '{value}'")
        for doc_id, value in enumerate(make_fake_secrets("prefixed", 80))
    ]
    non_secret_text = "internationalisation 4111111111111111 a/b/c-d_e.f/g/h/i"
    docs_df = make_documents_df(
        spark, [*rows, (100, f"é use {standalone_secret}."), (101, non_secret_text)]
    )
    spans_by_doc_id = dict(
        find_secrets(docs_df, learn_formats(label_examples(docs_df))).collect()
    )
    assert [span[:4] for span in spans_by_doc_id[100]] == [
        ("format", 6, 6 + len(standalone_secret), "assign")
    ]
    assert spans_by_doc_id[101] == []


def test_fixed_patterns_handle_edge_case_rows(spark):
    edge_case_texts = [
        "😀 PassWord\" :  'hunter2=' token=short token=token=abc apikey:abcdef",
        "to\u212aen=abcdefgh \u017fecret=abcdefgh token\t=abcdefgh",
        f"AKIA{'A' * 15} AKIAAKIA{'0' * 24}f {'a' * 23} secret=AKIA{'1' * 16} token:{'f' * 24}",
    ]
    rows = [*EDGE_CASE_ROWS, *EDGE_CASE_ID_ROWS, *enumerate(edge_case_texts, start=100)]
    actual = find_secrets(
        make_documents_df(spark, rows), LearnedFormats({}, {})
    ).collect()
    expected = [(doc_id, pattern_spans(text)) for doc_id, text in rows]
    assert_same_rows(
        [(doc_id, [span[:3] for span in spans]) for doc_id, spans in actual], expected
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_content(spark):
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            *EDGE_CASE_ID_ROWS,
            (100, f'é token = "x{"ab12" * 8}y" and {"c" * 24}'),
        ],
    )
    redacted_df = redact_secrets(
        docs_df.selectExpr("*", "0L AS n_chars"), LearnedFormats({}, {})
    )
    assert redacted_df.columns == [*docs_df.columns, "n_chars"]
    expected = [
        (doc_id, text and re.sub("a{24,}", "[SECRET]", text))
        for doc_id, text in EDGE_CASE_ROWS + EDGE_CASE_ID_ROWS
    ]
    expected.append((100, 'é token = "[SECRET]" and [SECRET]'))
    expected = [
        (doc_id, text, None if text is None else len(text)) for doc_id, text in expected
    ]
    assert_same_rows(
        redacted_df.select("doc_id", "text", "n_chars").collect(), expected
    )


def test_secret_spans_query_includes_key_name_in_assignment_span(spark, tmp_path):
    cases = [
        ("😀 PassWord\" : 'hunter2' token=short", (1, 0, 0), "assign:2:22"),
        (f"secret=AKIA{'Z' * 16}", (1, 1, 0), "assign:0:27,access:7:27"),
        (f"{'0' * 23}api_key={'f' * 24}", (1, 0, 2), "hex:0:24,assign:23:55,hex:31:55"),
        (None, (0, 0, 0), ""),
    ]
    make_documents_df(spark, enumerate(text for text, _, _ in cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, (_, counts, expected_spans) in zip(actual, cases, strict=True):
        assert row[1:5] == (
            *counts,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
        )
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("format")
            )
            == expected_spans
        )


def test_secret_spans_query_on_sample_data(spark, sample_dir):
    rows_by_doc_id = {
        row.doc_id: row for row in secret_spans(spark, sample_dir).collect()
    }
    for doc_id, text in read_sample_rows(sample_dir):
        row, spans = rows_by_doc_id.pop(doc_id), pattern_spans(text, whole_matches=True)
        expected_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            [span[0] for span in spans].count(kind)
            for kind in ("assign", "access", "hex")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("format")
        ] == expected_spans
        assert row.n_format >= row.n_hex
    assert not rows_by_doc_id
