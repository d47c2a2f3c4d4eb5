"""Tests for substring deduplication against a brute-force sliding-window implementation."""

import hashlib
import random
import re

import pytest

from portal_uptake.llm.queries import repeated_substrings
from portal_uptake.llm.substring_dedup import remove_repeated_substrings
from portal_uptake.session import ROWS_PER_TASK, temporary_settings
from tests.llm.corpus import (
    EDGE_CASE_ID_ROWS,
    EDGE_CASE_ROWS,
    make_documents_df,
    deduplicate_by_id,
    random_text,
    read_sample_rows,
)
from tests.support import assert_same_rows


def brute_force(rows, window):
    seen = set()
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, rows, window, **kwargs):
    actual = remove_repeated_substrings(
        make_documents_df(spark, rows), window, **kwargs
    ).collect()
    actual = [
        (doc_id, size, list(map(tuple, spans)), retained_bytes)
        for doc_id, size, spans, retained_bytes in actual
    ]
    assert_same_rows(actual, brute_force(deduplicate_by_id(rows), window))


def make_overlapping_texts(window):
    """Generate ``(doc_id, text)`` rows from excerpts shorter and longer than the window, plus periodic strings."""
    rng = random.Random(window)
    source = random_text("source", 150)

    def sample_excerpt():
        start = rng.randrange(len(source))
        return source[
            start : start + rng.randint(window * 2 // 3, window * 2)
        ] + rng.choice(["", "é", "\x00", "X"])

    texts = [
        "".join(sample_excerpt() for _ in range(rng.randint(1, 6))) for _ in range(120)
    ]
    texts += [
        "q" * (window - 1),
        "q" * (window - 1),
        "z" * window,
        "z" * (window + 1),
        "xy" * window,
        "yx" * window,
    ]
    return list(zip(rng.sample(range(100, 1000), len(texts)), texts))


@pytest.mark.parametrize("window", [8, 30, 100])
def test_edge_case_and_overlapping_texts_match_brute_force(spark, window):
    assert_matches_brute_force(
        spark,
        [*make_overlapping_texts(window), *EDGE_CASE_ROWS, *EDGE_CASE_ID_ROWS],
        window,
    )


def test_small_shards_skewed_anchors_and_spilling_do_not_change_results(spark):
    passage = random_text("passage", 18)
    rows = [
        *make_overlapping_texts(100),
        *(
            (1000 + n, f"{random_text(n, 9)} {passage} {random_text(n % 50, 9)}")
            for n in range(200)
        ),
    ]
    with temporary_settings(
        spark,
        {ROWS_PER_TASK: "100", "spark.sql.execution.arrow.maxRecordsPerBatch": "9"},
    ):
        assert_matches_brute_force(
            spark, rows, 100, sort_bytes=6000, queue_bytes=20_000
        )


def test_repeated_substrings_query_on_sample_data(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force(
            read_sample_rows(sample_dir), 100
        )
    ]
    assert_same_rows(repeated_substrings(spark, sample_dir).collect(), expected)
