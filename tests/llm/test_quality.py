"""Tests for the quality rules against a pure Python reference implementation."""

import re
from collections import Counter, defaultdict
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq

from portal_uptake.llm.quality import QualityRules, assess_quality, filter_by_quality
from portal_uptake.llm.queries import quality_verdicts
from portal_uptake.sql_definitions import load_sql_definition
from tests.llm.corpus import (
    EDGE_CASE_ID_ROWS,
    EDGE_CASE_ROWS,
    SCHEMA,
    make_documents_df,
    random_text,
    read_sample_rows,
    words,
)
from tests.support import assert_matches_sql, assert_same_rows

FOOTER = random_text("footer", 48)
HOST_ROWS = [
    *(
        (
            100 + n,
            f"{random_text(n, 60)}\n\n  {FOOTER.upper() if n % 2 else FOOTER}\tpage {n * 7}",
            "a",
        )
        for n in range(6)
    ),
    (110, f"{FOOTER} page 1\n{random_text(10, 8)}", "a"),
    (111, f"{FOOTER} page 1\n{random_text(11, 8)}", "b"),
    *((120 + n, random_text("copied", 70), "a") for n in range(20)),
]


def brute_force(rows, rules=QualityRules()):
    def normalise_line(line):
        return re.sub("[0-9]+", "0", " ".join(words(line.lower())))

    texts_by_host = defaultdict(set)
    texts_by_host_line = defaultdict(set)
    for _, text, host in rows:
        for line in filter(words, (text or "").split("\n")):
            texts_by_host[host].add(text)
            texts_by_host_line[host, normalise_line(line)].add(text)

    def is_frequent_line(host, line):
        host_size = len(texts_by_host[host])
        if len(words(line)) >= rules.long_line_words:
            host_size = min(host_size, rules.long_line_host_size)
        return len(texts_by_host_line[host, normalise_line(line)]) > max(
            rules.max_line_documents, rules.max_line_share * host_size
        )

    def is_near_duplicate(host, text):
        return 2 * sum(
            len(words(line))
            for line in text.split("\n")
            if is_frequent_line(host, line)
        ) > len(words(text))

    @cache
    def find_canonical_text(host, normalised_line):
        candidates = [
            text
            for text in texts_by_host_line[host, normalised_line]
            if len(words(text)) >= rules.min_words
        ]
        near_duplicates = {text for text in candidates if is_near_duplicate(host, text)}
        if len(near_duplicates) > max(1, len(candidates) / 2):
            return min(
                row for row in rows if row[2] == host and row[1] in near_duplicates
            )[1]

    for doc_id, text, host in rows:
        tokens, lines = words(text), (text or "").split("\n")
        trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
        counts = Counter(trigrams)
        n_repeat_words = len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for offset in range(3)
            }
        )
        nonblank_lines = list(filter(words, lines))
        clean_lines = [
            line
            for line in lines
            if not is_frequent_line(host, line)
            or find_canonical_text(host, normalise_line(line)) == text
        ]
        n_words_left = len(words("\n".join(clean_lines)))
        base_failed = len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens)
        too_few_words_left = n_words_left < len(tokens) and n_words_left < max(
            rules.min_words_left, rules.min_share_left * len(tokens)
        )
        yield {
            "doc_id": doc_id,
            "n_words": len(tokens),
            "word_chars": sum(map(len, tokens)),
            "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
            "n_dup_lines": len(nonblank_lines) - len(set(nonblank_lines)),
            "n_repeat_words": n_repeat_words,
            "n_removed_lines": len(lines) - len(clean_lines),
            "n_words_left": n_words_left,
            "clean_text": "\n".join(clean_lines),
            "base_failed": base_failed,
            "depleted": too_few_words_left,
            "kept": not base_failed and not too_few_words_left,
        }


def assert_matches_brute_force(df, expected):
    assert_same_rows(
        df.collect(), [[row[name] for name in df.columns] for row in expected]
    )


def test_edge_case_rows_match_brute_force(spark, at_any_size):
    rows = [
        *((*row, None) for row in EDGE_CASE_ROWS + EDGE_CASE_ID_ROWS),
        *HOST_ROWS,
        HOST_ROWS[0],
    ]
    assert_matches_brute_force(
        assess_quality(make_documents_df(spark, rows)), brute_force(rows)
    )


def test_quality_verdicts_query_matches_brute_force_without_python_udfs(
    spark, sample_dir
):
    verdicts_df = quality_verdicts(spark, sample_dir)
    assert_matches_brute_force(
        verdicts_df,
        brute_force(read_sample_rows(sample_dir, columns=["doc_id", "text", "source"])),
    )
    assert not re.search(
        "Python|Pandas|Arrow",
        verdicts_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_removes_boilerplate_per_host_and_preserves_exact_duplicates(spark):
    docs_df = make_documents_df(spark, HOST_ROWS)
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    expected = [(100 + n, random_text(n, 60) + "\n") for n in range(6)] + [
        row[:2] for row in HOST_ROWS[7:]
    ]
    assert_same_rows(filtered_df.select("doc_id", "text").collect(), expected)


def test_boilerplate_must_exceed_both_count_and_share_thresholds(spark):
    for rules in (
        QualityRules(max_line_documents=7),
        QualityRules(max_line_share=7 / 8),
    ):
        assert (
            assess_quality(make_documents_df(spark, HOST_ROWS), rules=rules)
            .where("n_removed_lines > 0")
            .isEmpty()
        )


def make_near_duplicate(variant):
    lines = [random_text(f"article {i}", 15) for i in range(8)]
    lines[variant % 8] += f" {random_text(f'edit {variant}', 2)}"
    return "\n".join(lines)


# The footer, the short line and the near-duplicate lines each appear in under 1% of the host's documents.
LARGE_HOST_ROWS = [
    (doc_id, text, "large")
    for doc_id, text in [
        *((n, f"{random_text(n, 60)}\nThank you.\n{FOOTER}") for n in range(6)),
        (6, f"{FOOTER}\n{random_text(6, 8)}"),
        (9, random_text("article 0", 15)),
        (10, f"{make_near_duplicate(10)}\n{FOOTER}"),
        *((n, make_near_duplicate(n)) for n in range(11, 22)),
        *((n, random_text(n, 5)) for n in range(100, 1600)),
    ]
]


def test_large_host_drops_long_boilerplate_and_keeps_one_near_duplicate(
    spark, at_any_size
):
    actual = (
        filter_by_quality(make_documents_df(spark, LARGE_HOST_ROWS))
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        actual,
        [
            *((n, f"{random_text(n, 60)}\nThank you.") for n in range(6)),
            (10, make_near_duplicate(10)),
        ],
    )


def test_large_host_verdicts_match_sql_definition(spark, tmp_path):
    pq.write_table(
        pa.table(list(map(list, zip(*LARGE_HOST_ROWS))), schema=SCHEMA),
        tmp_path / "documents.parquet",
    )
    assert_matches_sql(
        quality_verdicts(spark, str(tmp_path)),
        load_sql_definition("quality_verdicts"),
        str(tmp_path),
    )
