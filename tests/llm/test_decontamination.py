"""Tests for detecting leaked benchmark items, copied or with substituted values. The questions are synthetic."""

from portal_uptake.llm.decontamination import drop_contaminated, find_leaks
from portal_uptake.llm.queries import benchmark_leaks
from tests.llm.corpus import (
    EDGE_CASE_ID_ROWS,
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    read_sample_rows,
)
from tests.support import assert_same_rows

QUESTION = (
    "{0} walks {4} to the market, where {1} gives {2} {5} apples. "
    "How many apples does {3} carry home after eating half of them?"
)
ITEM = QUESTION.format("Alice", "Bob", "Alice", "Alice", "3 miles", 12)
SHORT_ITEM = "name the largest known moon"


def benchmark(spark):
    rows = [
        (1, ITEM),
        (1, ITEM),
        (2, SHORT_ITEM),
        (3, None),
        (4, ""),
        (5, "Yes."),
        (6, "1 2 Ann 3 km"),
    ]
    return spark.createDataFrame(
        [*rows, (None, random_text(9, 40))], "item_id long, text string"
    )


def embedded(passage):
    return f"{random_text(1, 30)} {passage} {random_text(2, 30)}"


CONTAMINATED_TEXTS = {
    101: ITEM,
    102: embedded(ITEM.upper().replace(" ", "!!\n")),
    103: embedded(f"“{ITEM.title()}”"),
    104: embedded(
        QUESTION.format(
            "Mary Ann", "Émile", "Mary Ann", "Mary Ann", "1,250.5km", "forty two"
        )
    ),
    105: embedded(SHORT_ITEM.capitalize()) * 3,
    106: embedded(" ".join(random_text(9, 40).split()[10:23])),
}
CLEAN_TEXTS = {
    201: embedded(QUESTION.format("Ann", "Ben", "Cem", "Dee", "4 km", 7)),
    202: embedded("Alice walks 3 miles to the market, where she buys bread."),
    203: embedded(" ".join(random_text(9, 40).split()[10:22])),
    204: "Yes. 1 2 Ann 3 km",
    205: "name the largest",
    206: "known moon",
}


def test_detects_copies_and_consistent_substitutions(spark, at_any_size):
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            *EDGE_CASE_ID_ROWS,
            *CONTAMINATED_TEXTS.items(),
            *CLEAN_TEXTS.items(),
        ],
        partitions=1,
    )
    leaks = {row.doc_id: row for row in find_leaks(docs_df, benchmark(spark)).collect()}
    assert {doc_id: row.item_id for doc_id, row in leaks.items()} == {
        101: 1,
        102: 1,
        103: 1,
        104: 1,
        105: 2,
        106: None,
    }
    assert (leaks[101].changed_slots, leaks[101].consistency) == (0, 1)
    assert (leaks[104].changed_slots, leaks[104].consistency) == (7, 1)
    assert (leaks[106].matched_tokens, leaks[106].item_tokens) == (13, 40)


def test_drop_contaminated_preserves_clean_rows(spark):
    clean_rows = [*EDGE_CASE_ROWS, *EDGE_CASE_ID_ROWS, *CLEAN_TEXTS.items()]
    docs_df = make_documents_df(spark, [*clean_rows, *CONTAMINATED_TEXTS.items()])
    assert_same_rows(
        drop_contaminated(docs_df, benchmark(spark)).collect(),
        make_documents_df(spark, clean_rows).collect(),
    )
    assert (
        drop_contaminated(docs_df, benchmark(spark).limit(0)).count() == docs_df.count()
    )


def test_query_detects_exactly_the_items_quoted_in_sample(spark, sample_dir):
    items = [
        text.upper() for (text,) in read_sample_rows(sample_dir, "benchmark", ["text"])
    ]
    counts = [
        (doc_id, sum(item in text.upper() for item in items))
        for doc_id, text in read_sample_rows(sample_dir)
    ]
    actual = (
        benchmark_leaks(spark, sample_dir)
        .select("doc_id", "contaminated", "n_items")
        .collect()
    )
    assert_same_rows(actual, [(doc_id, count > 0, count) for doc_id, count in counts])


def collect_leaks(spark, texts, items):
    benchmark_df = make_documents_df(spark, list(enumerate(items))).selectExpr(
        "doc_id AS item_id", "text"
    )
    leaks_df = find_leaks(
        make_documents_df(spark, list(enumerate(texts))), benchmark_df
    )
    return leaks_df.select("doc_id", "item_id", "matched_tokens").collect()


def test_short_and_numeric_items_match_only_with_original_values(spark):
    items = [
        "Convert 5 km to miles.",
        "What is 1234 * 5678 + 91?",
        "1234 * 8765 + 19",
        "Yes.",
    ]
    non_matches = ["Convert 7 kg to miles.", "What is 5678 * 91 + 1234?", "Yes."]
    texts = [*map(embedded, items[:3]), "yes", *map(embedded, non_matches)]
    assert_same_rows(
        collect_leaks(spark, texts, items), [(0, 0, 5), (1, 1, 5), (2, 2, 3), (3, 3, 1)]
    )


def test_detects_items_with_word_inserted_at_any_position(spark):
    items = [random_text(f"item {length}", length).split() for length in range(4, 26)]
    cases = [
        (item_id, item, pos)
        for item_id, item in enumerate(items)
        for pos in range(1, len(item))
    ]
    texts = [
        embedded(" ".join([*item[:pos], "inserted", *item[pos:]]))
        for _, item, pos in cases
    ]
    leaks = collect_leaks(spark, texts, map(" ".join, items))
    assert_same_rows(
        [row[:2] for row in leaks],
        [(doc_id, case[0]) for doc_id, case in enumerate(cases)],
    )
