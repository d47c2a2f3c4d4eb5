"""Tests that results are deterministic regardless of row order and task retries. The texts are synthetic."""

import pytest
from pyspark import TaskContext

from portal_uptake import session
from portal_uptake.llm.documents import deduplicate_by_id
from portal_uptake.llm.jaccard_join import near_duplicate_classes
from portal_uptake.llm.katz import train_and_score
from portal_uptake.llm.sharding import assign_shards
from portal_uptake.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpus import make_documents_df, random_text
from tests.support import assert_same_rows

ROWS = [
    (doc_id, f"{random_text(doc_id % 7, 120)} {random_text(-doc_id, doc_id % 3)}")
    for doc_id in range(30)
]
OPERATORS = {
    "classes": near_duplicate_classes,
    "scores": lambda docs_df: train_and_score(docs_df, docs_df["doc_id"] > 20)[1],
    "shards": lambda docs_df: assign_shards(docs_df, 3),
    "substrings": lambda docs_df: remove_repeated_substrings(docs_df).selectExpr(
        "doc_id", "sha2(kept, 256)"
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_during_intermediate_writes_do_not_change_results(
    spark, monkeypatch, name
):
    expected = OPERATORS[name](make_documents_df(spark, ROWS)).collect()
    original_write_and_read = session._write_and_read
    retries = spark.sparkContext.accumulator(0)

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This failure stands in for a lost executor.")
        retries.add(1)

    def write_with_injected_failure(df, path):
        return original_write_and_read(
            df.mapInArrow(fail_first_attempt, df.schema), path
        )

    monkeypatch.setattr(session, "_write_and_read", write_with_injected_failure)
    assert_same_rows(
        OPERATORS[name](make_documents_df(spark, ROWS[::-1], partitions=2)).collect(),
        expected,
    )
    assert retries.value > 1


def test_deduplication_tie_break_is_independent_of_row_order(spark):
    rows = [(1, "same", source) for source in ("a", "b", None)]

    def deduplicate(input_rows):
        return deduplicate_by_id(
            make_documents_df(spark, input_rows, partitions=1).selectExpr(
                "*", "map(1, 2) AS extras"
            )
        ).collect()

    assert len(deduplicate(rows)) == 1 and deduplicate(rows) == deduplicate(rows[::-1])
