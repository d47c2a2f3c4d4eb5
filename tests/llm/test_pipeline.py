"""Integration tests for the corpus pipeline stages. The documents and the credential are synthetic."""

import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from portal_uptake.llm.bpe_vocabulary import resolve_tokenizer_path
from portal_uptake.llm.queries import TOKENIZER
from portal_uptake.session import store
from portal_uptake.sources.files import exists
from tests.llm.corpus import (
    EDGE_CASE_ID_ROWS,
    EDGE_CASE_ROWS,
    SCHEMA,
    make_documents_df,
    random_text,
)

ITEM = random_text("item", 20)
FOOTER = random_text("footer", 6)
ROWS = [
    *((doc_id, f"{random_text(doc_id, 80)}\n{FOOTER}") for doc_id in range(6)),
    (10, "too short"),
    (11, "again and " * 60),
    (20, f"{random_text(0, 80)}\n{FOOTER}"),
    (21, f"{random_text(1, 80)} with an addition"),
    (30, f"{random_text(30, 60)} {ITEM}"),
    (40, f"{random_text(40, 60)} password=made-up-1"),
]


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), tmp_path / "benchmark.parquet"
    )
    pq.write_table(SCHEMA.empty_table(), tmp_path / "documents.parquet")
    return str(tmp_path)


def test_each_stage_transforms_previous_stage_output(spark, folder):
    docs_df = source_df = make_documents_df(spark, ROWS).selectExpr(
        "*", "bigint(length(text)) AS n_chars", "map(1, 2) AS extras"
    )
    dropped_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert (
            docs_df.dtypes == source_df.dtypes
            and docs_df.filter("n_chars != length(text)").isEmpty()
        )
        previous_df, docs_df = docs_df, store(stage(spark, docs_df, folder))
        dropped_ids_by_stage.append(
            sorted(
                row.doc_id
                for row in previous_df.join(docs_df, "doc_id", "left_anti").collect()
            )
        )
    assert dropped_ids_by_stage == [[10, 11], [20, 21], [30], [], []]

    expected_texts = {doc_id: random_text(doc_id, 80) for doc_id in range(6)} | {
        40: f"{random_text(40, 60)} password=[SECRET]"
    }
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    actual = {
        row.doc_id: list(struct.unpack(f"<{row.n_tokens}I", row.token_ids))
        for row in docs_df.collect()
    }
    assert actual == {
        doc_id: reference_tokenizer.encode(text).ids
        for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize("place, rows_left", list(enumerate([5, 13, 16, 16, 16])))
def test_each_stage_handles_edge_case_rows(spark, folder, place, rows_left):
    _, stage = corpus_pipeline.STAGES[place]
    assert (
        store(
            stage(
                spark,
                make_documents_df(spark, EDGE_CASE_ROWS + EDGE_CASE_ID_ROWS),
                folder,
            )
        ).count()
        == rows_left
    )


def test_run_deletes_intermediate_tables_after_use(spark, folder, monkeypatch):
    input_paths, existence_checks = [], []

    def record_input_existence(spark, docs_df, sf_dir):
        input_paths.append(docs_df.inputFiles()[0])
        existence_checks.append([exists(spark, path) for path in input_paths])
        return docs_df

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("look_back", record_input_existence)] * 3
    )
    record_input_existence(spark, corpus_pipeline.run(spark, folder), folder)
    assert existence_checks == [
        [True],
        [True, True],
        [True, False, True],
        [True, False, False, True],
    ]


def test_run_handles_empty_input(spark, folder):
    result_df = corpus_pipeline.run(spark, folder)
    assert (
        result_df.columns
        == ["doc_id", "n_tokens", "token_ids", "ids_sha256", "decoded_sha256"]
        and result_df.isEmpty()
    )
