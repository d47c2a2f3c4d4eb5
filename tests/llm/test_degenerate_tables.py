"""Run every query through the CLI on empty tables and on tables with only null texts."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from portal_uptake.llm.__main__ import main
from portal_uptake.llm.queries import QUERIES
from tests.llm.corpus import SCHEMA


@pytest.mark.parametrize("ids", [[], [1, 2]], ids=["no rows", "null texts"])
@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_returns_one_row_per_document(spark, tmp_path, query, ids):
    documents = pa.Table.from_pylist([{"doc_id": doc_id} for doc_id in ids], SCHEMA)
    pq.write_table(documents, tmp_path / "documents.parquet")
    pq.write_table(
        documents.rename_columns({"doc_id": "item_id"}), tmp_path / "benchmark.parquet"
    )
    main([query.__name__, str(tmp_path), str(tmp_path / "result")])
    assert sorted(pq.read_table(tmp_path / "result")["doc_id"].to_pylist()) == ids
