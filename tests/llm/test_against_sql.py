"""Check that queries expressible in SQL exactly match their reference SQL definitions."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from portal_uptake.llm.queries import jaccard_classes, quality_verdicts
from portal_uptake.sql_definitions import load_sql_definition
from tests.llm.corpus import EDGE_CASE_TEXTS, SCHEMA
from tests.support import assert_matches_sql


@pytest.mark.parametrize("query", [jaccard_classes, quality_verdicts])
def test_query_matches_sql_on_sample_with_edge_cases(
    spark, sample_dir, tmp_path, query
):
    sample_rows = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=SCHEMA.names
    ).to_pylist()
    edge_case_rows = [
        {"doc_id": -1 - index, "text": text}
        for index, text in enumerate(EDGE_CASE_TEXTS[:-1])
    ]
    pq.write_table(
        pa.Table.from_pylist(sample_rows + edge_case_rows, SCHEMA),
        tmp_path / "documents.parquet",
    )
    assert_matches_sql(
        query(spark, str(tmp_path)), load_sql_definition(query.__name__), str(tmp_path)
    )
