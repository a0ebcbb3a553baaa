"""Tests that queries with a SQL equivalent match DuckDB in both values and schema."""

import duckdb
import pyarrow.parquet as pq
import pytest

from foldwright.llm import queries, queries_sql
from tests.llm.corpus import awkward_documents, sorted_tuples, documents

SQL_BY_QUERY = {
    queries.quality_rule_verdicts: queries_sql.RULE_RESULTS_SQL,
    queries.repeated_span_removal: queries_sql.REPEATED_SPAN_REMOVAL_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_duckdb_on_regular_and_edge_case_documents(
    spark, data_dir, tmp_path, query
):
    regular_rows = (
        queries.table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    edge_case_texts = [
        text for _, text in awkward_documents() if len(text or "") < 10_000
    ]
    table = documents(
        spark, [*regular_rows, *enumerate(edge_case_texts, -len(edge_case_texts))]
    ).toArrow()
    pq.write_table(table, tmp_path / "documents.parquet")
    with duckdb.connect() as conn:
        conn.register("documents", table.select(["doc_id", "text"]))
        expected = conn.sql(SQL_BY_QUERY[query])
        actual = query(spark, str(tmp_path))
        expected_types = [
            str(dtype).lower().replace("varchar", "string") for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, expected_types))
        assert sorted_tuples(actual.collect()) == sorted_tuples(expected.fetchall())
