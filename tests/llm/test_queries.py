"""Tests for queries that run on a full corpus directory."""

import duckdb
import pytest
from pyspark.sql import functions as F

from farelake.llm import definitions, queries
from farelake.llm.tables import read_corpus_table
from tests.support import assert_same_rows, values

QUERY_DEFINITIONS = {
    "warc_round_trip": definitions.WARC_ROUND_TRIP,
    "near_duplicates": definitions.NEAR_DUPLICATES,
    "repeated_passages": definitions.REPEATED_PASSAGES,
    "benchmark_contamination": definitions.BENCHMARK_CONTAMINATION,
    "host_quality": definitions.TEXT_MEASURES,
    "common_lines": definitions.COMMON_LINES,
}
OTHER_QUERIES = ["language_id", "url_verdicts", "packed_sequences", "quality_scores"]


@pytest.mark.parametrize("corpus", ["small_tables", "odd_corpus"])
@pytest.mark.parametrize("name", QUERY_DEFINITIONS)
def test_query_matches_reference_sql(spark, request, name, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark"):
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        expected = connection.execute(QUERY_DEFINITIONS[name])
        columns = [column[0] for column in expected.description]
        result = getattr(queries, name)(spark, corpus_dir)
        assert result.columns[: len(columns)] == columns
        assert_same_rows(result.select(columns).collect(), expected.fetchall())


@pytest.mark.parametrize("name", OTHER_QUERIES)
def test_query_covers_all_edge_case_rows(spark, odd_corpus, name):
    table, key = (
        ("pages", "page_id") if name == "url_verdicts" else ("documents", "doc_id")
    )
    result_ids = {
        row[key] for row in getattr(queries, name)(spark, odd_corpus).collect()
    }
    assert sorted(result_ids) == values(
        read_corpus_table(spark, odd_corpus, table), key
    )


@pytest.mark.parametrize("name", [*QUERY_DEFINITIONS, *OTHER_QUERIES])
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, name):
    assert getattr(queries, name)(spark, empty_corpus).collect() == []


def test_language_id_is_accurate_on_held_out_documents(spark, medium_tables):
    docs = read_corpus_table(spark, medium_tables, "documents")
    held_out = (
        queries.language_id(spark, medium_tables)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    total, correct = held_out.agg(
        F.count("*"), F.count_if(F.expr("lang = lang_pred"))
    ).first()
    assert 150 < total < 250 and correct / total > 0.98
