import pytest

from tests.llm.corpus import run_duckdb_sql
from tests.support.compare import assert_same_rows
from tidepanel.llm import queries, sql
from tidepanel.llm.jaccard import jaccard_components
from tidepanel.sources.tables import read_table

SQL_BY_QUERY = {
    queries.similar_documents: sql.SIMILAR_DOCUMENTS,
    queries.url_verdicts: sql.URL_VERDICTS,
    queries.nearest_embeddings: sql.NEAREST_EMBEDDINGS,
    queries.archived_pages: sql.ARCHIVED_PAGES,
    queries.benchmark_leaks: sql.BENCHMARK_LEAKS,
    queries.language_collocations: sql.LANGUAGE_COLLOCATIONS,
    queries.similar_embeddings: sql.SIMILAR_EMBEDDINGS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_same_rows(
        query(spark, sample_dir), run_duckdb_sql(SQL_BY_QUERY[query], sample_dir)
    )


def test_link_counts_match_reference_sql(spark, sample_dir):
    actual_df = jaccard_components(
        read_table(spark, sample_dir, "documents"), width=3, threshold=0.9
    )
    assert_same_rows(actual_df, run_duckdb_sql(sql.DOCUMENT_LINKS, sample_dir))
