import pytest

from slatecraft.llm import queries, queries_sql
from tests.comparing import assert_same_rows, run_sql

REFERENCE_SQL = {
    queries.near_duplicates: queries_sql.NEAR_DUPLICATES_SQL,
    queries.nearest_vectors: queries_sql.NEAREST_VECTORS_SQL,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES_SQL,
    queries.url_verdicts: queries_sql.URL_VERDICTS_SQL,
    queries.quality_verdicts: queries_sql.QUALITY_VERDICTS_SQL,
}
ONE_ROW_PER_DOCUMENT = [
    queries.language_id,
    queries.bpe_round_trip,
    queries.token_store_round_trip,
    queries.license_scan,
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), run_sql(REFERENCE_SQL[query], data_dir))


@pytest.mark.parametrize("folder", ["odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("query", ONE_ROW_PER_DOCUMENT)
def test_query_returns_one_row_per_document(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    ids = query(spark, data_dir).toArrow().select(["doc_id"])
    assert_same_rows(ids, run_sql("SELECT doc_id FROM documents", data_dir))
