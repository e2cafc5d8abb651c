from __future__ import annotations

import duckdb
import pytest

from skyledger.llm import queries, statements
from skyledger.llm.corpus import TABLE_SCHEMAS
from tests.support import assert_same_rows

SQL_BY_QUERY = {
    queries.archived_pages: statements.ARCHIVED_PAGES_SQL,
    queries.rule_verdicts: statements.RULE_VERDICTS_SQL,
    queries.url_verdicts: statements.URL_VERDICTS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_duckdb_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        assert_same_rows(
            query(spark, sample_dir),
            connection.sql(SQL_BY_QUERY[query]).to_arrow_table(),
        )
