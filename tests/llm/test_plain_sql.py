import duckdb
import pytest

from marketlake.llm import plain_sql, queries
from tests.support import assert_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(queries.exact_copies, plain_sql.EXACT_DUPLICATES_SQL, id="copies"),
        pytest.param(
            queries.repeated_passages, plain_sql.REPEATED_PASSAGES_SQL, id="passages"
        ),
        pytest.param(queries.url_verdicts, plain_sql.URL_VERDICTS_SQL, id="urls"),
    ],
)
def test_query_matches_reference_sql(spark, data_root, query, statement):
    data_dir = f"{data_root}/sf0.001"
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(statement)
        result = query(spark, data_dir)
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall())
