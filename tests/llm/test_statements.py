import duckdb
import pytest

from tests.comparing import assert_same_rows
from tillguard.llm import queries, statements


@pytest.mark.parametrize(
    "query, table, sql",
    [
        (queries.near_duplicates, "documents", statements.NEAR_DUPLICATES_SQL),
        (queries.archived_pages, "pages", statements.ARCHIVED_PAGES_SQL),
    ],
    ids=["near_duplicates", "archived_pages"],
)
def test_query_matches_reference_sql_on_sample_tables(
    spark, medium_data, query, table, sql
):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_data}/{table}.parquet").create_view(table)
        expected = connection.sql(sql)
        result_df = query(spark, medium_data)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())
