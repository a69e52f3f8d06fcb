"""Tests each named query against its SQL equivalent in DuckDB, where one exists."""

from importlib.resources import files

import pytest

from tests.comparing import assert_matches_sql
from tillguard.plans import sql
from tillguard.plans.catalog import named_queries

QUERIES = named_queries()
STATEMENTS = {
    name: name for name in QUERIES if files(sql).joinpath(f"{name}.sql").is_file()
}
STATEMENTS["stream_feature_snapshot"] = "feature_snapshot"


@pytest.mark.parametrize("name", STATEMENTS)
def test_large_table_code_paths_match_sql_on_dirty_data(
    spark, untidy_data, as_if_huge, name
):
    result_df = QUERIES[name](spark, untidy_data)
    assert_matches_sql(result_df, sql.build_statement(STATEMENTS[name]), untidy_data)


@pytest.mark.parametrize(
    "name", [name for name in STATEMENTS if not name.startswith("stream_")]
)
def test_batch_queries_match_sql_on_sample_data(spark, small_data, name):
    result_df = QUERIES[name](spark, small_data)
    assert_matches_sql(result_df, sql.build_statement(STATEMENTS[name]), small_data)
