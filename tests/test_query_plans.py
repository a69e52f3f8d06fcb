"""Tests for physical plan properties that affect performance at scale but not query results."""

import re

import pytest

from tillguard.plans import features, monitoring, sampling


@pytest.fixture
def plan_of(spark, small_data, capsys):
    def explain(query):
        query(spark, small_data).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query", [sampling.stratified_split, features.cold_start_features]
)
def test_row_level_queries_do_not_shuffle(plan_of, query):
    assert "Exchange" not in plan_of(query)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(monitoring.threshold_sweep)
    assert "GreaterThanOrEqual(score,0.0)" in plan
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    read_columns = set(re.findall(r"(\w+):", read_schema))
    assert read_columns == {"model_name", "transaction_id", "score", "tx_fraud"}


def test_review_queue_applies_limit_before_final_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 25, Partial", plan_of(monitoring.daily_review_queue)
    )


@pytest.mark.parametrize(
    "query",
    [features.order_by_time, features.lag_within_key, monitoring.ranking_quality],
)
def test_ordered_queries_avoid_single_partition_and_cross_joins(
    plan_of, as_if_huge, query
):
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop", plan_of(query))
