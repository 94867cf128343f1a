"""Tests for every catalog query against typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from tests.observing import get_executed_plan, spy_on_writes
from tillsight.plans.catalog import QUERIES
from tillsight.plans.sql import duckdb_sql, queries_with_sql
from tillsight.sources.scratch import materialize

QUERIES_WITH_SQL = queries_with_sql()
QUERIES_WITHOUT_SQL = sorted(set(QUERIES) - set(QUERIES_WITH_SQL))

# Disable auto-broadcast for the edge-case tables so that both broadcast and shuffle join plans are tested.
BROADCAST_THRESHOLDS = {"small_data": "10m", "odd_data": "-1", "no_data": "10m"}

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def assert_no_slow_operator(plan: str) -> None:
    assert not [operator for operator in SLOW_OPERATORS if operator in plan], plan


@pytest.fixture(scope="module", autouse=True)
def watched_writes():
    """Apply the slow-operator check to every table a query writes, in addition to its final result."""
    with pytest.MonkeyPatch.context() as patch:
        spy_on_writes(patch, assert_no_slow_operator)
        yield


def test_slow_operator_in_materialized_table_is_detected(spark):
    with pytest.raises(AssertionError, match="BroadcastNestedLoopJoin"):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")), "pairs")


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected SQL comparisons in a thread pool, since on tiny tables they mostly wait for Spark."""

    def compare_with_sql(session, data_dir, name):
        result = QUERIES[name](session, data_dir)
        assert_matches_sql(result, duckdb_sql(name), data_dir)
        return result

    sessions = {dataset: spark.newSession() for dataset in BROADCAST_THRESHOLDS}
    for dataset, session in sessions.items():
        session.conf.set(
            "spark.sql.autoBroadcastJoinThreshold", BROADCAST_THRESHOLDS[dataset]
        )
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (dataset, name): pool.submit(
            compare_with_sql, sessions[dataset], request.getfixturevalue(dataset), name
        )
        for dataset, name in ((case["data"], case["name"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", BROADCAST_THRESHOLDS)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_and_avoids_slow_operators(comparisons, name, data):
    assert_no_slow_operator(get_executed_plan(comparisons[data, name].result()))


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_returns_no_rows_for_empty_tables(spark, no_data, name):
    assert QUERIES[name](spark, no_data).collect() == []
