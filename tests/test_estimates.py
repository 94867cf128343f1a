"""Test approximate aggregates against exact results, and check the invariants of stratified sampling."""

from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, date_add, greatest, lit, when

from tests.comparing import assert_same_rows, connect_duckdb
from tests.made_up import create_input_df, make_rows
from tests.observing import get_executed_plan
from tillsight.operators import sampling, sketches
from tillsight.operators.sampling import stratified_sample
from tillsight.plans import estimates, folders
from tillsight.sources.scratch import Workspace


@pytest.fixture(params=["medium_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        cte = "WITH timed AS (SELECT *, try_cast(purchase_date AS TIMESTAMP) AS time FROM purchases)"
        return connection.sql(f"{cte} {sql}").fetchall()


def assert_close_counts(estimated: dict, exact: dict) -> None:
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - count) <= 0.03 * count for key, count in exact.items()
    )


def test_merchant_estimates_per_state_and_month_are_within_tolerance(spark, data_dir):
    sql = "SELECT state_id, strftime(time, '%Y-%m'), count(*), count(DISTINCT merchant_id) FROM timed GROUP BY ALL"
    exact = run_reference_sql(data_dir, sql)
    estimated = estimates.approx_state_merchants(spark, data_dir).collect()
    assert_close_counts(
        {row[:3]: row[3] for row in estimated}, {row[:3]: row[3] for row in exact}
    )


def test_distinct_count_ignores_null_ids_and_includes_empty_ids(spark):
    purchases_df = create_input_df(
        spark,
        "purchases",
        make_rows("state_id merchant_id", (1, None), (2, ""), (2, "")),
    )
    assert_same_rows(
        sketches.estimate_merchants_by_state(purchases_df),
        [(1, None, 1, 0), (2, None, 2, 1)],
    )


def test_rolling_merchant_estimates_are_idempotent(spark, data_dir, tmp_path):
    exact = run_reference_sql(
        data_dir,
        """, seen AS (
            SELECT DISTINCT coalesce(category, 'Unknown category') AS category, time::DATE AS day, merchant_id
            FROM timed WHERE merchant_id IS NOT NULL AND time IS NOT NULL)
        SELECT category, days.day, count(DISTINCT merchant_id)
        FROM (SELECT DISTINCT category, day FROM seen) days JOIN seen USING (category)
        WHERE days.day - seen.day BETWEEN 0 AND 29 GROUP BY ALL""",
    )
    for _ in range(2):
        estimated = estimates.approx_rolling_active_merchants(
            spark, data_dir, str(tmp_path)
        ).collect()
        assert len(estimated) == len(exact)
        assert_close_counts(
            {row[:2]: row[2] for row in estimated}, {row[:2]: row[2] for row in exact}
        )


def test_daily_sketches_merge_over_date_range_at_high_cardinality(spark):
    purchases_df = spark.range(300_000).select(
        col("id").cast("string").alias("merchant_id"),
        date_add(lit(date(2023, 1, 1)), (col("id") % 10).cast("int"))
        .cast("string")
        .alias("purchase_date"),
        lit(1.0).alias("purchase_amount"),
        lit("A").alias("category"),
    )
    daily_sketches_df = sketches.daily_merchant_sketches(purchases_df)
    active_merchants_df = sketches.active_merchants_between(
        daily_sketches_df, date(2023, 1, 3), date(2023, 1, 6)
    )
    assert_close_counts(dict(active_merchants_df.collect()), {"A": 120_000})


def test_ticket_quantiles_are_observed_amounts_within_rank_error(spark, data_dir):
    sql = "SELECT city_id, list(purchase_amount) FROM timed WHERE purchase_amount IS NOT NULL GROUP BY ALL"
    amounts_by_city = {
        city: np.array(amounts) for city, amounts in run_reference_sql(data_dir, sql)
    }
    estimated = estimates.approx_ticket_quantiles(spark, data_dir).collect()
    assert {row.city_id: row.amounts for row in estimated} == {
        city: len(amounts) for city, amounts in amounts_by_city.items()
    }
    for city, count, *quantiles in estimated:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in amounts_by_city[city]
            assert (amounts_by_city[city] < value).sum() <= (
                probability + 0.002
            ) * count + 1
            assert (amounts_by_city[city] <= value).sum() >= (
                probability - 0.002
            ) * count - 1


def test_popular_merchant_estimates_are_within_error_bounds(spark, data_dir):
    exact = dict(
        run_reference_sql(
            data_dir,
            "SELECT merchant_id, count(*) FROM timed WHERE merchant_id IS NOT NULL GROUP BY ALL",
        )
    )
    total = sum(exact.values())
    reported = estimates.approx_popular_merchants(spark, data_dir).collect()
    assert {
        merchant_id for merchant_id, count in exact.items() if count >= 0.005 * total
    } <= {row.merchant_id for row in reported}
    for merchant_id, estimate, reported_total in reported:
        assert (
            exact[merchant_id] >= 0.004 * total
            and abs(estimate - exact[merchant_id]) <= 0.001 * total
            and reported_total == total
        )


def test_finds_popular_merchants_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    merchant_id_col = (
        when(bucket < 5, "at the limit")
        .when(bucket < 9, "below")
        .otherwise(col("id").cast("string"))
    )
    purchases_df = spark.range(0, 1_000_000, numPartitions=16).select(
        merchant_id_col.alias("merchant_id")
    )
    ((merchant_id, estimate, total),) = sketches.frequent_merchants(
        purchases_df
    ).collect()
    assert (merchant_id, total) == ("at the limit", 1_000_000)
    assert abs(estimate - 5000) <= 350


def test_sample_has_exact_size_and_preserves_distribution_per_stratum(spark, data_dir):
    population = folders.purchases(spark, data_dir).collect()
    sample = estimates.stratified_purchase_sample(spark, data_dir).collect()
    assert not Counter(sample) - Counter(population)

    def group_amounts_by_stratum(rows):
        strata = {}
        for row in rows:
            strata.setdefault((row.state_id, row.category), []).append(
                row.purchase_amount
            )
        return {
            stratum: np.sort(np.array(amounts, dtype=float))
            for stratum, amounts in strata.items()
        }

    sampled_amounts = group_amounts_by_stratum(sample)
    for stratum, amounts in group_amounts_by_stratum(population).items():
        expected_size = -(-len(amounts) // 20)
        assert len(sampled_amounts[stratum]) == expected_size
        ecdfs = [
            np.searchsorted(values, amounts, side="right") / len(values)
            for values in (amounts, sampled_amounts[stratum])
        ]
        assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 2.5 / np.sqrt(expected_size)


def test_sample_depends_on_seed_but_not_on_partitioning(spark, odd_data):
    purchases_df = folders.purchases(spark, odd_data)
    sample = stratified_sample(purchases_df, ["category"]).collect()
    assert_same_rows(
        stratified_sample(purchases_df.repartition(5), ["category"]), sample
    )
    assert Counter(
        stratified_sample(purchases_df, ["category"], seed=1).collect()
    ) != Counter(sample)


def test_sample_is_unchanged_when_strata_exceed_broadcast_limit(
    spark, odd_data, without_broadcasts, monkeypatch
):
    purchases_df = folders.purchases(spark, odd_data)
    sample = stratified_sample(purchases_df, ["category"]).collect()
    monkeypatch.setattr(sampling, "BROADCAST_STRATA", 0)
    assert_same_rows(stratified_sample(purchases_df, ["category"]), sample)


def test_duplicate_rows_are_sampled_proportionally(spark):
    input_df = spark.range(6000).select(
        greatest("id", lit(1999)).alias("value"), lit("only").alias("stratum")
    )
    value_counts = Counter(
        row.value
        for row in stratified_sample(
            input_df, ["stratum"], copies_per_chunk=7
        ).collect()
    )
    assert (value_counts[1999], value_counts.total()) == (100, 300)


def test_only_candidates_are_shuffled_unless_duplicates_dominate_stratum(
    spark, monkeypatch
):
    original_keep = Workspace.keep
    candidate_counts = {}

    def keep_spy(workspace, df, purpose):
        if purpose == "candidates":
            assert (
                "_last_cell"
                in get_executed_plan(df).partition("Exchange hashpartitioning")[2]
            )
            candidate_counts.update(df.groupBy("stratum").sum("_copies").collect())
        return original_keep(workspace, df, purpose)

    monkeypatch.setattr(Workspace, "keep", keep_spy)
    input_df = spark.range(100_000).selectExpr(
        "if(id % 2 = 0, id, id % 200) AS value",
        "if(id % 2 = 0, 'distinct', 'copies') AS stratum",
    )
    sample_counts = Counter(stratified_sample(input_df, ["stratum"]).collect())
    assert candidate_counts["distinct"] < 7_500 and candidate_counts["copies"] == 50_000
    assert {
        count for row, count in sample_counts.items() if row.stratum == "copies"
    } == {25}
