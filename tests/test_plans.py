"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest

from tests.observing import spy_on_writes
from tillsight.jobs import report_catalog as catalog
from tillsight.jobs.loading import store_purchases_by_month
from tillsight.jobs.reporting import compute_report, publish_reports
from tillsight.operators.enrichment import enrich, join_merchants
from tillsight.operators.merchants import dedup_merchants
from tillsight.plans import credit, folders, incremental, markets, preparation, profiles
from tillsight.settings import settings


@pytest.fixture
def plan_of(spark, without_broadcasts, capsys):
    """Yield a function that returns the initial physical plan a cluster would use, with AQE and broadcasts off."""

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        yield explain


@pytest.fixture
def inputs(spark, small_data):
    return folders.purchases(spark, small_data), folders.merchants(spark, small_data)


def columns_read(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_top_merchants_report_prunes_unused_columns(inputs, plan_of):
    assert columns_read(plan_of(compute_report(catalog.TOP_MERCHANTS, *inputs))) == [
        ["merchant_id", "purchase_date", "purchase_amount", "city_id"],
        ["merchant_id", "merchant_name", "city_id", "most_recent_sales_range"],
    ]


def test_count_only_report_does_not_read_amounts(inputs, plan_of):
    assert columns_read(plan_of(compute_report(catalog.POPULAR_MERCHANTS, *inputs)))[
        0
    ] == ["merchant_id"]


@pytest.mark.parametrize("report", catalog.ALL_REPORTS, ids=lambda report: report.name)
def test_reports_scan_purchases_once_and_partially_aggregate_before_shuffle(
    inputs, plan_of, report
):
    plan_above_scan, _ = plan_of(compute_report(report, *inputs)).split(
        "purchases.parquet"
    )
    assert "partial_" in plan_above_scan.rpartition("Exchange")[2]


def test_building_reports_or_enrichment_triggers_no_spark_job(
    spark, inputs, without_broadcasts
):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    last_job_id = max(get_job_ids())
    for report in catalog.ALL_REPORTS:
        compute_report(report, *inputs)
    enrich(*inputs)
    assert max(get_job_ids()) == last_job_id


def test_deduplication_applies_window_group_limit_before_shuffle(
    spark, small_data, plan_of
):
    _, pre_shuffle_plan = plan_of(preparation.dedup_merchants(spark, small_data)).split(
        "Exchange"
    )
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize(
    "query", [markets.daily_city_spikes, markets.merchant_monthly_growth]
)
def test_filtering_out_undated_purchases_parses_each_date_once(
    spark, small_data, plan_of, query
):
    assert plan_of(query(spark, small_data)).count("try_cast(purchase_date") == 1


def test_purchase_filters_are_pushed_down_through_merchant_join(
    spark, small_data, inputs, plan_of, tmp_path
):
    assert "EqualTo(state_id,9)" in plan_of(
        enrich(*inputs).purchases.filter("state_id = 9")
    )
    as_of_df = incremental.enrich_as_of_purchase_time(spark, small_data)
    assert "GreaterThan(purchase_amount,5.0)" in plan_of(
        as_of_df.filter("purchase_amount > 5")
    )

    joined_df = join_merchants(
        store_purchases_by_month(inputs[0], str(tmp_path)), dedup_merchants(inputs[1])
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*= 2023-03",
        plan_of(joined_df.filter("month_sort = '2023-03'")),
    )


def test_enrichment_shuffles_parsed_timestamp_without_derived_columns(inputs, plan_of):
    plan = plan_of(enrich(*inputs).purchases)
    pre_shuffle_plan = plan.split("FileScan")[0].rpartition("Exchange")[2]
    assert re.findall(r" AS (\w+)#", pre_shuffle_plan) == ["purchase_date"]
    assert plan.count("try_cast(purchase_date") == 1


def test_profile_fully_scans_each_input_only_twice(
    spark, small_data, plan_of, monkeypatch
):
    plans = []
    spy_on_writes(monkeypatch, plans.append)
    profiles.raw_data_profile(spark, small_data)
    full_scan_plans = "".join(plan for plan in plans if "CollectLimit" not in plan)
    assert (
        full_scan_plans.count("purchases.parquet")
        == full_scan_plans.count("merchants.parquet")
        == 2
    )


def test_report_suite_scans_purchases_and_computes_city_summary_once(
    inputs, plan_of, monkeypatch, tmp_path
):
    plans = []
    spy_on_writes(monkeypatch, plans.append)
    publish_reports(catalog.ALL_REPORTS, *inputs, str(tmp_path))
    assert "".join(plans).count("purchases.parquet") == 1
    (summary_plan,) = [plan for plan in plans if "count(merchant#" in plan]
    assert catalog.POPULAR_MERCHANTS.name in summary_plan


def test_filters_are_pushed_down_to_scan(spark, small_data, plan_of):
    plan = plan_of(credit.merchant_installment_exposure(spark, small_data))
    assert (
        "Not(EqualTo(installments,999))" in plan
        and "GreaterThan(purchase_amount,0.0)" in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        markets.city_market_concentration,
        markets.city_category_association,
        markets.ticket_percentiles_by_state,
        markets.revenue_subtotals,
        profiles.profile_cardinality,
    ],
)
def test_multi_branch_queries_share_one_scan(spark, small_data, plan_of, query):
    assert plan_of(query(spark, small_data)).count("purchases.parquet") == 1
