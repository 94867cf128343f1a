"""Test the cleaning steps and reports against hand-calculated results."""

import pytest

from tests import worked_example
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import create_input_df, make_rows
from tillsight.functions.credit import CreditTerms
from tillsight.jobs import report_catalog as catalog
from tillsight.jobs.reporting import compute_report
from tillsight.operators import installments, reports
from tillsight.operators.enrichment import enrich
from tillsight.operators.merchants import dedup_merchants
from tillsight.operators.sales import merchant_sales, aggregate_sales
from tillsight.plans import folders
from tillsight.plans.sql import duckdb_sql

# Installments, cumulative default % and effective margin % under the standard terms.
STANDARD_CURVE = [
    (0, 0.0, 25.0),
    (1, 22.9, 25.0),
    (2, 40.56, 4.72),
    (3, 54.17, -11.11),
    (4, 64.66, -7.33),
    (5, 72.76, -18.65),
    (6, 78.99, -14.5),
    (7, 83.81, -22.89),
    (8, 87.51, -18.76),
    (9, 90.37, -25.21),
    (10, 92.58, -21.29),
    (11, 94.28, -26.42),
    (12, 95.59, -22.79),
]

EXPECTED = {
    "question_4_cities": [(20, 1, 3), (10, 1, 3), (None, 1, 2), (-1, 1, 1)],
    "question_4_correlation": [
        (None, "A", 1, None),
        (None, "B", 1, None),
        (-1, "Unknown category", 1, 100.0),
        (10, "A", 2, 66.67),
        (10, "B", 1, 33.33),
        (20, "C", 2, 66.67),
        (20, "A", 1, 33.33),
    ],
    "question_5_categories": [
        ("A", 4, 180.0, 60.0),
        ("B", 2, 90.0, 45.0),
        ("C", 2, -10.0, -5.0),
    ],
    "question_5_hours": [
        (None, 1, -10.0, 11.11),
        (0, 1, 80.0, 11.11),
        (8, 4, 160.0, 44.44),
        (13, 2, 90.0, 22.22),
        (23, 1, 20.0, 11.11),
    ],
    "question_5_installments_summary": [
        ("installment", 3, 120.0, 40.0, -7.0, -2.33),
        ("single", 4, 150.0, 50.0, 37.5, 12.5),
    ],
    "question_5_installments_detail": [
        (-1, 1, -10.0, -29.7, -2.5, 25.0),
        (0, 1, 100.0, 0.0, 25.0, 25.0),
        (1, 2, 60.0, 22.9, 15.0, 25.0),
        (2, 1, 40.0, 40.56, 1.89, 4.72),
        (3, 1, 80.0, 54.17, -8.89, -11.11),
        (12, 1, 0.0, 95.59, 0.0, None),
    ],
}


@pytest.fixture
def purchases(spark):
    return create_input_df(spark, "purchases", worked_example.PURCHASES)


@pytest.fixture
def merchants(spark):
    return create_input_df(spark, "merchants", worked_example.MERCHANTS)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_worked_example(purchases, merchants, name):
    (report,) = (report for report in catalog.ALL_REPORTS if report.name == name)
    assert_same_rows(compute_report(report, purchases, merchants), EXPECTED[name])


def test_enrich_adds_merchant_names_and_returns_deduplicated_merchants(
    purchases, merchants
):
    enriched = enrich(purchases, merchants)
    assert_same_rows(
        enriched.purchases.groupBy("merchant_name").count(),
        [("Alpha Prime", 3), ("Beta", 3), ("m3", 1), ("m9", 1), (None, 1)],
    )
    assert_same_rows(
        enriched.merchants.select("merchant_id", "city_id"),
        [("m1", 20), ("m2", 10), ("m3", -1), ("m4", 10), ("m5", 40)],
    )


@pytest.mark.parametrize("tables", ["odd_data", "no_data"])
def test_enrich_shuffle_join_preserves_edge_case_rows_and_extra_columns(
    spark, without_broadcasts, request, tables
):
    data_dir = request.getfixturevalue(tables)
    purchases = folders.purchases(spark, data_dir).selectExpr("*", "7 AS `till.no`")
    enriched = enrich(purchases, folders.merchants(spark, data_dir)).purchases
    assert enriched.columns[: len(purchases.columns)] == purchases.columns
    assert_matches_sql(
        enriched.drop("till.no"), duckdb_sql("enriched_transactions"), data_dir
    )


def test_deduplication_is_idempotent_and_ignores_row_order(spark, odd_data):
    merchants = folders.merchants(spark, odd_data)
    deduplicated = dedup_merchants(merchants)
    assert_same_rows(dedup_merchants(deduplicated), deduplicated)
    assert_same_rows(dedup_merchants(merchants.repartition(7)), deduplicated)


def test_tied_merchants_share_rank(purchases, merchants):
    sales = merchant_sales(purchases, merchants, "month_start", "city_id")
    january = reports.top_merchants_by_month_city(sales, top=2).filter(
        "month = 'Jan 2017'"
    )
    assert_same_rows(
        january.select("merchant", "purchase_total", "no_of_sales"),
        [("Alpha Prime", 100.0, 1), ("Beta", 100.0, 3), ("m3", 80.0, 1)],
    )


def test_equal_totals_tie_without_floating_point_error(spark, merchants):
    purchases = create_input_df(
        spark,
        "purchases",
        make_rows("merchant_id purchase_amount", ("a", 0.1), ("a", 0.2), ("b", 0.3)),
    )
    sales = merchant_sales(purchases, merchants, "month_start", "city_id")
    assert reports.top_merchants_by_month_city(sales, top=1).count() == 2


def test_counting_by_id_distinguishes_merchants_with_same_name(purchases, merchants):
    summary = reports.merchant_city_summary(
        merchant_sales(purchases, merchants), merchant="merchant_id"
    )
    assert_same_rows(summary.filter("merchant_city = 10"), [(10, 2, 3)])


def test_margin_curve_under_standard_terms(spark):
    purchases = create_input_df(
        spark,
        "purchases",
        [{"installments": n, "purchase_amount": 12.34 + n} for n in range(13)],
    )
    detail = installments.installment_margin_detail(
        aggregate_sales(purchases, "installments")
    )
    assert_same_rows(
        detail.select("installments", "cumulative_default_pct", "effective_margin_pct"),
        STANDARD_CURVE,
    )


def test_half_cent_profit_rounds_away_from_zero(spark):
    purchases = create_input_df(
        spark,
        "purchases",
        make_rows("installments purchase_amount", (2, 10_000.0), (1, -0.02)),
    )
    summary = installments.installment_summary(
        aggregate_sales(purchases, "installments")
    )
    assert_same_rows(
        summary.select("payment_type", "total_expected_profit", "avg_expected_profit"),
        [("installment", 472.21, 472.21), ("single", -0.01, -0.01)],
    )


def test_effective_margin_equals_gross_margin_at_zero_default_rate(purchases):
    report = catalog.PLAN_LENGTHS.under(CreditTerms(default_rate=0, gross_margin=0.4))
    margins = (
        compute_report(report, purchases)
        .select("effective_margin_pct")
        .dropna()
        .distinct()
    )
    assert_same_rows(margins, [(40.0,)])


def test_merchant_report_requires_merchant_master(purchases):
    with pytest.raises(ValueError, match="merchant master"):
        compute_report(catalog.TOP_MERCHANTS, purchases)
