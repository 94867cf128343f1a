"""Test queries against hand-calculated rows, independently of the reference SQL."""

from datetime import date, datetime

import pytest

from tests import worked_example
from tests.comparing import assert_same_rows
from tests.made_up import create_input_df, make_rows, write_tables
from tillsight.functions.credit import CreditTerms
from tillsight.operators import (
    csv_export,
    feed,
    history,
    installments,
    markets,
    purchase_profiles,
    quality,
    trends,
)
from tillsight.operators.cash_flow import installment_cash_flow
from tillsight.operators.sales import aggregate_sales
from tillsight.plans.catalog import QUERIES

# Cumulative default probability and expected margin for two- and three-installment plans.
RISK_2, RISK_3 = 0.405559, 0.541685989
MARGIN_2 = 0.25 - RISK_2 / 2
MARGIN_3 = 0.25 - RISK_3 * 2 / 3

EXPECTED_ORDERED = {
    "avg_sale_by_merchant_state": [
        ("m3", -1, 80.0),
        ("Beta", 9, 50.0),
        ("m9", 9, 50.0),
        ("Alpha Prime", 9, 30.0),
        (None, 9, 20.0),
    ],
    "recommended_cities": [(10, 1, 3), (20, 1, 3)],
    "monthly_seasonality": [
        (None, 1, -10.0, -10.0),
        ("Jan 2017", 5, 280.0, 70.0),
        ("Feb 2017", 2, 70.0, 35.0),
        ("Jan 2018", 1, 0.0, 0.0),
    ],
    "category_frequency": [("A", 4), ("B", 2), ("C", 2), (None, 1)],
    "distinct_months": [(None,), ("Feb 2017",), ("Jan 2017",), ("Jan 2018",)],
    "hour_histogram": [(None, 1), (0, 1), (8, 4), (13, 2), (23, 1)],
    "monthly_trend": [
        (None, 1, -10.0),
        ("2017-01", 5, 280.0),
        ("2017-02", 2, 70.0),
        ("2018-01", 1, 0.0),
    ],
    "top_purchase_cities": [(1, 6, 280.0), (2, 3, 60.0)],
    "top_city_category_pairs": [
        (1, "A", 3),
        (1, "B", 1),
        (1, "C", 1),
        (1, None, 1),
        *((2, name, 1) for name in "ABC"),
    ],
    "installment_distribution": [
        (None, 1, 20.0, 20.0),
        (-1, 1, -10.0, -10.0),
        (0, 1, 100.0, 100.0),
        (1, 2, 60.0, 60.0),
        (2, 1, 40.0, 40.0),
        (3, 1, 80.0, 80.0),
        (12, 1, 0.0, 0.0),
        (999, 1, 50.0, 50.0),
    ],
}

EXPECTED_UNORDERED = {
    "profile_row_counts": [("purchases", 9), ("merchants", 7)],
    "profile_sample_rows": [
        (*row.values(), None, None) for row in worked_example.PURCHASES
    ],
    "profile_cardinality": [
        ("purchases", "merchant_id", 6),
        ("purchases", "city_id", 2),
        ("purchases", "state_id", 2),
        ("purchases", "category", 4),
        ("merchants", "merchant_id", 5),
    ],
    "orphan_merchant_ids": [("m9",), (None,)],
    "idle_merchant_ids": [("m5",)],
    "purchase_date_range": [("2017-01-05 08:10:00", "not a date")],
    "amount_summary_stats": [(8, 42.5, 1450**0.5, -10.0, 100.0)],
    "amount_sign_audit": [(1, 1)],
    "installment_flag_comparison": [("yes", 4, 170.0, 42.5), ("no", 5, 170.0, 42.5)],
    "missing_merchant_names": [(1,)],
    "merchant_key_uniqueness": [(7, 5, 2)],
    "state_profile": [(9, 8, 4, 260 / 7), (-1, 1, 1, 80.0)],
    "raw_data_profile": [
        (
            9,
            7,
            5,
            2,
            1,
            2,
            1,
            "2017-01-05 08:10:00",
            "not a date",
            1,
            "Feb 2017,Jan 2017,Jan 2018",
            1,
            1,
        )
    ],
    "new_merchant_advice": [(10, "A", "Jan 2017", 8, 2)],
    "conflicting_merchant_records": [
        ("m1", 2, 2, "merchant_name,city_id,most_recent_sales_range", False),
        ("m2", 2, 2, "merchant_name,city_id", True),
    ],
    "shared_merchant_names": [("Beta", 2, 3, 100.0, "m2", 2)],
    "midnight_default_audit": [
        ("A", 4, 0, 0.0, None, None),
        ("B", 2, 0, 0.0, None, None),
        ("C", 1, 0, 0.0, None, None),
        ("Unknown category", 1, 1, 1.0, 1, None),
    ],
    "merchant_installment_exposure": [
        ("m4", 1, 40.0, 40.0, 40 * MARGIN_2, 20 * RISK_2, MARGIN_2),
        ("m3", 1, 80.0, 80.0, 80 * MARGIN_3, 160 * RISK_3 / 3, MARGIN_3),
    ],
    "city_market_concentration": [
        (1, "2017-01", 4, 280.0, 100 / 280, 1.0, 21_600 / 78_400),
        (2, "2017-02", 1, 50.0, 1.0, 1.0, 1.0),
    ],
    "city_opportunity_ranking": [
        ("A", 10, 2, 1, 2.0, 2.0, 1),
        ("A", 20, 1, 1, 1.0, 1.0, 2),
        ("B", 10, 1, 1, 1.0, 1.0, 1),
        ("C", 20, 2, 1, 2.0, 2.0, 1),
    ],
    "merchant_to_purchase_city_flows": [
        (1, 20, 2, 100.0, 1 / 3, False),
        (1, 10, 3, 100.0, 1 / 2, False),
        (1, -1, 1, 80.0, 1 / 6, None),
        (2, None, 2, 70.0, 2 / 3, None),
        (2, 20, 1, -10.0, 1 / 3, False),
    ],
    "merchant_monthly_growth": [
        ("m1", "2017-01", 1, 100.0, None, None),
        ("m1", "2017-02", 0, 0.0, 100.0, -1.0),
        *(("m1", f"2017-{month:02}", 0, 0.0, 0.0, None) for month in range(3, 13)),
        ("m1", "2018-01", 1, 0.0, 0.0, None),
        ("m2", "2017-01", 2, 60.0, None, None),
        ("m3", "2017-01", 1, 80.0, None, None),
        ("m4", "2017-01", 1, 40.0, None, None),
        ("m9", "2017-02", 1, 50.0, None, None),
    ],
    "ticket_percentiles_by_state": [
        (9, "A", 3, 40.0, 60.0, 80.0, 99.2),
        (9, "B", 2, 42.5, 45.0, 47.5, 49.9),
        (9, "C", 2, -7.5, -5.0, -2.5, -0.1),
        (-1, "Unknown category", 1, 80.0, 80.0, 80.0, 80.0),
    ],
    "new_merchant_cohorts": [
        ("2017-01", 0, 4, 4, 4, 280.0, 70.0),
        *(("2017-01", age, 4, 0, 1, 0.0, None) for age in range(1, 12)),
        ("2017-01", 12, 4, 1, 1, 0.0, 0.0),
        ("2017-02", 0, 1, 1, 1, 50.0, 50.0),
        *(("2017-02", age, 1, 0, 0, 0.0, None) for age in range(1, 12)),
    ],
}

# With a 50% monthly default rate, a two-installment plan earns 12.5% of its price, a three-installment plan
# loses 1/12, and a twelve-installment plan is barely profitable.
HIGH_RISK_TERMS = CreditTerms(default_rate=0.5, gross_margin=0.5)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tables = {
        "purchases": worked_example.PURCHASES,
        "merchants": worked_example.MERCHANTS,
    }
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


@pytest.fixture(scope="module")
def purchases(spark):
    return create_input_df(spark, "purchases", worked_example.PURCHASES)


@pytest.mark.parametrize("name", EXPECTED_ORDERED)
def test_query_returns_expected_rows_in_order(spark, data_dir, name):
    assert QUERIES[name](spark, data_dir).collect() == EXPECTED_ORDERED[name]


@pytest.mark.parametrize("name", EXPECTED_UNORDERED)
def test_query_returns_expected_rows(spark, data_dir, name):
    assert_same_rows(QUERIES[name](spark, data_dir), EXPECTED_UNORDERED[name])


def test_null_counts(spark, data_dir):
    profile = QUERIES["profile_columns"](spark, data_dir).collect()
    assert [row.null_count for row in profile] == [1, 0, 1, 1, 0, 0, 1, 9, 9] + [
        0,
        1,
        0,
        7,
        7,
        7,
        7,
        1,
    ] + [7] * 12
    assert profile[2] == ("purchases", "purchase_amount", "double", 1)


def test_subtotals_are_distinguishable_from_null_grouping_keys(spark, data_dir):
    subtotals = QUERIES["revenue_subtotals"](spark, data_dir)
    assert_same_rows(
        subtotals.filter(
            "coalesce(year_month, category) IS NULL AND state_id IS NULL"
        ).drop("year_month", "state_id", "category"),
        [("total", 9, 5, 340.0), ("year_month", 1, 1, -10.0)],
    )


def test_top_n_breaks_ties_ascending_with_nulls_last(purchases):
    pairs = purchase_profiles.top_city_category_pairs(
        aggregate_sales(purchases, "city_id", "raw_category"), top=3
    )
    assert pairs.collect() == [(1, "A", 3), (1, "B", 1), (1, "C", 1)]


def test_expected_profit_per_purchase(purchases):
    scored = installments.score_expected_profit(purchases, HIGH_RISK_TERMS)
    assert_same_rows(
        scored.select("installments", "cumulative_default", "expected_profit"),
        [
            (-1, -1.0, -5.0),
            (0, 0.0, 50.0),
            (1, 0.5, 30.0),
            (1, 0.5, None),
            (2, 0.75, 5.0),
            (3, 0.875, -80 / 12),
            (12, 4095 / 4096, 0.0),
        ],
    )


def test_break_even_plan_is_not_counted_as_loss(purchases):
    scenarios = [HIGH_RISK_TERMS, CreditTerms(0.5, 0.375), CreditTerms(0, 0.5)]
    assert_same_rows(
        installments.terms_sensitivity(
            aggregate_sales(purchases, "installments"), scenarios
        ),
        [
            (0.5, 0.5, 80 - 80 / 12, 5 - 80 / 12, 1, 3),
            (0.5, 0.375, 56.25 - 50 / 3, -50 / 3, 2, 3),
            (0.0, 0.5, 135.0, 60.0, 0, None),
        ],
    )


def test_installment_cap_affects_only_longer_plans(purchases):
    sales = aggregate_sales(
        purchases.filter("merchant_id = 'm3'"), "category", "installments"
    )
    assert_same_rows(
        installments.cap_comparison(sales, HIGH_RISK_TERMS, longest=3).drop("category"),
        [(1, 1, 0.0, 40.0), (2, 1, 0.0, 10.0), (3, 0, -80 / 12, -80 / 12)],
    )


def test_cash_flow_schedules_payments_across_year_boundary(spark):
    sales = [
        ("2023-12-31", 90.0, 3),
        ("2024-01-01", 10.0, 0),
        ("2024-01-02", -5.0, 1),
        ("2024-01-03", 5.0, 999),
        (None, 5.0, 1),
    ]
    purchases = create_input_df(
        spark,
        "purchases",
        make_rows("purchase_date purchase_amount installments", *sales),
    )
    assert_same_rows(
        installment_cash_flow(purchases, HIGH_RISK_TERMS),
        [
            (None, "2023-12", 90.0, 30.0, 30.0, 60.0),
            (None, "2024-01", 10.0, 40.0, 13.75, 30.0),
            (None, "2024-02", 0.0, 30.0, 3.75, 0.0),
        ],
    )


def test_trailing_window_covers_exactly_n_months_including_last_month(spark, purchases):
    merchants = create_input_df(
        spark, "merchants", make_rows("merchant_id", ("m1",), ("m1",), ("m5",), (None,))
    )
    assert_same_rows(
        trends.merchant_trailing_activity(
            purchases, merchants, last_month=date(2018, 1, 1), spans=(12, 13)
        ),
        [("m1", 0.0, 1 / 12, 1, 100 / 13, 2 / 13, 2), ("m5", 0.0, 0.0, 0, 0.0, 0.0, 0)],
    )


def test_streak_crosses_year_boundary_and_ends_when_merchant_leaves_top_n(spark):
    sales = [
        ("a", month, 5.0, 1)
        for month in ("2022-11", "2022-12", "2023-01", "2023-02", "2023-03")
    ]
    sales += [("b", "2022-11", 5.0, 1), ("b", "2023-02", 6.0, 1)]
    purchases = create_input_df(
        spark,
        "purchases",
        make_rows("merchant_id purchase_date purchase_amount city_id", *sales),
    )
    leaders = markets.entrenched_city_leaders(
        purchases, create_input_df(spark, "merchants", []), top=1
    )
    assert_same_rows(leaders, [(1, "a", 4, 4, 3), (1, "b", 2, 2, 1)])


def test_location_ties_resolve_to_lowest_id_and_unknown_locations_are_ignored(spark):
    locations = [
        ("a", 2, 8),
        ("a", 2, 7),
        ("a", 3, 7),
        ("a", 3, -1),
        *[("a", -1, 8), ("a", -1, 9)] * 2,
        ("b", None, 7),
    ]
    purchases = create_input_df(
        spark, "purchases", make_rows("merchant_id city_id state_id", *locations)
    )
    merchants = create_input_df(
        spark,
        "merchants",
        make_rows("merchant_id city_id", ("a", -1), ("b", None), ("c", 5)),
    )
    assert_same_rows(quality.city_state_conflicts(purchases), [(2, 2, 7, 2, 1)])
    assert_same_rows(
        markets.locate_unknown_merchants(purchases, merchants),
        [("a", 4, 2, 0.5), ("b", 0, None, None)],
    )


def test_duplicate_detection_treats_nulls_as_equal(spark):
    rows = make_rows(
        "merchant_id purchase_amount",
        *[("a", 1.5)] * 3,
        *[("a", None)] * 2,
        ("a", 2.0),
        *[(None, None)] * 2,
    )
    assert_same_rows(
        quality.repeated_purchases(create_input_df(spark, "purchases", rows)),
        [("a", 2, 3, 3.0, 3), (None, 1, 1, None, 2)],
    )


def test_settlement_delay_counts_calendar_days_to_latest_delivery(spark):
    march_1 = datetime(2024, 3, 1)
    march_2 = datetime(2024, 3, 2)
    records = [(1, march_1, "2024-02-29 23:59:59")] * 2 + [
        (2, march_1, None),
        (2, march_2, "2024-03-01"),
    ]
    records += [
        (3, march_1, "2024-03-02"),
        (4, march_1, "2024-03-01"),
        (4, march_2, "soon"),
    ]
    feed_df = create_input_df(
        spark,
        "purchase_feed",
        make_rows("record_id received_at purchase_date", *records),
    )
    assert_same_rows(
        feed.settlement_delays(feed_df), [(-1, 1, 0, 1 / 3), (1, 2, 1, 1.0)]
    )


def test_history_keeps_highest_update_id_per_timestamp_and_skips_no_op_updates(spark):
    may, june, july = (datetime(2023, month, 1) for month in (5, 6, 7))
    changes = [
        (2, may, "a", None),
        (1, may, "a", "Overruled"),
        (3, june, "a", None),
        (0, july, "a", "First"),
        (4, june, "b", "New"),
    ]
    updates = create_input_df(
        spark,
        "merchant_updates",
        make_rows("update_id effective_at merchant_id merchant_name", *changes),
    )
    periods = history.merchant_history(
        create_input_df(
            spark, "merchants", [{"merchant_id": "a", "merchant_name": "First"}]
        ),
        updates,
    )
    assert_same_rows(
        periods.drop("city_id", "most_recent_sales_range"),
        [
            ("a", 1, "First", None, may),
            ("a", 2, None, may, july),
            ("a", 3, "First", july, None),
            ("b", 1, "New", june, None),
        ],
    )


def test_inferred_types_widen_at_range_boundaries(spark):
    csv_lines = [
        "a,b,c,d,e",
        "2147483647,2147483648,9223372036854775808,1,",
        '-2147483648,,1,"1,5",',
        "short,line",
    ]
    lines_df = create_input_df(
        spark,
        "merchant_csv_lines",
        make_rows(
            "file_name line_no line_text",
            *(("f", *line) for line in enumerate(csv_lines, 1)),
        ),
    )
    assert_same_rows(
        csv_export.infer_column_types(lines_df, width=5),
        [
            (1, "a", "int", 0, 0),
            (2, "b", "bigint", 1, 0),
            (3, "c", "double", 0, 0),
            (4, "d", "string", 0, 1),
            (5, "e", "string", 2, 0),
        ],
    )
