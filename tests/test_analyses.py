"""Boundary tests for the market, trend and ticket analyses, using synthetic rows at the exact thresholds."""

from datetime import date, timedelta
from fractions import Fraction

import pytest

from tests.comparing import assert_same_rows
from tests.made_up import create_input_df, make_rows
from tillsight.operators import markets, tickets, trends


def clip_outliers_exact(cents: list[int]) -> tuple:
    """Iteratively drop values beyond four standard deviations using rational arithmetic; return summary statistics."""
    retained, iterations = cents, 0
    while len(retained) > 1:
        mean = Fraction(sum(retained), len(retained))
        variance = sum((value - mean) ** 2 for value in retained) / (len(retained) - 1)
        inliers = [value for value in retained if (value - mean) ** 2 <= 16 * variance]
        if inliers == retained:
            break
        retained, iterations = inliers, iterations + 1
    return (
        iterations,
        len(retained),
        len(cents) - len(retained),
        sum(retained) / len(retained) / 100,
        min(retained) / 100,
        max(retained) / 100,
    )


def test_outlier_clipping_matches_exact_arithmetic(spark):
    at_four_sigma = [500] * 31 + [400, 600]
    just_beyond_four_sigma = [500] * 32 + [400, 600]
    large_mean_low_variance = [10**12] * 40 + [10**12 + 1]
    masked_outliers = [100, 200] * 20 + [-(10**power) for power in (4, 6, 8)]
    groups = {
        1: at_four_sigma,
        2: just_beyond_four_sigma,
        3: large_mean_low_variance,
        4: [700],
        None: masked_outliers,
    }
    rows = [
        {"subsector_id": group, "purchase_amount": value / 100}
        for group in groups
        for value in groups[group]
    ]
    expected = [(group, *clip_outliers_exact(cents)) for group, cents in groups.items()]
    assert [iterations for _, iterations, *_ in expected] == [0, 1, 1, 0, 3]
    assert_same_rows(
        tickets.clip_outliers(create_input_df(spark, "purchases", rows)), expected
    )


def test_spike_requires_full_baseline_five_purchases_and_triple_the_average(spark):
    at_thresholds = {0: 56, 28: 6}
    just_below_min_ratio = {0: 57, 28: 6}
    incomplete_baseline = {0: 1, 27: 50}
    below_min_purchases = {0: 1, 28: 4}
    zero_baseline = {0: 1, 29: 5}
    cities = [
        at_thresholds,
        just_below_min_ratio,
        incomplete_baseline,
        below_min_purchases,
        zero_baseline,
    ]
    rows = [
        {"city_id": city, "purchase_date": str(date(2023, 1, 1) + timedelta(day))}
        for city, daily_counts in enumerate(cities)
        for day, count in daily_counts.items()
        for _ in range(count)
    ]
    assert_same_rows(
        trends.daily_city_spikes(create_input_df(spark, "purchases", rows)),
        [(0, date(2023, 1, 29), 6, 2.0, 3.0), (4, date(2023, 1, 30), 5, 0.0, None)],
    )


def test_opening_hours_cross_midnight_and_break_ties_by_volume_then_earliest_start(
    spark,
):
    hours = {1: [23, 23, 0, 1, 12], 2: [8] + [9] * 7 + [10] * 2, 3: [0, 12]}
    rows = [
        {"city_id": city, "purchase_date": f"2023-01-01 {hour:02}:00"}
        for city in hours
        for hour in hours[city]
    ]
    assert_same_rows(
        trends.opening_hours(create_input_df(spark, "purchases", rows)).drop(
            "category"
        ),
        [(1, 23, 2, 3, 4, 5), (2, 9, 11, 2, 9, 10), (3, 0, 13, 13, 2, 2)],
    )


def test_pareto_tier_ends_when_preceding_cumulative_share_equals_threshold(spark):
    rows = make_rows(
        "merchant_id purchase_amount",
        ("b", 0.4),
        ("a", 0.4),
        ("c", 0.15),
        ("d", 0.05),
        ("d", -9.0),
    )
    assert_same_rows(
        markets.merchant_revenue_pareto(create_input_df(spark, "purchases", rows)).drop(
            "revenue"
        ),
        [
            ("a", 1, 0.4, "head"),
            ("b", 2, 0.8, "head"),
            ("c", 3, 0.95, "middle"),
            ("d", 4, 1.0, "tail"),
        ],
    )


@pytest.mark.parametrize(
    "sold, strength",
    [(("AAB", "AAAABB"), 0.0), (("AAA", "BB"), 1.0), (("AA", "A"), None)],
)
def test_cramers_v_ranges_from_independence_to_perfect_association(
    spark, sold, strength
):
    merchants_df = create_input_df(
        spark, "merchants", make_rows("merchant_id city_id", ("0", 10), ("1", 20))
    )
    rows = [
        {"merchant_id": str(merchant_id), "category": category}
        for merchant_id, categories in enumerate(sold)
        for category in categories
    ]
    association_df = markets.city_category_association(
        create_input_df(spark, "purchases", rows), merchants_df
    )
    assert_same_rows(association_df.select("cramers_v"), [(strength,)])
