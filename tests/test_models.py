"""Model tests covering holdout evaluation, data leakage and edge cases."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, when

from tests.comparing import assert_same_rows, connect_duckdb
from tests.made_up import create_input_df, make_rows
from tillsight.convergence import ConvergenceWarning
from tillsight.models import forecast, seasonality, segments
from tillsight.models import purchases as purchase_models
from tillsight.plans import folders

CUTOFF = date(2024, 1, 1)


def load_purchases_with_time(data_dir: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(
            "SELECT *, try_cast(purchase_date AS TIMESTAMP) AS time FROM purchases"
        ).df()


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def is_held_out():
    return col("purchase_date").try_cast("date") >= CUTOFF


def active_month_mask(counts: np.ndarray) -> np.ndarray:
    """Return a merchant-by-month mask that is True from each merchant's first to last month with purchases."""
    return (counts.cumsum(axis=1) > 0) & (counts[:, ::-1].cumsum(axis=1)[:, ::-1] > 0)


def predicted_month_totals(counts: np.ndarray, indexes: np.ndarray) -> np.ndarray:
    exposure = active_month_mask(counts) * indexes
    return counts.sum(axis=1) / exposure.sum(axis=1) @ exposure


def test_holdout_categories_do_not_leak_into_training(spark, odd_data):
    purchases = folders.purchases(spark, odd_data)
    relabelled = when(is_held_out() & col("category").isin("A", "B"), "C").otherwise(
        col("category")
    )
    baseline, perturbed = (
        to_pandas(purchase_models.predict_missing_category(df, cutoff=CUTOFF))
        for df in (purchases, purchases.withColumn("category", relabelled))
    )
    assert (
        baseline.predicted_category.isin(["A", "B", "C"]).all()
        and baseline.confidence.between(1 / 3, 1).all()
    )
    pd.testing.assert_frame_equal(
        baseline.drop(columns="category"), perturbed.drop(columns="category")
    )


def test_holdout_installments_do_not_leak_into_training(spark, odd_data):
    purchases = folders.purchases(spark, odd_data)
    relabelled = when(is_held_out() & (col("installments") < 999), 12).otherwise(
        col("installments")
    )
    baseline, perturbed = (
        to_pandas(purchase_models.installment_propensity(df, cutoff=CUTOFF))
        for df in (purchases, purchases.withColumn("installments", relabelled))
    )
    assert baseline.plan_probability.between(0, 1).all()
    pd.testing.assert_series_equal(
        baseline.plan_probability, perturbed.plan_probability
    )


def test_scoring_works_in_session_that_has_used_observations(spark):
    session = spark.newSession()
    session.range(1).observe(Observation(), count("*")).collect()
    purchases = make_rows(
        "purchase_date installments", ("2023-02-02", 3), ("2024-02-02", 3)
    )
    scored_df = purchase_models.installment_propensity(
        create_input_df(session, "purchases", purchases), cutoff=CUTOFF
    )
    assert scored_df.first().plan_probability > 0.5


def test_empty_training_set_gives_uniform_class_probabilities(spark):
    purchases = create_input_df(
        spark, "purchases", [{"purchase_date": "2024-02-02", "installments": 3}]
    )
    category_prediction = purchase_models.predict_missing_category(
        purchases, cutoff=CUTOFF
    ).first()
    assert category_prediction.confidence == pytest.approx(1 / 3)
    installment_prediction = purchase_models.installment_propensity(
        purchases, cutoff=CUTOFF
    ).first()
    assert installment_prediction.plan_probability == pytest.approx(1 / 2)


def test_forecast_ignores_target_month_data(spark, odd_data):
    purchases = folders.purchases(spark, odd_data)
    month = date(2024, 2, 1)
    with_future_data, without_future_data = (
        forecast.forecast_city_transactions(df, month=month).drop("actual").collect()
        for df in (purchases, purchases.where(col("purchase_date") < "2024-02"))
    )
    assert_same_rows(with_future_data, without_future_data)
    assert all(0 <= row.forecast < 1000 for row in with_future_data)


def test_market_forecast_reproduces_weekly_seasonality():
    days = [date(2023, 1, 1) + timedelta(offset) for offset in range(430)]
    daily_counts = {day: 30_000 if day.weekday() == 5 else 10_000 for day in days}
    predictions = forecast.forecast_market(
        {day: daily_counts[day] for day in days[:402]}, days[402:]
    )
    assert predictions == pytest.approx(
        [daily_counts[day] for day in days[402:]], rel=0.01
    )


def test_market_forecast_is_robust_to_volume_spike_and_outlier_date():
    days = [date(2023, 1, 1) + timedelta(offset) for offset in range(420)]
    history = {days[0]: 1, **dict.fromkeys(days[28:392], 10_000), days[40]: 2_000_000}
    assert all(
        9_000 < prediction < 14_000
        for prediction in forecast.forecast_market(history, days[392:])
    )


def test_four_empty_weeks_lower_forecast_but_not_to_zero():
    days = [date(2023, 1, 1) + timedelta(offset) for offset in range(300)]
    predictions = forecast.forecast_market(
        dict.fromkeys(days[:252], 10_000), days[280:]
    )
    assert predictions == pytest.approx([2_500] * 20, rel=0.02)


def test_forecast_learns_seasonality_from_prior_years_and_clips_only_when_configured():
    days = [date(2020, 1, 5) + timedelta(offset) for offset in range(3 * 364 + 28)]
    history = {
        **dict.fromkeys(days[:-28], 10_000),
        **dict.fromkeys(days[364 : 364 + 28], 100_000),
    }
    clipped, unclipped = (
        forecast.forecast_market(
            history, days[-28:], forecast.DecayConfig(spike_factor=factor)
        )
        for factor in (4, None)
    )
    assert 12_000 < min(clipped) and max(clipped) < min(unclipped)


@pytest.mark.parametrize(
    "fit",
    [
        lambda df, **kwargs: purchase_models.installment_propensity(
            df, cutoff=date(2024, 1, 1), **kwargs
        ),
        lambda df, **kwargs: segments.segment_by_hours(
            segments.hour_profiles(df), **kwargs
        ),
        seasonality.like_for_like_seasonality,
    ],
    ids=["classifier", "segments", "seasonality"],
)
def test_convergence_warning_is_emitted_only_at_max_iterations(
    spark, small_data, fit, recwarn
):
    purchases = folders.purchases(spark, small_data)
    fit(purchases)
    assert not [
        warning for warning in recwarn if warning.category is ConvergenceWarning
    ]
    with pytest.warns(ConvergenceWarning, match="1 iterations"):
        fit(purchases, max_iterations=1)


def test_seasonal_indexes_are_recovered_despite_merchant_turnover(spark):
    seasonal_factors = {"2023-01": 1, "2023-02": 2, "2023-04": 4, "2023-05": 1}
    merchant_specs = {
        "steady": (1, 0, 4),
        "closes": (5, 0, 2),
        "opens": (30, 2, 4),
        "pop-up": (9, 1, 2),
    }
    purchases = [
        {"merchant_id": merchant_id, "purchase_date": f"{month}-15"}
        for merchant_id, (base_volume, start, stop) in merchant_specs.items()
        for month, factor in list(seasonal_factors.items())[start:stop]
        for _ in range(base_volume * factor)
    ]
    incomplete_rows = [{"purchase_date": "2023-03-01"}, {"merchant_id": "steady"}]
    assert_same_rows(
        seasonality.like_for_like_seasonality(
            create_input_df(spark, "purchases", purchases + incomplete_rows)
        ),
        [
            ("2023-01", 6, 2, 0.5),
            ("2023-02", 30, 3, 1.0),
            ("2023-04", 124, 2, 2.0),
            ("2023-05", 31, 2, 0.5),
        ],
    )


def test_seasonal_fit_links_high_volume_periods_through_one_small_merchant():
    counts = np.array(
        [[10**7, 2 * 10**7, 0, 0], [0, 1, 2, 0], [0, 0, 4 * 10**7, 10**7]]
    )
    indexes = seasonality.fit_seasonal_indexes(
        counts > 0, counts.sum(axis=1), counts.sum(axis=0)
    )
    assert indexes == pytest.approx([0.5, 1, 2, 0.5], rel=1e-7)


def test_seasonal_fit_matches_monthly_totals_of_random_sparse_matrices():
    rng = np.random.default_rng(0)
    for _ in range(300):
        counts = (rng.random((6, 7)) < 0.3) * rng.integers(
            1, 10, (6, 7)
        ) ** rng.integers(1, 6, (6, 7))
        counts = counts[counts.any(axis=1)][:, counts.any(axis=0)]
        indexes = seasonality.fit_seasonal_indexes(
            active_month_mask(counts), counts.sum(axis=1), counts.sum(axis=0)
        )
        assert indexes.mean() == pytest.approx(1) and (indexes >= 0).all()
        assert predicted_month_totals(counts, indexes) == pytest.approx(
            counts.sum(axis=0), rel=1e-6
        )


def test_seasonal_indexes_average_one_when_months_share_no_merchant(spark):
    purchases = make_rows(
        "merchant_id purchase_date",
        ("a", "2023-01-01"),
        ("b", "2023-02-01"),
        ("b", "2023-02-02"),
    )
    result = to_pandas(
        seasonality.like_for_like_seasonality(
            create_input_df(spark, "purchases", purchases)
        )
    )
    assert result.seasonal_index.tolist() == pytest.approx([1, 1])


def test_segments_are_independent_of_input_order(spark, odd_data):
    profiles = segments.hour_profiles(folders.purchases(spark, odd_data))
    first, second = (
        segments.segment_by_hours(profiles.orderBy(key)).merchants
        for key in ("profile", "transactions")
    )
    assert_same_rows(first, second)


@pytest.mark.parametrize("poor_start", [False, True])
@pytest.mark.parametrize("different", [1, 3, 5, 6])
def test_segment_count_equals_distinct_profile_count_up_to_k(
    spark, monkeypatch, different, poor_start
):
    if poor_start:
        monkeypatch.setattr(
            segments, "_best_centres", lambda *_: [[9.0] * 24, [0.0] * 24]
        )
    hours = [0] * 40 + list(range(different))
    purchases = [
        {"merchant_id": f"m{i}", "purchase_date": f"2023-01-01 {hour:02}:00"}
        for i, hour in enumerate(hours)
    ]
    profiles = segments.hour_profiles(
        create_input_df(spark, "purchases", purchases), min_transactions=1
    )
    segment_ids = {
        row.segment for row in segments.segment_by_hours(profiles).merchants.collect()
    }
    assert segment_ids == set(range(min(different, 5)))
