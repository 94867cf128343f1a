"""Forecast daily purchase counts per city.

Most cities have too little data to estimate their own weekly or yearly seasonality. The forecast is
therefore top-down: the market total is forecast first, then allocated by each city's recent share.
"""

import calendar
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    expr,
    lit,
    posexplode,
)

from tillsight.operators.trends import daily_city_counts
from tillsight.sources.scratch import materialize

# A year in whole weeks, so year-over-year comparisons fall on the same weekday.
YEAR_DAYS = 52 * 7

# Pseudocount added to the numerator and denominator of a ratio to shrink it towards 1.
DAMPING_PURCHASES = 200


@dataclass(frozen=True)
class DecayConfig:
    """Exponential decay settings for weighting the full history. Half-lives are in days."""

    level_half_life: float = 14
    share_half_life: float = 90
    pattern_half_life: float = 365
    # Cap daily totals at this multiple of the median so bulk loads do not skew the forecast. None disables the cap.
    spike_factor: float | None = 4


def forecast_city_transactions(
    purchases: DataFrame, *, month: date, decay: DecayConfig = DecayConfig()
) -> DataFrame:
    """Return each known city's ``forecast`` and ``actual`` purchase counts for every day of the month.

    The forecast uses only purchases from before the month.
    """
    _, horizon = calendar.monthrange(month.year, month.month)
    days = [month.replace(day=day) for day in range(1, horizon + 1)]
    counts = materialize(daily_city_counts(purchases), "daily-counts")
    history = counts.filter(col("purchase_day") < days[0])

    # Only one row per calendar day is collected to the driver.
    age = datediff(lit(days[0]), "purchase_day")
    ages, totals = (
        np.array(history.groupBy(age).agg(F.sum("transactions")).collect(), np.int64)
        .reshape(-1, 2)
        .T
    )
    weight = F.sum(col("transactions") * F.pow(0.5, age / decay.share_half_life))
    market_weight = history.agg(weight).first()[0] or 1.0

    daily_forecast = posexplode(
        lit(_forecast_daily_totals(ages, totals, horizon, decay))
    ).alias("offset", "market")
    forecasts = (
        history.groupBy("city_id")
        .agg((weight / market_weight).alias("share"))
        .select("city_id", "share", daily_forecast)
        .withColumns(
            {
                "purchase_day": date_add(lit(days[0]), "offset"),
                "forecast": expr("share * market"),
            }
        )
    )
    actuals = counts.filter(col("purchase_day").between(days[0], days[-1]))
    return forecasts.join(actuals, ["city_id", "purchase_day"], "left").select(
        "city_id",
        "purchase_day",
        coalesce("transactions", lit(0)).alias("actual"),
        "forecast",
    )


def forecast_market(
    history: Mapping[date, int],
    days: Sequence[date],
    decay: DecayConfig = DecayConfig(),
) -> list[float]:
    """Forecast total purchases for consecutive ``days`` from historical daily counts."""
    ages = np.array([(days[0] - day).days for day in history], np.int64)
    return _forecast_daily_totals(
        ages, np.array(list(history.values())), len(days), decay
    )


def _forecast_daily_totals(
    ages: np.ndarray, totals: np.ndarray, horizon: int, decay: DecayConfig
) -> list[float]:
    """Forecast daily totals as recent level * weekday factor * prior years' change over the same weeks.

    ``ages`` are days before the forecast starts, from 1. Missing days within the history count as zero purchases.
    """
    if not len(ages):
        return [0.0] * horizon
    ages, totals = np.sort(ages), totals[np.argsort(ages)]
    if decay.spike_factor is not None:
        totals = np.minimum(totals, decay.spike_factor * np.median(totals))

    def sum_with_decay(
        half_life: float, *, start: int = 1, step: int = 1
    ) -> tuple[float, float, float]:
        """Return decayed counts of purchases, all days and trading days at ages ``start``, ``start + step``, etc."""
        mask = (ages >= start) & ((ages - start) % step == 0)
        weights = 0.5 ** ((ages[mask] - start) / half_life)
        step_decay = 0.5 ** (step / half_life)
        all_days = (1 - step_decay ** len(range(start, ages[-1] + 1, step))) / (
            1 - step_decay
        )
        return weights @ totals[mask], all_days, weights.sum()

    def smooth_ratio(observed: float, expected: float) -> float:
        return (observed + DAMPING_PURCHASES) / (expected + DAMPING_PURCHASES)

    by_weekday = np.array(
        [
            sum_with_decay(decay.pattern_half_life, start=age, step=7)[:2]
            for age in range(1, 8)
        ]
    ).T
    weekday_factors = smooth_ratio(
        by_weekday[0], by_weekday[1] * by_weekday[0].sum() / by_weekday[1].sum()
    )
    totals = totals / weekday_factors[(ages - 1) % 7]

    # Weight each prior year by the share of the preceding weeks in which the market was already trading.
    log_ratios, year_weights = [], []
    for years_ago in np.unique((ages[ages > YEAR_DAYS] - 1) // YEAR_DAYS):
        lag = years_ago * YEAR_DAYS
        purchases, _, trading_days = sum_with_decay(
            decay.level_half_life, start=lag + 1
        )
        observed = totals[(lag - horizon < ages) & (ages <= lag)].sum()
        log_ratios.append(
            np.log(smooth_ratio(observed, horizon * purchases / trading_days))
            if trading_days
            else 0.0
        )
        coverage = trading_days * (1 - 0.5 ** (1 / decay.level_half_life))
        year_weights.append(
            coverage * 0.5 ** ((lag - YEAR_DAYS) / decay.pattern_half_life)
        )
    seasonal_factor = np.exp(
        np.dot(log_ratios, year_weights) / max(sum(year_weights), 1)
    )

    purchases, all_days, _ = sum_with_decay(decay.level_half_life)
    return (
        purchases
        / all_days
        * seasonal_factor
        * weekday_factors[(-np.arange(horizon) - 1) % 7]
    ).tolist()
