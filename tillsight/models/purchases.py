"""Purchase-level predictions.

Both models train on purchases before a cutoff date and also score those on or after it, so every
run includes an out-of-time holdout set for evaluation.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    element_at,
    isnull,
    lit,
)

from tillsight.functions.codes import CATEGORIES, position_in
from tillsight.functions.credit import has_usable_installments, is_installment_plan
from tillsight.functions.dates import day_of, parse_purchase_time
from tillsight.functions.money import amount_bucket
from tillsight.models.classifier import MAX_ITERATIONS, classify


def predict_missing_category(
    purchases: DataFrame, *, cutoff: date, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Predict a category, with its ``confidence``, for uncategorized and held-out purchases."""
    day = day_of(parse_purchase_time())
    is_labelled = col("category").isin(*CATEGORIES)
    features = {
        "installments": col("installments"),
        "line_of_business": col("merchant_category_id"),
        "subsector": col("subsector_id"),
        "amount": amount_bucket(resolution=1),
    }
    scored = classify(
        purchases,
        features,
        label=position_in(CATEGORIES, "category") - 1,
        classes=len(CATEGORIES),
        learn_from=is_labelled & (day < cutoff),
        score=isnull("category") | (is_labelled & (day >= cutoff)),
        max_iterations=max_iterations,
    )
    confidence = array_max("probabilities")
    prediction = element_at(
        lit(list(CATEGORIES)), array_position("probabilities", confidence).cast("int")
    )
    return scored.select(
        *purchases.columns,
        prediction.alias("predicted_category"),
        confidence.alias("confidence")
    )


def installment_propensity(
    purchases: DataFrame, *, cutoff: date, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Predict ``plan_probability``, the probability of payment in installments, for each held-out purchase."""
    day = day_of(parse_purchase_time())
    valid_purchases = purchases.filter(has_usable_installments())
    features = {
        "category": col("category"),
        "line_of_business": col("merchant_category_id"),
        "subsector": col("subsector_id"),
        "amount": amount_bucket(resolution=2),
    }
    scored = classify(
        valid_purchases,
        features,
        label=is_installment_plan(),
        classes=2,
        learn_from=day < cutoff,
        score=day >= cutoff,
        max_iterations=max_iterations,
    )
    return scored.select(
        *purchases.columns, col("probabilities")[1].alias("plan_probability")
    )
