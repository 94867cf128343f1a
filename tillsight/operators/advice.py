"""A single-row recommendation for a new merchant, derived from the reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc_nulls_last, lit

from tillsight.functions.credit import STANDARD_TERMS, CreditTerms, is_installment_plan
from tillsight.operators.relational.combining import combine_single_row_frames
from tillsight.operators.reports import busiest_known_cities


def new_merchant_advice(
    *,
    cities: DataFrame,
    categories: DataFrame,
    months: DataFrame,
    hours: DataFrame,
    plan_lengths: DataFrame,
    terms: CreditTerms = STANDARD_TERMS,
) -> DataFrame:
    """Return the top city and category, the peak month and hour, and the longest profitable installment plan.

    Takes the city summary and the category, seasonality, hourly and margin reports. Ties go to the
    smallest or earliest value, and a field with no candidates is null.
    """
    profitable = plan_lengths.filter(
        is_installment_plan() & (terms.expected_margin() > 0)
    )
    return combine_single_row_frames(
        busiest_known_cities(cities, top=1).select("merchant_city"),
        _top_row(categories, "category", by="total_revenue").select("category"),
        _top_row(months, "month_start", by="total_revenue").select(
            col("month").alias("peak_month")
        ),
        _top_row(hours, "hour", by="transactions").select(
            col("hour").alias("peak_hour")
        ),
        profitable.agg(
            coalesce(F.max("installments"), lit(1)).alias("max_installments")
        ),
    )


def _top_row(report: DataFrame, key: str, *, by: str) -> DataFrame:
    return report.dropna(subset=key).orderBy(desc_nulls_last(by), key).limit(1)
