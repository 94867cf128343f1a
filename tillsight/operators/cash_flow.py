"""Monthly cash flow projection for installment sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    when,
)

from tillsight.functions.credit import (
    STANDARD_TERMS,
    CreditTerms,
    has_usable_installments,
    is_installment_plan,
)
from tillsight.functions.dates import year_month
from tillsight.functions.money import from_cents
from tillsight.operators.sales import aggregate_dated_sales


def installment_cash_flow(
    purchases: DataFrame, terms: CreditTerms = STANDARD_TERMS
) -> DataFrame:
    """Compute ``sales``, payments ``due``, ``expected_receipts`` and ``outstanding`` balance per merchant and month.

    A plan is paid in equal installments starting in the purchase month, future months included. The
    first half, rounded down, is always paid, and the rest only if the buyer does not default. Sales are
    aggregated by plan length before being exploded into monthly payments.
    """
    valid_purchases = purchases.filter(
        has_usable_installments() & (col("purchase_amount") > 0)
    )
    sales = aggregate_dated_sales(
        valid_purchases,
        "merchant_id",
        "month_start",
        greatest("installments", lit(1)).alias("payments"),
    )
    payments = col("payments")
    month_offset = col("later")
    at_risk = is_installment_plan(payments) & (month_offset >= floor(payments / 2))
    payment_probability = when(
        at_risk, 1 - terms.default_probability(payments)
    ).otherwise(1.0)

    def weighted_total(weight: Column) -> Column:
        return from_cents(F.sum(col("cents") * weight))

    return (
        sales.withColumn("later", explode(sequence(lit(0), payments - 1)))
        .groupBy(
            "merchant_id", add_months("month_start", month_offset).alias("year_month")
        )
        .agg(
            weighted_total((month_offset == 0).cast("int")).alias("sales"),
            weighted_total(1 / payments).alias("due"),
            weighted_total(payment_probability / payments).alias("expected_receipts"),
            weighted_total((payments - 1 - month_offset) / payments).alias(
                "outstanding"
            ),
        )
        .withColumn("year_month", year_month("year_month"))
    )
