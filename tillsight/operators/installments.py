"""Expected profit of installment plans under default risk.

The margin of a sale depends only on its number of installments. The summaries therefore take sales
aggregates whose grain includes ``installments`` and apply the model once per group, to an exact total.
"""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from tillsight.functions.credit import (
    MAX_INSTALLMENTS,
    STANDARD_TERMS,
    CreditTerms,
    expected_loss_rate,
    has_usable_installments,
    is_installment_plan,
)
from tillsight.functions.money import from_cents, rounded_mean_amount
from tillsight.operators.relational.combining import union_by_name
from tillsight.operators.reports import revenue_columns
from tillsight.operators.sales import roll_up, rollup_measures, aggregate_sales

SENSITIVITY_SCENARIOS = tuple(
    CreditTerms(default_rate, gross_margin)
    for default_rate in (0.02, 0.05, 0.1, 0.229, 0.3)
    for gross_margin in (0.15, 0.25, 0.35)
)


def score_expected_profit(
    purchases: DataFrame, terms: CreditTerms = STANDARD_TERMS
) -> DataFrame:
    """Add the unrounded default probability and expected profit to each purchase that can be scored."""
    return purchases.filter(has_usable_installments()).withColumns(
        {
            "cumulative_default": terms.default_probability(),
            "expected_profit": col("purchase_amount") * terms.expected_margin(),
        }
    )


def installment_summary(
    sales: DataFrame, terms: CreditTerms = STANDARD_TERMS
) -> DataFrame:
    """Compare revenue and expected profit between single payments and installment plans."""
    payment_type = when(is_installment_plan(), "installment").otherwise("single")
    return (
        _profit_by_installments(sales, terms)
        .groupBy(payment_type.alias("payment_type"))
        .agg(*rollup_measures(), F.sum("profit_cents").alias("profit_cents"))
        .select(
            "payment_type",
            *revenue_columns(),
            from_cents(F.round("profit_cents").cast("long")).alias(
                "total_expected_profit"
            ),
            rounded_mean_amount("profit_cents").alias("avg_expected_profit"),
        )
    )


def installment_margin_detail(
    sales: DataFrame, terms: CreditTerms = STANDARD_TERMS
) -> DataFrame:
    """Compute default risk, expected profit and effective margin for each number of installments."""
    margin_pct = F.round(_decimal_margin(terms) * 100, 2).cast("double")
    return _profit_by_installments(sales, terms).select(
        "installments",
        "transactions",
        rounded_mean_amount().alias("avg_ticket"),
        F.round(terms.default_probability() * 100, 2).alias("cumulative_default_pct"),
        rounded_mean_amount("profit_cents").alias("avg_expected_profit"),
        when(col("cents") != 0, margin_pct).alias("effective_margin_pct"),
    )


def terms_sensitivity(
    sales: DataFrame, scenarios: Sequence[CreditTerms] = SENSITIVITY_SCENARIOS
) -> DataFrame:
    """Return one row per scenario with the expected profit and the shortest unprofitable plan length."""
    scenario_structs = [
        struct(*[lit(float(rate)).alias(name) for name, rate in asdict(terms).items()])
        for terms in scenarios
    ]
    scenario_columns = inline(array(*scenario_structs))
    sales_by_installments = roll_up(
        _filter_scorable_sales(sales), "installments"
    ).select("*", scenario_columns)
    # Placeholder rows keep every scenario in the output when there are no sales, without affecting totals.
    placeholders = sales.sparkSession.range(1, numPartitions=1).select(scenario_columns)

    margin = col("gross_margin") - expected_loss_rate(
        "installments", col("default_rate")
    )
    profit = from_cents() * margin
    is_unprofitable = margin < 0
    return (
        union_by_name([sales_by_installments, placeholders])
        .groupBy("default_rate", "gross_margin")
        .agg(
            _sum_or_zero(profit).alias("total_expected_profit"),
            _sum_or_zero(when(is_installment_plan(), profit)).alias(
                "plan_expected_profit"
            ),
            _sum_or_zero(when(is_unprofitable, col("priced"))).alias(
                "losing_transactions"
            ),
            F.min(when(is_unprofitable, col("installments"))).alias(
                "first_losing_plan"
            ),
        )
    )


def cap_comparison(
    sales: DataFrame,
    terms: CreditTerms = STANDARD_TERMS,
    *,
    longest: int = MAX_INSTALLMENTS
) -> DataFrame:
    """Compute expected profit per category for each cap on plan length, from 1 to ``longest``.

    The two profit columns model the extremes: buyers of longer plans either all leave or all accept the cap.
    """
    exceeds_cap = col("installments") > col("cap")
    return (
        roll_up(_filter_scorable_sales(sales), "category", "installments")
        .withColumn("cap", explode(sequence(lit(1), lit(longest))))
        .withColumn(
            "profit", from_cents() * terms.expected_margin(least("installments", "cap"))
        )
        .groupBy("category", "cap")
        .agg(
            _sum_or_zero(when(exceeds_cap, col("priced"))).alias("affected"),
            _sum_or_zero(when(~exceeds_cap, col("profit"))).alias("profit_if_lost"),
            _sum_or_zero(col("profit")).alias("profit_if_shortened"),
        )
    )


def merchant_exposure(
    purchases: DataFrame, terms: CreditTerms = STANDARD_TERMS
) -> DataFrame:
    """Estimate the margin lost to defaults for each merchant that offers installment plans.

    Takes raw purchases because refunds and zero-amount sales must be filtered out before aggregation.
    """
    paid_purchases = purchases.filter(
        col("merchant_id").isNotNull() & (col("purchase_amount") > 0)
    )
    margin = terms.expected_margin()
    return (
        aggregate_sales(
            paid_purchases.filter(has_usable_installments()),
            "merchant_id",
            "installments",
        )
        .groupBy("merchant_id")
        .agg(
            F.sum(when(is_installment_plan(), col("transactions"))).alias("plans"),
            from_cents(F.sum(when(is_installment_plan(), col("cents")))).alias(
                "financed"
            ),
            from_cents(F.sum("cents")).alias("revenue"),
            F.sum(from_cents() * margin).alias("expected_profit"),
            F.sum(from_cents() * (terms.gross_margin - margin)).alias("expected_loss"),
        )
        .filter(col("plans") > 0)
        .withColumn("effective_margin", try_divide("expected_profit", "revenue"))
    )


def _profit_by_installments(sales: DataFrame, terms: CreditTerms) -> DataFrame:
    sales_by_installments = roll_up(
        sales.filter(has_usable_installments()), "installments"
    )
    return sales_by_installments.withColumn(
        "profit_cents", col("cents") * _decimal_margin(terms)
    )


def _decimal_margin(terms: CreditTerms) -> Column:
    """Cast the margin to decimal so that floating-point error does not affect half-cent rounding."""
    return terms.expected_margin().cast("decimal(16,15)")


def _filter_scorable_sales(sales: DataFrame) -> DataFrame:
    return sales.filter(has_usable_installments() & (col("priced") > 0))


def _sum_or_zero(values: Column) -> Column:
    return coalesce(F.sum(values), lit(0))
