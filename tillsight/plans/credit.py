"""Installment model queries that supplement the two published installment reports."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import cash_flow, installments
from tillsight.operators.sales import aggregate_sales
from tillsight.plans.folders import purchases


def installment_expected_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each purchase with its default probability and expected profit."""
    return installments.score_expected_profit(purchases(spark, data_dir))


def installment_terms_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected profit across five default rates and three gross margins."""
    return installments.terms_sensitivity(
        aggregate_sales(purchases(spark, data_dir), "installments")
    )


def installment_cap_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected profit per category under each cap on the number of installments."""
    return installments.cap_comparison(
        aggregate_sales(purchases(spark, data_dir), "category", "installments")
    )


def merchant_installment_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's expected loss on installment plans."""
    return installments.merchant_exposure(purchases(spark, data_dir))


def installment_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount due, expected collections and outstanding balance per merchant and month."""
    return cash_flow.installment_cash_flow(purchases(spark, data_dir))
