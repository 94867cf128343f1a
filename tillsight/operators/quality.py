"""Row-level data quality checks on purchases, and audits of the assumptions behind the reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    dense_rank,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
    split,
    when,
)

from tillsight.functions.codes import GRADES, grade_rank, is_known_location
from tillsight.functions.columns import all_not_null
from tillsight.functions.credit import MAX_INSTALLMENTS
from tillsight.functions.dates import parse_purchase_time
from tillsight.functions.money import from_cents, to_cents
from tillsight.operators.merchants import merchant_ids
from tillsight.operators.relational.lookup import lookup_join
from tillsight.operators.relational.ranking import most_frequent
from tillsight.operators.sales import (
    aggregate_dated_sales,
    merchant_sales,
    aggregate_sales,
)
from tillsight.sources.schemas import MERCHANTS, PURCHASES
from tillsight.sources.scratch import materialize


def with_issues(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add ``issues``: the comma-separated names of the checks that a purchase fails, empty if none."""
    known_ids = merchant_ids(merchants).withColumn("_listed", lit(True))
    failures = [
        when(condition, name) for name, condition in _failure_conditions().items()
    ]
    return lookup_join(purchases, known_ids, ["merchant_id"]).select(
        *purchases.columns, concat_ws(",", *failures).alias("issues")
    )


def issue_counts(checked_purchases: DataFrame) -> DataFrame:
    """Count ``failures`` per ``check``, including checks with no failures."""
    check_names = list(_failure_conditions())
    issues = checked_purchases.select(split("issues", ",").alias("issues"))
    counts = issues.agg(
        *[count_if(array_contains("issues", name)).alias(name) for name in check_names]
    )
    return counts.unpivot([], check_names, "check", "failures")


def conflicting_merchant_records(merchants: DataFrame) -> DataFrame:
    """For each duplicate id, report which columns conflict and whether records tie for the best grade."""
    attribute_columns = MERCHANTS.names[1:]

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)

    records_per_rank = [
        F.sum(when(col("rank") == rank, 1)) for rank in range(1, len(GRADES) + 1)
    ]
    # Most ids are unique, so filter those out by id alone before comparing full records.
    duplicate_ids = materialize(
        merchants.groupBy("merchant_id").count().filter(col("count") > 1),
        "repeated-ids",
    )
    return (
        lookup_join(merchants.select(*MERCHANTS.names), duplicate_ids, ["merchant_id"])
        .filter(all_not_null("count"))
        .groupBy(*MERCHANTS.names)
        .agg(count("*").alias("copies"))
        .withColumn("rank", grade_rank())
        .groupBy("merchant_id")
        .agg(
            F.sum("copies").alias("records"),
            count("*").alias("distinct_records"),
            concat_ws(
                ",", *[when(has_conflict(name), name) for name in attribute_columns]
            ).alias("differing_columns"),
            (coalesce(*records_per_rank) > 1).alias("grade_tie"),
        )
    )


def shared_merchant_names(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """Find names under which reports merge multiple active merchant ids, with the affected sales totals."""
    return (
        merchant_sales(purchases.filter(all_not_null("merchant_id")), merchants)
        .groupBy("merchant")
        .agg(
            count("*").alias("merchant_ids"),
            F.sum("transactions").alias("transactions"),
            from_cents(F.sum("cents")).alias("total_amount"),
            most_frequent("merchant_id").alias("top_merchant_id"),
            F.max("transactions").alias("top_transactions"),
        )
        .filter(col("merchant_ids") > 1)
    )


def midnight_default_audit(purchases: DataFrame) -> DataFrame:
    """Rank hour 0 within each category, with and without purchases timestamped exactly at midnight.

    Point-of-sale terminals default to midnight when the time is missing, which can create a false peak hour.
    """
    is_midnight = col("purchase_time") == col("purchase_day").cast("timestamp_ntz")
    hourly_sales = (
        aggregate_dated_sales(
            purchases, "category", "hour", is_midnight.alias("on_the_dot")
        )
        .groupBy("category", "hour")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.sum(when(col("on_the_dot"), col("transactions")).otherwise(0)).alias(
                "at_midnight"
            ),
            F.sum("cents").alias("cents_with"),
            F.sum(when(~col("on_the_dot"), col("cents"))).alias("cents_without"),
        )
    )

    def rank_hour_zero(total_column: str) -> Column:
        rank = dense_rank().over(
            Window.partitionBy("category").orderBy(desc_nulls_last(total_column))
        )
        return when((col("hour") == 0) & col(total_column).isNotNull(), rank)

    return (
        hourly_sales.withColumns(
            {
                "with": rank_hour_zero("cents_with"),
                "without": rank_hour_zero("cents_without"),
            }
        )
        .groupBy("category")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.sum("at_midnight").alias("at_midnight"),
            (F.sum("at_midnight") / F.sum("transactions")).alias("midnight_share"),
            F.max("with").alias("rank_with"),
            F.max("without").alias("rank_without"),
        )
    )


def city_state_conflicts(purchases: DataFrame) -> DataFrame:
    """Find purchase cities that map to multiple states, which distorts state-level reports."""
    purchases_with_location = purchases.filter(
        is_known_location("city_id") & is_known_location("state_id")
    )
    return (
        aggregate_sales(purchases_with_location, "city_id", "state_id")
        .groupBy("city_id")
        .agg(
            count("*").alias("states"),
            most_frequent("state_id").alias("usual_state"),
            F.sum("transactions").alias("transactions"),
            (F.sum("transactions") - F.max("transactions")).alias("in_other_states"),
        )
        .filter(col("states") > 1)
    )


def repeated_purchases(purchases: DataFrame) -> DataFrame:
    """Summarize exact duplicate purchases and the revenue they add for each merchant id.

    Reports count these rows as separate purchases. This measures the impact if they are true duplicates.
    """
    duplicate_count = col("count") - 1
    return (
        purchases.groupBy(*PURCHASES.names)
        .count()
        .filter(duplicate_count > 0)
        .groupBy("merchant_id")
        .agg(
            count("*").alias("repeated_purchases"),
            F.sum(duplicate_count).alias("surplus_rows"),
            from_cents(F.sum(duplicate_count * to_cents())).alias("surplus_amount"),
            F.max("count").alias("most_copies"),
        )
    )


def _failure_conditions() -> dict[str, Column]:
    """Map each check name to the condition under which a purchase fails it."""
    amount = col("purchase_amount")
    return {
        "missing_merchant": isnull("merchant_id"),
        "unknown_merchant": isnotnull("merchant_id") & isnull("_listed"),
        "bad_date": parse_purchase_time().isNull(),
        "missing_amount": amount.isNull(),
        "negative_amount": amount < 0,
        "zero_amount": amount == 0,
        "missing_category": isnull("category"),
        "bad_installments": isnull("installments")
        | ~col("installments").between(0, MAX_INSTALLMENTS),
    }
