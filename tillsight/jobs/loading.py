"""Ingestion jobs that load raw data into tables. Each can be rerun without double counting."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillsight.concurrency import run_together
from tillsight.functions.money import from_cents, to_cents
from tillsight.operators import csv_export, quality
from tillsight.operators.enrichment import with_calendar
from tillsight.operators.sketches import daily_merchant_sketches
from tillsight.sources.scratch import write_table


class MerchantLoadResult(NamedTuple):
    """Output tables of a CSV export load. Field names match the output directories."""

    records: DataFrame
    quarantine: DataFrame
    unexpected_headers: DataFrame


class ValidationResult(NamedTuple):
    """Output tables of purchase validation."""

    passed: DataFrame
    quarantined: DataFrame
    issue_counts: DataFrame


def store_purchases_by_month(purchases: DataFrame, output_dir: str) -> DataFrame:
    """Write all purchases with their parsed timestamp and calendar columns, partitioned by month.

    Undated purchases get their own partition. Adaptive query execution rebalances rows by month, splitting
    large months and coalescing small ones up to the advisory partition size. A task only sorts if it has more
    months than concurrent file writers, so that size bounds its memory regardless of the length of the history.
    """
    by_month = with_calendar(purchases).hint("rebalance", "month_sort")
    return write_table(
        by_month, output_dir, "purchases_by_month", partition_by=("month_sort",)
    )


def describe_months(stored_purchases: DataFrame) -> DataFrame:
    """Return the transaction count, date range and total amount for each month of a stored purchase table."""
    return stored_purchases.groupBy("month_sort", "month", "year", "month_num").agg(
        count("*").alias("transactions"),
        F.min("purchase_date").alias("first_purchase"),
        F.max("purchase_date").alias("last_purchase"),
        from_cents(F.sum(to_cents())).alias("total_amount"),
    )


def update_daily_sketches(purchases: DataFrame, output_dir: str) -> DataFrame:
    """Append daily merchant sketches for the purchases and return all stored sketches.

    Reprocessing the same purchases does not change any estimate, so an interrupted run is safe to retry.
    """
    path = f"{output_dir}/daily_merchant_sketches"
    sketches = daily_merchant_sketches(purchases)
    sketches.write.parquet(path, mode="append")
    return purchases.sparkSession.read.schema(sketches.schema).parquet(path)


def load_merchant_export(lines: DataFrame, output_dir: str) -> MerchantLoadResult:
    """Write tables of a CSV export's typed records, malformed lines and files with unexpected headers."""
    tables = MerchantLoadResult(
        csv_export.typed_records(lines),
        csv_export.malformed_lines(lines),
        csv_export.unexpected_headers(lines),
    )

    def write_output(name: str) -> DataFrame:
        return write_table(getattr(tables, name), output_dir, name)

    return MerchantLoadResult(
        *run_together(lines.sparkSession, write_output, MerchantLoadResult._fields)
    )


def validate_purchases(
    purchases: DataFrame, merchants: DataFrame, output_dir: str
) -> ValidationResult:
    """Split purchases into valid and quarantined rows in a single pass, and count the failures per check.

    The two outputs are the ``status=passed`` and ``status=quarantined`` partitions of the ``purchases`` table.
    """
    status = when(col("issues") == "", "passed").otherwise("quarantined")
    checked = quality.with_issues(purchases, merchants).withColumn("status", status)
    stored_purchases = write_table(
        checked, output_dir, "purchases", partition_by=("status",)
    )
    quarantined = stored_purchases.filter(col("status") == "quarantined").drop("status")
    return ValidationResult(
        passed=stored_purchases.filter(col("status") == "passed").drop(
            "status", "issues"
        ),
        quarantined=quarantined,
        issue_counts=write_table(
            quality.issue_counts(quarantined), output_dir, "issue_counts"
        ),
    )
