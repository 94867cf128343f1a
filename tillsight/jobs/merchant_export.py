"""Jobs that run directly on a raw merchant CSV export.

Each accepts ``export`` as a path to CSV files with headers or as a DataFrame of their numbered lines. It first
writes tables of the typed records, malformed lines and files with unexpected headers to ``output_dir``.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillsight.jobs.loading import load_merchant_export
from tillsight.jobs.profiling import publish_profiles
from tillsight.operators import export_checks
from tillsight.operators.enrichment import EnrichmentResult
from tillsight.sources import schemas
from tillsight.sources.csv_lines import read_numbered_lines
from tillsight.sources.scratch import working_table, write_table


class ReconciliationResult(NamedTuple):
    """Output tables of reconciling an export with the merchant master. Field names match the output directories."""

    differences: DataFrame
    uncompared: DataFrame


def enrich_from_csv(
    purchases: DataFrame, export: DataFrame | str, output_dir: str
) -> EnrichmentResult:
    """Return all purchases enriched with merchant data and its source line, plus the deduplicated merchants."""
    purchases = schemas.conform_to_schema(purchases, schemas.PURCHASES, "purchases")
    load_result = load_merchant_export(
        _lines(purchases.sparkSession, export), output_dir
    )
    return export_checks.enrich_from_export(
        purchases, load_result.records, load_result.quarantine
    )


def profile_from_csv(
    purchases: DataFrame, export: DataFrame | str, output_dir: str
) -> dict[str, DataFrame]:
    """Write all profiles of the purchases and typed records, plus a ``files`` summary covering every input line."""
    purchases = schemas.conform_to_schema(purchases, schemas.PURCHASES, "purchases")
    lines = _lines(purchases.sparkSession, export)
    records = load_merchant_export(lines, output_dir).records
    profiles = publish_profiles(
        purchases, records.select(*schemas.MERCHANTS.names), output_dir
    )
    with working_table(
        _count_transactions_by_merchant(purchases), "sellers"
    ) as transaction_counts:
        file_profile = write_table(
            export_checks.export_profile(lines, records, transaction_counts),
            output_dir,
            "files",
        )
    return {**profiles, "files": file_profile}


def reconcile_with_master(
    purchases: DataFrame, master: DataFrame, export: DataFrame | str, output_dir: str
) -> ReconciliationResult:
    """Write per-merchant differences between the export and the master, and the count of malformed lines skipped."""
    load_result = load_merchant_export(
        _lines(purchases.sparkSession, export), output_dir
    )
    return ReconciliationResult(
        write_table(
            export_checks.reconcile(
                master, load_result.records, _count_transactions_by_merchant(purchases)
            ),
            output_dir,
            "differences",
        ),
        write_table(
            load_result.quarantine.agg(count("*").alias("malformed_lines")),
            output_dir,
            "uncompared",
        ),
    )


def _lines(spark: SparkSession, export: DataFrame | str) -> DataFrame:
    if isinstance(export, str):
        return read_numbered_lines(spark, export)
    return schemas.conform_to_schema(export, schemas.CSV_LINES, "the merchant export")


def _count_transactions_by_merchant(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("merchant_id").agg(count("*").alias("transactions"))
