"""Data quality audits: invalid purchases, conflicting merchant records and merchant entity resolution."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.jobs import loading, merchant_export
from tillsight.models import entities, unusual
from tillsight.operators import feed, identity, quality
from tillsight.plans.folders import merchants, resolve_output_path, purchases, table


def validate_purchases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and invalid purchases separately, and return the quarantined rows with their issues."""
    output_dir = resolve_output_path(spark, output_dir, "validation")
    return loading.validate_purchases(
        purchases(spark, data_dir), merchants(spark, data_dir), output_dir
    ).quarantined


def conflicting_merchant_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids in the merchant master table and how their records differ."""
    return quality.conflicting_merchant_records(merchants(spark, data_dir))


def reconcile_merchant_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report merchants added, removed or changed by the CSV export, and whose purchases reports would reattribute."""
    inputs = [
        table(spark, data_dir, name)
        for name in ("purchases", "merchants", "merchant_csv_lines")
    ]
    output_dir = resolve_output_path(spark, output_dir, "reconciliation")
    return merchant_export.reconcile_with_master(*inputs, output_dir).differences


def shared_merchant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by multiple merchant ids, which reports combine into one merchant."""
    return quality.shared_merchant_names(
        purchases(spark, data_dir), merchants(spark, data_dir)
    )


def midnight_default_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether timestamps that defaulted to midnight cause a false peak at hour 0."""
    return quality.midnight_default_audit(purchases(spark, data_dir))


def city_state_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities that are recorded under more than one state."""
    return quality.city_state_conflicts(purchases(spark, data_dir))


def repeated_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each merchant's sales volume comes from potential duplicate rows."""
    return quality.repeated_purchases(purchases(spark, data_dir))


def feed_settlement_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay in days until a purchase's last version arrives, to show when reports are final."""
    return feed.settlement_delays(table(spark, data_dir, "purchase_feed"))


def similar_merchant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of merchant names that are likely spelling variants of the same name."""
    return identity.similar_merchant_names(merchants(spark, data_dir))


def merchant_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster merchant ids that are connected by shared names."""
    return identity.merchant_identity_clusters(merchants(spark, data_dir))


def resolve_merchant_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each merchant id to a business entity, with the evidence for every merge."""
    return entities.resolve_merchant_entities(
        purchases(spark, data_dir), merchants(spark, data_dir)
    )


def top_businesses_by_month_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five sellers per month and city, grouped by resolved business entity instead of by name."""
    return entities.top_businesses_by_month_city(
        purchases(spark, data_dir), resolve_merchant_entities(spark, data_dir)
    )


def score_unusual_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all purchases by how far they deviate from their merchant's typical activity."""
    return unusual.score_unusual_purchases(
        purchases(spark, data_dir), merchants(spark, data_dir)
    )
