"""Checks of a merchant CSV export: purchase join coverage, malformed lines and reconciliation with the master.

The ``records`` and ``malformed`` arguments are the parsed and rejected data lines from ``csv_export``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from tillsight.functions.codes import name_or_id
from tillsight.functions.columns import all_not_null
from tillsight.functions.csv_text import first_field_candidates
from tillsight.operators.csv_export import line_counts
from tillsight.operators.enrichment import (
    EnrichmentResult,
    fill_category,
    fill_merchant_name,
    with_calendar,
)
from tillsight.operators.merchants import (
    dedup_merchants,
    merchant_dimension,
    record_priority_order,
)
from tillsight.operators.relational.combining import combine_single_row_frames
from tillsight.operators.relational.lookup import lookup_join
from tillsight.operators.relational.ranking import top_n_per_group
from tillsight.sources.schemas import MERCHANTS

ORIGIN = ("file_name", "line_no")


def enrich_from_export(
    purchases: DataFrame, records: DataFrame, malformed: DataFrame
) -> EnrichmentResult:
    """Enrich every purchase, and add its merchant's ``file_name`` and ``line_no`` and a ``match_status``.

    The status is ``matched``, ``no_id``, ``quarantined`` (only a malformed line starts with the id) or ``unlisted``.
    """
    deduplicated = top_n_per_group(
        records, ["merchant_id"], [*record_priority_order(), *map(asc, ORIGIN)]
    )
    dimension = merchant_dimension(
        deduplicated.filter(all_not_null("merchant_id")), *ORIGIN
    )
    rejected_ids = malformed.select(
        explode(first_field_candidates("line_text")).alias("merchant_id")
    ).distinct()
    # Combine parsed and rejected ids into one lookup table so that the purchases are joined only once.
    lookup = dimension.join(rejected_ids, "merchant_id", "full").withColumn(
        "match_status",
        when(all_not_null("line_no"), "matched").otherwise("quarantined"),
    )
    joined = lookup_join(
        purchases.transform(with_calendar).transform(fill_category),
        lookup,
        ["merchant_id"],
    )
    status = coalesce(
        "match_status", when(all_not_null("merchant_id"), "unlisted").otherwise("no_id")
    )
    return EnrichmentResult(
        fill_merchant_name(joined).withColumn("match_status", status), deduplicated
    )


def export_profile(
    lines: DataFrame, records: DataFrame, purchase_counts: DataFrame
) -> DataFrame:
    """Profile lines, values, keys and join coverage per file, with export totals under a null ``file_name``.

    ``purchase_counts`` holds the ``transactions`` per ``merchant_id`` in the purchases. A null id is counted
    like any other key, but matches no purchase.
    """
    key = struct("merchant_id").alias("key")
    transactions_by_key = purchase_counts.select(key, "transactions")

    def coverage_metrics(is_listed: Column) -> list[Column]:
        return [
            count_if(is_listed).alias("distinct_keys"),
            count_if(is_listed & isnull("transactions")).alias("idle_ids"),
            F.sum(
                when(is_listed & all_not_null("key.merchant_id"), col("transactions"))
            ).alias("matched_purchases"),
        ]

    counts = line_counts(lines)
    file_keys = lookup_join(
        records.select("file_name", key).distinct(), transactions_by_key, ["key"]
    )
    file_stats = counts.join(
        file_keys.groupBy("file_name").agg(*coverage_metrics(lit(True))),
        "file_name",
        "left",
    )

    all_keys = (
        records.select(key, lit(True).alias("listed"))
        .distinct()
        .join(transactions_by_key, "key", "full")
    )
    totals = combine_single_row_frames(
        counts.agg(*[F.sum(name).alias(name) for name in counts.columns[1:]]),
        all_keys.agg(
            *coverage_metrics(all_not_null("listed")),
            count_if(isnull("listed")).alias("orphan_ids")
        ),
    )
    return (
        file_stats.unionByName(totals, allowMissingColumns=True)
        .fillna(0, file_stats.columns[1:])
        .withColumn("duplicates", col("records") - col("distinct_keys"))
        .select(
            *counts.columns,
            "distinct_keys",
            "duplicates",
            "idle_ids",
            "orphan_ids",
            "matched_purchases"
        )
    )


def reconcile(
    master: DataFrame, records: DataFrame, purchase_counts: DataFrame
) -> DataFrame:
    """Return each id's ``status`` against the master; ``moves_reports`` is true if the export would change reports."""

    def dedup_as_struct(merchants: DataFrame, alias: str) -> DataFrame:
        deduplicated = dedup_merchants(
            merchants.select(*MERCHANTS.names).filter(all_not_null("merchant_id"))
        )
        return deduplicated.select("merchant_id", struct("*").alias(alias))

    def differs(name: str) -> Column:
        return ~col("old")[name].eqNullSafe(col("new")[name])

    differing_columns = concat_ws(
        ",", *[when(differs(name), name) for name in MERCHANTS.names]
    )
    status = (
        when(isnull("new"), "master_only")
        .when(isnull("old"), "export_only")
        .when(col("differing_columns") == "", "same")
        .otherwise("changed")
    )
    report_fields_changed = differs("city_id") | (
        name_or_id("old.merchant_name") != name_or_id("new.merchant_name")
    )
    return (
        dedup_as_struct(master, "old")
        .join(dedup_as_struct(records, "new"), "merchant_id", "full")
        .join(purchase_counts, "merchant_id", "left")
        .withColumn(
            "differing_columns", when(all_not_null("old", "new"), differing_columns)
        )
        .select(
            "merchant_id",
            status.alias("status"),
            "differing_columns",
            coalesce("transactions", lit(0)).alias("transactions"),
            (all_not_null("transactions", "new") & report_fields_changed).alias(
                "moves_reports"
            ),
        )
    )
