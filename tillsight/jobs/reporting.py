"""Jobs that publish one, several or all business reports as CSV directories."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, row_number

from tillsight.concurrency import run_together
from tillsight.functions.credit import STANDARD_TERMS, CreditTerms
from tillsight.jobs import report_catalog as catalog
from tillsight.jobs.report_catalog import Report
from tillsight.operators.advice import new_merchant_advice
from tillsight.operators.relational.combining import union_by_name
from tillsight.operators.relational.ordered import with_position
from tillsight.operators.sales import (
    build_merchant_lookup,
    aggregate_sales,
    aggregate_sales_at_grains,
    with_merchants,
)
from tillsight.settings import settings
from tillsight.sizing import partition_size_settings, estimate_num_partitions
from tillsight.sources.csv_files import read_report, write_report
from tillsight.sources.readers import read_merchants_csv, read_purchases
from tillsight.sources.scratch import Workspace, materialize, working_table

# Aggregating by merchant barely reduces the row count, and the hash table takes many times the input's on-disk size.
REPORT_TASK_BYTES = 16 * 2**20

# Target input size per task when sorting materialized reports for the caller.
SORT_TASK_BYTES = 4 * 2**20


def run_report_suite(
    spark: SparkSession,
    purchases_path: str,
    merchants_csv_path: str,
    output_dir: str,
    *,
    terms: CreditTerms = STANDARD_TERMS,
    multi_line: bool = False,
    quarantine_dir: str | None = None,
    single_files: bool = True,
) -> DataFrame:
    """Read both raw inputs and publish all twelve reports, overwriting each report's directory.

    Returns one row per report with its name, its ``row_count`` and the ``transactions`` it covers,
    which can be reconciled with the input. An interrupted run is safe to retry. Malformed merchant
    lines fail the run unless ``quarantine_dir`` is set.
    """
    purchases = read_purchases(spark, purchases_path)
    merchants = read_merchants_csv(
        spark, merchants_csv_path, multi_line=multi_line, quarantine_dir=quarantine_dir
    )
    reports = [report.under(terms) for report in catalog.ALL_REPORTS]
    published = publish_reports(
        reports, purchases, merchants, output_dir, single_files=single_files
    )

    def summarize_report(report: Report) -> DataFrame:
        transactions = (
            coalesce(F.sum(report.counted_in), lit(0))
            if report.counted_in
            else lit(None)
        )
        return published[report.name].agg(
            lit(report.name).alias("report"),
            count("*").alias("row_count"),
            transactions.cast("long").alias("transactions"),
        )

    return union_by_name(map(summarize_report, reports))


def publish_advice(
    purchases: DataFrame,
    merchants: DataFrame,
    output_dir: str,
    terms: CreditTerms = STANDARD_TERMS,
) -> DataFrame:
    """Publish the six supporting reports and return the recommendations for a new merchant."""
    reports = [report.under(terms) for report in catalog.ADVICE_REPORTS]
    with Workspace(purchases.sparkSession) as workspace:

        def publish(report: Report, df: DataFrame) -> DataFrame:
            write_report(df, report.layout, output_dir)
            return df

        published = _compute_with_shared_scan(
            reports, purchases, merchants, workspace.keep, publish
        )
        advice = new_merchant_advice(
            cities=published[catalog.CANDIDATE_CITIES.name],
            categories=published[catalog.CATEGORIES.name],
            months=published[catalog.MONTHS.name],
            hours=published[catalog.HOURS.name],
            plan_lengths=published[catalog.PLAN_LENGTHS.name],
            terms=terms,
        )
        return materialize(advice, "advice")


def compute_report(
    report: Report, purchases: DataFrame, merchants: DataFrame | None = None
) -> DataFrame:
    """Build a lazy DataFrame for one report from the raw inputs, reading only the required columns."""
    sales = aggregate_sales(purchases, *report.grain)
    if report.needs_merchants:
        if merchants is None:
            raise ValueError(f"{report.name} needs the merchant master")
        sales = with_merchants(sales, build_merchant_lookup(merchants))
    return report.build(sales)


def publish_report(
    report: Report, purchases: DataFrame, merchants: DataFrame | None, output_dir: str
) -> DataFrame:
    """Publish one report and return its rows in file order. The existing file is preserved if computation fails."""
    report_df = materialize(compute_report(report, purchases, merchants), report.name)
    write_report(report_df, report.layout, output_dir)
    return report.layout.in_order(report_df)


def publish_reports(
    reports: Sequence[Report],
    purchases: DataFrame,
    merchants: DataFrame,
    output_dir: str,
    *,
    single_files: bool = True,
) -> dict[str, DataFrame]:
    """Publish reports, read them back and return them keyed by name. Intermediate data is cleaned up."""
    with Workspace(purchases.sparkSession) as workspace:

        def publish(report: Report, df: DataFrame) -> DataFrame:
            write_report(df, report.layout, output_dir, single_file=single_files)
            return read_report(df.sparkSession, report.layout, output_dir, df.schema)

        return _compute_with_shared_scan(
            reports, purchases, merchants, workspace.keep, publish
        )


def ordered_reports(
    purchases: DataFrame, merchants: DataFrame, terms: CreditTerms = STANDARD_TERMS
) -> dict[str, DataFrame]:
    """Return all twelve reports keyed by name, each in file order with its own columns and a 1-based ``position``."""

    def add_row_numbers(report: Report, df: DataFrame) -> DataFrame:
        layout = report.layout
        if layout.lists_merchants:
            numbered = with_position(df, order=layout.sort_keys()).select(
                *layout.headers, "position"
            )
            # Materialize to avoid recomputing the row numbers once per preview and twice per sort.
            return _sort_with_scaled_partitions(
                materialize(numbered, "numbered"), "position"
            )
        position = row_number().over(Window.orderBy(layout.sort_keys())).cast("long")
        return (
            df.coalesce(1)
            .select(*layout.headers, position.alias("position"))
            .orderBy("position")
        )

    reports = [report.under(terms) for report in catalog.ALL_REPORTS]
    return _compute_with_shared_scan(
        reports, purchases, merchants, materialize, add_row_numbers
    )


def union_reports(report_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the output of `ordered_reports`, sorted by ``report`` and ``position``.

    Key columns go into the ``labels`` array and the remaining columns into ``figures``.
    """

    def to_common_schema(report: Report) -> DataFrame:
        columns = list(report.layout.headers)
        return report_dfs[report.name].select(
            lit(report.name).alias("report"),
            "position",
            array(
                *[col(name).cast("string") for name in columns[: report.key_columns]]
            ).alias("labels"),
            array(*columns[report.key_columns :])
            .cast("array<double>")
            .alias("figures"),
        )

    return _sort_with_scaled_partitions(
        union_by_name(map(to_common_schema, catalog.ALL_REPORTS)), "report", "position"
    )


def show_reports(report_dfs: Mapping[str, DataFrame]) -> None:
    """Print a preview of each report from `ordered_reports` with its display headers."""
    for report in catalog.ALL_REPORTS:
        print(report.name)
        headers = report.layout.headers
        # Include one extra row so that ``show`` indicates when the output is truncated.
        preview = report_dfs[report.name].filter(
            col("position") <= report.rows_shown + 1
        )
        preview.select(*headers).toDF(*headers.values()).show(
            report.rows_shown, truncate=False
        )


def _sort_with_scaled_partitions(stored: DataFrame, *order: str) -> DataFrame:
    """Sort materialized data with a partition count scaled to its size.

    The sort is lazy, so the partition count is set in the query plan.
    """
    return stored.repartitionByRange(
        estimate_num_partitions(stored, SORT_TASK_BYTES), *order
    ).orderBy(*order)


def _compute_with_shared_scan(
    reports: Sequence[Report],
    purchases: DataFrame,
    merchants: DataFrame,
    store: Callable[[DataFrame, str], DataFrame],
    finalize: Callable[[Report, DataFrame], DataFrame],
) -> dict[str, DataFrame]:
    """Compute reports from one scan of each input, ``store`` each once, and return the ``finalize`` results by name.

    Purchases are cleaned once and aggregated at no more than two grains. Only those aggregates are joined,
    and derived reports are computed from their source report instead of from the aggregates.

    The session's partition size is temporarily reduced. A cloned session would not work, because file
    splits are determined by the configuration of the session that opened the files.
    """
    base_reports = [report for report in reports if not report.derives_from(reports)]
    grain_by_report = {
        report.name: _shared_grain(report, base_reports) for report in base_reports
    }
    grains = sorted(set(grain_by_report.values()))
    aggregates = aggregate_sales_at_grains(purchases, grains)
    if any(report.needs_merchants for report in reports):
        aggregates = with_merchants(aggregates, build_merchant_lookup(merchants))

    def finalize_with_derived(report: Report, df: DataFrame) -> dict[str, DataFrame]:
        results = {report.name: finalize(report, df)}
        for derived in (other for other in reports if other.derives_from([report])):
            summarize = derived.derivation.summarise
            results |= finalize_with_derived(
                derived, store(summarize(df), derived.name) if summarize else df
            )
        return results

    partition_settings = settings(
        purchases.sparkSession, partition_size_settings(purchases, REPORT_TASK_BYTES)
    )
    with partition_settings, working_table(
        aggregates, "sales", partition_by=("grain",)
    ) as sales:

        def compute_report_group(report: Report) -> dict[str, DataFrame]:
            sales_at_grain = sales.filter(
                col("grain") == grains.index(grain_by_report[report.name])
            )
            return finalize_with_derived(
                report, store(report.build(sales_at_grain), report.name)
            )

        report_groups = run_together(
            purchases.sparkSession, compute_report_group, base_reports
        )
    return {name: df for group in report_groups for name, df in group.items()}


def _shared_grain(report: Report, reports: Sequence[Report]) -> tuple[str, ...]:
    """Return the report's shared grain: one for merchant-level reports, and a low-cardinality one for the rest.

    Most merchants have only a few purchases per task, so each additional merchant-level grain would make
    the task hold nearly one more aggregation buffer per input row.
    """
    compatible_reports = [
        other for other in reports if other.needs_merchants == report.needs_merchants
    ]
    return tuple(
        sorted({column for other in compatible_reports for column in other.grain})
    )
