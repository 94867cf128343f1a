"""Data profiling job that computes all profiles for a batch of raw data in one run."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from tillsight.concurrency import run_together
from tillsight.operators import profiling, purchase_profiles
from tillsight.operators.purchase_profiles import SALES_GRAIN, SELLERS_GRAIN
from tillsight.operators.sales import aggregate_sales_at_grains
from tillsight.sources.scratch import Workspace, write_table


def publish_profiles(
    purchases: DataFrame, merchants: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Write each profile of the raw inputs as a Parquet table, and return the tables keyed by name.

    Each input is scanned twice: once for table-level statistics and once for grouped aggregates.
    """
    spark = purchases.sparkSession
    aggregates = aggregate_sales_at_grains(purchases, [SALES_GRAIN, SELLERS_GRAIN])
    with Workspace(spark) as workspace:
        jobs = [
            lambda: workspace.keep(aggregates, "tallies", partition_by=("grain",)),
            lambda: workspace.keep(
                purchase_profiles.purchase_totals(purchases), "purchase-totals"
            ),
            lambda: workspace.keep(
                purchase_profiles.merchant_totals(merchants), "merchant-totals"
            ),
            lambda: workspace.keep(
                merchants.select("merchant_id").distinct(), "merchant-ids"
            ),
            lambda: write_table(
                profiling.sample_rows(purchases), output_dir, "purchase_sample"
            ),
            lambda: write_table(
                profiling.sample_rows(merchants), output_dir, "merchant_sample"
            ),
        ]
        *summaries, purchase_sample, merchant_sample = run_together(
            spark, lambda job: job(), jobs
        )
        builders = _profile_builders(*summaries)

        def publish(name: str) -> tuple[str, DataFrame]:
            return name, write_table(builders[name](), output_dir, name)

        published = dict(run_together(spark, publish, list(builders)))
    return {
        **published,
        "purchase_sample": purchase_sample,
        "merchant_sample": merchant_sample,
    }


def _profile_builders(
    aggregates: DataFrame,
    purchase_totals: DataFrame,
    merchant_totals: DataFrame,
    merchant_ids: DataFrame,
) -> dict[str, Callable[[], DataFrame]]:
    sales, sellers = (aggregates.filter(col("grain") == grain) for grain in range(2))
    totals = {"purchases": purchase_totals, "merchants": merchant_totals}
    return {
        "checklist": lambda: purchase_profiles.data_quality_summary(
            purchase_totals, merchant_totals, merchant_ids, sales, sellers
        ),
        "cardinalities": lambda: purchase_profiles.key_cardinalities(
            merchant_ids, sales, sellers
        ),
        "columns": lambda: profiling.union_table_profiles(
            {name: df.select(inline("columns")) for name, df in totals.items()}
        ),
        "amounts": lambda: purchase_totals.select("amounts.*"),
        "states": lambda: purchase_profiles.state_profile(sellers),
        "categories": lambda: purchase_profiles.category_frequency(sales),
        "hours": lambda: purchase_profiles.hour_histogram(sales),
        "months": lambda: purchase_profiles.monthly_trend(sales),
        "installments": lambda: purchase_profiles.installment_distribution(sales),
        "installment_flags": lambda: purchase_profiles.installment_flag_comparison(
            sales
        ),
        "cities": lambda: purchase_profiles.top_purchase_cities(sales),
        "city_categories": lambda: purchase_profiles.top_city_category_pairs(sales),
    }
