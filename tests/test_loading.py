"""Tests for the outputs written by the loading and profiling jobs."""

from pyspark.sql.functions import lit

from tests import worked_example
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import HEADER, create_input_df, make_rows
from tillsight.jobs import loading
from tillsight.jobs.profiling import publish_profiles
from tillsight.jobs.report_catalog import TOP_MERCHANTS
from tillsight.jobs.reporting import compute_report
from tillsight.operators.csv_export import unexpected_headers
from tillsight.plans import folders
from tillsight.plans.sql import duckdb_sql
from tillsight.settings import settings


def test_purchases_are_partitioned_by_month_and_keep_extra_columns(spark, tmp_path):
    purchases = create_input_df(
        spark, "purchases", worked_example.PURCHASES
    ).withColumn("till", lit(4))
    stored_df = loading.store_purchases_by_month(purchases, str(tmp_path))
    months = sorted(
        path.name.removeprefix("month_sort=")
        for path in tmp_path.glob("*/month_sort=*")
    )
    assert months == ["2017-01", "2017-02", "2018-01", "__HIVE_DEFAULT_PARTITION__"]
    assert_same_rows(
        stored_df.groupBy("month_sort", "till").count(),
        [("2017-01", 4, 5), ("2017-02", 4, 2), ("2018-01", 4, 1), (None, 4, 1)],
    )


def test_report_can_be_computed_from_single_month_partition(spark, odd_data, tmp_path):
    stored_df = loading.store_purchases_by_month(
        folders.purchases(spark, odd_data), str(tmp_path)
    )
    march = compute_report(
        TOP_MERCHANTS,
        stored_df.filter("month_sort = '2023-03'"),
        folders.merchants(spark, odd_data),
    )
    sql = f"{duckdb_sql('top_merchants_by_month_city')} WHERE month = 'Mar 2023'"
    assert_matches_sql(march.drop("month_start"), sql, odd_data)


def test_rerun_overwrites_all_partitions_even_in_dynamic_overwrite_mode(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("not ours")
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for rows in (worked_example.PURCHASES, worked_example.PURCHASES[:1]):
            stored_df = loading.store_purchases_by_month(
                create_input_df(spark, "purchases", rows), str(tmp_path)
            )
    assert stored_df.count() == 1
    assert (tmp_path / "notes.txt").exists()


def test_every_csv_line_is_loaded_quarantined_or_a_header(spark, odd_data, tmp_path):
    lines = folders.table(spark, odd_data, "merchant_csv_lines")
    result = loading.load_merchant_export(lines, str(tmp_path))
    subsets = [
        result.records,
        spark.read.parquet(str(tmp_path / "quarantine")),
        lines.filter("line_no = 1"),
    ]
    line_keys = [
        row for df in subsets for row in df.select("file_name", "line_no").collect()
    ]
    assert_same_rows(line_keys, lines.select("file_name", "line_no"))
    assert result.quarantine.count() == 10
    assert_same_rows(
        result.unexpected_headers.select("file_name"), [("a.csv",), ("c.csv",)]
    )


def test_header_check_reports_missing_header_and_accepts_quoted_header(spark):
    quoted = ",".join(f'"{name}"' for name in HEADER.split(","))
    rows = make_rows(
        "file_name line_no line_text",
        ("quoted", 1, quoted),
        ("null", 1, None),
        ("headless", 2, HEADER),
    )
    result = unexpected_headers(create_input_df(spark, "merchant_csv_lines", rows))
    assert_same_rows(result, [("null", None), ("headless", None)])


def test_validation_splits_purchases_and_counts_failures_per_check(spark, tmp_path):
    purchases = create_input_df(spark, "purchases", worked_example.PURCHASES)
    merchants = create_input_df(spark, "merchants", worked_example.MERCHANTS)
    validation = loading.validate_purchases(purchases, merchants, str(tmp_path))
    assert_same_rows(
        validation.passed.union(validation.quarantined.drop("issues")), purchases
    )
    assert (
        spark.read.parquet(str(tmp_path / "purchases" / "status=passed")).count() == 3
    )
    assert dict(validation.issue_counts.collect()) == {
        "missing_merchant": 1,
        "unknown_merchant": 1,
        "bad_date": 1,
        "missing_amount": 1,
        "negative_amount": 1,
        "zero_amount": 1,
        "missing_category": 1,
        "bad_installments": 3,
    }


def test_profiling_job_output_matches_standalone_queries(spark, odd_data, tmp_path):
    purchases = folders.purchases(spark, odd_data)
    merchants = folders.merchants(spark, odd_data)
    profiles = publish_profiles(purchases, merchants, str(tmp_path))
    queries = {
        "columns": "profile_columns",
        "cardinalities": "profile_cardinality",
        "categories": "category_frequency",
        "hours": "hour_histogram",
        "months": "monthly_trend",
        "amounts": "amount_summary_stats",
        "installments": "installment_distribution",
        "installment_flags": "installment_flag_comparison",
        "cities": "top_purchase_cities",
        "city_categories": "top_city_category_pairs",
        "states": "state_profile",
    }
    for subdir, query in queries.items():
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / subdir)), duckdb_sql(query), odd_data
        )
    for sample_df, source_df in (
        (profiles["purchase_sample"], purchases),
        (profiles["merchant_sample"], merchants),
    ):
        assert sample_df.count() == 10
        assert sample_df.exceptAll(source_df).count() == 0
