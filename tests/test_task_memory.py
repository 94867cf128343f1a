"""Test that per-task memory stays bounded as purchase volume grows."""

import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import (
    add_months,
    col,
    floor,
    input_file_name,
    lit,
    regexp_extract,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.made_up import create_input_df, make_rows
from tests.observing import SMALL_PARTITIONS_CONF, get_executed_plan
from tillsight.jobs import report_catalog as catalog
from tillsight.jobs import reporting
from tillsight.jobs.loading import store_purchases_by_month
from tillsight.operators.trends import revenue_subtotals
from tillsight.plans import audits, incremental, preparation
from tillsight.settings import settings
from tillsight.sizing import get_shuffle_partitions, partition_size_settings
from tillsight.sources.schemas import PURCHASES
from tillsight.sources.scratch import MAX_OPEN_FILES, working_table


def sorts_purchases(plan: str) -> bool:
    """Return whether the plan has a Sort above the purchases scan, assumed to be its first FileScan."""
    return bool(re.search(r"\bSort ", plan.split("FileScan")[0]))


@pytest.fixture
def partitioned_writes(without_broadcasts, monkeypatch):
    """Capture each partitioned write's DataFrame plan and the plan of an insert into its output in the same session."""
    original_parquet = DataFrameWriter.parquet
    plans = []

    def write_and_capture_plans(writer, path, **options):
        original_parquet(writer, path, **options)
        if options.get("partitionBy"):
            session = writer._df.sparkSession
            session.sql(
                f"CREATE TEMP VIEW written USING parquet OPTIONS (path '{path}')"
            )
            write_plan = (
                session.sql("EXPLAIN INSERT INTO written SELECT * FROM written")
                .first()
                .plan
            )
            session.catalog.dropTempView("written")
            assert "WriteFiles" in write_plan
            plans.append((get_executed_plan(writer._df), write_plan))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_capture_plans)
    return plans


def test_validation_does_not_sort_purchases_for_join_or_write(
    spark, odd_data, partitioned_writes
):
    audits.validate_purchases(spark, odd_data)
    ((join_plan, write_plan),) = partitioned_writes
    assert not sorts_purchases(join_plan)
    assert not sorts_purchases(write_plan)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_enrichment_does_not_sort_purchases(spark, odd_data, without_broadcasts):
    assert not sorts_purchases(
        get_executed_plan(preparation.enriched_transactions(spark, odd_data))
    )


def test_merchant_join_does_not_sort_purchases(spark, odd_data, without_broadcasts):
    assert not sorts_purchases(
        get_executed_plan(preparation.join_merchants(spark, odd_data))
    )


def test_merchant_name_fallback_does_not_sort_purchases(
    spark, odd_data, without_broadcasts
):
    assert not sorts_purchases(
        get_executed_plan(preparation.merchant_name_fallback(spark, odd_data))
    )


def test_enrichment_from_csv_does_not_sort_purchases(
    spark, odd_data, without_broadcasts
):
    assert not sorts_purchases(
        get_executed_plan(preparation.enrich_from_merchant_csv(spark, odd_data))
    )


def test_subtotal_partition_count_scales_with_input_size(spark):
    def get_partition_count(num_rows: int) -> int:
        columns = [
            col("id").try_cast(field.dataType).alias(field.name) for field in PURCHASES
        ]
        plan = get_executed_plan(
            revenue_subtotals(spark.range(num_rows).select(*columns))
        )
        return int(re.search(r"hashpartitioning\(merchant_id#\d+, (\d+)\)", plan)[1])

    assert get_partition_count(6 * 2**28) == 6 * get_partition_count(2**28)


def test_write_partitioned_by_month_does_not_sort_purchases(
    spark, odd_data, partitioned_writes
):
    preparation.load_purchases_by_month(spark, odd_data)
    ((_, write_plan),) = partitioned_writes
    assert not sorts_purchases(write_plan)


def test_task_can_write_more_months_than_max_open_files(spark, tmp_path):
    dates = [(f"{1950 + year}-03-01",) for year in range(MAX_OPEN_FILES + 5)]
    purchases = create_input_df(
        spark, "purchases", make_rows("purchase_date", *dates * 3)
    ).coalesce(1)
    stored_df = store_purchases_by_month(purchases, str(tmp_path))
    assert dict(stored_df.groupBy("month_sort").count().collect()) == {
        date[:7]: 3 for (date,) in dates
    }


def make_skewed_purchases(spark):
    """Generate five years of unsorted purchases, half of them in the first month."""
    month_offset = (
        when(col("id") % 2 == 0, 0).otherwise(floor(col("id") / 2) % 60).cast("int")
    )
    date = add_months(lit("2019-01-15"), month_offset).cast("string")
    return spark.range(0, 60_000, numPartitions=16).select(
        date.alias("purchase_date"), xxhash64("id").alias("till")
    )


def count_by_task_and_month(stored_df) -> list[tuple[str, str, int]]:
    task = regexp_extract(input_file_name(), r"/part-(\d+)", 1)
    return (
        stored_df.withColumn("task", task)
        .groupBy("task", "month_sort")
        .count()
        .collect()
    )


def test_writing_long_history_keeps_tasks_below_max_open_files(spark, tmp_path):
    with settings(spark, SMALL_PARTITIONS_CONF):
        row_counts = count_by_task_and_month(
            store_purchases_by_month(make_skewed_purchases(spark), str(tmp_path))
        )
    assert max(Counter(task for task, _, _ in row_counts).values()) < MAX_OPEN_FILES
    assert len({month for _, month, _ in row_counts}) == 60
    assert sum(count for _, _, count in row_counts) == 60_000


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_skewed_month_is_written_by_multiple_tasks(spark, tmp_path, adaptive):
    purchases = make_skewed_purchases(spark).filter("purchase_date < '2019-04'")
    with settings(
        spark, {**SMALL_PARTITIONS_CONF, "spark.sql.adaptive.enabled": adaptive}
    ):
        row_counts = count_by_task_and_month(
            store_purchases_by_month(purchases, str(tmp_path))
        )
    skewed_month_counts = [
        count for _, month, count in row_counts if month == "2019-01"
    ]
    assert sum(skewed_month_counts) == 30_500
    assert max(skewed_month_counts) < sum(skewed_month_counts) / 4


def test_as_of_join_does_not_sort_purchases(spark, odd_data, without_broadcasts):
    assert not sorts_purchases(
        get_executed_plan(incremental.enrich_as_of_purchase_time(spark, odd_data))
    )


def test_report_merchant_aggregate_count_does_not_exceed_purchase_count(
    spark, tmp_path, monkeypatch
):
    counts = []

    def capture_row_count(aggregates, *args, **kwargs):
        counts.append(aggregates.filter("merchant_id IS NOT NULL").count())
        return working_table(aggregates, *args, **kwargs)

    monkeypatch.setattr(reporting, "working_table", capture_row_count)
    purchases = create_input_df(
        spark, "purchases", [{"merchant_id": f"m{i}"} for i in range(50)]
    )
    reporting.publish_reports(
        catalog.ALL_REPORTS,
        purchases,
        create_input_df(spark, "merchants", []),
        str(tmp_path),
    )
    assert counts == [50]


def test_report_partition_counts_scale_with_input_size(spark, tmp_path, monkeypatch):
    def get_partition_counts(num_rows: int) -> list[int]:
        path = str(tmp_path / f"purchases-{num_rows}")
        counts = []
        columns = [
            col("id").try_cast(field.dataType).alias(field.name) for field in PURCHASES
        ]
        spark.range(num_rows).coalesce(1).select(*columns).write.option(
            "parquet.block.size", 8192
        ).parquet(path)
        purchases = spark.read.parquet(path)

        def capture_partition_counts(aggregates, *args, **kwargs):
            counts.extend(df.rdd.getNumPartitions() for df in (purchases, aggregates))
            return working_table(aggregates, *args, **kwargs)

        monkeypatch.setattr(reporting, "working_table", capture_partition_counts)
        reporting.publish_reports(
            [catalog.POPULAR_MERCHANTS],
            purchases,
            create_input_df(spark, "merchants", []),
            str(tmp_path),
        )
        return counts

    monkeypatch.setattr(reporting, "REPORT_TASK_BYTES", 16_384)
    num_rows = 500 * max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    coalesce_by_size_conf = {
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with settings(spark, coalesce_by_size_conf):
        (scan_tasks, agg_tasks), (scan_tasks_3x, agg_tasks_3x) = get_partition_counts(
            num_rows
        ), get_partition_counts(3 * num_rows)
    assert scan_tasks_3x > 2 * scan_tasks
    assert agg_tasks_3x > 2 * agg_tasks


def test_partition_size_settings_preserve_stricter_session_limits(spark):
    session_conf = {
        "spark.sql.files.maxPartitionBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.shuffle.partitions": "20000",
    }
    with settings(spark, session_conf):
        assert partition_size_settings(spark.range(10), 4096) == dict(
            zip(session_conf, ["1024", "2048", "20000"])
        )


def test_session_partition_settings_are_restored_when_report_fails(spark, tmp_path):
    def fail(sales):
        raise RuntimeError("no report today")

    purchases = create_input_df(spark, "purchases", [])
    merchants = create_input_df(spark, "merchants", [])
    original_conf = {
        key: spark.conf.get(key) for key in partition_size_settings(purchases, 1)
    }
    with pytest.raises(RuntimeError, match="no report today"):
        reporting.publish_reports(
            [replace(catalog.HOURS, build=fail)], purchases, merchants, str(tmp_path)
        )
    assert {key: spark.conf.get(key) for key in original_conf} == original_conf


def test_ordered_reports_compute_row_numbers_once_and_sort_in_small_partitions(
    spark, monkeypatch, capsys
):
    cores = spark.sparkContext.defaultParallelism
    ids = [None, "", *(f"m{i:06}" for i in range(200 * cores))]
    purchases = create_input_df(
        spark, "purchases", [{"merchant_id": merchant} for merchant in ids[::-1] * 2]
    )
    monkeypatch.setattr(reporting, "SORT_TASK_BYTES", 1024)
    ordered = reporting.ordered_reports(
        purchases, create_input_df(spark, "merchants", [])
    )
    popular_merchants = ordered[catalog.POPULAR_MERCHANTS.name]
    assert "Window" not in get_executed_plan(popular_merchants)
    assert get_executed_plan(popular_merchants).count("Exchange") == 1
    assert popular_merchants.collect() == [
        (merchant, None, 2, position) for position, merchant in enumerate(ids, 1)
    ]

    rows = (
        reporting.union_reports(ordered)
        .select("report", "position", spark_partition_id())
        .collect()
    )
    assert rows == sorted(rows)
    assert max(Counter(partition_id for _, _, partition_id in rows).values()) < len(
        rows
    ) / (2 * cores)

    reporting.show_reports(ordered)
    preview = (
        capsys.readouterr()
        .out.split(catalog.POPULAR_MERCHANTS.name)[1]
        .split(catalog.MERCHANT_CITIES.name)[0]
    )
    assert re.findall(r"m\d{6}", preview) == ids[2:20]
    assert "only showing top 20 rows" in preview
