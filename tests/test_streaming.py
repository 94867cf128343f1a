"""Test that incrementally maintained tables match a full rebuild, regardless of batching or failures."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import assert_true, col, to_date, xxhash64

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import create_input_df, make_rows
from tests.observing import SMALL_PARTITIONS_CONF
from tillsight.plans import folders
from tillsight.plans.incremental import stream_feed_quality
from tillsight.plans.sql import duckdb_sql
from tillsight.settings import settings
from tillsight.sizing import get_shuffle_partitions
from tillsight.sources.filesystem import HadoopPath
from tillsight.sources.readers import read_parquet_stream
from tillsight.sources.schemas import PURCHASE_FEED, MissingColumnsError
from tillsight.streaming import maintained
from tillsight.streaming.feed import EnrichedFeed, FeedQualityMetrics
from tillsight.streaming.ledger import LEDGER, LatestPurchases, LedgerPartitioning
from tillsight.streaming.maintained import split_backlog
from tillsight.streaming.merchants import BestMerchantRecords, CurrentMerchants
from tillsight.streaming.revenue import (
    AGGREGATES,
    HourlyRevenue,
    MonthlyCityReport,
    TopMerchants,
)
from tillsight.streaming.sessions import TradingSessions

LAYOUT = LedgerPartitioning(ids_per_run=50, buckets=4)

STREAM_FACTORIES = {
    "stream_latest_purchases": lambda spark, path, merchants: LatestPurchases(
        spark, path, LAYOUT
    ),
    "stream_hourly_revenue": lambda spark, path, merchants: HourlyRevenue(
        spark, path, LAYOUT
    ),
    "stream_top_merchants": lambda spark, path, merchants: TopMerchants(
        spark, path, merchants, LAYOUT
    ),
    "stream_feed_quality": lambda spark, path, merchants: FeedQualityMetrics(
        spark, path
    ),
    "stream_best_merchant_record": lambda spark, path, merchants: BestMerchantRecords(
        spark, path
    ),
    "stream_trading_sessions": lambda spark, path, merchants: TradingSessions(
        spark, path, LAYOUT
    ),
}


def inject_commit_failure(monkeypatch, version: int, *, after: bool) -> None:
    """Inject a failure immediately before or after the given store version is committed."""
    original_create_text = HadoopPath.create_text

    def create_text_or_fail(location: HadoopPath, text: str) -> None:
        should_fail = int(Path(location.path).stem) == version
        if after or not should_fail:
            original_create_text(location, text)
        if should_fail:
            raise RuntimeError("stopped on purpose")

    monkeypatch.setattr(HadoopPath, "create_text", create_text_or_fail)


def stream_in_three_batches(spark, data_dir: str, table_name: str, input_dir: Path):
    """Split an input table into three Parquet files and stream one file per micro-batch."""
    arrow_table = pq.read_table(folders.table_path(data_dir, table_name))
    input_dir.mkdir()
    for i in range(3):
        pq.write_table(
            arrow_table.take(list(range(i, len(arrow_table), 3))),
            input_dir / f"{i}.parquet",
        )
    return read_parquet_stream(
        spark, str(input_dir), folders.INPUT_SCHEMAS[table_name], files_per_batch=1
    )


def create_feed_df(spark, day_offset: int, *purchases: tuple):
    rows = make_rows("record_id purchase_date purchase_amount", *purchases)
    common_fields = {
        "received_at": datetime(2024, 4, 1) + timedelta(day_offset),
        "merchant_id": "m1",
        "city_id": 1,
    }
    return create_input_df(
        spark, "purchase_feed", [{**row, **common_fields} for row in rows]
    )


@pytest.mark.parametrize("name", STREAM_FACTORIES)
def test_stream_matches_sql_after_two_commit_failures(
    spark, odd_data, tmp_path, monkeypatch, name
):
    source = "merchants" if name == "stream_best_merchant_record" else "purchase_feed"
    stream_df = stream_in_three_batches(spark, odd_data, source, tmp_path / "inbox")

    def run_stream():
        return STREAM_FACTORIES[name](
            spark, str(tmp_path / "table"), folders.merchants(spark, odd_data)
        ).catch_up(stream_df)

    for after in (False, True):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped on purpose"
        ):
            inject_commit_failure(patch, version=2, after=after)
            run_stream()

    result = run_stream()
    if source == "merchants":
        result = result.select(
            *result.columns[:4], "most_recent_sales_range", "records"
        )
    assert_matches_sql(result, duckdb_sql(name), odd_data)


def test_enriched_feed_recovers_from_failed_and_replayed_batches(
    spark, odd_data, tmp_path, without_broadcasts
):
    stream_df = stream_in_three_batches(
        spark, odd_data, "purchase_feed", tmp_path / "inbox"
    )
    enriched = EnrichedFeed(str(tmp_path / "table"), folders.merchants(spark, odd_data))

    failure = assert_true(
        col("_metadata.file_name") != "1.parquet", "stopped on purpose"
    )
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        enriched.follow(
            stream_df.filter(failure.isNull()), availableNow=True
        ).awaitTermination()
    enriched.catch_up(stream_df)
    # Simulate a crash after writing the last batch but before recording it in the checkpoint commit log.
    for commit_file in (tmp_path / "table" / "stream" / "commits").glob("*2*"):
        commit_file.unlink()
    assert_matches_sql(
        enriched.catch_up(stream_df), duckdb_sql("stream_enrich_feed"), odd_data
    )


def test_stream_validates_schema_of_existing_files_and_accepts_empty_dir(
    spark, odd_data, tmp_path
):
    with pytest.raises(MissingColumnsError, match="record_id"):
        read_parquet_stream(
            spark, folders.table_path(odd_data, "purchases"), PURCHASE_FEED
        )
    (tmp_path / "inbox").mkdir()
    stream_df = read_parquet_stream(spark, str(tmp_path / "inbox"), PURCHASE_FEED)
    assert (
        HourlyRevenue(spark, str(tmp_path / "table")).catch_up(stream_df).collect()
        == []
    )


def test_running_stream_publishes_after_each_micro_batch(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    revenue = HourlyRevenue(spark, str(tmp_path / "table"))
    query = revenue.follow(
        read_parquet_stream(spark, str(tmp_path / "inbox"), PURCHASE_FEED)
    )
    try:
        for day, amount in enumerate([5.0, 7.0]):
            create_feed_df(
                spark, day, (1, "2024-03-10 02:30:00", amount)
            ).write.parquet(str(tmp_path / "inbox"), "append")
            query.processAllAvailable()
            assert_same_rows(
                revenue.read(),
                [(datetime(2024, 3, 10, 2), "Unknown category", 1, amount)],
            )
    finally:
        query.stop()


def test_rerunning_completed_stream_is_idempotent(spark, odd_data, tmp_path):
    stream_feed_quality(spark, odd_data, str(tmp_path))
    assert_matches_sql(
        stream_feed_quality(spark, odd_data, str(tmp_path)),
        duckdb_sql("stream_feed_quality"),
        odd_data,
    )


def test_feed_quality_limits_state_partitions_without_changing_caller_session(
    spark, odd_data, tmp_path, monkeypatch
):
    start, partition_counts = maintained.start, []
    monkeypatch.setattr(
        maintained,
        "start",
        lambda *args, **kwargs: partition_counts.append(get_shuffle_partitions(spark))
        or start(*args, **kwargs),
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        stream_feed_quality(spark, odd_data, str(tmp_path))
    assert partition_counts == [2000]
    assert (
        len(list(tmp_path.glob("*/stream/state/0/[0-9]*")))
        == FeedQualityMetrics.STATE_PARTITIONS
    )


def test_correction_moves_purchase_without_rewriting_unaffected_partitions(
    spark, tmp_path, either_merge
):
    report = MonthlyCityReport(spark, str(tmp_path), LAYOUT)
    history = create_input_df(
        spark,
        "purchases",
        [{"purchase_date": "2023-05-05", "purchase_amount": 1.0, "city_id": 1}],
    )
    report.merge(
        create_feed_df(
            spark,
            0,
            (1, "2024-01-10", 5.0),
            (2, "2024-02-10", 7.0),
            (60, "2024-02-11", None),
        )
    )
    report.start_from(history)
    before = report.store.snapshot()

    corrections = create_feed_df(
        spark, 1, (1, "2024-03-10", 6.0), (2, "2024-03-10", 7.01)
    )
    for batch in (
        corrections,
        corrections,
        create_feed_df(spark, -1, (1, "2022-01-01", 99.0)),
    ):
        report.start_from(history)
        report.merge(batch)
        assert_same_rows(
            report.read(),
            [
                ("2023-05", 1, 1, 1.0, 1.0),
                ("2024-02", 1, 1, None, None),
                ("2024-03", 1, 2, 13.01, 6.51),
            ],
        )

    after = report.store.snapshot()
    assert (
        after.folders(AGGREGATES, {202305})
        == before.folders(AGGREGATES, {202305})
        != []
    )
    assert after.folders(LEDGER, {1}) == before.folders(LEDGER, {1}) != []


def test_merging_batches_in_reverse_order_gives_same_ranking(
    spark, odd_data, tmp_path, either_merge
):
    ranking = TopMerchants(
        spark, str(tmp_path), folders.merchants(spark, odd_data), LAYOUT
    )
    feed = folders.table(spark, odd_data, "purchase_feed")
    for batch in reversed(split_backlog(feed, to_date("received_at"), 3)):
        ranking.merge(batch)
    assert_matches_sql(ranking.read(), duckdb_sql("stream_top_merchants"), odd_data)


def test_late_purchase_merges_sessions_across_months_and_correction_splits_them(
    spark, tmp_path, either_merge
):
    sessions = TradingSessions(spark, str(tmp_path))
    first_ts = datetime(2024, 2, 29, 23)
    last_ts = datetime(2024, 3, 1, 1)
    separate_sessions = [
        ("m1", first_ts, first_ts, 1, 1.0),
        ("m1", last_ts, last_ts, 1, 2.0),
    ]

    sessions.merge(
        create_feed_df(spark, 0, (1, str(first_ts), 1.0), (2, str(last_ts), 2.0))
    )
    assert_same_rows(sessions.read(), separate_sessions)
    sessions.merge(create_feed_df(spark, 1, (3, "2024-03-01 00:59:59.999", 4.0)))
    assert_same_rows(sessions.read(), [("m1", first_ts, last_ts, 3, 7.0)])
    sessions.merge(create_feed_df(spark, 2, (3, None, 4.0)))
    assert_same_rows(sessions.read(), separate_sessions)


def test_merchant_upserts_are_order_independent_and_atomic(
    spark, odd_data, tmp_path, monkeypatch, either_merge
):
    updates = folders.table(spark, odd_data, "merchant_updates")
    early_batch, late_batch = split_backlog(updates, col("update_id"), 2)
    current = CurrentMerchants(spark, str(tmp_path))
    current.start_from(folders.merchants(spark, odd_data))
    initial_rows = current.read().collect()

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        inject_commit_failure(patch, version=2, after=False)
        current.merge(late_batch)
    assert_same_rows(current.read(), initial_rows)

    for batch in (late_batch, early_batch, early_batch):
        current.merge(batch)
    assert_matches_sql(current.read(), duckdb_sql("upsert_merchant_updates"), odd_data)
    assert_same_rows(
        current.rejected().select("update_id"),
        updates.filter("merchant_id IS NULL").select("update_id").distinct(),
    )


def count_stored_rows(store_dir: Path) -> dict[str, int]:
    """Count the physical rows in each table's Parquet files, including superseded rows."""
    return {
        table_dir.name: sum(
            pq.read_metadata(file).num_rows for file in table_dir.rglob("*.parquet")
        )
        for table_dir in (store_dir / "tables").iterdir()
    }


@pytest.mark.parametrize(
    "table, source",
    [(CurrentMerchants, "merchant_updates"), (TradingSessions, "purchase_feed")],
)
def test_small_merge_into_large_store_has_low_write_amplification(
    spark, large_data, tmp_path, table, source
):
    source_df = folders.table(spark, large_data, source)
    target = table(spark, str(tmp_path))
    batch = spark.createDataFrame(
        source_df.orderBy(xxhash64(*source_df.columns)).take(100), source_df.schema
    )
    target.merge(source_df.exceptAll(batch))
    before = count_stored_rows(tmp_path)
    target.merge(batch)
    assert all(
        before[name] < after < 1.05 * before[name]
        for name, after in count_stored_rows(tmp_path).items()
    )


def test_stream_spreads_skewed_merchant_key_across_partitions(
    spark, odd_data, tmp_path, without_broadcasts
):
    record_ids = spark.range(0, 50_000, numPartitions=16).withColumnRenamed(
        "id", "record_id"
    )
    record_ids.join(
        create_feed_df(spark, 0, (0, None, 1.0)).drop("record_id").hint("broadcast")
    ).write.parquet(str(tmp_path / "inbox"))
    enriched = EnrichedFeed(str(tmp_path / "table"), folders.merchants(spark, odd_data))
    with settings(
        spark, {**SMALL_PARTITIONS_CONF, "spark.sql.files.maxPartitionBytes": "1m"}
    ):
        enriched.catch_up(
            read_parquet_stream(spark, str(tmp_path / "inbox"), PURCHASE_FEED)
        )
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / "table").rglob("*.parquet")
        )
        < 10_000
    )


def test_split_backlog_returns_each_row_once_in_order(spark):
    batches = split_backlog(spark.range(100), col("id"), 4)
    assert [[row.id for row in batch.collect()] for batch in batches] == [
        list(range(start, start + 25)) for start in (0, 25, 50, 75)
    ]
