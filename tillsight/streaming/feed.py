"""Tables built from every delivery in the purchase feed, including duplicates and corrections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.streaming import StreamingQuery

from tillsight.functions import dates
from tillsight.operators.feed import enrich_deliveries, hourly_feed_quality
from tillsight.operators.relational.ranking import top_n_per_group
from tillsight.operators.sales import build_merchant_lookup
from tillsight.settings import with_isolated_session
from tillsight.sources.scratch import materialize
from tillsight.sources.store import TableSpec, Transaction
from tillsight.streaming.maintained import RESULT, IncrementalTable, start


class EnrichedFeed:
    """A Parquet table of all deliveries, cleaned, enriched with merchant data and partitioned by purchase month.

    The table is append-only, so Spark's built-in file sink is enough for exactly-once writes.
    The query is stateless, so adaptive query execution handles skewed merchant keys in each micro-batch.
    """

    def __init__(self, path: str, merchants: DataFrame) -> None:
        self._path = path
        self._directory = materialize(
            build_merchant_lookup(merchants), "merchant-directory"
        )

    def follow(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start appending the stream, resuming from the last checkpoint."""
        return self._append(enrich_deliveries(stream_df, self._directory), **trigger)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Append all currently available data, stop, and return the table."""
        enriched_df = enrich_deliveries(stream_df, self._directory)
        self._append(enriched_df, availableNow=True).awaitTermination()
        return (
            stream_df.sparkSession.read.schema(enriched_df.schema)
            .parquet(f"{self._path}/rows")
            .select(*enriched_df.columns)
        )

    def _append(self, df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        writer = (
            df.writeStream.format("parquet")
            .option("path", f"{self._path}/rows")
            .partitionBy("month_sort")
        )
        return start(writer, self._path, **trigger)


class FeedQualityMetrics(IncrementalTable):
    """Counts of total, invalid and late deliveries per hour of arrival.

    This is a streaming aggregation whose output is upserted by hour. Its state is only one
    row per hour, so it needs no watermark and never drops late data.
    """

    STATE_PARTITIONS = 4

    def follow(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        # A query gets one state store per shuffle partition, fixed at first start. Thousands would be mostly empty.
        isolated_df = with_isolated_session(
            stream_df, {"spark.sql.shuffle.partitions": str(self.STATE_PARTITIONS)}
        )
        return super().follow(isolated_df, **trigger)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return hourly_feed_quality(stream_df)

    def _apply(self, tables: Transaction, batch_df: DataFrame) -> None:
        def get_latest_metrics(hourly_df: DataFrame) -> DataFrame:
            return top_n_per_group(hourly_df, ["hour_start"], [desc("deliveries")])

        # The merge reads the batch twice, so persist it to update the streaming state only once.
        batch_df.persist()
        try:
            tables.merge(
                TableSpec(RESULT, ["hour_start"], dates.month_key("hour_start")),
                batch_df,
                get_latest_metrics,
            )
        finally:
            batch_df.unpersist()
