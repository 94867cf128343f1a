"""Base class and helpers for incremental tables with exactly-once batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillsight.sources.store import BatchId, Store, Transaction

RESULT = "result"


class IncrementalTable(ABC):
    """An incrementally maintained table that handles out-of-order and arbitrarily late data.

    Subclasses define how a batch updates the stored tables. A batch's changes are committed
    atomically with its id, so a job can be stopped at any point and safely restarted.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: Mapping[str, int] | None = None
    ) -> None:
        self.store = Store(spark, path, layout)

    @abstractmethod
    def _apply(self, tables: Transaction, batch_df: DataFrame) -> None:
        """Update the tables with one input batch."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before batches are merged."""
        return stream_df

    def read(self) -> DataFrame:
        """Read the result as of the last committed batch."""
        return self.store.snapshot().read(RESULT)

    def merge(self, batch_df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Apply one prepared batch atomically."""
        with self.store.transaction(batch_id) as tables:
            self._apply(tables, batch_df)

    def follow(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start processing the stream, resuming from the last checkpoint."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )
        return start(writer, self.store.root.path, **trigger)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all currently available data, stop, and return the result."""
        self.follow(stream_df, availableNow=True).awaitTermination()
        if self.store.is_empty():
            self.merge(
                self.prepare(self.store.spark.createDataFrame([], stream_df.schema))
            )
        return self.read()

    def _on_batch(self, batch_df: DataFrame, batch_number: int) -> None:
        batch_id = BatchId("stream", batch_number)
        if self.store.has_applied(batch_id):
            # The previous run stopped between the store's commit and Spark's. The replayed batch must still
            # be consumed, because a stateful query only commits its state then.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.merge(batch_df, batch_id)


def start(writer: DataStreamWriter, path: str, **trigger: str | bool) -> StreamingQuery:
    """Start a query with its checkpoint under the output ``path``, since it is only valid with that output.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; if omitted, micro-batches run back to back.
    """
    writer = writer.option("checkpointLocation", f"{path}/stream")
    return (writer.trigger(**trigger) if trigger else writer).start()


def split_backlog(
    rows: DataFrame, arrival_col: Column, max_batches: int
) -> list[DataFrame]:
    """Split a backlog into at most ``max_batches`` similarly sized batches, ordered by the non-null ``arrival_col``."""
    quantiles = [i / max_batches for i in range(1, max_batches)]
    boundaries = (
        rows.agg(percentile_approx(arrival_col, quantiles)).first()[0]
        if quantiles
        else None
    )
    batches = []
    for boundary in sorted(set(boundaries or [])):
        batches.append(rows.filter(arrival_col <= boundary))
        rows = rows.filter(arrival_col > boundary)
    return [*batches, rows]
