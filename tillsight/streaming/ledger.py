"""The purchase feed ledger, which holds the latest version of each record.

A correction can arrive at any time and must retract the previous version's contribution to a report. No
watermark can bound that delay, so versions are stored in a table rather than in streaming state.
Each batch produces a *changelog*: purchases with a ``sign`` of 1 for inserts and -1 for retractions.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    isnotnull,
    isnull,
    lit,
    max_by,
    pmod,
    struct,
    when,
)

from tillsight.functions.columns import integer_divide
from tillsight.sources.schemas import PURCHASES
from tillsight.sources.store import TableSpec, Transaction
from tillsight.streaming.maintained import IncrementalTable

LEDGER = "ledger"


@dataclass(frozen=True)
class LedgerPartitioning:
    """Assigns ranges of ``ids_per_run`` consecutive record ids round-robin to ``buckets`` partitions.

    Producers assign ids sequentially, so a batch spans few ranges and reads few
    partitions. Set ``ids_per_run`` to roughly the batch size.
    """

    ids_per_run: int = 10_000_000
    buckets: int = 256

    def partition(self) -> Column:
        return pmod(
            integer_divide("record_id", lit(self.ids_per_run)), lit(self.buckets)
        )


class LedgerTable(IncrementalTable):
    """A table built from the feed deduplicated by record id. Applying a batch is idempotent."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: LedgerPartitioning = LedgerPartitioning(),
        **settings: int,
    ) -> None:
        super().__init__(spark, path, {**asdict(layout), **settings})
        self._layout = layout

    def _record(self, tables: Transaction, batch_df: DataFrame) -> DataFrame:
        """Upsert a batch of deliveries into the ledger and return the resulting changelog."""
        deliveries_df = batch_df.withColumns(
            {"first_received_at": col("received_at"), "is_delivery": lit(True)}
        )
        ledger_spec = TableSpec(LEDGER, ["record_id"], self._layout.partition())
        return _build_changelog(
            tables.merge(ledger_spec, deliveries_df, _get_latest_versions).filter(
                "is_fresh"
            )
        )


class LatestPurchases(LedgerTable):
    """The ledger's contents: the latest version of each purchase and the time it was first received."""

    def read(self) -> DataFrame:
        ledger_df = self.store.snapshot().read(LEDGER)
        return ledger_df.select(
            "record_id", "received_at", "first_received_at", *PURCHASES.names
        )

    def _apply(self, tables: Transaction, batch_df: DataFrame) -> None:
        self._record(tables, batch_df)


def _get_latest_versions(candidates: DataFrame) -> DataFrame:
    """Return each record's latest version. New versions set ``is_fresh`` and carry any prior one in ``replaced``."""
    version = struct("received_at", *PURCHASES.names)
    versions_df = candidates.groupBy("record_id").agg(
        max_by(version, "received_at").alias("latest"),
        F.min("first_received_at").alias("first_received_at"),
        first(when(isnull("is_delivery"), version), ignorenulls=True).alias("stored"),
    )
    is_new_version = ~col("latest.received_at").eqNullSafe(col("stored.received_at"))
    change_columns = is_new_version.alias("is_fresh"), when(
        is_new_version, col("stored")
    ).alias("replaced")
    return versions_df.select(
        "record_id", "latest.*", "first_received_at", *change_columns
    )


def _build_changelog(changed_df: DataFrame) -> DataFrame:
    inserts_df = changed_df.select(*PURCHASES.names, lit(1).alias("sign"))
    retractions_df = (
        changed_df.filter(isnotnull("replaced"))
        .select("replaced.*")
        .select(*PURCHASES.names, lit(-1))
    )
    return inserts_df.union(retractions_df)
