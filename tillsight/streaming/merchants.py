"""Incrementally maintained merchant tables, hash-partitioned by merchant id."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillsight.functions.codes import grade_rank
from tillsight.functions.columns import all_not_null
from tillsight.operators.merchants import dedup_merchants
from tillsight.operators.relational.ranking import top_n_per_group
from tillsight.sources.schemas import MERCHANT_UPDATES, MERCHANTS
from tillsight.sources.store import BatchId, TableSpec, Transaction
from tillsight.streaming.maintained import RESULT, IncrementalTable


class _MerchantTable(IncrementalTable):
    """Base class for merchant tables. A batch writes only the affected ids; buckets are compacted independently."""

    def __init__(self, spark: SparkSession, path: str, *, buckets: int = 8) -> None:
        super().__init__(spark, path, {"buckets": buckets})
        self._buckets = buckets

    def _bucket(self) -> Column:
        return pmod(xxhash64("merchant_id"), lit(self._buckets))


class CurrentMerchants(_MerchantTable):
    """The merchant master with updates merged in. The order and repetition of updates do not matter."""

    ORIGIN = ("update_id", "effective_at")

    # Quarantine partition, separate from the hash buckets, for updates with a null merchant id.
    REJECTED = -1

    def start_from(self, master_df: DataFrame) -> None:
        """Initialize the table from the deduplicated master, unless a previous run already did."""
        batch_id = BatchId("master")
        if not self.store.has_applied(batch_id):
            null_metadata = [
                lit(None).cast(MERCHANT_UPDATES[name].dataType).alias(name)
                for name in self.ORIGIN
            ]
            df = dedup_merchants(master_df.filter(all_not_null("merchant_id"))).select(
                *MERCHANTS.names, *null_metadata
            )
            self.merge(df, batch_id)

    def read(self) -> DataFrame:
        return self.store.snapshot().read(RESULT, range(self._buckets))

    def rejected(self) -> DataFrame:
        """Return the updates quarantined for having a null merchant id."""
        return self.store.snapshot().read(RESULT, {self.REJECTED})

    def _apply(self, tables: Transaction, batch_df: DataFrame) -> None:
        updates_df = batch_df.select(*MERCHANTS.names, *self.ORIGIN)
        tables.merge(
            TableSpec(RESULT, ["merchant_id"], self._partition()),
            updates_df,
            self._latest,
        )

    def _partition(self) -> Column:
        return when(all_not_null("merchant_id"), self._bucket()).otherwise(
            self.REJECTED
        )

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        """Return the latest record for each merchant, plus the deduplicated rejected updates."""
        keyed_df = df.withColumn(
            "_rejected", when(isnull("merchant_id"), col("update_id"))
        )
        newest_first = [desc_nulls_last("effective_at"), desc("update_id")]
        return top_n_per_group(
            keyed_df, ["merchant_id", "_rejected"], newest_first
        ).drop("_rejected")


class BestMerchantRecords(_MerchantTable):
    """The highest-priority record received for each merchant id, with the total count in ``records``."""

    def _apply(self, tables: Transaction, batch_df: DataFrame) -> None:
        def select_best_records(df: DataFrame) -> DataFrame:
            # Encode ``record_priority_order`` as a single sort key. Structs sort nulls first, hence the null flags.
            nulls_last = [
                expr
                for name in MERCHANTS.names[1:]
                for expr in (isnull(name), col(name))
            ]
            best_df = df.groupBy("merchant_id").agg(
                F.min(struct(grade_rank(), *nulls_last)).alias("best"),
                F.sum("records").alias("records"),
            )
            return best_df.select(
                "merchant_id",
                *[f"best.{name}" for name in MERCHANTS.names[1:]],
                "records",
            )

        incoming_df = batch_df.select(*MERCHANTS.names, lit(1).alias("records"))
        tables.merge(
            TableSpec(RESULT, ["merchant_id"], self._bucket()),
            incoming_df,
            select_best_records,
        )
