"""Incrementally maintained revenue reports that handle late and corrected purchases.

Each report stores sales aggregates partitioned by month. A batch applies its inserts and
retractions, and only the affected aggregates are rewritten.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from tillsight.functions.dates import hour_start, month_key, year_month
from tillsight.functions.money import from_cents
from tillsight.operators.reports import revenue_columns, top_merchants_by_month_city
from tillsight.operators.sales import (
    build_merchant_lookup,
    roll_up,
    aggregate_sales,
    with_merchants,
    with_reporting_columns,
)
from tillsight.sources.scratch import materialize
from tillsight.sources.store import BatchId, TableSpec, Transaction
from tillsight.streaming.ledger import LedgerPartitioning, LedgerTable
from tillsight.streaming.maintained import RESULT

AGGREGATES = "tallies"


def aggregate_changes(changelog_df: DataFrame, *grain: Column | str) -> DataFrame:
    """Aggregate a changelog into signed deltas, so that a retraction cancels the original purchase."""
    sign = col("sign")
    signed_df = with_reporting_columns(changelog_df).withColumns(
        {
            "transactions": sign,
            "priced": sign * isnotnull("cents").cast("int"),
            "cents": sign * col("cents"),
        }
    )
    return roll_up(signed_df, *grain)


def merge_aggregates(
    tables: Transaction, deltas_df: DataFrame, grain: Sequence[str], *, time: str
) -> None:
    """Merge deltas into the stored aggregates, partitioned by the month of ``time``. Empty groups are deleted."""

    def sum_aggregates(aggregates_df: DataFrame) -> DataFrame:
        totals_df = roll_up(aggregates_df, *grain).filter(col("transactions") > 0)
        return totals_df.withColumn("cents", when(col("priced") > 0, col("cents")))

    tables.merge(
        TableSpec(AGGREGATES, grain, month_key(time)), deltas_df, sum_aggregates
    )


class MonthlyCityReport(LedgerTable):
    """Purchase count, revenue and average ticket per month and city, across historical and feed data."""

    GRAIN = ("month_start", "city_id")

    def start_from(self, history_df: DataFrame) -> None:
        """Backfill the report from the purchase history, unless a previous run already did."""
        batch_id = BatchId("history")
        if not self.store.has_applied(batch_id):
            with self.store.transaction(batch_id) as tables:
                merge_aggregates(
                    tables,
                    aggregate_sales(history_df, *self.GRAIN),
                    self.GRAIN,
                    time="month_start",
                )

    def read(self) -> DataFrame:
        aggregates_df = self.store.snapshot().read(AGGREGATES)
        return aggregates_df.select(
            year_month().alias("year_month"), "city_id", *revenue_columns()
        )

    def _apply(self, tables: Transaction, batch_df: DataFrame) -> None:
        deltas_df = aggregate_changes(self._record(tables, batch_df), *self.GRAIN)
        merge_aggregates(tables, deltas_df, self.GRAIN, time="month_start")


class HourlyRevenue(LedgerTable):
    """Purchase count and revenue per purchase hour and category. Records without a purchase time are excluded."""

    def read(self) -> DataFrame:
        aggregates_df = self.store.snapshot().read(AGGREGATES)
        return aggregates_df.select(
            "hour_start", "category", "transactions", from_cents().alias("revenue")
        )

    def _apply(self, tables: Transaction, batch_df: DataFrame) -> None:
        hour = hour_start("purchase_time").alias("hour_start")
        deltas_df = aggregate_changes(
            self._record(tables, batch_df), hour, "category"
        ).filter(isnotnull("hour_start"))
        merge_aggregates(
            tables, deltas_df, ("hour_start", "category"), time="hour_start"
        )


class TopMerchants(LedgerTable):
    """The best-selling merchants per month and city, including ties.

    Totals are stored for all merchants, because a correction can move any of them into the top N.
    They are keyed by id, so retractions still apply to the right merchant after a restart with a newer master.
    Only the (month, city) groups affected by a batch are re-ranked.
    """

    GRAIN = ("month_start", "city_id", "merchant_id")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merchants: DataFrame,
        layout: LedgerPartitioning = LedgerPartitioning(),
        *,
        top: int = 5,
    ) -> None:
        super().__init__(spark, path, layout, top=top)
        self._directory = materialize(
            build_merchant_lookup(merchants), "merchant-directory"
        )
        self._top = top

    def read(self) -> DataFrame:
        return super().read().drop("month_start")

    def _apply(self, tables: Transaction, batch_df: DataFrame) -> None:
        deltas_df = aggregate_changes(self._record(tables, batch_df), *self.GRAIN)
        merge_aggregates(tables, deltas_df, self.GRAIN, time="month_start")

        rankings_spec = TableSpec(
            RESULT, ("month_start", "city"), month_key("month_start")
        )
        affected_keys = tables.keys(
            deltas_df.withColumnRenamed("city_id", "city"), rankings_spec
        )
        totals_df = with_merchants(
            tables.read_keys(AGGREGATES, affected_keys, city=col("city_id")),
            self._directory,
        )
        tables.replace(
            rankings_spec,
            affected_keys,
            top_merchants_by_month_city(totals_df, top=self._top),
        )
