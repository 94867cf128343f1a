"""Incremental sessionization: a late purchase can merge two trading sessions and a correction can split one."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillsight.functions.columns import all_not_null
from tillsight.functions.dates import day_of, month_key
from tillsight.operators.sessions import (
    SESSION_GAP_MINUTES,
    format_sessions,
    merge_session_spans,
    aggregate_slot_spans,
)
from tillsight.sources.store import TableSpec, Transaction
from tillsight.streaming.ledger import LedgerPartitioning, LedgerTable
from tillsight.streaming.revenue import AGGREGATES, merge_aggregates, aggregate_changes

DAILY_SESSIONS = "daily_sessions"


class TradingSessions(LedgerTable):
    """Per-merchant trading sessions built from the feed.

    Sessions are stored per day and recomputed only for the (merchant, day) keys affected by a batch.
    Sessions near midnight, at most two per merchant and day, may cross the day boundary and are
    merged on read.
    """

    GRAIN = ("merchant_id", "purchase_time")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: LedgerPartitioning = LedgerPartitioning(),
        *,
        gap_minutes: int = SESSION_GAP_MINUTES,
    ) -> None:
        super().__init__(spark, path, layout, gap_minutes=gap_minutes)
        self._gap_minutes = gap_minutes

    def read(self) -> DataFrame:
        daily_df = self.store.snapshot().read(DAILY_SESSIONS)
        cross_day_df = merge_session_spans(
            daily_df.filter("near_midnight"), self._gap_minutes
        )
        return format_sessions(daily_df.filter(~col("near_midnight"))).union(
            format_sessions(cross_day_df)
        )

    def _apply(self, tables: Transaction, batch_df: DataFrame) -> None:
        deltas_df = aggregate_changes(
            self._record(tables, batch_df), *self.GRAIN
        ).filter(all_not_null(*self.GRAIN))
        merge_aggregates(tables, deltas_df, self.GRAIN, time="purchase_time")

        daily_spec = TableSpec(DAILY_SESSIONS, ("merchant_id", "day"), month_key("day"))
        affected_keys = tables.keys(
            deltas_df.withColumn("day", day_of("purchase_time")), daily_spec
        )
        aggregates_df = tables.read_keys(
            AGGREGATES, affected_keys, day=day_of("purchase_time")
        )
        slots_df = aggregate_slot_spans(aggregates_df, self._gap_minutes).withColumn(
            "day", day_of("session_start")
        )
        sessions_df = merge_session_spans(slots_df, self._gap_minutes, within=("day",))

        gap = timedelta(minutes=self._gap_minutes)
        near_midnight = day_of(col("session_start") - gap) != day_of(
            col("session_end") + gap
        )
        tables.replace(
            daily_spec,
            affected_keys,
            sessions_df.withColumn("near_midnight", near_midnight),
        )
