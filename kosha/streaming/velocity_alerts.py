"""Alerts for customers who make several transactions within an hour, sent while the stream runs.

Each customer has a small state: the events of the last hour, the last event seen and the last alert. It is checkpointed
with the stream's progress, so a restart goes on where the stream stopped, and alerts are written by micro-batch, so a
retried batch replaces its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from kosha import config
from kosha.functions.parsing import money
from kosha.operators import realtime
from kosha.sources.tables import ensure_utc
from kosha.streaming.upsert_log import BatchLog

STATE = "last_at long, last_id string, alert_at long, times array<long>, cents array<long>"
_RAISED = "event_id string, CustomerID string, alert_us long, events long, total_cents decimal(28,0)"
_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class Velocity(StatefulProcessor):
    """Raise an alert for an event if at least ``least`` events of its customer lie within ``window`` microseconds up to it."""

    def __init__(self, window: int, least: int):
        self.window, self.least = window, least

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("recent", STATE)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        last_at, last_id, alert_at, times, cents = self.state.get() or (None, "", None, [], [])
        times, cents, raised, first, before = list(times), list(cents), [], 0, last_id
        # Most customers have an event or two in a batch, for which plain tuples are much faster than a data frame's methods.
        events = [event for frame in rows for event in zip(*(frame[c].tolist() for c in ("at", "event_id", "cents")))]
        for at, event_id, paid in sorted(events):
            # At or before the last event: a redelivery.
            if last_at is not None and (at, event_id) <= (last_at, last_id):
                continue
            last_at, last_id = at, event_id
            times.append(at)
            cents.append(paid)
            while times[first] <= last_at - self.window:
                first += 1
            if len(times) - first >= self.least and (alert_at is None or last_at - alert_at >= self.window):
                alert_at = last_at
                raised.append((last_id, key[0], last_at, len(times) - first, sum(cents[first:])))
        if last_id != before:
            self.state.update((last_at, last_id, alert_at, times[first:], cents[first:]))
        if raised:
            yield pd.DataFrame(raised, columns=["event_id", "CustomerID", "alert_us", "events", "total_cents"])

    def close(self) -> None:
        pass


def velocity_alerts(events: DataFrame, minutes: int = 60, least: int = 3) -> DataFrame:
    """Alerts of a stream of transaction events that come in the order in which they were published.

    An event counts once, however often it is delivered; one that comes after a later event of its customer is taken for a
    redelivery. A customer gets at most one alert in ``minutes``.
    """
    decoded = realtime.decode_txn_events(events, F.lit(config.DEFAULT_RUN_TIME).cast("timestamp")).filter("customer_id is not null")
    cents = F.coalesce((money(F.col("amount")) * 100).cast("long"), F.lit(0))
    rows = decoded.select("customer_id", "event_id", F.unix_micros("published_at").alias("at"), cents.alias("cents"))
    raised = rows.groupBy("customer_id").transformWithStateInPandas(
        Velocity(minutes * 60_000_000, least), outputStructType=_RAISED, outputMode="Append", timeMode="None")
    return raised.select("event_id", "CustomerID", F.timestamp_micros("alert_us").alias("alert_at"), "events",
                         (F.col("total_cents") / 100).cast("decimal(28,2)").alias("total_amount"))


def start_velocity_alerts(events: DataFrame, table_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write the alerts of each micro-batch to ``table_root`` as they are raised. The stream's state needs RocksDB."""
    spark = events.sparkSession
    ensure_utc(spark)
    writer = velocity_alerts(events).writeStream.foreachBatch(BatchLog(table_root.rstrip("/")).append).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    # A stream takes the setting when it starts; streams started later keep the session's own.
    before = spark.conf.get(_STORE)
    spark.conf.set(_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(_STORE, before)


def raised_alerts(spark: SparkSession, table_root: str) -> DataFrame | None:
    """All alerts written so far; None before the first micro-batch."""
    return BatchLog(table_root.rstrip("/")).rows(spark)
