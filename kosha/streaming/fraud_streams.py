"""Real-time streams: fraud scoring with alerts and notifications, hourly alert
counts, high-value envelopes from the silver tables, and failed-login bursts.

No stream here uses a watermark: late events are scored and counted like any
other, as the bank's rules require. Stateful parts keep their state in the
streaming state store (deduplication, windowed counts); on a large cluster use
the RocksDB state store provider so that state is not held on the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kosha import config
from kosha.functions.parsing import category
from kosha.operators import realtime
from kosha.sources.sinks import json_messages, publish_json_array
from kosha.sources.tables import ensure_utc
from kosha.streaming.upsert_log import BatchLog, UpsertLog


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


# Real-time fraud scoring ------------------------------------------------------------


class FraudSinks:
    """Alert table (merge on read), notification queue and rejects under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.alerts = UpsertLog(f"{self.root}/realtime_alerts", ["id"], F.struct("published_at", "event_id"))
        self.notifications = BatchLog(f"{self.root}/notifications")
        self.rejects = BatchLog(f"{self.root}/rejects")

    def process(self, events: DataFrame, batch_id: int, now: Column) -> None:
        decoded = realtime.decode_txn_events(events, now)
        scored = realtime.score_events(decoded, now).persist()
        try:
            self.alerts.append(realtime.realtime_alerts(scored), batch_id)
            self.notifications.append(json_messages(realtime.alert_notifications(scored)), batch_id)
            self.rejects.append(realtime.txn_event_rejects(events), batch_id)
        finally:
            scored.unpersist()

    def alert_state(self, spark: SparkSession) -> DataFrame | None:
        state = self.alerts.current(spark)
        return None if state is None else state.select(*realtime.ALERT_COLUMNS)


def start_fraud_stream(events: DataFrame, sinks_root: str, checkpoint: str, now: str = config.DEFAULT_RUN_TIME,
                       available_now: bool = True) -> StreamingQuery:
    """Score a stream of transaction events; upsert alerts and publish notifications per batch."""
    ensure_utc(events.sparkSession)
    sinks = FraudSinks(sinks_root)
    now_col = F.lit(now).cast("timestamp")
    writer = events.writeStream.foreachBatch(lambda df, bid: sinks.process(df, bid, now_col)) \
        .option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


# Hourly alert counts ----------------------------------------------------------------


def hourly_alert_count_stream(events: DataFrame, now: Column) -> DataFrame:
    """Firing events per hour of ``txn_time`` and severity, each event id counted once."""
    scored = realtime.score_events(realtime.decode_txn_events(events, now), now)
    # Only events that fire a rule are remembered for telling redeliveries.
    return realtime.hourly_alert_counts(scored.dropDuplicates(["event_id"]))


def start_hourly_alert_counts(events: DataFrame, table_root: str, checkpoint: str,
                              now: str = config.DEFAULT_RUN_TIME, available_now: bool = True) -> StreamingQuery:
    """Maintain the hourly counts; every batch writes the complete result."""
    ensure_utc(events.sparkSession)
    counts = hourly_alert_count_stream(events, F.lit(now).cast("timestamp"))
    writer = counts.writeStream.outputMode("complete") \
        .foreachBatch(BatchLog(table_root).append) \
        .option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def hourly_alert_counts_result(spark: SparkSession, table_root: str) -> DataFrame | None:
    return BatchLog(table_root).latest(spark)


# High-value envelopes from silver ---------------------------------------------------


def high_value_envelope_stream(silver_atm: DataFrame, silver_upi: DataFrame) -> DataFrame:
    """Envelopes for appended high-value silver rows, in the transaction-fact shape."""
    cols = realtime.FACT_COLUMNS
    atm = silver_atm.select(*cols)
    upi = silver_upi.withColumn("atm_id", F.col("payer_upi")).select(*cols)
    return realtime.high_value_envelopes(atm.unionByName(upi))


def start_high_value_stream(silver_atm: DataFrame, silver_upi: DataFrame, sink: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Publish each micro-batch's envelopes as one JSON array; nothing for an empty batch.

    A retried batch replaces its own message. The sources' options (``maxFilesPerTrigger``) bound a batch and so its message.
    """
    log = BatchLog(sink.rstrip("/"))

    def publish(df: DataFrame, batch_id: int) -> None:
        publish_json_array(df, log.folder(df.sparkSession, batch_id))

    writer = high_value_envelope_stream(silver_atm, silver_upi).writeStream.foreachBatch(publish) \
        .option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def published_envelopes(spark: SparkSession, sink: str) -> DataFrame:
    """Every envelope published to the sink, one row each."""
    envelope = (
        "array<struct<id:string,subject:string,eventType:string,eventTime:timestamp,dataVersion:string,"
        "data:struct<transaction_id:string,customer_id:string,account_number:string,amount:double,"
        "txn_type:string,txn_timestamp:timestamp,status:string,atm_id:string,location:string>>>"
    )
    batches = BatchLog(sink.rstrip("/")).folders(spark)
    msgs = spark.read.text(batches) if batches else spark.createDataFrame([], "value string")
    return msgs.select(F.explode(F.from_json("value", envelope)).alias("e")).select("e.*")


# Failed-login bursts ----------------------------------------------------------------


def failed_login_windows(activity: DataFrame, window: str = "10 minutes") -> DataFrame:
    """Failed logins per customer and tumbling window aligned to the hour."""
    failed = activity.filter(category(F.col("ActivityType")) == config.FAILED_LOGIN_TYPE)
    return failed.groupBy("CustomerID", F.window("ActivityAtUtc", window).start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("failures"), F.min("ActivityAtUtc").alias("first_at"),
        F.max("ActivityAtUtc").alias("last_at"),
    )


class BurstSinks:
    """Window counts (newest value per key) and the burst alerts, each emitted once."""

    def __init__(self, root: str, threshold: int = 3):
        self.root = root.rstrip("/")
        self.threshold = threshold
        keys = ["CustomerID", "window_start"]
        self.windows = UpsertLog(f"{self.root}/windows", keys, F.col("failures"))
        self.alerts = BatchLog(f"{self.root}/alerts")

    def process(self, updated: DataFrame, batch_id: int) -> None:
        spark = updated.sparkSession
        updated = updated.persist()
        try:
            # A window alerts in the batch that brings it to the threshold, so its earlier count tells whether it has.
            before = self.windows.current(spark, but=batch_id)
            bursts = updated.filter(F.col("failures") >= self.threshold)
            if before is not None:
                bursts = bursts.join(before.filter(F.col("failures") >= self.threshold), ["CustomerID", "window_start"], "left_anti")
            self.alerts.append(bursts, batch_id)
            self.windows.append(updated, batch_id)
        finally:
            updated.unpersist()

    def result(self, spark: SparkSession) -> DataFrame | None:
        state = self.windows.current(spark)
        return None if state is None else state.filter(F.col("failures") >= self.threshold)


def start_failed_login_bursts(activity: DataFrame, sinks_root: str, checkpoint: str, threshold: int = 3,
                              available_now: bool = True) -> StreamingQuery:
    """Count failed logins per customer and ten-minute window; alert once per burst."""
    ensure_utc(activity.sparkSession)
    sinks = BurstSinks(sinks_root, threshold)
    writer = failed_login_windows(activity).writeStream.outputMode("update").foreachBatch(sinks.process) \
        .option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()
