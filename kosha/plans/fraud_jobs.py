"""Fraud jobs: real-time scoring in batch form, high-value envelopes, rule tuning
and alert reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosha import config
from kosha.functions.parsing import money
from kosha.operators import ingest, realtime
from kosha.plans.ingest_jobs import resolved_lines, run_time
from kosha.plans.lake_jobs import build_lake
from kosha.sources.sinks import load_table, publish_json_messages
from kosha.sources.tables import ensure_utc, read_table
from kosha.sources.workspace import new_run_folder


def decoded_events(spark: SparkSession, folder: str, now: str = config.DEFAULT_RUN_TIME) -> DataFrame:
    ensure_utc(spark)
    return realtime.decode_txn_events(read_table(spark, folder, "txn_events"), run_time(now))


def txn_event_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode real-time transaction events into typed rows; undecodable bodies go to the run's rejects."""
    load_table(realtime.txn_event_rejects(read_table(spark, folder, "txn_events")), "rejects/events")
    return decoded_events(spark, folder)


def realtime_fraud_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the real-time alert table: one per firing transaction, upserted by alert id."""
    scored = realtime.score_events(decoded_events(spark, folder), run_time())
    return load_table(realtime.realtime_alerts(scored).select(*realtime.ALERT_COLUMNS), "alerts/RealtimeAlerts")


def fraud_notification_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a notification for each scored event that fires a rule, and return the messages."""
    messages = realtime.alert_notifications(realtime.score_events(decoded_events(spark, folder), run_time()))
    publish_json_messages(messages, f"{new_run_folder(spark, 'queue')}/notifications")
    return messages


def high_value_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Envelopes for each high-value row of the transaction fact."""
    return realtime.high_value_envelopes(build_lake(spark, folder).fact)


# Candidate thresholds for tuning the batch rules.
HIGH_VALUE_CANDIDATES = (25000.0, 50000.0, 75000.0, 100000.0)
ATM_CANDIDATES = (10000.0, 20000.0, 30000.0)


def threshold_sweep(bronze: DataFrame, high_values=HIGH_VALUE_CANDIDATES, atm_values=ATM_CANDIDATES) -> DataFrame:
    """Alerts each threshold pair would raise over stored bronze rows.

    One pass: every candidate count is a conditional count in a single
    aggregate, so the sweep costs one scan however many pairs there are.
    """
    amount, channel = F.col("Amount"), F.col("txn_type")
    aggs = []
    for h in high_values:
        aggs.append(F.count_if(amount > h).alias(f"hv_{int(h)}"))
        aggs.append(F.count_if((channel == "UPI") & (amount > h)).alias(f"upi_{int(h)}"))
    for a in atm_values:
        aggs.append(F.count_if((channel == "ATM") & (amount > a)).alias(f"atm_{int(a)}"))
    totals = bronze.agg(*aggs)
    rows = [
        F.struct(
            F.lit(h).alias("high_threshold"), F.lit(a).alias("atm_threshold"),
            F.col(f"hv_{int(h)}").alias("high_value"), F.col(f"atm_{int(a)}").alias("large_atm"),
            F.col(f"upi_{int(h)}").alias("unusual_upi"),
        )
        for h in high_values for a in atm_values
    ]
    out = totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return out.withColumn("alerts", F.col("high_value") + F.col("large_atm") + F.col("unusual_upi"))


def rule_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Batch alerts per candidate threshold pair, for rule tuning."""
    return threshold_sweep(ingest.bronze_transactions(resolved_lines(spark, folder)))


def daily_rule_summary(alerts: DataFrame, files: DataFrame) -> DataFrame:
    """Alerts by landing date of their file, rule and channel."""
    landed = files.groupBy(F.col("source_file").alias("sourceFile")).agg(F.max("file_time").alias("file_time"))
    return (
        alerts.join(landed, "sourceFile", "left")
        .groupBy(F.to_date("file_time").alias("landing_date"), F.col("alertType").alias("alert_type"),
                 F.col("txnType").alias("txn_type"))
        .agg(F.count(F.lit(1)).alias("alerts"), F.sum(money(F.col("amount"))).alias("total_amount"))
    )


def fraud_rule_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily count and amount of batch alerts by rule and channel, by landing day."""
    resolved = resolved_lines(spark, folder)
    files = resolved.select("source_file", "file_time")
    return daily_rule_summary(ingest.batch_alerts(resolved), files)


def orphans(fraud: DataFrame, fact: DataFrame) -> DataFrame:
    """Fraud summary rows whose transaction id matches no stored transaction (NULL ids included)."""
    ids = fact.select(F.col("transaction_id").alias("txn_id")).filter(F.col("txn_id").isNotNull()).distinct()
    return fraud.join(ids, "txn_id", "left_anti").select("txn_id", "fraud_date", "fraud_count", "total_fraud_amount")


def orphan_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud summary rows that the customer fraud view silently drops."""
    lake = build_lake(spark, folder, shared=True)
    return orphans(lake.fraud, lake.fact)
