"""Real-time transaction events: decoding, the three real-time rules, alerts,
notifications and high-value envelopes. Batch and streaming jobs call the
same functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kosha import config
from kosha.functions.parsing import event_wall_time, finite_number, json_object
from kosha.functions.rules import realtime_flags
from kosha.operators.upsert import keyed_upsert

ALERT_COLUMNS = ("id", "txn_id", "customer_id", "amount", "location", "device_id", "alert_time",
                 "rules", "severity", "source")

FACT_COLUMNS = ("transaction_id", "customer_id", "account_number", "amount", "txn_type",
                "txn_timestamp", "status", "atm_id", "location")


def _body() -> Column:
    return json_object(F.col("body"))


def decode_txn_events(events: DataFrame, now: Column) -> DataFrame:
    """Events whose body is a JSON object, as typed rows ready for scoring.

    ``amount`` is a number or a quoted number (else 0); ``txn_time`` keeps the
    wall-clock time as written, zone dropped, and is ``now`` when unusable.
    """
    def typed(body: Column) -> Column:
        return F.when(body.isNotNull(), F.struct(
            body["transaction_id"].alias("transaction_id"),
            body["customer_id"].alias("customer_id"),
            F.coalesce(finite_number(body["amount"]), F.lit(0.0)).alias("amount"),
            body["location"].alias("location"),
            body["device_id"].alias("device_id"),
            event_wall_time(body["txn_timestamp"], now).alias("txn_time"),
        ))

    # Exploding the one typed event keeps it apart from filters on it, which would otherwise parse it again.
    parsed = events.select("event_id", "published_at", F.explode(F.transform(F.array(_body()), typed)).alias("event"))
    return parsed.filter("event is not null").select("event_id", "published_at", "event.*")


def txn_event_rejects(events: DataFrame) -> DataFrame:
    """Events whose body is not a JSON object (truncated or malformed), for the rejects output."""
    return events.filter(_body().isNull()).select(
        "event_id", "published_at", "topic", "body", F.lit("undecodable_body").alias("reason")
    )


def score_events(decoded: DataFrame, now: Column, p: config.RealtimeRules = config.RealtimeRules()) -> DataFrame:
    """Decoded events that fire at least one rule, in the alert layout plus ``event_id`` and ``published_at``."""
    # Redeliveries repeat an event exactly, so the event id alone keys its alert.
    digest = F.sha2(F.col("event_id"), 256)
    alert_id = F.coalesce(
        F.concat(F.lit("ALERT_"), F.col("transaction_id")),
        F.concat(F.lit("ALERT_EV-"), F.substring(digest, 1, 32)),
    )
    scored = decoded.withColumn("rules", realtime_flags(F.col("txn_time"), F.col("amount"), F.col("location"), p))
    return scored.filter(F.size("rules") > 0).select(
        alert_id.alias("id"),
        F.col("transaction_id").alias("txn_id"),
        "customer_id",
        "amount",
        "location",
        "device_id",
        now.cast("timestamp").alias("alert_time"),
        "rules",
        F.when(F.col("amount") >= p.very_high_amount, F.lit("HIGH")).otherwise(F.lit("MEDIUM")).alias("severity"),
        F.lit(config.REALTIME_SOURCE).alias("source"),
        "event_id",
        "published_at",
        "txn_time",
    )


def realtime_alerts(scored: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Real-time alerts upserted by id: the event published last wins.

    ``existing`` is the stored alert table with its ``published_at`` column.
    """
    rows = scored.select(*ALERT_COLUMNS, "published_at", "event_id")
    if existing is not None:
        rows = existing.select(*ALERT_COLUMNS, "published_at", "event_id").unionByName(rows)
    return keyed_upsert(rows, ["id"], F.struct("published_at", "event_id"))


def alert_notifications(scored: DataFrame) -> DataFrame:
    """Notification messages, one per firing event (no upsert)."""
    return scored.select(F.col("id").alias("alert_id"), "customer_id", "amount", "location", "rules")


def high_value_filter(fact: DataFrame, threshold: float = config.HIGH_VALUE_EVENT_THRESHOLD) -> DataFrame:
    """Transactions of at least ``threshold``; a missing amount counts as 0."""
    return fact.filter(F.coalesce(F.col("amount"), F.lit(0.0)) >= threshold)


def high_value_envelopes(fact: DataFrame, threshold: float = config.HIGH_VALUE_EVENT_THRESHOLD) -> DataFrame:
    """Event envelopes for subscribers, carrying the whole fact row as ``data``."""
    return high_value_filter(fact, threshold).select(
        F.col("transaction_id").alias("id"),
        F.concat(F.lit("/transactions/"), F.col("transaction_id")).alias("subject"),
        F.lit(config.HIGH_VALUE_EVENT_TYPE).alias("eventType"),
        F.col("txn_timestamp").alias("eventTime"),
        F.lit(config.ENVELOPE_DATA_VERSION).alias("dataVersion"),
        F.struct(*[F.col(c) for c in FACT_COLUMNS]).alias("data"),
    )


def hourly_alert_counts(scored_unique: DataFrame) -> DataFrame:
    """Firing events per one-hour window of ``txn_time`` and severity."""
    return (
        scored_unique.groupBy(F.window("txn_time", "1 hour").start.alias("window_start"), "severity")
        .agg(F.count(F.lit(1)).alias("alerts"), F.sum("amount").alias("total_amount"))
    )
