"""Ingest jobs over a lakehouse folder: notifications, queue messages and landed files.

Each function takes the session and the folder holding the raw tables and
returns the job's result as a DataFrame. They share :func:`resolved_lines`, so
every ingest output comes from the same single projection of the feeds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kosha import config
from kosha.operators import ingest, notifications
from kosha.sources.sinks import load_table, publish_json_messages, table_overwrite
from kosha.sources.tables import ensure_utc, feed_lines, read_table
from kosha.sources.workspace import new_run_folder


def run_time(value: str = config.DEFAULT_RUN_TIME) -> Column:
    return F.lit(value).cast("timestamp")


def decoded_messages(spark: SparkSession, folder: str) -> DataFrame:
    return notifications.decode_ingest_messages(read_table(spark, folder, "ingest_messages"))


def resolved_lines(spark: SparkSession, folder: str, now: str = config.DEFAULT_RUN_TIME) -> DataFrame:
    """Lines of the files named by valid queue messages, with channel, id, amount and flags."""
    ensure_utc(spark)
    lines = ingest.lines_of_processed_files(feed_lines(spark, folder), decoded_messages(spark, folder))
    return ingest.resolve_lines(lines, run_time(now))


def publish_blob_events(spark: SparkSession, folder: str, queue: str) -> DataFrame:
    """Turn blob-created notifications into ingest-queue messages and return them with the file's URL.

    Each usable event appends one ``{"blob_url": ...}`` message to the ``queue`` folder.
    """
    ensure_utc(spark)
    routed = notifications.extract_blob_url(read_table(spark, folder, "file_events"))
    publish_json_messages(notifications.blob_event_messages(routed), queue)
    return routed


def blob_event_router(spark: SparkSession, folder: str) -> DataFrame:
    """Route blob-created notifications to the run's own ingest queue."""
    return publish_blob_events(spark, folder, f"{new_run_folder(spark, 'queue')}/ingest")


def quarantine_ingest_messages(spark: SparkSession, folder: str, rejects: str) -> DataFrame:
    """Decode queue messages into blob URL, container and blob name; the others go to ``rejects``, with a reason."""
    ensure_utc(spark)
    table_overwrite(notifications.ingest_message_rejects(read_table(spark, folder, "ingest_messages")), rejects)
    return decoded_messages(spark, folder)


def ingest_message_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode queue messages, with the undecodable ones in the run's own rejects."""
    return quarantine_ingest_messages(spark, folder, f"{new_run_folder(spark, 'load')}/rejects/messages")


def load_bronze(resolved: DataFrame, write: Callable[[DataFrame, str], DataFrame]) -> dict[str, DataFrame]:
    """Write every output of an ingest run; ``write`` stores a frame under a table name and returns it as stored.

    The resolved lines are written first, as all outputs read them.
    """
    # As bytes the digest sorts as its text does and takes half the room.
    lines = write(resolved.withColumn("line_digest", F.unhex("line_digest")), "staging/resolved_lines")
    atm, upi = ingest.split_by_channel(ingest.bronze_transactions(lines))
    return {
        "bronze_atm": write(atm, "bronze/ATMTransactions"),
        "bronze_upi": write(upi, "bronze/UPIEvents"),
        "bronze_alerts": write(ingest.batch_alerts(lines), "bronze/FraudAlerts"),
        "unrouted": write(ingest.unrouted_rows(lines), "bronze/_unrouted"),
        "rejects": write(ingest.reject_rows(lines), "bronze/_rejects"),
        "ingest_metrics": write(ingest.ingest_metrics(lines), "bronze/_ingest_metrics"),
    }


def queue_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the queued files and return the bronze ATM and UPI rows, upserted by channel and id.

    Batch alerts, lines of channels that are not stored, rejects and per-file counts are written beside them.
    """
    tables = load_bronze(resolved_lines(spark, folder), load_table)
    return tables["bronze_atm"].unionByName(tables["bronze_upi"])


def batch_alert_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the bronze alert table: one alert per fired rule and line of the queued files, upserted by id."""
    return load_table(ingest.batch_alerts(resolved_lines(spark, folder)), "bronze/FraudAlerts")


def unrouted_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of IMPS, NEFT and unclassified files: they raise alerts but are never stored."""
    return ingest.unrouted_rows(resolved_lines(spark, folder))


def ingest_reject_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Lines quarantined because their chosen amount is not a number."""
    return ingest.reject_rows(resolved_lines(spark, folder))


def ingest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per processed file: lines read, stored, rejected and alerts raised."""
    return ingest.ingest_metrics(resolved_lines(spark, folder))


def duplicate_transaction_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids that arrive in several differing versions, for reconciliation."""
    return ingest.duplicate_versions(resolved_lines(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines landing more than a day after the transaction, per channel and landing date."""
    ensure_utc(spark)
    return ingest.late_arrivals(read_table(spark, folder, "atm_rows"), read_table(spark, folder, "upi_rows"))
