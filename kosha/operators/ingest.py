"""Batch ingest of landed feed lines into bronze, with the batch fraud rules.

A landed line goes through one projection (:func:`resolve_lines`) that fixes
its channel, id, amount and fraud flags. Everything else in this module is a
filter, an aggregate or a keyed upsert over that projection, so one scan of
the feeds serves bronze, alerts, rejects and metrics alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kosha import config
from kosha.functions.parsing import PLAIN_DECIMAL, feed_timestamp, trim_spaces
from kosha.functions.rules import batch_flags
from kosha.operators.upsert import keyed_upsert
from kosha.sources.tables import RAW_COLUMNS

# Bronze transaction columns, in the order the bronze tables publish them.
BRONZE_COLUMNS = (
    "id", "txn_type", "Amount", "fraud_flags", "processedAt", "source_file", "file_time",
    "TransactionID", "TxnID", "EventID", "CustomerID", "AccountNumber", "ATMID", "PayerUPI",
    "PayeeUPI", "DeviceID", "Location", "GeoLocation", "TransactionAmount", "TxnAmount",
    "TransactionType", "TxnType", "Status", "TransactionTime", "TxnTimestamp",
    "BeneficiaryAccount", "Remarks",
)

# Version order of bronze rows: file time, file name, then the line digest.
BRONZE_ORDER = ("file_time", "source_file", "line_digest")

ALERT_COLUMNS = ("id", "alertType", "txn_id", "amount", "txnType", "sourceFile", "alertTime")

_AMOUNT_SOURCES = ("TransactionAmount", "amount_text", "TxnAmount")


def classify_channel(path: Column) -> Column:
    """Channel of a landed file: the first marker contained in its lower-cased path."""
    lowered = F.lower(path)
    expr = None
    for marker in config.CHANNEL_MARKERS:
        cond = lowered.contains(marker)
        expr = F.when(cond, F.lit(marker.upper())) if expr is None else expr.when(cond, F.lit(marker.upper()))
    return expr.otherwise(F.lit(config.UNKNOWN_CHANNEL))


def _line_digest() -> Column:
    """SHA-256 (hex) of a line's file and raw values.

    Fields are joined with U+0001 and a NULL is written as U+0002, so NULL and
    empty text differ; the formula is plain enough to recompute in any SQL
    engine.
    """
    fields = [F.col("source_file")] + [F.col(c) for c in RAW_COLUMNS]
    return F.sha2(F.concat_ws("\u0001", *[F.coalesce(c, F.lit("\u0002")) for c in fields]), 256)


def resolve_id(digest: Column) -> Column:
    """First feed id that is not NULL, '' or '0'; else ``ROW-`` and the line digest's first 32 digits."""
    feed_id = F.coalesce(*[F.when(~F.col(c).isin("", "0"), F.col(c)) for c in config.ID_COLUMNS])
    return F.coalesce(feed_id, F.concat(F.lit("ROW-"), F.substring(digest, 1, 32)))


def has_feed_id() -> Column:
    return F.coalesce(*[F.when(~F.col(c).isin("", "0"), F.lit(True)) for c in config.ID_COLUMNS], F.lit(False))


def _amount_candidates() -> list[tuple[Column, Column, Column]]:
    """Per candidate column: (usable, is plain decimal, text as written).

    A candidate is used unless its trimmed text is blank or a plain decimal
    equal to zero.
    """
    out = []
    for c in _AMOUNT_SOURCES:
        t = trim_spaces(F.col(c))
        plain = t.rlike(PLAIN_DECIMAL)
        usable = t.isNotNull() & (t != "") & ~(plain & (t.try_cast("double") == 0))
        out.append((usable, plain, F.col(c)))
    return out


def resolve_lines(lines: DataFrame, now: Column, rules: config.BatchRules = config.BatchRules()) -> DataFrame:
    """Add ``txn_type``, ``id``, ``Amount``, ``fraud_flags``, ``processedAt`` and reject markers.

    The amount is the first candidate column whose trimmed text is neither
    blank nor zero; when that text is not a plain decimal the line is marked
    rejected (``raw_amount`` keeps the text as written) and raises nothing.
    No candidate gives 0.
    """
    cands = _amount_candidates()
    out = lines.withColumn("line_digest", _line_digest()).withColumns({
        "txn_type": classify_channel(F.col("source_file")),
        "id": resolve_id(F.col("line_digest")),
        "has_feed_id": has_feed_id(),
        "raw_amount": F.coalesce(*[F.when(u, raw) for u, _, raw in cands]),
        "rejected": F.coalesce(*[F.when(u, ~p) for u, p, _ in cands], F.lit(False)),
    })
    amount = F.when(F.col("raw_amount").isNull(), F.lit(0.0)).otherwise(
        trim_spaces(F.col("raw_amount")).try_cast("double"))
    out = out.withColumn("Amount", F.when(~F.col("rejected"), amount))
    return out.withColumns({
        "fraud_flags": F.when(~F.col("rejected"), batch_flags(F.col("txn_type"), F.col("Amount"), rules)),
        "processedAt": now.cast("timestamp"),
    })


def processed_files(messages_decoded: DataFrame) -> DataFrame:
    """Distinct blob names named by valid queue messages."""
    return messages_decoded.select(F.col("blob_name").alias("source_file")).distinct()


def lines_of_processed_files(lines: DataFrame, messages_decoded: DataFrame) -> DataFrame:
    """Lines of the files some valid message names (a semi-join on the path)."""
    return lines.join(processed_files(messages_decoded), "source_file", "left_semi")


def accepted(resolved: DataFrame) -> DataFrame:
    return resolved.filter(~F.col("rejected"))


def bronze_order() -> Column:
    return F.struct(*BRONZE_ORDER)


def bronze_rows(resolved: DataFrame) -> DataFrame:
    """Accepted lines in the bronze layout (before the upsert), with their line digest."""
    return accepted(resolved).select(*BRONZE_COLUMNS, "line_digest")


def bronze_transactions(resolved: DataFrame, existing: DataFrame | None = None, keep_digest: bool = False) -> DataFrame:
    """Bronze ATM and UPI rows, one per ``(txn_type, id)``: the latest version wins.

    The latest file wins, then the greatest file name; the line digest breaks
    ties between differing lines of one file, so the winner is the same however
    rows are partitioned or batched. ``existing`` (the current table, with
    ``line_digest``) is upserted into; the same lines again change nothing.
    """
    updates = bronze_rows(resolved).filter(F.col("txn_type").isin(*config.STORED_CHANNELS))
    if existing is not None:
        updates = existing.select(*BRONZE_COLUMNS, "line_digest").unionByName(updates)
    cols = [*BRONZE_COLUMNS, "line_digest"] if keep_digest else list(BRONZE_COLUMNS)
    return keyed_upsert(updates, ["txn_type", "id"], BRONZE_ORDER, cols)


def split_by_channel(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The bronze ATM and UPI tables."""
    return bronze.filter(F.col("txn_type") == "ATM"), bronze.filter(F.col("txn_type") == "UPI")


def alert_rows(resolved: DataFrame) -> DataFrame:
    """One alert per flag of each accepted line, every channel included (before upsert).

    ``file_time`` of the line is carried along so later upserts know which
    version is newest.
    """
    a = accepted(resolved).select(
        F.col("id").alias("txn_id"), "txn_type", "Amount", "source_file", "file_time", "processedAt",
        F.explode("fraud_flags").alias("flag"),
    )
    return a.select(
        F.concat(F.col("txn_id"), F.lit("_"), F.col("flag")).alias("id"),
        F.col("flag").alias("alertType"),
        "txn_id",
        F.col("Amount").alias("amount"),
        F.col("txn_type").alias("txnType"),
        F.col("source_file").alias("sourceFile"),
        F.col("processedAt").alias("alertTime"),
        "file_time",
    )


def batch_alerts(resolved: DataFrame, existing: DataFrame | None = None, keep_file_time: bool = False) -> DataFrame:
    """Batch alert documents upserted by alert id: the latest line version wins.

    An alert is never retracted: a newer version of a line that fires no rule
    leaves the older alert in place. ``existing`` carries ``file_time``.
    """
    updates = alert_rows(resolved)
    if existing is not None:
        updates = existing.select(*ALERT_COLUMNS, "file_time").unionByName(updates)
    order = F.struct(F.col("file_time"), F.col("sourceFile"), F.col("amount"))
    cols = [*ALERT_COLUMNS, "file_time"] if keep_file_time else list(ALERT_COLUMNS)
    return keyed_upsert(updates, ["id"], order).select(*cols)


def unrouted_rows(resolved: DataFrame) -> DataFrame:
    """Accepted lines of channels that are not stored (IMPS, NEFT, UNKNOWN), repeats kept."""
    return accepted(resolved).filter(~F.col("txn_type").isin(*config.STORED_CHANNELS)).select(
        "id", "txn_type", "Amount", "fraud_flags", "source_file", "file_time"
    )


def reject_rows(resolved: DataFrame) -> DataFrame:
    """Lines whose chosen amount text is not a plain decimal number."""
    return resolved.filter(F.col("rejected")).select(
        "source_file", "file_time", "txn_type", "raw_amount", F.lit("bad_amount").alias("reason")
    )


def ingest_metrics(resolved: DataFrame) -> DataFrame:
    """Per processed file: lines read, lines for stored channels, rejects and alerts."""
    stored_channel = F.col("txn_type").isin(*config.STORED_CHANNELS)
    return resolved.groupBy("source_file").agg(
        F.first("txn_type").alias("channel"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(~F.col("rejected") & stored_channel).alias("stored"),
        F.count_if(F.col("rejected")).alias("rejected"),
        F.coalesce(F.sum(F.when(~F.col("rejected"), F.size("fraud_flags"))), F.lit(0)).cast("long").alias("alerts"),
    )


def duplicate_versions(resolved: DataFrame) -> DataFrame:
    """Feed ids of stored channels that arrive with several differing contents."""
    lines = accepted(resolved).filter(F.col("txn_type").isin(*config.STORED_CHANNELS) & F.col("has_feed_id"))
    content = F.sha2(F.to_json(F.struct(*RAW_COLUMNS)), 256)  # a digest, as both distinct counts carry it along
    return (
        lines.groupBy("txn_type", "id")
        .agg(
            F.count_distinct(content).alias("versions"),
            F.count_distinct("source_file").alias("files"),
            F.min("file_time").alias("first_file_time"),
            F.max("file_time").alias("last_file_time"),
        )
        .filter(F.col("versions") >= 2)
    )


def late_arrivals(atm_lines: DataFrame, upi_lines: DataFrame) -> DataFrame:
    """Per channel and landing date: lines, parsed lines, lines landing over a day late."""
    events = atm_lines.select(
        F.lit("ATM").alias("channel"), "file_time", feed_timestamp(F.col("TransactionTime")).alias("event_time")
    ).unionByName(
        upi_lines.select(F.lit("UPI").alias("channel"), "file_time", feed_timestamp(F.col("TxnTimestamp")).alias("event_time"))
    )
    lag_hours = (F.unix_micros("file_time") - F.unix_micros("event_time")) / F.lit(3_600_000_000.0)
    return (
        events.withColumn("lag_hours", lag_hours)
        .groupBy("channel", F.to_date("file_time").alias("landing_date"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("event_time").alias("parsed_lines"),
            F.count_if(F.col("lag_hours") > 24).alias("late_lines"),
            F.max("lag_hours").alias("max_late_hours"),
        )
    )
