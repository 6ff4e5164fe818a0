"""Silver conformance: bronze rows renamed, typed and tidied, nothing filtered.

Each table is one ``select`` so Spark's case-insensitive names (``Amount``
versus ``amount``) never collide, and the whole layer is a projection over
the bronze scan with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kosha.functions.parsing import feed_timestamp, trim_spaces

ATM_COLUMNS = ("transaction_id", "customer_id", "account_number", "atm_id", "amount", "txn_type",
               "channel", "txn_timestamp", "status", "location", "processed_at", "fraud_flags")
UPI_COLUMNS = ("transaction_id", "event_id", "customer_id", "account_number", "amount", "txn_type",
               "channel", "txn_timestamp", "status", "payer_upi", "payee_upi", "device_id", "location",
               "processed_at", "fraud_flags")
ALERT_COLUMNS = ("alert_id", "alert_type", "txn_id", "amount", "txn_type", "source_file", "alert_time")


def transaction_fields() -> dict[str, Column]:
    """Silver's transaction columns as expressions over bronze rows of either channel.

    An ATM row takes the feed's own amount when present (NULL if not a number), a UPI row the resolved one. The
    transaction id is the feed's, NULL when only an event id came.
    """
    def of(atm: Column | None, upi: Column | None) -> Column:
        return F.when(F.col("txn_type") == "ATM", F.lit(None) if atm is None else atm).otherwise(
            F.lit(None) if upi is None else upi)

    c = F.col
    feed_amount = trim_spaces(c("TransactionAmount")).try_cast("double")
    return {
        "transaction_id": of(c("TransactionID"), c("TxnID")),
        "event_id": of(None, c("EventID")),
        "customer_id": c("CustomerID"),
        "account_number": c("AccountNumber"),
        "atm_id": of(c("ATMID"), None),
        "amount": of(F.when(c("TransactionAmount").isNotNull(), feed_amount).otherwise(c("Amount")), c("Amount")),
        "txn_type": F.coalesce(of(c("TransactionType"), c("TxnType")), c("txn_type")),
        "channel": c("txn_type"),
        "txn_timestamp": feed_timestamp(of(c("TransactionTime"), c("TxnTimestamp"))),
        "status": c("Status"),
        "payer_upi": of(None, c("PayerUPI")),
        "payee_upi": of(None, c("PayeeUPI")),
        "device_id": of(None, c("DeviceID")),
        "location": of(trim_spaces(c("Location")), c("GeoLocation")),
        "processed_at": c("processedAt"),
        "fraud_flags": c("fraud_flags"),
    }


def _conformed(bronze: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    fields = transaction_fields()
    return bronze.select(*[fields[name].alias(name) for name in columns])


def silver_atm(bronze_atm: DataFrame) -> DataFrame:
    return _conformed(bronze_atm, ATM_COLUMNS)


def silver_upi(bronze_upi: DataFrame) -> DataFrame:
    return _conformed(bronze_upi, UPI_COLUMNS)


def stacked(atm: DataFrame, upi: DataFrame) -> DataFrame:
    """The two silver tables as one, columns that a channel lacks being NULL."""
    return atm.unionByName(upi, allowMissingColumns=True)


def silver_alerts(bronze_alerts: DataFrame) -> DataFrame:
    """Batch alerts in snake case."""
    return bronze_alerts.select(
        F.col("id").alias("alert_id"),
        F.col("alertType").alias("alert_type"),
        "txn_id",
        F.col("amount").cast("double").alias("amount"),
        F.col("txnType").alias("txn_type"),
        F.col("sourceFile").alias("source_file"),
        F.col("alertTime").cast("timestamp").alias("alert_time"),
    )
