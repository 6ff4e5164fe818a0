"""Gold facts and dimensions built from the silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kosha import config
from kosha.functions.sequence import global_row_number

FACT_COLUMNS = ("transaction_id", "customer_id", "account_number", "amount", "txn_type",
                "txn_timestamp", "status", "atm_id", "location")


def fact_transactions(transactions: DataFrame) -> DataFrame:
    """ATM and UPI rows, duplicates kept; UPI rows carry the payer handle as ``atm_id``.

    ``transactions`` here and below are silver rows of both channels in one frame. The fact lacks the columns that they lack.
    """
    if "atm_id" in transactions.columns:
        transactions = transactions.withColumn("atm_id", F.when(F.col("channel") == "UPI", F.col("payer_upi")).otherwise(
            F.col("atm_id")))
    return transactions.select(*[c for c in FACT_COLUMNS if c in transactions.columns])


def fact_fraud_alerts(silver_alerts: DataFrame) -> DataFrame:
    return silver_alerts.select("alert_id", "alert_type", "txn_id", "amount", "txn_type", "source_file", "alert_time")


def fraud_severity(count_col: str = "fraud_count"):
    c = F.col(count_col)
    return (
        F.when(c >= config.SEVERITY_HIGH_COUNT, F.lit("HIGH"))
        .when(c >= config.SEVERITY_MEDIUM_COUNT, F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


def fraud_detection(silver_alerts: DataFrame) -> DataFrame:
    """Alerts per transaction and alert date; the amount is summed once per alert."""
    return (
        silver_alerts.groupBy("txn_id", F.to_date("alert_time").alias("fraud_date"))
        .agg(F.count(F.lit(1)).alias("fraud_count"), F.sum("amount").alias("total_fraud_amount"))
        .withColumn("fraud_severity", fraud_severity())
    )


def dim_customer(transactions: DataFrame) -> DataFrame:
    """Distinct customer ids seen in transactions (NULL included); the name is a copy of the id."""
    ids = transactions.select("customer_id").distinct()
    return ids.select("customer_id", F.col("customer_id").alias("customer_name"))


def dim_account(transactions: DataFrame) -> DataFrame:
    """Distinct accounts with the constant type ``Savings`` and ``is_active`` 1."""
    acc = transactions.select("account_number").distinct()
    return acc.select("account_number", F.lit("Savings").alias("account_type"), F.lit(1).alias("is_active"))


def dim_account_owner(transactions: DataFrame) -> DataFrame:
    """Distinct (account, customer) pairs with the constants ``Savings`` and ``Active``."""
    pairs = transactions.select("account_number", "customer_id").distinct()
    return pairs.select("account_number", "customer_id", F.lit("Savings").alias("AccountType"),
                        F.lit("Active").alias("Status"))


def dim_timestamp(fact: DataFrame) -> DataFrame:
    """One row per distinct transaction timestamp (NULL included) with its calendar parts."""
    ts = fact.select(F.col("txn_timestamp").alias("date")).distinct()
    return ts.select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.date_format("date", "EEEE").alias("day_of_week"),
    )


def surrogate_keys(new_ids: DataFrame, existing: DataFrame, key: str = "customer_id",
                   key_name: str = "customer_key") -> DataFrame:
    """Stable integer keys: existing ids keep or take keys 1..n, new ids follow in ascending order.

    ``existing`` either carries ``key_name`` (keys are kept) or only ids, which
    are numbered 1..n in ascending binary order. Numbering runs over range
    partitions, so no single task sorts the dimension, and feeding the output
    back as ``existing`` keeps every key.
    """
    ids = existing.filter(F.col(key).isNotNull())
    if key_name in existing.columns:
        kept = ids.groupBy(key).agg(F.min(key_name).alias(key_name))
    else:
        kept = global_row_number(ids.select(key).distinct(), [F.col(key)], name=key_name)
    offset = kept.agg(F.max(key_name)).first()[0] or 0
    new = (
        new_ids.select(F.col(key)).filter(F.col(key).isNotNull()).distinct()
        .join(kept.select(key), key, "left_anti")
    )
    numbered_new = global_row_number(new, [F.col(key)], name=key_name).withColumn(
        key_name, F.col(key_name) + F.lit(offset)
    )
    return (
        kept.select(key, F.col(key_name).cast("long").alias(key_name), F.lit(False).alias("is_new"))
        .unionByName(numbered_new.select(key, F.col(key_name).cast("long").alias(key_name), F.lit(True).alias("is_new")))
    )
