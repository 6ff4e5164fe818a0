"""Warehouse loads: gold tables renamed into the warehouse's shapes, date and
calendar dimensions, and the declared tables filled with their keys and types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kosha.functions.parsing import date_key, money
from kosha.functions.sequence import global_row_number


def dim_date(fact: DataFrame) -> DataFrame:
    """One row per distinct non-null transaction date, keyed ``yyyymmdd``."""
    d = fact.select(F.to_date("txn_timestamp").alias("FullDate")).dropna().distinct()
    return d.select(
        date_key(F.col("FullDate")).alias("DateKey"),
        "FullDate",
        F.year("FullDate").alias("Year"),
        F.quarter("FullDate").alias("Quarter"),
        F.month("FullDate").alias("Month"),
        F.dayofmonth("FullDate").alias("Day"),
    )


def dim_calendar(dates: DataFrame) -> DataFrame:
    """Every day from the earliest to the latest input date, with day and month names.

    ``dates`` has one column ``d`` of dates. Only the two bounds leave the
    aggregate; the day sequence is generated from one row and is as long as
    the covered period, not as the data.
    """
    bounds = dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).filter(F.col("lo").isNotNull())
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("FullDate"))
    return days.select(
        date_key(F.col("FullDate")).alias("DateKey"),
        "FullDate",
        F.dayofmonth("FullDate").cast("tinyint").alias("DayNumber"),
        F.date_format("FullDate", "EEEE").alias("DayName"),
        F.month("FullDate").cast("tinyint").alias("MonthNumber"),
        F.date_format("FullDate", "MMMM").alias("MonthName"),
        F.quarter("FullDate").cast("tinyint").alias("QuarterNumber"),
        F.year("FullDate").cast("smallint").alias("YearNumber"),
    )


def wh_dim_customer(dim: DataFrame) -> DataFrame:
    """Gold customer dimension renamed where the warehouse names exist."""
    return dim.withColumnsRenamed({
        "customer_id": "CustomerID", "full_name": "FullName", "segment": "Segment",
        "effective_from": "EffectiveFrom", "effective_to": "EffectiveTo", "is_current": "IsCurrent",
    })


def wh_dim_account(dim: DataFrame) -> DataFrame:
    """Gold account dimension renamed; ``is_active`` passes through."""
    return dim.withColumnsRenamed({
        "account_number": "AccountNumber", "customer_id": "CustomerID", "status": "Status",
        "account_type": "AccountType",
    })


def wh_fact_transactions(fact: DataFrame) -> DataFrame:
    """The transaction fact with a date key in place of the timestamp. Columns that ``fact`` lacks are left out."""
    columns = {
        "transaction_id": F.col("transaction_id").alias("TransactionID"),
        "txn_timestamp": date_key(F.col("txn_timestamp")).alias("DateKey"),
        "customer_id": F.col("customer_id").alias("CustomerID"),
        "account_number": F.col("account_number").alias("AccountNumber"),
        "txn_type": F.col("txn_type").alias("TxnType"),
        "amount": F.col("amount").alias("Amount"),
        "status": F.col("status").alias("Status"),
        "atm_id": F.col("atm_id").alias("ATMID"),
        "location": F.col("location").alias("Location"),
    }
    return fact.select(*[c for name, c in columns.items() if name in fact.columns])


def wh_fact_fraud(fraud: DataFrame) -> DataFrame:
    return fraud.select(
        F.col("txn_id").alias("TransactionID"),
        F.col("fraud_date").alias("FraudDate"),
        F.col("fraud_severity").alias("FraudSeverity"),
        F.col("fraud_count").alias("FraudCount"),
        F.col("total_fraud_amount").alias("TotalFraudAmount"),
        date_key(F.col("fraud_date")).alias("AlertDateKey"),
    )


def stg_account(owners: DataFrame) -> DataFrame:
    return owners.select(
        F.col("account_number").alias("AccountNumber"),
        F.col("customer_id").alias("CustomerID"),
        F.col("Status"),
        F.col("AccountType"),
    )


def stg_customer(dim: DataFrame) -> DataFrame:
    return dim.select(F.col("customer_id").alias("CustomerID"), F.col("customer_name").alias("FullName"))


WIDE_SOURCE = ("transaction_id", "txn_timestamp", "customer_id", "account_number", "channel", "txn_type", "amount", "status",
               "atm_id", "payer_upi", "payee_upi", "device_id", "location")


def declared_transactions(transactions: DataFrame) -> DataFrame:
    """Silver transactions in the declared fact's columns, before keys are assigned.

    ``_amount`` is the unrounded amount, for range checks, and ``_txn_timestamp`` the time of day that the fact drops.
    """
    return transactions.select(
        F.col("transaction_id").alias("TransactionID"),
        date_key(F.col("txn_timestamp")).alias("DateKey"),
        F.col("customer_id").alias("CustomerID"),
        F.col("account_number").alias("AccountNumber"),
        F.col("channel").alias("Channel"),
        F.col("txn_type").alias("TxnType"),
        money(F.col("amount")).alias("Amount"),
        F.col("status").alias("Status"),
        F.col("atm_id").alias("ATMID"),
        F.col("payer_upi").alias("PayerUPI"),
        F.col("payee_upi").alias("PayeeUPI"),
        F.col("device_id").alias("DeviceID"),
        F.col("location").alias("Location"),
        F.col("amount").alias("_amount"),
        F.col("txn_timestamp").alias("_txn_timestamp"),
    )


WIDE_COLUMNS = ("TransactionID", "DateKey", "CustomerID", "AccountNumber", "Channel", "TxnType", "Amount", "Status", "ATMID",
                "PayerUPI", "PayeeUPI", "DeviceID", "Location")


def wh_fact_transactions_wide(transactions: DataFrame, columns: tuple[str, ...] = WIDE_COLUMNS) -> DataFrame:
    """The declared transaction fact, which keeps channel, UPI handles and device.

    ``TransactionKey`` numbers the rows 1..n over range partitions (order:
    channel, transaction id, then the rest of the row, so equal rows are the
    only ties and they are interchangeable). ``columns`` names those wanted beside
    the key; ``_txn_timestamp`` may be among them.
    """
    rows = declared_transactions(transactions)
    order: list[Column] = [F.col(c) for c in ("Channel", "TransactionID", "DateKey", "CustomerID", "AccountNumber",
                                               "TxnType", "_amount", "Status", "ATMID", "PayerUPI", "PayeeUPI",
                                               "DeviceID", "Location")]
    return global_row_number(rows, order, name="TransactionKey", columns=columns).select("TransactionKey", *columns)


def wh_fact_alerts(alerts: DataFrame) -> DataFrame:
    """The declared fraud fact: one row per batch alert, keyed 1..n by alert id."""
    rows = alerts.select(
        F.col("alert_id").alias("AlertID"),
        F.col("alert_type").alias("AlertType"),
        F.col("txn_id").alias("TxnID"),
        F.col("txn_type").alias("TxnType"),
        money(F.col("amount")).alias("Amount"),
        F.col("source_file").alias("SourceFile"),
        date_key(F.col("alert_time")).alias("AlertDateKey"),
        F.col("alert_time").alias("AlertTime"),
    )
    keyed = global_row_number(rows, [F.col("AlertID")], name="FraudKey")
    return keyed.select("FraudKey", "AlertID", "AlertType", "TxnID", "TxnType", "Amount", "SourceFile",
                        "AlertDateKey", "AlertTime")


# Declared warehouse tables: column, type and default for columns the input omits.
BRANCH_SPEC = (
    ("BranchCode", "string", None), ("BranchName", "string", None), ("City", "string", None),
    ("State", "string", None), ("Country", "string", None),
)
ACTIVITY_SPEC = (
    ("ActivityKey", "bigint", None), ("CustomerID", "string", None), ("ActivityDateKey", "int", None),
    ("Channel", "string", None), ("ActivityType", "string", None), ("ActivityCount", "int", 1),
)


def conform_to_schema(df: DataFrame, spec) -> DataFrame:
    """Cast supplied columns to the declared types; fill omitted ones with their defaults.

    A default applies only to a column the input lacks: a NULL value stays NULL.
    """
    cols = []
    for name, dtype, default in spec:
        if name in df.columns:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(default).cast(dtype).alias(name))
    return df.select(*cols)


def conform_branches(branches: DataFrame) -> DataFrame:
    """The branch dimension with ``BranchKey`` 1..n in ascending ``BranchCode`` order."""
    rows = conform_to_schema(branches, BRANCH_SPEC)
    keyed = global_row_number(rows, [F.col("BranchCode")], name="BranchKey")
    return keyed.select(F.col("BranchKey").cast("int"), "BranchCode", "BranchName", "City", "State", "Country")


def conform_activity(activity: DataFrame) -> DataFrame:
    """The declared activity fact: its six columns with their declared types."""
    return conform_to_schema(activity, ACTIVITY_SPEC)
