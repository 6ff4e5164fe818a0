"""Quality checks, operational reports, customer groups, sketches, learned views
and star-schema facts over a lakehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosha.operators import analytics, graphs, learning, quality, sketches, star, warehouse
from kosha.operators import customer360 as c360
from kosha.operators import gold, merges
from kosha.plans.customer_jobs import activity_with_dates, monthly_flow, staged_customers
from kosha.plans.ingest_jobs import run_time
from kosha.plans.lake_jobs import build_lake, calendar_dates
from kosha.sources.sinks import materialize
from kosha.sources.tables import ensure_utc, read_table


# Constraint checks ----------------------------------------------------------------


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """NULL or repeated keys in the warehouse tables whose keys the database enforces."""
    lake = build_lake(spark, folder, shared=True)
    customer_dim = read_table(spark, folder, "customer_dim")
    checks = [
        ("DimCustomer", warehouse.wh_dim_customer(gold.dim_customer(lake.transactions("customer_id"))), "CustomerID"),
        ("DimCustomerCurrent", customer_dim.filter(F.col("IsActive") == 1), "CustomerID"),
        ("DimAccount", read_table(spark, folder, "account_dim"), "AccountNumber"),
        ("FactTransactions", lake.wh_fact, "TransactionID"),
        ("FactCustomerActivity", read_table(spark, folder, "customer_activity"), "ActivityKey"),
        ("DimBranch", read_table(spark, folder, "branches"), "BranchCode"),
    ]
    return quality.primary_key_violations(checks)


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Fact references with no parent row."""
    lake = build_lake(spark, folder, columns=("transaction_id", "customer_id", "account_number", "txn_timestamp"))
    activity = read_table(spark, folder, "customer_activity")
    customers = read_table(spark, folder, "customer_dim")
    accounts = read_table(spark, folder, "account_dim")
    calendar = warehouse.dim_calendar(calendar_dates(lake.transactions("txn_timestamp"), activity))
    fact = lake.wh_fact
    checks = [
        ("activity_customer", activity, "CustomerID", customers, "CustomerID"),
        ("activity_date", activity, "ActivityDateKey", calendar, "DateKey"),
        ("txn_customer", fact, "CustomerID", customers, "CustomerID"),
        ("txn_account", fact, "AccountNumber", accounts, "AccountNumber"),
        ("txn_date", fact, "DateKey", lake.wh_dim_date, "DateKey"),
        ("fraud_txn", lake.wh_fraud, "TransactionID", fact, "TransactionID"),
    ]
    return quality.foreign_key_violations(checks)


def column_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Values of the declared transaction fact that break its column rules."""
    return quality.column_violations(warehouse.declared_transactions(
        build_lake(spark, folder).transactions(*warehouse.WIDE_SOURCE)))


# Reports --------------------------------------------------------------------------


def customer_channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: ATM and UPI counts and values and the UPI share."""
    return analytics.customer_channel_mix(build_lake(spark, folder).transactions("customer_id", "channel", "amount"))


def atm_daily_withdrawals(spark: SparkSession, folder: str) -> DataFrame:
    """Successful cash withdrawals per ATM and day, for cash planning."""
    return analytics.atm_daily_withdrawals(build_lake(spark, folder).transactions(
        "atm_id", "txn_timestamp", "txn_type", "status", "amount", channel="ATM"))


def alert_rollup_by_channel_type(spark: SparkSession, folder: str) -> DataFrame:
    """Alert counts and amounts by channel and rule with subtotals and a total."""
    return analytics.alert_rollup(build_lake(spark, folder).silver_alerts)


def customer_event_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's transactions and activities as one numbered timeline."""
    txns = build_lake(spark, folder).transactions(
        "customer_id", "txn_timestamp", "channel", "transaction_id", "amount", "txn_type")
    return analytics.customer_event_timeline(txns, read_table(spark, folder, "customer_activity"))


def activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Customer activity split into sessions at gaps of more than 30 minutes."""
    ensure_utc(spark)
    return analytics.activity_sessions(read_table(spark, folder, "customer_activity"))


# Customer groups ------------------------------------------------------------------


def shared_device_customer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Customers connected through shared payment devices (possible rings or mules)."""
    ensure_utc(spark)
    upi = read_table(spark, folder, "upi_rows").select("CustomerID", "DeviceID").filter(
        F.col("CustomerID").isNotNull() & F.col("DeviceID").isNotNull())
    return graphs.connected_groups(upi, "CustomerID", "DeviceID")


def joint_account_households(spark: SparkSession, folder: str) -> DataFrame:
    """Households of customers connected through jointly held accounts."""
    ensure_utc(spark)
    pairs = read_table(spark, folder, "account_snapshots").select("AccountNumber", "CustomerID").unionByName(
        read_table(spark, folder, "account_dim").select("AccountNumber", "CustomerID")
    ).filter(F.col("CustomerID").isNotNull() & F.col("AccountNumber").isNotNull())
    return graphs.connected_groups(pairs, "CustomerID", "AccountNumber")


# Sketches -------------------------------------------------------------------------


def approx_distinct_devices_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct payment devices per customer."""
    ensure_utc(spark)
    upi = read_table(spark, folder, "upi_rows").filter(F.col("CustomerID").isNotNull())
    return sketches.distinct_estimate(upi, "CustomerID", "DeviceID").withColumnRenamed("estimate", "devices_estimate")


def approx_amount_quantiles_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate amount quantiles per channel, for threshold tuning."""
    return sketches.amount_quantiles(build_lake(spark, folder).transactions("channel", "amount"), "channel", "amount")


def approx_top_payees(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy-hitter payees by number of UPI payments."""
    ensure_utc(spark)
    return sketches.heavy_hitters(read_table(spark, folder, "upi_rows").select("PayeeUPI"), "PayeeUPI")


# Learned views --------------------------------------------------------------------


def customer_segment_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Customer segments learned from spending, savings, channel use and logins."""
    lake = build_lake(spark, folder, shared=True)
    features = learning.customer_features(
        c360.customer_txn_agg(monthly_flow(lake)),
        analytics.customer_channel_mix(lake.transactions("customer_id", "channel", "amount")),
        c360.customer_activity_agg(activity_with_dates(spark, folder, lake)),
    )
    return learning.segment_customers(features)


def transaction_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction scored against the customer's own history."""
    return learning.anomaly_scores(materialize(build_lake(spark, folder).transactions(
        "transaction_id", "customer_id", "channel", "amount", "txn_timestamp"), "scored-transactions"))


# Star schema ----------------------------------------------------------------------


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    return merges.scd2_customer(read_table(spark, folder, "customer_dim"), staged_customers(spark, folder), run_time())


def star_fact_activity_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each activity with the customer version valid when it happened."""
    ensure_utc(spark)
    return star.star_activity(read_table(spark, folder, "customer_activity"), customer_history(spark, folder))


def star_fact_transaction_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The star transaction fact with date, customer-version, account and branch keys."""
    lake = build_lake(spark, folder)
    versions = star.customer_versions(customer_history(spark, folder))
    dim = merges.merge_account_changes(read_table(spark, folder, "account_dim"),
                                       merges.one_account_per_key(merges.latest_snapshot(
                                           read_table(spark, folder, "account_snapshots"))))
    accounts = gold.surrogate_keys(dim.select(F.col("AccountNumber").alias("account_number")),
                                   dim.limit(0).select(F.col("AccountNumber").alias("account_number")),
                                   key="account_number", key_name="AccountKey") \
        .withColumnRenamed("account_number", "AccountNumber")
    branches = warehouse.conform_branches(read_table(spark, folder, "branches"))
    activity = read_table(spark, folder, "customer_activity")
    wide = warehouse.wh_fact_transactions_wide(lake.transactions(*warehouse.WIDE_SOURCE), star.TRANSACTION_COLUMNS)
    calendar = warehouse.dim_calendar(calendar_dates(wide.select(F.col("_txn_timestamp").alias("txn_timestamp")), activity))
    return star.star_transactions(wide, versions, accounts, branches, calendar, run_time())
