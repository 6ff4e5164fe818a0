"""Customer 360 jobs and warehouse dimension merges over a lakehouse folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kosha import config
from kosha.operators import customer360 as c360
from kosha.operators import merges, warehouse
from kosha.plans.ingest_jobs import run_time
from kosha.plans.lake_jobs import Lake, build_lake, calendar_dates
from kosha.sources.sinks import load_table
from kosha.sources.tables import ensure_utc, read_table


def as_of_date(value: str = config.DEFAULT_AS_OF) -> Column:
    return F.lit(value).cast("date")


# Merges --------------------------------------------------------------------------


def staged_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """One source row per account of the latest account snapshot."""
    return merges.one_account_per_key(merges.latest_snapshot(read_table(spark, folder, "account_snapshots")))


def staged_customers(spark: SparkSession, folder: str) -> DataFrame:
    """One source row per customer of the latest customer snapshot."""
    return merges.one_customer_per_key(merges.latest_snapshot(read_table(spark, folder, "customer_snapshots")))


def account_sync_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the next account dimension after the daily account merge."""
    ensure_utc(spark)
    return load_table(merges.merge_account_changes(read_table(spark, folder, "account_dim"), staged_accounts(spark, folder)),
                      "warehouse/DimAccount")


def account_upsert_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the next account dimension after a type 1 upsert of staged accounts."""
    ensure_utc(spark)
    return load_table(merges.merge_account_upsert(read_table(spark, folder, "account_dim"), staged_accounts(spark, folder)),
                      "warehouse/DimAccount")


def customer_sync_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the next customer dimension after the expire-only daily merge."""
    ensure_utc(spark)
    return load_table(merges.merge_customer_expire(read_table(spark, folder, "customer_dim"), staged_customers(spark, folder),
                                                   run_time()), "warehouse/DimCustomer")


def scd2_customer_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the next customer dimension after a type 2 history merge."""
    ensure_utc(spark)
    return load_table(merges.scd2_customer(read_table(spark, folder, "customer_dim"), staged_customers(spark, folder),
                                           run_time()), "warehouse/DimCustomerHistory")


def customer_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """New, renamed and missing customers between consecutive snapshots."""
    ensure_utc(spark)
    snaps = read_table(spark, folder, "customer_snapshots")
    keyed = snaps.filter(F.col("CustomerID").isNotNull())
    per_date = keyed.groupBy("snapshot_date", "CustomerID").agg(
        F.min(F.struct(F.col("FullName").isNull().alias("n"), "FullName")).alias("s")
    ).select("snapshot_date", "CustomerID", "s.FullName")
    ch = merges.snapshot_changes(per_date, "CustomerID", ["FullName"], snaps)
    return ch.select("snapshot_date", "CustomerID", "change_type", F.col("old_FullName").alias("old_name"),
                     F.col("new_FullName").alias("new_name"))


def account_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """New, changed and missing accounts between consecutive snapshots."""
    ensure_utc(spark)
    snaps = read_table(spark, folder, "account_snapshots")
    keyed = snaps.filter(F.col("AccountNumber").isNotNull())
    per_date = keyed.groupBy("snapshot_date", "AccountNumber").agg(
        F.min(F.struct(F.col("CustomerID").isNull().alias("n"), "CustomerID", "Status", "AccountType")).alias("s")
    ).select("snapshot_date", "AccountNumber", "s.CustomerID", "s.Status", "s.AccountType")
    ch = merges.snapshot_changes(per_date, "AccountNumber", ["CustomerID", "Status", "AccountType"], snaps)
    return ch.select(
        "snapshot_date", "AccountNumber", "change_type",
        F.col("old_CustomerID").alias("old_customer"), F.col("new_CustomerID").alias("new_customer"),
        F.col("old_Status").alias("old_status"), F.col("new_Status").alias("new_status"),
        F.col("old_AccountType").alias("old_type"), F.col("new_AccountType").alias("new_type"),
    )


# Customer 360 --------------------------------------------------------------------


def monthly_flow(lake: Lake) -> DataFrame:
    return c360.customer_monthly_flow(c360.join_txn_date(lake.wh_fact, lake.wh_dim_date))


def activity_with_dates(spark: SparkSession, folder: str, lake: Lake) -> DataFrame:
    activity = read_table(spark, folder, "customer_activity")
    calendar = warehouse.dim_calendar(calendar_dates(lake.transactions("txn_timestamp"), activity))
    return c360.join_activity_date(warehouse.conform_activity(activity), calendar)


def customer_monthly_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly spend and savings per customer from dated warehouse transactions."""
    return monthly_flow(build_lake(spark, folder, shared=True))


def customer_txn_agg(spark: SparkSession, folder: str) -> DataFrame:
    """Average monthly spend and savings and the balance per customer."""
    return c360.customer_txn_agg(monthly_flow(build_lake(spark, folder, shared=True)))


def product_agg(spark: SparkSession, folder: str, dim: DataFrame | None = None) -> DataFrame:
    if dim is None:
        dim = merges.merge_account_changes(read_table(spark, folder, "account_dim"), staged_accounts(spark, folder))
    latest = merges.latest_snapshot(read_table(spark, folder, "account_snapshots"))
    staging = latest.filter(F.col("AccountNumber").isNotNull()).select(
        "AccountNumber", "CustomerID", "Status", "AccountType").distinct()
    return c360.customer_product_agg(c360.join_account_staging(dim, staging))


def customer_product_agg(spark: SparkSession, folder: str) -> DataFrame:
    """Active accounts per customer: all, savings and loan."""
    ensure_utc(spark)
    return product_agg(spark, folder)


def customer_fraud_agg(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud cases, amount and first and last fraud dates per customer."""
    lake = build_lake(spark, folder, shared=True)
    return c360.customer_fraud_agg(lake.wh_fraud, lake.wh_fact)


def customer_activity_agg(spark: SparkSession, folder: str) -> DataFrame:
    """Activity totals per customer, most logins first."""
    lake = build_lake(spark, folder)
    return c360.customer_activity_agg(activity_with_dates(spark, folder, lake))


def customer_recent_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Latest activity date and logins over the last 30 days per customer."""
    lake = build_lake(spark, folder)
    return c360.customer_recent_logins(activity_with_dates(spark, folder, lake), as_of_date())


def customer_fraud_score(spark: SparkSession, folder: str) -> DataFrame:
    """Placeholder fraud score per customer."""
    lake = build_lake(spark, folder, shared=True, columns=("transaction_id", "customer_id"))
    return c360.customer_fraud_score(lake.wh_fact, lake.wh_fraud)


def customer_360_view(spark: SparkSession, folder: str) -> DataFrame:
    """One Customer 360 row per customer version, views registered for SQL."""
    lake = build_lake(spark, folder, shared=True)
    customers = merges.scd2_customer(read_table(spark, folder, "customer_dim"), staged_customers(spark, folder),
                                     run_time())
    products = product_agg(spark, folder)
    fraud = c360.customer_fraud_agg(lake.wh_fraud, lake.wh_fact)
    score = c360.customer_fraud_score(lake.wh_fact, lake.wh_fraud)
    logins = c360.customer_recent_logins(activity_with_dates(spark, folder, lake), as_of_date())
    register_views({"vCustomerProductAgg": products, "vCustomerFraudAgg": fraud, "vCustomerFraudScore": score,
                    "vCustomerRecentLogins": logins})
    view = c360.customer_360(customers, products, fraud, score, logins)
    register_views({"vCustomer360": view})
    return view


def register_views(views: dict[str, DataFrame]) -> None:
    """Replace the named customer views so SQL users can query them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def top_fraud_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 customers with the largest fraud alert amounts."""
    lake = build_lake(spark, folder, shared=True)
    return c360.top_fraud_customers(c360.customer_fraud_agg(lake.wh_fraud, lake.wh_fact), 20)
