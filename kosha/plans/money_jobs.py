"""Jobs that follow money and risk between customers, with reference SQL for those that SQL can state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosha import config
from kosha.operators import customer360, movements
from kosha.operators.circular_payments import circular_payments as payment_loops
from kosha.operators.money_trail import money_trail
from kosha.operators.movements import succeeded
from kosha.operators.network_risk import network_scores
from kosha.plans.fraud_jobs import decoded_events
from kosha.plans.lake_jobs import build_lake
from kosha.plans.movement_jobs import SPLIT_PAYMENT_ALERTS_SQL
from kosha.plans.reference_sql import SILVER_CTE, TXN_EVENT_DECODE_SQL, with_ctes
from kosha.sources.sinks import materialize
from kosha.sources.tables import read_table
from kosha.streaming.fraud_streams import failed_login_windows


def flagged_money_trail(spark: SparkSession, folder: str) -> DataFrame:
    """UPI payments that fraud rules flagged, and all that pass their money on within a day each."""
    columns = ("transaction_id", "event_id", "payer_upi", "payee_upi", "amount", "txn_timestamp")
    payments = build_lake(spark, folder).transactions(*columns, "status", "fraud_flags", channel="UPI").filter(succeeded())
    rows = materialize(payments.select(*columns, (F.size("fraud_flags") > 0).alias("flagged")), "upi-payments")
    return money_trail(rows, F.col("flagged")).select(*columns, "hops")


def circular_payments(spark: SparkSession, folder: str) -> DataFrame:
    """UPI payments whose money comes back to the payer within a month, a common laundering pattern."""
    columns = ("transaction_id", "event_id", "payer_upi", "payee_upi", "amount", "txn_timestamp")
    payments = build_lake(spark, folder).transactions(*columns, "status", channel="UPI").filter(succeeded())
    return payment_loops(materialize(payments.select(*columns), "upi-payments"))


def network_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's fraud risk from their own alerts and from those of customers who share devices or accounts with them."""
    lake = build_lake(spark, folder, shared=True, columns=("transaction_id", "customer_id", "device_id"))
    own = customer360.customer_fraud_score(lake.wh_fact, lake.wh_fraud).filter("CustomerID is not null")
    devices = lake.transactions("customer_id", "device_id", channel="UPI").dropna().groupBy(
        F.col("customer_id").alias("customer"), F.struct(F.lit("device").alias("kind"), F.col("device_id").alias("id")).alias("place")).agg(
        F.count(F.lit(1)).cast("double").alias("weight"))
    accounts = read_table(spark, folder, "account_snapshots").select("CustomerID", "AccountNumber").union(
        read_table(spark, folder, "account_dim").select("CustomerID", "AccountNumber")).dropna().distinct()
    links = devices.unionByName(accounts.select(
        F.col("CustomerID").alias("customer"), F.struct(F.lit("account").alias("kind"), F.col("AccountNumber").alias("id")).alias("place"),
        F.lit(1.0).alias("weight")))
    scores = network_scores(own.select(F.col("CustomerID").alias("customer"), F.col("FraudScore").alias("own_score")), materialize(links, "customer-places"))
    return scores.withColumnRenamed("customer", "CustomerID")


def fraud_cases(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts of all detectors as one case per customer and period, so that investigators work from one list."""
    lake = build_lake(spark, folder, columns=("customer_id", "txn_timestamp", "amount", "fraud_flags", "status"))

    def signals(df: DataFrame, customer: str, at: str, kind: str, amount: str | None = None) -> DataFrame:
        return df.select(F.col(customer).alias("CustomerID"), F.col(at).alias("at"), F.lit(kind).alias("kind"),
                         (F.col(amount) if amount else F.lit(0.0)).alias("amount"))

    flagged = lake.transactions("customer_id", "txn_timestamp", "amount", "fraud_flags").filter(F.size("fraud_flags") > 0)
    events = decoded_events(spark, folder).filter(F.col("amount") >= config.RealtimeRules().very_high_amount).dropDuplicates(["event_id"])
    bursts = failed_login_windows(read_table(spark, folder, "customer_activity")).filter("failures >= 3")
    split = movements.split_payments(lake.transactions("customer_id", "amount", "status", "txn_timestamp"))
    return movements.fraud_cases(signals(flagged, "customer_id", "txn_timestamp", "FLAGGED", "amount").unionByName(
        signals(events, "customer_id", "published_at", "REAL_TIME", "amount")).unionByName(
        signals(bursts, "CustomerID", "first_at", "LOGIN_BURST")).unionByName(
        signals(split, "CustomerID", "first_at", "SPLIT_PAYMENTS")))


def money_holding_times(spark: SparkSession, folder: str) -> DataFrame:
    """How long money stays in each account before it leaves again, to find accounts that only pass money on."""
    return movements.holding_times(build_lake(spark, folder).transactions("account_number", "amount", "txn_type", "status", "txn_timestamp"))


FRAUD_CASES_SQL = with_ctes(SILVER_CTE, f""",
signals AS (
  SELECT customer_id, txn_timestamp AS noticed, 'FLAGGED' AS kind, amount FROM silver_atm WHERE len(fraud_flags) > 0
  UNION ALL SELECT customer_id, txn_timestamp, 'FLAGGED', amount FROM silver_upi WHERE len(fraud_flags) > 0
  UNION ALL SELECT customer_id, published_at, 'REAL_TIME', amount FROM (SELECT DISTINCT event_id, customer_id, published_at, amount FROM ({TXN_EVENT_DECODE_SQL}) WHERE amount >= 100000)
  UNION ALL SELECT CustomerID, min(CAST(ActivityAtUtc AS TIMESTAMP)), 'LOGIN_BURST', 0 FROM customer_activity WHERE upper(rtrim(ActivityType, ' ')) = 'FAILED_LOGIN'
            GROUP BY CustomerID, time_bucket(INTERVAL 10 MINUTE, CAST(ActivityAtUtc AS TIMESTAMP)) HAVING count(*) >= 3
  UNION ALL SELECT customer, first_at, 'SPLIT_PAYMENTS', 0 FROM ({SPLIT_PAYMENT_ALERTS_SQL}) AS split(customer, alert_date, peak, first_at)),
marked AS (SELECT *, coalesce(noticed > lag(noticed) OVER w + INTERVAL 168 HOURS, true) AS opens FROM signals WHERE customer_id IS NOT NULL AND noticed IS NOT NULL
           WINDOW w AS (PARTITION BY customer_id ORDER BY noticed)),
numbered AS (SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY customer_id ORDER BY noticed RANGE UNBOUNDED PRECEDING) AS case_no FROM marked)
SELECT customer_id, min(noticed), max(noticed), count(*), string_agg(DISTINCT kind, ',' ORDER BY kind),
       CAST(sum(coalesce(CAST(amount AS DECIMAL(18,2)), 0)) AS DECIMAL(28,2)) FROM numbered GROUP BY customer_id, case_no""")

FLAGGED_MONEY_TRAIL_SQL = "WITH RECURSIVE " + SILVER_CTE.strip() + """,
payments AS (SELECT transaction_id, event_id, payer_upi, payee_upi, amount, txn_timestamp, len(fraud_flags) > 0 AS flagged FROM silver_upi
             WHERE payer_upi IS NOT NULL AND payee_upi IS NOT NULL AND txn_timestamp IS NOT NULL AND upper(rtrim(status, ' ')) = 'SUCCESS'),
arrivals AS (SELECT payee_upi AS handle, txn_timestamp AS arrived, 0 AS hops FROM payments WHERE flagged
             UNION
             SELECT payee_upi, txn_timestamp, hops + 1 FROM arrivals JOIN payments
             ON payer_upi = handle AND txn_timestamp > arrived AND txn_timestamp <= arrived + INTERVAL 24 HOURS)
SELECT transaction_id, event_id, payer_upi, payee_upi, amount, txn_timestamp, 0 FROM payments WHERE flagged
UNION ALL
SELECT transaction_id, event_id, payer_upi, payee_upi, amount, txn_timestamp, least_hops FROM (
  SELECT *, (SELECT min(hops) + 1 FROM arrivals WHERE handle = payer_upi AND arrived < txn_timestamp AND arrived >= txn_timestamp - INTERVAL 24 HOURS) AS least_hops
  FROM payments WHERE NOT flagged) WHERE least_hops IS NOT NULL"""

CIRCULAR_PAYMENTS_SQL = "WITH RECURSIVE " + SILVER_CTE.strip() + """,
payments AS (SELECT transaction_id, event_id, payer_upi, payee_upi, amount, txn_timestamp FROM silver_upi
             WHERE payer_upi <> payee_upi AND txn_timestamp IS NOT NULL AND upper(rtrim(status, ' ')) = 'SUCCESS'),
walks AS (SELECT payer_upi AS home, payee_upi AS first_payee, txn_timestamp AS begun, payee_upi AS handle, txn_timestamp AS arrived, 1 AS hops FROM payments
          UNION
          SELECT home, first_payee, begun, payee_upi, txn_timestamp, hops + 1 FROM walks JOIN payments
          ON payer_upi = handle AND txn_timestamp > arrived AND txn_timestamp <= begun + INTERVAL 720 HOURS WHERE handle <> home),
loops AS (SELECT home, first_payee, begun, min(hops) AS hops, min(arrived) AS returned_at FROM walks WHERE handle = home GROUP BY ALL)
SELECT payments.*, hops, returned_at FROM payments JOIN loops ON payer_upi = home AND payee_upi = first_payee AND txn_timestamp = begun"""
