"""Jobs on money movements and file deliveries, with reference SQL for those that SQL can state."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosha.operators import analytics, movements, notifications, warehouse
from kosha.plans.ingest_jobs import decoded_messages
from kosha.plans.lake_jobs import build_lake
from kosha.plans.reference_sql import INGEST_MESSAGE_DECODE_SQL, BLOB_EVENT_ROUTER_SQL, SILVER_CTE, with_ctes
from kosha.sources.tables import FEED_TABLES, ensure_utc, read_table

_FACT = ("account_number", "customer_id", "amount", "txn_type", "status", "txn_timestamp")


def dormant_account_reactivation(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that wake up and move a large amount within a week, a common mule pattern."""
    fact = build_lake(spark, folder).transactions("account_number", "amount", "status", "txn_timestamp")
    return movements.reactivated_accounts(read_table(spark, folder, "account_balances"), fact)


def split_payment_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who move more than the high-value limit within 24 hours in pieces that each stay below it."""
    return movements.split_payments(build_lake(spark, folder).transactions("customer_id", "amount", "status", "txn_timestamp"))


def account_balance_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Core banking balances against the movements the lake has stored, to find lost or unexplained money."""
    return movements.reconciled_balances(read_table(spark, folder, "account_balances"), build_lake(spark, folder).transactions(*_FACT))


def branch_cash_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each branch's daily cash withdrawals for the next two weeks, with a backtest on the last four."""
    cash = build_lake(spark, folder).transactions("atm_id", "txn_timestamp", "txn_type", "status", "amount", channel="ATM")
    return movements.branch_forecast(analytics.atm_daily_withdrawals(cash), warehouse.conform_branches(
        read_table(spark, folder, "branches")), "2025-06-03", "2025-06-30", "2025-07-14")


def customer_attrition_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each customer is to go silent in the coming month, for retention work."""
    payments = build_lake(spark, folder).transactions("customer_id", "txn_timestamp").toDF("CustomerID", "at")
    events = payments.unionByName(read_table(spark, folder, "customer_activity").select("CustomerID", F.col("ActivityAtUtc").alias("at")))
    return movements.attrition_scores(events.dropna().select("CustomerID", F.to_date("at").alias("day")),
                                      ("2025-05-31", "2025-06-30"), "2025-06-30")


def file_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed, announced or queued file with how far it got, to find deliveries that went missing."""
    ensure_utc(spark)

    def named(df: DataFrame, url: str, at: str, what: str) -> DataFrame:
        name = F.substring_index(notifications.split_blob_url(F.col(url))[1], "?", 1)
        return df.select(name.alias("blob_name"), F.lit(what).alias("what"), F.col(at).alias("at"))

    landed = [read_table(spark, folder, t).select(F.col("source_file").alias("blob_name"), F.lit("lines").alias("what"),
                                                  F.col("file_time").alias("at")) for t in FEED_TABLES]
    events = named(notifications.extract_blob_url(read_table(spark, folder, "file_events")), "blob_url", "received_at", "events")
    messages = named(decoded_messages(spark, folder), "blob_url", "enqueued_at", "messages")
    is_a = lambda what: F.col("what") == what
    seen = reduce(DataFrame.unionByName, [*landed, events, messages]).filter("blob_name <> ''").groupBy("blob_name").agg(
        *[F.count_if(is_a(w)).alias(w) for w in ("lines", "events", "messages")],
        *[F.min(F.when(is_a(w), F.col("at"))).alias(name) for w, name in (
            ("lines", "landed_at"), ("events", "announced_at"), ("messages", "queued_at"))])
    return seen.withColumn("state", F.when(F.col("lines") == 0, "NOT_LANDED").when(F.col("messages") == 0, "NOT_QUEUED").when(
        F.col("events") == 0, "NOT_ANNOUNCED").otherwise("COMPLETE"))


DORMANT_ACCOUNT_REACTIVATION_SQL = with_ctes(SILVER_CTE, """,
states AS (SELECT AccountNumber, snapshot_date, min(upper(trim(Status, ' '))) AS state FROM account_balances
           WHERE trim(Status, ' ') <> '' GROUP BY ALL),
turned AS (SELECT *, lag(snapshot_date) OVER w AS dormant_on, lag(state) OVER w AS before FROM states
           WINDOW w AS (PARTITION BY AccountNumber ORDER BY snapshot_date))
SELECT AccountNumber, snapshot_date AS reactivated_on, dormant_on, count(*) AS movements,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS moved_amount
FROM turned JOIN fact ON account_number = turned.AccountNumber AND CAST(txn_timestamp AS DATE) BETWEEN snapshot_date AND snapshot_date + 6
WHERE state = 'ACTIVE' AND before = 'DORMANT' AND upper(rtrim(fact.status, ' ')) = 'SUCCESS' AND amount > 0
GROUP BY ALL HAVING sum(CAST(amount AS DECIMAL(18,2))) > 50000""")

SPLIT_PAYMENT_ALERTS_SQL = with_ctes(SILVER_CTE, """,
small AS (SELECT customer_id, txn_timestamp, CAST(amount AS DECIMAL(18,2)) AS amount FROM fact
          WHERE customer_id IS NOT NULL AND txn_timestamp IS NOT NULL AND upper(rtrim(status, ' ')) = 'SUCCESS' AND amount > 0 AND amount <= 50000),
totals AS (SELECT *, sum(amount) OVER (PARTITION BY customer_id ORDER BY txn_timestamp
           RANGE BETWEEN INTERVAL '23 hours 59 minutes 59.999999 seconds' PRECEDING AND CURRENT ROW) AS total FROM small)
SELECT customer_id, CAST(txn_timestamp AS DATE), CAST(max(total) AS DECIMAL(28,2)), min(txn_timestamp) FROM totals
WHERE total > 50000 GROUP BY 1, 2""")

ACCOUNT_BALANCE_RECONCILIATION_SQL = with_ctes(SILVER_CTE, """,
known AS (SELECT AccountNumber, snapshot_date, min(CAST(trim(Balance, ' ') AS DECIMAL(18,2))) AS closing FROM account_balances
          WHERE regexp_full_match(trim(Balance, ' '), '-?[0-9]+(\\.[0-9]+)?') GROUP BY ALL),
pairs AS (SELECT *, lag(snapshot_date) OVER w AS previous_date, lag(closing) OVER w AS opening FROM known
          WINDOW w AS (PARTITION BY AccountNumber ORDER BY snapshot_date)),
moves AS (SELECT account_number, CAST(txn_timestamp AS DATE) AS day, CAST(amount AS DECIMAL(18,2)) * CASE
            WHEN upper(rtrim(txn_type, ' ')) IN ('DEPOSIT', 'SALARY', 'REFUND') THEN 1
            WHEN upper(rtrim(txn_type, ' ')) IN ('WITHDRAWAL', 'UPI', 'CARD_SPEND') THEN -1 ELSE 0 END AS net
          FROM fact WHERE upper(rtrim(status, ' ')) = 'SUCCESS')
SELECT p.AccountNumber, snapshot_date, previous_date, opening, closing, CAST(coalesce(sum(net), 0) AS DECIMAL(28,2)),
       CAST(closing - opening - coalesce(sum(net), 0) AS DECIMAL(28,2))
FROM pairs p LEFT JOIN moves m ON m.account_number = p.AccountNumber AND day >= previous_date AND day < snapshot_date
WHERE previous_date IS NOT NULL GROUP BY p.AccountNumber, snapshot_date, previous_date, opening, closing""")

FILE_DELIVERY_AUDIT_SQL = f"""
WITH landed AS (SELECT source_file AS name, count(*) AS n, min(file_time) AS at FROM (
       SELECT source_file, file_time FROM atm_rows UNION ALL SELECT source_file, file_time FROM upi_rows
       UNION ALL SELECT source_file, file_time FROM other_rows) GROUP BY 1),
announced AS (SELECT split_part(regexp_extract(blob_url, '^(https://)?[^/]*/[^/]*/(.*)$', 2), '?', 1) AS name, count(*) AS n,
       min(received_at) AS at FROM ({BLOB_EVENT_ROUTER_SQL}) GROUP BY 1),
queued AS (SELECT split_part(blob_name, '?', 1) AS name, count(*) AS n, min(enqueued_at) AS at FROM ({INGEST_MESSAGE_DECODE_SQL}) GROUP BY 1)
SELECT name, coalesce(l.n, 0), coalesce(a.n, 0), coalesce(q.n, 0), l.at, a.at, q.at, CASE WHEN l.n IS NULL THEN 'NOT_LANDED'
       WHEN q.n IS NULL THEN 'NOT_QUEUED' WHEN a.n IS NULL THEN 'NOT_ANNOUNCED' ELSE 'COMPLETE' END
FROM landed l FULL JOIN announced a USING (name) FULL JOIN queued q USING (name) WHERE name <> ''"""
