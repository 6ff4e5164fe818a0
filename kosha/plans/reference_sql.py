"""Reference SQL for the jobs, in DuckDB's dialect, over the raw tables as views.

Each constant states what a job returns, written independently of the Spark
code; the tests run both on small folders and compare. Shared steps are CTE
blocks composed into each statement. Timestamps are read in UTC and returned
without a zone.
"""

from __future__ import annotations

_PLAIN = r"'^[+-]?[0-9]+(\.[0-9]+)?$'"
_FEED_TIME = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$'"
_RAW = ("TransactionID", "TxnID", "EventID", "CustomerID", "AccountNumber", "ATMID", "PayerUPI", "PayeeUPI",
        "DeviceID", "Location", "GeoLocation", "TransactionAmount", "amount_text", "TxnAmount", "TransactionType",
        "TxnType", "Status", "TransactionTime", "TxnTimestamp", "BeneficiaryAccount", "Remarks")
BRONZE_COLUMNS_SQL = ("id, txn_type, Amount, fraud_flags, processedAt, source_file, file_time, TransactionID, TxnID, EventID, "
           "CustomerID, AccountNumber, ATMID, PayerUPI, PayeeUPI, DeviceID, Location, GeoLocation, "
           "TransactionAmount, TxnAmount, TransactionType, TxnType, Status, TransactionTime, TxnTimestamp, "
           "BeneficiaryAccount, Remarks")


def _usable(c: str) -> str:
    t = f"trim({c})"
    return (f"({t} IS NOT NULL AND {t} <> '' AND NOT (regexp_matches({t}, {_PLAIN}) "
            f"AND TRY_CAST({t} AS DOUBLE) = 0))")


def _feed_id(c: str) -> str:
    return f"CASE WHEN {c} NOT IN ('', '0') THEN {c} END"


_DIGEST = "sha256(concat_ws(chr(1), " + ", ".join(
    f"coalesce({c}, chr(2))" for c in ("source_file",) + _RAW) + "))"


def _feed_time_utc(c: str) -> str:
    """A feed time as a UTC timestamp, NULL unless it has an accepted form."""
    return f"CASE WHEN regexp_matches({c}, {_FEED_TIME}) THEN CAST(TRY_CAST({c} AS TIMESTAMPTZ) AS TIMESTAMP) END"


# Lines of the queued files resolved to channel, id, amount and batch flags.
RESOLVED_LINES_CTE = f"""
feed AS (
  SELECT source_file, CAST(file_time AS TIMESTAMP) AS file_time, TransactionID, TxnID, EventID, CustomerID,
         AccountNumber, ATMID, PayerUPI, PayeeUPI, DeviceID, Location, GeoLocation, TransactionAmount,
         Amount AS amount_text, TxnAmount, TransactionType, TxnType, Status, TransactionTime, TxnTimestamp,
         BeneficiaryAccount, Remarks
  FROM (SELECT * FROM atm_rows UNION ALL BY NAME SELECT * FROM upi_rows UNION ALL BY NAME SELECT * FROM other_rows)
),
msg_raw AS (SELECT message_id, CAST(enqueued_at AS TIMESTAMP) AS enqueued_at, decode(body) AS b FROM ingest_messages),
msgs AS (
  SELECT message_id, enqueued_at, json_extract_string(b, '$.blob_url') AS blob_url, replace(json_extract_string(b, '$.blob_url'), 'https://', '') AS u
  FROM msg_raw WHERE json_valid(b) AND json_type(b) = 'OBJECT' AND json_extract_string(b, '$.blob_url') <> ''
),
decoded AS (
  SELECT message_id, enqueued_at, blob_url,
         CASE WHEN regexp_matches(u, '^[^/]*/') THEN regexp_extract(u, '^[^/]*/([^/]*)', 1) END AS container,
         CASE WHEN regexp_matches(u, '^[^/]*/[^/]*/') THEN regexp_extract(u, '^[^/]*/[^/]*/(.*)$', 1) END AS blob_name
  FROM msgs
),
lines AS (SELECT * FROM feed WHERE source_file IN (SELECT blob_name FROM decoded WHERE blob_name IS NOT NULL)),
res0 AS (
  SELECT *, {_DIGEST} AS line_digest,
         CASE WHEN contains(lower(source_file), 'atm') THEN 'ATM' WHEN contains(lower(source_file), 'upi') THEN 'UPI'
              WHEN contains(lower(source_file), 'imps') THEN 'IMPS' WHEN contains(lower(source_file), 'neft') THEN 'NEFT'
              ELSE 'UNKNOWN' END AS txn_type,
         CASE WHEN {_usable('TransactionAmount')} THEN TransactionAmount WHEN {_usable('amount_text')} THEN amount_text
              WHEN {_usable('TxnAmount')} THEN TxnAmount END AS raw_amount,
         coalesce({_feed_id('TransactionID')}, {_feed_id('TxnID')}, {_feed_id('EventID')}) AS feed_id
  FROM lines
),
res AS (
  SELECT *, coalesce(feed_id, 'ROW-' || substr(line_digest, 1, 32)) AS id, feed_id IS NOT NULL AS has_feed_id,
         (raw_amount IS NOT NULL AND NOT regexp_matches(trim(raw_amount), {_PLAIN})) AS rejected
  FROM res0
),
res2 AS (
  SELECT *, CASE WHEN rejected THEN NULL WHEN raw_amount IS NULL THEN 0.0 ELSE CAST(trim(raw_amount) AS DOUBLE) END AS Amount
  FROM res
),
resolved AS (
  SELECT *,
         CASE WHEN NOT rejected THEN list_filter([
           CASE WHEN Amount > 50000 THEN 'High-value transaction' END,
           CASE WHEN txn_type = 'ATM' AND Amount > 20000 THEN 'Large ATM withdrawal' END,
           CASE WHEN txn_type = 'UPI' AND Amount > 50000 THEN 'Unusual UPI Transfer' END], lambda x: x IS NOT NULL) END AS fraud_flags,
         TIMESTAMP '2025-07-02 01:00:00' AS processedAt
  FROM res2
)"""

BRONZE_CTE = RESOLVED_LINES_CTE + f""",
bronze AS (
  SELECT {BRONZE_COLUMNS_SQL} FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_type, id ORDER BY file_time DESC, source_file DESC, line_digest DESC) AS rn
    FROM resolved WHERE NOT rejected AND txn_type IN ('ATM', 'UPI')) WHERE rn = 1
),
alert_rows AS (
  SELECT id AS txn_id, unnest(fraud_flags) AS flag, Amount, txn_type, source_file, file_time, processedAt
  FROM resolved WHERE NOT rejected
),
alerts AS (
  SELECT id, alertType, txn_id, amount, txnType, sourceFile, alertTime FROM (
    SELECT txn_id || '_' || flag AS id, flag AS alertType, txn_id, Amount AS amount, txn_type AS txnType,
           source_file AS sourceFile, processedAt AS alertTime,
           row_number() OVER (PARTITION BY txn_id || '_' || flag ORDER BY file_time DESC, source_file DESC, Amount DESC) AS rn
    FROM alert_rows) WHERE rn = 1
)"""

SILVER_CTE = BRONZE_CTE + f""",
silver_atm AS (
  SELECT TransactionID AS transaction_id, CustomerID AS customer_id, AccountNumber AS account_number, ATMID AS atm_id,
         CASE WHEN TransactionAmount IS NOT NULL THEN TRY_CAST(trim(TransactionAmount) AS DOUBLE) ELSE Amount END AS amount,
         coalesce(TransactionType, txn_type) AS txn_type, 'ATM' AS channel,
         {_feed_time_utc('TransactionTime')} AS txn_timestamp, Status AS status, trim(Location) AS location,
         processedAt AS processed_at, fraud_flags
  FROM bronze WHERE txn_type = 'ATM'
),
silver_upi AS (
  SELECT TxnID AS transaction_id, EventID AS event_id, CustomerID AS customer_id, AccountNumber AS account_number,
         Amount AS amount, coalesce(TxnType, txn_type) AS txn_type, 'UPI' AS channel,
         {_feed_time_utc('TxnTimestamp')} AS txn_timestamp, Status AS status, PayerUPI AS payer_upi,
         PayeeUPI AS payee_upi, DeviceID AS device_id, GeoLocation AS location, processedAt AS processed_at, fraud_flags
  FROM bronze WHERE txn_type = 'UPI'
),
silver_alerts AS (
  SELECT id AS alert_id, alertType AS alert_type, txn_id, CAST(amount AS DOUBLE) AS amount, txnType AS txn_type,
         sourceFile AS source_file, alertTime AS alert_time FROM alerts
),
fact AS (
  SELECT transaction_id, customer_id, account_number, amount, txn_type, txn_timestamp, status, atm_id, location FROM silver_atm
  UNION ALL
  SELECT transaction_id, customer_id, account_number, amount, txn_type, txn_timestamp, status, payer_upi AS atm_id, location FROM silver_upi
),
fraud AS (
  SELECT txn_id, CAST(alert_time AS DATE) AS fraud_date, count(*) AS fraud_count, sum(amount) AS total_fraud_amount,
         CASE WHEN count(*) >= 5 THEN 'HIGH' WHEN count(*) >= 3 THEN 'MEDIUM' ELSE 'LOW' END AS fraud_severity
  FROM silver_alerts GROUP BY txn_id, CAST(alert_time AS DATE)
),
wh_fact AS (
  SELECT transaction_id AS TransactionID,
         CAST(year(txn_timestamp) * 10000 + month(txn_timestamp) * 100 + day(txn_timestamp) AS INTEGER) AS DateKey,
         customer_id AS CustomerID, account_number AS AccountNumber, txn_type AS TxnType, amount AS Amount,
         status AS Status, atm_id AS ATMID, location AS Location
  FROM fact
),
wh_dim_date AS (
  SELECT DISTINCT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS DateKey, d AS FullDate,
         CAST(year(d) AS INTEGER) AS Year, CAST(quarter(d) AS INTEGER) AS Quarter, CAST(month(d) AS INTEGER) AS Month,
         CAST(day(d) AS INTEGER) AS Day
  FROM (SELECT CAST(txn_timestamp AS DATE) AS d FROM fact) WHERE d IS NOT NULL
),
wh_fraud AS (
  SELECT txn_id AS TransactionID, fraud_date AS FraudDate, fraud_severity AS FraudSeverity, fraud_count AS FraudCount,
         total_fraud_amount AS TotalFraudAmount,
         CAST(year(fraud_date) * 10000 + month(fraud_date) * 100 + day(fraud_date) AS INTEGER) AS AlertDateKey
  FROM fraud
),
calendar AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS DateKey, d AS FullDate
  FROM (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM (
    SELECT CAST(txn_timestamp AS DATE) AS d FROM fact UNION ALL
    SELECT CAST(CAST(ActivityAtUtc AS TIMESTAMP) AS DATE) FROM customer_activity) WHERE d IS NOT NULL)
)"""


def with_ctes(cte: str, body: str) -> str:
    return "WITH " + cte.strip() + "\n" + body.strip()


BLOB_EVENT_ROUTER_SQL = """
WITH e AS (
  SELECT CAST(received_at AS TIMESTAMP) AS received_at, body,
         json_valid(body) AND json_type(body) = 'OBJECT' AS is_obj FROM file_events
)
SELECT received_at,
       coalesce(CASE WHEN json_extract_string(body, '$.url') <> '' THEN json_extract_string(body, '$.url') END,
                CASE WHEN json_extract_string(body, '$.data.url') <> '' THEN json_extract_string(body, '$.data.url') END) AS blob_url
FROM e WHERE is_obj AND coalesce(CASE WHEN json_extract_string(body, '$.url') <> '' THEN 1 END,
                                 CASE WHEN json_extract_string(body, '$.data.url') <> '' THEN 1 END) IS NOT NULL
"""

INGEST_MESSAGE_DECODE_SQL = with_ctes(RESOLVED_LINES_CTE, "SELECT message_id, enqueued_at, blob_url, container, blob_name FROM decoded")

QUEUE_FILE_INGEST_SQL = with_ctes(BRONZE_CTE, f"SELECT {BRONZE_COLUMNS_SQL} FROM bronze")

BATCH_ALERT_DOCUMENTS_SQL = with_ctes(BRONZE_CTE, "SELECT * FROM alerts")

UNROUTED_FEED_ROWS_SQL = with_ctes(RESOLVED_LINES_CTE, """
SELECT id, txn_type, Amount, fraud_flags, source_file, file_time FROM resolved
WHERE NOT rejected AND txn_type NOT IN ('ATM', 'UPI')""")

INGEST_REJECT_ROWS_SQL = with_ctes(RESOLVED_LINES_CTE, """
SELECT source_file, file_time, txn_type, raw_amount, 'bad_amount' AS reason FROM resolved WHERE rejected""")

INGEST_METRICS_SQL = with_ctes(RESOLVED_LINES_CTE, """
SELECT source_file, min(txn_type) AS channel, count(*) AS records,
       count(*) FILTER (WHERE NOT rejected AND txn_type IN ('ATM', 'UPI')) AS stored,
       count(*) FILTER (WHERE rejected) AS rejected,
       CAST(coalesce(sum(CASE WHEN NOT rejected THEN len(fraud_flags) END), 0) AS BIGINT) AS alerts
FROM resolved GROUP BY source_file""")

DUPLICATE_TRANSACTION_VERSIONS_SQL = with_ctes(RESOLVED_LINES_CTE, f"""
SELECT txn_type, id, count(DISTINCT ({", ".join(_RAW)})) AS versions, count(DISTINCT source_file) AS files,
       min(file_time) AS first_file_time, max(file_time) AS last_file_time
FROM resolved WHERE NOT rejected AND txn_type IN ('ATM', 'UPI') AND has_feed_id
GROUP BY txn_type, id HAVING count(DISTINCT ({", ".join(_RAW)})) >= 2""")

LATE_ARRIVAL_REPORT_SQL = f"""
WITH ev AS (
  SELECT 'ATM' AS channel, CAST(file_time AS TIMESTAMP) AS file_time, {_feed_time_utc('TransactionTime')} AS t FROM atm_rows
  UNION ALL
  SELECT 'UPI', CAST(file_time AS TIMESTAMP), {_feed_time_utc('TxnTimestamp')} FROM upi_rows
), lag AS (
  SELECT channel, CAST(file_time AS DATE) AS landing_date, t, (epoch_us(file_time) - epoch_us(t)) / 3600000000.0 AS h FROM ev
)
SELECT channel, landing_date, count(*) AS lines, count(t) AS parsed_lines, count(*) FILTER (WHERE h > 24) AS late_lines,
       max(h) AS max_late_hours
FROM lag GROUP BY channel, landing_date"""

SILVER_ATM_LOAD_SQL = with_ctes(SILVER_CTE, "SELECT * FROM silver_atm")
SILVER_UPI_LOAD_SQL = with_ctes(SILVER_CTE, "SELECT * FROM silver_upi")
SILVER_ALERTS_LOAD_SQL = with_ctes(SILVER_CTE, "SELECT * FROM silver_alerts")
GOLD_FACT_TRANSACTIONS_LOAD_SQL = with_ctes(SILVER_CTE, "SELECT * FROM fact")
GOLD_FACT_FRAUD_ALERTS_LOAD_SQL = with_ctes(SILVER_CTE, "SELECT * FROM silver_alerts")
GOLD_FRAUD_DETECTION_LOAD_SQL = with_ctes(SILVER_CTE, "SELECT * FROM fraud")
GOLD_DIM_CUSTOMER_LOAD_SQL = with_ctes(SILVER_CTE, """
SELECT DISTINCT customer_id, customer_id AS customer_name FROM (
  SELECT customer_id FROM silver_atm UNION ALL SELECT customer_id FROM silver_upi)""")
GOLD_DIM_ACCOUNT_LOAD_SQL = with_ctes(SILVER_CTE, """
SELECT DISTINCT account_number, CAST(NULL AS VARCHAR) AS account_type, CAST(NULL AS INTEGER) AS is_active, customer_id,
       'Savings' AS AccountType, 'Active' AS Status
FROM (SELECT account_number, customer_id FROM silver_atm UNION ALL SELECT account_number, customer_id FROM silver_upi)""")
GOLD_DIM_TIMESTAMP_LOAD_SQL = with_ctes(SILVER_CTE, """
SELECT DISTINCT txn_timestamp AS date, CAST(year(txn_timestamp) AS INTEGER) AS year, CAST(month(txn_timestamp) AS INTEGER) AS month,
       CAST(day(txn_timestamp) AS INTEGER) AS day, dayname(txn_timestamp) AS day_of_week FROM fact""")
SURROGATE_KEY_ASSIGNMENT_SQL = with_ctes(SILVER_CTE, """,
existing AS (SELECT DISTINCT CustomerID AS customer_id FROM customer_dim WHERE CustomerID IS NOT NULL),
new_ids AS (
  SELECT DISTINCT customer_id FROM (SELECT customer_id FROM silver_atm UNION ALL SELECT customer_id FROM silver_upi)
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM existing)
)
SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS customer_key, false AS is_new FROM existing
UNION ALL
SELECT customer_id, (SELECT count(*) FROM existing) + row_number() OVER (ORDER BY customer_id), true FROM new_ids""")
WH_DIM_DATE_LOAD_SQL = with_ctes(SILVER_CTE, "SELECT * FROM wh_dim_date")
WH_DIM_CUSTOMER_LOAD_SQL = with_ctes(SILVER_CTE, """
SELECT DISTINCT customer_id AS CustomerID, customer_id AS customer_name FROM (
  SELECT customer_id FROM silver_atm UNION ALL SELECT customer_id FROM silver_upi)""")
WH_DIM_ACCOUNT_LOAD_SQL = with_ctes(SILVER_CTE, """
SELECT DISTINCT account_number AS AccountNumber, 'Savings' AS AccountType, 1 AS is_active FROM (
  SELECT account_number FROM silver_atm UNION ALL SELECT account_number FROM silver_upi)""")
WH_FACT_TRANSACTIONS_LOAD_SQL = with_ctes(SILVER_CTE, "SELECT * FROM wh_fact")
WH_FACT_FRAUD_LOAD_SQL = with_ctes(SILVER_CTE, "SELECT * FROM wh_fraud")
WH_STG_ACCOUNT_LOAD_SQL = with_ctes(SILVER_CTE, """
SELECT DISTINCT account_number AS AccountNumber, customer_id AS CustomerID, 'Active' AS Status, 'Savings' AS AccountType
FROM (SELECT account_number, customer_id FROM silver_atm UNION ALL SELECT account_number, customer_id FROM silver_upi)""")
WH_STG_CUSTOMER_LOAD_SQL = with_ctes(SILVER_CTE, """
SELECT DISTINCT customer_id AS CustomerID, customer_id AS FullName FROM (
  SELECT customer_id FROM silver_atm UNION ALL SELECT customer_id FROM silver_upi)""")
DIM_CALENDAR_SQL = with_ctes(SILVER_CTE, """
SELECT DateKey, FullDate, CAST(day(FullDate) AS TINYINT) AS DayNumber, dayname(FullDate) AS DayName,
       CAST(month(FullDate) AS TINYINT) AS MonthNumber, monthname(FullDate) AS MonthName,
       CAST(quarter(FullDate) AS TINYINT) AS QuarterNumber, CAST(year(FullDate) AS SMALLINT) AS YearNumber
FROM calendar""")
WH_FACT_ALERTS_SQL = with_ctes(SILVER_CTE, """
SELECT row_number() OVER (ORDER BY alert_id) AS FraudKey, alert_id AS AlertID, alert_type AS AlertType, txn_id AS TxnID,
       txn_type AS TxnType, TRY_CAST(amount AS DECIMAL(18,2)) AS Amount, source_file AS SourceFile,
       CAST(year(alert_time) * 10000 + month(alert_time) * 100 + day(alert_time) AS INTEGER) AS AlertDateKey,
       alert_time AS AlertTime
FROM silver_alerts""")

# Customer 360 -----------------------------------------------------------------------

MONTHLY_CTE = SILVER_CTE + """,
monthly AS (
  SELECT f.CustomerID, d.Year AS YearNumber, d.Month AS MonthNumber,
         CAST(coalesce(sum(CASE WHEN upper(rtrim(f.TxnType)) IN ('WITHDRAWAL', 'UPI', 'CARD_SPEND')
                                THEN TRY_CAST(f.Amount AS DECIMAL(18,2)) END), 0) AS DECIMAL(28,2)) AS MonthlySpend,
         CAST(coalesce(sum(CASE WHEN upper(rtrim(f.TxnType)) IN ('DEPOSIT', 'SALARY', 'REFUND')
                                THEN TRY_CAST(f.Amount AS DECIMAL(18,2)) END), 0) AS DECIMAL(28,2)) AS MonthlySavings
  FROM wh_fact f JOIN wh_dim_date d ON f.DateKey = d.DateKey
  GROUP BY f.CustomerID, d.Year, d.Month
),
fraud_agg AS (
  SELECT t.CustomerID, CAST(sum(r.FraudCount) AS BIGINT) AS TotalFraudCases, sum(r.TotalFraudAmount) AS TotalFraudAmount,
         min(r.FraudDate) AS FirstFraudDate, max(r.FraudDate) AS LastFraudDate
  FROM wh_fraud r JOIN wh_fact t ON r.TransactionID = t.TransactionID GROUP BY t.CustomerID
)"""

CUSTOMER_MONTHLY_FLOW_SQL = with_ctes(MONTHLY_CTE, "SELECT * FROM monthly")
CUSTOMER_TXN_AGG_SQL = with_ctes(MONTHLY_CTE, """
SELECT CustomerID, CAST(sum(MonthlySpend) AS DOUBLE) / count(*) AS AvgMonthlySpend,
       CAST(sum(MonthlySavings) AS DOUBLE) / count(*) AS AvgMonthlySavings,
       CAST(sum(MonthlySavings - MonthlySpend) AS DECIMAL(38,2)) AS TotalCurrentBalance
FROM monthly GROUP BY CustomerID""")
CUSTOMER_FRAUD_AGG_SQL = with_ctes(MONTHLY_CTE, "SELECT * FROM fraud_agg")
CUSTOMER_FRAUD_SCORE_SQL = with_ctes(SILVER_CTE, """,
pairs AS (SELECT DISTINCT CustomerID, TransactionID FROM wh_fact WHERE TransactionID IS NOT NULL),
alerted AS (SELECT DISTINCT TransactionID FROM wh_fraud WHERE TransactionID IS NOT NULL),
scores AS (
  SELECT p.CustomerID, 100.0 * count(a.TransactionID) / count(*) AS FraudScore
  FROM pairs p LEFT JOIN alerted a ON p.TransactionID = a.TransactionID GROUP BY p.CustomerID
)
SELECT c.CustomerID, s.FraudScore FROM (SELECT DISTINCT CustomerID FROM wh_fact) c
LEFT JOIN scores s ON c.CustomerID IS NOT DISTINCT FROM s.CustomerID""")
TOP_FRAUD_CUSTOMERS_SQL = with_ctes(MONTHLY_CTE, """
SELECT CAST(row_number() OVER (ORDER BY TotalFraudAmount DESC, CustomerID) AS INTEGER) AS rank_no, CustomerID,
       TotalFraudAmount, TotalFraudCases
FROM fraud_agg WHERE CustomerID IS NOT NULL ORDER BY TotalFraudAmount DESC, CustomerID LIMIT 20""")
ORPHAN_ALERTS_SQL = with_ctes(SILVER_CTE, """
SELECT txn_id, fraud_date, fraud_count, total_fraud_amount FROM fraud
WHERE txn_id IS NULL OR txn_id NOT IN (SELECT transaction_id FROM fact WHERE transaction_id IS NOT NULL)""")
RULE_THRESHOLD_SWEEP_SQL = with_ctes(BRONZE_CTE, """
SELECT CAST(h AS DOUBLE) AS high_threshold, CAST(a AS DOUBLE) AS atm_threshold,
       count(*) FILTER (WHERE Amount > h) AS high_value,
       count(*) FILTER (WHERE txn_type = 'ATM' AND Amount > a) AS large_atm,
       count(*) FILTER (WHERE txn_type = 'UPI' AND Amount > h) AS unusual_upi,
       count(*) FILTER (WHERE Amount > h) + count(*) FILTER (WHERE txn_type = 'ATM' AND Amount > a)
         + count(*) FILTER (WHERE txn_type = 'UPI' AND Amount > h) AS alerts
FROM bronze, (SELECT unnest([25000, 50000, 75000, 100000]) AS h), (SELECT unnest([10000, 20000, 30000]) AS a)
GROUP BY h, a""")
FRAUD_RULE_DAILY_SUMMARY_SQL = with_ctes(BRONZE_CTE, """,
landed AS (SELECT source_file, max(file_time) AS file_time FROM resolved GROUP BY source_file)
SELECT CAST(l.file_time AS DATE) AS landing_date, a.alertType AS alert_type, a.txnType AS txn_type, count(*) AS alerts,
       CAST(sum(TRY_CAST(a.amount AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_amount
FROM alerts a LEFT JOIN landed l ON a.sourceFile = l.source_file
GROUP BY CAST(l.file_time AS DATE), a.alertType, a.txnType""")
CUSTOMER_CHANNEL_MIX_SQL = with_ctes(SILVER_CTE, """,
r AS (SELECT customer_id, 'ATM' AS ch, amount FROM silver_atm UNION ALL SELECT customer_id, 'UPI', amount FROM silver_upi)
SELECT customer_id, count(*) FILTER (WHERE ch = 'ATM') AS atm_txns, count(*) FILTER (WHERE ch = 'UPI') AS upi_txns,
       CAST(coalesce(sum(CASE WHEN ch = 'ATM' THEN TRY_CAST(amount AS DECIMAL(18,2)) END), 0) AS DECIMAL(28,2)) AS atm_amount,
       CAST(coalesce(sum(CASE WHEN ch = 'UPI' THEN TRY_CAST(amount AS DECIMAL(18,2)) END), 0) AS DECIMAL(28,2)) AS upi_amount,
       count(*) FILTER (WHERE ch = 'UPI') / count(*) AS upi_share
FROM r WHERE customer_id IS NOT NULL GROUP BY customer_id""")
ATM_DAILY_WITHDRAWALS_SQL = with_ctes(SILVER_CTE, """
SELECT atm_id, CAST(txn_timestamp AS DATE) AS txn_date, count(*) AS withdrawals,
       CAST(sum(TRY_CAST(amount AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_amount, max(amount) AS max_amount
FROM silver_atm
WHERE atm_id IS NOT NULL AND txn_timestamp IS NOT NULL AND upper(trim(txn_type)) = 'WITHDRAWAL' AND upper(trim(status)) = 'SUCCESS'
GROUP BY atm_id, CAST(txn_timestamp AS DATE)""")
ALERT_ROLLUP_BY_CHANNEL_TYPE_SQL = with_ctes(SILVER_CTE, """
SELECT 'type' AS level, txn_type, alert_type, count(*) AS alerts,
       CAST(sum(TRY_CAST(amount AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_amount FROM silver_alerts GROUP BY txn_type, alert_type
UNION ALL
SELECT 'channel', txn_type, NULL, count(*), CAST(sum(TRY_CAST(amount AS DECIMAL(18,2))) AS DECIMAL(28,2)) FROM silver_alerts GROUP BY txn_type
UNION ALL
SELECT 'total', NULL, NULL, count(*), CAST(sum(TRY_CAST(amount AS DECIMAL(18,2))) AS DECIMAL(28,2)) FROM silver_alerts""")

# Merges and snapshots ---------------------------------------------------------------

_LATEST_ACCOUNTS = """
latest_acc AS (SELECT * FROM account_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM account_snapshots)),
src_acc AS (
  SELECT AccountNumber, CustomerID, Status, AccountType FROM (
    SELECT *, row_number() OVER (PARTITION BY AccountNumber
                                 ORDER BY CustomerID IS NULL, CustomerID, Status NULLS FIRST, AccountType NULLS FIRST) AS rn
    FROM latest_acc WHERE AccountNumber IS NOT NULL) WHERE rn = 1
)"""

_LATEST_CUSTOMERS = """
latest_cust AS (SELECT * FROM customer_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM customer_snapshots)),
src_cust AS (
  SELECT CustomerID, FullName FROM (
    SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY FullName IS NULL, FullName) AS rn
    FROM latest_cust WHERE CustomerID IS NOT NULL) WHERE rn = 1
)"""

ACCOUNT_SYNC_MERGE_SQL = "WITH " + _LATEST_ACCOUNTS.strip() + """,
j AS (
  SELECT t.*, s.AccountNumber AS s_acc, s.Status AS s_status, s.AccountType AS s_type,
         s.AccountNumber IS NOT NULL AND (coalesce(t.Status <> s.Status, false) OR coalesce(t.AccountType <> s.AccountType, false)) AS changed
  FROM account_dim t LEFT JOIN src_acc s ON t.AccountNumber = s.AccountNumber
)
SELECT AccountNumber, CustomerID, CASE WHEN changed THEN s_status ELSE Status END AS Status,
       CASE WHEN changed THEN s_type ELSE AccountType END AS AccountType,
       CAST(CASE WHEN changed THEN 1 ELSE is_active END AS INTEGER) AS is_active FROM j
UNION ALL
SELECT AccountNumber, CustomerID, Status, AccountType, 1 FROM src_acc
WHERE AccountNumber NOT IN (SELECT AccountNumber FROM account_dim WHERE AccountNumber IS NOT NULL)"""

ACCOUNT_UPSERT_MERGE_SQL = "WITH " + _LATEST_ACCOUNTS.strip() + """
SELECT t.AccountNumber,
       CASE WHEN s.AccountNumber IS NOT NULL THEN s.CustomerID ELSE t.CustomerID END AS CustomerID,
       CASE WHEN s.AccountNumber IS NOT NULL THEN s.Status ELSE t.Status END AS Status,
       CASE WHEN s.AccountNumber IS NOT NULL THEN s.AccountType ELSE t.AccountType END AS AccountType,
       CAST(t.is_active AS INTEGER) AS is_active
FROM account_dim t LEFT JOIN src_acc s ON t.AccountNumber = s.AccountNumber
UNION ALL
SELECT AccountNumber, CustomerID, Status, AccountType, CAST(NULL AS INTEGER) FROM src_acc
WHERE AccountNumber NOT IN (SELECT AccountNumber FROM account_dim WHERE AccountNumber IS NOT NULL)"""

CUSTOMER_SYNC_MERGE_SQL = "WITH " + _LATEST_CUSTOMERS.strip() + """
SELECT t.CustomerID, t.FullName, CAST(t.StartDate AS TIMESTAMP) AS StartDate,
       CASE WHEN s.CustomerID IS NOT NULL AND coalesce(t.FullName <> s.FullName, false)
            THEN TIMESTAMP '2025-07-02 01:00:00' ELSE CAST(t.EndDate AS TIMESTAMP) END AS EndDate,
       CAST(CASE WHEN s.CustomerID IS NOT NULL AND coalesce(t.FullName <> s.FullName, false) THEN 0 ELSE t.IsActive END AS INTEGER) AS IsActive
FROM customer_dim t LEFT JOIN src_cust s ON t.CustomerID = s.CustomerID
UNION ALL
SELECT CustomerID, FullName, TIMESTAMP '2025-07-02 01:00:00', CAST(NULL AS TIMESTAMP), 1 FROM src_cust
WHERE CustomerID NOT IN (SELECT CustomerID FROM customer_dim)"""

SCD2_CUSTOMER_MERGE_SQL = "WITH " + _LATEST_CUSTOMERS.strip() + """,
j AS (
  SELECT t.*, s.CustomerID AS s_id, s.FullName AS s_name,
         s.CustomerID IS NOT NULL AND t.IsActive = 1 AND t.FullName IS DISTINCT FROM s.FullName AS close_it,
         s.CustomerID IS NOT NULL AND t.IsActive = 1 AND t.FullName IS NOT DISTINCT FROM s.FullName AS same_active
  FROM customer_dim t LEFT JOIN src_cust s ON t.CustomerID = s.CustomerID
)
SELECT CustomerID, FullName, CAST(StartDate AS TIMESTAMP) AS StartDate,
       CASE WHEN close_it THEN TIMESTAMP '2025-07-02 01:00:00' ELSE CAST(EndDate AS TIMESTAMP) END AS EndDate,
       CAST(CASE WHEN close_it THEN 0 ELSE IsActive END AS INTEGER) AS IsActive FROM j
UNION ALL
SELECT CustomerID, FullName, TIMESTAMP '2025-07-02 01:00:00', CAST(NULL AS TIMESTAMP), 1 FROM src_cust
WHERE CustomerID NOT IN (SELECT CustomerID FROM j WHERE same_active)"""

CUSTOMER_SNAPSHOT_CHANGES_SQL = """
WITH per_date AS (
  SELECT snapshot_date, CustomerID, FullName FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date, CustomerID ORDER BY FullName IS NULL, FullName) AS rn
    FROM customer_snapshots WHERE CustomerID IS NOT NULL) WHERE rn = 1
), dates AS (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date
  FROM (SELECT DISTINCT snapshot_date FROM customer_snapshots)
), pairs AS (SELECT * FROM dates WHERE prev_date IS NOT NULL),
prev AS (SELECT p.snapshot_date, d.CustomerID, d.FullName FROM per_date d JOIN pairs p ON d.snapshot_date = p.prev_date),
cur AS (SELECT d.* FROM per_date d JOIN pairs p ON d.snapshot_date = p.snapshot_date)
SELECT coalesce(c.snapshot_date, p.snapshot_date) AS snapshot_date, coalesce(c.CustomerID, p.CustomerID) AS CustomerID,
       CASE WHEN p.CustomerID IS NULL THEN 'NEW' WHEN c.CustomerID IS NULL THEN 'MISSING' ELSE 'CHANGED' END AS change_type,
       p.FullName AS old_name, c.FullName AS new_name
FROM prev p FULL OUTER JOIN cur c ON p.snapshot_date = c.snapshot_date AND p.CustomerID = c.CustomerID
WHERE p.CustomerID IS NULL OR c.CustomerID IS NULL OR p.FullName IS DISTINCT FROM c.FullName"""

ACCOUNT_SNAPSHOT_CHANGES_SQL = """
WITH per_date AS (
  SELECT snapshot_date, AccountNumber, CustomerID, Status, AccountType FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date, AccountNumber
                                 ORDER BY CustomerID IS NULL, CustomerID, Status NULLS FIRST, AccountType NULLS FIRST) AS rn
    FROM account_snapshots WHERE AccountNumber IS NOT NULL) WHERE rn = 1
), dates AS (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date
  FROM (SELECT DISTINCT snapshot_date FROM account_snapshots)
), pairs AS (SELECT * FROM dates WHERE prev_date IS NOT NULL),
prev AS (SELECT p.snapshot_date, d.AccountNumber, d.CustomerID, d.Status, d.AccountType FROM per_date d JOIN pairs p ON d.snapshot_date = p.prev_date),
cur AS (SELECT d.* FROM per_date d JOIN pairs p ON d.snapshot_date = p.snapshot_date)
SELECT coalesce(c.snapshot_date, p.snapshot_date) AS snapshot_date, coalesce(c.AccountNumber, p.AccountNumber) AS AccountNumber,
       CASE WHEN p.AccountNumber IS NULL THEN 'NEW' WHEN c.AccountNumber IS NULL THEN 'MISSING' ELSE 'CHANGED' END AS change_type,
       p.CustomerID AS old_customer, c.CustomerID AS new_customer, p.Status AS old_status, c.Status AS new_status,
       p.AccountType AS old_type, c.AccountType AS new_type
FROM prev p FULL OUTER JOIN cur c ON p.snapshot_date = c.snapshot_date AND p.AccountNumber = c.AccountNumber
WHERE p.AccountNumber IS NULL OR c.AccountNumber IS NULL OR p.CustomerID IS DISTINCT FROM c.CustomerID
   OR p.Status IS DISTINCT FROM c.Status OR p.AccountType IS DISTINCT FROM c.AccountType"""


CONFORM_BRANCH_DIMENSION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY BranchCode) AS INTEGER) AS BranchKey, BranchCode, BranchName, City, State, Country
FROM branches"""

CONFORM_ACTIVITY_FACT_SQL = """
SELECT CAST(ActivityKey AS BIGINT) AS ActivityKey, CustomerID, CAST(ActivityDateKey AS INTEGER) AS ActivityDateKey,
       Channel, ActivityType, CAST(ActivityCount AS INTEGER) AS ActivityCount FROM customer_activity"""

ACTIVITY_SESSIONS_SQL = """
WITH a AS (
  SELECT CustomerID, CAST(ActivityAtUtc AS TIMESTAMP) AS t, ActivityKey,
         upper(rtrim(ActivityType)) = 'LOGIN' AS is_login, upper(rtrim(ActivityType)) = 'FAILED_LOGIN' AS is_failed
  FROM customer_activity
), g AS (
  SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t > lag(t) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS is_start
  FROM a WINDOW w AS (PARTITION BY CustomerID ORDER BY t, ActivityKey)
), s AS (
  SELECT *, sum(is_start) OVER (PARTITION BY CustomerID ORDER BY t, ActivityKey ROWS UNBOUNDED PRECEDING) AS session_no FROM g
)
SELECT CustomerID, min(t) AS session_start, max(t) AS session_end, count(*) AS events,
       CAST(count(*) FILTER (WHERE is_login) AS BIGINT) AS logins, CAST(count(*) FILTER (WHERE is_failed) AS BIGINT) AS failed_logins
FROM s GROUP BY CustomerID, session_no"""

CUSTOMER_EVENT_TIMELINE_SQL = with_ctes(SILVER_CTE, """,
ev AS (
  SELECT customer_id AS CustomerID, txn_timestamp AS event_time, 'ATM' AS kind, transaction_id AS event_ref, amount, txn_type AS detail FROM silver_atm
  UNION ALL
  SELECT customer_id, txn_timestamp, 'UPI', transaction_id, amount, txn_type FROM silver_upi
  UNION ALL
  SELECT CustomerID, CAST(ActivityAtUtc AS TIMESTAMP), 'ACTIVITY', CAST(ActivityKey AS VARCHAR), CAST(NULL AS DOUBLE), ActivityType FROM customer_activity
)
SELECT CustomerID, row_number() OVER (PARTITION BY CustomerID ORDER BY event_time, kind, event_ref NULLS LAST, amount NULLS FIRST, detail NULLS FIRST) AS seq,
       event_time, kind, event_ref, amount, detail
FROM ev WHERE CustomerID IS NOT NULL AND event_time IS NOT NULL""")

# Real-time events ---------------------------------------------------------------------

_EVENT_ISO = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?$'"
_EVENT_COMPACT = r"'^[0-9]{8}T[0-9]{6}$'"

DECODED_EVENTS_CTE = f"""
ev AS (
  SELECT event_id, CAST(published_at AS TIMESTAMP) AS published_at, body,
         regexp_replace(json_extract_string(body, '$.txn_timestamp'), '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$', '') AS bare
  FROM txn_events WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
decoded AS (
  SELECT event_id, published_at,
         json_extract_string(body, '$.transaction_id') AS transaction_id,
         json_extract_string(body, '$.customer_id') AS customer_id,
         coalesce(TRY_CAST(json_extract_string(body, '$.amount') AS DOUBLE), 0.0) AS amount,
         json_extract_string(body, '$.location') AS location,
         json_extract_string(body, '$.device_id') AS device_id,
         coalesce(CASE WHEN regexp_matches(bare, {_EVENT_ISO}) THEN TRY_CAST(replace(bare, 'T', ' ') AS TIMESTAMP) END,
                  CASE WHEN regexp_matches(bare, {_EVENT_COMPACT}) THEN try_strptime(bare, '%Y%m%dT%H%M%S') END,
                  TIMESTAMP '2025-07-02 01:00:00') AS txn_time
  FROM ev
),
scored AS (
  SELECT *, coalesce('ALERT_' || transaction_id, 'ALERT_EV-' || substr(sha256(event_id), 1, 32)) AS id,
         list_filter([
           CASE WHEN hour(txn_time) < 6 OR hour(txn_time) > 22 THEN 'Odd login/txn time' END,
           CASE WHEN amount >= 100000 THEN 'Very high amount' END,
           CASE WHEN coalesce(location IN ('HYDERABAD', 'VIJAYAWADA'), false) THEN NULL ELSE 'Unusual location' END
         ], lambda x: x IS NOT NULL) AS rules
  FROM decoded
),
firing AS (SELECT * FROM scored WHERE len(rules) > 0)"""

TXN_EVENT_DECODE_SQL = with_ctes(DECODED_EVENTS_CTE, "SELECT * FROM decoded")

REALTIME_FRAUD_ALERTS_SQL = with_ctes(DECODED_EVENTS_CTE, """
SELECT id, transaction_id AS txn_id, customer_id, amount, location, device_id, TIMESTAMP '2025-07-02 01:00:00' AS alert_time,
       rules, CASE WHEN amount >= 100000 THEN 'HIGH' ELSE 'MEDIUM' END AS severity, 'RealTimeEngine' AS source
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY published_at DESC, event_id DESC) AS rn FROM firing)
WHERE rn = 1""")

FRAUD_NOTIFICATION_MESSAGES_SQL = with_ctes(DECODED_EVENTS_CTE, """
SELECT id AS alert_id, customer_id, amount, location, rules FROM firing""")

# Accounts and activity ------------------------------------------------------------------

CUSTOMER_PRODUCT_AGG_SQL = "WITH " + _LATEST_ACCOUNTS.strip() + """,
dim AS (WITH """ + ACCOUNT_SYNC_MERGE_SQL[len("WITH "):].replace(_LATEST_ACCOUNTS.strip() + ",", "", 1) + """),
staging AS (SELECT DISTINCT AccountNumber, CustomerID, Status, AccountType FROM latest_acc WHERE AccountNumber IS NOT NULL)
SELECT s.CustomerID, count(*) AS TotalAccounts,
       count(*) FILTER (WHERE upper(rtrim(d.AccountType)) = 'SAVINGS') AS SavingsAccountsCount,
       count(*) FILTER (WHERE upper(rtrim(d.AccountType)) = 'LOAN') AS LoanAccountsCount
FROM dim d JOIN staging s ON d.AccountNumber = s.AccountNumber WHERE d.is_active = 1
GROUP BY s.CustomerID"""

ACTIVITY_CTE = SILVER_CTE + """,
act AS (
  SELECT a.CustomerID, upper(rtrim(a.ActivityType)) AS t, c.FullDate
  FROM customer_activity a LEFT JOIN calendar c ON a.ActivityDateKey = c.DateKey
)"""

CUSTOMER_ACTIVITY_AGG_SQL = with_ctes(ACTIVITY_CTE, """
SELECT CustomerID, max(FullDate) AS LastLoginDate, count(*) AS TotalActivityCount,
       count(*) FILTER (WHERE t = 'LOGIN') AS TotalLogins, count(*) FILTER (WHERE t = 'FAILED_LOGIN') AS FailedLoginAttempts
FROM act GROUP BY CustomerID""")

CUSTOMER_RECENT_LOGINS_SQL = with_ctes(ACTIVITY_CTE, """
SELECT CustomerID, max(FullDate) AS LastLoginDate,
       count(*) FILTER (WHERE t = 'LOGIN' AND FullDate > DATE '2025-06-30' - INTERVAL 30 DAY AND FullDate <= DATE '2025-06-30')
         AS LoginCountLast30Days
FROM act GROUP BY CustomerID""")


ORACLES: dict[str, str] = {
    "blob_event_router": BLOB_EVENT_ROUTER_SQL,
    "ingest_message_decode": INGEST_MESSAGE_DECODE_SQL,
    "queue_file_ingest": QUEUE_FILE_INGEST_SQL,
    "batch_alert_documents": BATCH_ALERT_DOCUMENTS_SQL,
    "unrouted_feed_rows": UNROUTED_FEED_ROWS_SQL,
    "ingest_reject_rows": INGEST_REJECT_ROWS_SQL,
    "ingest_metrics": INGEST_METRICS_SQL,
    "duplicate_transaction_versions": DUPLICATE_TRANSACTION_VERSIONS_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "silver_atm_load": SILVER_ATM_LOAD_SQL,
    "silver_upi_load": SILVER_UPI_LOAD_SQL,
    "silver_alerts_load": SILVER_ALERTS_LOAD_SQL,
    "gold_fact_transactions_load": GOLD_FACT_TRANSACTIONS_LOAD_SQL,
    "gold_fact_fraud_alerts_load": GOLD_FACT_FRAUD_ALERTS_LOAD_SQL,
    "gold_fraud_detection_load": GOLD_FRAUD_DETECTION_LOAD_SQL,
    "gold_dim_customer_load": GOLD_DIM_CUSTOMER_LOAD_SQL,
    "gold_dim_account_load": GOLD_DIM_ACCOUNT_LOAD_SQL,
    "gold_dim_timestamp_load": GOLD_DIM_TIMESTAMP_LOAD_SQL,
    "wh_dim_date_load": WH_DIM_DATE_LOAD_SQL,
    "wh_dim_customer_load": WH_DIM_CUSTOMER_LOAD_SQL,
    "wh_dim_account_load": WH_DIM_ACCOUNT_LOAD_SQL,
    "wh_fact_transactions_load": WH_FACT_TRANSACTIONS_LOAD_SQL,
    "wh_fact_fraud_load": WH_FACT_FRAUD_LOAD_SQL,
    "wh_stg_account_load": WH_STG_ACCOUNT_LOAD_SQL,
    "wh_stg_customer_load": WH_STG_CUSTOMER_LOAD_SQL,
    "dim_calendar": DIM_CALENDAR_SQL,
    "surrogate_key_assignment": SURROGATE_KEY_ASSIGNMENT_SQL,
    "wh_fact_alerts": WH_FACT_ALERTS_SQL,
    "customer_monthly_flow": CUSTOMER_MONTHLY_FLOW_SQL,
    "customer_txn_agg": CUSTOMER_TXN_AGG_SQL,
    "customer_fraud_agg": CUSTOMER_FRAUD_AGG_SQL,
    "customer_fraud_score": CUSTOMER_FRAUD_SCORE_SQL,
    "top_fraud_customers": TOP_FRAUD_CUSTOMERS_SQL,
    "orphan_alerts": ORPHAN_ALERTS_SQL,
    "rule_threshold_sweep": RULE_THRESHOLD_SWEEP_SQL,
    "fraud_rule_daily_summary": FRAUD_RULE_DAILY_SUMMARY_SQL,
    "customer_channel_mix": CUSTOMER_CHANNEL_MIX_SQL,
    "atm_daily_withdrawals": ATM_DAILY_WITHDRAWALS_SQL,
    "alert_rollup_by_channel_type": ALERT_ROLLUP_BY_CHANNEL_TYPE_SQL,
    "account_sync_merge": ACCOUNT_SYNC_MERGE_SQL,
    "account_upsert_merge": ACCOUNT_UPSERT_MERGE_SQL,
    "customer_sync_merge": CUSTOMER_SYNC_MERGE_SQL,
    "scd2_customer_merge": SCD2_CUSTOMER_MERGE_SQL,
    "customer_snapshot_changes": CUSTOMER_SNAPSHOT_CHANGES_SQL,
    "account_snapshot_changes": ACCOUNT_SNAPSHOT_CHANGES_SQL,
    "conform_branch_dimension": CONFORM_BRANCH_DIMENSION_SQL,
    "conform_activity_fact": CONFORM_ACTIVITY_FACT_SQL,
    "activity_sessions": ACTIVITY_SESSIONS_SQL,
    "customer_event_timeline": CUSTOMER_EVENT_TIMELINE_SQL,
    "txn_event_decode": TXN_EVENT_DECODE_SQL,
    "realtime_fraud_alerts": REALTIME_FRAUD_ALERTS_SQL,
    "fraud_notification_messages": FRAUD_NOTIFICATION_MESSAGES_SQL,
    "customer_product_agg": CUSTOMER_PRODUCT_AGG_SQL,
    "customer_activity_agg": CUSTOMER_ACTIVITY_AGG_SQL,
    "customer_recent_logins": CUSTOMER_RECENT_LOGINS_SQL,
}
